"""Current version of each arrival record as corrections are re-sent.

A re-sent record carries the same record number (cicid) with a later file
date. The current version is the one with the latest readable file date;
ties prefer a recorded departure, then the greatest row comparing all
columns in table order with nulls lowest. That is a total order over rows,
so the merge result does not depend on batch boundaries or order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.dates import file_date
from starlane.operators.merge import ROWS_PER_BUCKET, CurrentTable, latest_versions, nulls_lowest
from starlane.schemas import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA

KEY = "cicid"


def version_order() -> Column:
    """Sort key of arrival record versions: the greatest is the current one, among equals the greatest row."""
    return F.struct(nulls_lowest(file_date("dtadfile")).alias("filed"), F.col("depdate").isNotNull().alias("departed"))


def current_versions(arrivals: DataFrame) -> DataFrame:
    """One current row per record number (all at once, without a stored table)."""
    return latest_versions(arrivals.where(F.col(KEY).isNotNull()), KEY, version_order())


def current_arrivals_table(spark: SparkSession, path: str,
                           rows_per_bucket: int = ROWS_PER_BUCKET) -> CurrentTable:
    """The stored current-version table of arrival records at ``path``."""
    return CurrentTable(spark, path, ARRIVAL_SCHEMA, KEY, version_order(), rows_per_bucket)


def merge_arrival_corrections(table: CurrentTable, batch: DataFrame) -> DataFrame:
    """Upsert one batch of raw arrival rows and return the current table."""
    table.merge(batch.where(F.col(KEY).isNotNull()))
    return table.current()


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c, _ in ARRIVAL_COLUMNS)

# DuckDB statement of the current versions over the raw arrivals.
MERGE_ARRIVAL_CORRECTIONS_SQL = f"""
SELECT * EXCLUDE (rn, fd) FROM (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY fd DESC NULLS LAST,
                               (depdate IS NOT NULL) DESC, {_ORDER}) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}')
                       THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS fd
        FROM arrivals)
  WHERE cicid IS NOT NULL)
WHERE rn = 1
"""
