"""Every version of each arrival record, with the days on which it was the valid one.

A record filed again on a later date starts a new version and ends the one
before. All versions of a record lie in one bucket of the stored table, so a
batch, whenever it comes, rewrites only the buckets of its own records.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.functions.dates import file_date
from starlane.operators.merge import ROWS_PER_BUCKET, CurrentTable
from starlane.plans.corrections import KEY, version_order
from starlane.schemas import ARRIVAL_COLUMNS, struct

HISTORY_SCHEMA = struct([*ARRIVAL_COLUMNS, ("valid_from", "date"), ("valid_to", "date")])


class RecordHistory(CurrentTable):
    """The stored history of arrival records at ``path``, one row per record and file date."""

    def __init__(self, spark: SparkSession, path: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        super().__init__(spark, path, HISTORY_SCHEMA, KEY, version_order(), rows_per_bucket)

    @property
    def unit(self) -> list[str]:
        return [KEY, "valid_from"]

    def settle(self, rows: DataFrame, bucket: str) -> DataFrame:
        """One version per record and file date, each valid until the next one.

        The window over a record holds at most one row per calendar day.
        """
        following = Window.partitionBy(bucket, KEY).orderBy(F.col("valid_from").asc_nulls_first())
        return super().settle(rows, bucket).withColumn("valid_to", F.lead("valid_from").over(following))

    def file(self, batch: DataFrame) -> None:
        """Add a batch of raw arrival rows; rows without a record number are left out."""
        self.merge(batch.where(F.col(KEY).isNotNull()).withColumn("valid_from", file_date("dtadfile"))
                   .withColumn("valid_to", F.lit(None).cast("date")))

    def as_of(self, day: _dt.date) -> DataFrame:
        """The records as they were known at the end of ``day``, in the raw record layout."""
        known = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(day))
        replaced = F.coalesce(F.col("valid_to") <= F.lit(day), F.lit(False))
        return self.current().where(known & ~replaced).select(*[name for name, _ in ARRIVAL_COLUMNS])


_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name, _ in ARRIVAL_COLUMNS)

# DuckDB statement of the history over the raw arrivals.
ARRIVAL_VERSION_HISTORY_SQL = f"""
WITH f AS (SELECT *, CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}')
                          THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS valid_from
           FROM arrivals WHERE cicid IS NOT NULL),
v AS (SELECT * FROM f QUALIFY row_number() OVER (
        PARTITION BY cicid, valid_from ORDER BY (depdate IS NOT NULL) DESC, {_ORDER}) = 1)
SELECT *, lead(valid_from) OVER (PARTITION BY cicid ORDER BY valid_from NULLS FIRST) AS valid_to FROM v
"""
