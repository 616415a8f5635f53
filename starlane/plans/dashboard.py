"""A dashboard of daily arrivals, kept up to date as records are filed and corrected.

The dashboard remembers which version of the current records it shows. A
refresh reads only the buckets of records written since, adds the new figures
and takes back the old ones, and rewrites the days where something is left of
that. However records are dealt into batches, and wherever a run stops, the
next refresh makes up the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.functions.dates import sas_day_to_date, truncate_int
from starlane.operators.merge import CurrentTable
from starlane.operators.versions import PART, VersionedTable
from starlane.plans.corrections import MERGE_ARRIVAL_CORRECTIONS_SQL
from starlane.schemas import struct
from starlane.session import stored

KEYS = ["arrival_day", "i94port", "i94visa"]
FIGURES = ["arrivals", "departed", "nights"]
DASHBOARD_SCHEMA = struct([("arrival_day", "date"), ("i94port", "string"), ("i94visa", "int"),
                           *[(name, "bigint") for name in FIGURES]])


def dashboard_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored dashboard at ``path``, one part for each day."""
    return VersionedTable(spark, path, DASHBOARD_SCHEMA)


def refresh_dashboard(dashboard: VersionedTable, records: CurrentTable) -> DataFrame:
    """Bring the dashboard to the latest version of ``records`` and return it."""
    shown, latest = dashboard.version(), records.version()
    if latest.number == shown.tag:
        return dashboard.read(shown).drop(PART)
    nights = truncate_int("depdate") - truncate_int("arrdate")
    changed = stored(
        records.changes(since=shown.tag)
        .groupBy(sas_day_to_date("arrdate").alias("arrival_day"), "i94port", truncate_int("i94visa").alias("i94visa"))
        .agg(F.sum("_sign").alias("arrivals"),
             F.sum(F.when(F.col("depdate").isNotNull(), F.col("_sign")).otherwise(0)).alias("departed"),
             F.sum(F.when(nights >= 0, F.col("_sign") * nights).otherwise(0)).alias("nights"))
        .where("arrivals != 0 or departed != 0 or nights != 0"), "dashboard-changes")
    day = F.coalesce(F.col("arrival_day").cast("string"), F.lit("unknown"))
    days = [row[0] for row in changed.select(day).distinct().collect()]
    figures = (dashboard.read(shown, days).drop(PART).unionByName(changed)
               .groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in FIGURES]).where("arrivals > 0"))
    return dashboard.read(dashboard.replace(shown, days, figures.withColumn(PART, day), tag=latest.number)).drop(PART)


# DuckDB statement of the dashboard over the raw arrivals: figures of every record's current version.
DAILY_DASHBOARD_SQL = f"""
SELECT DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_day, i94port,
       CAST(trunc(i94visa) AS INTEGER) AS i94visa, count(*) AS arrivals, count(depdate) AS departed,
       CAST(coalesce(sum(trunc(depdate) - trunc(arrdate)) FILTER (WHERE depdate >= arrdate), 0) AS BIGINT) AS nights
FROM ({MERGE_ARRIVAL_CORRECTIONS_SQL}) GROUP BY ALL
"""
