"""What changed between two deliveries of the same table, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.schemas import ARRIVAL_COLUMNS


def _as_text(column: T.StructField) -> Column:
    """A value as text that is equal exactly when the values are; NaN counts as missing."""
    value = F.col(column.name)
    if isinstance(column.dataType, T.NumericType):
        # Adding zero turns -0.0 into 0.0.
        number = value.cast("double") + F.lit(0.0)
        return F.when(~F.isnan(number), number.cast("string"))
    return value.cast("string")


def delivery_drift(before: DataFrame, now: DataFrame) -> DataFrame:
    """Missing, new and vanished values of every column of ``now``, and how far its shares moved.

    ``distance`` is half the sum of the differences between a value's share of
    rows before and now, missing being one more value: 0 when alike, 1 when
    nothing is shared. Rows are counted per column and value partly before the
    shuffle, so a value that most rows hold costs no more than a rare one.
    """
    names = now.columns
    values = [F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in now.schema]
    earlier = [F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value"))
               for f in before.select(*names).schema]
    pairs = before.select(F.inline(F.array(*earlier)), F.lit(1).alias("b"), F.lit(0).alias("n")).unionByName(
        now.select(F.inline(F.array(*values)), F.lit(0).alias("b"), F.lit(1).alias("n")))
    counts = pairs.groupBy("column_name", "value").agg(F.sum("b").alias("b"), F.sum("n").alias("n"))
    rows_before = before.agg(F.count(F.lit(1))).scalar()
    rows_now = now.agg(F.count(F.lit(1))).scalar()
    missing, new = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("b") == 0)
    moved = F.abs(F.try_divide("b", rows_before) - F.try_divide("n", rows_now))
    found = counts.groupBy("column_name").agg(
        F.sum(F.when(missing, F.col("b"))).alias("missing_before"), F.sum(F.when(missing, F.col("n"))).alias("missing_now"),
        F.count_if(~missing & (F.col("b") > 0)).alias("distinct_before"),
        F.count_if(~missing & (F.col("n") > 0)).alias("distinct_now"),
        F.count_if(new).alias("new_values"), F.sum(F.when(new, F.col("n"))).alias("new_rows"),
        F.count_if(~missing & (F.col("n") == 0)).alias("gone_values"), (F.sum(moved) / 2).alias("distance"))
    columns = now.sparkSession.createDataFrame([(name,) for name in names], "column_name string")

    def share(rows: str, total: Column) -> Column:
        return F.try_divide(F.coalesce(rows, F.lit(0)), total)

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return columns.join(found, "column_name", "left").select(
        "column_name", share("missing_before", rows_before).alias("missing_before"),
        share("missing_now", rows_now).alias("missing_now"),
        number("distinct_before"), number("distinct_now"), number("new_values"), share("new_rows", rows_now).alias("new_share"),
        number("gone_values"), "distance")


def _column_sql(name: str, kind: str) -> str:
    value = name if kind == "string" else f"CASE WHEN NOT isnan(CAST({name} AS DOUBLE)) THEN CAST({name} AS DOUBLE) END"
    return f"""
SELECT '{name}' AS column_name, (count(*) FILTER (WHERE old AND v IS NULL)) / any_value(b) AS missing_before,
       (count(*) FILTER (WHERE NOT old AND v IS NULL)) / any_value(n) AS missing_now,
       count(DISTINCT v) FILTER (WHERE old) AS distinct_before,
       count(DISTINCT v) FILTER (WHERE NOT old) AS distinct_now,
       count(DISTINCT v) FILTER (WHERE in_old = 0) AS new_values,
       (count(v) FILTER (WHERE in_old = 0)) / any_value(n) AS new_share,
       count(DISTINCT v) FILTER (WHERE in_new = 0) AS gone_values,
       sum(abs(in_old / b - in_new / n) / (in_old + in_new)) / 2 AS distance
FROM (SELECT *, count(*) FILTER (WHERE old) OVER (PARTITION BY v) AS in_old,
             count(*) FILTER (WHERE NOT old) OVER (PARTITION BY v) AS in_new
      FROM (SELECT true AS old, {value} AS v FROM earlier_arrivals
            UNION ALL SELECT false, {value} FROM arrivals),
           (SELECT count(*) AS b FROM earlier_arrivals), (SELECT count(*) AS n FROM arrivals))"""


# DuckDB statement of the comparison of both years' arrivals.
DELIVERY_DRIFT_REPORT_SQL = "\nUNION ALL".join(_column_sql(name, kind) for name, kind in ARRIVAL_COLUMNS)
