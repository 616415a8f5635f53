"""Column profiling: completeness, value frequencies, repeat histograms and a
repeatable preview. All are single-pass aggregations whose outputs are small
enough to plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.operators.keys import assign_ids


def profile_completeness(df: DataFrame) -> DataFrame:
    """One row per column: values present (neither null nor NaN), total rows, share.

    All columns are counted in one aggregation, then turned into rows.
    """
    present = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        ok = c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        present.append(F.count(F.when(ok, 1)).alias(f.name))
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *present)
    rows = counts.unpivot("_total", df.columns, "column_name", "present")
    return rows.select("column_name", F.col("present").cast("bigint"),
                       F.col("_total").cast("bigint").alias("total"),
                       F.try_divide(F.col("present").cast("double"),
                                    F.col("_total").cast("double")).alias("share"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every non-null value of the given text columns, most frequent first.

    ``rank`` orders values within their column by count descending, then by
    value (byte order). Rows are unpivoted in the scan stage and counted with a
    map-side partial aggregation. Ranks come from a range-partitioned
    numbering of all (column, count, value) rows, so a column with very many
    distinct values is ranked across the cluster rather than in one task.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], columns, "column_name", "value")
    counts = long.where(F.col("value").isNotNull()) \
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    numbered = assign_ids(counts.withColumn("_neg", -F.col("n")),
                          ["column_name", "_neg", "value"], id_col="_pos")
    firsts = numbered.groupBy("column_name").agg(F.min("_pos").alias("_first"))
    return numbered.join(F.broadcast(firsts), "column_name").select(
        "column_name", "value", "n", (F.col("_pos") - F.col("_first") + 1).cast("int").alias("rank"))


def repeat_histogram(df: DataFrame, column: str) -> DataFrame:
    """How many distinct values occur once, twice and so on (nulls ignored)."""
    per_value = df.where(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    return per_value.groupBy("occurrences").agg(F.count(F.lit(1)).alias("names"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in order of every column (ascending, nulls first).

    ``orderBy`` + ``limit`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so no full sort of the table is needed.
    """
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)
