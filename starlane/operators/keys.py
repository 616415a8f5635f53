"""Generated integer keys.

``assign_ids`` numbers rows consecutively in a chosen order without funnelling
the data through one partition: rows are range-partitioned on the order and
written once together with their partition and position. Counts per partition
and the ids are both taken from that copy, so they agree however the input was
made; a running sum over the counts (one row per partition) gives every
partition its first id.

``unique_ids`` only promises distinct ids above a start, and needs one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.session import stored

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def assign_ids(df: DataFrame, order_by: list[str], start: int = 0,
               id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + 0-based position of the row in ``order_by`` order.

    Ids are dense and unique. When ``order_by`` names every column the
    numbering is repeatable; rows equal on ``order_by`` may swap ids.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = stored(df.repartitionByRange(n, *order)
                    .sortWithinPartitions(*order)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_pos", F.monotonically_increasing_id()), "ordered-rows")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    return ranged.join(F.broadcast(offsets), "_pid").select(
        (F.lit(start).cast("bigint") + F.col("_off") + local).alias(id_col),
        *df.columns)


def unique_ids(df: DataFrame, start: int = 0, id_col: str = "id") -> DataFrame:
    """Add distinct ``id_col`` values from ``start`` upwards, with gaps, in a single pass.

    Each task numbers its own rows in a range of its own, so every row gets one
    id whatever the input is made of. Ids are fixed once the result is written.
    A load uses up 2**33 ids for each of its partitions, which leaves room for
    a billion partitions over the life of a table.
    """
    return df.select((F.lit(start).cast("bigint") + F.monotonically_increasing_id()).alias(id_col), *df.columns)
