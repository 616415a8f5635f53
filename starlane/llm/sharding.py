"""Reproducible shuffle of a table into shards by a permutation of row numbers.

Rows get global numbers in an order that depends only on their content. A
Feistel network over two digits permutes those numbers, and cycle walking
leads the few that leave the table's range back into it. The permuted number
gives the shard (remainder) and the slot in the shard (quotient), so anyone
who knows the row count and the seed can compute where a row lies, and where
the row in a slot came from.

Everything here is DataFrame expressions: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
BANDS = 4096


def permuted(number: Column, rows: Column, seed: int) -> Column:
    """The place of ``number`` in a seeded permutation of 0 to ``rows`` - 1."""
    left_size = F.ceil(F.sqrt(rows.cast("double"))).cast("bigint")
    right_size = F.floor((rows + left_size - 1) / left_size).cast("bigint")

    def network(value: Column) -> Column:
        left, right = F.floor(value / right_size).cast("bigint"), value % right_size
        for i in range(ROUNDS):
            if i % 2 == 0:
                left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), left_size), left_size)
            else:
                right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), right_size), right_size)
        return left * right_size + right

    first = network(number)
    # The two digits span fewer than sqrt(rows) + 1 numbers beyond the table, and a walk meets each once at most.
    outside = left_size * right_size - rows
    walked = F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.greatest(outside, F.lit(1))), first,
                         lambda at, _: F.when(at < rows, at).otherwise(network(at)))
    return F.when(first < rows, first).otherwise(walked)


def numbered(rows: DataFrame) -> DataFrame:
    """(row, number, total): every row as a struct with a global number from 0.

    Rows are dealt to a fixed number of bands by their hash and ordered within
    the band, so no task sees more than its share, and the numbers do not
    depend on files, partitions or cluster size. Equal rows are counted before
    they are moved and take consecutive numbers.
    """
    counted = (rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
               .groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("band", F.pmod(F.xxhash64("row"), F.lit(BANDS)).cast("int")))
    everything = Window.orderBy("band")
    bands = counted.groupBy("band").agg(F.sum("copies").alias("size")).select(
        "band",
        (F.sum("size").over(everything) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("band").orderBy("row")
    placed = counted.withColumn("last", F.sum("copies").over(within))
    # At most BANDS rows are sent to every task.
    return placed.join(F.broadcast(bands), "band").select(
        "row", "total",
        F.explode(F.sequence(F.col("before") + F.col("last") - F.col("copies"),
                             F.col("before") + F.col("last") - 1)).alias("number"))


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row with its ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps).

    Shards differ by one row at most. Null values, repeated rows and empty
    tables are fine; columns named ``shard`` or ``slot`` are replaced. Columns
    must be of types that can be grouped (no maps).
    """
    placed = numbered(rows).select("row", permuted(F.col("number"), F.col("total"), seed).alias("place"))
    kept = [F.col(f"row.`{c}`").alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*kept, (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("bigint").alias("slot"))
