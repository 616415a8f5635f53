"""Keyed upserts into a current-version table.

The winning version of a key is the maximum of a total order over whole rows,
so merging is associative, commutative and idempotent: batches merged in any
split and any order, or merged again after a restart, give the same table.

The table is stored in hash buckets of the key, about ``rows_per_bucket`` rows
each, and their number grows with the table. A merge reads and rewrites only
the buckets its batch touches, so a small batch leaves most of a large table's
files as they are. A manifest is switched last (``operators/versions.py``): a
merge that stops on its way leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.operators.versions import PART, Version, VersionedTable

ROWS_PER_BUCKET = 1_000_000
_BUCKET = "_bucket"
# Rows are counted in at least this many slots, to notice keys with very many versions.
_SLOTS = 1024


def nulls_lowest(c: Column) -> Column:
    """Sort key that puts null below every value."""
    return F.struct(c.isNotNull().alias("present"), c.alias("value"))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def pick_latest(df: DataFrame, key: list[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order``, among equals the greatest
    comparing all columns in turn, nulls lowest."""
    latest_first = Window.partitionBy(*key).orderBy(
        order.desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in df.columns if c not in key])
    return df.withColumn("_rank", F.row_number().over(latest_first)).where("_rank = 1").drop("_rank")


def _count_slots(rows: DataFrame, key: str, slots: int) -> dict[int, int]:
    return {slot: count for slot, count in rows.groupBy(_bucket(key, slots)).count().collect()}


def _thin_out(rows: DataFrame, key: str, unit: list[str], order: Column, counts: dict[int, int], slots: int,
              crowd: int) -> DataFrame:
    """Leave out older versions of keys that have very many, so that these never meet in one task.

    Such a key shows by a slot far fuller than the others. Only there every
    task picks the latest of its own rows before they are shuffled.
    """
    most = max(crowd, 4 * sum(counts.values()) // slots)
    crowded = [slot for slot, count in counts.items() if count > most]
    if not crowded:
        return rows
    among = _bucket(key, slots).isin(crowded)
    latest = rows.where(among).groupBy(*unit).agg(
        F.max(F.struct(order.alias("order"), F.struct(*rows.columns).alias("row"))).alias("_latest"))
    return rows.where(~among).unionByName(latest.select("_latest.row.*"))


def latest_versions(rows: DataFrame, key: str, order: Column, rows_per_task: int = ROWS_PER_BUCKET) -> DataFrame:
    """One row per key, as ``pick_latest`` chooses it; every row is shuffled once."""
    counts = _count_slots(rows, key, _SLOTS)
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                sum(counts.values()) // rows_per_task)
    thinned = _thin_out(rows, key, [key], order, counts, _SLOTS, rows_per_task)
    gathered = thinned.withColumn(_BUCKET, _bucket(key, tasks)).repartitionById(tasks, F.col(_BUCKET))
    return pick_latest(gathered, [_BUCKET, key], order).drop(_BUCKET)


class CurrentTable:
    """A current-version table at ``path`` keyed by ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 order: Column, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.table = VersionedTable(spark, path, schema)
        self.key = key
        self.order = order
        self.rows_per_bucket = rows_per_bucket

    def version(self) -> Version:
        """The table's latest version; its tag is the number of buckets."""
        return self.table.version()

    def current(self) -> DataFrame:
        return self.table.read(self.version()).drop(PART)

    @property
    def unit(self) -> list[str]:
        """Columns whose values together belong to one stored row."""
        return [self.key]

    def settle(self, rows: DataFrame, bucket: str) -> DataFrame:
        """The rows to keep out of stored and new ones; all rows of a ``bucket`` lie in one task."""
        return pick_latest(rows, [bucket, *self.unit], self.order)

    def merge(self, batch: DataFrame) -> None:
        """Upsert ``batch`` (rows with this table's columns) into the table.

        Stored and new rows are shuffled once, by bucket, and settled and
        written by the task that gathers them.
        """
        before = self.version()
        buckets = max(before.tag, 1)
        rows = batch.select(*self.table.schema.fieldNames())
        # Both are powers of two, so a slot lies within one bucket.
        slots = max(buckets, _SLOTS)
        counts = _count_slots(rows, self.key, slots)
        if not counts:
            return
        size = before.rows + sum(counts.values())
        touched = {str(slot % buckets) for slot in counts}
        if size > 2 * buckets * self.rows_per_bucket:
            # Too full: deal the whole table anew, with room to grow fourfold.
            while buckets * self.rows_per_bucket < 2 * size:
                buckets *= 2
            touched = {*before.parts, *map(str, range(buckets))}
        rows = _thin_out(rows, self.key, self.unit, self.order, counts, slots, self.rows_per_bucket)
        tasks = min(buckets, max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                                 size // ROWS_PER_BUCKET))
        gathered = (self.table.read(before, touched).drop(PART).unionByName(rows)
                    .withColumn(_BUCKET, _bucket(self.key, buckets)).repartitionById(tasks, F.col(_BUCKET)))
        settled = self.settle(gathered, _BUCKET).withColumn(PART, F.col(_BUCKET).cast("string"))
        self.table.replace(before, touched, settled, tag=buckets, gathered=True)

    def changes(self, since: int) -> DataFrame:
        """Rows of all buckets written after version ``since``: ``_sign`` 1 as they are now, -1 as they were.

        Rows that stayed the same appear with both signs, so sums over
        ``_sign`` tell exactly what changed.
        """
        now, then = self.version(), self.table.version(since)
        new = [part for part, entry in now.parts.items() if then.parts.get(part) != entry]
        old = [part for part, entry in then.parts.items() if now.parts.get(part) != entry]
        return self.table.read(now, new).withColumn("_sign", F.lit(1)).unionByName(
            self.table.read(then, old).withColumn("_sign", F.lit(-1))).drop(PART)
