"""Structured Streaming jobs over arrival files as they land.

Every stream reads a landing folder with the explicit raw schema and runs
with ``trigger(availableNow=True)``: it processes the files present, records
its progress in the checkpoint folder and stops; run it again when more files
land, or use a processing-time trigger to keep it running.

Repeated rows make exact de-duplication over the whole history necessary,
and Spark's built-in streaming ``dropDuplicates`` would keep every distinct
row in the state store. Instead each micro-batch goes through
``foreachBatch`` into Parquet tables whose partitions act as the state:

* a batch's new rows are found by grouping them with the stored rows of only
  the partitions the batch touches, then appended;
* derived tables are recomputed for the touched partitions from the stored
  rows and written with dynamic partition overwrite.

Both steps are idempotent, so a batch replayed after a failure (Spark
re-runs the last uncommitted batch on restart) leaves the same tables, and
the final result does not depend on the order in which files arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.functions.dates import file_date, sas_day_to_date
from starlane.operators.merge import CurrentTable
from starlane.plans import corrections
from starlane.schemas import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA
from starlane.session import ensure_checkpoint_dir, lean_writes, short_reads

RAW = [c for c, _ in ARRIVAL_COLUMNS]
LATE_AFTER_DAYS = 60
_STORED = "_stored"
# A file is read by few tasks however large it is, so none may grow without bound.
ROWS_PER_FILE = 1_000_000


def arrival_stream(spark: SparkSession, landing: str, file_format: str = "parquet",
                   files_per_batch: int = 16, options: dict[str, str] | None = None) -> DataFrame:
    """Raw arrival rows of the files landing in ``landing``, oldest files first."""
    opts = {"maxFilesPerTrigger": str(files_per_batch), "latestFirst": "false"}
    opts.update(options or {})
    return (spark.readStream.format(file_format).schema(ARRIVAL_SCHEMA).options(**opts)
            .load(landing).select(*RAW))


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        handler: Callable[[DataFrame, int], None]) -> None:
    """Process every file present now through ``handler``, then stop.

    Files are read in short pieces, since handlers collapse copies within each
    task and keep its distinct rows in memory for that.
    """
    ensure_checkpoint_dir(stream.sparkSession)
    with short_reads(stream.sparkSession):
        query = (stream.writeStream.foreachBatch(handler)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


class DistinctRowStore:
    """Distinct raw arrival rows seen so far, stored partitioned by ``partition_by``.

    ``partition_by`` maps partition column names to expressions over the raw
    columns; stored rows carry the raw columns plus any partition column that
    is not a raw column itself.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: dict[str, F.Column]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by

    def with_partitions(self, rows: DataFrame) -> DataFrame:
        extra = [e.alias(n) for n, e in self.partition_by.items() if n not in RAW]
        return rows.select(*RAW, *extra)

    def read(self, like: DataFrame) -> DataFrame:
        try:
            return self.spark.read.schema(like.schema).parquet(self.path)
        except AnalysisException:
            # Nothing stored yet.
            return self.spark.createDataFrame([], like.schema)

    def unseen(self, rows: DataFrame, touched: DataFrame) -> DataFrame:
        """The distinct ``rows`` that the ``touched`` partitions don't hold yet.

        Equal rows, stored or new, meet in one group, nulls being equal. So each
        row is shuffled once, and copies collapse before that: a row repeated
        many times never lands whole in one task.
        """
        stored = self.read(rows).join(F.broadcast(touched), touched.columns, "left_semi").select(*rows.columns)
        return (stored.withColumn(_STORED, F.lit(True)).unionByName(rows.withColumn(_STORED, F.lit(False)))
                .groupBy(*rows.columns).agg(F.max(_STORED).alias(_STORED)).where(~F.col(_STORED)).drop(_STORED))

    def add(self, batch: DataFrame) -> DataFrame:
        """Append the batch's rows not stored yet; return the batch's touched partitions.

        Every task appends its own rows, one file for each partition among them.
        """
        rows = self.with_partitions(batch)
        keys = list(self.partition_by)
        touched = rows.select(*keys).distinct()
        new = self.unseen(rows, touched)
        # Appended files stay invisible until the write commits, so the write
        # never reads rows of its own.
        with lean_writes(new.sparkSession):
            (new.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE)
             .partitionBy(*keys).parquet(self.path))
        return touched


def ingest_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  file_format: str = "parquet", files_per_batch: int = 16) -> DataFrame:
    """Ingest landing files into a data set holding each distinct raw row once.

    The data set is partitioned by i94yr and i94mon; returns it read back.
    """
    store = DistinctRowStore(spark, target, {"i94yr": F.col("i94yr"), "i94mon": F.col("i94mon")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.add(batch)

    run_until_caught_up(arrival_stream(spark, landing, file_format, files_per_batch),
                        checkpoint, handle)
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(target).select(*RAW)


def _daily_counts(rows: DataFrame) -> DataFrame:
    day = sas_day_to_date("arrdate")
    late = F.datediff(file_date("dtadfile"), day) > LATE_AFTER_DAYS
    return rows.groupBy(day.alias("arrival_day"), "i94port").agg(
        F.count(F.when(F.coalesce(late, F.lit(False)), 1)).alias("too_late"),
        F.count(F.when(~F.coalesce(late, F.lit(False)), 1)).alias("on_time"),
        F.first("_am").alias("_am"))


def daily_port_counts_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                             file_format: str = "parquet", files_per_batch: int = 16) -> DataFrame:
    """Arrivals per arrival day and port from a stream, identical rows counted once.

    Records filed more than 60 days after arrival count as too late. Counts
    are kept per arrival month: each batch recomputes the months it touches
    from the distinct rows stored so far.
    """
    arrival_month = F.trunc(sas_day_to_date("arrdate"), "month")
    store = DistinctRowStore(spark, f"{root}/rows", {"_am": arrival_month})
    counts_path = f"{root}/daily_port_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.add(batch)
        rows = spark.read.parquet(store.path).join(touched, "_am", "left_semi")
        (_daily_counts(rows).hint("rebalance", "_am").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_am").parquet(counts_path))

    run_until_caught_up(arrival_stream(spark, landing, file_format, files_per_batch),
                        checkpoint, handle)
    return spark.read.parquet(counts_path).select(
        "arrival_day", "i94port", F.col("on_time").cast("bigint"),
        F.col("too_late").cast("bigint"))


QUALITY_SCHEMA = T.StructType([
    T.StructField("dtadfile", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("missing_addr", T.LongType()), T.StructField("unknown_port", T.LongType()),
    T.StructField("missing_departure", T.LongType()), T.StructField("_epoch", T.LongType()),
])


def quality_monitor_stream(spark: SparkSession, landing: str, ports: DataFrame, root: str,
                           checkpoint: str, file_format: str = "parquet",
                           files_per_batch: int = 16) -> DataFrame:
    """Streaming quality figures per filing date: rows, missing address, unknown port,
    missing departure. Every row counts, repeats included.

    The running totals live in Spark's state store (one small row per filing
    date) and each batch's updated totals are upserted by filing date into a
    current table, so a replayed batch rewrites the same totals.
    """
    codes = ports.select(F.col("code").alias("i94port"), F.lit(True).alias("_known")).distinct()
    flagged = arrival_stream(spark, landing, file_format, files_per_batch) \
        .join(codes, "i94port", "left")
    totals = flagged.groupBy("dtadfile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("i94addr").isNull(), 1)).alias("missing_addr"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_port"),
        F.count(F.when(F.col("depdate").isNull(), 1)).alias("missing_departure"))
    table = CurrentTable(spark, f"{root}/quality", QUALITY_SCHEMA, "dtadfile", F.col("_epoch"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("_epoch", F.lit(batch_id).cast("long")))

    ensure_checkpoint_dir(spark)
    query = (totals.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.current().drop("_epoch")


def current_arrivals_stream(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            file_format: str = "parquet", files_per_batch: int = 16) -> DataFrame:
    """Streaming upsert keeping the current version of each arrival record."""
    table = corrections.current_arrivals_table(spark, f"{root}/current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.where(F.col(corrections.KEY).isNotNull()))

    run_until_caught_up(arrival_stream(spark, landing, file_format, files_per_batch),
                        checkpoint, handle)
    return table.current()
