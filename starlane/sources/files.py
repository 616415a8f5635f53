"""Parquet sinks and the restart-safe ingest of raw arrival files.

``publish_partitioned`` overwrites a folder partitioned by file year and
month with a chosen codec. ``ingest_arrival_files`` turns a landing folder of
raw arrival files into one Parquet data set with Structured Streaming's file
source: the stream's checkpoint records which files were published, so a
stopped job started again reads only files it has not published yet, and the
file sink's commit log keeps half-written output invisible to readers.
"""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from starlane.schemas import ARRIVAL_COLUMNS, ARRIVAL_SCHEMA

CODECS = ("none", "snappy", "zstd", "gzip", "lz4")
PARTITION_COLUMNS = ("i94yr", "i94mon")


def _norm(path: str) -> str:
    """Comparable form of a path or URI (local paths lose their ``file:`` scheme)."""
    uri = urlparse(path)
    if uri.scheme in ("", "file"):
        return posixpath.normpath("/" + uri.path.lstrip("/")) if uri.path.startswith("/") \
            else posixpath.normpath(uri.path)
    return f"{uri.scheme}://{uri.netloc}{posixpath.normpath(uri.path or '/')}"


def publish_partitioned(df: DataFrame, target: str, codec: str = "snappy",
                        partition_by: tuple[str, ...] = PARTITION_COLUMNS,
                        sources: list[str] | None = None) -> DataFrame:
    """Overwrite ``target`` with ``df`` partitioned by ``partition_by``; return it read back.

    Refuses to write into a folder the DataFrame reads from, since an
    overwrite would delete its own input. ``sources`` names the folders or
    files ``df`` reads; without it the DataFrame's input files are listed.
    """
    if codec not in CODECS:
        raise ValueError(f"unknown codec {codec!r}; use one of {', '.join(CODECS)}")
    out = _norm(target)
    for f in (sources if sources is not None else df.inputFiles()):
        src = _norm(f)
        if src == out or src.startswith(out + "/") or out.startswith(src + "/"):
            raise ValueError(f"refusing to overwrite {target}: the data is read from it")
    # Rebalancing by the partition columns lets adaptive execution write a few
    # well-sized files per partition instead of one per task and partition.
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("compression", codec)
     .partitionBy(*partition_by).parquet(target))
    back = df.sparkSession.read.parquet(target)
    return back.select(*[back[c].cast(df.schema[c].dataType).alias(c) for c in df.columns])


def ingest_arrival_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         file_format: str = "csv", options: dict[str, str] | None = None,
                         files_per_batch: int = 16) -> DataFrame:
    """Publish every not-yet-published raw arrival file in ``landing`` under ``target``.

    Files are read with the explicit 28-column raw schema (no inference, so
    flight numbers keep leading zeros; empty text becomes null) and written
    partitioned by i94yr and i94mon. Runs until the files present now are
    published, then stops; call it again when new files land.
    """
    opts = {"header": "true", "mode": "FAILFAST", "maxFilesPerTrigger": str(files_per_batch)}
    opts.update(options or {})
    stream = (spark.readStream.format(file_format).schema(ARRIVAL_SCHEMA).options(**opts)
              .load(landing))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .partitionBy(*PARTITION_COLUMNS).trigger(availableNow=True).start(target))
    query.awaitTermination()
    back = spark.read.schema(ARRIVAL_SCHEMA).parquet(target)
    return back.select(*[c for c, _ in ARRIVAL_COLUMNS])
