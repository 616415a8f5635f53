"""Tables whose parts are replaced all at once, by switching a manifest last.

Data files are written to a new folder for each version and never changed. The
manifest lists which folder holds each part of the table; a version exists
from the moment its manifest file appears. Readers see a version as a whole,
a job that stops while it writes leaves the version before, and what changed
between two versions can be read from the files of both.

Parts are chosen so that a write touches few of them: hash buckets of a key,
or calendar days. One writer at a time is assumed. Folders of old versions
stay until they are removed by whoever no longer needs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.session import lean_writes

PART = "_part"
_LOAD = "_load"
_MANIFEST = "version bigint, tag bigint, part string, load string, rows bigint"


@dataclass(frozen=True)
class Version:
    """One state of a table: for each part its folder and rows, and a number its writer gave it."""

    number: int = 0
    tag: int = 0
    parts: dict[str, tuple[str, int]] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())


class VersionedTable:
    """A table of ``schema`` under ``path``, stored in parts."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def version(self, number: int | None = None) -> Version:
        """The latest version, or an earlier one; number 0 is the table before its first write."""
        try:
            manifest = self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifest")
        except AnalysisException:
            return Version()
        if number is None:
            number = manifest.agg(F.max("version")).first()[0] or 0
        entries = manifest.where(F.col("version") == number).collect()
        return Version(number, entries[0]["tag"] if entries else 0,
                       {e["part"]: (e["load"], e["rows"]) for e in entries if e["part"] is not None})

    def read(self, version: Version, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of a version, or of some of its parts, with the column ``_part``."""
        wanted = version.parts if parts is None else [p for p in parts if p in version.parts]
        folders = [f"{self.path}/data/{_LOAD}={version.parts[p][0]}/{PART}={p}" for p in wanted]
        stored = T.StructType(self.schema.fields + [T.StructField(_LOAD, T.StringType()),
                                                    T.StructField(PART, T.StringType())])
        if not folders:
            return self.spark.createDataFrame([], stored).drop(_LOAD)
        return self.spark.read.schema(stored).option("basePath", f"{self.path}/data").parquet(*folders).drop(_LOAD)

    def replace(self, before: Version, parts: Iterable[str], rows: DataFrame, tag: int = 0,
                gathered: bool = False) -> Version:
        """Write ``rows`` (with ``_part``) in place of the given parts of ``before``; other parts keep their files.

        ``gathered`` says that all rows of a part lie in one task already.
        """
        load = uuid.uuid4().hex
        folder = f"{self.path}/data/{_LOAD}={load}"
        gone = set(parts)
        rows = rows.select(*self.schema.fieldNames(), PART)
        if not gathered:
            # One file for each part. Many small parts are shared out among tasks, since each costs a file's time.
            tasks = min(max(len(gone), 1), int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            rows = rows.repartition(tasks, PART)
        with lean_writes(self.spark):
            rows.write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(f"{PART} string").parquet(folder).groupBy(PART).count().collect()
        kept = {part: entry for part, entry in before.parts.items() if part not in gone}
        after = Version(before.number + 1, tag, kept | {part: (load, count) for part, count in written})
        entries = [(after.number, tag, part, *entry) for part, entry in after.parts.items()]
        # One small file, so the new version appears whole or not at all.
        (self.spark.createDataFrame([(after.number, tag, None, None, None), *entries], _MANIFEST)
         .coalesce(1).write.mode("append").parquet(f"{self.path}/manifest"))
        return after
