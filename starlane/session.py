"""Session helpers and the shared scratch area.

Jobs that persist intermediate results (staging tables, published Parquet,
stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes a job's materialised data with it. A session without
that setting gets a private folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
SPLIT_KEY = "spark.sql.files.maxPartitionBytes"
SHORT_SPLIT = "16m"

_lock = threading.Lock()
# For each changed setting how many blocks want it and its value before.
_changed: dict[str, tuple[int, str | None]] = {}


def build_session(master: str | None = None, app_name: str = "starlane",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffles coalesce and skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one in local mode."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starlane-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared scratch folder once and return it read back.

    Later steps then start from the files: nothing is computed twice, a lost
    executor costs no more than its running tasks, and the planner knows the
    size of what it joins. The shuffle files behind the result are of no more
    use then and are removed at once, so a job of many steps does not fill the
    executors' disks.
    """
    return _written(df, run_folder(df.sparkSession, label))


def _written(df: DataFrame, folder: str) -> DataFrame:
    with lean_writes(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Hold session settings inside the block. Blocks of several threads may overlap."""
    with _lock:
        for key, value in wanted.items():
            users, before = _changed.get(key, (0, None))
            _changed[key] = (users + 1, before if users else spark.conf.get(key, None))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key in wanted:
                users, before = _changed.pop(key)
                if users > 1:
                    _changed[key] = (users - 1, before)
                elif before is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, before)


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Writes inside the block free their shuffle files at once and keep a few output files open.

    A task that writes into a handful of partition folders then need not sort
    its rows by folder first.
    """
    with _settings(spark, {SHUFFLE_CLEANUP_KEY: "true", OPEN_FILES_KEY: "16"}):
        yield


@contextmanager
def short_reads(spark: SparkSession) -> Iterator[None]:
    """Tasks inside the block read 16 MB of files each, for steps that keep a task's rows in memory."""
    with _settings(spark, {SPLIT_KEY: SHORT_SPLIT}):
        yield


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is removed when the block ends.

    Whatever is derived from it must be stored before that.
    """
    spark = df.sparkSession
    folder = run_folder(spark, label)
    try:
        yield _written(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared target and return it."""
    root = scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
