"""Readers for the raw input tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``. Reading with the declared
schema keeps types stable and lets Catalyst prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.schemas import RAW_TABLES, struct


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table with its declared schema and column order."""
    columns = RAW_TABLES[name]
    df = spark.read.schema(struct(columns)).parquet(table_path(data_dir, name))
    return df.select(*[name for name, _ in columns])


# Where a row lies: the file and its position there.
PLACE = "_place"


def read_placed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table with the place of every row within the table.

    Neither cluster settings nor the folder that holds the table change it.
    """
    columns = RAW_TABLES[name]
    df = spark.read.schema(struct(columns)).parquet(table_path(data_dir, name))
    return df.select(*[name for name, _ in columns],
                     F.struct(F.substring_index("_metadata.file_path", f"/{name}.parquet", -1).alias("file"),
                              "_metadata.row_index").alias(PLACE))


class RawTables:
    """Lazy access to the raw inputs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
