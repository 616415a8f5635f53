"""Distributed ingest of SAS data files (SAS7BDAT or XPORT).

Spark lists the files (the ``binaryFile`` source reads only paths and sizes
when the content column is not selected), spreads them so that each file is
decoded by its own task, and decodes them in chunks with pandas inside
``mapInPandas``: a task never holds more than one chunk of one file. Every
file becomes rows of the declared schema; SAS blanks become nulls and numeric
missing values become nulls.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.schemas import ARRIVAL_SCHEMA

SAS_FORMATS = {"sas7bdat": "*.sas7bdat", "xport": "*.xpt"}


def _local_path(uri: str) -> str:
    parsed = urlparse(uri)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"SAS files are decoded from a mounted file system; got {uri}")
    return unquote(parsed.path)


def _decoder(schema: T.StructType, file_format: str, encoding: str, chunk_rows: int):
    names = schema.fieldNames()
    numeric = {f.name for f in schema.fields
               if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.LongType,
                                          T.IntegerType))}

    def conform(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.rename(columns={c: c.lower() for c in chunk.columns})
        out = {}
        for name in names:
            col = chunk[name] if name in chunk.columns else pd.Series([None] * len(chunk))
            if name in numeric:
                out[name] = pd.to_numeric(col, errors="coerce").astype("float64")
            else:
                text = col.map(lambda v: v.decode(encoding) if isinstance(v, bytes) else v)
                text = text.map(lambda v: None if v is None or (isinstance(v, float) and v != v)
                                else str(v).rstrip())
                out[name] = text.map(lambda v: None if v == "" else v).astype(object)
        return pd.DataFrame(out, columns=names)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["path"]:
                reader = pd.read_sas(_local_path(uri), format=file_format,
                                     encoding=encoding, chunksize=chunk_rows)
                with reader:
                    for chunk in reader:
                        yield conform(chunk)

    return decode


def read_sas_files(spark: SparkSession, folder: str, file_format: str = "sas7bdat",
                   schema: T.StructType = ARRIVAL_SCHEMA, encoding: str = "latin-1",
                   chunk_rows: int = 100_000) -> DataFrame:
    """Rows of every SAS file under ``folder``, with ``schema``.

    Each file is decoded by one task, in chunks of ``chunk_rows`` rows.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", SAS_FORMATS[file_format])
             .option("recursiveFileLookup", "true")
             .load(folder).select("path"))
    n = files.count()
    spread = files.repartition(max(n, 1), F.col("path"))
    return spread.mapInPandas(_decoder(schema, file_format, encoding, chunk_rows), schema)
