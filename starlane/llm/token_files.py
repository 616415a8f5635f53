"""Tokenised corpora as flat binary files that training jobs map into memory.

A corpus is a folder of parts in ascending order of the document key. A part
has three little-endian files: ``.ids`` (all token ids one after another,
unsigned 16-bit where the vocabulary allows it, else 32-bit), ``.ends``
(unsigned 64-bit: ids in the part up to the end of each document) and
``.keys`` (signed 64-bit document keys; a null key is the smallest value). The
Parquet table ``parts`` lists the files with their numbers of documents and
ids; running sums over it give each part's place in the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlane.llm.encoding import Encoder
from starlane.llm.storage import locate, read_array
from starlane.llm.text import as_strings, slices

NO_KEY = -2 ** 63
READ_IDS = 1 << 20


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every document and write the corpus to the new folder ``folder``.

    Each text is encoded whole, followed by ``end_id``; a null text counts as
    empty. Documents with equal keys are ordered by text. A task that is
    repeated writes new files, and only the files of the finished attempt are
    listed.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = (rows.repartitionByRange(parts, F.asc_nulls_first("key"), F.xxhash64("text"))
               .sortWithinPartitions(F.asc_nulls_first("key"), F.xxhash64("text"), "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, end_id)
        kind = "<u2" if max(encoder.size, end_id + 1) <= 2 ** 16 else "<u4"
        store, root = locate(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        documents = total = 0
        with (store.open_output_stream(f"{root}/{name}.ids") as ids_file,
              store.open_output_stream(f"{root}/{name}.ends") as ends_file,
              store.open_output_stream(f"{root}/{name}.keys") as keys_file):
            for batch in batches:
                texts = as_strings(batch.column(1))
                keys = batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
                for first, end in slices(texts):
                    encoded = encoder.encode(texts[first:end].to_pylist())
                    ends = total + np.cumsum([len(e) // 4 for e in encoded])
                    ids_file.write(np.frombuffer(b"".join(encoded), dtype="<u4").astype(kind).tobytes())
                    ends_file.write(ends.astype("<u8").tobytes())
                    keys_file.write(keys[first:end].astype("<i8").tobytes())
                    documents, total = documents + end - first, int(ends[-1])
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "kind": [kind],
                                          "documents": [documents], "ids": [total]})

    (ordered.mapInArrow(write, "part bigint, name string, kind string, documents bigint, ids bigint")
     .write.parquet(f"{folder}/parts"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a corpus, read from its files.

    Returns key, start (ids of all documents before it), n_tokens and ids
    (little-endian unsigned 32-bit integers).
    """
    parts = spark.read.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select("name", "kind", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = locate(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{row['name']}"
                ids = read_array(store, f"{path}.ids", row["kind"])
                ends = read_array(store, f"{path}.ends", "<u8").astype(np.int64)
                keys = read_array(store, f"{path}.keys", "<i8")
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                first = 0
                while first < len(ends):
                    end = max(first + 1, int(np.searchsorted(ends, starts[first] + READ_IDS, side="right")))
                    own = ids[starts[first]:ends[end - 1]].astype("<u4")
                    offsets = np.append(starts[first:end], ends[end - 1]) - starts[first]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[first:end], mask=keys[first:end] == NO_KEY),
                        pa.array(row["base"] + starts[first:end]),
                        pa.array(ends[first:end] - starts[first:end]),
                        pa.Array.from_buffers(pa.binary(), end - first,
                                              [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(own)]),
                    ], names=["key", "start", "n_tokens", "ids"])
                    first = end

    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(count).mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids binary")
