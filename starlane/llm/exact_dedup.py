"""Exact duplicate texts over a whole corpus.

Partitions send the sorted fingerprints of their texts to owners in compressed
lists and get bitmaps back that mark the fingerprints seen elsewhere. Only
texts so marked are shuffled, and grouping them by their bytes decides what is
equal. Copies are combined before the shuffle, so a text that makes up a third
of the corpus costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.exchange import Keys, answered_blocks, ask_owners, blocks, owners_for
from starlane.llm.keys import with_row_keys
from starlane.llm.text import LOWER
from starlane.session import run_folder

OWNER_CHARS = 64 << 20
_LOWER = LOWER.tobytes()


def _normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(_LOWER)


def _fingerprints(block: list) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(_normalised(text)) for _, text in block], dtype=np.uint64)


def _sent(block: list) -> Keys:
    return np.unique(_fingerprints(block), return_counts=True)


def _seen_elsewhere(lists: list[Keys]) -> list[bytes]:
    """For each list a bitmap of the keys that other lists hold too."""
    keys, times = np.unique(np.concatenate([k for k, _ in lists]), return_counts=True)
    shared = keys[times > 1]
    return [np.packbits(np.isin(k, shared, assume_unique=True)).tobytes() for k, _ in lists]


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents have equal texts, ignoring the case of A-Z; one row per document.

    Returns key, keep (the largest key of the document's group), group_size and
    text_sha256 (of the text in lower case). A null text equals an empty one.
    Null keys count as smallest; rows with equal text and key share their row's fate.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint"), F.col(text)).rdd
    answers = run_folder(spark, "duplicate-bitmaps")
    ask_owners(spark, rows, lambda part, own: map(_sent, blocks(own)), _seen_elsewhere, answers,
               owners_for(docs, text, OWNER_CHARS))

    def judge(part: int, own: Iterator) -> Iterator[tuple]:
        for block, bitmaps in answered_blocks(part, own, answers):
            prints = _fingerprints(block)
            _, at, counts = np.unique(prints, return_inverse=True, return_counts=True)
            marked = np.concatenate([np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=n)
                                     for n, bits in bitmaps]).astype(bool) | (counts > 1)
            for (name, value), suspect in zip(block, marked[at].tolist()):
                plain = _normalised(value)
                yield name, hashlib.sha256(plain).hexdigest(), plain if suspect else None

    judged = run_folder(spark, "judged-texts")
    spark.createDataFrame(rows.mapPartitionsWithIndex(judge), "key bigint, text_sha256 string, suspect binary",
                          verifySchema=False).write.parquet(judged)
    found = spark.read.parquet(judged)
    groups = (found.where("suspect is not null").groupBy("suspect")
              .agg(F.max("key").alias("keep"), F.count(F.lit(1)).alias("group_size"),
                   F.first("text_sha256").alias("text_sha256")).drop("suspect"))
    single = found.where("suspect is null").select("key", F.col("key").alias("keep"),
                                                   F.lit(1).cast("bigint").alias("group_size"), "text_sha256")
    several = found.where("suspect is not null").select("key", "text_sha256").join(groups, "text_sha256")
    return single.unionByName(several)


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay: of equal texts one row with the largest key, with all its columns.

    Keys may repeat or be null; nulls count as smallest.
    """
    rows, row = with_row_keys(docs, key, text)
    dropped = exact_duplicates(rows, row, text).where("key < keep").select(F.col("key").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
