"""Passages that recur, whole or slightly changed, across documents.

Paragraphs are lines of a text. Each gets a MinHash signature over its word
shingles; signatures are cut into bands, as many and as wide as it takes to
bring nearly all similar paragraphs together at least once. Paragraphs that
collide in a band are compared shingle by shingle, and of every component of
similar paragraphs the first stays and the others go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.linking import Sieve, compare_sets, rekeyed, similar_components
from starlane.llm.ngram_join import WORD_BYTES
from starlane.llm.text import LOWER, as_strings, mix, slices, text_bytes, windows, words_of
from starlane.session import stored, stored_meanwhile

SHINGLE_WORDS = 5
PERCENT = 80
LEAST_WORDS = 25
HASHES = 48
RECALL = 0.995
SLICE = 1 << 19
BLOCK = 1 << 12


def tune_bands(percent: int, hashes: int = HASHES, recall: float = RECALL) -> tuple[int, int]:
    """(bands, rows): the widest bands that still find pairs of the given similarity with ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = hashes // rows
        if 1 - (1 - (percent / 100) ** rows) ** bands >= recall:
            return bands, rows
    return hashes, 1


def _lowest(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest of all shingle hashes under each factor, block by block however long the line is."""
    return np.min([np.min(codes[first:first + BLOCK] * factors[:, None], axis=1)
                   for first in range(0, len(codes), BLOCK)], axis=0)


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines of the texts, the text each belongs to and its number there."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate([offsets, breaks + 1]))
    lines = pa.Array.from_buffers(pa.large_string(), len(edges) - 1,
                                  [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)])
    doc = np.searchsorted(offsets, edges[:-1], side="right") - 1
    return lines, doc, np.arange(len(doc)) - np.searchsorted(doc, doc)


def _paragraphs(texts: pa.Array, least: int, size: int):
    """Lines of ``least`` words or more: text, number, first word, words, shingle hashes (sorted, distinct) and digest."""
    lines, doc, number = _lines(texts)
    words = words_of(lines, WORD_BYTES)
    codes = windows(words.hashes, size)
    begin = words.bounds[np.searchsorted(doc, doc)]
    for i in np.flatnonzero(np.diff(words.bounds) >= max(least, size)).tolist():
        first, end = words.bounds[i], words.bounds[i + 1]
        own = words.hashes[first:end]
        yield int(doc[i]), int(number[i]), int(first - begin[i]), int(end - first), np.unique(codes[first:end - size + 1]), \
            hashlib.md5(own.tobytes()).digest()


def repeated_paragraphs(docs: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each paragraph that repeats another, with the place of the one that stays.

    Returns key, paragraph (its line number from 0), n_words, kept_key,
    kept_paragraph, and the numbers of both paragraphs' first words in their
    texts (first_word, kept_first_word). Paragraphs are alike if their sets of five-word shingles
    have a Jaccard similarity of ``percent`` or more; of a component the one in
    the document with the smallest key stays. Lines of fewer than
    ``least_words`` words, such as headings and list entries, are no passages
    and stay everywhere. Null and empty texts have no paragraphs.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    bands, width = tune_bands(percent)
    factors = mix(np.arange(1, bands * width + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, keys = as_strings(batch.column("text")), batch.column("key").to_pylist()
            for first, end in slices(column, SLICE):
                out = []
                for doc, number, begin, words, codes, digest in _paragraphs(column[first:end], least_words, SHINGLE_WORDS):
                    lowest = mix(_lowest(codes, factors)).reshape(bands, width)
                    tokens = windows(lowest.ravel(), width)[::width] + np.arange(bands, dtype=np.uint64)
                    out.append((keys[first + doc], number, begin, words, len(codes), digest, tokens.view(np.int64)))
                kinds = [pa.int64()] * 5 + [pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 7, kinds)],
                    names=["key", "paragraph", "first_word", "n_words", "n", "item", "tokens"])

    signatures = rows.mapInArrow(sign, "key bigint, paragraph bigint, first_word bigint, n_words bigint, n bigint, "
                                       "item binary, tokens array<bigint>")

    def alike(signed: DataFrame, pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
        places = signed.join(wanted, "item", "left_semi").groupBy("item").agg(F.min(F.struct("key", "paragraph")).alias("at"))
        wanted = stored(places.select("item", "at.key", "at.paragraph"), "wanted-paragraphs")
        sieve = spark.sparkContext.broadcast(Sieve(wanted, "key"))

        def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(sieve.value.passes(batch.column("place").to_numpy())))
                column, keys = as_strings(batch.column("text")), batch.column("key").to_pylist()
                for first, end in slices(column, SLICE):
                    out = [(keys[first + doc], number, codes.tobytes()) for doc, number, _, _, codes, _
                           in _paragraphs(column[first:end], least_words, SHINGLE_WORDS)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 3, [pa.int64(), pa.int64(), pa.binary()])],
                        names=["key", "paragraph", "hashes"])

        found = rows.select("key", "text", Sieve.place(F.col("key")).alias("place")) \
            .mapInArrow(prepare, "key bigint, paragraph bigint, hashes binary")
        sets = stored(found.join(wanted, ["key", "paragraph"]).select("item", "hashes").dropDuplicates(["item"]),
                      "paragraph-sets")
        return compare_sets(pairs, sets, percent)

    def enough(a, b):
        return F.when(F.least(a, b) * 100 >= F.greatest(a, b) * percent, F.lit(1))

    with stored_meanwhile(signatures, "paragraph-signatures") as signed:
        classes = signed.groupBy("item").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens"))
        labels = similar_components(classes, partial(alike, signed), enough)
        placed = stored(signed.select("key", "paragraph", "first_word", "n_words", "item")
                        .join(labels.withColumnRenamed("node", "item"), "item", "left")
                        .select("key", "paragraph", "first_word", "n_words", F.coalesce("component", "item").alias("component")),
                        "paragraph-components")
    kept = placed.groupBy("component").agg(F.min(F.struct("key", "paragraph", "first_word")).alias("kept"), F.count(F.lit(1)).alias("size"))
    return (placed.join(kept.where("size > 1").select(rekeyed("component").alias("component"), "kept"), "component")
            .where(F.struct("key", "paragraph", "first_word") != F.col("kept"))
            .select("key", "paragraph", "n_words", F.col("kept.key").alias("kept_key"),
                    F.col("kept.paragraph").alias("kept_paragraph"), "first_word",
                    F.col("kept.first_word").alias("kept_first_word")))


def remove_repeated_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, without the paragraphs that repeat another."""
    gone = repeated_paragraphs(docs, key=key, text=text).groupBy(F.col("key").alias(key)).agg(
        F.collect_set("paragraph").alias("_gone"))
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(line.alias("line"), i.alias("i"))),
                     lambda x: ~F.array_contains("_gone", x["i"].cast("bigint")))
    cut = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(F.transform(lines, lambda x: x["line"]), "\n"))
    return docs.join(gone, key, "left").select(*[cut.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
