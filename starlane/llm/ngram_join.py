"""Near-duplicate documents by an exact similarity join on word n-grams.

A document is the set of its distinct shingles. Two similar sets must share
some of their rarest shingles, so only these prefixes are indexed. Documents
with equal sets become one class, and classes with equal prefix and size one
group; groups are paired through the index, and only the members of surviving
pairs are expanded and compared shingle by shingle.

Rarity comes from a table of counters of fixed size that covers the whole
corpus. It only orders the shingles: any order gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlane.llm.keys import with_row_keys
from starlane.llm.linking import Sieve, compare_sets, rekeyed, similar_components
from starlane.llm.text import as_strings, byte_class, slices, windows, words_of
from starlane.session import stored

SHINGLE_WORDS = 5
PERCENT = 80
COUNTERS = 1 << 23
CHUNK = 1 << 18
WORD_BYTES = ~byte_class((0x09, 0x0D), (0x20, 0x20))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    words = words_of(texts, WORD_BYTES)
    codes = windows(words.hashes, size)
    return [np.unique(codes[first:end - size + 1]) if end - first >= size
            else windows(words.hashes[first:end], int(end - first)) if end > first else codes[:0]
            for first, end in zip(words.bounds[:-1], words.bounds[1:])]


def _rarity(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of the corpus fall on each counter (held at the largest 16-bit value)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            column = as_strings(batch.column(0))
            for first, end in slices(column):
                places, times = np.unique(np.concatenate(shingle_sets(column[first:end], size))
                                          & np.uint64(COUNTERS - 1), return_counts=True)
                counts[places.astype(np.int64)] += times.astype(np.uint32)
        for chunk in range(COUNTERS // CHUNK):
            own = counts[chunk * CHUNK:(chunk + 1) * CHUNK]
            if own.any():
                yield pa.RecordBatch.from_pydict({
                    "chunk": [chunk], "counts": [own.astype(np.min_scalar_type(int(own.max()))).tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                total = sums.setdefault(chunk, np.zeros(CHUNK, dtype=np.uint64))
                total += np.frombuffer(counts, dtype=f"<u{len(counts) // CHUNK}")
        for chunk, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "chunk": [chunk], "counts": [np.minimum(total, 65535).astype("<u2").tobytes()]})

    kind = "chunk bigint, counts binary"
    rarity = np.zeros(COUNTERS, dtype=np.uint16)
    for chunk, counts in texts.mapInArrow(count, kind).repartition(COUNTERS // CHUNK, "chunk").mapInArrow(add, kind).collect():
        rarity[chunk * CHUNK:(chunk + 1) * CHUNK] = np.frombuffer(counts, dtype="<u2")
    return rarity


def _least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Shingles that sets of sizes ``a`` and ``b`` have in common if they are similar."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def _prefix_overlap(percent: int):
    """Prefix shingles that two similar sets share at least; null if their sizes differ too much.

    Of a set's shingles all but the overlap may be foreign to the other set, so
    the first shared ones cannot lie further back than that many places.
    """
    def enough(a: Column, b: Column) -> Column:
        inside = lambda n: _least_overlap(a, b, percent) - F.ceil(n * percent / 100 - 1e-9) + 1
        return F.when(F.least(a, b) * 100 >= F.greatest(a, b) * percent, F.least(inside(a), inside(b)))
    return enough


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(key, n_shingles, component) for every document.

    Documents whose sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more are linked; the component is the smallest key that
    links lead to. Words are runs without white space, A-Z in lower case. A
    text that is null or has no word has no shingles and no links. Keys must
    be distinct.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("item"), F.col(text).alias("text"))
    rarity = spark.sparkContext.broadcast(_rarity(rows.select("text"), size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_strings(batch.column("text"))
            for first, end in slices(column):
                sets = shingle_sets(column[first:end], size)
                prefixes = []
                for own in sets:
                    rank = (rarity.value[own & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(48)) \
                        | (own >> np.uint64(16))
                    length = len(own) - -(-len(own) * percent // 100) + 1 if len(own) else 0
                    prefixes.append(own[np.argsort(rank, kind="stable")[:length]].view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column("item").slice(first, end - first), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64()))], names=["item", "n", "digest", "prefix"])

    described = stored(rows.mapInArrow(describe, "item bigint, n bigint, digest binary, prefix array<bigint>"),
                       "shingle-prefixes")
    some = described.where("n > 0")
    classes = some.groupBy("digest").agg(F.min("item").alias("class"), F.first("n").alias("n"),
                                         F.first("prefix").alias("prefix"))
    members = stored(classes.select("digest", "class", "n", "prefix", F.xxhash64("n", "prefix").alias("group")), "classes")
    groups = members.groupBy("group").agg(F.min("class").alias("item"), F.count(F.lit(1)).alias("size"),
                                          F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    crowd = stored(members.join(groups.where("size > 1").select(rekeyed("group").alias("group"), "item"), "group")
                   .where("item < class").select("item", "class", "n", "prefix"), "group-members")

    def sets_of(wanted: DataFrame) -> DataFrame:
        sieve = spark.sparkContext.broadcast(Sieve(wanted, "item"))

        def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.array(sieve.value.passes(batch.column("place").to_numpy())))
                column = as_strings(batch.column("text"))
                for first, end in slices(column):
                    yield pa.RecordBatch.from_arrays([
                        batch.column("item").slice(first, end - first),
                        pa.array([s.tobytes() for s in shingle_sets(column[first:end], size)], pa.binary())],
                        names=["item", "hashes"])

        found = rows.select("item", "text", Sieve.place(F.col("item")).alias("place")) \
            .mapInArrow(prepare, "item bigint, hashes binary")
        return stored(found.join(wanted, "item", "left_semi"), "shingle-sets")

    def compare(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
        return compare_sets(pairs, sets_of(wanted), percent)

    # Members that are alike their group's first go with it; the others are indexed on their own.
    within = stored(compare(crowd.select(F.col("item").alias("a"), F.col("class").alias("b"))), "group-links")
    alone = crowd.join(within.select(F.col("b").alias("class")), "class", "left_anti")
    index = groups.select("item", "n", F.col("prefix").alias("tokens")).unionByName(
        alone.select(F.col("class").alias("item"), "n", F.col("prefix").alias("tokens")))
    expanded = within.select(F.col("a").alias("item"), F.col("b").alias("class")).unionByName(
        within.select(F.col("a").alias("item"), F.col("a").alias("class")).distinct())

    def alike(pairs: DataFrame) -> DataFrame:
        """Expand pairs of groups to pairs of their members and compare those."""
        for side in ("a", "b"):
            own = expanded.select(F.col("item").alias(side), "class")
            pairs = pairs.join(own, side, "left").withColumn(side, F.coalesce("class", side)).drop("class")
        return compare(pairs)

    def possible(a: Column, b: Column, overlap: Column) -> Column:
        return (a + b) * percent <= overlap * (100 + percent)

    labels = similar_components(index, alike, _prefix_overlap(percent), within, possible).withColumnRenamed("node", "class")
    placed = members.select("digest", "class").join(labels, "class", "left") \
        .select(rekeyed("digest").alias("digest"), F.coalesce("component", "class").alias("component"))
    return described.select("item", "n", "digest").join(placed, "digest", "left").select(
        F.col("item").alias("key"), F.col("n").alias("n_shingles"), F.coalesce("component", "item").alias("component"))


def drop_similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """One document of every component, the one with the smallest key, with all its columns.

    Keys may repeat or be null; nulls count as smallest.
    """
    rows, row = with_row_keys(docs, key, text)
    dropped = similar_documents(rows, size, percent, row, text).where("key > component").select(F.col("key").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)
