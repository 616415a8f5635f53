"""Removal of benchmark passages from training documents.

Windows of consecutive benchmark words are hashed into a table that every task
holds; documents are scanned window by window against it, and each hit is
verified word by word. The table covers one block of the benchmark of a fixed
size at a time, so what is broadcast is bounded; a larger benchmark takes
further passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlane.llm.text import as_strings, byte_class, slices, windows, words_of
from starlane.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
# Digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_SIEVE = np.uint64((1 << 20) - 1)


@dataclass
class WindowTable:
    """Benchmark windows by hash: their words and the items that hold them."""

    size: int
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = field(default_factory=dict)
    sieve: np.ndarray = field(default_factory=lambda: np.zeros(int(_SIEVE) + 1, dtype=bool))
    lengths: set[int] = field(default_factory=set)

    def add(self, items: list[tuple[str | None, str | None]]) -> None:
        words = words_of(as_strings(pa.array([text for _, text in items], pa.string())), WORD_BYTES)
        for i, (name, _) in enumerate(items):
            first, end = int(words.bounds[i]), int(words.bounds[i + 1])
            length = min(self.size, end - first)
            if not length:
                continue
            self.lengths.add(length)
            for at, code in enumerate(windows(words.hashes[first:end], length).tolist(), first):
                known = self.windows.setdefault(code, {}).setdefault(words.text(at, length), set())
                if name is not None:
                    known.add(name)
                self.sieve[code & int(_SIEVE)] = True


def _scan(table: WindowTable, texts: pa.Array, covered: list[list[dict]], items: list[list[str]]):
    """Hits of one slice of documents, added to those of earlier passes."""
    words = words_of(texts, WORD_BYTES)
    depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
    found = [set(names) for names in items]
    for doc, spans in enumerate(covered):
        for span in spans:
            depth[words.bounds[doc] + span["word"]] += 1
            depth[words.bounds[doc] + span["word"] + span["words"]] -= 1
    for length in sorted(table.lengths):
        codes = windows(words.hashes, length)
        for at in np.flatnonzero(table.sieve[codes & _SIEVE]).tolist():
            known = table.windows.get(int(codes[at]))
            if known is None:
                continue
            doc = int(np.searchsorted(words.bounds, at, side="right")) - 1
            names = known.get(words.text(at, length))
            if names is None or at + length > words.bounds[doc + 1]:
                continue
            depth[at] += 1
            depth[at + length] -= 1
            found[doc] |= names
    hit = np.cumsum(depth)[:-1] > 0
    counts = np.diff(words.bounds)
    spans = []
    offsets = np.concatenate([[0], np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))])
    for doc, (first, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        own = np.flatnonzero(np.diff(np.concatenate([[0], hit[first:end], [0]]).astype(np.int8)))
        spans.append([{"word": int(a), "words": int(b - a), "byte": int(words.starts[first + a] - offsets[doc]),
                       "bytes": int(words.ends[first + b - 1] - words.starts[first + a])}
                      for a, b in zip(own[::2], own[1::2])])
    return counts, spans, [sorted(names) for names in found]


SPANS = "array<struct<word:int,words:int,byte:int,bytes:int>>"


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", size: int = WINDOW_WORDS, keep_text: bool = True) -> DataFrame:
    """Add what each document shares with benchmark items to its row.

    A window is ``size`` consecutive words of an item, or the whole item if it
    has fewer. Adds n_words, spans (runs of words inside any occurrence of a
    window: first word, words, first byte, bytes) and items (their ids as
    sorted text); columns of these names are replaced. A null or empty text has
    no words; an item without an id marks words but is not listed; an empty
    benchmark marks nothing.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("n_words", "spans", "items") and (keep_text or c != text)]
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text).alias("text"),
                        F.lit(0).cast("bigint").alias("n_words"), F.array().cast(SPANS).alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in frame.schema])
    tests = benchmark.select(F.col(item).cast("string"), F.col(item_text)).where(F.col(item_text).isNotNull())
    length = tests.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = max(1, -(-length // BLOCK_BYTES))
    for block in range(blocks):
        table = WindowTable(size)
        table.add([tuple(r) for r in tests.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == block).collect()])
        shared = spark.sparkContext.broadcast(table)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = as_strings(batch.column("text"))
                for first, end in slices(texts):
                    own = batch.slice(first, end - first)
                    counts, spans, items = _scan(shared.value, texts[first:end], own.column("spans").to_pylist(),
                                                 own.column("items").to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [own.column("row"), own.column("text"), pa.array(counts),
                         pa.array(spans, batch.schema.field("spans").type),
                         pa.array(items, batch.schema.field("items").type)], names=batch.schema.names)

        if block:
            ensure_checkpoint_dir(spark)
            frame = frame.checkpoint()
        frame = frame.mapInArrow(scan, schema)
    return frame.select("row.*", "n_words", "spans", "items")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Documents that share no window with the benchmark, with their columns as they were."""
    found = find_contamination(docs, benchmark, text)
    return found.where(F.size("spans") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def remove_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with every contaminated span cut out of the text."""
    found = find_contamination(docs, benchmark, text)
    raw = F.col(text).cast("binary")
    ends = F.transform("spans", lambda s: s["byte"] + s["bytes"])
    starts = F.concat(F.transform("spans", lambda s: s["byte"]), F.array(F.octet_length(text)))
    pieces = F.transform(F.concat(F.array(F.lit(0)), ends), lambda begin, i: F.substring(
        raw, begin + 1, F.get(starts, i) - begin).cast("string"))
    cut = F.when(F.size("spans") > 0, F.array_join(pieces, "")).otherwise(F.col(text))
    return found.select(*[cut.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
