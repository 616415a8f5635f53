"""Passages of words that stand in a corpus more than once, wherever they begin and end.

Lines play no part here. Of every stretch of ``least_words`` words one short
seed is chosen by its content, so equal passages have equal seeds. Each seed
leads to the first place where it stands; the words around both places are then
compared one by one, which gives the passage its true ends. On request, a few changed,
added or missing words do not end a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlane.llm.linking import rekeyed
from starlane.llm.ngram_join import WORD_BYTES
from starlane.llm.text import as_strings, slices, windows, words_of
from starlane.session import stored, stored_meanwhile

LEAST_WORDS = 25
SEED_WORDS = 16
CHANGED_WORDS = 5
SLICE = 1 << 19
PIECES_AT_ONCE = 200
SPAN = "key bigint, first_word bigint, n_words bigint, kept_key bigint, kept_first_word bigint"


def _seeds(texts: pa.Array, least: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and hash of the seeds: the smallest hash in every stretch of ``least`` words."""
    words = words_of(texts, WORD_BYTES)
    count = len(words.hashes) - least + 1
    if count < 1:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    codes = windows(words.hashes, size)
    doc = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    lowest = np.lib.stride_tricks.sliding_window_view(codes, least - size + 1).argmin(axis=1) + np.arange(count)
    at = np.unique(lowest[doc[:count] == doc[least - 1:]])
    return doc[at], at - words.bounds[doc[at]], codes[at]


def _equal_runs(x: np.ndarray, y: np.ndarray, changed: int) -> Iterator[tuple[int, int]]:
    """(first, end) of the runs where both arrays agree, up to ``changed`` places in a row aside.

    Between two changes there must be more equal places than changed ones may be.
    """
    edges = np.flatnonzero(np.diff((x == y).astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] > changed]
    if len(edges):
        apart = edges[1:, 0] - edges[:-1, 1] > changed
        yield from zip(edges[np.append(True, apart), 0].tolist(), edges[np.append(apart, True), 1].tolist())


def join_spans(spans: DataFrame, changed: int | None = None) -> DataFrame:
    """Spans of a text that touch or overlap and repeat the same text, as one.

    With ``changed``, up to so many words may lie between two spans, and their
    distance may differ by as many words in the text they repeat.
    """
    own = Window.partitionBy("key", "kept_key").orderBy("first_word", "n_words", "kept_first_word")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    end, shift = F.col("first_word") + F.col("n_words"), F.col("first_word") - F.col("kept_first_word")
    if changed is None:
        begins = F.col("first_word") > F.max(end).over(before)
    else:
        begins = ((F.col("first_word") > F.lag(end).over(own) + changed)
                  | (F.abs(shift - F.lag(shift).over(own)) > changed))
    return (spans.withColumn("begins", F.coalesce(begins, F.lit(True)).cast("int"))
            .withColumn("number", F.sum("begins").over(own)).groupBy("key", "kept_key", "number")
            .agg(F.min("first_word").alias("first_word"), F.max(end).alias("end"),
                 F.min_by("kept_first_word", F.struct("first_word", "kept_first_word")).alias("kept_first_word"))
            .select("key", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "kept_key", "kept_first_word"))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, changed: int = 0,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each passage of ``least_words`` words or more that also stands at an earlier place.

    Returns key, first_word (its number in the text, from 0), n_words, kept_key
    and kept_first_word. Places are ordered by key, then by word. Words are
    compared without the case of A-Z; spaces and line breaks between them do
    not count. Up to ``changed`` words in a row may differ inside a passage, if
    ``least_words`` words in a row are equal somewhere in it. Texts without a
    key are left out, as no row could name them.
    """
    size = min(SEED_WORDS, least_words)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).where("key is not null")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, keys = as_strings(batch.column("text")), batch.column("key").to_numpy()
            for first, end in slices(column, SLICE):
                doc, start, codes = _seeds(column[first:end], least_words, size)
                yield pa.RecordBatch.from_arrays([pa.array(keys[first + doc]), pa.array(start), pa.array(codes.view(np.int64))],
                                                 names=["key", "start", "code"])

    # Seeds at the same distance from their first places are looked at together. A run of ``least_words`` equal
    # words holds a seed, so the outermost seeds are followed by less than one run, a change and another run.
    reach = 2 * least_words + changed
    with stored_meanwhile(rows.mapInArrow(find, "key bigint, start bigint, code bigint"), "passage-seeds") as seeds:
        firsts = (seeds.groupBy("code").agg(F.min(F.struct("key", "start")).alias("kept"), F.count(F.lit(1)).alias("times"))
                  .where("times > 1").select(rekeyed("code").alias("code"), "kept"))
        links = stored(seeds.join(firsts, "code").where(F.struct("key", "start") != F.col("kept"))
                       .groupBy("key", F.col("kept.key").alias("kept_key"), (F.col("start") - F.col("kept.start")).alias("shift"))
                       .agg((F.min("start") - reach).alias("low"), (F.max("start") + size + reach).alias("high")),
                       "passage-links")
    kept = [(F.col(c) - F.col("shift")).alias(c) for c in ("low", "high")]
    places = (links.select("key", "low", "high").unionByName(links.select(F.col("kept_key").alias("key"), *kept)).distinct()
              .groupBy("key").agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text at a time, and its stretches as numbers: neither is copied whole into Python objects.
            for i in range(len(batch)):
                words = words_of(as_strings(batch.column("text").slice(i, 1)), WORD_BYTES).hashes
                low, high = (batch.column(c)[i].values.to_numpy() for c in ("low", "high"))
                for first in range(0, len(low), PIECES_AT_ONCE):
                    own = [c[first:first + PIECES_AT_ONCE] for c in (low, high)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own[0]), batch.column("key")[i].as_py())), *map(pa.array, own),
                         pa.array([words[max(a, 0):b].tobytes() for a, b in zip(*own)], pa.binary())],
                        names=["key", "low", "high", "words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            numbers = zip(*(batch.column(c).to_pylist() for c in ("key", "kept_key", "shift", "low")))
            for (name, other, shift, low), x, y in zip(numbers, batch.column("words"), batch.column("kept_words")):
                x, y = (np.frombuffer(v.as_buffer(), dtype="<u8") for v in (x, y))
                x_first, y_first = max(low, 0), max(low - shift, 0) + shift
                first = max(x_first, y_first)
                x, y = x[first - x_first:], y[first - y_first:]
                both = min(len(x), len(y))
                out += [(name, first + a, b - a, other, first + a - shift) for a, b in _equal_runs(x[:both], y[:both], changed)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*out)) or [()] * 5],
                                             names=["key", "first_word", "n_words", "kept_key", "kept_first_word"])

    words = rows.join(places, "key").mapInArrow(cut, "key bigint, low bigint, high bigint, words binary")
    with stored_meanwhile(words, "passage-words") as pieces:
        earlier = pieces.select(F.col("key").alias("kept_key"), F.col("low").alias("kept_low"),
                                F.col("high").alias("kept_high"), F.col("words").alias("kept_words"))
        both = (links.withColumn("kept_low", kept[0]).withColumn("kept_high", kept[1])
                .join(earlier, ["kept_key", "kept_low", "kept_high"]).join(pieces, ["key", "low", "high"])
                .select("key", "kept_key", "shift", "low", "words", "kept_words"))
        equal = stored(both.mapInArrow(compare, SPAN), "passage-spans")
    return join_spans(join_spans(equal, changed).where(F.col("n_words") >= least_words))
