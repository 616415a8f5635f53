"""Removal of long byte strings that occur more than once in a corpus.

Every window of the given length names an anchor inside it: the place of its
smallest hashed gram. Equal windows name the same place, so strings need
comparing only where anchors are equal. Neighbouring windows that share an
anchor form a run. First the owners of hashes count anchors and whole runs: a
run that occurs twice is repeated throughout. Where equal anchors stand in
different runs, at the borders of repeated passages, the single windows are
counted too. Each document then removes what its repeated windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.exchange import Keys, answered_blocks, ask_owners, blocks, joined, owners_for, totals
from starlane.llm.text import mix
from starlane.session import run_folder

LENGTH = 400
GRAM = 100
OWNER_CHARS = 24 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = np.uint64(2 ** 32 - 1)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Runs:
    """Windows of one text by anchor: first and last window start of each run, and hashes."""

    sums: np.ndarray
    shifts: np.ndarray
    length: int
    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    spans: np.ndarray

    def windows(self, starts: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + self.length] - self.sums[starts]) * self.shifts[starts] + np.uint64(3))


def find_runs(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> Runs:
    """The runs of all ``length``-byte windows of a text of at least that length."""
    size = len(data)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[data] * _powers(_BASE, size), dtype=np.uint64)])
    shifts = _powers(_INVERSE, size)
    grams = mix((sums[gram:] - sums[:-gram]) * shifts[:size - gram + 1])
    ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width = length - gram + 1
    padded = np.full(-(-len(ranked) // width) * width, 2 ** 64 - 1, dtype=np.uint64)
    padded[:len(ranked)] = ranked
    tiles = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(tiles, axis=1).ravel()
    back = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    count = size - length + 1
    at = (np.minimum(back[:count], ahead[width - 1:width - 1 + count]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], count) - 1
    anchor = at[first]
    spans = (sums[last + length] - sums[first]) * shifts[first]
    shape = mix(((anchor - first) * (2 * length) + last - first).astype(np.uint64))
    return Runs(sums, shifts, length, first, last, mix(grams[anchor] + np.uint64(1)), mix(spans ^ shape))


def _texts(block: list, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for i, (_, text) in enumerate(block):
        data = np.frombuffer((text or "").encode(), dtype=np.uint8)
        if len(data) >= length:
            yield i, data


def _distinct(parts: list[np.ndarray]) -> Keys:
    return np.unique(np.concatenate([*parts, np.zeros(0, dtype=np.uint64)]), return_counts=True)


def _places(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the inclusive ranges."""
    sizes = ends - starts + 1
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                            keep_text: bool = True) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts elsewhere in the corpus.

    Returns one row per document: key, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and, unless ``keep_text`` is false, kept (the
    remaining bytes). Strings never cross documents, may overlap, and are
    judged on the input. Null counts as empty; repeated rows lose all that they
    share.
    """
    gram = length // 4
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint"), F.col(text)).rdd
    runs_seen, windows_seen = run_folder(spark, "run-counts"), run_folder(spark, "window-counts")
    owners = owners_for(docs, text, OWNER_CHARS)

    def described(block: list) -> list[tuple[int, Runs]]:
        return [(i, find_runs(data, length, gram)) for i, data in _texts(block, length)]

    def whole(found: list[tuple[int, Runs]]) -> Keys:
        return _distinct([codes for _, runs in found for codes in (runs.anchors, runs.spans)])

    def judged(block: list, replies: list) -> list[tuple[int, Runs, np.ndarray, np.ndarray]]:
        """Each text's runs: which are repeated as a whole, and which windows need a look of their own."""
        found = described(block)
        keys, _ = whole(found)
        counts = joined(replies)
        out = []
        for i, runs in found:
            spans = counts[np.searchsorted(keys, runs.spans)]
            differ = counts[np.searchsorted(keys, runs.anchors)] > spans
            out.append((i, runs, spans > 1, _places(runs.first[differ], runs.last[differ])))
        return out

    def single(found: list[tuple[int, Runs, np.ndarray, np.ndarray]]) -> Keys:
        return _distinct([runs.windows(starts) for _, runs, _, starts in found])

    def cut(part: int, own: Iterator) -> Iterator[tuple]:
        for block, first, second in answered_blocks(part, own, runs_seen, windows_seen):
            found = judged(block, first)
            keys, _ = single(found)
            counts = joined(second)
            gone = {}
            for i, runs, repeated, starts in found:
                depth = np.zeros(len(runs.sums), dtype=np.int64)
                np.add.at(depth, runs.first[repeated], 1)
                np.add.at(depth, runs.last[repeated] + length, -1)
                again = starts[counts[np.searchsorted(keys, runs.windows(starts))] > 1]
                np.add.at(depth, again, 1)
                np.add.at(depth, again + length, -1)
                gone[i] = np.cumsum(depth)[:-1] > 0
            for i, (name, value) in enumerate(block):
                data = np.frombuffer((value or "").encode(), dtype=np.uint8)
                mask = gone.get(i, np.zeros(len(data), dtype=bool))
                kept = data[~mask].tobytes()
                yield (name, len(data), int(mask.sum()), int(np.count_nonzero(np.diff(mask.astype(np.int8), prepend=0) == 1)),
                       hashlib.sha256(kept).hexdigest(), *([kept] if keep_text else []))

    ask_owners(spark, rows, lambda part, own: (whole(described(block)) for block in blocks(own)), totals, runs_seen, owners)
    ask_owners(spark, rows, lambda part, own: (single(judged(*b)) for b in answered_blocks(part, own, runs_seen)), totals,
               windows_seen, owners)
    return spark.createDataFrame(
        rows.mapPartitionsWithIndex(cut), "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
        "kept_sha256 string" + ", kept binary" * keep_text, verifySchema=False)
