"""Packing of documents into training windows of several lengths.

Documents are routed by length to tiers of window sizes. Each window starts
with a document of its own tier; the gap behind it is filled with the longest
pieces of shorter tiers that fit, and what still remains with the head of a
piece that is cut. Windows are then dealt to step groups of equal token
counts so that the groups' attention costs are alike.

Every task packs its own partition, a block of documents at a time, and takes
the unfinished window over to the next block. Nothing is shuffled, memory is
bounded by the block, and only the last window of a partition is padded.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.encoding import Encoder
from starlane.llm.text import as_strings, slices

TIERS = (256, 512, 1024, 2048)
STEP_WINDOWS = 8
BLOCK_TOKENS = 1 << 20
_PARTITION_SHIFT = 33

Piece = tuple[int, int, int]  # length, document, start

SCHEMA = ("key bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "window int, step bigint, ids binary")


def fill_windows(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack pieces into full windows (size, pieces); also the pieces of the one window that stays short."""
    longest, windows = tiers[-1], []
    pools: list[list[Piece]] = [[] for _ in tiers]
    for length, doc, start in pieces:
        while length >= longest:
            windows.append((longest, [(longest, doc, start)]))
            length, start = length - longest, start + longest
        if length:
            pools[bisect_left(tiers, length)].append((length, doc, start))
    for pool in pools:
        pool.sort()
    for tier in reversed(range(len(tiers))):
        while pools[tier]:
            window = [pools[tier].pop()]
            gap = tiers[tier] - window[0][0]
            while gap:
                piece = _fitting(pools[:tier + 1], gap) or _cut(pools[:tier + 1], gap, tiers)
                if piece is None:
                    return windows, window
                window.append(piece)
                gap -= piece[0]
            windows.append((tiers[tier], window))
    return windows, []


def _fitting(pools: list[list[Piece]], gap: int) -> Piece | None:
    for pool in reversed(pools):
        at = bisect_right(pool, (gap + 1,))
        if at:
            return pool.pop(at - 1)
    return None


def _cut(pools: list[list[Piece]], gap: int, tiers: tuple[int, ...]) -> Piece | None:
    for pool in pools:
        if pool:
            length, doc, start = pool.pop(0)
            insort(pools[bisect_left(tiers, length - gap)], (length - gap, doc, start + gap))
            return gap, doc, start
    return None


def balance_steps(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A step group for each window: groups hold ``step_tokens`` at most and have like attention costs."""
    total = sum(size for size, _ in windows)
    groups = [(0, i, step_tokens) for i in range(-(-total // step_tokens))]
    steps = [0] * len(windows)
    for at in sorted(range(len(windows)), key=lambda i: -windows[i][0]):
        size, pieces = windows[at]
        cost, step, room = heapq.heappop(groups)
        steps[at] = step
        if room > size:
            heapq.heappush(groups, (cost + sum(p[0] ** 2 for p in pieces), step, room - size))
    return steps


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents and pack them; one row per piece of a document.

    ``tiers`` are ascending window sizes, each twice the one before. Returns
    key, start and length (the piece within its document's ids), doc_tokens,
    sequence_id and offset (where it lies), window (the sequence's size), step
    (its step group) and ids (little-endian unsigned 32-bit integers). Each
    document ends with ``end_id``; a null text counts as empty. Repeated rows
    are packed as often as they occur. The last sequence of a partition may be
    shorter than its window.
    """
    rows = docs.select(F.col(key).cast("bigint"), F.col(text))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, end_id)
        sequence = step = TaskContext.get().partitionId() << _PARTITION_SHIFT
        held: list[tuple[int | None, bytes]] = []
        pieces: list[Piece] = []
        tokens = 0

        def close(last: bool) -> pa.RecordBatch:
            nonlocal sequence, step, held, pieces, tokens
            windows, rest = fill_windows(pieces, tiers)
            if last and rest:
                used = sum(p[0] for p in rest)
                windows, rest = [*windows, (tiers[bisect_left(tiers, used)], rest)], []
            steps = balance_steps(windows, STEP_WINDOWS * tiers[-1])
            out = []
            for i, (size, window) in enumerate(windows):
                offset = 0
                for length, doc, start in window:
                    name, ids = held[doc]
                    out.append((name, start, length, len(ids) // 4, sequence + i, offset, size, step + steps[i],
                                ids[4 * start:4 * (start + length)]))
                    offset += length
            sequence, step = sequence + len(windows), step + max(steps, default=-1) + 1
            held = [held[doc] for _, doc, _ in rest]
            pieces = [(length, i, start) for i, (length, _, start) in enumerate(rest)]
            tokens = sum(p[0] for p in pieces)
            kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            columns = list(zip(*out)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            texts, keys = as_strings(batch.column(1)), batch.column(0).to_pylist()
            for first, end in slices(texts):
                for name, ids in zip(keys[first:end], encoder.encode(texts[first:end].to_pylist())):
                    pieces.append((len(ids) // 4, len(held), 0))
                    held.append((name, ids))
                    tokens += len(ids) // 4
                if tokens >= BLOCK_TOKENS:
                    yield close(False)
        yield close(True)

    return rows.mapInArrow(pack, SCHEMA)
