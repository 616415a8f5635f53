"""Questions that partitions of documents ask about their keys, and the answers.

Counting or comparing 64-bit keys of a whole corpus by shuffling a row for
each key moves far more than the keys. Here each partition walks through its
documents in blocks, sends every owner of a key range one sorted list of the
block's distinct keys in Golomb-Rice code, and gets a list of answers back in
the same order. A second walk over the same partitions reads the answers block
by block, so only a block is in memory at a time.

Both walks use one RDD, whose partitions are fixed when it is planned; answers
lie in the cluster's shared folder and outlive any executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.storage import locate

BLOCK_CHARS = 4 << 20

Keys = tuple[np.ndarray, np.ndarray]  # sorted distinct keys, and how often each occurs


def encode_keys(keys: np.ndarray) -> bytes:
    """Sorted distinct unsigned 64-bit keys in Golomb-Rice code.

    Gaps are split at a power of two near their mean: quotients in unary, then
    remainders in a fixed number of bits.
    """
    if not len(keys):
        return b""
    gaps = np.diff(keys, prepend=np.uint64(0))
    low = max(0, (int(keys[-1]) // len(keys)).bit_length() - 1)
    quotients = (gaps >> np.uint64(low)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(keys), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    rest = np.empty((len(keys), low), dtype=np.uint8)
    for bit in range(low):
        rest[:, bit] = (gaps >> np.uint64(bit)) & np.uint64(1)
    head = np.array([low, len(unary)], dtype="<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def decode_keys(code: bytes, count: int) -> np.ndarray:
    """The ``count`` keys that ``encode_keys`` was given."""
    if not count:
        return np.zeros(0, dtype=np.uint64)
    low, length = (int(v) for v in np.frombuffer(code, dtype="<u4", count=2))
    packed = np.frombuffer(code, dtype=np.uint8, offset=8)
    border = -(-length // 8)
    ends = np.flatnonzero(np.unpackbits(packed[:border], count=length))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low)
    rest = np.unpackbits(packed[border:], count=count * low).reshape(count, low)
    for bit in range(low):
        gaps |= rest[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)


def blocks(rows: Iterable, text: int = 1) -> Iterator[list]:
    """Consecutive rows with about ``BLOCK_CHARS`` characters of text each."""
    block, size = [], 0
    for row in rows:
        block.append(row)
        size += len(row[text] or "") + 100
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_counts(values: np.ndarray) -> bytes:
    """Counts as one byte each, with those from 255 on in full behind them, compressed."""
    small = np.minimum(values, 255).astype(np.uint8)
    return zstandard.compress(small.tobytes() + values[values >= 255].astype("<i8").tobytes(), 1)


def decode_counts(data: bytes, count: int) -> np.ndarray:
    """The ``count`` counts that ``encode_counts`` was given."""
    plain = zstandard.decompress(data)
    values = np.frombuffer(plain, dtype=np.uint8, count=count).astype(np.int64)
    values[values == 255] = np.frombuffer(plain, dtype="<i8", offset=count)
    return values


def ask_owners(spark: SparkSession, rows: RDD, questions: Callable[[int, Iterator], Iterator[Keys]],
               answer: Callable[[list[Keys]], list[bytes]], folder: str, owners: int) -> None:
    """Send the keys of every block to their owners and store the answers under ``folder``.

    ``questions`` walks through a partition, given its number and rows, and
    yields the keys of each block. ``answer`` gets all lists that one owner
    received, and returns for each the bytes that its sender shall have. An
    owner holds all keys of its range at once, and keys must spread evenly over
    64 bits.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array([(i << 64) // owners for i in range(owners)], dtype=np.uint64)

    def send(part: int, own: Iterator) -> Iterator[tuple]:
        for number, (keys, counts) in enumerate(questions(part, own)):
            edges = [*np.searchsorted(keys, bounds).tolist(), len(keys)]
            for owner in range(owners):
                first, end = edges[owner], edges[owner + 1]
                if end > first:
                    yield (part, number, owner, end - first, encode_keys(keys[first:end] - bounds[owner]),
                           encode_counts(counts[first:end]))

    def reply(asked: pd.DataFrame) -> pd.DataFrame:
        lists = [(decode_keys(code, n), decode_counts(counts, n))
                 for code, n, counts in zip(asked.code, asked.n, asked.counts)]
        return asked[["part", "block", "owner", "n"]].assign(reply=answer(lists))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = locate(folder)
        place.create_dir(root, recursive=True)
        current, file, writer = None, None, None

        def finish() -> None:
            writer.close()
            file.close()
            place.move(f"{root}/{current}.{token}", f"{root}/{current}")

        token = np.random.default_rng().bytes(8).hex()
        for batch in batches:
            parts = batch.column("part").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for first, end in zip(edges[:-1], edges[1:]):
                if end > first:
                    if parts[first] != current:
                        if writer:
                            finish()
                        current = int(parts[first])
                        file = place.open_output_stream(f"{root}/{current}.{token}")
                        writer = pa.ipc.new_stream(file, batch.schema)
                    writer.write_batch(batch.slice(first, end - first))
        if writer:
            finish()
        yield from ()

    asked: DataFrame = spark.createDataFrame(
        rows.mapPartitionsWithIndex(send), "part int, block int, owner int, n int, code binary, counts binary",
        verifySchema=False)
    answers = asked.groupBy("owner").applyInPandas(reply, "part int, block int, owner int, n int, reply binary")
    (answers.repartition(partitions, "part").sortWithinPartitions("part", "block", "owner")
     .mapInArrow(store, "part int").write.format("noop").mode("overwrite").save())


def _answers(part: int, folder: str) -> Iterator[tuple[int, int, bytes]]:
    """(block, number of keys, bytes) of a partition's answers, in the order of its questions."""
    place, root = locate(folder)
    if place.get_file_info(f"{root}/{part}").type != fs.FileType.NotFound:
        with place.open_input_stream(f"{root}/{part}") as file:
            for batch in pa.ipc.open_stream(file):
                yield from zip(*(batch.column(c).to_pylist() for c in ("block", "n", "reply")))


def answered_blocks(part: int, rows: Iterable, *folders: str) -> Iterator[tuple]:
    """The blocks of a partition again, each with its answers from every folder: [(number of keys, bytes)]."""
    streams = [groupby(_answers(part, folder), key=lambda a: a[0]) for folder in folders]
    heads = [next(stream, None) for stream in streams]
    for number, block in enumerate(blocks(rows)):
        found = []
        for i, head in enumerate(heads):
            if head is not None and head[0] == number:
                found.append([(n, data) for _, n, data in head[1]])
                heads[i] = next(streams[i], None)
            else:
                found.append([])
        yield block, *found


def totals(lists: list[Keys]) -> list[bytes]:
    """For each list the counts of its keys summed over all lists."""
    keys, counts = (np.concatenate(column) for column in zip(*lists))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums, keys = np.add.reduceat(counts[order], first), keys[first]
    return [encode_counts(sums[np.searchsorted(keys, own)]) for own, _ in lists]


def joined(replies: list[tuple[int, bytes]]) -> np.ndarray:
    """Counts from all owners in the order of the sender's keys."""
    return np.concatenate([decode_counts(data, n) for n, data in replies] or [np.zeros(0, dtype=np.int64)])


def owners_for(docs: DataFrame, text: str, chars: int) -> int:
    """How many owners it takes if each serves the keys of ``chars`` characters of text."""
    return 1 + (docs.agg(F.sum(F.length(text))).first()[0] or 0) // chars
