"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node. For each the tree tells how
many conversations begin that way, how they go on, and what a model saves by
reading shared beginnings once.

Conversations are sorted by their turns' digests across the cluster, so those
with a common beginning lie side by side. Tasks take them in shards of a few
thousand. Within a shard, turns get small numbers and fill a ternary search
tree: a node has a first child and, for each child, siblings lower and higher.
Sequences enter from the median outwards, which keeps siblings balanced. One
walk from the last node to the first then adds up every subtree.

Only nodes on the way to a shard's first or last sequence can go on in the
neighbouring shards. They are merged in further rounds by the same walk, each
on a small part of what the round before had, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.session import stored

DIGEST_BYTES = 16
SHARD_TURNS = 100_000

ROWS_AT_ONCE = 1000

# What is known of a node besides what lies on the parts' own ways: conversations that end there and finished children.
_KNOWN = pa.struct([("conv", pa.int64()), ("members", pa.int64()), ("children", pa.int64()), ("leaves", pa.int64()),
                    ("saved", pa.int64())])
_PART = pa.struct([("path", pa.binary()), ("sizes", pa.list_(pa.int32())), ("conv", pa.int64()),
                   ("known", pa.list_(_KNOWN))])
_NODE = pa.struct([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                   ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()), ("key", pa.binary()),
                   ("parent_key", pa.binary())])
_ENDS = pa.struct([("key", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
_FOUND = pa.schema([("part", _PART), ("node", _NODE), ("ends", _ENDS)])


def _spark_type(kind: pa.DataType) -> str:
    """The Spark name of an Arrow type used here."""
    if pa.types.is_struct(kind):
        return f"struct<{', '.join(f'{field.name}: {_spark_type(field.type)}' for field in kind)}>"
    if pa.types.is_list(kind):
        return f"array<{_spark_type(kind.value_type)}>"
    return {pa.int32(): "int", pa.int64(): "bigint", pa.binary(): "binary", pa.string(): "string"}[kind]


def gather_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns): one row for each conversation, its turns in order as (id, size).

    ``id`` stands for the role and text of a turn (null counts as empty) and
    ``size`` is the text's length in bytes. Turns ascend by number, null first;
    equal numbers by role, then id. Rows without a key are left out. No text
    is moved, but one conversation's turns must fit into a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where(F.col(key).isNotNull()).select(
        key, F.struct("turn", role.alias("role"), F.substring(F.unhex(digest), 1, DIGEST_BYTES).alias("id"),
                      F.octet_length(text).alias("size")).alias("turn"))
    return rows.groupBy(key).agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        key, F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))).alias("turns"))


class Trie:
    """A ternary search tree over numbered turns. Node 0 is the root; parents come before their children."""

    def __init__(self) -> None:
        self.turn, self.parent, self.depth, self.size = [-1], [-1], [0], [0]
        self.first, self.lower, self.higher = [0], [0], [0]

    def add(self, turns: list[int], sizes: list[int]) -> list[int]:
        """All nodes on a sequence's way from the root on; those that are missing are made."""
        at, way = 0, [0]
        for turn, size in zip(turns, sizes):
            links, place = self.first, at
            node = links[place]
            while node and self.turn[node] != turn:
                links, place = (self.lower if turn < self.turn[node] else self.higher), node
                node = links[place]
            if not node:
                node = links[place] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(at)
                self.depth.append(self.depth[at] + 1)
                self.size.append(size)
                for empty in (self.first, self.lower, self.higher):
                    empty.append(0)
            at = node
            way.append(node)
        return way


def _medians(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, each stretch's middle before what lies on either side."""
    stretches = [(0, count)]
    for first, end in stretches:
        if first < end:
            middle = (first + end) // 2
            yield middle
            stretches += [(first, middle), (middle + 1, end)]


def _keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, the empty one first."""
    running = hashlib.blake2b(digest_size=DIGEST_BYTES)
    keys = [running.digest()]
    for start in range(0, len(path), DIGEST_BYTES):
        running.update(path[start:start + DIGEST_BYTES])
        keys.append(running.digest())
    return keys


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def merge_shard(parts: list[dict], last: bool = False) -> list[dict]:
    """Finished nodes of one shard of sorted parts, and parts for the next round.

    A part is a sequence of turns: a conversation, or one side of an earlier
    shard with what is ``known`` of the nodes on its way. The ``last`` shard
    finishes every node.
    """
    distinct: dict[bytes, list[dict]] = {}
    for part in parts:
        distinct.setdefault(part["path"], []).append(part)
    paths = list(distinct)
    cut = [[path[i:i + DIGEST_BYTES] for i in range(0, len(path), DIGEST_BYTES)] for path in paths]
    numbers = {turn: i for i, turn in enumerate(sorted({turn for turns in cut for turn in turns}))}
    trie, ways = Trie(), [[0]] * len(paths)
    for i in _medians(len(paths)):
        ways[i] = trie.add([numbers[turn] for turn in cut[i]], distinct[paths[i]][0]["sizes"])

    count = len(trie.turn)
    conv: list[int | None] = [None] * count
    members, children, leaves, saved = ([0] * count for _ in range(4))
    ends: dict[int, list[int]] = {}
    keys: dict[int, bytes] = {}

    def credit(node: int, first: int | None, *more: int) -> None:
        for total, value in zip((members, children, leaves, saved), more):
            total[node] += value
        if first is not None and (conv[node] is None or first < conv[node]):
            conv[node] = first

    for way, path in zip(ways, paths):
        for part in distinct[path]:
            if part["known"] is None:
                credit(way[-1], part["conv"], 1, 0, 0, 0)
                ends.setdefault(way[-1], []).append(part["conv"])
            else:
                keys.update(zip(way, _keys(path)))
                for node, known in zip(way, part["known"]):
                    credit(node, *known.values())

    # Nodes on the way to the first and the last sequence may go on in other shards.
    sides = {} if last else {0: paths[0], len(paths) - 1: paths[-1]}
    for i, path in sides.items():
        keys.update(zip(ways[i], _keys(path)))
    unfinished = {node for i in sides for node in ways[i]}
    for node in reversed(range(count)):
        if node not in unfinished:
            leaves[node] += children[node] == 0
            saved[node] += (members[node] - 1) * trie.size[node]
            if node:
                credit(trie.parent[node], conv[node], members[node], 1, leaves[node], saved[node])

    found = []
    for node in set(range(count)) - unfinished:
        above = trie.parent[node]
        apart = above in unfinished
        found.append({"node": {
            "conv_id": conv[node], "depth": trie.depth[node], "n_convs": members[node], "n_children": children[node],
            "n_leaves": leaves[node], "saved_tokens": saved[node], "key": keys.get(node),
            "parent_conv_id": None if apart or not node else conv[above], "parent_key": keys[above] if apart else None,
            "ends_sha256": None if node in keys else _digest(ends.get(node, []))}})
    found += [{"ends": {"key": keys[node], "first": ids[0], "ids": ",".join(map(str, ids))}}
              for node, ids in ends.items() if node in keys]
    told: set[int] = set()
    for i, path in sides.items():
        nothing = dict.fromkeys(_KNOWN.names, 0) | {"conv": None}
        found.append({"part": {"path": path, "sizes": distinct[path][0]["sizes"], "known": [
            nothing if node in told else dict(zip(_KNOWN.names, (
                conv[node], members[node], children[node], leaves[node], saved[node]))) for node in ways[i]]}})
        told.update(ways[i])
    return found


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield from batch.slice(first, ROWS_AT_ONCE).to_pylist()


def _merge(parts: DataFrame, shard_turns: int, last: bool = False) -> DataFrame:
    """One round: sort the parts across the cluster and merge them shard by shard."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[dict] = []
        turns = 0
        for part in _rows(batches):
            shard.append(part)
            turns += len(part["sizes"]) + 1
            if turns >= shard_turns and not last:
                yield from _written(merge_shard(shard))
                shard, turns = [], 0
        if shard:
            yield from _written(merge_shard(shard, last))

    spread = parts.coalesce(1) if last else parts.repartitionByRange("path", "conv")
    return spread.sortWithinPartitions("path", "conv").mapInArrow(
        work, ", ".join(f"{field.name} {_spark_type(field.type)}" for field in _FOUND))


def _written(found: list[dict]) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(found), ROWS_AT_ONCE):
        yield pa.RecordBatch.from_pylist(found[first:first + ROWS_AT_ONCE], schema=_FOUND)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): the digest of each node's conversation ids, read in order piece by piece."""
    kind = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, pieces in groupby(_rows(batches), itemgetter("key")):
            running = hashlib.sha256(next(pieces)["ids"].encode())
            for piece in pieces:
                running.update(b"," + piece["ids"].encode())
            yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": running.hexdigest()}], schema=kind)

    return ends.repartition("key").sortWithinPartitions("key", "first").mapInArrow(
        work, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, key: str = "conv_id", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns in ``conversations`` (key, turns as from ``gather_turns``).

    conv_id is the smallest conversation that begins so, parent_conv_id that
    of the sequence without its last turn (null for the root, the empty
    sequence). n_convs counts conversations, n_children the turns that follow,
    n_leaves the sequences below that nothing follows, itself included.
    saved_tokens sums, over all sequences below and itself, the bytes of the
    last text for each conversation but one. ends_sha256 is the digest of the
    comma-separated ids of conversations that end here.

    Conversations may be empty or equal. Keys must be distinct; rows without
    one are left out. Without conversations there is no node.
    """
    parts = stored(conversations.where(F.col(key).isNotNull()).select(
        F.expr("unhex(array_join(transform(turns, t -> hex(t.id)), ''))").alias("path"),
        F.expr("transform(turns, t -> t.size)").alias("sizes"), F.col(key).cast("bigint").alias("conv"),
        F.lit(None).cast(_spark_type(_PART.field("known").type)).alias("known")), "conversations")
    rounds = [stored(_merge(parts, shard_turns), "trie")]
    last = False
    while not last:
        parts = stored(rounds[-1].where("part is not null").select("part.*"), "shard-sides")
        # Shards grow, so that fewer parts are left each time however long the conversations are.
        shard_turns *= 4
        last = (parts.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0) <= shard_turns
        rounds.append(stored(_merge(parts, shard_turns, last), "trie"))

    nodes = [r.where("node is not null").select("node.*") for r in rounds]
    shared = nodes[1]
    for later in nodes[2:]:
        shared = shared.unionByName(later)
    empty = hashlib.sha256().hexdigest()
    shared = stored(shared.drop("ends_sha256").join(
        _end_digests(rounds[0].where("ends is not null").select("ends.*")), "key", "left"), "shared-beginnings")
    everything = nodes[0].unionByName(shared.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(empty))))
    # Few nodes lie between shards, and each has one row here.
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv"))
    return everything.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent_conv").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens", "ends_sha256")
