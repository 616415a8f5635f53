"""Shared beginnings, the hash tree and toxicity, against plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlane.llm import manifest, prefix_trie, toxicity
from starlane.llm.text import as_strings


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# Made-up conversations: (number of the conversation, number of the turn, role, text).
TURNS = [(1, 0, "user", "hello"), (1, 1, "assistant", "héllo"), (1, 2, "user", "bye"),
         (2, 1, "assistant", "héllo"), (2, 0, "user", "hello"), (3, 0, "user", "hello"),
         (4, 0, "user", "hello"), (4, 1, "assistant", "héllo"), (5, 0, "assistant", "hello"),
         (6, None, None, None), (6, 0, "user", ""), (7, 0, "", ""), (None, 0, "user", "no number"),
         *[(c, t, "user", f"step {t}") for c in (10, 11, 12) for t in range(60)]]


def _plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node],
             saved[node], _sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))))
            for node, convs in members.items()]


@pytest.mark.parametrize("shard_turns", [1, 7, 100_000])
def test_prefix_trie_equals_plain_version(spark, shard_turns):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("id", F.lit(0))
    gathered = prefix_trie.gather_turns(rows)
    silent = spark.createDataFrame([(20, []), (21, [])], gathered.schema)
    found = prefix_trie.prefix_trie(gathered.unionByName(silent), shard_turns=shard_turns)
    conversations = defaultdict(tuple)
    for conv, _, role, text in sorted((t for t in TURNS if t[0]), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        conversations[conv] += ((role or "", text or ""),)
    conversations |= {20: (), 21: ()}
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _plain_trie(conversations)))


def test_prefix_trie_without_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.gather_turns(rows)).count() == 0


def _plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    level = [(node, [i]) for i, node in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + fanout] for i in range(0, len(level), fanout)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(n for n, _ in run[:i]), "".join(n for n, _ in run[i + 1:])))
        level = [(_sha(*[n for n, _ in run]), [leaf for _, below in run for leaf in below]) for run in runs]
    return level[0][0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_plain_version(spark, fanout):
    # "root" and "path" are names that the result uses too; one row occurs twice.
    rows = [(i, None if i % 9 == 0 else "abc"[i % 7 % 3], "x" * (i % 5), i) for i in range(300)]
    rows += [(1000, "lone", None, None), (None, "b", "null key", 1), (5, rows[5][1], "x" * 0, 5)]
    table = spark.createDataFrame(rows, "key long, lang string, root string, path long")
    leaves = table.withColumn("leaf", manifest.record_digest(*[F.col(c) for c in table.columns]))
    found = manifest.build_manifest(leaves, "lang", ["key"], fanout=fanout)
    groups = defaultdict(list)
    for key, lang, text, number in rows:
        parts = ["-" if v is None else f"{len(str(v))}:{v}" for v in (key, lang, text, number)]
        groups[lang].append((key is not None, key or 0, _sha(*parts), key))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {name: _plain_tree([leaf[2] for leaf in sorted(groups[name], key=lambda g: g[:3])], fanout) for name in names}
    root, above = _plain_tree([trees[name][0] for name in names], fanout)
    expected = [(leaf[3], leaf[2], trees[name][0], root, path + upper) for name, upper in zip(names, above)
                for leaf, path in zip(sorted(groups[name], key=lambda g: g[:3]), trees[name][1])]
    got = found.select("key", "leaf", "subroot", "root", "path").collect()
    assert sorted(repr((*r[:4], [tuple(p) for p in r[4]])) for r in got) == sorted(map(repr, expected))
    checked = found.select((manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("right"),
                           (manifest.folded(F.sha2("leaf", 256), F.col("path")) == F.col("root")).alias("wrong"))
    assert checked.where("right and not wrong").count() == len(rows)


def test_manifest_of_empty_table_and_single_row(spark):
    table = spark.createDataFrame([(1, None, _sha("a"))], "key long, lang string, leaf string")
    assert manifest.build_manifest(table.where("key = 2"), "lang", ["key"]).count() == 0
    row = manifest.build_manifest(table, "lang", ["key"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []


def _made_up_documents(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Invented words; every fourth document holds a few forms of the invented insult "grumzak"."""
    rng = np.random.default_rng(seed)
    syllables = ["ta", "lo", "mi", "ren", "sol", "pe", "dun", "ka"]
    docs = []
    for i in range(count):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(20, 300))]
        if i % 4 == 0:
            for _ in range(3):
                words[rng.integers(len(words))] = "grumzak" + rng.choice(syllables) * seed
        docs.append((i, " ".join(words), int(i % 4 == 0)))
    return docs


def test_toxicity_recognises_unseen_forms(spark):
    labelled = spark.createDataFrame(_made_up_documents(200, 1), "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(None, None, 1), (900, "", 1), (901, "talo", None), (901, "talo", 7)], labelled.schema)
    everything = labelled.unionByName(odd)
    model = toxicity.train_on(everything, everything.select("doc_id", "toxic"))
    unseen = spark.createDataFrame(_made_up_documents(100, 2), labelled.schema).withColumn("score", F.lit("replaced"))
    rows = toxicity.score_toxicity(unseen, model).collect()
    right = sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in rows)
    assert len(rows) == 100 and right >= 95
    scores = toxicity.score_toxicity(odd, model).collect()
    assert len(scores) == 4 and sorted(r["score"] for r in scores)[:2] == [0, 0]


def test_toxicity_with_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "some text", 1), (2, "more text", 1)], "doc_id long, text string, toxic int")
    for labelled, high in ((docs, True), (docs.where("doc_id = 3"), False)):
        scores = [r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_on(docs, labelled)).collect()]
        assert all((s > 0.99) == high for s in scores)
    assert toxicity.score_toxicity(docs.where("doc_id = 3"), toxicity.constant(0.0)).count() == 0


def test_toxicity_subwords_of_a_word():
    words = toxicity.words_of(as_strings(pa.array(["abc abc", "é"])), toxicity.LETTERS)
    buckets, owners = toxicity.subwords(words, np.array([0, 1, 2]))
    # <abc>: three runs of three letters, two of four, one of five, and the word.
    assert Counter(owners.tolist()) == {0: 7, 1: 7, 2: 4}
    assert sorted(buckets[owners == 0]) == sorted(buckets[owners == 1])
