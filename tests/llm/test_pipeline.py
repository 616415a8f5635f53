"""The pipeline from documents to packed sequences, and the stages that drop copies, on tables with odd keys."""

from __future__ import annotations

import random

import corpus_pipeline
from starlane.llm import exact_dedup, ngram_join

SCHEMA = "doc_id bigint, text string, lang string, row_key string"


def _text(rng: random.Random, letters: str, n: int = 80) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n))


def _rows() -> tuple[list[tuple], list]:
    """Made-up documents in two languages, and the keys of those that stay."""
    rng = random.Random(5)
    rows = [(i, _text(rng, "abcdefgh" if i % 2 else "qrstuvwxyz"), "ab" if i % 2 else "qr", "mine") for i in range(40)]
    near = rows[4][1].rsplit(" ", 1)[0] + " qrs"
    rows += [rows[2], rows[2], (3, _text(rng, "abcdefgh"), "ab", None)]  # repeated rows, and a key with two texts
    rows += [(50, rows[1][1].upper(), "ab", None), (51, near, "qr", None)]  # a copy and a near copy
    rows += [(None, text, "ab", None) for text in [_text(rng, "abcdefgh")] * 3]  # copies without a key
    return rows, [None, 0, 2, 3, 3, *range(4, 40), 50]


def test_copies_with_repeated_and_missing_keys(spark):
    rows, stay = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    distinct = exact_dedup.drop_exact_duplicates(docs)
    order = lambda keys: sorted(keys, key=lambda k: -1 if k is None else k)
    assert distinct.columns == docs.columns
    assert order(r[0] for r in distinct.collect()) == order([*stay, 51])
    assert order(r[0] for r in ngram_join.drop_similar_documents(distinct).collect()) == order(stay)


def test_whole_pipeline(spark, tmp_path):
    rows, stay = _rows()
    rows += [(60, None, "ab", None), (61, "", "qr", None), (62, "12 34", None, None)]  # no language
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    passage = " ".join(rows[7][1].split()[20:40])
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stay.remove(7)
    first = [r["doc_id"] for r in pieces if r["start"] == 0]
    assert sorted(-1 if k is None else k for k in first) == sorted(-1 if k is None else k for k in stay)


def test_pipeline_without_documents(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
