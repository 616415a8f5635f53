"""Corpus jobs: each takes a session and the folder holding the input tables
(``<data_dir>/documents.parquet``, ``<data_dir>/benchmark.parquet``) and
returns one row per document, or per piece of a document, with digests that
let a reader compare results without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm import (decontamination, exact_dedup, language_id, lm_scoring, ngram_join,
                          packing, paragraph_dedup, passages, repeated_strings, sharding, token_files, toxicity)
from starlane.session import run_folder

END_ID = 1
SHARDS = 24
TOXIC_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    digests = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_rows(digests, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token files and return what the files hold of each."""
    folder = run_folder(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training windows of 256 to 2048 tokens; one row per piece."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID)
    return packed.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "window", "step")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a window of ten words of a benchmark item."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"),
        keep_text=False)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id is kept."""
    found = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select(F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), "group_size",
                        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), "text_sha256")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a trigram model of all other documents predicts each document."""
    scored = lm_scoring.score_documents(_table(spark, data_dir, "documents"))
    return scored.select(F.col("key").alias("doc_id"), "n_words", "log_score",
                         F.try_divide("log_score", "n_words").alias("score_per_word"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language_id.train_on(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, by a model that never saw the labels of a quarter of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_on(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 percent of their four-word shingles."""
    found = ngram_join.similar_documents(_table(spark, data_dir, "documents"), size=4, percent=85)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 25 words or more that repeat another one, and where the one that stays is.

    They are whole lines and any stretches of words, however the texts break
    them into lines; both may be slightly changed.
    """
    docs = _table(spark, data_dir, "documents")
    places = ["key", "first_word", "n_words", "kept_key", "kept_first_word"]
    found = passages.join_spans(paragraph_dedup.repeated_paragraphs(docs).select(*places)
                                .unionByName(passages.repeated_passages(docs, changed=passages.CHANGED_WORDS)))
    return found.select(F.col("key").alias("doc_id"), "first_word", "n_words", F.col("kept_key").alias("kept_doc_id"),
                        "kept_first_word")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return repeated_strings.remove_repeated_strings(
        _table(spark, data_dir, "documents"), keep_text=False).withColumnRenamed("key", "doc_id")
