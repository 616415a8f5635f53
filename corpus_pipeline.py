"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that go on, with all their columns; the last one returns the packed sequences.
Between stages the documents are written as Parquet, so a stage starts from
files and can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm import decontamination, exact_dedup, language_id, ngram_join, packing
from starlane.session import stored

# A document whose likeliest language has less than this mean probability is no text in any of them.
LEAST_LANGUAGE_SCORE = 0.4
END_ID = 1


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read as one of the languages their labels name."""
    model = language_id.train_on(docs)
    labelled = language_id.identify_languages(docs, model)
    return labelled.where((F.col("lang_pred") != language_id.UNKNOWN)
                          & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_similar_documents(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of several lengths, one row per piece of a document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, END_ID).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("benchmark passages", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
