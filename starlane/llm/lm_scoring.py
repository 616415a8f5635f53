"""Fluency of documents under an n-gram model of the corpus they belong to.

Stupid backoff scores a word by how often it follows the words before it,
falling back to shorter histories at a fixed discount. All n-grams of the
corpus are counted at the owners of their hashes; each block of documents asks
for the counts of its own distinct n-grams, subtracts what the document itself
contributes, and sums the scores of its words. Counts therefore cover the
whole corpus, and a document cannot vouch for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.exchange import Keys, answered_blocks, ask_owners, blocks, joined, owners_for, totals
from starlane.llm.text import Words, as_strings, byte_class, mix, windows, words_of
from starlane.session import run_folder

ORDER = 3
BACKOFF = 0.4
OWNER_CHARS = 8 << 20
WORD_BYTES = ~byte_class((0x09, 0x0D), (0x20, 0x20))
# The n-gram of no words; its count is the number of words.
EMPTY = np.uint64(0x5851F42D4C957F2D)


def _grams(words: Words, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order`` the first words of all n-grams within a document, and their hashes."""
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    found = []
    for size in range(1, order + 1):
        first = np.flatnonzero(np.arange(len(ends)) + size <= ends)
        found.append((first, windows(words.hashes, size)[first] if len(first) else np.zeros(0, dtype=np.uint64)))
    return found


def _words(block: list) -> Words:
    return words_of(as_strings(pa.array([text for _, text in block], pa.large_string())), WORD_BYTES)


def _counted(words: Words, order: int) -> Keys:
    keys, counts = np.unique(np.concatenate([codes for _, codes in _grams(words, order)]), return_counts=True)
    at = int(np.searchsorted(keys, EMPTY))
    return np.insert(keys, at, EMPTY), np.insert(counts, at, len(words.starts))


def _scores(words: Words, keys: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """The logarithm (base 10) of every word's score, counts taken from all other documents."""
    doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    lengths = np.diff(words.bounds)[doc]
    position = np.arange(len(doc)) - words.bounds[doc]
    everything = counts[np.searchsorted(keys, EMPTY)]
    history = np.maximum(everything - lengths, 1).astype(float)
    scores = np.log10(0.5 / history)
    for size, (first, codes) in enumerate(_grams(words, order), 1):
        _, own, times = np.unique(codes ^ mix(doc[first].astype(np.uint64) + np.uint64(1)),
                                  return_inverse=True, return_counts=True)
        others = np.zeros(len(doc))
        others[first] = counts[np.searchsorted(keys, codes)] - times[own]
        seen = first[others[first] > 0]
        scores[seen + size - 1] = np.log10(others[seen] / history[seen])
        later = position >= size
        scores[later] += np.log10(BACKOFF) * (size < order)
        history = others
    return scores


def score_documents(docs: DataFrame, order: int = ORDER, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, log_score): how well the rest of the corpus predicts each document.

    ``log_score`` is the sum over the words of the logarithm (base 10) of their
    stupid-backoff scores; a word that no other document has counts as half an
    occurrence. Words are runs without white space, A-Z in lower case. A text
    that is null or without words has n_words 0 and log_score 0. Repeated rows
    count as separate documents.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint"), F.col(text)).rdd
    answers = run_folder(spark, "ngram-counts")
    ask_owners(spark, rows, lambda part, own: (_counted(_words(block), order) for block in blocks(own)), totals,
               answers, owners_for(docs, text, OWNER_CHARS))

    def score(part: int, own: Iterator) -> Iterator[tuple]:
        for block, replies in answered_blocks(part, own, answers):
            words = _words(block)
            keys, _ = _counted(words, order)
            scores = _scores(words, keys, joined(replies), order)
            sums = np.diff(np.concatenate([[0.0], np.cumsum(scores)])[words.bounds])
            yield from zip([name for name, _ in block], np.diff(words.bounds).tolist(), sums.tolist())

    return spark.createDataFrame(rows.mapPartitionsWithIndex(score), "key bigint, n_words bigint, log_score double",
                                 verifySchema=False)
