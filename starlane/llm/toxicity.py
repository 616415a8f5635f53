"""Toxicity of documents, by a linear model over the parts of their words.

Every word is a bag of subwords: its runs of 3 to 6 letters (in bytes, with
marks for the word's ends) and the word itself. Each subword has a vector, a
word is the mean of its subwords' vectors, a passage of a few words the mean
of theirs, and a linear softmax turns that into a probability. Vectors and
softmax are trained together, so a misspelt or inflected insult that no
labelled document holds is still recognised by the parts it shares with known
ones.

A document is as toxic as its most toxic passage. Labels name documents only,
so training first takes any passage of a document for its label, then the one
that the model finds most toxic. A mean over whole documents would drown a few
insults in a long text, and learns the words of single documents by heart.

Everything up to the softmax is linear. Once trained, the model is therefore
one number for each subword, which is all that tasks receive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.text import Words, as_strings, byte_class, slices, words_of

LETTERS = byte_class((48, 57), (97, 122), (128, 255))
SUBWORD_SIZES = range(3, 7)
BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE_WORDS = 3

# The sample that the model is fitted to: documents of each class, and characters of each document.
SAMPLE_PER_CLASS = 3000
SAMPLE_CHARS = 20000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MULTIPLIER) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def subwords(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word): the subwords of the chosen words, each with its word's place in ``chosen``."""
    lengths = words.ends[chosen] - words.starts[chosen]
    firsts = np.cumsum(lengths + 2) - lengths - 2
    owner = np.repeat(np.arange(len(chosen)), lengths + 2)
    place = np.arange(len(owner)) - firsts[owner]
    # Zero marks where a word begins and one where it ends; no letter has these values.
    marked = words.data[np.minimum(words.starts[chosen][owner] + np.maximum(place - 1, 0), len(words.data) - 1)]
    marked = np.where(place == 0, 0, np.where(place == lengths[owner] + 1, 1, marked)).astype(np.uint64)
    buckets, owners = [_bucket(words.hashes[chosen])], [np.arange(len(chosen))]
    left = lengths[owner] + 2 - place
    run = np.zeros(len(owner), dtype=np.uint64)
    for size in range(1, SUBWORD_SIZES.stop):
        run = run[:len(owner) - size + 1] * np.uint64(0x100000001B3) + marked[size - 1:] + np.uint64(1)
        if size in SUBWORD_SIZES:
            whole = left[:len(run)] >= size
            buckets.append(_bucket(run[whole]))
            owners.append(owner[:len(run)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of every distinct word, and for each word which of them it equals."""
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    return first, which


def _runs(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(run, place): the places of all runs, one after another, and which run each belongs to."""
    run = np.repeat(np.arange(len(first)), length)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length) + first[run]


def _sums(values: np.ndarray, owners: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Weighted sums of the rows of ``values`` by owner."""
    return np.stack([np.bincount(owners, column * weights, count) for column in values.T], axis=1)


def _passages(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The mean score of every passage, by its first word; those at a text's end are shorter."""
    before = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])
    first = np.arange(len(scores))
    end = np.minimum(first + PASSAGE_WORDS, np.repeat(bounds[1:], np.diff(bounds)))
    return (before[end] - before[first]) / (end - first)


class ToxicityModel:
    """Log-odds of toxic passages: a number for each subword, and one for all."""

    def __init__(self, subword_scores: np.ndarray, bias: float):
        self.subword_scores = subword_scores
        self.bias = bias

    def predict(self, column: pa.Array) -> np.ndarray:
        """How toxic the most toxic passage of each text is, from 0 to 1; 0 without words."""
        words = words_of(column, LETTERS)
        scores = np.zeros(len(column))
        filled = np.flatnonzero(np.diff(words.bounds))
        if len(filled):
            distinct, which = _distinct(words)
            buckets, owners = subwords(words, distinct)
            sums = np.bincount(owners, self.subword_scores[buckets], len(distinct))
            passages = _passages((sums / np.bincount(owners, minlength=len(distinct)))[which], words.bounds)
            worst = np.maximum.reduceat(passages, words.bounds[filled])
            scores[filled] = 1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30)))
        return scores


def train(texts: pa.Array, labels: np.ndarray, steps: int = 250, batch: int = 512, rate: float = 0.02,
          seed: int = 0) -> ToxicityModel:
    """Fit subword vectors and the softmax to labelled texts, both classes as likely (Adam)."""
    rng = np.random.default_rng(seed)
    words = words_of(texts, LETTERS)
    bounds = words.bounds
    distinct, which = _distinct(words)
    buckets, owners = subwords(words, distinct)
    buckets = buckets[np.argsort(owners, kind="stable")]
    sizes = np.bincount(owners, minlength=len(distinct))
    edges = np.cumsum(sizes) - sizes
    weights = [rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
               rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2)]
    vectors, softmax, bias = weights
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    filled = np.flatnonzero(np.diff(bounds))
    classes = [filled[labels[filled] == c] for c in (0, 1)]
    if not all(map(len, classes)):
        return constant(float(len(classes[1]) > 0))
    worst = np.zeros(len(labels), dtype=np.int64)
    for step in range(steps):
        goal = np.arange(batch) % 2
        docs = np.where(goal == 1, rng.choice(classes[1], batch), rng.choice(classes[0], batch))
        if step < steps // 5:
            first = bounds[docs] + rng.integers(bounds[docs + 1] - bounds[docs])
        else:
            if step % 5 == 0:
                by_word = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[buckets], edges) / sizes
                passages = _passages(by_word[which], bounds)
                for doc in filled:
                    worst[doc] = bounds[doc] + passages[bounds[doc]:bounds[doc + 1]].argmax()
            first = worst[docs]
        length = np.minimum(first + PASSAGE_WORDS, bounds[docs + 1]) - first
        passage, place = _runs(first, length)
        word = which[place]
        member, place = _runs(edges[word], sizes[word])
        subword, owner = buckets[place], passage[member]
        part = 1 / (sizes[word][member] * length[owner])

        means = _sums(vectors[subword], owner, part, batch)
        scores = means @ softmax + bias
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(batch), goal] -= 1
        error /= batch
        slopes = [_sums((error @ softmax.T)[owner], subword, part, BUCKETS), means.T @ error, error.sum(axis=0)]
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-8)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def constant(label: float) -> ToxicityModel:
    """The model of labels that are all 0 or all 1."""
    return ToxicityModel(np.zeros(BUCKETS), 30.0 if label else -30.0)


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             label: str = "toxic") -> ToxicityModel:
    """Fit a model to a sample of labelled documents.

    ``labels`` has the columns ``key`` and ``label``. The sample holds about
    ``SAMPLE_PER_CLASS`` documents of each label, chosen by a hash of their
    keys, and ``SAMPLE_CHARS`` characters from a random place of each. Labels
    other than 0 and 1, or without a key, are left out, and so are documents
    without text. If all labels are equal, every document gets that one;
    without labels none is toxic.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    sizes = {int(row[0]): row[1] for row in usable.groupBy(label).count().collect()}
    if len(sizes) < 2:
        return constant(1 in sizes)
    kept = F.when(F.col(label) == 1, SAMPLE_PER_CLASS / sizes[1]).otherwise(SAMPLE_PER_CLASS / sizes[0])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    # Chosen before they meet the texts: a few thousand keys go to every task, and no text is shuffled.
    chosen = usable.where(draw < kept).select(key, F.col(label).cast("int").alias("label"))
    start = F.pmod(F.xxhash64(F.lit("start"), F.col(key)),
                   F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1))).cast("int")
    rows = docs.where(F.length(text) > 0).select(key, text).join(F.broadcast(chosen), key).select(
        "label", F.substring(text, start + 1, F.lit(SAMPLE_CHARS)), F.xxhash64(key)).collect()
    rows.sort(key=lambda r: (r[2], r[1]))
    return train(as_strings(pa.array([r[1] for r in rows], pa.large_string())), np.array([r[0] for r in rows], dtype=int))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) to every document, from its whole text.

    A text that is null or has no word gets 0. A column named ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(text).alias("text"))
    row = frame.schema["row"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_strings(batch.column("text"))
            for first, end in slices(texts):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, end - first),
                     pa.array(shared.value.predict(texts[first:end]), pa.float64())], names=["row", "score"])

    return frame.mapInArrow(rate, f"row {row}, score double").select("row.*", "score")
