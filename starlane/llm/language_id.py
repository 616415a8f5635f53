"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read a text from either side; their states label
every byte, and a document gets the mean of its bytes' probabilities. The
network is small enough to train on the driver in seconds, by backpropagation
through time on a bounded sample of labelled documents. Tasks then read whole
texts, cut into stretches that are processed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.text import as_strings, slices, text_bytes

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_CHARS = 2000
STRETCH = 128
STATES = 8
COLUMNS = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


class Recurrent:
    """One gated recurrent layer. Arrays are (features, texts); time comes first where it is kept."""

    def __init__(self, rng: np.random.Generator):
        self.bytes = rng.normal(0, 0.3, (3 * STATES, 256)).astype(np.float32)
        self.states = rng.normal(0, 0.3, (3 * STATES, STATES)).astype(np.float32)

    def run(self, data: np.ndarray, inside: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte of ``data`` (time, texts); outside a text the state is zero."""
        h = np.zeros((STATES, data.shape[1]), dtype=np.float32)
        out = np.empty((len(data), *h.shape), dtype=np.float32)
        for t, column in enumerate(data):
            given, before = np.take(self.bytes, column, axis=1), self.states @ h
            gates = _sigmoid(given[:2 * STATES] + before[:2 * STATES])
            keep, reset = gates[:STATES], gates[STATES:]
            new = np.tanh(given[2 * STATES:] + reset * before[2 * STATES:])
            if trace is not None:
                trace.append((h, keep, reset, new, before[2 * STATES:]))
            h = (new + keep * (h - new)) * inside[t]
            out[t] = h
        return out

    def gradients(self, data: np.ndarray, inside: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the two weight arrays, given those of all states (backpropagation through time)."""
        by_input = np.empty((len(data), 3 * STATES, data.shape[1]), dtype=np.float32)
        by_states = np.zeros_like(self.states)
        carried = np.zeros_like(wanted[0])
        for t in reversed(range(len(data))):
            h, keep, reset, new, before = trace[t]
            change = (wanted[t] + carried) * inside[t]
            by_new = change * (1 - keep) * (1 - new * new)
            by_keep = change * (h - new) * keep * (1 - keep)
            by_reset = by_new * before * reset * (1 - reset)
            by_input[t] = np.concatenate([by_keep, by_reset, by_new])
            by_before = np.concatenate([by_keep, by_reset, by_new * reset])
            by_states += by_before @ h.T
            carried = change * keep + self.states.T @ by_before
        by_bytes = np.stack([np.bincount(data.ravel(), by_input[:, i].ravel(), 256) for i in range(3 * STATES)])
        return [by_bytes.astype(np.float32), by_states]


class LanguageModel:
    """Probabilities of the languages in ``names`` for every byte of a text."""

    def __init__(self, names: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.names = names
        self.forward, self.backward = Recurrent(rng), Recurrent(rng)
        self.output = np.zeros((len(names), 2 * STATES + 1), dtype=np.float32)

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        scores = self.output[:, :STATES] @ ahead + self.output[:, STATES:-1] @ back + self.output[:, -1:]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def read(self, data: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Summed probabilities (languages, texts) over the bytes inside each text."""
        ahead = self.forward.run(data, inside)
        back = self.backward.run(data[::-1], inside[::-1])[::-1]
        return np.einsum("tlc,tc->lc", self._label(ahead, back), inside, optimize=True)

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 120, batch: int = 192, rate: float = 0.02,
              seed: int = 0) -> None:
        """Fit to random stretches of the texts, each language as likely as any other (Adam)."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(labels == i) for i in range(len(self.names))]
        weights = [self.forward.bytes, self.forward.states, self.backward.bytes, self.backward.states, self.output]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, steps + 1):
            goal = rng.integers(len(groups), size=batch)
            chosen = [texts[rng.choice(groups[g])] for g in goal]
            starts = np.array([rng.integers(max(1, len(t) - STRETCH + 1)) for t in chosen])
            data = np.zeros((STRETCH, batch), dtype=np.uint8)
            inside = np.zeros((STRETCH, batch), dtype=np.float32)
            for i, (text, start) in enumerate(zip(chosen, starts)):
                part = np.frombuffer(text[start:start + STRETCH], dtype=np.uint8)
                data[:len(part), i], inside[:len(part), i] = part, 1
            traces: tuple[list, list] = [], []
            ahead = self.forward.run(data, inside, traces[0])
            back = self.backward.run(data[::-1], inside[::-1], traces[1])[::-1]
            error = self._label(ahead, back)
            error[:, goal, np.arange(batch)] -= 1
            error *= inside[:, None] / inside.sum()
            by_output = np.concatenate([
                np.einsum("tlc,tsc->ls", error, np.concatenate([ahead, back], axis=1), optimize=True),
                error.sum(axis=(0, 2))[:, None]], axis=1)
            slopes = [*self.forward.gradients(data, inside, traces[0], self.output[:, :STATES].T @ error),
                      *self.backward.gradients(data[::-1], inside[::-1], traces[1],
                                               (self.output[:, STATES:-1].T @ error)[::-1]), by_output]
            for weight, slope, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text and its mean probability over all bytes."""
        data, offsets = text_bytes(column)
        lengths = np.diff(offsets)
        counts = -(-lengths // STRETCH)
        doc = np.repeat(np.arange(len(lengths)), counts)
        starts = offsets[doc] + STRETCH * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts))
        sums = np.zeros((len(self.names), len(lengths)))
        for first in range(0, len(doc), COLUMNS):
            own, begin = doc[first:first + COLUMNS], starts[first:first + COLUMNS]
            places = begin + np.arange(STRETCH)[:, None]
            inside = places < offsets[own + 1]
            read = self.read(data[np.minimum(places, len(data) - 1)], inside.astype(np.float32))
            for i, row in enumerate(read):
                sums[i] += np.bincount(own, row, len(lengths))
        best = sums.argmax(axis=0)
        return best, np.minimum(sums[best, np.arange(len(best))] / np.maximum(lengths, 1), 1.0)


def train_on(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to a sample of labelled documents.

    The sample holds about ``SAMPLE_PER_LANGUAGE`` documents of each language,
    chosen by a hash of their keys, and ``SAMPLE_CHARS`` characters from a
    random place of each. Rows without label or text are left out.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = {row[0]: row[1] for row in usable.groupBy(lang).count().collect()}
    names = sorted(sizes)
    model = LanguageModel(names)
    if len(names) > 1:
        share = F.create_map(*[v for n in names for v in (F.lit(n), F.lit(SAMPLE_PER_LANGUAGE / sizes[n]))])[F.col(lang)]
        draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
        start = F.pmod(F.xxhash64(F.lit("start"), F.col(key)),
                       F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1))).cast("int")
        rows = usable.where(draw < share).select(
            lang, F.substring(text, start + 1, F.lit(SAMPLE_CHARS)), F.xxhash64(key).alias("order")).collect()
        rows.sort(key=lambda r: (r[2], r[1]))
        model.train([r[1].encode() for r in rows], np.array([names.index(r[0]) for r in rows]))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every document, from its whole text.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if the model knows no language. Columns of these names are
    replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.names))
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.when(readable, F.col(text)).alias("text"))
    row = frame.schema["row"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNKNOWN], dtype=object)
        for batch in batches:
            column = batch.column("text")
            texts, missing = as_strings(column), column.is_null().to_numpy(zero_copy_only=False)
            for first, end in slices(texts):
                if shared.value.names:
                    best, score = shared.value.predict(texts[first:end])
                else:
                    best, score = np.zeros(end - first, dtype=int), np.zeros(end - first)
                none = missing[first:end]
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(first, end - first),
                    pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
                    pa.array(np.where(none, 0.0, score))], names=["row", "lang_pred", "score"])

    return frame.mapInArrow(label, f"row {row}, lang_pred string, score double").select("row.*", "lang_pred", "score")
