"""Token ids of whole texts, with the ids of words kept for reuse.

The vocabularies used here cut a text into letters, digits, punctuation and
white space before they merge bytes, so a word has the same ids wherever it
stands. Texts are therefore cut at boundaries that hold in any surroundings,
each distinct stretch is encoded once by the tokenizers library, and a text's
ids are its stretches' ids in order. A text with separators that Python and
the library class differently is encoded whole.
"""

from __future__ import annotations

import os
import re

import numpy as np

KEPT_STRETCHES = 700_000
_WORD = r"[A-Za-zÀ-ÖØ-öø-ÿ]+(?![^\s.,;:!?|()])"
_DISPUTED = re.compile("[\x1c-\x1f\x85\u180e\u200b-\u200d\u2060\ufeff]")


class _Letters(dict):
    """What the model sees for a character: normalised, its bytes as the vocabulary writes them."""

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if self._tokenizer.normalizer:
            char = self._tokenizer.normalizer.normalize_str(char)
        self[code] = "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(char))
        return self[code]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids followed by an end id.

    Takes a file of the tokenizers library whose vocabulary either keeps a
    space with the word behind it or drops white space. Strings of special
    tokens count as ordinary text.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()
        self._letters = _Letters(self._tokenizer)
        self._end = np.array([end_id], dtype="<u4").tobytes()
        self._known: dict[str, bytes] = {}
        spaced = len(self._ids(["a  b"])[0]) > len(self._ids(["a b"])[0])
        self._cut = re.compile(rf" ?{_WORD}|\s*\S+|\s+" if spaced else rf"{_WORD}|\S+").findall
        self._word = re.compile(rf" ?{_WORD}").fullmatch

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _learn(self, stretches: set[str]) -> None:
        other = []
        for stretch in stretches:
            if self._word(stretch):
                tokens = self._model.tokenize(stretch.translate(self._letters))
                self._known[stretch] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
            else:
                other.append(stretch)
        for i in range(0, len(other), 1000):
            self._known.update(zip(other[i:i + 1000], self._ids(other[i:i + 1000])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes, the end id last."""
        if len(self._known) > KEPT_STRETCHES:
            self._known.clear()
        parts = [None if _DISPUTED.search(t) else self._cut(t) for t in texts]
        self._learn(set().union(*(p for p in parts if p)).difference(self._known))
        ids = self._known.__getitem__
        return [(self._ids([t])[0] if p is None else b"".join(map(ids, p))) + self._end
                for t, p in zip(texts, parts)]
