"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Distinct words that a worker keeps; beyond them it starts afresh.
KEPT_WORDS = 600_000
_TEXTS_AT_ONCE = 256
_WORDS_AT_ONCE = 1000


def default_tokenizer() -> str:
    """The file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Places(dict):
    """The number of every word met so far. A new word gets the next one, and waits in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class WordEncoder:
    """Encodes texts with a tokenizer that splits them at white space, drops it and folds
    case, so that a text's ids are those of its words one after the other."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark, self.mark_id = special[0] if special else ("", -1)
        self.clear()

    def clear(self) -> None:
        self.places = _Places()
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words, in the order of their places; many in one call with a special token
        between them."""
        mark = self.mark.encode()
        whole = np.array([not mark or mark in w for w in words])
        plain = [w for w, alone in zip(words, whole, strict=True) if not alone]
        found = []
        for i in range(0, len(plain), _WORDS_AT_ONCE):
            text = self.mark.join(w.decode("utf-8", "replace") for w in plain[i : i + _WORDS_AT_ONCE])
            found.append(np.array([*self._ids([text])[0], self.mark_id], np.uint32))
        ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
        ends = np.flatnonzero(ids == self.mark_id)
        starts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
        rest = [w for w, alone in zip(words, whole, strict=True) if alone]
        own = self._ids([w.decode("utf-8", "replace") for w in rest]) if rest else []
        sizes = np.array([len(x) for x in own], np.int64)
        starts = np.r_[starts, len(ids) + np.cumsum(sizes) - sizes] + len(self.ids)
        lengths = np.r_[ends - (np.r_[0, ends[:-1] + 1] if len(ends) else ends), sizes]
        back = np.argsort(np.argsort(whole, kind="stable"))
        self.starts = np.r_[self.starts, starts[back]].astype(np.int64)
        self.lengths = np.r_[self.lengths, lengths[back]].astype(np.int64)
        self.ids = np.concatenate([self.ids, ids, *(np.array(x, np.uint32) for x in own)])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of every text, without an end id."""
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            # special tokens are matched before case is folded, so such texts keep their case
            split = [(t if b"<|" in t else t.lower()).split() for t in texts[i : i + _TEXTS_AT_ONCE]]
            if len(self.places) > KEPT_WORDS:
                self.clear()
            places = [np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)) for words in split]
            if self.places.new:
                self._learn(self.places.new)
                self.places.new = []
            for at in places:
                lengths = self.lengths[at]
                ends = np.cumsum(lengths)
                total = int(ends[-1]) if len(ends) else 0
                yield self.ids[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(total)]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)
