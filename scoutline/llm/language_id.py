"""Language identification by character Kneser-Ney models, one per language.

Each model is an interpolated trigram model over letters, with everything else
read as a space. Its probabilities lie in sorted key arrays. A text goes to the
language with the lowest cross-entropy per character; a text whose lowest value
is far above those of labelled texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.kneser_ney import discounts, find, lookup
from scoutline.llm.storage import kept, read_table, text_bytes

UNDETERMINED = "und"
#: Standard deviations above the mean cross-entropy of the labelled texts, each distinct one
#: counted once, from which on a text is rejected.
REJECT_DEVIATIONS = 8.0
#: Bits that any text may cost beyond that: an address, a key or a quoted foreign line.
FOREIGN_BITS = 500.0
#: Bytes whose trigrams a worker holds at a time; longer texts are read in slices.
BYTES_AT_ONCE = 1_000_000
_SHIFT = np.uint64(21)
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """The symbol of every code point: its lower-case letter, or a space. Letters from
    U+3000 on, the large scripts, count by their row of 256, which bounds the trigrams."""
    table = np.full(0x110000, _SPACE, np.uint64)
    for point in range(0x110000):
        if chr(point).isalpha():
            low = ord(chr(point).lower()[0])
            table[point] = low if low < 0x3000 else 0x3000 + (low >> 8)
    return table


def slices(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in portions of a bounded size: the places of the texts, and their bytes."""
    places, parts, held = [], [], 0
    for place, text in enumerate(texts):
        for start in range(0, len(text) or 1, BYTES_AT_ONCE):
            places.append(place)
            parts.append(text[start : start + BYTES_AT_ONCE])
            held += len(parts[-1])
            if held >= BYTES_AT_ONCE:
                yield places, parts
                places, parts, held = [], [], 0
    if parts:
        yield places, parts


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram keys of all texts, the text each belongs to, and which texts have a letter."""
    decoded = [text.decode("utf-8", "replace") for text in texts]
    points = np.frombuffer((" " + "  ".join(decoded) + " ").encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) + 2 for text in decoded])
    symbols = _letters()[points]
    space = symbols == _SPACE
    lettered = np.bincount(owner[~space], minlength=len(texts)) > 0
    keep = np.ones(len(symbols), bool)
    keep[1:] = ~(space[1:] & space[:-1] & (owner[1:] == owner[:-1]))
    symbols, owner = symbols[keep], owner[keep]
    keys = (symbols[:-2] << _SHIFT | symbols[1:-1]) << _SHIFT | symbols[2:]
    whole = owner[2:] == owner[:-2]
    return keys[whole], owner[2:][whole], lettered


class _Level:
    """Discounted shares of one order's n-grams, and what each context leaves for the order below."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        cut = discounts(np.bincount(np.minimum(counts, 5), minlength=6))[np.minimum(counts, 3)]
        self.keys = keys
        self.contexts, place = np.unique(keys >> _SHIFT, return_inverse=True)
        total = np.bincount(place, counts, len(self.contexts))
        self.shares = (counts - cut) / total[place]
        self.left = np.bincount(place, cut, len(self.contexts)) / total

    def mix(self, keys: np.ndarray, lower: np.ndarray) -> np.ndarray:
        return lookup(self.keys, self.shares, keys, 0.0) + lookup(self.contexts, self.left, keys >> _SHIFT, 1.0) * lower


class CharacterModel:
    """One language's interpolated trigram model, from its trigram counts in key order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        pairs, seen = np.unique(keys & np.uint64((1 << 42) - 1), return_counts=True)
        single, followed = np.unique(pairs & np.uint64((1 << 21) - 1), return_counts=True)
        self.levels = [_Level(single, followed), _Level(pairs, seen), _Level(keys, counts)]
        self.uniform = 1 / (len(single) + 1)

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        value = np.full(len(keys), self.uniform)
        for level, bits in zip(self.levels, (21, 42, 63), strict=True):
            value = level.mix(keys & np.uint64((1 << bits) - 1), value)
        return np.log2(value)


class LanguageModels:
    """The models of all languages, with the values of every trigram seen in any of them
    laid out in one sorted key array."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.models = []
        for lang in self.languages:
            own = counts[counts["lang"] == lang].sort_values("key")
            self.models.append(CharacterModel(own["key"].to_numpy().astype(np.uint64), own["n"].to_numpy()))
        self.keys = np.unique(counts["key"].to_numpy().astype(np.uint64))
        self.values = np.array([m.log_probabilities(self.keys) for m in self.models], np.float32)
        self.limit = np.inf

    def cross_entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits per trigram, by language and text, which texts have a letter, and trigrams by text."""
        total = np.zeros((len(self.models), len(texts)))
        length, lettered = np.zeros(len(texts)), np.zeros(len(texts), bool)
        for places, parts in slices(texts):
            keys, owner, letters = trigrams(parts)
            owner = np.array(places)[owner]
            at, there = find(self.keys, keys)
            new, place = np.unique(keys[~there], return_inverse=True)
            length += np.bincount(owner, minlength=len(texts))
            np.logical_or.at(lettered, places, letters)
            for k, (model, values) in enumerate(zip(self.models, self.values, strict=True)):
                bits = values[at] if len(values) else np.zeros(len(keys), np.float32)
                if len(new):
                    bits[~there] = model.log_probabilities(new)[place]
                total[k] -= np.bincount(owner, bits, len(texts))
        length = np.maximum(length, 1)
        return total / length, lettered, length


def fit_languages(labelled: DataFrame) -> LanguageModels:
    """Models of every non-null ``lang`` of ``labelled``, from all its texts. Trigram kinds
    are bounded by the letters of the scripts, not by the number of rows, so their
    summed counts fit on one machine."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, parts in slices(list(texts)):
                    keys, n = np.unique(trigrams(parts)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "key": keys.astype(np.int64), "n": n})

    counts = text_bytes(labelled, "lang").mapInPandas(count, "lang string, key long, n long")
    models = LanguageModels(counts.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    if models.languages:
        models.limit = _limit(labelled, models)
    return models


def _limit(labelled: DataFrame, models: LanguageModels) -> float:
    """The cross-entropy up to which texts are accepted. Copies are told by a hash of the text."""
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits, lettered, _ = shared.value.cross_entropies(list(batch["text"]))
            yield pd.DataFrame({"copy": batch["copy"], "lowest": bits.min(0)})[lettered]

    texts = text_bytes(labelled.select(F.xxhash64("text").alias("copy"), "text"), "copy")
    distinct = texts.mapInPandas(run, "copy long, lowest double").groupBy("copy").agg(F.min("lowest").alias("lowest"))
    mean, deviation = distinct.agg(F.avg("lowest"), F.stddev_pop("lowest")).first()
    return np.inf if mean is None else mean + REJECT_DEVIATIONS * max(deviation, 0.05)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the language's share, 0 to 1) and ``accepted``.

    A text without letters (null and empty ones too), or any text when no language was
    learned, is ``und`` with score 0 and not accepted. A text too unlike every language
    keeps its best one and is not accepted. Between equal languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        names = np.array([*models.languages, UNDETERMINED], object)
        for batch in batches:
            bits, lettered, length = models.cross_entropies(list(batch["text"]))
            if not len(bits):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": UNDETERMINED, "score": 0.0, "accepted": False})
                continue
            best, lowest = bits.argmin(0), bits.min(0)
            share = 1 / np.exp2(10 * (lowest - bits)).sum(0)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": names[np.where(lettered, best, len(names) - 1)],
                    "score": np.where(lettered, share, 0.0),
                    "accepted": lettered & (lowest <= models.limit + FOREIGN_BITS / length),
                }
            )

    return text_bytes(docs).mapInPandas(run, "doc_id long, lang_pred string, score double, accepted boolean")


def _fold() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4


def predict_languages(spark, data_dir: str) -> DataFrame:
    """Languages of all documents, by models that a quarter of the documents stays out of;
    ``held_out`` marks that quarter."""
    docs = read_table(spark, data_dir, "documents")
    predicted = identify(docs, fit_languages(docs.where(_fold() != 2)))
    return predicted.select("doc_id", (_fold() == 2).alias("held_out"), "lang_pred", "score", "accepted")


def keep_identified(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language is recognised, by models of the labelled ones."""
    rejected = identify(docs, fit_languages(docs)).where("NOT accepted").select("doc_id")
    return docs.join(kept(rejected, "rejected_languages"), "doc_id", "left_anti").select(*docs.columns)
