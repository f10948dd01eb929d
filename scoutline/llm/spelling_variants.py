"""Groups rare spellings with the frequent word that they most likely stand for.

Two words are near if they differ by exactly one inserted, deleted or replaced character. All
such edits of every word are generated and looked up in Bloom filters of the vocabulary, one
filter for each word length, which every task holds. The few edits that a filter lets through
are shuffled and joined with the vocabulary itself, which removes the filter's errors.

A filter consists of blocks of 64 bits, and a word sets its bits within one block. The filters
take a bounded number of bytes: a vocabulary beyond it gets fewer bits a word, so that more
edits are shuffled, with the same result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.storage import kept, text_bytes, with_workers_ready

#: Words are runs of these letters.
LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS = 6
MIN_COUNT = 5
#: How many times as frequent a word must be to count as the form of a near one.
FORM_FACTOR = 5
BITS_PER_WORD = 16
FILTER_BYTES = 128 << 20
#: Longer words share one filter.
_LAST_SHARD = 64
_CHARS_AT_ONCE = 1 << 20
#: Different words that a task counts before it sends them on.
_WORDS_COUNTED = 500_000
#: Words whose edits one task looks up.
_WORDS_PER_TASK = 20_000
_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))


def vocabulary(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, A to Z in lower case. Null
    and empty texts have no words. Tasks count their own words before these are shuffled."""
    long_enough = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(long_enough.findall(text.lower().decode("utf-8", "replace")))
                if len(counts) > _WORDS_COUNTED:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    counted = text_bytes(docs).mapInPandas(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(length, _BASE, np.uint64)], dtype=np.uint64)


def _same_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Words in groups of one length, each with its characters as a table of numbers."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    for length, group in by_length.items():
        step = max(1, _CHARS_AT_ONCE // length)
        for i in range(0, len(group), step):
            part = group[i : i + step]
            codes = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32)
            yield part, codes.reshape(len(part), length).astype(np.uint64)


class Filters:
    """Blocked Bloom filters, one after the other: ``starts`` holds each one's first block and
    the end of the last."""

    def __init__(self, starts: np.ndarray, blocks: np.ndarray | None = None):
        self.starts, self.blocks = starts, blocks

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits of each word hash."""
        shard = min(length, _LAST_SHARD)
        first, size = self.starts[shard], self.starts[shard + 1] - self.starts[shard]
        mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        bits = np.zeros(len(hashes), np.uint64)
        for i in range(4):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        return first + ((mixed >> np.uint64(32)) * size >> np.uint64(32)), bits

    def hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether each hash may be that of a word of ``length``; never False for one that is."""
        shard = min(length, _LAST_SHARD)
        if self.starts[shard] == self.starts[shard + 1]:
            return np.zeros(len(hashes), bool)
        block, bits = self.places(hashes, length)
        return self.blocks[block] & bits == bits


def build_filters(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> Filters:
    """The filters of all words; the driver holds ``filter_bytes`` at most."""
    shard = F.least(F.length("word"), F.lit(_LAST_SHARD)).alias("shard")
    sizes = np.zeros(_LAST_SHARD + 1, np.int64)
    for row in words.groupBy(shard).agg(F.count("*").alias("n")).collect():
        sizes[row["shard"]] = row["n"]
    most = max(0, filter_bytes // 8 - len(sizes))
    share = min(BITS_PER_WORD / 64, most / max(1, int(sizes.sum())))
    starts = np.cumsum(np.r_[0, np.ceil(sizes * share)]).astype(np.uint64)
    filters = Filters(starts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, codes in _same_length(list(batch["word"])):
                length = codes.shape[1]
                block, bits = filters.places((codes * _powers(length)[:-1]).sum(1, dtype=np.uint64), length)
                yield pd.DataFrame({"block": block.astype(np.int64), "bits": bits.view(np.int64)})

    set_bits = words.select("word").mapInPandas(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))
    found = set_bits.toArrow()
    filters.blocks = np.zeros(int(starts[-1]), np.uint64)
    filters.blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def _possible_edits(words: list[str], codes: np.ndarray, letters: np.ndarray, filters: Filters) -> Iterator[tuple[str, str]]:
    """(word, edit) for all edits that the filters let through: deletions, and replacements by
    letters further on in the alphabet. The other edits are these, seen from the other word."""
    length = codes.shape[1]
    powers = _powers(length)
    values = codes * powers[:-1]
    sums = np.cumsum(values, 1, dtype=np.uint64)
    whole = sums[:, -1:]
    # of equal letters in a row, deleting the last is enough
    rows, places = np.nonzero(np.c_[codes[:, 1:] != codes[:, :-1], np.ones(len(words), bool)])
    shorter = (sums - values + (whole - sums) * _UNBASE)[rows, places]
    held = filters.hold(shorter, length - 1)
    for row, at in zip(rows[held], places[held], strict=True):
        yield words[row], words[row][:at] + words[row][at + 1 :]
    for letter in letters:
        rows, places = np.nonzero(codes < letter)
        edited = whole[rows, 0] + (letter - codes[rows, places]) * powers[places]
        held = filters.hold(edited, length)
        for row, at in zip(rows[held], places[held], strict=True):
            yield words[row], words[row][:at] + chr(letter) + words[row][at + 1 :]


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Both ways round, every pair of near words in ``words`` (``word``, ``n``; each word once):
    ``word``, ``n``, ``near`` and its number ``near_n``."""
    spark = with_workers_ready(words).sparkSession
    found = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct()
    # at most as many as LETTERS has
    letters = np.array(sorted(ord(row["letter"]) for row in found.collect()), np.uint64)
    filters = spark.sparkContext.broadcast(build_filters(words, filter_bytes))
    tasks = 1 + words.count() // _WORDS_PER_TASK

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = dict(zip(batch["word"], batch["n"], strict=True))
            for part, codes in _same_length(list(batch["word"])):
                rows, size = [], 0
                for word, edit in _possible_edits(part, codes, letters, filters.value):
                    rows.append((word, counts[word], edit))
                    size += len(word)
                    if size > _CHARS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=["word", "n", "near"])
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=["word", "n", "near"])

    possible = words.select("word", "n").repartition(tasks).mapInPandas(run, "word string, n long, near string")
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = kept(possible.join(known, "near").select("word", "n", "near", "near_n"), "near_words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with the last form reached from each word as ``root``. A form
    is several times as frequent as its word, so chains are short; each pass doubles the steps."""
    roots = kept(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = kept(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, factor: int = FORM_FACTOR, filter_bytes: int = FILTER_BYTES
) -> DataFrame:
    """One row per word of the texts with at least ``min_chars`` letters and ``min_count`` occurrences:
    ``word``; ``form``, the most frequent near word (the first by code points, if tied) if it is
    ``factor`` times as frequent, else null; ``root``, where following the forms ends (the word
    itself without one); the numbers of occurrences ``n`` and ``form_n``; and ``n_near``, the number
    of near words. An empty table, or one of null and empty texts, gives no rows."""
    words = kept(vocabulary(docs, min_chars, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words, filter_bytes).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= factor * F.col("n")
    near = kept(
        near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")),
        "word_forms",
    )
    roots = _last_forms(near.where("form IS NOT NULL").select("word", "form"))
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
