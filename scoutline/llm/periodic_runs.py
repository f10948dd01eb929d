"""Detection and collapsing of periodic runs: stretches of words that repeat themselves.

A run is a stretch of consecutive words with a smallest period q (words q apart are equal)
that no neighbouring word extends, of at least 24 words and three periods.

Words are read in order. Each one's earlier occurrences lie on diagonals, one for each lag;
an occurrence adds one to the match length of its diagonal, and a diagonal that ends with
enough matches emits a run. The table of diagonals stays sparse because a lag enters it only
once at least as many words before have matched: in a run of smallest period q, the nearest
place where that many words recur is exactly q back. So one earlier place for each doubling
of the lag is enough, however often a word occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.llm.storage import text_bytes

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words that must match before a lag is followed. A shortest run has this many matches, all
#: words but its first period: 24 - 8 at period 8, more at any other.
_CONTEXT = 16
_BYTES_AT_ONCE = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of twice as many words, from those of the halves."""
    value = (first ^ (first >> np.uint64(29))) * _MIX + second
    value = (value ^ (value >> np.uint64(32))) * _MIX
    return value ^ (value >> np.uint64(29))


def _earlier(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``at`` whose hash occurs more than once, in order, and for each the
    distance to the nearest earlier one with the same hash (0 for the first)."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeated = order[np.r_[same, False] | np.r_[False, same]]
    repeated = repeated[np.lexsort((at[repeated], hashes[repeated]))]
    found, values = at[repeated], hashes[repeated]
    lags = np.zeros(len(found), np.int64)
    if len(found):
        lags[1:] = np.where(values[1:] == values[:-1], found[1:] - found[:-1], 0)
    order = np.argsort(found)
    return found[order], lags[order]


def _occurrences(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(place, lag, words matched there before and with it) in order of place."""
    size, found = 1, []
    hashes = words
    while size < _CONTEXT:
        hashes = _joined(hashes[:-size], hashes[size:])
        size *= 2
    at = np.arange(len(hashes)) + size - 1
    while len(at):
        repeated, lags = _earlier(hashes, at)
        followed = (lags <= size) & (lags > (0 if size == _CONTEXT else size // 2))
        found.append(np.stack([repeated[followed], lags[followed], np.full(followed.sum(), size)], 1))
        # twice as many words can only recur where both halves do
        values = hashes[np.searchsorted(at, repeated)]
        before = np.searchsorted(repeated, repeated - size)
        whole = repeated[before] == repeated - size
        at, hashes = repeated[whole], _joined(values[before[whole]], values[whole])
        size *= 2
    if not found:
        return []
    every = np.concatenate(found)
    return every[np.lexsort((every[:, 1], every[:, 0]))].tolist()


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Iterator[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of every run in a sequence of 64-bit word hashes,
    as their last words pass. ``min_words`` and ``min_periods`` can be raised, not lowered."""
    if min_words < MIN_WORDS or min_periods < MIN_PERIODS:
        raise ValueError(f"runs need {MIN_WORDS} words and {MIN_PERIODS} periods at least")
    if len(words) < MIN_WORDS:
        return
    active: dict[int, tuple[int, int]] = {}  # lag: match length, last place

    def ended(before: int) -> Iterator[tuple[int, int, int]]:
        for lag in [lag for lag, (_, last) in active.items() if last < before]:
            matched, last = active.pop(lag)
            if matched + lag >= max(min_words, min_periods * lag):
                yield last - matched - lag + 1, matched + lag, lag

    for place, lag, context in _occurrences(words):
        yield from ended(place - 1)
        matched, _ = active.get(lag, (context - 1, 0))
        active[lag] = matched + 1, place
    yield from ended(len(words))


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive texts of some megabytes together; a longer text comes alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > _BYTES_AT_ONCE:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _collapse(texts: list[bytes], min_words: int, min_periods: int) -> Iterator[tuple[list, bytes]]:
    """The runs of every text by start and period, and the text without their repeats."""
    split = [text.split() for text in texts]
    ends = np.cumsum([0] + [len(words) for words in split])
    hashes = np.fromiter((hash(w) for words in split for w in words), np.int64, ends[-1]).view(np.uint64)
    # texts are told apart, so that no match reaches from one to the next
    hashes = _joined(hashes, np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends)))
    runs: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(hashes, min_words, min_periods):
        own = int(np.searchsorted(ends, start, "right")) - 1
        runs[own].append((start - int(ends[own]), length, period))
    for words, found in zip(split, runs, strict=True):
        found.sort(key=lambda run: (run[0], run[2]))
        if found:
            stays = np.ones(len(words), bool)
            for start, length, period in found:
                stays[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(stays)]
        yield found, b" ".join(words)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` (structs of ``start``, counted in words from
    zero, ``length`` and ``period``, by start and period) and ``text``, where of each run only
    the first period is left and single spaces part the words.

    Words are split at ASCII white space and compared byte by byte. Null counts as empty, an
    empty text has no runs, repeated rows are treated alike, and an empty table gives no rows.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, last in _slices(batch["text"].str.len().to_numpy()):
                part = batch.iloc[first:last]
                runs, texts = zip(*_collapse(list(part["text"]), min_words, min_periods), strict=True)
                named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "runs": named, "text": texts})

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text binary"
    return text_bytes(docs).mapInPandas(run, schema).withColumn("text", F.col("text").cast("string"))


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods (by exact length over period;
    then the first start, then the shortest period) and checksums of all runs and of the text."""

    def order(a: Column, b: Column) -> Column:
        fewer = b["length"] * a["period"] - a["length"] * b["period"]
        tie = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(fewer != 0, fewer).otherwise(tie)).cast("int")

    told = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = collapsed.withColumn("best", F.get(F.array_sort("runs", order), F.lit(0)))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(told, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
