"""Packing documents into training sequences of a fixed window.

Documents longer than the window are cut at its multiples; what remains of each
is one piece. Only the number of pieces of each length matters for a plan, so it
is made on that histogram: combinations of two or three lengths that fill a
window exactly are enumerated, a non-negative least-squares fit says how often to
use each, the counts are rounded down, and the lengths left over are packed greedily.
Where they no longer fill a window, the rest are laid end to end and cut at the
windows' ends. Each piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.llm.storage import kept, read_table, text_bytes
from scoutline.llm.tokens import END_ID, default_tokenizer, word_encoder

WINDOW = 2048
#: Parts in which the pieces of one length are ranked, so that a common length is spread out.
RANK_PARTS = 256
FIT_STEPS = 400
#: Share of a window that whole pieces may leave empty; beyond it, pieces are cut to fill it.
EMPTY_SHARE = 0.005


def combinations(window: int) -> np.ndarray:
    """Pairs and triples of lengths with sum ``window``; a pair has 0 in third place. Of the
    triples a spread of about eight for each shortest length is taken."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    triples = [
        (a, b, window - a - b)
        for a in range(1, window // 3 + 1)
        for b in range(a, (window - a) // 2 + 1, max(1, ((window - a) // 2 - a) // 8))
    ]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def fit_repeats(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares by accelerated
    projected gradient steps."""
    size = len(histogram)
    target = histogram.astype(float)
    target[0] = 0

    def spread(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(combos[:, k], x, size) for k in range(3))
        out[0] = 0
        return out

    uses = np.bincount(combos.ravel(), minlength=size)
    uses[0] = 0
    step = 1 / (3 * max(1, uses.max()))
    x = y = np.zeros(len(combos))
    pace = 1.0
    for _ in range(FIT_STEPS):
        gap = spread(y) - target
        new = np.maximum(0, y - step * gap[combos].sum(1))
        pace, before = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
        y = new + (before - 1) / pace * (new - x)
        x = new
    return x


def plan(histogram: np.ndarray) -> tuple[list[tuple[list[int], int]], np.ndarray]:
    """Contents of the sequences, as (piece lengths, number of such sequences), and the pieces that
    they leave over, to be cut. ``histogram`` counts the pieces by length, 0 to the window."""
    left = histogram.astype(np.int64).copy()
    window = len(left) - 1
    found = [([window], int(left[window]))] if left[window] else []
    left[0] = left[window] = 0
    combos = combinations(window)
    repeats = np.floor(fit_repeats(combos, left) + 1e-6).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] <= 0:
            break
        lengths, need = np.unique(combos[i][combos[i] > 0], return_counts=True)
        times = int(min(repeats[i], (left[lengths] // need).min()))
        if times:
            left[lengths] -= times * need
            found.append((combos[i][combos[i] > 0].tolist(), times))
    while left.any():
        space, chosen, free = window, [], left.copy()
        while space and len(fits := np.flatnonzero(free[: space + 1])):
            chosen.append(int(fits[-1]))
            free[fits[-1]] -= 1
            space -= fits[-1]
        if space > EMPTY_SHARE * window:
            break
        lengths, need = np.unique(chosen, return_counts=True)
        times = int((left[lengths] // need).min())
        left[lengths] -= times * need
        found.append((chosen, times))
    return found, left


class Slots:
    """The plan by piece length: which ranks go to which sequences, and where in them. The last
    ranks of a length, ``left`` in number, follow each other end to end after those sequences."""

    def __init__(self, planned: list[tuple[list[int], int]], left: np.ndarray):
        rows, first, used = [], 0, {}
        for lengths, times in planned:
            offset = 0
            for length in lengths:
                rank = used.get(length, 0)
                rows.append((length, rank, first, offset))
                used[length] = rank + times
                offset += length
            first += times
        rows.sort()
        self.length, self.rank, self.first, self.offset = np.array(rows, np.int64).reshape(-1, 4).T
        self.keys = self.length << 48 | self.rank
        sizes = left * np.arange(len(left))
        self.window, self.planned, self.line = len(left) - 1, first, np.cumsum(sizes) - sizes
        self.whole = np.array([used.get(length, 0) for length in range(len(left))])

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of each piece. One that reaches beyond the window goes on at
        the start of the next sequence."""
        position = self.line[lengths] + (ranks - self.whole[lengths]) * lengths
        sequence, offset = self.planned + position // self.window, position % self.window
        if len(self.keys):
            at = np.maximum(np.searchsorted(self.keys, lengths << 48 | ranks, side="right") - 1, 0)
            whole = ranks < self.whole[lengths]
            sequence = np.where(whole, self.first[at] + ranks - self.rank[at], sequence)
            offset = np.where(whole, self.offset[at], offset)
        return sequence, offset


def pieces(docs: DataFrame, tokenizer: str, window: int) -> DataFrame:
    """Every document's ids with its end id, cut at multiples of ``window``: ``doc_id``,
    ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``. Null counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(list(batch["text"])), strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                rows += [
                    (doc_id, i, min(window, len(ids) - i), crc32(ids[i : i + window].data), len(ids))
                    for i in range(0, len(ids), window)
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return text_bytes(docs).mapInPandas(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _cut_at_window(docs: DataFrame, beyond: DataFrame, tokenizer: str, window: int) -> DataFrame:
    """The pieces ``beyond`` the end of their window as two each. Their texts are encoded again for
    the checksums, which also tell apart documents that share an id."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for row, ids in zip(batch.itertuples(index=False), encoder.encode(list(batch["text"])), strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")[row.start : row.start + row.length]
                if crc32(ids.data) != row.ids_crc32:
                    continue
                first = window - row.offset
                for start, part, place in ((0, ids[:first], (row.sequence_id, row.offset)), (first, ids[first:], (row.sequence_id + 1, 0))):
                    rows.append((row.doc_id, row.start + start, len(part), crc32(part.data), row.doc_tokens, *place))
            if rows:
                yield pd.DataFrame(rows, columns=_COLUMNS)

    texts = text_bytes(docs).withColumnRenamed("doc_id", "text_id")
    joined = texts.join(beyond, F.col("text_id") == F.col("doc_id")).select(*_COLUMNS, "text")
    # equal rows of a repeated document give equal pieces
    return joined.mapInPandas(run, _SCHEMA).dropDuplicates(["sequence_id", "offset"])


_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
_SCHEMA = ", ".join(f"{name} long" for name in _COLUMNS)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, their place. The pieces
    of a sequence follow each other without gaps from offset 0. An empty table gives no rows."""
    tokenizer = tokenizer or default_tokenizer()
    cut = kept(pieces(docs, tokenizer, window), "pieces")
    cut = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS)))
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    sizes = kept(sizes.withColumn("before", before), "piece_counts")
    histogram = np.zeros(window + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # a row for each length up to the window
        histogram[length] = n
    slots = cut.sparkSession.sparkContext.broadcast(Slots(*plan(histogram)))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start")) - 1
    ranked = cut.withColumn("rank", rank).join(sizes, ["length", "part"])
    columns = _COLUMNS[:5]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = slots.value.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield batch[columns].assign(sequence_id=sequence, offset=offset)

    ranked = ranked.select(*columns, (F.col("rank") + F.col("before")).alias("rank"))
    placed = kept(ranked.mapInPandas(place, _SCHEMA), "placed_pieces")
    beyond = F.col("offset") + F.col("length") > window
    return placed.where(~beyond).union(_cut_at_window(docs, kept(placed.where(beyond), "pieces_to_cut"), tokenizer, window))


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return pack(read_table(spark, data_dir, "documents"))


def pack_documents(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents packed into sequences of 2048 ids. Null and empty texts take up their end id."""
    return pack(docs)
