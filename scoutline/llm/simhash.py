"""SimHash near-duplicate groups by meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most three bits have a common variant:
one reached by flipping at most one bit of the first and at most two of the
second. Every fingerprint emits its variants, Spark brings equal variants
together, and colliding fingerprints are linked. Two savings keep the balls
small without losing a link. Of any three differing bits two lie in the same
32-bit half, so only pairs of bits of one half are flipped; and fingerprints
three bits apart have opposite parity, so only those of even parity flip pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.components import connected_components
from scoutline.llm.storage import kept, read_table, text_bytes

MAX_DISTANCE = 3
HASH_SEED = 42
#: Variants that one reducing task sorts at a time, which bounds its memory.
VARIANTS_PER_BUCKET = 2_000_000
FINGERPRINTS_PER_BATCH = 2048

_BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)
_PAIRS = np.array([_BIT[i] | _BIT[j] for half in (0, 32) for i in range(half, half + 32) for j in range(half, i)])
#: What a variant's code flips: nothing, one bit, or two bits of one half.
_FLIPS = np.concatenate([np.zeros(1, np.uint64), _BIT, _PAIRS])
_NEAR = 65


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """Majority vote over the bits of the XXH64 values of all word shingles."""
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        count = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        size = min(1 << 16, count - start)
        hashes = np.fromiter((digest(next(shingles), HASH_SEED) for _ in range(size)), np.uint64, size)
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.bitwise_or.reduce(_BIT[votes * 2 > count], initial=np.uint64(0)))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint's bits as a long. A text without words
    (null, empty, white space) has fingerprint zero."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [fingerprint(text.lower().split(), shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": np.array(values, np.uint64).view(np.int64)})

    return text_bytes(docs).mapInPandas(run, "doc_id long, fp long")


def _emit(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All variants of the fingerprints and the code of the flip that made each."""
    even = fps[np.bitwise_count(fps) % 2 == 0]
    near, far = _FLIPS[:_NEAR], _FLIPS[_NEAR:]
    variants = np.concatenate([(fps[:, None] ^ near).ravel(), (even[:, None] ^ far).ravel()])
    codes = np.concatenate([np.tile(np.arange(_NEAR), len(fps)), np.tile(np.arange(_NEAR, len(_FLIPS)), len(even))])
    return variants, codes.astype(np.uint16)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Of the given links, enough to connect the same fingerprints."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    found = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            found.append((x, y))
    return found


def _meet(variants: np.ndarray, codes: np.ndarray) -> list[tuple[int, int]]:
    """Links among fingerprints with a common variant. Those at most one flip from
    it are all within two bits of each other and within three of the rest, so each
    is linked to the smallest of them only."""
    order = np.argsort(variants)
    ordered = variants[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.zeros(len(order), bool)
    shared[1:] |= same
    shared[:-1] |= same
    ordered, codes = ordered[shared], codes[order[shared]]
    if not len(ordered):
        return []
    owners = ordered ^ _FLIPS[codes]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    none = np.uint64(2**64 - 1)
    near = codes < _NEAR
    anchors = np.minimum.reduceat(np.where(near, owners, none), starts)
    met = np.logical_or.reduceat(near, starts)
    sizes = np.diff(np.r_[starts, len(ordered)])
    anchors, met = np.repeat(anchors, sizes), np.repeat(met, sizes)
    real = met & (owners != anchors) & (np.bitwise_count(owners ^ anchors) <= MAX_DISTANCE)
    links = np.unique(np.stack([owners[real], anchors[real]], 1), axis=0)
    return _forest(links[:, 0], links[:, 1])


def near_links(fps: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``fp``, distinct) which
    a chain of steps of at most three bits connects."""
    buckets = fps.count() * (_NEAR + len(_PAIRS) // 2) // VARIANTS_PER_BUCKET + 1

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            all_fps = batch["fp"].to_numpy().view(np.uint64)
            for start in range(0, len(all_fps), FINGERPRINTS_PER_BATCH):
                variants, codes = _emit(all_fps[start : start + FINGERPRINTS_PER_BATCH])
                mixed = (variants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
                owner = (mixed % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)
                order = np.argsort(owner, kind="stable")
                ends = np.cumsum(np.bincount(owner, minlength=buckets))
                parts = [p for p in np.split(order, ends[:-1])]
                yield pd.DataFrame(
                    {
                        "bucket": np.arange(buckets),
                        "variants": [variants[p].tobytes() for p in parts],
                        "codes": [codes[p].tobytes() for p in parts],
                    }
                )

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        variants = np.frombuffer(b"".join(group["variants"]), np.uint64)
        codes = np.frombuffer(b"".join(group["codes"]), np.uint16)
        links = np.array(_meet(variants, codes), np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    sent = fps.select("fp").mapInPandas(emit, "bucket long, variants binary, codes binary")
    return sent.groupBy("bucket").applyInPandas(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links of at most three differing
    bits reach. Exact copies share a fingerprint and are searched once; texts
    without words are linked like any other. An empty table gives no rows."""
    marked = kept(fingerprints(docs, shingle_words), "fingerprints")
    firsts = kept(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    roots = connected_components(near_links(firsts))
    rooted = firsts.join(roots, firsts.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = kept(rooted.join(lowest, "root").select("fp", "component_id"), "components")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every near-duplicate group the document with the smallest ``doc_id``."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(kept(others, "near_duplicates"), "doc_id", "left_anti").select(*docs.columns)
