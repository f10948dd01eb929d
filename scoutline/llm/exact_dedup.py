"""Exact duplicate groups by deterministic block naming.

Every text is cut into blocks of a fixed size, and each distinct block gets an
integer name by its place in sorted order. Adjacent names are then paired and
each distinct pair is named the same way, level after level, until a document
has one name. Two texts have equal names at equal levels exactly if they are
equal byte by byte: names come from comparing contents, never from a hash alone.

Blocks are sorted by (hash, content). Contents travel once, each distinct block
once per task; afterwards a hash stands for its block, except where two blocks
share a hash and the content goes along to tell them apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.storage import kept, read_table, text_bytes

BLOCK_BYTES = 4096


def _blocks(text: bytes, size: int) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)] or [b""]


def _block_hash(block: bytes, bits: int) -> int:
    return xxhash.xxh64_intdigest(block) >> (64 - bits + 1)


def _digests(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """``doc_id``, the digest of the normalised text and the hashes of its blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.lower() for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                    "hashes": [[_block_hash(b, bits) for b in _blocks(text, size)] for text in texts],
                }
            )

    return text_bytes(docs).mapInPandas(run, "doc_id long, text_sha256 string, hashes array<long>")


def _contents(docs: DataFrame, size: int, bits: int) -> DataFrame:
    """Every block with its place: ``doc_id``, ``pos``, ``hash``, ``block``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc_id, pos, _block_hash(block, bits), block)
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                for pos, block in enumerate(_blocks(text.lower(), size))
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "pos", "hash", "block"])

    return text_bytes(docs).mapInPandas(run, "doc_id long, pos long, hash long, block binary")


def _name_blocks(docs: DataFrame, leaves: DataFrame, size: int, bits: int) -> DataFrame:
    contents = _contents(docs, size, bits)
    # collect_set holds the different blocks of one hash: one, but for rare clashes
    sets = contents.groupBy("hash").agg(F.array_sort(F.collect_set("block")).alias("blocks"))
    sorted_blocks = sets.sortWithinPartitions("hash").select("hash", F.explode("blocks").alias("block"), F.size("blocks").alias("n"))
    names = kept(
        sorted_blocks.select(
            "hash", F.when(F.col("n") > 1, F.col("block")).alias("block"), F.monotonically_increasing_id().alias("name")
        ),
        "block_names",
    )
    plain = leaves.join(names.where("block IS NULL"), "hash").select("doc_id", "pos", "name")
    clashes = kept(names.where("block IS NOT NULL"), "clashing_blocks")
    if clashes.isEmpty():
        return plain
    return plain.union(contents.join(clashes, ["hash", "block"]).select("doc_id", "pos", "name"))


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES, hash_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest ``doc_id`` with an equal
    text, which stays), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal if identical after lower-casing A to Z; null counts as empty, and
    all empty texts are equal. An empty table gives no rows.
    """
    docs_digests = kept(_digests(docs, block_bytes, hash_bits), "digests")
    leaves = docs_digests.select("doc_id", F.posexplode("hashes").alias("pos", "hash"))
    named = kept(_name_blocks(docs, leaves, block_bytes, hash_bits), "level")
    longest = docs_digests.agg(F.max(F.size("hashes"))).first()[0] or 1
    lengths = docs_digests.select("doc_id", F.size("hashes").alias("left"))
    named = named.join(lengths, "doc_id")
    done, level = [], 0
    while True:
        done.append(named.where("left = 1").select("doc_id", F.lit(level).alias("level"), "name"))
        if longest == 1:
            break
        pairs = kept(
            named.where("left > 1")
            .groupBy("doc_id", F.floor(F.col("pos") / 2).alias("pos"))
            .agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
                F.ceil(F.max("left") / 2).alias("left"),
            ),
            "pairs",
        )
        names = pairs.select("first", "second").distinct().sortWithinPartitions("first", "second")
        names = kept(names.withColumn("name", F.monotonically_increasing_id()), "pair_names")
        named = kept(pairs.join(names, ["first", "second"]).select("doc_id", "pos", "name", "left"), "level")
        longest, level = (longest + 1) // 2, level + 1
    identity = done[0]
    for part in done[1:]:
        identity = identity.union(part)
    identity = kept(identity, "identities")
    groups = kept(
        identity.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    return (
        identity.join(groups, ["level", "name"])
        .join(docs_digests, "doc_id")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
