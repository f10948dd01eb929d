"""Token ids of a corpus as compressed, checksummed blocks, in order of ``doc_id``.

The stored table has one row per block: ``part`` and ``block`` give its place, ``n_ids``,
``crc32`` and ``data`` are what the range coder needs, and ``doc_ids`` and ``doc_sizes`` list
the documents that begin in it. A part holds a run of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.llm import range_coder
from scoutline.llm.storage import kept, read_table, text_bytes
from scoutline.llm.tokens import END_ID, default_tokenizer, word_encoder

#: Bytes of text that go to one part.
PART_BYTES = 24_000_000
#: Blocks that are coded together.
BLOCKS_AT_ONCE = 2048


def encode_corpus(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The block table of all texts; null counts as empty, and each text ends with the end id."""
    tokenizer, block_ids = tokenizer or default_tokenizer(), range_coder.BLOCK_IDS

    def rows(ids: np.ndarray, documents: list[tuple[int, int]], part: int, first: int) -> pd.DataFrame:
        blocks = range_coder.encode(ids)
        starts = np.cumsum([0] + [n for _, n in documents[:-1]])
        owner = starts // block_ids
        index = [[documents[j] for j in range(*np.searchsorted(owner, [i, i + 1]))] for i in range(len(blocks))]
        return pd.DataFrame(
            {
                "part": part,
                "block": np.arange(first, first + len(blocks)),
                "n_ids": [n for n, *_ in blocks],
                "crc32": [c for _, c, _ in blocks],
                "data": [d for *_, d in blocks],
                "doc_ids": [[doc_id for doc_id, _ in x] for x in index],
                "doc_sizes": [[n for _, n in x] for x in index],
            }
        )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, held, documents, size, first, part = word_encoder(tokenizer), [], [], 0, 0, 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(list(batch["text"])), strict=True):
                held += [ids, np.array([END_ID], np.uint32)]
                documents.append((doc_id, len(ids) + 1))
                size += len(ids) + 1
                if size >= block_ids * BLOCKS_AT_ONCE:
                    yield (coded := rows(np.concatenate(held), documents, part, first))
                    held, documents, size, first = [], [], 0, first + len(coded)
        if held:
            yield rows(np.concatenate(held), documents, part, first)

    texts = text_bytes(docs)
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    schema = "part long, block long, n_ids long, crc32 long, data binary, doc_ids array<long>, doc_sizes array<long>"
    return ordered.withColumn("part", F.spark_partition_id()).mapInPandas(run, schema)


def read_corpus(blocks: DataFrame) -> DataFrame:
    """The documents of a block table: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, from the decoded ids."""

    def read(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        ids = []
        for i in range(0, len(group), BLOCKS_AT_ONCE):
            some = group.iloc[i : i + BLOCKS_AT_ONCE]
            ids.append(range_coder.decode(list(zip(some["n_ids"], some["crc32"], some["data"], strict=True))))
        ids = np.concatenate(ids)
        sizes = np.concatenate([np.asarray(x, np.int64) for x in group["doc_sizes"]])
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame(
            {
                "part": group["part"].iloc[0],
                "doc_id": np.concatenate([np.asarray(x, np.int64) for x in group["doc_ids"]]),
                "start": starts,
                "n_tokens": sizes,
                "ids_crc32": [crc32(ids[a : a + n].data) for a, n in zip(starts, sizes, strict=True)],
            }
        )

    found = blocks.groupBy("part").applyInPandas(read, "part long, doc_id long, start long, n_tokens long, ids_crc32 long")
    # one row per part, so this window stays small
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = sizes.select(F.col("part"), (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def stored_tokens(spark, data_dir: str) -> DataFrame:
    """All documents encoded, written and read back."""
    return read_corpus(kept(encode_corpus(read_table(spark, data_dir, "documents")), "token_files"))
