"""Packing of made-up documents: every id lies in one place, and little room is left."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from scoutline.llm import packing, tokens


@pytest.mark.parametrize("shortest, longest", [(350, 500), (150, 341), (5, 60), (512, 512), (1, 3000)])
def test_sequences_are_full_whatever_the_lengths(spark, shortest, longest):
    rng, window = random.Random(shortest), 1024
    texts = ["a " * (rng.randint(shortest, longest) - 1) for _ in range(400)] + [None, "", "b " * 700]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(402, texts[402], 0), (402, "c " * 701, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    found = packing.pack(docs, window=window).collect()
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0] + [n for _, n in parts])[:-1].tolist()
        assert sum(n for _, n in parts) <= window
    held = sum(row.length for row in found)
    assert sorted(sequences) == list(range(len(sequences))) and len(sequences) <= held / window * 1.01 + 1
    encoder, expected = tokens.WordEncoder(tokens.default_tokenizer()), defaultdict(list)
    for (doc_id, text, _), ids in zip(rows, encoder.encode([(t or "").encode() for _, t, _ in rows]), strict=True):
        expected[doc_id].append(np.append(ids, tokens.END_ID).astype("<u4"))
    assert held == sum(len(ids) for own in expected.values() for ids in own)
    for row in found:
        parts = [ids[row.start : row.start + row.length] for ids in expected[row.doc_id] if len(ids) == row.doc_tokens]
        assert row.ids_crc32 in {crc32(part.data) for part in parts}
