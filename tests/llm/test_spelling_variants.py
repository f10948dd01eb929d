"""Spelling variants against all edits of every word. The texts are made up here."""

import random
import re
from collections import Counter

import pytest

from scoutline.llm.spelling_variants import spelling_variants


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word.translate(lower) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    letters, forms, found = {c for word in counts for c in word}, {}, {}
    for word in counts:
        edits = {word[:i] + word[i + 1 :] for i in range(len(word))}
        edits |= {word[:i] + c + word[j:] for i in range(len(word) + 1) for j in (i, i + 1) for c in letters}
        near = [edit for edit in edits if edit in counts and edit != word]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
        found[word] = len(near)
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], found[word], counts.get(form)))
    return rows


@pytest.mark.parametrize("filter_bytes", [1 << 20, 600])  # the small filters let almost everything through
def test_variants_match_all_edits(spark, filter_bytes):
    rng, words = random.Random(2), []
    for _ in range(60):
        word, n = "".join(rng.choices("abéÉz÷", k=rng.randint(5, 9))), 400
        while n > 1:
            words += [word] * n
            n //= rng.randint(2, 8)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", "bb"]) + word[at + rng.randint(0, 1) :]
    words += ["ß" * 90] * 40 + ["ß" * 45 + "x" + "ß" * 45] * 5 + ["ß" * 91] * 8
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]).upper().replace("É", rng.choice("éÉ")) for i in range(0, len(words), 50)] + [None, "", "- 7"]
    rows = [(i, text, 0, "w") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, word string")
    assert {tuple(row) for row in spelling_variants(docs, filter_bytes=filter_bytes).collect()} == plain_variants(texts)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "rare words only")], "doc_id long, text string")
    assert spelling_variants(docs).count() == 0
    assert spelling_variants(docs.limit(0)).count() == 0
