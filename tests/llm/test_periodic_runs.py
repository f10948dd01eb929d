"""Periodic runs against a search of every lag. The texts are made up here."""

import hashlib
import random
from fractions import Fraction

from scoutline.llm.periodic_runs import _collapse, collapse_runs, summarise_runs


def plain_runs(words):
    """All runs: for every lag the stretches of matches, of which equal stretches keep the smallest lag."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = lag
        while start < len(words):
            end = start
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - start + lag >= max(24, 3 * lag):
                found.setdefault((start - lag, end), lag)
            start = end + 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def plain_text(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = rng.choices(rng.choice(["ab", "abc"]), k=rng.randint(1, 30))
        words += (unit * rng.randint(1, 8))[: rng.randint(1, 200)]
        if rng.random() < 0.3:
            words += words[-rng.randint(1, len(words)) :] * rng.randint(1, 3)
    return words


def test_runs_match_a_search_of_every_lag():
    rng = random.Random(1)
    texts = [made_up_words(rng) for _ in range(600)]
    found = list(_collapse([" ".join(words).encode() for words in texts], 24, 3))
    assert sum(len(runs) for runs, _ in found) > 500
    for words, (runs, text) in zip(texts, found, strict=True):
        assert runs == plain_runs(words)
        assert text.decode() == plain_text(words, runs)


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n\t", "a b", "no run here " * 2, "é " * 24, "a b  c\n" * 40, "x " * 200_000, "é " * 24]
    rows = [(i, text, i, "r", 0) for i, text in enumerate(texts)] + [(5, texts[5], 5, "r", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, best string, start int")
    collapsed = collapse_runs(docs)
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.text) for row in collapsed.collect()]
    assert sorted(found) == [
        (0, [], ""),
        (1, [], ""),
        (2, [], ""),
        (3, [], "a b"),
        (4, [], "no run here no run here"),
        (5, [(0, 24, 1)], "é"),
        (5, [(0, 24, 1)], "é"),
        (6, [(0, 120, 3)], "a b c"),
        (7, [(0, 200_000, 1)], "x"),
        (8, [(0, 24, 1)], "é"),
    ]
    assert summarise_runs(collapse_runs(docs.limit(0))).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    words = ("a b c " * 20 + "d " + "e f " * 30 + "g " + "h i " * 30 + "j").split()
    docs = spark.createDataFrame([(1, " ".join(words)), (2, "k")], "doc_id long, text string")
    first, second = sorted(summarise_runs(collapse_runs(docs)).collect())
    runs = plain_runs(words)
    best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))
    told = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    assert tuple(first) == (
        1, 3, *best, 30_000, hashlib.sha256(told.encode()).hexdigest(), hashlib.sha256(plain_text(words, runs).encode()).hexdigest()
    )
    assert tuple(second) == (2, 0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"k").hexdigest())
