"""Benchmark decontamination by a prefix-filtered join of word shingles.

An item is looked for in windows of ten consecutive words, or as a whole if it is
shorter. A text that contains a window contains every shingle of it, so it is
enough to look for the window's rarest shingle in the corpus: its prefix in the
order of rarity. Where that shingle occurs, the window's place follows; it must
lie within the text, and its words are then compared one by one.

The corpus is read against blocks of benchmark shingles of a bounded size, so
its words are never shuffled; only the few matching places are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.storage import kept, read_table
from scoutline.llm.words import plain_words

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
#: Benchmark shingles held by every task at a time, about 100 MB at most.
SHINGLES_PER_BLOCK = 1_000_000


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id`` and ``window``, the word sequences to look for."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), size).alias("window")
    )


def _shingle(words: str, at: F.Column, length: int) -> F.Column:
    """The hash of ``length`` words from the zero-based place ``at``."""
    return F.xxhash64(F.lit(length), *(F.get(words, at + i) for i in range(length)))


def _places(docs: DataFrame, shingles: DataFrame, lengths: list[int], reach: int) -> DataFrame:
    """Where the shingles occur: ``doc_id``, ``place``, ``shingle`` and the words around it."""
    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    at = words.select("doc_id", "words", F.posexplode("words").alias("place", "word"))
    found = []
    for length in lengths:
        hashed = at.where(F.col("place") + length <= F.size("words")).withColumn("shingle", _shingle("words", F.col("place"), length))
        first = F.greatest(F.col("place") - reach, F.lit(0))
        found.append(
            hashed.join(F.broadcast(shingles), "shingle").select(
                "doc_id", "place", "shingle", first.alias("first"), F.slice("words", first + 1, 2 * reach + length).alias("around")
            )
        )
    return reduce(DataFrame.union, found)


def contained_windows(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every occurrence of an item's window in a text: ``doc_id``, ``item_id``, ``start``
    (zero-based word) and ``length``. Texts and items that are null or have no words
    have none; repeated items count once."""
    windows = _windows(benchmark, window_words).distinct()
    length = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    offsets = kept(windows.withColumn("length", length), "windows")
    lengths = sorted(row[0] for row in offsets.select("length").distinct().collect())
    shingled = [
        offsets.where(F.col("length") == n)
        .select("item_id", "window", F.explode(F.sequence(F.lit(0), F.size("window") - n)).alias("offset"))
        .withColumn("shingle", _shingle("window", F.col("offset"), n))
        for n in lengths
    ]
    if not shingled:
        return docs.select("doc_id").where("false").selectExpr("doc_id", "0L item_id", "0 start", "0 length")
    shingles = kept(reduce(DataFrame.union, shingled), "benchmark_shingles")
    known = shingles.select("shingle").distinct()
    blocks = known.count() // SHINGLES_PER_BLOCK + 1
    parts = [
        _places(docs, known.where(F.pmod(F.col("shingle"), F.lit(blocks)) == block), lengths, window_words)
        for block in range(blocks)
    ]
    places = kept(reduce(DataFrame.union, parts), "shingle_places")
    rarity = places.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (
        shingles.join(rarity, "shingle", "left")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("prefix"))
        .where("prefix.n > 0")
        .select("item_id", "window", "prefix.offset", "prefix.shingle")
    )
    start = F.col("place") - F.col("offset")
    within = (start >= F.col("first")) & (start - F.col("first") + F.size("window") <= F.size("around"))
    same = F.slice("around", start - F.col("first") + 1, F.size("window")) == F.col("window")
    return (
        places.join(kept(rarest, "window_prefixes"), "shingle")
        .where(within)
        .where(same)
        .select("doc_id", "item_id", start.alias("start"), F.size("window").alias("length"))
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``n_items``, ``items_sha256`` (of the occurring items' ids, sorted as
    text and comma-joined) and ``contaminated``. Without words everything is zero."""
    found = contained_windows(docs, benchmark, window_words)
    spans = F.collect_set(F.struct("start", "length"))
    inside = F.flatten(F.transform("spans", lambda x: F.sequence(x["start"], x["start"] + x["length"] - 1)))
    hit = (
        found.groupBy("doc_id")
        .agg(spans.alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select(F.col("doc_id").alias("hit_id"), F.size(F.array_distinct(inside)).alias("n_hit"), F.array_sort("items").alias("items"))
    )
    counted = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(kept(hit, "contaminated"), F.col("doc_id") == F.col("hit_id"), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """How much of the benchmark every document contains."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no window of any benchmark item."""
    found = contained_windows(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(kept(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)
