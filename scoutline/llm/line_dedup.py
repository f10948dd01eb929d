"""Removal of lines that repeat across the corpus, up to a few edits.

Near-equal lines are found with a segment-partition edit join. A line is cut into
one more segment than the edits allowed, so at least one segment survives them
unchanged. The segments are looked up among the substrings of other lines whose
length and place allow it, and lines that meet are verified with a banded
bit-parallel edit distance.

A segment that very many lines share would make too many pairs. There the join
goes on with what is left of each line without the start and end that all of them
share, or else without the segment, which must again share a segment, until the
groups are small. Lines that differ only within a few characters, such as a number,
are linked through the forms that these characters take with gaps, without pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.llm.components import connected_components
from scoutline.llm.storage import kept, read_table

MAX_EDITS = 2
#: Lines shorter than this stay wherever they occur.
MIN_CHARS = 30
#: Lines that may share a segment before the join looks at what is left of them.
GROUP_LINES = 256
#: Characters counted together, to tell most unlike lines apart before they are compared.
COUNTED = ["an0", "bo1", "cp2", "dq3", "er4", "fs5", "gt6", "hu7", "iv8", "jw9", "kx", "ly", "mz"]
#: Where lines differ within so few characters, they are linked by the forms of these characters.
MASKED_CHARS = 12
#: What stands for a segment that was cut out, and for a gap: no line holds a line break.
CUT, GAP = "\n", "\n?"
#: Met segments that are sent to every task, 8 bytes each; more are joined by a shuffle.
BROADCAST_SEGMENTS = 1_000_000


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two character arrays are at most ``edits`` edits apart.

    Number e of the state holds one bit for each diagonal of the band: whether the
    characters read so far match there with at most e edits. One step updates all
    diagonals of a number together.
    """
    width, full = 2 * edits + 1, (1 << (2 * edits + 1)) - 1
    # with e edits, the start reaches the e diagonals next to the middle one by insertions
    start = [sum(1 << (edits + d) for d in range(e + 1)) for e in range(edits + 1)]

    def matches(char: Column, b: Column, i: Column) -> Column:
        hits = [F.when(F.get(b, i + (d - edits)) == char, F.lit(1 << d)).otherwise(F.lit(0)) for d in range(width)]
        return reduce(lambda x, y: x.bitwiseOR(y), hits)

    def advance(state: Column, match: Column) -> Column:
        new = [state[0].bitwiseAND(match)]
        for e in range(1, edits + 1):
            changed = state[e - 1].bitwiseOR(F.shiftright(state[e - 1], 1)).bitwiseOR(F.shiftleft(new[e - 1], 1))
            new.append(state[e].bitwiseAND(match).bitwiseOR(changed).bitwiseAND(F.lit(full)))
        return F.array(*new)

    def verify(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        places = F.slice(F.sequence(F.lit(0), F.size(a)), 1, F.size(a))
        last = F.aggregate(
            places,
            F.array(*map(F.lit, start)),
            lambda state, i: _once(matches(F.get(a, i), b, i), lambda match: advance(state, match)),
        )
        bit = F.get(F.array(*(F.lit(1 << d) for d in range(width))), F.size(b) - F.size(a) + edits)
        return F.coalesce(last[edits].bitwiseAND(bit) != 0, F.lit(False))

    return _once(F.struct(a.alias("a"), b.alias("b")), verify)


def _segments(edits: int) -> list[tuple[bool, int, int, int]]:
    """What each line looks up: (is the line the longer one, how much longer, segment, shift).
    The shifts are those that the edits before and after the segment leave possible."""
    own = [(False, 0, i, 0) for i in range(edits + 1)]
    return own + [
        (True, longer, i, shift)
        for longer in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, longer - edits + i), min(i, longer + edits - i) + 1)
    ]


def _keys(lines: DataFrame, edits: int) -> DataFrame:
    """One row per line and segment looked up: ``key``, whether it is a ``probe`` of another line's
    segment, and its place in the line (``first``, ``length``)."""
    rows = []
    for probe, longer, i, shift in _segments(edits):
        size = F.length("rest") - longer
        first = F.floor(size * i / (edits + 1)).cast("int")
        length = F.floor(size * (i + 1) / (edits + 1)).cast("int") - first
        key = F.xxhash64("salt", size, F.lit(i), F.substring(F.col("rest"), first + shift + 1, length))
        rows.append(F.struct(F.lit(probe).alias("probe"), key.alias("key"), (first + shift).alias("first"), length.alias("length")))
    return lines.withColumn("segment", F.explode(F.array(*rows))).select(*lines.columns, "segment.*")


def _live(lines: DataFrame, edits: int) -> DataFrame:
    """The keyed rows of segments at which a line's own segment meets another line's look-up."""
    keyed = _keys(lines, edits)
    met = (
        keyed.groupBy("key")
        .agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"), F.max("probe").alias("probed"), F.min("probe").alias("unowned"))
        .where("low != high AND probed AND NOT unowned")
        .select("key")
    )
    met = kept(met, "met_segments")
    if met.count() <= BROADCAST_SEGMENTS:
        return keyed.join(F.broadcast(met), "key")
    # lines travel once, not once for each of their segments
    ids = kept(keyed.select("key", "line_id").join(met, "key").select("line_id").distinct(), "met_lines")
    return _keys(kept(lines.join(ids, "line_id", "left_semi").distinct(), "lines"), edits).join(met, "key")


def _counts(line: Column) -> Column:
    """How often the characters of each counted set occur."""
    return F.struct(*((F.length(line) - F.length(F.translate(line, chars, ""))).alias(chars) for chars in COUNTED))


def _may_be_near(a: Column, b: Column, edits: int) -> Column:
    """False where the counts of two lines differ by more than the edits can: by two for each."""
    return reduce(lambda x, y: x + y, (F.abs(a[chars] - b[chars]) for chars in COUNTED)) <= 2 * edits


def _common_start(a: Column, b: Column) -> Column:
    """How many characters two strings begin with alike."""
    other = F.array_position(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)), False)
    return F.when(other == 0, F.length(a)).otherwise(other - 1).cast("int")


def _frames(rows: DataFrame) -> DataFrame:
    """For each ``key``: how many characters all its rests share at the start (``head``) and at the end
    (``tail``), and the most that any has in between (``between``)."""
    back = F.reverse("rest")
    found = rows.groupBy("key").agg(
        _common_start(F.min("rest"), F.max("rest")).alias("head"),
        _common_start(F.min(back), F.max(back)).alias("back"),
        F.min(F.length("rest")).alias("least"),
        F.max(F.length("rest")).alias("most"),
    )
    tail = F.least("back", F.col("least") - F.col("head"))
    return found.select("key", "head", tail.alias("tail"), (F.col("most") - F.col("head") - tail).alias("between"))


def _masked(core: Column, edits: int) -> Column:
    """Hashes of all forms of a short string in which up to ``edits`` gaps replace a character or
    stand between two. A gap stands for one character or none, so strings with a form in
    common are that near, and strings that near have one. Cuts are never replaced."""

    def once_more(form: Column) -> Column:
        def at(i: Column) -> Column:
            before, after = F.slice(form, 1, i), F.slice(form, i + 1, F.size(form))
            replaced = F.concat(before, F.array(F.lit(GAP)), F.slice(form, i + 2, F.size(form)))
            fixed = F.coalesce(F.get(form, i).isin(CUT, GAP), F.lit(True))
            return F.array(F.concat(before, F.array(F.lit(GAP)), after), F.when(fixed, form).otherwise(replaced))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(form)), at))

    forms = F.array(F.filter(F.split(core, ""), lambda c: c != ""))
    for _ in range(edits):
        forms = F.array_distinct(F.flatten(F.transform(forms, once_more)))
    return F.transform(forms, lambda form: F.xxhash64(form))


def _linked_by_form(cores: DataFrame, edits: int) -> DataFrame:
    """Each line with the lowest one that shares a masked form of its core."""
    forms = cores.select("line_id", "salt", F.explode(_masked(F.col("core"), edits)).alias("form"))
    lowest = F.min("line_id").over(Window.partitionBy("salt", "form"))
    return forms.select(lowest.alias("a"), F.col("line_id").alias("b")).where("a != b").distinct()


def near_lines(lines: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Links ``a``, ``b`` between the ``line_id`` of lines (column ``line``, without line breaks, repeats
    welcome) that differ in at most ``edits`` edits. Any two such lines are linked, directly
    or, where very many lines are alike, through others."""
    frontier = lines.select("line_id", "line", F.col("line").alias("rest"), F.lit(0).cast("long").alias("salt"))
    short_core = max(MASKED_CHARS, 3 * (edits + 1))
    found = []
    while True:
        live = kept(_live(frontier, edits).dropDuplicates(["key", "probe", "line_id", "first"]), "live_segments")
        sizes = live.groupBy("key").agg(F.count("*").alias("n"))
        crowded = sizes.where(F.col("n") > GROUP_LINES).select("key")
        frames = kept(_frames(live.join(crowded, "key", "left_semi")), "crowded_segments")
        few = live.join(frames, "key", "left_anti")
        few = few.select("key", "probe", "line_id", "line", _counts(F.col("line")).alias("counts"))
        short = few.where("NOT probe").select("key", F.col("line_id").alias("a"), F.col("line").alias("short"), F.col("counts").alias("own"))
        long = few.where("probe").select("key", F.col("line_id").alias("b"), F.col("line").alias("long"), F.col("counts").alias("other"))
        # of two lines of one length, either could be the short one
        once = (F.length("short") < F.length("long")) | (F.col("a") < F.col("b"))
        likely = once & (F.col("a") != F.col("b")) & _may_be_near(F.col("own"), F.col("other"), edits)
        # comparing costs far more than the pairs' bytes tell, so their number of parts is fixed
        parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pairs = short.join(long, "key").where(likely).repartition(parts, "a", "b").dropDuplicates(["a", "b"])
        same = within_edits(F.split("short", ""), F.split("long", ""), edits)
        found.append(kept(pairs.where(same).select("a", "b"), "near_lines"))
        if frames.isEmpty():
            return reduce(DataFrame.union, found)
        framed = live.join(frames, "key").select(
            *live.columns,
            "between",
            (F.col("head") + F.col("tail") >= F.col("length")).alias("shrinks"),
            F.expr("substring(rest, head + 1, length(rest) - head - tail)").alias("core"),
            F.expr("xxhash64(salt, substring(rest, 1, head), substring(rest, length(rest) - tail + 1))").alias("frame"),
        )
        cores = framed.where(F.col("between") <= short_core).select("line_id", F.col("frame").alias("salt"), "core").distinct()
        found.append(kept(_linked_by_form(cores, edits), "near_lines"))
        cut = F.concat(F.expr("substring(rest, 1, first)"), F.lit(CUT), F.expr("substring(rest, first + length + 1)"))
        frontier = (
            framed.where(F.col("between") > short_core)
            .select(
                "line_id",
                "line",
                F.when(F.col("shrinks"), F.col("core")).otherwise(cut).alias("rest"),
                F.when(F.col("shrinks"), F.col("frame")).otherwise(F.col("key")).alias("salt"),
            )
            .distinct()
        )


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line that repeats an earlier one: ``doc_id``, ``pos`` (from zero) and ``first_id``, the
    document with the first line of its class. Earlier means a smaller ``doc_id``, then a
    smaller position; lines joined by a chain of near-equal ones are one class."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.length("line") >= min_chars)
    lines = lines.withColumn("line_id", F.xxhash64("line"))
    roots = kept(connected_components(near_lines(lines.select("line_id", "line"), edits)), "line_classes")
    places = lines.select("doc_id", "pos", "line_id", F.xxhash64(F.lit(1), "line").alias("twin"))
    placed = places.join(roots, places.line_id == roots.node, "left").select(
        "doc_id",
        "pos",
        F.coalesce("root", "line_id").alias("class"),
        F.when(F.col("root").isNull(), F.col("twin")).otherwise(0).alias("twin"),
    )
    placed = kept(placed, "line_places")
    firsts = placed.groupBy("class", "twin").agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"))
    firsts = kept(firsts.where("n > 1").drop("n"), "first_lines")
    return placed.join(firsts, ["class", "twin"]).where(F.struct("doc_id", "pos") > F.col("first")).select(
        "doc_id", "pos", F.col("first.doc_id").alias("first_id")
    )


def _cut_documents(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``docs`` with the places of their repeated lines (``_cut``, null without any), ``_first_ids``
    and what is left of the text (``_left``)."""
    removed = (
        repeated_lines(docs.select("doc_id", "text"), edits, min_chars)
        .groupBy(F.col("doc_id").alias("_cut_id"))
        .agg(F.collect_set("pos").alias("_cut"), F.array_sort(F.collect_set("first_id")).alias("_first_ids"))
    )
    joined = docs.join(kept(removed, "removed_lines"), docs["doc_id"] == F.col("_cut_id"), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_cut", i)), "\n")
    return joined.withColumn("_left", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(left))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col("_left").alias("text") if c == "text" else F.col(c) for c in docs.columns]


def without_repeats(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and three more columns: ``n_lines``
    before, ``n_removed`` and ``first_ids``, the documents where the removed lines came
    first. Null stays null and has no lines; a text can end up empty."""
    return _cut_documents(docs, edits, min_chars).select(
        *_columns(docs),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.coalesce(F.size("_cut"), F.lit(0)).alias("n_removed"),
        F.coalesce("_first_ids", F.array().cast("array<bigint>")).alias("first_ids"),
    )


def deduplicated_lines(spark, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated lines; those of which nothing but white space is left go.
    Null and empty texts stay as they are."""
    return _cut_documents(docs, MAX_EDITS, MIN_CHARS).where("_cut IS NULL OR _left RLIKE '[^ \\\\s]'").select(*_columns(docs))
