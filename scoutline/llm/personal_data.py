"""Personal data in texts: fixed patterns plus candidates that boosted trees accept.

E-mail addresses, IP addresses, card numbers and phone numbers in their regular
form are always found. Looser generators propose further spans: numbers in other
layouts, addresses written out. Gradient-boosted trees judge them by format and
by the words before them, never by the exact rule of a pattern. They learn from
which candidates the fixed patterns confirm, and from confirmed spans rewritten in
layouts that no pattern knows. An unconfirmed candidate in such a layout is no
counterexample, however often it occurs. The threshold is the lowest at which
held-out candidates reach the wanted precision.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.storage import kept, read_table, text_bytes

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
TREES, DEPTH = 20, 4

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}(?![A-Za-z0-9])")
_WRITTEN = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|[\[(]at[\])]) ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64})*", re.I)
_DOT = re.compile(r"\.|[\[(]dot[\])]", re.I)
_AT = re.compile(r"@|[\[(]at[\])]", re.I)
#: How people write the @ and the dots of an address.
_SPELLINGS = ((" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "(dot)"), (" [at] ", "."), (" @ ", " . "))
_HINTS = tuple(
    re.compile(p, re.I)
    for p in (r"phone|tel\b|call|fax|mobile|whatsapp", r"card|visa|credit|payment|iban", r"\bip\b|server|host|address", r"mail|contact|write to", r"order|date|invoice|version|page|\bno\b|\bid\b")
)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each @, so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def regular_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` in code points of what the fixed patterns find, in order."""
    found = [(*span, 0) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _features(text: str, start: int, end: int) -> list[float]:
    """Format of the span, and hints in the 40 characters before it."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    groups = [len(g) for g in re.findall("[0-9]+", span[:200])] or [0]
    counts = [*(span.count(c) for c in " .-()@"), len(_DOT.findall(span))]
    shape = [len(span), sum(groups), len(groups), groups[0], groups[-1], max(groups), span[0] == "+"]
    around = [before[-1:].isalnum(), text[end : end + 1].isalnum()]
    return [float(x) for x in (*shape, *counts, *around, *(bool(h.search(before)) for h in _HINTS))]


def candidates(text: str, regular: list[tuple[int, int, int]]) -> list[dict]:
    """Spans of the loose generators; ``label`` says whether a fixed pattern confirms the span."""
    found = []
    for pattern, kind in ((_NUMBER, 3), (_WRITTEN, 0)):
        if kind == 0 and "@" not in text and "at" not in text:
            continue
        for m in pattern.finditer(text):
            start, end = m.span()
            met = [k for s, e, k in regular if s < end and start < e]
            is_card = kind == 3 and len(_digits(m[0])) > 15
            row = {"start": start, "end": end, "kind": 2 if is_card else kind, "label": float(bool(met)), "made": False}
            found.append(row | {"layout": _layout(m[0], kind), "features": _features(text, start, end)})
    return found


def _layout(span: str, kind: int) -> str:
    """The lengths of a number's groups, or how many dots an address has after its @."""
    if kind:
        return " ".join(str(len(g)) for g in re.findall("[0-9]+", span))
    return f"@{len(_DOT.findall(_AT.split(span, maxsplit=1)[-1]))}"


def _rewritten(span: str, kind: int) -> tuple[str, str]:
    """A confirmed address or phone number in a layout that no pattern knows, empty if it has
    none, and what is left of it when it is spoilt. The span itself picks the layout."""
    pick = crc32(span.encode("utf-8", "replace"))
    if kind == 0:
        name, host = span.split("@")
        at, dot = _SPELLINGS[pick % len(_SPELLINGS)]
        return name + at + host.replace(".", dot), name + (at if pick & 64 else "@") + host.split(".")[0]
    groups = re.findall("[0-9]+", span)
    own = groups[1:] if len(groups) > 2 and pick & 64 else groups  # without the country's code
    forms = ("-".join(own), ".".join(own), " ".join(own), f"({own[0]}) {'-'.join(own[1:])}")
    # digits without groups could be any number
    return forms[pick % len(forms)] if len(own) > 1 else "", 2 * "".join(groups)


def examples(text: str, regular: list[tuple[int, int, int]]) -> list[dict]:
    """Rows like those of ``candidates``, made from confirmed spans, in the place of the span."""
    made = []
    for start, end, kind in regular:
        if kind in (0, 3):
            before, after = text[max(0, start - 40) : start], text[end : end + 1]
            for label, span in zip((1.0, 0.0), _rewritten(text[start:end], kind), strict=True):
                if span:
                    features = _features(before + span + after, len(before), len(before) + len(span))
                    row = {"start": start, "end": end, "kind": kind, "label": label, "made": True}
                    made.append(row | {"layout": _layout(span, kind), "features": features})
    return made


def _text(spans) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)


_SPAN = "start: bigint, end: bigint, kind: int"


def scan(docs: DataFrame) -> DataFrame:
    """Every document's regular spans with their counts and digest, and its candidates, with
    the examples made from its spans."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch["doc_id"], batch["text"], strict=True):
                text = raw.decode("utf-8", "replace")
                spans = regular_spans(text)
                counts = np.bincount([k for *_, k in spans], minlength=4).tolist()
                digest = hashlib.sha256(_text(spans).encode()).hexdigest()
                base = [{"start": s, "end": e, "kind": k} for s, e, k in spans]
                rows.append((doc_id, *counts, digest, base, candidates(text, spans) + examples(text, spans)))
            names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "candidates"]
            yield pd.DataFrame(rows, columns=names)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    candidate = f"struct<{_SPAN}, label: double, made: boolean, layout: string, features: array<double>>"
    schema = f"doc_id long, {counts}, base_sha256 string, base array<struct<{_SPAN}>>, candidates array<{candidate}>"
    return text_bytes(docs).mapInPandas(run, schema)


def accepted_candidates(proposed: DataFrame) -> DataFrame:
    """``proposed`` rows (of ``candidates`` and ``examples``) that no pattern confirms but the trees
    accept. They learn from half of all candidates and are judged by the others. Without both labels
    among these nothing can be learned or accepted."""
    layouts = kept(proposed.where("made AND label = 1").select("layout").distinct(), "rewritten_layouts")
    sorts = [
        proposed.where("label = 1 AND NOT made"),
        proposed.where("label = 0 AND NOT made").join(layouts, "layout", "left_anti").select(proposed.columns),
        proposed.where("label = 1 AND made"),
        proposed.where("label = 0 AND made"),
    ]
    # a span and what was made from it fall on the same side
    fit = (F.xxhash64("start", "doc_id") % 2 == 0).alias("fit")
    known = reduce(DataFrame.union, sorts).select("label", "made", array_to_vector("features").alias("features"), fit)
    known = kept(known, "training_candidates")
    sizes = known.where("fit").groupBy("label", "made").count().collect()
    if len({row["label"] for row in sizes}) < 2:
        return proposed.where("false")
    # found and rewritten ones, right and wrong, weigh the same, however many there are of each
    weight = F.coalesce(*[F.when((F.col("label") == r["label"]) & (F.col("made") == r["made"]), max(x["count"] for x in sizes) / r["count"]) for r in sizes])
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, weightCol="weight").fit(known.where("fit").withColumn("weight", weight))
    # candidates that the trees can hardly tell apart are taken together or not at all
    share = F.round(vector_to_array("probability")[1], 4)
    sorts_of = {"right": "label = 1", "spoilt": "label = 0 AND made", "wrong": "label = 0 AND NOT made"}
    counts = [F.count_if(F.expr(rule)).alias(name) for name, rule in sorts_of.items()]
    held = trees.transform(known.where("NOT fit")).groupBy(share.alias("p")).agg(*counts).toPandas().sort_values("p", ascending=False)
    # both labels weigh the same, however rare unconfirmed candidates are; made ones don't outweigh them
    right, spoilt, wrong = (held[name].cumsum() / max(1, held[name].sum()) for name in sorts_of)
    precision = (right / (right + np.maximum(spoilt, wrong))).to_numpy()
    enough = np.flatnonzero((precision >= PRECISION) & (held[list(sorts_of)].sum(axis=1).cumsum() > 20).to_numpy())
    if not len(enough):
        return proposed.where("false")
    judged = trees.transform(proposed.where("label = 0 AND NOT made").withColumn("features", array_to_vector("features")))
    return judged.where(share >= float(held["p"].iloc[enough[-1]]))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the number of regular spans of each kind, their
    digest ``base_sha256``, and ``spans``, all spans as ``kind:start:end``. Offsets count code
    points; accepted candidates may overlap each other. Null counts as empty."""
    scanned = kept(scan(docs), "personal_data")
    proposed = scanned.select("doc_id", F.inline("candidates"))
    extra = accepted_candidates(proposed).groupBy(F.col("doc_id").alias("extra_id"))
    extra = kept(extra.agg(F.collect_set(F.struct("start", "end", "kind")).alias("extra")), "accepted_spans")
    names = F.array(*map(F.lit, KINDS))
    joined = scanned.join(extra, F.col("doc_id") == F.col("extra_id"), "left")
    every = F.array_sort(F.concat("base", F.coalesce("extra", F.expr("filter(base, x -> false)"))), lambda a, b: _order(a, b))
    spans = F.transform(every, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"]))
    return joined.select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", F.array_join(spans, ",").alias("spans"))


def _order(a: F.Column, b: F.Column) -> F.Column:
    """By start, then kind, then end."""
    def key(x: F.Column) -> F.Column:
        return F.struct(x["start"], x["kind"], x["end"])

    return F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0)


def find_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data of all documents."""
    return personal_data(read_table(spark, data_dir, "documents"))
