"""Formatting conversations for training with a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.storage import with_workers_ready
from scoutline.llm.templates import Template

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without ``<|``, which starts every control string: a backslash goes between,
    one more where there are some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def one_line(text: str) -> str:
    """A role as it can stand in a header line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def from_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, and ``learned``, the start and end (code
    points) of every marked span. Turns are in order of ``turn``, equal ones by role and text;
    null roles and texts are empty. Turns stream through sorted partitions, so a task
    holds one conversation at a time."""
    Template(template, {"escape": escape, "line": one_line})  # a faulty template fails here

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = Template(template, {"escape": escape, "line": one_line})
        rows = chain.from_iterable(zip(b["conv_id"], b["role"], b["text"], strict=True) for b in batches)
        for conv_id, group in groupby(rows, key=lambda row: row[0]):
            parts, spans, length = [], [], 0
            for text, marked in compiled.pieces(turns=({"role": role, "text": text} for _, role, text in group)):
                parts.append(text)
                if marked:
                    spans.append({"start": length, "end": length + len(text)})
                length += len(text)
            yield pd.DataFrame({"conv_id": [conv_id], "formatted": ["".join(parts)], "learned": [spans]})

    filled = with_workers_ready(turns).select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, "conv_id long, formatted string, learned array<struct<start: bigint, end: bigint>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, a line end after both), ``loss_chars`` and ``loss_sha256`` (all marked text), and
    ``formatted_chars``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["learned"], strict=True):
                turns, count = hashlib.sha256(), 0
                for found in _TURN.finditer(text):
                    turns.update(f"{from_line(found[1])}\n{unescape(found[2])}\n".encode())
                    count += 1
                learned = [unescape(text[s["start"] : s["end"]]) for s in spans]
                loss = hashlib.sha256("".join(learned).encode()).hexdigest()
                rows.append((conv_id, count, turns.hexdigest(), sum(map(len, learned)), loss, len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(rows, columns=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInPandas(run, schema)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted with the standard template and read back from it."""
    return read_back(format_conversations(turns))
