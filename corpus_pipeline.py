"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
the last one the packed pieces. Each result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutline.llm.decontaminate import drop_contaminated
from scoutline.llm.language_id import keep_identified
from scoutline.llm.line_dedup import drop_repeated_lines
from scoutline.llm.packing import pack_documents
from scoutline.llm.simhash import keep_one_of_each_group
from scoutline.llm.storage import kept, read_table

STAGES = [
    ("language", keep_identified),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), name)
    return docs
