"""Column profile of a table: position, name, type, non-null count, rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, types: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """One row per column in one aggregate pass over ``df``."""
    if types is None:
        types = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, (c, _) in enumerate(types)]
    counts = df.agg(*aggs)
    parts = ", ".join(
        f"{i + 1}, '{name}', '{typ}', _nn{i}" for i, (name, typ) in enumerate(types)
    )
    return counts.selectExpr(
        f"stack({len(types)}, {parts}) as (position, column, type, non_null)", "_rows as rows"
    ).select(F.col("position").cast("int"), "column", "type", F.col("non_null").cast("bigint"), F.col("rows").cast("bigint"))
