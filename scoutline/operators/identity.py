"""Player identity audits: nickname normal forms, namesakes and renamed players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.names import normal_nickname


def nickname_forms(raw: DataFrame) -> DataFrame:
    """Each distinct raw nickname with its normal form and its row count."""
    return (
        raw.filter(F.col("apelido").isNotNull())
        .groupBy(F.col("apelido").alias("apelido_raw"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("apelido_raw", normal_nickname("apelido_raw").alias("apelido"), "rows")
    )


def namesake_nicknames(raw: DataFrame) -> DataFrame:
    """Normal nicknames held by two or more player ids.

    Spellings are counted per raw nickname first (a small pre-aggregate), so
    the distinct counts never need the rows of a hot nickname in one task.
    """
    per_spelling = (
        raw.filter(F.col("apelido").isNotNull() & F.col("atleta_id").isNotNull())
        .groupBy("apelido", "atleta_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("form", normal_nickname("apelido"))
    )
    return (
        per_spelling.groupBy(F.col("form").alias("apelido"))
        .agg(
            F.count_distinct("atleta_id").alias("players"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.count_distinct(F.col("apelido")).alias("spellings"),
        )
        .filter(F.col("players") >= 2)
    )


def renamed_players(raw: DataFrame) -> DataFrame:
    """Player ids published under two or more raw nickname spellings."""
    per_spelling = (
        raw.filter(F.col("apelido").isNotNull() & F.col("atleta_id").isNotNull())
        .groupBy("atleta_id", "apelido")
        .agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
    )
    return (
        per_spelling.groupBy("atleta_id")
        .agg(
            F.array_sort(F.collect_list("apelido")).alias("spellings"),
            F.count_distinct(normal_nickname("apelido")).alias("forms"),
            F.min("y0").cast("int").alias("first_year"),
            F.max("y1").cast("int").alias("last_year"),
            F.count(F.lit(1)).alias("_n"),
        )
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
