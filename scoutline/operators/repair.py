"""Filling of missing values in the raw round table from a player's other rows.

Everything a row may need is gathered once for each player and season: the nickname, club and
position if the season's rows agree on them, and for every round the price and the number of
games if the round's rows agree. One join then brings it to the rows. Rows without a player id
take no part in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.operators.curation import clean_doubles
from scoutline.sources.tables import RAW_COLUMNS

#: Columns filled with the season's only value.
CONSTANT = ("apelido", "clube_id", "posicao_id")


def _agreed(column: str) -> Column:
    """The only distinct value present in a group, else null."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def _known(rows: DataFrame) -> DataFrame:
    """Per player and season the agreed values, and a map from round to price and games."""
    keyed = rows.filter(F.col("atleta_id").isNotNull())
    per_round = (
        keyed.filter(F.col("rodada_id").isNotNull())
        .groupBy("year", "atleta_id", "rodada_id")
        .agg(_agreed("preco_num"), _agreed("jogos_num"))
        .groupBy("year", "atleta_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("rodada_id", F.struct("preco_num", "jogos_num")))).alias("_rounds"))
    )
    constant = keyed.groupBy("year", "atleta_id").agg(*[_agreed(c).alias(f"_{c}") for c in CONSTANT])
    joined = constant.join(per_round, ["year", "atleta_id"], "left")
    return joined.withColumnsRenamed({"year": "_year", "atleta_id": "_id"})


def repair_round_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with missing values filled where the player's other rows settle them, and
    ``filled``, the names of the filled columns in table order.

    A missing nickname, club or position takes the only one found in the player's season. A missing
    price change is the price less that of the round before; a missing played flag tells whether the
    number of games went up by one since then or stayed. Present values never change; NaN counts as
    missing, and what stays missing is null.
    """
    rows = clean_doubles(raw.select(*RAW_COLUMNS))
    known = _known(rows)
    joined = rows.filter(F.col("atleta_id").isNotNull()).join(
        known, (F.col("year") == known["_year"]) & (F.col("atleta_id") == known["_id"]), "left"
    )
    before = F.try_element_at("_rounds", F.col("rodada_id") - 1)
    more = F.col("jogos_num") - before["jogos_num"]
    found = {c: F.col(f"_{c}") for c in CONSTANT} | {
        "variacao_num": F.col("preco_num") - before["preco_num"],
        "entrou_em_campo": F.when(more == 1, F.lit(True)).when(more == 0, F.lit(False)),
    }
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull() & found[c].isNotNull(), F.lit(c)) for c in RAW_COLUMNS if c in found]))
    repaired = joined.select(*[F.coalesce(c, found[c]).alias(c) if c in found else F.col(c) for c in RAW_COLUMNS], filled.alias("filled"))
    without_id = rows.filter(F.col("atleta_id").isNull()).withColumn("filled", F.array().cast("array<string>"))
    return repaired.unionByName(without_id)
