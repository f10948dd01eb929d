"""Season, club and player summaries of the raw round table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.values import nan_to_null
from scoutline.operators.curation import played

# Sub-groups per group when ranking distinct values: a large round is ranked in
# this many pieces first, and only each piece's best values meet in one task.
RANK_SPLITS = 64


def club_season_summary(raw: DataFrame, clubs: DataFrame) -> DataFrame:
    """Per season and club (null club its own group): squad, appearances, points
    and prices, with the club's name from the directory."""
    is_played = played()
    points = F.when(is_played, nan_to_null("pontos_num"))
    agg = raw.groupBy("year", "clube_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("atleta_id").alias("players"),
        F.count(F.when(is_played, 1)).alias("played_rows"),
        F.sum(points).alias("points"),
        F.avg(points).alias("mean_points"),
        F.avg(nan_to_null("preco_num")).alias("mean_price"),
    )
    names = clubs.select(F.col("clube_id").cast("int").alias("_cid"), "nome")
    return agg.join(names, agg["clube_id"] == names["_cid"], "left").select(
        "year", "clube_id", "nome", "rows", "players", "played_rows", "points", "mean_points", "mean_price"
    )


def player_career_summary(raw: DataFrame) -> DataFrame:
    """Per player id over all seasons: span, appearances, points, clubs and the
    nickname of the latest round (smallest spelling on ties)."""
    rows = raw.filter(F.col("atleta_id").isNotNull())
    is_played = played()
    latest = F.when(
        F.col("apelido").isNotNull() & F.col("rodada_id").isNotNull(),
        F.struct((-F.col("year")).alias("y"), (-F.col("rodada_id")).alias("r"), F.col("apelido").alias("a")),
    )
    return rows.groupBy("atleta_id").agg(
        F.min("year").alias("first_season"),
        F.max("year").alias("last_season"),
        # seasons and clubs of one player are a handful: a set per player is
        # cheaper than the row-duplicating plan of an exact distinct count
        F.size(F.collect_set("year")).cast("bigint").alias("seasons"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_played, 1)).alias("played_rows"),
        F.sum(F.when(is_played, nan_to_null("pontos_num"))).alias("total_points"),
        F.size(F.collect_set("clube_id")).cast("bigint").alias("clubs"),
        F.min(latest)["a"].alias("last_apelido"),
    )


def season_clubs(raw: DataFrame) -> DataFrame:
    """The club of each player and season: that of its latest round, smallest club on ties."""
    rows = raw.filter(F.col("atleta_id").isNotNull() & F.col("rodada_id").isNotNull() & F.col("clube_id").isNotNull())
    return rows.groupBy("atleta_id", "year").agg(
        F.min(F.struct((-F.col("rodada_id")).alias("r"), F.col("clube_id").alias("c")))["c"].alias("clube_id")
    )


def club_transfers(raw: DataFrame) -> DataFrame:
    """Players whose club in season Y differs from their club in season Y - 1."""
    clubs = season_clubs(raw)
    w = Window.partitionBy("atleta_id").orderBy("year")
    return (
        clubs.withColumns({"_prev_year": F.lag("year").over(w), "from_clube_id": F.lag("clube_id").over(w)})
        .filter((F.col("_prev_year") == F.col("year") - 1) & (F.col("from_clube_id") != F.col("clube_id")))
        .select("atleta_id", "year", "from_clube_id", F.col("clube_id").alias("to_clube_id"))
    )


def position_round_means(raw: DataFrame) -> DataFrame:
    """Means of points, opening price and price change of played rows per season,
    round and position code."""
    price, change = nan_to_null("preco_num"), nan_to_null("variacao_num")
    return (
        raw.filter(played())
        .groupBy("year", "rodada_id", "posicao_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(nan_to_null("pontos_num")).alias("mean_points"),
            F.avg(price - change).alias("mean_opening"),
            F.avg(change).alias("mean_change"),
        )
    )


def top_distinct_values(
    df: DataFrame, group: Sequence[str], value: str, k: int, splits: int = RANK_SPLITS
) -> DataFrame:
    """The k highest distinct values of ``value`` in each group, with their dense rank.

    Distinct values are first ranked within ``splits`` hash pieces of each group;
    the k best of every piece are the only candidates for the group's k best, so
    the final ranking sees at most k * splits rows per group.
    """
    values = df.select(*group, value).distinct()
    piece = F.pmod(F.hash(value), F.lit(splits))
    local = Window.partitionBy(*group, piece.alias("_piece")).orderBy(F.desc(value))
    candidates = values.withColumn("_piece", piece).withColumn("_r", F.dense_rank().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(F.desc(value))
    return (
        candidates.withColumn("rank", F.dense_rank().over(final).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*group, value, "rank")
    )


def round_top_scorers(raw: DataFrame, k: int = 5) -> DataFrame:
    """The k best distinct point scores of each season and round, ties kept."""
    scores = (
        raw.filter(
            played() & F.col("atleta_id").isNotNull() & F.col("rodada_id").isNotNull() & F.col("pontos_num").isNotNull()
        )
        .withColumn("pontos_num", nan_to_null("pontos_num"))
        .filter(F.col("pontos_num").isNotNull())
        .select("year", "rodada_id", "atleta_id", "pontos_num")
        .distinct()
    )
    best = top_distinct_values(scores, ["year", "rodada_id"], "pontos_num", k)
    return scores.join(best, ["year", "rodada_id", "pontos_num"], "inner").select(
        "year", "rodada_id", "atleta_id", "pontos_num", "rank"
    )


def rolling_form(raw: DataFrame, window_rounds: int = 5) -> DataFrame:
    """Mean round points over each player's last ``window_rounds`` played rounds of
    the season (repeats and corrections of a round averaged first)."""
    per_round = (
        raw.filter(
            played() & F.col("atleta_id").isNotNull() & F.col("rodada_id").isNotNull() & F.col("pontos_num").isNotNull()
        )
        .groupBy("atleta_id", "year", "rodada_id")
        .agg(F.avg(nan_to_null("pontos_num")).alias("round_points"))
    )
    w = Window.partitionBy("atleta_id", "year").orderBy("rodada_id").rowsBetween(-(window_rounds - 1), 0)
    return per_round.select(
        "atleta_id",
        "year",
        "rodada_id",
        "round_points",
        F.count(F.lit(1)).over(w).cast("int").alias("rounds"),
        F.avg("round_points").over(w).alias("form_5"),
    )
