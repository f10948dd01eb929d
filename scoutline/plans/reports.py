"""Quality, summary and statistics jobs over the stored round table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.functions.values import nan_to_null
from scoutline.operators import curation, quality, repair, statistics, summaries
from scoutline.operators.curation import played
from scoutline.plans.exploration import exploration_rows
from scoutline.plans.output import write_job_table
from scoutline.sources.tables import club_directory, player_rounds

QUANTILE_PROBS = (0.1, 0.25, 0.5, 0.75, 0.9)


def round_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, missing keys, flags and prices, zero opening prices and unknown
    positions per season and round."""
    return quality.round_quality_report(player_rounds(spark, data_dir))


def duplicate_round_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows delivered more than once, with their copies."""
    return quality.duplicate_round_rows(player_rounds(spark, data_dir))


def conflicting_round_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with differing rows for one season and round."""
    return quality.conflicting_round_rows(player_rounds(spark, data_dir))


def repair_round_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw round table with missing values filled from each player's other rows, written as a table."""
    return write_job_table(repair.repair_round_rows(player_rounds(spark, data_dir)), "repair_round_rows", "rounds")


def dedup_round_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with exact repeats collapsed, written to the shared folder."""
    return write_job_table(quality.dedup_round_rows(player_rounds(spark, data_dir)), "dedup_round_rows", "rounds")


def club_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad, appearances, points and prices per club and season."""
    return summaries.club_season_summary(player_rounds(spark, data_dir), club_directory(spark, data_dir))


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, appearances, points, clubs and latest nickname per player id."""
    return summaries.player_career_summary(player_rounds(spark, data_dir))


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose club changed between consecutive seasons."""
    return summaries.club_transfers(player_rounds(spark, data_dir))


def position_round_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played-row means per season, round and position."""
    return summaries.position_round_means(player_rounds(spark, data_dir))


def round_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best distinct scores of each season and round, ties kept."""
    return summaries.round_top_scorers(player_rounds(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean points over each player's last five played rounds of the season."""
    return summaries.rolling_form(player_rounds(spark, data_dir))


def exploration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty least-squares lines of the exploration charts."""
    return statistics.regression_summary(statistics.exploration_lines(exploration_rows(spark, data_dir)))


def regression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values and 95% bands of the exploration lines on 100 points."""
    return statistics.regression_bands(statistics.exploration_lines(exploration_rows(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of round, running average, points and opening price."""
    return statistics.correlation_matrix(exploration_rows(spark, data_dir))


def correlation_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation matrix per position."""
    rows = exploration_rows(spark, data_dir).filter(F.col("posicao_id").isNotNull())
    return statistics.correlation_matrix(rows, by=["posicao_id"])


def regressions_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running average against opening price per season and position."""
    curated = curation.curate(player_rounds(spark, data_dir), keep=("year",)).filter(F.col("posicao_id").isNotNull())
    lines = statistics.fit_lines(curated, "preco_inicial", "media_num", by=["year", "posicao_id"])
    return lines.select(F.col("year").cast("int"), "posicao_id", "n", "slope", "intercept", "r2")


def points_quantiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of round points per position."""
    rows = exploration_rows(spark, data_dir).filter(F.col("posicao_id").isNotNull() & F.col("pontos_num").isNotNull())
    return statistics.quantiles(rows, "pontos_num", ["posicao_id"], QUANTILE_PROBS)


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players listed per season."""
    return statistics.approx_distinct(player_rounds(spark, data_dir), "atleta_id", ["year"])


def price_quantiles_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median opening price of played rows per season and position."""
    raw = player_rounds(spark, data_dir)
    opening = nan_to_null("preco_num") - nan_to_null("variacao_num")
    rows = (
        raw.filter(played() & F.col("posicao_id").between(1, 6))
        .withColumn("opening", opening)
        .filter(F.col("opening").isNotNull())
    )
    return statistics.quantiles(rows, "opening", ["year", "posicao_id"], (0.5,)).select(
        "year", "posicao_id", F.col("value").alias("median_opening")
    )


def bootstrap_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resampled 95% band of each exploration line (1000 Poisson resamples)."""
    return statistics.bootstrap_bands(exploration_rows(spark, data_dir))
