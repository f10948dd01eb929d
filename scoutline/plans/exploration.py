"""Exploration jobs over the stored round table: curation, identity audits and
value leaderboards. Each function takes a session and the folder holding the
tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.operators import curation, identity, leaderboards, profile
from scoutline.plans.output import write_job_table, write_table
from scoutline.session import new_output_dir
from scoutline.sources.tables import club_directory, player_rounds


def exploration_rows(spark: SparkSession, data_dir: str, seasons: Iterable[int] = curation.EXPLORATION_SEASONS) -> DataFrame:
    """Curated rows of ``seasons``, the input of every exploration report."""
    return curation.curate(player_rounds(spark, data_dir), seasons=seasons)


def curate_rounds(spark: SparkSession, data_dir: str, seasons: Iterable[int] | None = None) -> DataFrame:
    """The curated table over all seasons or the chosen ones, written to the shared folder."""
    curated = curation.curate(player_rounds(spark, data_dir), seasons=seasons)
    return write_job_table(curated, "curate_rounds", "curated")


def normalize_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw nickname with its normal form."""
    return identity.nickname_forms(player_rounds(spark, data_dir))


def zero_mean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player keys removed by curation for an exact zero mean of running averages."""
    return curation.zero_mean_players(player_rounds(spark, data_dir))


def player_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every numeric column per player key before the zero-mean removal."""
    return curation.player_means(player_rounds(spark, data_dir))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each curation step."""
    return curation.curation_funnel(player_rounds(spark, data_dir))


def curation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped raw row with its reason, written beside the curated table."""
    out = new_output_dir(spark, "curation")
    curated, rejected = curation.curate_and_reject(player_rounds(spark, data_dir))
    write_table(curated, f"{out}/curated")
    return write_table(rejected, f"{out}/rejected")


def namesake_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal nicknames shared by several player ids."""
    return identity.namesake_nicknames(player_rounds(spark, data_dir))


def renamed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids seen under several raw spellings."""
    return identity.renamed_players(player_rounds(spark, data_dir))


def value_leaderboard(spark: SparkSession, data_dir: str, seasons: Iterable[int] = curation.EXPLORATION_SEASONS) -> DataFrame:
    """The flagship report: the 20 regular players of ``seasons`` with the highest
    mean points per unit of opening price."""
    return leaderboards.value_leaderboard(exploration_rows(spark, data_dir, seasons))


def leaderboard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-decimal labels of the leaderboard's mean points."""
    return leaderboards.leaderboard_labels(value_leaderboard(spark, data_dir))


def value_leaderboard_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard within each position."""
    return leaderboards.value_leaderboard_within(exploration_rows(spark, data_dir), "posicao_id")


def value_leaderboard_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard within each season, over curation of all seasons."""
    curated = curation.curate(player_rounds(spark, data_dir), keep=("year",))
    return leaderboards.value_leaderboard_within(curated, "year").select(
        F.col("year").cast("int"), "apelido", "benefit_ratio", "pontos_num", "rank"
    )


def club_value_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs of the current season ranked by mean points per price."""
    curated = curation.curate(player_rounds(spark, data_dir), keep=("year",))
    return leaderboards.club_value_leaderboard(curated, club_directory(spark, data_dir), curation.CURRENT_SEASON)


def benefit_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration rows per 0.25-wide bin of points per price."""
    return leaderboards.benefit_ratio_histogram(exploration_rows(spark, data_dir))


def profile_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every curated column of the exploration rows."""
    return profile.profile_columns(exploration_rows(spark, data_dir), curation.CURATED_SCHEMA)


def player_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """First- against second-half points per price of every player and season."""
    curated = curation.curate(player_rounds(spark, data_dir), keep=("year",))
    return leaderboards.value_trend(curated)
