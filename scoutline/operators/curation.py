"""Curation of the raw round table into the played rows of current players.

A raw row survives when its club and its raw nickname both occur among the
rows of the current season (played or not, null matching null) and the player
took the field. Survivors get the nickname normal form, a position label, the
opening price and the points per unit of opening price. Finally every player
key (normal nickname, player id) whose running averages have an exact mean of
zero is removed.

The key sets are distinct values of one season -- a few dozen clubs and a few
thousand nicknames -- and stored before the joins are planned, so that Spark
broadcasts them when their size allows and falls back to a shuffle join
otherwise. The zero-mean removal is a window over the player key (one read and
one shuffle of the played rows, groups bounded by a player's rounds); the
removed keys are listed by an aggregate with map-side combining.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.plans.output import write_job_table
from scoutline.functions.names import normal_nickname, position_label
from scoutline.functions.values import nan_to_null, safe_ratio

CURRENT_SEASON = 2024
EXPLORATION_SEASONS = (2023, 2024)
TRAINING_SEASONS = (2022, 2023, 2024)

DOUBLE_COLUMNS = ("pontos_num", "preco_num", "variacao_num", "media_num")

# Output columns of the curated table, in order, with their types.
CURATED_SCHEMA = (
    ("apelido", "string"),
    ("atleta_id", "bigint"),
    ("rodada_id", "int"),
    ("clube_id", "int"),
    ("posicao_id", "string"),
    ("variacao_num", "double"),
    ("media_num", "double"),
    ("pontos_num", "double"),
    ("preco_inicial", "double"),
    ("benefit_ratio", "double"),
)
CURATED_COLUMNS = tuple(name for name, _ in CURATED_SCHEMA)
PLAYER_KEY = ("apelido", "atleta_id")

# Exact decimal type for the zero-mean test: sums of doubles depend on order.
_EXACT = "decimal(38,12)"


def select_seasons(raw: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Rows of the listed seasons (all rows when ``seasons`` is None)."""
    if seasons is None:
        return raw
    return raw.filter(F.col("year").isin(sorted(set(seasons))))


def clean_doubles(raw: DataFrame) -> DataFrame:
    """NaN in the double columns becomes null."""
    present = [c for c in DOUBLE_COLUMNS if c in raw.columns]
    return raw.withColumns({c: nan_to_null(c) for c in present})


@dataclass(frozen=True)
class CurrentKeys:
    """The clubs (``_club``) and raw nicknames (``_nick``, with the normal form ``apelido_norm``) of
    the current season's rows, played or not, each once and null included."""

    clubs: DataFrame
    nicknames: DataFrame


def current_keys(raw: DataFrame, current_season: int = CURRENT_SEASON) -> CurrentKeys:
    """Both key sets from one read of the current season. The distinct pairs of club and nickname
    are written and read back: Spark then knows how small they are when it plans the joins, and
    doesn't shuffle the fact rows by club or nickname. Every row that curation keeps has a current
    nickname, so normal forms are computed here, once for each."""
    pairs = raw.filter(F.col("year") == current_season).select("clube_id", "apelido").distinct()
    pairs = write_job_table(pairs, "curation", "current_keys")
    nicknames = pairs.select(F.col("apelido").alias("_nick")).distinct()
    return CurrentKeys(
        pairs.select(F.col("clube_id").alias("_club")).distinct(),
        nicknames.select("_nick", normal_nickname("_nick").alias("apelido_norm")),
    )


def flag_current(raw: DataFrame, keys: CurrentKeys) -> DataFrame:
    """Add ``club_current`` and ``nickname_current``: whether the row's club and raw nickname occur
    among the current season's rows, null matching null; and the normal form ``apelido_norm`` of
    current nicknames.

    The key sets are distinct, so the left joins never multiply rows.
    """
    clubs, nicks = keys.clubs.withColumn("club_current", F.lit(True)), keys.nicknames.withColumn("nickname_current", F.lit(True))
    out = raw.join(clubs, raw["clube_id"].eqNullSafe(clubs["_club"]), "left").drop("_club")
    out = out.join(nicks, out["apelido"].eqNullSafe(nicks["_nick"]), "left").drop("_nick")
    return out.withColumns(
        {
            "club_current": F.coalesce("club_current", F.lit(False)),
            "nickname_current": F.coalesce("nickname_current", F.lit(False)),
        }
    )


def played(col: str = "entrou_em_campo") -> F.Column:
    """True only when the flag is true; false and missing are not played."""
    return F.coalesce(F.col(col), F.lit(False))


def current_played_rows(raw: DataFrame, keys: CurrentKeys) -> DataFrame:
    """Raw rows of current clubs and nicknames that took the field, with ``apelido_norm``."""
    raw = clean_doubles(raw)
    out = raw.join(keys.clubs, raw["clube_id"].eqNullSafe(keys.clubs["_club"]), "left_semi")
    return out.join(keys.nicknames, out["apelido"].eqNullSafe(keys.nicknames["_nick"])).drop("_nick").filter(played())


def shape_curated(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The curated columns of ``rows``, which have the normal nickname in ``apelido_norm``: position
    label, opening price and points per price."""
    opening = F.col("preco_num") - F.col("variacao_num")
    return rows.select(
        F.col("apelido_norm").alias("apelido"),
        F.col("atleta_id").cast("bigint").alias("atleta_id"),
        F.col("rodada_id").cast("int").alias("rodada_id"),
        F.col("clube_id").cast("int").alias("clube_id"),
        position_label("posicao_id").alias("posicao_id"),
        F.col("variacao_num").cast("double").alias("variacao_num"),
        F.col("media_num").cast("double").alias("media_num"),
        F.col("pontos_num").cast("double").alias("pontos_num"),
        opening.cast("double").alias("preco_inicial"),
        safe_ratio(F.col("pontos_num"), opening).cast("double").alias("benefit_ratio"),
        *[F.col(c) for c in keep],
    )


def player_sums(shaped: DataFrame) -> DataFrame:
    """Per player key (both non-null) the rows, the non-null running averages (``present``) and their
    exact ``total``. Sums of separate parts of the rows add up."""
    return (
        shaped.filter(F.col("apelido").isNotNull() & F.col("atleta_id").isNotNull())
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("media_num").alias("present"),
            F.sum(F.col("media_num").cast(_EXACT)).cast(_EXACT).alias("total"),
        )
    )


def zero_mean() -> Column:
    """Whether a player's sums give an exact mean of zero. Without any running average they don't."""
    return (F.col("present") > 0) & (F.col("total") == 0)


def zero_mean_keys(shaped: DataFrame) -> DataFrame:
    """Player keys whose running averages have an exact mean of zero, with their row counts."""
    return player_sums(shaped).filter(zero_mean()).select(*PLAYER_KEY, "rows")


# Buckets that spread rows without a full player key over the window's partitions.
_UNKEYED_BUCKETS = 1024


def remove_zero_mean(shaped: DataFrame) -> DataFrame:
    """Drop every row of a zero-mean player key; rows with a null key stay.

    A window over the player key sums the running averages beside each row, so
    the rows are read once and shuffled once by player; a player's group is
    bounded by the rounds of its seasons. Rows without a full key take no part
    and are spread over hash buckets instead of forming one group.
    """
    keyed = F.col("apelido").isNotNull() & F.col("atleta_id").isNotNull()
    bucket = F.when(keyed, F.lit(0)).otherwise(
        F.pmod(F.xxhash64("rodada_id", "clube_id", "pontos_num", "preco_inicial", "media_num"), F.lit(_UNKEYED_BUCKETS))
    )
    w = Window.partitionBy("apelido", "atleta_id", bucket)
    present = F.count("media_num").over(w)
    total = F.sum(F.col("media_num").cast(_EXACT)).over(w)
    zero = keyed & (present > 0) & (total == 0)
    return shaped.withColumn("_zero_mean", F.coalesce(zero, F.lit(False))).filter(~F.col("_zero_mean")).drop("_zero_mean")


def before_zero_mean(
    raw: DataFrame, current_season: int = CURRENT_SEASON, keep: Sequence[str] = (), keys: CurrentKeys | None = None
) -> DataFrame:
    """Curated rows before the zero-mean removal."""
    return shape_curated(current_played_rows(raw, keys or current_keys(raw, current_season)), keep)


def curate(
    raw: DataFrame,
    current_season: int = CURRENT_SEASON,
    seasons: Iterable[int] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The curated table: ten columns, plus any ``keep`` columns of the raw rows.

    ``seasons`` restricts the input before curation, so the key sets then come
    from the current season's rows within it.
    """
    shaped = before_zero_mean(select_seasons(raw, seasons), current_season, keep)
    return remove_zero_mean(shaped).select(*CURATED_COLUMNS, *keep)


def player_means(raw: DataFrame, current_season: int = CURRENT_SEASON, seasons: Iterable[int] | None = None) -> DataFrame:
    """Mean of every numeric column per player key, before the zero-mean removal."""
    shaped = before_zero_mean(select_seasons(raw, seasons), current_season)
    numeric = ("rodada_id", "clube_id", "variacao_num", "media_num", "pontos_num", "preco_inicial", "benefit_ratio")
    return (
        shaped.filter(F.col("apelido").isNotNull() & F.col("atleta_id").isNotNull())
        .groupBy(*PLAYER_KEY)
        .agg(*[F.avg(c).cast("double").alias(c) for c in numeric])
    )


def zero_mean_players(raw: DataFrame, current_season: int = CURRENT_SEASON, seasons: Iterable[int] | None = None) -> DataFrame:
    """The player keys that curation removes, with their row counts."""
    return zero_mean_keys(before_zero_mean(select_seasons(raw, seasons), current_season))


def with_first_rule(raw: DataFrame, current_season: int = CURRENT_SEASON) -> DataFrame:
    """Every raw row, unchanged, with ``apelido_norm`` (of current nicknames) and ``reason``, the first
    of these rules that it fails: former_club, former_nickname, not_played. Null if it passes them."""
    flagged = flag_current(raw, current_keys(raw, current_season))
    reason = (
        F.when(~F.col("club_current"), F.lit("former_club"))
        .when(~F.col("nickname_current"), F.lit("former_nickname"))
        .when(~played(), F.lit("not_played"))
    )
    return flagged.withColumn("reason", reason).drop("club_current", "nickname_current")


def split_curated(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The curated table and the rejected rows, from the stored rows of ``with_first_rule``.

    The player keys to remove are few and stored first, so the rows are joined where they lie.
    Their rows are rejected with the reason zero_mean."""
    shaped = shape_curated(clean_doubles(judged.filter(F.col("reason").isNull())))
    zero = write_job_table(zero_mean_keys(shaped).select(*PLAYER_KEY), "curation", "zero_mean_keys")
    curated = shaped.join(zero, list(PLAYER_KEY), "left_anti").select(*CURATED_COLUMNS)
    zero = zero.select(F.col("apelido").alias("_nick"), F.col("atleta_id").alias("_id"), F.lit("zero_mean").alias("_zero"))
    player = (F.col("apelido_norm") == F.col("_nick")) & (F.col("atleta_id") == F.col("_id"))
    marked = judged.join(zero, player, "left").withColumn("reason", F.coalesce("reason", "_zero"))
    return curated, marked.filter(F.col("reason").isNotNull()).drop("apelido_norm", "_nick", "_id", "_zero")


def curate_and_reject(raw: DataFrame, current_season: int = CURRENT_SEASON) -> tuple[DataFrame, DataFrame]:
    """The curated table, and every raw row that it leaves out with the first rule the row fails:
    former_club, former_nickname, not_played, zero_mean. The rows are judged and stored once."""
    return split_curated(write_job_table(with_first_rule(raw, current_season), "curation", "judged"))


def curation_rejects(raw: DataFrame, current_season: int = CURRENT_SEASON) -> DataFrame:
    """Every raw row that curation drops, unchanged, with its reason."""
    return curate_and_reject(raw, current_season)[1]


def _stack(df: DataFrame, stages: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"'{s}', bigint({s})" for s in stages)
    return df.selectExpr(f"stack({len(stages)}, {pairs}) as (stage, rows)")


def curation_funnel(raw: DataFrame, current_season: int = CURRENT_SEASON) -> DataFrame:
    """Rows left after each curation step: one aggregate over the flagged rows
    and one over the curated rows, stacked into (stage, rows)."""
    keys = current_keys(raw, current_season)
    flagged = flag_current(clean_doubles(raw), keys)
    club_ok = F.col("club_current")
    nick_ok = club_ok & F.col("nickname_current")
    play_ok = nick_ok & played()
    counts = flagged.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(club_ok, 1)).alias("club_current"),
        F.count(F.when(nick_ok, 1)).alias("nickname_current"),
        F.count(F.when(play_ok, 1)).alias("played"),
    )
    curated = remove_zero_mean(before_zero_mean(raw, keys=keys)).agg(
        F.count(F.lit(1)).alias("curated"),
        F.count(F.when(F.col("benefit_ratio").isNull(), 1)).alias("null_ratio"),
        F.count_distinct("apelido").alias("nicknames"),
    )
    return _stack(counts, ["raw", "club_current", "nickname_current", "played"]).unionByName(
        _stack(curated, ["curated", "null_ratio", "nicknames"])
    )
