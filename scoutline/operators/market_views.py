"""Views of the ingested market rows: latest state, price moves, status counts,
repeated bodies and the join with curated history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.sources.market import valid_snapshots

STATE_COLUMNS = (
    "atleta_id", "snapshot_id", "fetched_at", "rodada_id", "apelido", "clube_id", "posicao_id", "status_id",
    "pontos_num", "media_num", "variacao_num", "preco_num", "jogos_num",
)


def latest_state(market_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per player, the element of the latest fetched snapshot (then the greatest
    snapshot id, then the greatest position). One aggregate with map-side
    combining: each task keeps one candidate per player. ``keep`` names further columns."""
    payload = [c for c in (*STATE_COLUMNS, *keep) if c != "atleta_id"]
    order = F.struct(
        F.col("fetched_at").alias("_f"), F.col("snapshot_id").alias("_s"), F.col("position").alias("_p"),
        *[F.col(c) for c in payload],
    )
    return (
        market_rows.filter(F.col("atleta_id").isNotNull())
        .groupBy("atleta_id")
        .agg(F.max(order).alias("_best"))
        .select("atleta_id", *[F.col(f"_best.{c}").alias(c) for c in payload])
    )


PERIOD_COLUMNS = ("apelido", "clube_id", "posicao_id", "status_id")


def player_observations(market_rows: DataFrame) -> DataFrame:
    """What each snapshot says of each player: the element at the greatest position."""
    last = F.max(F.struct("position", "fetched_at", *PERIOD_COLUMNS)).alias("_last")
    found = market_rows.filter(F.col("atleta_id").isNotNull()).groupBy("atleta_id", "snapshot_id").agg(last)
    return found.select("atleta_id", "snapshot_id", "_last.fetched_at", *[f"_last.{c}" for c in PERIOD_COLUMNS])


def player_periods(observations: DataFrame) -> DataFrame:
    """The stretches of time in which a player's nickname, club, position and status stayed the same,
    with the number of snapshots in each. Snapshots that don't list the player are passed over."""
    times = Window.partitionBy("atleta_id").orderBy("fetched_at", "snapshot_id")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(times)) for c in PERIOD_COLUMNS])
    placed = observations.withColumns({
        "_place": F.row_number().over(times),
        "_same": same,
        "_all": F.count(F.lit(1)).over(Window.partitionBy("atleta_id")),
    })
    starts = placed.filter((F.col("_place") == 1) | ~F.col("_same"))
    ends = F.coalesce(F.lead("_place").over(times), F.col("_all") + 1)
    return starts.select(
        "atleta_id", F.col("snapshot_id").alias("first_snapshot_id"), *PERIOD_COLUMNS, F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(times).alias("valid_to"), (ends - F.col("_place")).cast("bigint").alias("snapshots"),
    )


def price_moves(market_rows: DataFrame) -> DataFrame:
    """Each player's price at every snapshot listing it (first position only),
    with the price at the player's previous snapshot and the change."""
    first = (
        market_rows.filter(F.col("atleta_id").isNotNull())
        .groupBy("atleta_id", "snapshot_id")
        .agg(F.min(F.struct("position", "fetched_at", "preco_num")).alias("_e"))
        .select("atleta_id", "snapshot_id", "_e.fetched_at", "_e.preco_num")
    )
    w = Window.partitionBy("atleta_id").orderBy("fetched_at", "snapshot_id")
    prev = F.lag("preco_num").over(w)
    return first.select(
        "atleta_id", "snapshot_id", "fetched_at", "preco_num",
        prev.alias("prev_preco_num"), (F.col("preco_num") - prev).alias("delta"),
    )


def status_counts(market_rows: DataFrame) -> DataFrame:
    """Listed players by status in every valid snapshot (null status its own group)."""
    return market_rows.groupBy("snapshot_id", "status_id").agg(
        F.first("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("players")
    )


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Valid snapshots whose body repeats that of a valid snapshot with a smaller id.

    Bodies are compared by SHA-256 digest and length rather than shuffled whole:
    bodies are hundreds of kilobytes, the digest 32 bytes.
    """
    valid = valid_snapshots(snapshots).select(
        "snapshot_id", "fetched_at", F.sha2("body", 256).alias("_h"), F.length("body").alias("_n")
    )
    first = valid.groupBy("_h", "_n").agg(F.min("snapshot_id").alias("first_snapshot_id"))
    return (
        valid.join(first, ["_h", "_n"])
        .filter(F.col("snapshot_id") > F.col("first_snapshot_id"))
        .select("snapshot_id", "fetched_at", "first_snapshot_id")
    )


def history_join(state: DataFrame, curated: DataFrame) -> DataFrame:
    """Latest market price beside each player's curated history (inner on atleta_id)."""
    hist = (
        curated.filter(F.col("atleta_id").isNotNull())
        .groupBy("atleta_id")
        .agg(
            F.count(F.lit(1)).alias("hist_rows"),
            F.avg("pontos_num").alias("hist_points"),
            F.avg("benefit_ratio").alias("hist_ratio"),
        )
    )
    joined = state.select("atleta_id", "apelido", "preco_num").join(hist, "atleta_id", "inner")
    return joined.select(
        "atleta_id", "apelido", "preco_num", "hist_rows", "hist_points", "hist_ratio",
        F.when(F.col("preco_num") != 0, F.col("hist_points") / F.col("preco_num")).alias("value_now"),
    )
