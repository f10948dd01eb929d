"""The best squad a budget can buy, by exact dynamic programming over hundredths of price."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Players of each position code in a squad.
SQUAD = {1: 1, 2: 2, 3: 2, 4: 3, 5: 3, 6: 1}
MEMBERS_SCHEMA = (
    "rodada_id int, atleta_id bigint, posicao_id int, price double, "
    "cost double, forecast double, points double, best_points double"
)


def contenders(players: pd.DataFrame, value: str) -> pd.DataFrame:
    """``players`` without those who can't be in a best squad: as many others as their position has
    places cost no more and have a greater ``value``."""
    keep = pd.Series(False, players.index)
    for position, slots in SQUAD.items():
        top: list[float] = []
        for _, same in players[players["posicao_id"] == position].groupby("cents")[value]:
            top = heapq.nlargest(slots, [*top, *same])
            keep[same.index] = (same >= top[-1]) | (len(top) < slots)
    return players[keep]


def best_squad(players: pd.DataFrame, value: str, budget: int) -> pd.DataFrame | None:
    """The rows of ``players`` (``posicao_id``, ``cents`` and ``value``) that make the squad with the
    greatest sum of ``value`` for at most ``budget`` cents; None when there is no such squad."""
    # a squad's size is fixed, so lifting every price and the budget alike changes nothing
    lift = -min(0, int(players["cents"].min()))
    size = sum(SQUAD.values())
    room = min(budget + size * lift, size * (int(players["cents"].max()) + lift))
    if room < 0:
        return None
    best = np.zeros(room + 1)
    steps, offered = [], contenders(players, value)
    for position, slots in SQUAD.items():
        layers = [best, *(np.full(room + 1, -np.inf) for _ in range(slots))]
        for row in offered[offered["posicao_id"] == position].itertuples():
            cents = row.cents + lift
            if cents > room:
                continue
            taken = np.zeros((slots + 1, room + 1), bool)
            for k in range(slots, 0, -1):
                offer = layers[k - 1][: room + 1 - cents] + getattr(row, value)
                taken[k, cents:] = offer > layers[k][cents:]
                layers[k][cents:] = np.maximum(offer, layers[k][cents:])
            steps.append((position, row.Index, cents, np.packbits(taken, axis=1)))  # kept for every player
        best = layers[slots]
    if best[room] == -np.inf:
        return None
    chosen, left = [], dict(SQUAD)
    for position, index, cents, taken in reversed(steps):
        if left[position] and taken[left[position], room // 8] >> (7 - room % 8) & 1:
            chosen.append(index)
            left[position] -= 1
            room -= cents
    return players.loc[chosen]


def squads(candidates: DataFrame, budget: float = 100.0) -> DataFrame:
    """One row per member of each round's squad with the highest forecast, with the squad's
    ``cost``, ``forecast`` and ``points`` and the ``best_points`` any squad reaches.

    Of players with one position and price only the best few can be in a best squad.
    The others are left out first, so a round's group is bounded by the prices.
    """
    priced = candidates.filter(F.col("posicao_id").isin(*SQUAD) & F.col("preco_inicial").isNotNull()).withColumn(
        "cents", F.round(F.round("preco_inicial", 2) * 100).cast("bigint")
    )
    keep = max(SQUAD.values())
    tops = []
    for value in ("forecast", "points"):
        order = Window.partitionBy("rodada_id", "posicao_id", "cents").orderBy(F.desc(value), "atleta_id")
        tops.append(priced.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep).drop("place"))
    limit = round(budget * 100)

    def choose(players: pd.DataFrame) -> pd.DataFrame:
        players = players.sort_values("atleta_id", ignore_index=True)
        squad = best_squad(players, "forecast", limit)
        if squad is None:
            return pd.DataFrame(columns=[c.split()[0] for c in MEMBERS_SCHEMA.split(", ")])
        points = math.fsum(squad["points"])
        best = math.fsum(best_squad(players, "points", limit)["points"])
        return squad[["rodada_id", "atleta_id", "posicao_id"]].assign(
            price=squad["cents"] / 100,
            cost=int(squad["cents"].sum()) / 100,
            forecast=math.fsum(squad["forecast"]),
            points=points,
            best_points=max(best, points),
        )

    return tops[0].union(tops[1]).distinct().groupBy("rodada_id").applyInPandas(choose, MEMBERS_SCHEMA)
