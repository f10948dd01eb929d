"""Repaired round rows against a plain search of each player's other rows. The rows are made up here."""

import math
import random

from scoutline.operators.repair import repair_round_rows
from scoutline.sources.tables import RAW_COLUMNS
from tests.oracle import assert_same_rows

SCHEMA = (
    "year int, rodada_id int, atleta_id bigint, apelido string, clube_id int, posicao_id int, status_id int, "
    "pontos_num double, preco_num double, variacao_num double, media_num double, jogos_num int, entrou_em_campo boolean"
)


def missing(value):
    return value is None or value != value


def only(values):
    found = {v for v in values if not missing(v)}
    return found.pop() if len(found) == 1 else None


def plain_repair(rows):
    named = [dict(zip(RAW_COLUMNS, row, strict=True)) for row in rows]
    for row in named:
        row.update({k: None for k, v in row.items() if missing(v)})
    for row in named:
        new, same = dict(row), []
        if row["atleta_id"] is not None:
            same = [r for r in named if (r["year"], r["atleta_id"]) == (row["year"], row["atleta_id"])]
        for column in ("apelido", "clube_id", "posicao_id"):
            if row[column] is None:
                new[column] = only(r[column] for r in same)
        before = [r for r in same if None not in (r["rodada_id"], row["rodada_id"]) and r["rodada_id"] == row["rodada_id"] - 1]
        price, games = only(r["preco_num"] for r in before), only(r["jogos_num"] for r in before)
        if row["variacao_num"] is None and None not in (price, row["preco_num"]):
            new["variacao_num"] = row["preco_num"] - price
        if row["entrou_em_campo"] is None and None not in (games, row["jogos_num"]):
            new["entrou_em_campo"] = {1: True, 0: False}.get(row["jogos_num"] - games)
        yield (*new.values(), [c for c in RAW_COLUMNS if new[c] != row[c]])


def test_repair_matches_a_plain_search(spark):
    rng = random.Random(5)

    def some(*values):
        return rng.choice([*values, None])

    rows = [
        (rng.choice([2023, 2024]), some(1, 2, 3, 4), some(*range(30)), some("João", "João", "joão"), some(10, 10, 20), some(1, 1, 2), 7,
         some(1.0, math.nan), some(4.0, 5.5, math.nan), some(0.5, math.nan), some(1.0), some(1, 2, 3), some(True, False))
        for _ in range(150)
    ]
    repaired = repair_round_rows(spark.createDataFrame(rows, SCHEMA))
    found = repaired.collect()
    assert_same_rows(found, plain_repair(rows))
    assert {name for row in found for name in row.filled} == {"apelido", "clube_id", "posicao_id", "variacao_num", "entrou_em_campo"}


def test_repair_of_no_rows(spark):
    assert repair_round_rows(spark.createDataFrame([], SCHEMA)).count() == 0
