"""Forecasts know nothing of their own round, and squads are the best there are."""

import itertools
import random

import pandas as pd
from pyspark.sql import functions as F

from scoutline.models import forecast
from scoutline.operators import squads
from scoutline.plans import forecasting
from scoutline.sources.tables import player_rounds
from tests.oracle import data_dir


def test_inputs_ignore_their_own_round_and_later_ones(spark):
    raw = player_rounds(spark, data_dir("sf0.001"))
    later = (F.col("year") == 2024) & (F.col("rodada_id") >= 10)
    changed = raw.withColumn("pontos_num", F.when(later, F.col("pontos_num") * -3 + 1).otherwise(F.col("pontos_num")))
    columns = ["atleta_id", "rodada_id", *forecast.INPUTS]
    before, after = (
        forecast.player_round_history(rows).filter("year < 2024 OR rodada_id <= 10").select("year", *columns)
        for rows in (raw, changed)
    )
    assert before.count() > 0 and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_longer_training_and_error(spark):
    folder = data_dir("sf0.01")
    found = forecasting.compare_training_seasons(spark, folder).orderBy("first_season").collect()
    assert [r.first_season for r in found] == list(range(2018, 2024))
    assert [r.train_rows for r in found] == sorted((r.train_rows for r in found), reverse=True)
    assert all(r.mse < r.baseline_mse for r in found if r.train_rows >= 10000)
    forecasts = forecasting.forecast_round_points(spark, folder)
    assert forecasts.filter("forecast IS NULL").isEmpty()
    error = forecasts.agg(F.avg(F.pow(F.col("forecast") - F.col("points"), 2))).first()[0]
    assert abs(error - found[4].mse) < 1e-6 and forecasts.count() == found[4].forecasts


def test_best_squad_equals_trying_all():
    rng = random.Random(5)
    for _ in range(5):
        rows = [(p, rng.randint(-2, 30), rng.uniform(-3, 9)) for p, n in squads.SQUAD.items() for _ in range(n + 1)]
        players = pd.DataFrame(rows, columns=["posicao_id", "cents", "value"])
        cents, values = players["cents"].tolist(), players["value"].tolist()
        groups = [
            list(itertools.combinations(players[players["posicao_id"] == p].index, n)) for p, n in squads.SQUAD.items()
        ]
        for budget in (60, 150, 400):
            sums = [
                sum(values[i] for part in pick for i in part)
                for pick in itertools.product(*groups)
                if sum(cents[i] for part in pick for i in part) <= budget
            ]
            found = squads.best_squad(players, "value", budget)
            assert (found is None) == (not sums)
            if sums:
                assert abs(found["value"].sum() - max(sums)) < 1e-9
                assert found["cents"].sum() <= budget
                assert found["posicao_id"].value_counts().to_dict() == squads.SQUAD


def test_backtest_stays_within_budget(spark):
    folder = data_dir("sf0.01")
    small, large = (
        {r.rodada_id: r for r in forecasting.backtest_squads(spark, folder, budget).collect()} for budget in (80.0, 100.0)
    )
    assert small and set(small) <= set(large)
    for name, budget in ((small, 80), (large, 100)):
        assert all(r.cost <= budget and r.points <= r.best_points for r in name.values())
    assert all(large[k].forecast >= r.forecast - 1e-9 and large[k].best_points >= r.best_points - 1e-9 for k, r in small.items())


def test_model_comparison_matches_plain_means(spark):
    folder = data_dir("sf0.001")
    found = {r.model: r for r in forecasting.compare_forecast_models(spark, folder).collect()}
    rounds = forecast.played_rounds(player_rounds(spark, folder)).toPandas()
    for judged, trained, column in ((2023, [2022], "validation_mse"), (2024, [2022, 2023], "test_mse")):
        train, current = rounds[rounds["year"].isin(trained)], rounds[rounds["year"] == judged].sort_values("rodada_id")
        mean = (train["points"] * train["rows"]).sum() / train["rows"].sum()
        average = current.groupby("atleta_id")["points"].transform(lambda p: p.expanding().mean().shift()).fillna(mean)
        assert abs(found["mean"][column] - ((mean - current["points"]) ** 2).mean()) < 1e-9
        assert abs(found["average"][column] - ((average - current["points"]) ** 2).mean()) < 1e-9
    assert [r.model for r in found.values() if r.chosen] == [min(found.values(), key=lambda r: (r.validation_mse, r.model)).model]


def test_market_squad_is_the_best_there_is(spark):
    folder = data_dir("sf0.1")  # the smaller tables list too few players for a squad
    players = forecasting.market_squad(spark, folder).toPandas()
    assert players["forecast"].notna().all() and players["atleta_id"].is_unique
    squad = players[players["chosen"]]
    assert squad["posicao_id"].value_counts().to_dict() == squads.SQUAD and squad["cost"].sum() <= 100 + 1e-9
    table = players.assign(cents=(players["cost"] * 100).round().astype(int))
    best = squads.best_squad(table, "forecast", 10_000)
    assert abs(best["forecast"].sum() - squad["forecast"].sum()) < 1e-9
    real = player_rounds(spark, folder).filter("year = 2024 AND entrou_em_campo").groupBy("atleta_id").agg(F.avg("pontos_num").alias("real"))
    assert players.merge(real.toPandas(), on="atleta_id")[["forecast", "real"]].corr().iloc[0, 1] > 0


def test_players_who_can_not_be_chosen_are_left_out():
    rng = random.Random(6)
    rows = [(p, rng.randint(1, 2000), rng.uniform(-3, 9)) for p in squads.SQUAD for _ in range(2000)]
    players = pd.DataFrame(rows, columns=["posicao_id", "cents", "value"])
    left = squads.contenders(players, "value")
    assert len(left) < 300
    for row in players.drop(left.index).sample(50, random_state=1).itertuples():
        better = players[(players["posicao_id"] == row.posicao_id) & (players["cents"] <= row.cents) & (players["value"] > row.value)]
        assert len(better) >= squads.SQUAD[row.posicao_id]
