"""Forecasts of the current season's points, and what squads picked by them would have scored."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutline.functions.values import nan_to_null
from scoutline.models import forecast
from scoutline.operators.market_views import latest_state
from scoutline.operators.squads import SQUAD, squads
from scoutline.plans.output import write_job_table, write_table
from scoutline.session import new_output_dir
from scoutline.sources import market
from scoutline.sources.tables import market_snapshots, player_rounds, table_state

FORECAST_SEASON = 2024
TRAINING_SEASONS = (2022, 2023)
SEASON_CHOICES = tuple(tuple(range(first, FORECAST_SEASON)) for first in range(2018, FORECAST_SEASON))


def _of_seasons(history: DataFrame, seasons: Iterable[int]) -> DataFrame:
    seasons = sorted(set(seasons))
    if not seasons or seasons[-1] >= FORECAST_SEASON:
        raise ValueError(f"training seasons must lie before {FORECAST_SEASON}: {seasons}")
    return history.filter(F.col("year").isin(seasons))


#: Where this application saved its forecast models.
_MODELS: dict[tuple, str] = {}


def _model_key(raw: DataFrame, data_dir: str, seasons: Iterable[int]) -> tuple:
    return raw.sparkSession.sparkContext.applicationId, data_dir.rstrip("/"), tuple(sorted(set(seasons))), table_state(raw)


def forecast_round_points(spark: SparkSession, data_dir: str, seasons: Iterable[int] = TRAINING_SEASONS) -> DataFrame:
    """Every player's forecast and real points in each round of the current season. Saves the
    model beside the forecasts. Fails when the training seasons hold no played row."""
    raw, out = player_rounds(spark, data_dir), new_output_dir(spark, "forecast_round_points")
    history = write_table(forecast.player_round_history(raw), f"{out}/history")
    train = _of_seasons(history, seasons)
    if train.isEmpty():
        raise ValueError("the training seasons hold no played row")
    model = forecast.fit_forecast_model(train)
    model.write().save(f"{out}/model")
    _MODELS[_model_key(raw, data_dir, seasons)] = f"{out}/model"
    return write_table(forecast.forecasts(model, history.filter(F.col("year") == FORECAST_SEASON)), f"{out}/forecasts")


def backtest_squads(spark: SparkSession, data_dir: str, budget: float = 100.0) -> DataFrame:
    """Per round the squad with the highest forecast within ``budget``, its real points and
    the most that any squad could have scored. The members are written as a table."""
    members = write_job_table(squads(forecast_round_points(spark, data_dir), budget), "backtest_squads", "members")
    return members.select("rodada_id", "cost", "forecast", "points", "best_points").distinct()


def compare_training_seasons(
    spark: SparkSession, data_dir: str, choices: Sequence[Sequence[int]] = SEASON_CHOICES
) -> DataFrame:
    """The forecast error for each choice of training seasons, beside that of always
    forecasting their mean points. Choices without a played row are left out."""
    history = write_job_table(
        forecast.player_round_history(player_rounds(spark, data_dir)), "compare_training_seasons", "history"
    )
    current = history.filter(F.col("year") == FORECAST_SEASON)
    schema = "first_season int, train_rows bigint, forecasts bigint, mse double, baseline_mse double"
    results = [spark.createDataFrame([], schema)]
    for seasons in choices:
        train = _of_seasons(history, seasons)
        n, mean = train.agg(F.sum("rows"), F.sum(F.col("rows") * F.col("points")) / F.sum("rows")).first()
        if not n:
            continue
        scored = forecast.forecasts(forecast.fit_forecast_model(train), current)
        results.append(
            scored.agg(
                F.lit(min(seasons)).alias("first_season"),
                F.lit(n).cast("bigint").alias("train_rows"),
                F.count(F.lit(1)).alias("forecasts"),
                F.avg(F.pow(F.col("forecast") - F.col("points"), 2)).alias("mse"),
                F.avg(F.pow(F.lit(mean) - F.col("points"), 2)).alias("baseline_mse"),
            )
        )
    return reduce(DataFrame.union, results)


def market_squad(spark: SparkSession, data_dir: str, budget: float = 100.0) -> DataFrame:
    """Every player on the market with the points forecast for the next round; ``chosen`` marks the
    squad with the highest forecast within ``budget``, which is written as a table. The forecasts come
    from the model that ``forecast_round_points`` saved; it runs first if there is none yet."""
    raw = player_rounds(spark, data_dir)
    key = _model_key(raw, data_dir, TRAINING_SEASONS)
    if key not in _MODELS:
        forecast_round_points(spark, data_dir)
    state = latest_state(market.ingest(market_snapshots(spark, data_dir)))
    state = state.withColumn("preco_inicial", nan_to_null("preco_num")).filter(F.col("posicao_id").isin(*SQUAD) & F.col("preco_inicial").isNotNull())
    out = new_output_dir(spark, "market_squad")
    state = write_table(state.select("atleta_id", "apelido", "rodada_id", "posicao_id", "preco_inicial"), f"{out}/candidates")
    coming = forecast.next_round_inputs(raw, state, FORECAST_SEASON)
    found = write_table(forecast.forecasts(PipelineModel.load(_MODELS[key]), coming), f"{out}/forecasts")
    one_round = found.withColumns({"rodada_id": F.lit(0), "points": F.col("forecast")})
    members = write_table(squads(one_round, budget), f"{out}/squad").select("atleta_id", F.lit(True).alias("member"))
    return (
        state.join(found.select("atleta_id", "forecast"), "atleta_id")
        .join(members, "atleta_id", "left")
        .select(
            "atleta_id", "apelido", "posicao_id", F.round("preco_inicial", 2).alias("cost"), "forecast",
            F.coalesce("member", F.lit(False)).alias("chosen"),
        )
    )


def compare_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast errors of four kinds of model: trained on the first training season and judged on
    the second (``validation_mse``), and trained on both and judged on the current season
    (``test_mse``). ``chosen`` marks the best on validation, which is saved as trained on both."""
    out = new_output_dir(spark, "compare_forecast_models")
    history = forecast.with_season_average(forecast.player_round_history(player_rounds(spark, data_dir)))
    history = write_table(history, f"{out}/history")
    first, second = TRAINING_SEASONS
    models, errors = {}, {}
    for trained, judged in (((first,), second), (TRAINING_SEASONS, FORECAST_SEASON)):
        train = history.filter(F.col("year").isin(*trained))
        models = {} if train.isEmpty() else forecast.fit_candidates(train)
        current = history.filter(F.col("year") == judged)
        for name, model in models.items():
            error = F.avg(F.pow(F.col("forecast") - F.col("points"), 2))
            errors[name, judged] = model.transform(current).agg(error).first()[0]
    names = ("average", "forest", "linear", "mean")
    judged = [(errors[name, second], name) for name in names if errors.get((name, second)) is not None]
    best = min(judged)[1] if judged else None
    if best:
        models[best].write().save(f"{out}/model")
    rows = [(name, errors.get((name, second)), errors.get((name, FORECAST_SEASON)), name == best) for name in names]
    return spark.createDataFrame(rows, "model string, validation_mse double, test_mse double, chosen boolean")
