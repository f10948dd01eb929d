"""Forecasts of a player's points from what was known before the round.

A weighted linear regression over the player's record in earlier rounds and
seasons, the position and the opening price. No input holds the points or the
running mean of the round that is forecast.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutline.functions.values import nan_to_null

POSITIONS = range(1, 7)
#: Earlier rounds at which a player's own record counts as much as the general level.
PRIOR_ROUNDS = 5
RECENT_ROUNDS = 5
INPUTS = ("record", "known", "recent", "price", "priced", *(f"position_{p}" for p in POSITIONS))


def player_round_history(raw: DataFrame) -> DataFrame:
    """One row per season, round and player who played: ``rows``, the mean ``points``, position,
    opening price and the model's inputs. Repeated rows are merged before each player's
    rounds are put in order, so no group is longer than a player's career."""
    return with_inputs(played_rounds(raw))


def next_round_inputs(raw: DataFrame, players: DataFrame, season: int) -> DataFrame:
    """The model's inputs for the next round of ``players`` (``atleta_id`` once each, ``rodada_id``,
    ``posicao_id``, ``preco_inicial``), from earlier seasons and earlier rounds of ``season``. Without a
    round number, from earlier seasons only."""
    coming = players.select(
        F.lit(season).alias("year"), "rodada_id", "atleta_id", F.lit(0).cast("bigint").alias("rows"),
        F.lit(None).cast("double").alias("points"), "posicao_id", "preco_inicial",
    )
    return with_inputs(played_rounds(raw).unionByName(coming)).filter(F.col("rows") == 0)


def played_rounds(raw: DataFrame) -> DataFrame:
    """The rows of each season, round and player who played, merged."""
    rows = raw.filter("entrou_em_campo AND atleta_id IS NOT NULL AND rodada_id IS NOT NULL AND year IS NOT NULL")
    return (
        rows.withColumn("points", nan_to_null("pontos_num"))
        .filter("points IS NOT NULL")
        .groupBy("year", "rodada_id", "atleta_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("points").alias("points"),
            F.min("posicao_id").alias("posicao_id"),
            F.min(nan_to_null(F.col("preco_num") - F.col("variacao_num"))).alias("preco_inicial"),
        )
    )


def with_inputs(rounds: DataFrame) -> DataFrame:
    """``rounds`` with the model's inputs. A round still to come has no points, and stands before
    one of the same number that was played."""
    career = Window.partitionBy("atleta_id").orderBy("year", "rodada_id", F.col("points").isNotNull())
    earlier = career.rowsBetween(Window.unboundedPreceding, -1)
    n = F.count("points").over(earlier)
    total = F.coalesce(F.sum("points").over(earlier), F.lit(0.0))
    return rounds.withColumns(
        {
            "record": total / (n + PRIOR_ROUNDS),
            "known": n / (n + PRIOR_ROUNDS),
            "recent": F.coalesce(F.avg("points").over(career.rowsBetween(-RECENT_ROUNDS, -1)), F.lit(0.0)),
            "price": F.coalesce("preco_inicial", F.lit(0.0)),
            "priced": F.col("preco_inicial").isNotNull().cast("double"),
            **{f"position_{p}": F.col("posicao_id").eqNullSafe(p).cast("double") for p in POSITIONS},
        }
    )


def fit_forecast_model(history: DataFrame) -> PipelineModel:
    """Fit on ``history``, each merged row counting as often as it was delivered."""
    regression = LinearRegression(
        featuresCol="features", labelCol="points", predictionCol="forecast", weightCol="rows", solver="normal", regParam=0.01
    )
    return _fit(regression, history)


def _fit(regression: Estimator, history: DataFrame) -> PipelineModel:
    return Pipeline(stages=[VectorAssembler(inputCols=list(INPUTS), outputCol="features"), regression]).fit(history)


def with_season_average(history: DataFrame) -> DataFrame:
    """Add the mean of the player's points over the season's earlier rounds, null before the first."""
    earlier = Window.partitionBy("atleta_id", "year").orderBy("rodada_id").rowsBetween(Window.unboundedPreceding, -1)
    return history.withColumn("season_average", F.avg("points").over(earlier))


def fit_candidates(history: DataFrame) -> dict[str, PipelineModel]:
    """Four kinds of model fitted on ``history`` (with ``season_average``), by name: always the training
    rows' mean (mean), the player's average of the season so far (average), a linear regression and
    a regression forest. All can be saved and give a ``forecast``."""
    mean = history.agg(F.sum(F.col("rows") * F.col("points")) / F.sum("rows")).first()[0]
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="points", predictionCol="forecast", weightCol="rows", numTrees=30, maxDepth=6, seed=42
    )

    def rule(value: str) -> PipelineModel:
        return PipelineModel([SQLTransformer(statement=f"SELECT *, {value} AS forecast FROM __THIS__")])

    return {
        "average": rule(f"coalesce(season_average, {mean!r}D)"),
        "forest": _fit(forest, history),
        "linear": fit_forecast_model(history),
        "mean": rule(f"{mean!r}D"),
    }


def forecasts(model: PipelineModel, history: DataFrame) -> DataFrame:
    """The forecast of every row, to six decimals: finer digits depend on the order of sums."""
    return model.transform(history).select(
        "atleta_id", "rodada_id", "posicao_id", "preco_inicial", "points", F.round("forecast", 6).alias("forecast")
    )
