"""Statistics jobs against brute-force computations on the exploration rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutline.operators import statistics
from scoutline.plans import exploration, reports
from tests.oracle import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def rows(spark):
    return exploration.exploration_rows(spark, data_dir("sf0.01")).cache()


def test_quantiles_within_rank_bound(spark, rows):
    """A value of 1-based ranks lo..hi covers the quantile positions (lo - 1, hi]."""
    got = reports.points_quantiles_by_position(spark, data_dir("sf0.01")).collect()
    values = {}
    for r in rows.filter(F.col("posicao_id").isNotNull() & F.col("pontos_num").isNotNull()).select("posicao_id", "pontos_num").collect():
        values.setdefault(r.posicao_id, []).append(r.pontos_num)
    for r in got:
        v = sorted(values[r.posicao_id])
        n = len(v)
        lo = sum(1 for x in v if x < r.value) + 1
        hi = sum(1 for x in v if x <= r.value)
        target = r.q * n
        assert lo - 1 - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    raw = spark.read.parquet(f"{folder}/player_rounds.parquet")
    exact = {r.year: r.n for r in raw.groupBy("year").agg(F.count_distinct("atleta_id").alias("n")).collect()}
    for r in reports.approx_distinct_players(spark, folder).collect():
        assert abs(r.players - exact[r.year]) <= 0.05 * exact[r.year]


def _line(xs, ys):
    x, y = np.array(xs), np.array(ys)
    mx, my = x.mean(), y.mean()
    sxx, syy, sxy = ((x - mx) ** 2).sum(), ((y - my) ** 2).sum(), ((x - mx) * (y - my)).sum()
    return len(x), mx, sxx, syy, sxy, x.min(), x.max()


def test_bands_match_numpy(spark, rows):
    bands = {(r.chart, r.posicao_id, r.i): r for r in statistics.regression_bands(statistics.exploration_lines(rows)).collect()}
    pairs = [(r.preco_inicial, r.media_num) for r in rows.filter(F.col("posicao_id") == "gol").collect()
             if r.preco_inicial is not None and r.media_num is not None]
    n, mx, sxx, syy, sxy, lo, hi = _line(*zip(*pairs))
    slope = sxy / sxx
    intercept = np.mean([p[1] for p in pairs]) - slope * mx
    s = math.sqrt((syy - sxy ** 2 / sxx) / (n - 2))
    for i in (0, 37, 99):
        x = lo + i * (hi - lo) / 99
        fit = intercept + slope * x
        half = 1.96 * s * math.sqrt(1 / n + (x - mx) ** 2 / sxx)
        band = bands[("media_by_position", "gol", i)]
        assert math.isclose(band.x, x, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(band.lower, fit - half, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(band.upper, fit + half, rel_tol=1e-7, abs_tol=1e-9)


def test_bootstrap_band_brackets_the_line(spark, rows):
    boot = statistics.bootstrap_bands(rows, n_boot=200).filter(F.col("chart") == "media_all").collect()
    analytic = {r.i: r for r in statistics.regression_bands(statistics.exploration_lines(rows)).filter(F.col("chart") == "media_all").collect()}
    assert len(boot) == 100
    inside = sum(1 for r in boot if r.lower <= r.fit <= r.upper)
    assert inside >= 95
    widths = [(r.upper - r.lower) / (analytic[r.i].upper - analytic[r.i].lower) for r in boot]
    assert 0.2 < float(np.median(widths)) < 5


def test_bootstrap_band_does_not_depend_on_partitions(spark, rows):
    one, many = (statistics.bootstrap_bands(df, n_boot=50) for df in (rows.coalesce(1), rows.repartition(7)))
    assert_same_rows(one.collect(), many.collect())
