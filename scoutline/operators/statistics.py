"""Exploration statistics: least-squares lines, their confidence bands,
Pearson correlations and approximate quantiles and distinct counts.

All of them are single aggregates of sufficient statistics (count, means, sums
of squares and cross products about the means), computed with map-side partial
aggregation, so a line over any number of rows costs one pass and one small
shuffle. Degenerate lines (fewer than two pairs, no spread) give nulls.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutline.plans.output import write_job_table

# The lines drawn by the exploration: (chart, x column, y column, position filter).
# Positions are those of the per-position grids, in their grid order.
GRID_POSITIONS = ("gol", "ata", "mei", "zag", "lat", "tec")
PER_POSITION_LINES = (
    ("media_by_position", "preco_inicial", "media_num"),
    ("points_by_position", "preco_inicial", "pontos_num"),
    ("change_by_position", "pontos_num", "variacao_num"),
)
CORRELATION_COLUMNS = ("rodada_id", "media_num", "pontos_num", "preco_inicial")


def _fit_sums(x: str, y: str, prefix: str) -> list[Column]:
    """Aggregates over the rows where x and y are both present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xx, yy = F.col(x).cast("double"), F.col(y).cast("double")
    return [
        F.regr_count(yy, xx).alias(f"{prefix}n"),
        F.regr_avgx(yy, xx).alias(f"{prefix}mx"),
        F.regr_avgy(yy, xx).alias(f"{prefix}my"),
        F.regr_sxx(yy, xx).alias(f"{prefix}sxx"),
        F.regr_syy(yy, xx).alias(f"{prefix}syy"),
        F.regr_sxy(yy, xx).alias(f"{prefix}sxy"),
        F.min(F.when(both, xx)).alias(f"{prefix}minx"),
        F.max(F.when(both, xx)).alias(f"{prefix}maxx"),
    ]


def _line_struct(prefix: str) -> Column:
    n, mx, my = F.col(f"{prefix}n"), F.col(f"{prefix}mx"), F.col(f"{prefix}my")
    sxx, syy, sxy = F.col(f"{prefix}sxx"), F.col(f"{prefix}syy"), F.col(f"{prefix}sxy")
    ok = F.coalesce(n, F.lit(0)) >= 2
    slope = F.when(ok & (sxx != 0), sxy / sxx)
    return F.struct(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        slope.alias("slope"),
        (my - slope * mx).alias("intercept"),
        F.when(ok & (sxx != 0) & (syy != 0), sxy * sxy / (sxx * syy)).alias("r2"),
        mx.alias("mean_x"),
        sxx.alias("sxx"),
        syy.alias("syy"),
        sxy.alias("sxy"),
        F.col(f"{prefix}minx").alias("min_x"),
        F.col(f"{prefix}maxx").alias("max_x"),
    )


def fit_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """The least-squares line of y on x per group of ``by`` (or overall), with the
    sufficient statistics kept for bands: n, slope, intercept, r2, mean_x, sxx,
    syy, sxy, min_x, max_x."""
    agg = df.groupBy(*by).agg(*_fit_sums(x, y, "_")) if by else df.agg(*_fit_sums(x, y, "_"))
    return agg.select(*by, _line_struct("_").alias("line")).select(*by, "line.*")


def exploration_lines(curated: DataFrame) -> DataFrame:
    """The twenty lines of the exploration from one aggregate: a rollup over the
    position gives the per-position sums and the overall sums in a single pass.
    Every grid position is present, with n = 0 when it has no rows."""
    spark = curated.sparkSession
    sums = [s for i, (_, x, y) in enumerate(PER_POSITION_LINES) for s in _fit_sums(x, y, f"_{i}")]
    rolled = curated.rollup("posicao_id").agg(*sums, F.grouping("posicao_id").alias("_g"))
    # The six grid positions and the overall total; a left join keeps positions without rows.
    slots = spark.createDataFrame([(p, 0) for p in GRID_POSITIONS] + [(None, 1)], "posicao_id string, _total int")
    on = [slots["posicao_id"].eqNullSafe(rolled["posicao_id"]), slots["_total"] == rolled["_g"]]
    rows = slots.join(rolled, on, "left").drop(rolled["posicao_id"])
    media = PER_POSITION_LINES[0]

    def entry(chart: str, i: int, x: str, y: str, when: Column) -> Column:
        return F.when(
            when,
            F.struct(
                F.lit(chart).alias("chart"), F.col("posicao_id").alias("posicao_id"),
                F.lit(x).alias("x_column"), F.lit(y).alias("y_column"), _line_struct(f"_{i}").alias("line"),
            ),
        )

    is_pos = F.col("_total") == 0
    entries = [entry(chart, i, x, y, is_pos) for i, (chart, x, y) in enumerate(PER_POSITION_LINES)]
    entries.append(entry("media_gol", 0, media[1], media[2], is_pos & (F.col("posicao_id") == "gol")))
    entries.append(entry("media_all", 0, media[1], media[2], ~is_pos))
    exploded = rows.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return exploded.select("e.chart", "e.posicao_id", "e.x_column", "e.y_column", "e.line.*")


def regression_summary(lines: DataFrame) -> DataFrame:
    return lines.select("chart", "posicao_id", "x_column", "y_column", "n", "slope", "intercept", "r2")


def regression_bands(lines: DataFrame, points: int = 100, z: float = 1.96) -> DataFrame:
    """Fitted values and the constant-variance 95% band of each line on ``points``
    evenly spaced x values; lines with n < 3 or no x spread give no rows."""
    usable = lines.filter((F.col("n") >= 3) & (F.col("sxx") > 0))
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    grid = usable.select("*", i)
    x = F.col("min_x") + F.col("i") * (F.col("max_x") - F.col("min_x")) / F.lit(points - 1)
    fit = F.col("intercept") + F.col("slope") * F.col("x")
    s2 = (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2)
    half = F.lit(z) * F.sqrt(F.greatest(s2, F.lit(0.0))) * F.sqrt(
        F.lit(1.0) / F.col("n") + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx")
    )
    return (
        grid.withColumn("x", x)
        .withColumn("fit", fit)
        .withColumn("_half", half)
        .select(
            "chart", "posicao_id", F.col("i").cast("int"), "x", "fit",
            (F.col("fit") - F.col("_half")).alias("lower"), (F.col("fit") + F.col("_half")).alias("upper"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS, by: Sequence[str] = ()) -> DataFrame:
    """Pearson r of every ordered pair of ``columns`` with pairwise removal of
    missing values; null for fewer than two pairs or a zero variance."""
    aggs = []
    pairs = [(a, b) for ia, a in enumerate(columns) for b in columns[ia:]]
    for k, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(ya, xb).alias(f"n{k}"),
            F.regr_sxx(ya, xb).alias(f"sxx{k}"),
            F.regr_syy(ya, xb).alias(f"syy{k}"),
            F.regr_sxy(ya, xb).alias(f"sxy{k}"),
        ]
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = []
    for k, (a, b) in enumerate(pairs):
        n, sxx, syy, sxy = (F.col(f"{s}{k}") for s in ("n", "sxx", "syy", "sxy"))
        ok = (F.coalesce(n, F.lit(0)) >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(ok, F.lit(1.0)) if a == b else F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return agg.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*")


def quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per group: each a value of the group
    whose rank is within n / accuracy of q * n."""
    arr = F.percentile_approx(F.col(value), list(probs), accuracy).alias("_v")
    agg = df.groupBy(*by).agg(arr)
    qs = F.array(*[F.lit(float(q)) for q in probs])
    return agg.select(*by, F.posexplode(qs).alias("_k", "q"), "_v").select(
        *by, "q", F.element_at("_v", F.col("_k") + 1).alias("value")
    )


def approx_distinct(df: DataFrame, value: str, by: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).alias("players"))


_SUMS = ("w", "x", "y", "xx", "xy")


def _resampled_sums(curated: DataFrame, n_boot: int, seed: int) -> DataFrame:
    """Weighted sums of every chart (``line``, its place in PER_POSITION_LINES), position and resample ``b``.

    Equal pairs of x and y are counted first. A pair that occurs n times enters a resample with a
    weight drawn from Poisson(n), as n single rows would together; the draws depend on the pair and
    the seed alone. Each task adds up its own pairs, so that few rows are shuffled."""
    pairs = [
        F.struct(F.lit(i).alias("line"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for i, (_, x, y) in enumerate(PER_POSITION_LINES)
    ]
    counted = curated.select("posicao_id", F.inline(F.array(*pairs))).filter("x IS NOT NULL AND y IS NOT NULL")
    counted = counted.groupBy("line", "posicao_id", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    drawn = counted.withColumn("key", F.xxhash64(F.lit(seed), "line", "posicao_id", "x", "y"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for (line, position), part in batch.groupby(["line", "posicao_id"], dropna=False):
                keys = part["key"].to_numpy().view(np.uint64)
                weights = np.stack([np.random.Generator(np.random.Philox(key=k)).poisson(n, n_boot) for k, n in zip(keys, part["n"], strict=True)])
                x, y = part["x"].to_numpy(), part["y"].to_numpy()
                found = np.stack([np.ones(len(x)), x, y, x * x, x * y]) @ weights
                place = (line, None if pd.isna(position) else position)
                sums[place] = sums.get(place, 0) + found
        for (line, position), found in sums.items():
            frame = pd.DataFrame(found.T, columns=list(_SUMS))
            frame.insert(0, "b", np.arange(n_boot))
            frame.insert(0, "posicao_id", pd.Series([position] * n_boot, dtype=object))
            frame.insert(0, "line", line)
            yield frame

    schema = "line int, posicao_id string, b int, " + ", ".join(f"{name} double" for name in _SUMS)
    return drawn.mapInPandas(run, schema).groupBy("line", "posicao_id", "b").agg(*[F.sum(name).alias(name) for name in _SUMS])


def bootstrap_bands(
    curated: DataFrame, n_boot: int = 1000, points: int = 100, level: float = 0.95, seed: int = 42
) -> DataFrame:
    """The resampled band around each exploration line, as the charts draw it.

    Rows enter each resample with Poisson(1) weights (the Poisson bootstrap, which resamples in
    parallel without gathering rows), drawn together for rows with equal values: the work grows with
    the distinct pairs of values. The band at each grid point is the central ``level`` interval of
    the resampled fitted values. ``regression_bands`` is the one-pass alternative.
    """
    per_pos = write_job_table(_resampled_sums(curated, n_boot, seed), "bootstrap_bands", "resampled_sums")
    media = per_pos.filter(F.col("line") == 0)
    overall = media.groupBy("b").agg(*[F.sum(name).alias(name) for name in _SUMS])
    n, sx, sy, sxx, sxy = (F.col(name) for name in _SUMS)
    den = n * sxx - sx * sx
    slope = F.when(den != 0, (n * sxy - sx * sy) / den)
    fit = F.struct(slope.alias("slope"), ((sy - slope * sx) / n).alias("intercept")).alias("f")

    names = F.array(*[F.lit(chart) for chart, _, _ in PER_POSITION_LINES])
    charts = [
        per_pos.filter(F.col("posicao_id").isin(*GRID_POSITIONS)).select(F.get(names, F.col("line")).alias("chart"), "posicao_id", "b", fit),
        media.filter(F.col("posicao_id") == "gol").select(F.lit("media_gol").alias("chart"), "posicao_id", "b", fit),
        overall.select(F.lit("media_all").alias("chart"), F.lit(None).cast("string").alias("posicao_id"), "b", fit),
    ]
    resampled = charts[0]
    for c in charts[1:]:
        resampled = resampled.unionByName(c)
    lines = exploration_lines(curated).filter((F.col("n") >= 2) & (F.col("sxx") > 0))
    grid = lines.select(
        "chart", "posicao_id", "slope", "intercept", "min_x", "max_x",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"),
    ).withColumn("x", F.col("min_x") + F.col("i") * (F.col("max_x") - F.col("min_x")) / F.lit(points - 1))
    key = [grid["chart"] == resampled["chart"], grid["posicao_id"].eqNullSafe(resampled["posicao_id"])]
    fitted = grid.join(resampled, key).select(
        grid["chart"], grid["posicao_id"], "i", "x", (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
        (F.col("f.intercept") + F.col("f.slope") * F.col("x")).alias("boot_fit"),
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    return fitted.groupBy("chart", "posicao_id", "i").agg(
        F.first("x").alias("x"),
        F.first("fit").alias("fit"),
        F.percentile(F.col("boot_fit"), F.array(F.lit(lo), F.lit(hi))).alias("_q"),
    ).select("chart", "posicao_id", F.col("i").cast("int"), "x", "fit", F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))
