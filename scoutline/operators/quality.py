"""Dirt of the raw round table: repeated rows, conflicting versions, per-round
quality counts and the deduplicated copy.

Rows are equal when all thirteen columns are equal, null equal to null and NaN
equal to NaN -- exactly Spark's grouping equality. Every report starts from one
aggregate over the full row (one output row per distinct row with its number of
copies); the per-round and per-player reports aggregate that, so no group of
repeated rows is ever gathered in one task.

Few rows repeat, so the memory for collapsing repeats grows with the rows of a task, both before equal
rows have met and after. Each time the rows are therefore dealt into parts of a bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.functions.values import nan_to_null
from scoutline.sources.tables import RAW_COLUMNS


PLAYER_ROUND = ("atleta_id", "year", "rodada_id")
#: Rows that a task collapses at once, on average.
ROWS_TOGETHER = 500_000
#: Shares of the rows that go to each part, so that the parts are of much the same size.
_SHARES = 64


def distinct_rows_with_copies(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per group of equal rows with ``copies``, the group's size."""
    return raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def parts_of(raw: DataFrame) -> int:
    """The number of parts that ``raw`` is dealt into: 1 if a task can hold all of it."""
    parts = raw.count() // ROWS_TOGETHER + 1
    return parts if parts == 1 else max(parts, raw.sparkSession.sparkContext.defaultParallelism)


def dealt(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """``raw`` in parts of at most about ``ROWS_TOGETHER`` rows, whatever the sizes of its files. Equal
    rows are spread like any others. Rows of one ``_share`` are in one part."""
    parts = parts or parts_of(raw)
    return raw.withColumn("_share", F.monotonically_increasing_id() % (parts * _SHARES)).repartition(parts, "_share")


def collapsed_rows(raw: DataFrame, together: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """The groups of ``distinct_rows_with_copies``, in parts of a bounded size. Rows that agree in
    ``together`` end up in one part; repeats are collapsed before, so that many copies don't fill it."""
    parts = parts_of(raw)
    if parts == 1:
        return distinct_rows_with_copies(raw)
    some = distinct_rows_with_copies(dealt(raw.select(*RAW_COLUMNS), parts), ("_share", *RAW_COLUMNS))
    return some.repartition(parts, *together).groupBy(*RAW_COLUMNS).agg(F.sum("copies").alias("copies"))


def duplicate_round_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered more than once, with their number of copies."""
    return collapsed_rows(raw).filter(F.col("copies") >= 2).select(*RAW_COLUMNS, "copies")


def dedup_round_rows(raw: DataFrame) -> DataFrame:
    """The raw table with exact repeats collapsed to one row; values unchanged."""
    return collapsed_rows(raw).select(*RAW_COLUMNS)


def conflicting_round_rows(raw: DataFrame) -> DataFrame:
    """Players with several distinct rows for one season and round."""
    keyed = raw.filter(F.col("atleta_id").isNotNull() & F.col("rodada_id").isNotNull())
    versions = collapsed_rows(keyed, PLAYER_ROUND)
    points = nan_to_null("pontos_num")
    return (
        versions.groupBy(*PLAYER_ROUND)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(points).alias("min_pontos"),
            F.max(points).alias("max_pontos"),
        )
        .filter(F.col("versions") >= 2)
    )


REPORT_COUNTS = (
    "rows", "extra_copies", "null_atleta", "null_apelido", "null_clube", "null_flag", "missing_price", "zero_opening", "bad_position",
)


def round_quality_report(raw: DataFrame) -> DataFrame:
    """Per season and round: rows, extra copies and counts of missing or odd values."""
    return quality_counts(collapsed_rows(raw))


def quality_counts(distinct: DataFrame, first: str | None = None) -> DataFrame:
    """The report's counts over distinct rows with ``copies``. The column ``first``, if given, is 1 for
    a row not counted before and 0 for one whose copies are all extra; counts of several
    deliveries then add up."""
    n = F.col("copies")
    new = F.sum(first) if first else F.count(F.lit(1))

    def rows_where(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    missing_price = (
        F.col("preco_num").isNull() | F.isnan("preco_num") | F.col("variacao_num").isNull() | F.isnan("variacao_num")
    )
    return distinct.groupBy("year", "rodada_id").agg(
        F.sum(n).cast("bigint").alias("rows"),
        (F.sum(n) - new).cast("bigint").alias("extra_copies"),
        rows_where(F.col("atleta_id").isNull()).alias("null_atleta"),
        rows_where(F.col("apelido").isNull()).alias("null_apelido"),
        rows_where(F.col("clube_id").isNull()).alias("null_clube"),
        rows_where(F.col("entrou_em_campo").isNull()).alias("null_flag"),
        rows_where(missing_price).alias("missing_price"),
        rows_where((F.col("preco_num") - F.col("variacao_num")) == 0).alias("zero_opening"),
        rows_where(F.col("posicao_id").isNull() | ~F.col("posicao_id").between(1, 6)).alias("bad_position"),
    )
