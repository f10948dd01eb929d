"""Reports on repeated rows, over small made-up rows."""

import pytest
from pyspark.sql import functions as F

from scoutline.operators import quality


@pytest.mark.parametrize("report", ["duplicate_round_rows", "dedup_round_rows", "conflicting_round_rows", "round_quality_report"])
def test_rows_of_one_large_file_are_collapsed_in_small_parts(spark, monkeypatch, capsys, report):
    n = F.col("id")
    numbers = {c: n % 7 for c in quality.RAW_COLUMNS} | {"pontos_num": (n % 21).cast("double"), "preco_num": F.lit(2.0), "variacao_num": F.lit(1.0)}
    raw = spark.range(0, 400, 1, 1).select(*[v.alias(c) for c, v in numbers.items()]).withColumn("posicao_id", F.lit(1)).localCheckpoint()
    whole = sorted(map(tuple, getattr(quality, report)(raw).collect()))
    monkeypatch.setattr(quality, "ROWS_TOGETHER", 10)
    assert {r["n"] for r in quality.dealt(raw).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()} <= set(range(1, 40))
    small = getattr(quality, report)(raw)
    small.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, small.collect())) == whole


@pytest.mark.parametrize("report", ["duplicate_round_rows", "dedup_round_rows", "conflicting_round_rows"])
def test_collapsed_rows_meet_in_small_parts(spark, monkeypatch, report):
    n = F.col("id") % 1500
    raw = spark.range(3000).select(*[n.alias(c) for c in quality.RAW_COLUMNS[:-1]], (F.col("id") % 3000 < 1500).alias("entrou_em_campo"))
    raw = raw.union(raw).withColumn("pontos_num", F.col("pontos_num").cast("double"))
    monkeypatch.setattr(quality, "ROWS_TOGETHER", 200)
    found = getattr(quality, report)(raw)
    sizes = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == (1500 if report == "conflicting_round_rows" else 3000) and max(sizes) <= 400
