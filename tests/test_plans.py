"""Physical plans: native expressions only, no cartesian products, top-k as
TakeOrderedAndProject, and filters and columns pushed into the scans."""

import os
import re

import pytest

from scoutline.plans import exploration, market_jobs, reports
from tests.oracle import data_dir

JOBS = [
    exploration.value_leaderboard,
    exploration.curation_funnel,
    exploration.value_leaderboard_by_position,
    reports.round_quality_report,
    reports.round_top_scorers,
    reports.exploration_regressions,
    reports.club_season_summary,
    market_jobs.market_latest_state,
    market_jobs.flatten_market_elements,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_leaderboard_plan(spark):
    df = exploration.value_leaderboard(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "In(year, [2023,2024]" in plan
    schemas = [part.split(",", 1)[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and not any("jogos_num" in s or "status_id" in s for s in plan.split("ReadSchema: ")[1:])


def test_leaderboard_reads_the_rows_once_and_moves_them_by_player_only(spark):
    """With a broadcast limit between the size of the key sets and that of the round table, the plan
    that ran reads the round table once, and no join shuffles its rows."""
    folder, limit = data_dir("sf0.01"), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, os.path.getsize(f"{folder}/player_rounds.parquet") // 2)
    try:
        df = exploration.value_leaderboard(spark, folder)
        df.collect()
        plan = _plan(df).split("Initial Plan")[0]
    finally:
        spark.conf.set(limit, before)
    assert "isFinalPlan=true" in plan
    assert len(re.findall("FileScan parquet [^\n]*entrou_em_campo", plan)) == 1
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
