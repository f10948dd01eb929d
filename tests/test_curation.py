"""Curation edge cases on small hand-made rows (invented players and clubs)."""

import math

import pytest
from pyspark.sql import functions as F

from scoutline.operators import curation
from scoutline.sources.tables import RAW_COLUMNS

RAW_SCHEMA = (
    "year int, rodada_id int, atleta_id bigint, apelido string, clube_id int, posicao_id int, status_id int, "
    "pontos_num double, preco_num double, variacao_num double, media_num double, jogos_num int, entrou_em_campo boolean"
)

# (year, apelido, atleta_id, rodada_id, clube_id, posicao_id, preco, variacao, media, jogos, pontos, played)
GOLDEN = [
    (2023, "João Silva", 1, 1, 10, 5, 11.0, 1.0, 5.0, 1, 5.0, True),
    (2023, "João Silva", 1, 2, 99, 5, 12.0, 1.0, 4.0, 2, 3.0, True),
    (2023, "JOÃO SILVA", 1, 3, 10, 5, 12.0, 0.0, 4.0, 3, 4.0, True),
    (2024, "João Silva", 1, 1, 10, 5, 7.0, -1.0, -2.0, 1, -2.0, True),
    (2024, "Éder", 2, 1, 20, 1, 5.0, 0.0, 0.0, 0, 0.0, False),
    (2023, "Éder", 2, 1, 20, 1, 4.5, 0.5, 8.0, 1, 8.0, True),
    (2023, "Éder", 3, 1, 10, 3, 5.0, 0.0, 2.0, 1, 2.0, True),
    (2024, "Zé", 4, 1, 10, 4, 4.0, 0.0, 1.0, 1, 1.0, True),
    (2024, "Zé", 4, 2, 10, 4, 4.0, 0.0, -1.0, 2, -3.0, True),
    (2024, "Caio", 5, 1, 10, 2, 3.0, 0.0, 1.0, 1, 1.0, None),
    (2024, "Téo", 6, 1, 20, 6, 2.0, 2.0, 3.0, 1, 3.0, True),
    (2024, "Ivo", 7, 1, None, 7, 4.0, 0.0, None, 1, 1.0, True),
    (2024, "Rui", None, 1, 10, 2, 2.0, 0.0, 0.0, 1, 0.0, True),
]

EXPECTED = {
    ("joao_silva", 1, 1, 2023): ("ata", 10.0, 0.5),
    ("joao_silva", 1, 1, 2024): ("ata", 8.0, -0.25),
    ("eder", 2, 1, 2023): ("gol", 4.0, 2.0),
    ("eder", 3, 1, 2023): ("zag", 5.0, 0.4),
    ("teo", 6, 1, 2024): ("tec", 0.0, None),
    ("ivo", 7, 1, 2024): ("7", 4.0, 0.25),
    ("rui", None, 1, 2024): ("lat", 2.0, 0.0),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (y, r, a, n, c, p, 7, pts, pr, v, m, j, e)
        for (y, n, a, r, c, p, pr, v, m, j, pts, e) in GOLDEN
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_golden_rows(raw):
    got = curation.curate(raw, keep=("year",)).collect()
    assert len(got) == len(EXPECTED)
    for r in got:
        pos, opening, ratio = EXPECTED[(r.apelido, r.atleta_id, r.rodada_id, r.year)]
        assert r.posicao_id == pos
        assert math.isclose(r.preco_inicial, opening)
        assert (r.benefit_ratio is None) if ratio is None else math.isclose(r.benefit_ratio, ratio)


def test_schema_and_no_year(raw):
    out = curation.curate(raw)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == list(curation.CURATED_SCHEMA)


def test_zero_mean_keys_are_exact_and_cancel(raw):
    zero = curation.zero_mean_players(raw).collect()
    assert [(r.apelido, r.atleta_id, r.rows) for r in zero] == [("ze", 4, 2)]


def test_rejects_and_curated_make_the_input(raw):
    rejects = curation.curation_rejects(raw)
    reasons = {(r.apelido, r.rodada_id, r.year): r.reason for r in rejects.collect()}
    assert reasons[("João Silva", 2, 2023)] == "former_club"
    assert reasons[("JOÃO SILVA", 3, 2023)] == "former_nickname"
    assert reasons[("Éder", 1, 2024)] == "not_played"
    assert reasons[("Caio", 1, 2024)] == "not_played"
    assert reasons[("Zé", 1, 2024)] == "zero_mean"
    assert rejects.count() + curation.curate(raw).count() == raw.count()


def test_funnel_never_increases(raw):
    counts = {r.stage: r.rows for r in curation.curation_funnel(raw).collect()}
    stages = ["raw", "club_current", "nickname_current", "played", "curated"]
    assert [counts[s] for s in stages] == [13, 12, 11, 9, 7]
    assert counts["null_ratio"] == 1 and counts["nicknames"] == 5


def test_nan_is_null(spark):
    rows = [(2024, 1, 1, "A", 1, 1, 7, 1.0, 2.0, float("nan"), 1.0, 1, True)]
    out = curation.curate(spark.createDataFrame(rows, RAW_SCHEMA)).first()
    assert out.variacao_num is None and out.preco_inicial is None and out.benefit_ratio is None


def test_result_does_not_depend_on_partitioning(raw):
    a = sorted(map(tuple, curation.curate(raw).collect()), key=repr)
    b = sorted(map(tuple, curation.curate(raw.repartition(5, F.col("rodada_id"))).collect()), key=repr)
    assert a == b
    assert set(RAW_COLUMNS) == set(raw.columns)
