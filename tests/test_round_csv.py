"""Round CSV loading against a plain-Python statement of the rules, on the
stored files and on made-up files covering each odd case."""

import datetime

import pytest

from scoutline.sources import round_csv
from scoutline.sources.tables import round_files
from tests import plain_rules as ref
from tests.oracle import assert_same_rows, data_dir

HEADER = "atletas.apelido,atletas.atleta_id,atletas.rodada_id,atletas.clube_id,atletas.posicao_id,atletas.pontos_num,atletas.preco_num,atletas.variacao_num,atletas.media_num,atletas.jogos_num,atletas.entrou_em_campo"
# Made-up export folder with one file per odd case.
FILES = {
    "exp/data/2024/rodada-1.csv": "﻿" + HEADER + "\r\n\"Silva, Jr\",1.0,1,10,5,2.5,5,0.5,2.5,1,True\r\nZé,2,1,10,4,NA,4,0,nan,1,TRUE\r\n",
    "exp/data/2024/rodada-2.csv": "entrou_em_campo,clube_id,apelido,atleta_id,rodada_id\nfalse,10,\"Dito \"\"o Bom\"\"\",3,2\n1,,Ivo ,4\n0,10,Rui,5,2,extra,more\n\n",
    "exp/data/2024/rodada-3.csv": ",apelido,atleta_id,rodada_id,pontos_num\n0,Léo,6,3,1.5\n1,Léo,6,3,1.5\n",
    "exp/data/2024/rodada-4.csv": HEADER + "\n",
    "exp/data/2024/rodada-5.csv": "",
    "exp/data/2024/rodada-0.csv": HEADER + "\nA,7,0,10,5,1,1,0,1,1,True\n",
    "exp/data/2024/rodada-39.csv": HEADER + "\nB,8,39,10,5,1,1,0,1,1,True\n",
    "exp/data/2024/rodada-01.csv": HEADER + "\nC,9,1,10,5,1,1,0,1,1,True\n",
    "exp/data/2024/rodada-1 (1).csv": HEADER + "\nD,10,1,10,5,1,1,0,1,1,True\n",
    "exp/data/2024/rodada-6.csv.bak": HEADER + "\nE,11,6,10,5,1,1,0,1,1,True\n",
    "exp/data/2024/LEIAME.txt": "Nota manual.\n",
    "exp/data/2017/rodada-1.csv": HEADER + "\nF,12,1,10,5,1,1,0,1,1,True\n",
    "exp/rodada-14.csv": HEADER + "\nG,13,14,10,5,1,1,0,1,1,True\n",
}


@pytest.fixture(scope="module")
def made_up(spark):
    ts = datetime.datetime(2024, 5, 1)
    return spark.createDataFrame([(p, ts, c) for p, c in FILES.items()], "path string, modified_at timestamp, content string")


def test_made_up_rows(made_up):
    got = round_csv.load_round_files(made_up).collect()
    want, _ = ref.load_round_files(list(FILES.items()))
    assert_same_rows(got, want)
    by_key = {(r.path.rsplit("/", 1)[-1], r.line_no): r for r in got}
    silva = by_key[("rodada-1.csv", 2)]
    assert silva.apelido == "Silva, Jr" and silva.atleta_id == 1 and silva.status_id is None
    ze = by_key[("rodada-1.csv", 3)]
    assert ze.pontos_num is None and ze.media_num is None and ze.entrou_em_campo is True
    dito = by_key[("rodada-2.csv", 2)]
    assert dito.apelido == 'Dito "o Bom"' and dito.entrou_em_campo is False and dito.pontos_num is None
    ivo = by_key[("rodada-2.csv", 3)]
    assert ivo.apelido == "Ivo " and ivo.clube_id is None and ivo.rodada_id is None and ivo.entrou_em_campo is True
    assert {r.path.rsplit("/", 1)[-1] for r in got} == {"rodada-1.csv", "rodada-2.csv", "rodada-3.csv"}
    assert len([r for r in got if r.path.endswith("rodada-3.csv")]) == 2


def test_made_up_quarantine_and_audit(made_up):
    bad = round_csv.quarantined_rows(made_up).collect()
    assert [(b.path, b.line_no, b.fields, b.expected) for b in bad] == [("exp/data/2024/rodada-2.csv", 4, 7, 5)]
    audit = {r.path: (r.season, r.round, r.status, r.rows, r.quarantined) for r in round_csv.round_file_audit(made_up).collect()}
    assert audit["exp/data/2024/rodada-1.csv"] == (2024, 1, "loaded", 2, 0)
    assert audit["exp/data/2024/rodada-2.csv"] == (2024, 2, "loaded", 2, 1)
    assert audit["exp/data/2024/rodada-4.csv"][2:] == ("empty", 0, 0)
    assert audit["exp/data/2024/rodada-5.csv"][2:] == ("empty", 0, 0)
    for odd in ("rodada-0.csv", "rodada-39.csv", "rodada-01.csv", "rodada-1 (1).csv", "rodada-6.csv.bak", "LEIAME.txt"):
        assert audit[f"exp/data/2024/{odd}"][2] == "ignored"
    assert [audit[f"exp/data/2024/rodada-{r}.csv"][1] for r in ("0", "01", "39")] == [0, None, 39]
    assert audit["exp/data/2024/rodada-01.csv"][1] is None
    assert audit["exp/data/2017/rodada-1.csv"] == (2017, 1, "ignored", 0, 0)
    assert audit["exp/rodada-14.csv"] == (None, 14, "ignored", 0, 0)


def test_made_up_history_and_current(made_up):
    history = round_csv.load_history_files(made_up).collect()
    names = {r.path.rsplit("/", 1)[-1] for r in history}
    assert {"rodada-0.csv", "rodada-39.csv", "rodada-1 (1).csv", "rodada-6.csv.bak", "rodada-01.csv"} <= names
    assert "LEIAME.txt" not in names
    assert {r.year for r in round_csv.load_history_files(made_up, seasons=[2017]).collect()} == {2017}
    current = round_csv.load_current_round(made_up).collect()
    assert [(r.path, r.year, r.apelido) for r in current] == [("exp/rodada-14.csv", 2024, "G")]


def test_header_variants(made_up):
    variants = {r.header: r for r in round_csv.header_variants(made_up).collect()}
    assert variants[HEADER].files == 9 and variants[HEADER].prefixed is True
    assert variants[HEADER].columns[0] == "apelido"
    assert variants[",apelido,atleta_id,rodada_id,pontos_num"].columns[0] == ""
    assert "" not in variants or variants[""].files >= 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_files_match_plain_rules(spark, scale):
    files = round_files(spark, data_dir(scale))
    pairs = [(r.path, r.content) for r in files.select("path", "content").collect()]
    want_rows, want_bad = ref.load_round_files(pairs)
    assert_same_rows(round_csv.load_round_files(files).collect(), want_rows)
    assert_same_rows(round_csv.quarantined_rows(files).collect(), want_bad)
