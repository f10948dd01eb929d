"""Curation of a folder of round files. The files are made up here."""

import pytest
from scoutline.sources import round_csv
from tests.oracle import assert_same_rows
from tests.test_round_streams import FILES, HEADER


@pytest.fixture
def folder(tmp_path):
    for path, lines in FILES.items():
        target = tmp_path / path.replace("x/", "export 1+ção/", 1)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(f"﻿{HEADER}\r\n{lines}", encoding="utf-8", newline="")
    (tmp_path / "other" / "data" / "2017").mkdir(parents=True)
    (tmp_path / "other" / "data" / "2017" / "rodada-1.csv").write_text("apelido\nAna")
    return str(tmp_path)


def test_missing_rounds_are_listed(spark, folder):
    listed = round_csv.classify(round_csv.list_round_folder(spark, folder))
    found = {tuple(row) for row in round_csv.missing_files(listed, [2022, 2023]).collect()}
    expected = {(export, season, r) for export in ("export 1+ção", "other") for season in (2022, 2023) for r in range(1, 39)}
    assert found == expected - {("export 1+ção", 2023, r) for r in (1, 2, 3)}


def test_files_are_read_whole(spark, folder):
    found = round_csv.read_round_files(spark, round_csv.season_glob(folder, [2024]))
    assert {row.content.count("\r\n") for row in found.collect()} == {1} and found.count() == 4
