"""The tables kept up to date by the round-file streams equal the batch jobs after every delivery,
whatever the deliveries. The files are made up here."""

import datetime
import random

import pytest

from scoutline.operators import curation, quality
from scoutline.plans.output import write_job_table
from scoutline.session import new_output_dir
from scoutline.sources import round_csv
from scoutline.streaming import rounds
from scoutline.streaming.batches import BatchTables
from tests.oracle import assert_same_rows

HEADER = "apelido,atleta_id,rodada_id,clube_id,posicao_id,preco_num,variacao_num,media_num,jogos_num,pontos_num,entrou_em_campo"
# Players and clubs turn up in 2024 only in late files; running averages cancel out and stop doing so.
FILES = {
    "x/data/2023/rodada-1.csv": "João,1,1,10,5,5,1,2,1,3,True\nJoão,1,1,10,5,5,1,2,1,3,True\nZé,2,1,20,1,4,0,1,1,2,True\n,3,1,30,2,4,0,1,1,2,True",
    "x/data/2023/rodada-2.csv": "Zé,2,2,20,1,4,0,-1,2,2,True\nIvo,4,2,10,9,4,4,0,2,2,True,too,many\nRui,,2,10,2,4,NaN,0,2,2,True",
    "x/data/2024/rodada-1.csv": "João,1,1,20,5,5,1,-2,1,3,True\nRui,6,1,30,2,4,0,0,1,1,False",
    "x/data/2024/rodada-2.csv": "Zé,2,2,10,1,4,0,0,2,2,True\nJOÃO,1,2,10,5,5,1,0,2,3,True",
    "x/data/2023/rodada-3.csv": "João,1,1,10,5,5,1,2,1,3,True\nZé,2,1,20,1,4,0,3,1,2,True\nBia,7,3,10,4,4,0,3,1,2,True",
    "x/data/2024/rodada-3.csv": ",3,3,10,2,4,0,1,1,2,True\nRui,,2,10,2,4,nan,0,2,2,True\nRui,,2,10,2,4,nan,0,2,2,True",
    "x/data/2024/rodada-0.csv": "Bia,7,0,10,4,4,0,3,1,2,True",
}


def by_batch(files):
    raw = write_job_table(round_csv.load_round_files(files), "streams", "rounds")
    return curation.curate(raw, keep=("path", "line_no")).select("path", "line_no", *curation.CURATED_COLUMNS), quality.round_quality_report(raw)


def test_a_batch_that_fails_halfway_leaves_no_trace(spark):
    tables = BatchTables(spark, new_output_dir(spark, "streams"), {"kept": "n int"})

    def write(store, fail):
        assert store("kept", spark.range(3).selectExpr("int(id) n")).count() == 3
        if fail:
            raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        tables.extend(0, lambda store: write(store, True))
    assert tables.read("kept").count() == 0
    tables.extend(0, lambda store: write(store, False))
    assert tables.read("kept").count() == 3
