import string

from hypothesis import given, settings
from hypothesis import strategies as st

from scoutline.functions.names import normal_nickname, normal_nickname_py, position_label

GOLDEN = {
    "João Silva": "joao_silva",
    "JOÃO SILVA": "joao_silva",
    "Éder": "eder",
    "Gonçalo  Jr ": "goncalo__jr_",
    "Straße": "strasse",
    "Æsir Œuvre": "aesir_oeuvre",
    "Øystein Đani Ðan Łukasz Þór": "oystein_dani_dan_lukasz_thor",
    "Σπύρος": "σπύρος",
    "Кирилл": "кирилл",
    "ウタロ": "ウタロ",
    "Ặng": "ang",
    "éder": "eder",
}


def test_golden_forms(spark):
    df = spark.createDataFrame([(k,) for k in GOLDEN] + [(None,)], "n string")
    got = {r.n: r.f for r in df.select("n", normal_nickname("n").alias("f")).collect()}
    for raw, want in GOLDEN.items():
        assert got[raw] == want
        assert normal_nickname_py(raw) == want
    assert got[None] is None


LATINISH = st.text(alphabet=string.ascii_letters + " áàâãäçéêèíïñóôõöúüÁÂÃÇÉÊÍÓÚßæœøłđþ", max_size=20)


@settings(max_examples=60, deadline=None)
@given(st.lists(LATINISH, min_size=1, max_size=8))
def test_spark_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    rows = df.select("n", normal_nickname("n").alias("f"), normal_nickname(normal_nickname("n")).alias("ff")).collect()
    for r in rows:
        assert r.f == normal_nickname_py(r.n)
        assert r.ff == r.f
        assert normal_nickname_py(r.n.upper()) == r.f


def test_position_labels(spark):
    df = spark.createDataFrame([(i,) for i in [1, 2, 3, 4, 5, 6, 7, 0]] + [(None,)], "p int")
    got = [r.l for r in df.select(position_label("p").alias("l")).collect()]
    assert got == ["gol", "lat", "zag", "mei", "ata", "tec", "7", "0", None]
