import math

from hypothesis import given, settings
from hypothesis import strategies as st

from scoutline.functions.values import safe_ratio, two_decimals

TIES = [2.675, 0.125, 0.375, 1.005, 2.5, 0.045, 0.055, 1234.565, -2.675, -0.001, -0.004, 0.0, 10 / 4, 7.0 / 3]


def _labels(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return [(r.v, r.l) for r in df.select("v", two_decimals("v").alias("l")).collect()]


def test_label_matches_c_format_on_ties(spark):
    for v, label in _labels(spark, TIES + [None]):
        assert label == (None if v is None else "%.2f" % v)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1000, max_value=1000, allow_nan=False), min_size=1, max_size=30))
def test_label_matches_c_format(spark, values):
    for v, label in _labels(spark, values):
        assert label == "%.2f" % v


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    got = [r.r for r in df.select(safe_ratio("a", "b").alias("r")).collect()]
    assert got[:2] == [None, None] and math.isclose(got[2], 1.5) and got[3] is None
