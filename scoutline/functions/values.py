"""Numeric helpers: NaN handling, safe ratios and fixed-decimal labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """A double with NaN read as missing."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when either side is null or den is zero (never inf/NaN)."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n / d)


def _product_error(a: Column, b: float) -> Column:
    """Exact rounding error of the double product a * b (Dekker's algorithm,
    with b a small integer so that b needs no split)."""
    split = 134217729.0  # 2**27 + 1
    t = a * F.lit(split)
    hi = t - (t - a)
    lo = a - hi
    return (hi * F.lit(b) - a * F.lit(b)) + lo * F.lit(b)


def two_decimals(col: Column | str) -> Column:
    """The text of a double with two decimals, as C's ``%.2f`` writes it.

    C rounds the exact binary value, ties to even. Spark's decimal cast starts
    from the shortest decimal that reads back as the double, which only
    misleads when that decimal is itself a tie at the third place (2.675 is
    stored a little below 2.675). For those the side of the tie is decided
    exactly from the double product |v| * 1000 and its rounding error.
    """
    v = _c(col)
    a = F.abs(v)
    shortest = a.try_cast("decimal(38,18)")
    thousandths = shortest * F.lit(1000)
    whole = F.floor(thousandths)
    is_tie = (thousandths == whole) & (whole % 10 == 5)
    product = a * F.lit(1000.0)
    tie_point = whole.cast("double")
    side = (
        F.when(product > tie_point, 1)
        .when(product < tie_point, -1)
        .otherwise(F.signum(_product_error(a, 1000.0)))
    )
    hundredths = F.floor(thousandths / 10)
    rounded = (
        F.when(~is_tie, F.bround(shortest, 2))
        .when(side > 0, (hundredths + 1) / 100)
        .when(side < 0, hundredths / 100)
        .otherwise(F.bround(shortest, 2))
    )
    text = rounded.cast("decimal(38,2)").cast("string")
    return F.when(v.isNull() | shortest.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(v.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit("")), text)
    )
