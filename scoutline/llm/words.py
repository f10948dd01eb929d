"""Column expressions for word sequences."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What separates words: every ASCII character but digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other letter as it is. Pure ASCII
    texts take the faster ``lower``, which does the same there."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def plain_words(text: Column) -> Column:
    """The words of ``text``: runs of digits, lower-cased ASCII letters and non-ASCII
    characters. Null has none."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN), lambda word: word != "")
