"""Nickname normal form and position labels as native column expressions.

The normal form is the player identity used by curation, leaderboards and the
one-hot encoder: lower-case (all scripts), diacritics removed from Latin
letters only, a few Latin letters without a decomposition spelled out, and
each space replaced by an underscore (no trimming, no collapsing of runs).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that have no canonical decomposition, with their ASCII spelling.
LATIN_SPECIAL_SPELLINGS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ł": "l",
    "þ": "th",
}

# Position codes and their labels: goalkeeper, full-back, centre-back,
# midfielder, forward, coach.
POSITION_LABELS = {1: "gol", 2: "lat", 3: "zag", 4: "mei", 5: "ata", 6: "tec"}

# Unicode blocks holding precomposed Latin letters: Latin-1 Supplement,
# Latin Extended-A and -B, IPA Extensions, Latin Extended Additional.
_LATIN_RANGES = ((0x00C0, 0x02AF), (0x1E00, 0x1EFF))


def _is_latin(ch: str) -> bool:
    return unicodedata.name(ch, "").startswith("LATIN ")


def _latin_fold_table() -> tuple[str, str]:
    """Build the one-to-one `translate` table from precomposed lower-case Latin
    letters to their base letter, by canonical decomposition."""
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if not _is_latin(ch) or ch.lower() != ch:
                continue
            decomposed = unicodedata.normalize("NFD", ch)
            base = "".join(c for c in decomposed if not unicodedata.combining(c))
            if len(base) != 1 or base == ch:
                continue
            spelled = LATIN_SPECIAL_SPELLINGS.get(base, base)
            src.append(ch)
            # a base spelled with several letters is replaced after this table
            dst.append(spelled if len(spelled) == 1 else base)
    for ch, spelled in LATIN_SPECIAL_SPELLINGS.items():
        if len(spelled) == 1:
            src.append(ch)
            dst.append(spelled)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _latin_fold_table()
_MULTI_LETTER = {k: v for k, v in LATIN_SPECIAL_SPELLINGS.items() if len(v) > 1}


def normal_nickname(col: Column | str) -> Column:
    """Normal form of a nickname; null stays null."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    # Combining marks written after a Latin letter (decomposed input).
    c = F.regexp_replace(c, r"(?<=\p{IsLatin})\p{M}+", "")
    c = F.translate(c, _FOLD_FROM, _FOLD_TO)
    for ch, spelled in _MULTI_LETTER.items():
        c = F.replace(c, F.lit(ch), F.lit(spelled))
    return F.replace(c, F.lit(" "), F.lit("_"))


def normal_nickname_py(text: str | None) -> str | None:
    """The same normal form in plain Python, for tests and small lookups."""
    if text is None:
        return None
    out = []
    for ch in text.lower():
        if unicodedata.combining(ch) and out and _is_latin(out[-1][-1]):
            continue
        if _is_latin(ch):
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            ch = LATIN_SPECIAL_SPELLINGS.get(base, base)
        out.append(ch)
    return "".join(out).replace(" ", "_")


def position_label(col: Column | str) -> Column:
    """Position code as text: 1..6 as their labels, other codes as decimal digits."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for code, label in POSITION_LABELS.items():
        expr = expr.when(c == code, F.lit(label))
    return expr.otherwise(c.cast("string"))
