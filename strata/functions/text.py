"""Case-, accent- and trailing-space-insensitive text keys.

Two values belong to the same group when they are equal after removing
trailing spaces, canonical (NFD) decomposition, dropping combining marks and
lower-casing. Spark has no Unicode normalisation function, so the
decomposition is expressed as a ``translate`` table generated from Python's
Unicode database at import time: every code point whose canonical
decomposition, with marks removed, is a single different character maps to
that character. A Hangul syllable decomposes into two or three letters, each
found by a table of its own. Already-decomposed input loses its marks through a regular
expression. All of it stays in whole-stage code generation; no Python runs
per row.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKS = r"\p{M}+"


@lru_cache(maxsize=1)
def decomposition_table() -> tuple[str, str]:
    """(from, to) strings mapping precomposed characters to their base letter."""
    src: list[str] = []
    dst: list[str] = []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        nfd = unicodedata.normalize("NFD", ch)
        if nfd == ch:
            continue
        base = "".join(c for c in nfd if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def hangul_tables() -> list[tuple[str, str]]:
    """(syllables, letters) for the first, second and third letter; syllables without a third one come last."""
    letters = {chr(cp): unicodedata.normalize("NFD", chr(cp)) for cp in range(0xAC00, 0xD7A4)}
    out = []
    for k in range(3):
        having = [s for s in letters if len(letters[s]) > k]
        rest = [s for s in letters if len(letters[s]) <= k]
        out.append(("".join(having + rest), "".join(letters[s][k] for s in having)))
    return out


def _split_hangul(col: Column) -> Column:
    def letters(char: Column) -> Column:
        # A syllable without a counterpart in a table is deleted there.
        return F.when(
            char.between("\uac00", "\ud7a3"), F.concat(*[F.translate(char, src, dst) for src, dst in hangul_tables()])
        ).otherwise(char)

    return F.when(col.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(col, ""), letters), "")).otherwise(col)


def _strip_accents(col: Column) -> Column:
    src, dst = decomposition_table()
    return F.regexp_replace(F.translate(_split_hangul(col), src, dst), _MARKS, "")


def accent_case_key(col: Column | str, collation: str | None = None) -> Column:
    """Key that ignores case and accents (trailing spaces still count), or one that compares by a Spark collation."""
    c = F.col(col) if isinstance(col, str) else col
    if collation is not None:
        return F.collate(c, collation)
    return F.lower(_strip_accents(c))


def group_key(col: Column | str, collation: str | None = None) -> Column:
    """Key that ignores case, accents and trailing spaces, or one that compares by a Spark collation; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if collation is not None:
        return F.collate(c, collation)
    return F.lower(_strip_accents(F.rtrim(c)))


def name_order(col: Column | str) -> list[Column]:
    """Sort keys: the case- and accent-free form, then raw code points."""
    c = F.col(col) if isinstance(col, str) else col
    return [accent_case_key(c), c]
