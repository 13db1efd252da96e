"""Normalised spelling of basin, location, field and operator names."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Built from the Unicode database by rule, over the Basic Multilingual Plane:
    each such character maps to its base letter, as a `translate` table.
    """
    source, target = [], []
    for code in range(0x80, 0x10000):
        if 0xAC00 <= code <= 0xD7A3 or 0xD800 <= code <= 0xDFFF:
            continue
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not unicodedata.category(x).startswith("M"))
        if len(base) == 1 and base != ch:
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


def normalize_name(c: str | Column) -> Column:
    """Decompose, drop combining marks, remove '.' and ',', collapse white space,
    trim and upper-case; a value that becomes empty is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    src, dst = accent_table()
    s = F.regexp_replace(F.translate(col, src + ".,", dst), r"\p{M}+", "")  # '.' and ',' have no counterpart: they go
    return F.nullif(F.upper(F.trim(F.regexp_replace(s, r"(?U)\s+", " "))), F.lit(""))
