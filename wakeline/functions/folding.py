"""One spelling for names that differ in case, diacritics and white space."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _plain_letters() -> tuple[str, str]:
    """Lower-case letters with diacritics, and the letter that each has without them.

    A letter is decomposed into its base and combining marks; a stroke, as in
    ø, is no combining mark, but the letter's name tells it.
    """
    marked, plain = [], []
    for c in map(chr, range(0x80, sys.maxunicode + 1)):
        if not unicodedata.category(c).startswith("L") or c.lower() != c:
            continue
        base, *marks = unicodedata.normalize("NFD", c)
        if not marks or not all(map(unicodedata.combining, marks)):
            base = c
        if stroke := re.fullmatch("LATIN SMALL LETTER ([A-Z]) WITH STROKE", unicodedata.name(base, "")):
            base = stroke[1].lower()
        if base != c:
            marked.append(c)
            plain.append(base)
    return "".join(marked), "".join(plain)


def fold_name(name) -> Column:
    """Lower case without diacritics, outer white space removed and inner white space one space; NULL if nothing is left."""
    col = F.col(name) if isinstance(name, str) else name
    folded = F.translate(F.lower(col), *_plain_letters())
    folded = F.regexp_replace(folded, r"\p{M}+", "")
    folded = F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))
    return F.when(folded != "", folded)
