"""Word tokens: maximal runs of Unicode letters, Unicode numbers and '_'.

This is the Unicode meaning of ``\\w`` in Python's ``re``; Java's ``\\W`` is ASCII-only,
so the class is spelled out. Words are lower-cased after splitting, which keeps
'İ' as one word ('i' + U+0307) and applies the final-sigma rule per word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_array(line) -> Column:
    """Array of the raw (not lower-cased) words of a line, in order."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def lower_words(line) -> Column:
    """Array of lower-cased words of a line."""
    return F.transform(word_array(line), lambda w: F.lower(w))
