"""Reproducible uniform draws derived from a row id.

u(salt, id) = first 8 hex digits of md5(salt || ':' || id) read as an unsigned
32-bit integer, divided by 2^32. The value depends on the id alone, never on
partitioning, order or repeats, so a recomputed task yields the same draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_draw(salt: str, row_id) -> Column:
    """Uniform real in [0, 1)."""
    digest = F.md5(F.concat(F.lit(salt + ":"), _col(row_id).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_TWO_POW_32)


def signed_unit_draw(salt: str, row_id) -> Column:
    """Uniform real in [-1, 1)."""
    return unit_draw(salt, row_id) * 2 - 1


def integer_draw(salt: str, row_id, low: int, high: int) -> Column:
    """Uniform integer in [low, high], both ends included."""
    return (F.floor(unit_draw(salt, row_id) * (high - low + 1)) + low).cast("int")


def random_signed_unit(seed: int | None = None) -> Column:
    """Non-reproducible uniform real in [-1, 1) for pure Monte Carlo use."""
    return F.rand(seed) * 2 - 1
