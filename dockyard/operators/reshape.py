"""Turn one row into several rows of the same shape (an unpivot kept in the JVM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(names: Sequence[str], rows: Sequence[Sequence[Column]]) -> Column:
    """Generator column yielding one output row per entry of ``rows``, columns ``names``."""
    structs = [F.struct(*[c.alias(n) for n, c in zip(names, row)]) for row in rows]
    return F.inline(F.array(*structs))
