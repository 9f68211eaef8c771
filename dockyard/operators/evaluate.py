"""Evaluate an expensive expression once per row.

Catalyst substitutes projected aliases into later filters and projections, so an
expression such as a JSON parse that is referenced several times is evaluated once
per reference. Producing the columns through a one-element ``inline`` (a Generate
node, which later predicates cannot be pushed through) makes them ordinary
attributes that are computed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated a single time per row."""
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))
