"""Hit rates and Monte Carlo estimates over table rows.

A hit rate is ``scale * hits / n`` for a predicate over a table. ``partitions`` is a
parallelism floor: small inputs are spread over that many tasks, large inputs keep
the split of their scan. Random points are
either reproducible (drawn from a hash of the row id, see
:mod:`dockyard.functions.draws`) or plain ``rand()`` draws when only the
statistics matter. Both are single-pass global aggregates: each task sums its
rows and only one partial row per task reaches the final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions import draws
from dockyard.plans.trips import distinct_trips
from dockyard.sources import tables


def hit_rate_frame(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """One row: n, hits (predicate true; NULL is not a hit) and scale * hits / n."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits")).select(
        "n", "hits", (F.lit(float(scale)) * F.try_divide(F.col("hits"), F.col("n"))).alias("estimate")
    )


def unit_disc(x: Column, y: Column) -> Column:
    return x * x + y * y <= 1


def uniform_points(ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Reproducible columns per id: x, y in [-1, 1) and v in 0..100."""
    return ids.select(
        F.col(id_col).alias("id"),
        draws.signed_unit_draw("x", F.col(id_col)).alias("x"),
        draws.signed_unit_draw("y", F.col(id_col)).alias("y"),
        draws.integer_draw("v", F.col(id_col), 0, 100).alias("v"),
    )


def at_least_partitions(df: DataFrame, partitions: int | None) -> DataFrame:
    """Spread ``df`` over at least ``partitions`` tasks; larger inputs keep their own split."""
    if partitions and df.rdd.getNumPartitions() < partitions:
        return df.repartition(partitions)
    return df


def _trip_ids(spark: SparkSession, tables_dir: str, partitions: int | None) -> DataFrame:
    return distinct_trips(at_least_partitions(tables.trips(spark, tables_dir).select("trip_id"), partitions))


def uniform_columns(spark: SparkSession, tables_dir: str, partitions: int = 2) -> DataFrame:
    """Reproducible uniform columns for every distinct trip id."""
    return uniform_points(_trip_ids(spark, tables_dir, partitions), "trip_id")


def sampled_hit_rate(spark: SparkSession, tables_dir: str, partitions: int = 2, scale: float = 4.0) -> DataFrame:
    """Four times the share of hashed trip points inside the unit disc (about pi)."""
    pts = uniform_points(_trip_ids(spark, tables_dir, partitions), "trip_id")
    return hit_rate_frame(pts, unit_disc(F.col("x"), F.col("y")), scale)


def pi_estimate(spark: SparkSession, tables_dir: str, partitions: int = 2) -> DataFrame:
    """Monte Carlo pi: one random point per status reading, four times the disc share."""
    rows = at_least_partitions(tables.station_status(spark, tables_dir).select(F.lit(1).alias("_")), partitions)
    pts = rows.select(draws.random_signed_unit().alias("x"), draws.random_signed_unit().alias("y"))
    return hit_rate_frame(pts, unit_disc(F.col("x"), F.col("y")), 4.0)


def hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of status readings with no bike available (scale 1)."""
    status = tables.station_status(spark, tables_dir)
    return hit_rate_frame(status, F.col("bikes_available") == 0, 1.0)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite as oracles
# ---------------------------------------------------------------------------

_DUCK_U = "(('0x' || substr(md5('{salt}:' || CAST(trip_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"

UNIFORM_COLUMNS_DUCKDB = f"""
SELECT trip_id AS id, 2 * {_DUCK_U.format(salt='x')} - 1 AS x, 2 * {_DUCK_U.format(salt='y')} - 1 AS y,
       CAST(floor(101 * {_DUCK_U.format(salt='v')}) AS INTEGER) AS v
FROM (SELECT DISTINCT trip_id FROM trips)
"""

SAMPLED_HIT_RATE_DUCKDB = f"""
WITH p AS (SELECT 2 * {_DUCK_U.format(salt='x')} - 1 AS x, 2 * {_DUCK_U.format(salt='y')} - 1 AS y
           FROM (SELECT DISTINCT trip_id FROM trips))
SELECT count(*) AS n, CAST(count_if(x * x + y * y <= 1) AS BIGINT) AS hits,
       4.0 * count_if(x * x + y * y <= 1) / count(*) AS estimate FROM p
"""

HIT_RATE_DUCKDB = """
SELECT count(*) AS n, CAST(count_if(bikes_available = 0) AS BIGINT) AS hits,
       CASE WHEN count(*) = 0 THEN NULL ELSE 1.0 * count_if(bikes_available = 0) / count(*) END AS estimate
FROM station_status
"""
