"""The trip network between stations: importance, connectivity and location clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.iterative import connected_components, cut_lineage, lloyd_kmeans, weighted_pagerank
from dockyard.plans.trips import distinct_trips
from dockyard.sources import tables


def terminal_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (every non-NULL terminal) and weighted edges start -> end (distinct trips).

    Trips are read once, into one row per pair of terminals; nodes and edges come from that.
    """
    t = distinct_trips(trips.select("trip_id", "start_terminal", "end_terminal"))
    pairs = t.groupBy(F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst"))
    pairs = cut_lineage(pairs.agg(F.count(F.lit(1)).cast("double").alias("weight")))
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull()).distinct()
    return nodes, pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def station_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank (damping 0.85) of stations in the trip network."""
    nodes, edges = terminal_graph(tables.trips(spark, tables_dir))
    return weighted_pagerank(edges, nodes).select(F.col("id").alias("station_id"), "rank")


def station_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations connected by trips in either direction, labelled by their smallest id."""
    nodes, edges = terminal_graph(tables.trips(spark, tables_dir))
    cc = connected_components(edges, nodes)
    return cc.select(F.col("id").alias("station_id"), F.col("label").alias("component"), "size")


def station_kmeans(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Five location clusters of stations by k-means, starting from the five smallest ids."""
    st = tables.stations(spark, tables_dir)
    pts = st.where(
        F.col("lat").isNotNull() & F.col("long").isNotNull() & ~((F.col("lat") == 0.0) & (F.col("long") == 0.0))
    ).select(F.col("station_id").alias("id"), F.col("lat").alias("x"), F.col("long").alias("y"))
    starts = [(r["x"], r["y"]) for r in pts.orderBy("id").limit(k).collect()]
    res = lloyd_kmeans(pts, starts)
    return res.select(
        F.col("id").alias("station_id"),
        "cluster",
        F.col("center_x").alias("center_lat"),
        F.col("center_y").alias("center_long"),
    )
