"""Iterative DataFrame loops with bounded lineage.

Each loop keeps its state as a DataFrame of graph nodes, links or points. Every few rounds the state
is checkpointed to the session's reliable checkpoint folder, which cuts the
growing lineage and lets a lost executor recompute from the last checkpoint
instead of from the start. Only one small aggregate row per round reaches the
driver (a convergence measure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable, eager checkpoint into ``spark.checkpoint.dir``."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def weighted_pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 1000,
    steps_per_check: int = 4,
) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)`` and nodes ``(id)``.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) * w(u,v) / out(u) + dangling mass / N).
    Because ranks sum to one, the teleport and dangling terms together equal
    ``(1 - sum_v d * flow(v)) / N``, a sum over the node-sized state computed inside the
    plan; so ``steps_per_check`` rounds run as one job, after which the state is
    checkpointed and the L1 change of the last round is compared with ``tol``.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    trans = cut_lineage(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
    )
    ids = cut_lineage(nodes.select("id"))
    everything = Window.partitionBy(F.lit(0))

    def step(ranks: DataFrame) -> DataFrame:
        flow = (
            trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        moved = ids.join(flow, "id", "left").select("id", (damping * F.coalesce("c", F.lit(0.0))).alias("c"))
        spread = (1.0 - F.sum("c").over(everything)) / n
        return moved.select("id", (F.col("c") + spread).alias("rank"))

    ranks = cut_lineage(ids.withColumn("rank", F.lit(1.0 / n)))
    done = 0
    while done < max_iter:
        current = ranks
        for _ in range(steps_per_check - 1):
            current = step(current)
        last = step(current).join(current.select("id", F.col("rank").alias("_before")), "id")
        checked = cut_lineage(last)
        done += steps_per_check
        delta = checked.agg(F.sum(F.abs(F.col("rank") - F.col("_before")))).first()[0]
        ranks = checked.select("id", "rank")
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by more than {tol} after {done} rounds")


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node's smallest lower neighbour."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node with a link.

    A round first hangs each node's lower neighbours on the smallest of them, then lifts
    each node to its neighbour's own root. Paths shrink by a constant factor, so the
    rounds grow with the logarithm of the longest chain, and the loop ends only when all
    components are stars. Each round is checkpointed; a single number reaches the driver.
    Self-links, repeated links and links with a NULL end are ignored.
    """
    ends = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), F.col(a), F.col(b))
    edges = cut_lineage(ends.where(F.col(a) != F.col(b)).select("hi", "lo").distinct())
    while True:
        lowest = _lowest(edges)
        hung = edges.join(lowest, F.col("hi") == F.col("node")).select("hi", "lo", "root")
        stars = hung.select(F.when(F.col("lo") == F.col("root"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("root").alias("lo"))
        up = _lowest(stars)
        lifted = stars.join(up, F.col("lo") == F.col("node"), "left").select(
            "hi", F.coalesce("root", "lo").alias("lo"), F.col("root").isNotNull().alias("moved")
        )
        # A node hanging on two roots still has to join them; a lifted edge may need another lift.
        edges = cut_lineage(lifted.groupBy("hi", "lo").agg(F.max("moved").alias("moved")))
        open_ends = edges.groupBy("hi").agg(F.count(F.lit(1)).alias("n"), F.max("moved").alias("moved"))
        unsettled = open_ends.where((F.col("n") > 1) | F.col("moved")).limit(1).count()
        edges = edges.select("hi", "lo")
        if not unsettled:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected component, and count its ``size``."""
    roots = linked_components(edges, "src", "dst").withColumnRenamed("node", "id")
    labels = nodes.join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("label"))
    return labels.select("id", "label", F.count(F.lit(1)).over(Window.partitionBy("label")).alias("size"))


def lloyd_kmeans(points: DataFrame, centers: list[tuple[float, float]], max_iter: int = 1000) -> DataFrame:
    """k-means on ``(id, x, y)`` from the given start centers, until no assignment changes.

    Ties go to the lower cluster; a center without points stays where it is. Only the
    k centers travel to the driver each round.
    """
    k = len(centers)
    pts = cut_lineage(points.select("id", "x", "y"))
    assigned = None
    for i in range(max_iter):
        dist = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centers]
        best = F.lit(0)
        best_d = dist[0]
        for j in range(1, k):
            better = dist[j] < best_d
            best = F.when(better, F.lit(j)).otherwise(best)
            best_d = F.when(better, dist[j]).otherwise(best_d)
        now = pts.withColumn("cluster", best.cast("int"))
        if assigned is not None:
            now = now.join(assigned.select("id", F.col("cluster").alias("_prev")), "id")
        now = cut_lineage(now)
        changed = 1 if assigned is None else now.where(F.col("cluster") != F.col("_prev")).count()
        assigned = now.select("id", "x", "y", "cluster")
        centroids = assigned.groupBy("cluster").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
        means = {r["cluster"]: (r["mx"], r["my"]) for r in centroids.collect()}
        new_centers = [means.get(j, centers[j]) for j in range(k)]
        if changed == 0:
            break
        centers = new_centers
    else:
        raise RuntimeError(f"points still move between clusters after {max_iter} rounds")
    final = F.array(*[F.struct(F.lit(cx).alias("cx"), F.lit(cy).alias("cy")) for cx, cy in centers])
    return assigned.select("id", "cluster", final[F.col("cluster")].alias("c")).select(
        "id", "cluster", F.col("c.cx").alias("center_x"), F.col("c.cy").alias("center_y")
    )
