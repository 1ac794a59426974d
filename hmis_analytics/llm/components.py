"""Connected components of an undirected graph, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hmis_analytics.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(id, component): the smallest id reachable from each end of the edges (a, b).

    Each round links every vertex's larger neighbours, then all its
    neighbours, to the smallest one, which halves long paths. A vertex with
    very many neighbours is an aggregate that combines before the shuffle.
    Rounds are cut with reliable checkpoints.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def star(pairs: DataFrame, large: bool) -> DataFrame:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else pairs
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        linked = both.join(least, "a")
        if large:
            return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()

    # Every edge points from its larger to its smaller end.
    current = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    )
    mark = None
    for _ in range(max_rounds):
        current = star(star(current, True), False).checkpoint()
        total = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == mark:
            break
        mark = total
    else:
        raise RuntimeError(f"no fixed point after {max_rounds} rounds")
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(roots)
