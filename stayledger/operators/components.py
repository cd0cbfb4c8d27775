"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and long paths shorten geometrically rather than by one edge per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize, write_scratch


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum id in its connected component. Root nodes have no output row.

    Iterates until convergence. Each iteration is checkpointed to shared storage, so a lost executor repeats at most one.
    """
    edges = df.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    edges = materialize(edges.filter(F.col("high") > F.col("low")).distinct())
    while True:
        next_edges = _small_star(_large_star(edges), origin=edges)
        checkpoint = write_scratch(
            next_edges.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
        edges = checkpoint.rows.drop("moved")
        if not checkpoint.figures["moved"]:
            return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return skew_safe_join(edges, _get_min_neighbours(edges, "low"), ["low"]).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    needs_rewiring = F.col("low") != F.col("lowest")
    return skew_safe_join(
        edges, _get_min_neighbours(edges, "high"), ["high"], origin=origin
    ).select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
