"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.workspace import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. The graph shrinks
    by a constant factor regardless of topology, so the iteration count is logarithmic even for a long chain.
    Nodes with only self-loops are excluded.
    """
    contractions: list[DataFrame] = []
    remaining_edges = materialize_to_parquet(_normalize_edges(edges))
    while not remaining_edges.isEmpty():
        contractions.append(
            materialize_to_parquet(
                _choose_leaders(remaining_edges, seed=len(contractions))
            )
        )
        for endpoint in ("a", "b"):
            remaining_edges = remaining_edges.join(
                contractions[-1], F.col(endpoint) == F.col("node")
            )
            remaining_edges = remaining_edges.withColumn(
                endpoint, F.col("component")
            ).select("a", "b")
        remaining_edges = materialize_to_parquet(_normalize_edges(remaining_edges))
    if not contractions:
        return remaining_edges.toDF("node", "component")
    return reduce(_propagate_labels, reversed(contractions))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("best"),
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", F.coalesce("final", "component").alias("component"))


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return df.join(labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
