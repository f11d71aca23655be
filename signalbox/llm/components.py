"""Connected components of a graph with integer node IDs, each labelled by its minimum ID."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.batches import mix64
from signalbox.workspace import materialize_to_parquet

EDGES_PER_TASK = 500_000


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges ``a`` - ``b`` with the minimum node ID in its component as ``label``.

    Each iteration hash-partitions the edges into groups of about ``links_per_task``, so a high-degree node is
    spread across many partitions. Each partition finds its local components, which are then contracted. After the
    first iteration, representatives are chosen at random, which shrinks even a long chain by a constant fraction.
    Nodes with no edge to another node are omitted.
    """
    label_mappings: list[DataFrame] = []
    remaining_df = materialize_to_parquet(
        edges_df.filter(F.col("a") != F.col("b")).select(
            F.col("a").cast("long"), F.col("b").cast("long")
        )
    )
    while num_partitions := math.ceil(remaining_df.count() / links_per_task):
        grouped_edges = remaining_df.withColumn(
            "part", F.pmod(F.xxhash64("a", "b"), F.lit(num_partitions))
        ).groupBy("part")
        candidates_df = grouped_edges.applyInArrow(
            _make_partition_merger(len(label_mappings)),
            "node long, label long, ticket long",
        )
        if num_partitions == 1:
            label_mappings.append(materialize_to_parquet(candidates_df.drop("ticket")))
            break
        label_mappings.append(
            materialize_to_parquet(
                candidates_df.groupBy("node").agg(
                    F.min_by("label", "ticket").alias("label")
                )
            )
        )
        remaining_df = materialize_to_parquet(
            relabel_nodes(remaining_df, label_mappings[-1])
            .filter(F.col("a") != F.col("b"))
            .distinct()
        )
    if len(label_mappings) < 2:
        return (
            label_mappings[0] if label_mappings else remaining_df.toDF("node", "label")
        )
    labels_df = materialize_to_parquet(
        reduce(
            lambda acc, mapping_df: relabel_nodes(mapping_df, acc, ["label"]),
            reversed(label_mappings),
        )
    )
    min_nodes_df = materialize_to_parquet(
        labels_df.groupBy("label").agg(F.min("node").alias("smallest"))
    )
    return relabel_nodes(labels_df, min_nodes_df.toDF("node", "label"), ["label"])


def relabel_nodes(
    df: DataFrame, labels_df: DataFrame, columns: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Replace the node IDs in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    for column in columns:
        joined_df = df.join(
            labels_df.toDF("old_node", "new_node"),
            F.col(column) == F.col("old_node"),
            "left",
        )
        df = joined_df.withColumn(column, F.coalesce("new_node", column)).drop(
            "old_node", "new_node"
        )
    return df


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum index in the component of each node 0 to ``num_nodes`` - 1, computed within one task."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots


def _make_partition_merger(iteration: int) -> Callable[[pa.Table], pa.Table]:
    def merge_partition(edges: pa.Table) -> pa.Table:
        nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        priorities = (
            mix64(mix64(nodes) + np.uint64(iteration)).view(np.int64)
            if iteration
            else nodes
        )
        unique_priorities, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = find_local_components(len(unique_priorities), *local_ids.reshape(2, -1))
        return pa.table(
            {
                "node": nodes[first_indices],
                "label": nodes[first_indices][roots],
                "ticket": unique_priorities[roots],
            }
        )

    return merge_partition
