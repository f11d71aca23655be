"""Resample sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

All documents in a source have the same fractional expected copy count. With independent rounding, the deviation
from the source's target grows with the square root of its document count. Dependent rounding keeps the deviation
below one document while preserving each document's expected copy count.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.llm.columns import sanitize_text, word_count
from signalbox.workspace import materialize_to_parquet


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize the word count (``size``) per ``doc_id`` and ``source``, summing rows that share both keys."""
    row_sizes = documents.select(
        "doc_id", "source", word_count(sanitize_text()).alias("size")
    )
    return materialize_to_parquet(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sort_key = F.col("source").asc_nulls_last()
    sources = sizes.select("source").distinct()
    partitioned = materialize_to_parquet(
        sources.repartitionByRange(sort_key).withColumn("part", F.spark_partition_id())
    )
    # This global window sees only one row per partition, which avoids ranking all sources in a single task.
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = partitioned.groupBy("part").count().select("part", offset.alias("before"))
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(sort_key))
        - 1
    )
    weight = F.get(
        F.lit([float(value) for value in weight_cycle]),
        (rank % len(weight_cycle)).cast("int"),
    )
    return partitioned.join(offsets, "part").select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Return the ``documents`` count, ``source_size`` and ``target`` word count for each ``source``.

    The budget, ``fraction`` of the total word count, is allocated in proportion to ``weight``. Each target is capped
    at ``max_copies`` times the source size, and the excess is redistributed until no target exceeds its cap. Budget
    that cannot be allocated is dropped. Multiple weights for a source are summed, and a missing, null or negative
    weight gives a target of zero. A null source is treated as a regular source.
    """
    totals = sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize_to_parquet(
        _join_on_source(totals, source_weights).withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = F.sum("source_size") * fraction - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        n_capped, next_scale = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_scale is None:
            return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                "weight"
            )
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 1024
) -> DataFrame:
    """Add an integer ``copies`` count to each document, along with its source's ``source_size`` and ``target``.

    Sampling runs as a tree reduction per source. Documents are hashed into leaves of about ``fan_in`` rows,
    regardless of source size. Each node leaves at most one document unresolved and passes it to its parent, which
    combines up to ``fan_in`` children. The result is deterministic for given ids and ``seed``, independent of row
    order and partitioning. Documents with no words are rounded independently; sources with no words get no copies.
    """
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    n_leaves = F.ceil(F.col("documents") / fan_in)
    pending = _join_on_source(sizes.select("doc_id", "source", "size"), targets).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(expected_copies).alias("certain"),
        (expected_copies - F.floor(expected_copies)).alias("chance"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_leaves).alias("node"),
    )
    n_nodes = targets.agg(F.max(n_leaves)).first()[0] or 1
    levels: list[DataFrame] = []
    while True:
        draw = (
            F.shiftrightunsigned(
                F.xxhash64("doc_id", "source", F.lit(seed), F.lit(len(levels))), 11
            )
            / 2.0**53
        )
        if not n_nodes:
            levels.append(
                pending.withColumn("chance", (draw < F.col("chance")).cast("double"))
            )
            break
        grouped = pending.withColumn("draw", draw).groupBy("source", "node")
        sampled = materialize_to_parquet(
            grouped.applyInArrow(_sample_node, pending.schema)
        )
        levels.append(sampled.filter(F.col("chance").isin(0, 1)))
        pending = sampled.filter(~F.col("chance").isin(0, 1)).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
        n_nodes = math.ceil(n_nodes / fan_in) if n_nodes > 1 else 0
    copies = (F.col("certain") + F.col("chance")).cast("int").alias("copies")
    return reduce(DataFrame.union, levels).select(
        "doc_id", "source", "size", "source_size", "target", copies
    )


def plan_cyclic_mix(documents: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return copy counts for a corpus-sized mix, with source weights assigned round-robin from ``weight_cycle``."""
    sizes = compute_document_sizes(documents)
    return sample_copy_counts(
        sizes, compute_source_targets(sizes, assign_cyclic_weights(sizes, weight_cycle))
    )


def replicate_documents(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row of ``documents`` by its count from :func:`sample_copy_counts`, without adding columns.

    Rows are partitioned by id, which interleaves sources and avoids skew when a source is upsampled or downsampled.
    """
    rows = documents.select("doc_id", "source", F.struct("*").alias("row"))
    selected = copy_counts.filter(F.col("copies") > 0).select(
        F.col("doc_id").alias("id"), F.col("source").alias("of"), "copies"
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & F.col(
        "source"
    ).eqNullSafe(F.col("of"))
    # A shuffle hash join built on the small copy-count side avoids sorting the document texts.
    joined = rows.join(selected.hint("shuffle_hash"), join_condition)
    return joined.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _join_on_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    lookup = per_source.withColumnRenamed("source", "of")
    return df.join(lookup, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def pivotal_sample(
    sizes: Sequence[int], probs: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round inclusion probabilities pairwise until at most one lies strictly between 0 and 1.

    Each transfer preserves the size-weighted sum of probabilities. Its direction is randomized so that every
    probability is unchanged in expectation.
    """
    probs, pivot = list(probs), None
    for current, draw in enumerate(draws):
        if not sizes[current]:
            probs[current] = float(draw < probs[current])
        if not 0 < probs[current] < 1:
            continue
        if pivot is None:
            pivot = current
            continue
        capacity = {i: sizes[i] * (1 - probs[i]) for i in (pivot, current)}
        mass = {i: sizes[i] * probs[i] for i in (pivot, current)}
        to_pivot = min(capacity[pivot], mass[current])
        to_current = min(capacity[current], mass[pivot])
        receiver, donor = (
            (pivot, current)
            if draw * (to_pivot + to_current) < to_current
            else (current, pivot)
        )
        if capacity[receiver] <= mass[donor]:
            probs[receiver], probs[donor] = (
                1.0,
                (mass[donor] - capacity[receiver]) / sizes[donor],
            )
        else:
            probs[receiver], probs[donor] = (
                min(1.0, (mass[receiver] + mass[donor]) / sizes[receiver]),
                0.0,
            )
        pivot = next((i for i in (receiver, donor) if 0 < probs[i] < 1), None)
    return probs


def _sample_node(node: pa.Table) -> pa.Table:
    # Process large documents first so that the unresolved one tends to be small.
    node = node.sort_by([("size", "descending"), ("doc_id", "ascending")])
    probs = np.array(
        pivotal_sample(*(node[name].to_pylist() for name in ("size", "chance", "draw")))
    )
    return node.set_column(
        node.column_names.index("chance"), node.field("chance"), [probs]
    ).drop_columns("draw")
