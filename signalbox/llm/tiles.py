"""Exact pairwise comparison within groups that are too large for one task.

Each member has a ``group``, a ``node`` id, a memory ``cost`` and a ``label``; members with the same label need
not be compared. A large group is split into blocks, and each pair of blocks forms a tile processed by one task.
The group's dominant label is its core, and core blocks are never paired with each other. A large cluster of
near-duplicates therefore takes linear work, and no pair with different labels is skipped.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.workspace import materialize_to_parquet

_TILE = ("group", "low", "high")


def tile_plan(members: DataFrame, block_cost: int) -> DataFrame:
    """Return each group's core label and the number of blocks needed for its core and non-core members."""
    label_costs = members.groupBy("group", "label").agg(F.sum("cost").alias("cost"))
    group_costs = label_costs.groupBy("group").agg(
        F.sum("cost").alias("total"), F.max(F.struct("cost", "label")).alias("core")
    )
    return materialize_to_parquet(
        group_costs.select(
            "group",
            F.col("core.label").alias("core_label"),
            F.ceil(F.col("core.cost") / block_cost).alias("core_blocks"),
            F.ceil((F.col("total") - F.col("core.cost")) / block_cost).alias(
                "other_blocks"
            ),
        )
    )


def with_tiles(members: DataFrame, plan: DataFrame) -> DataFrame:
    """Explode each member into one row per tile, adding its ``block`` and the tile's ``low`` and ``high`` blocks.

    Two members of a group with different labels are paired exactly once, in the tile formed by their blocks.
    A group that is missing from the plan is treated as a single tile.
    """
    n_other_blocks = F.coalesce("other_blocks", F.lit(1))
    n_core_blocks = F.coalesce("core_blocks", F.lit(0))
    is_core = F.col("label") == F.col("core_label")
    member_hash = F.xxhash64("group", "node")
    block = F.when(
        is_core, n_other_blocks + F.pmod(member_hash, n_core_blocks)
    ).otherwise(F.pmod(member_hash, n_other_blocks))
    n_paired_blocks = F.when(is_core, n_other_blocks).otherwise(
        n_other_blocks + n_core_blocks
    )
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("with")
    assigned = members.join(plan, "group", "left").filter(n_paired_blocks > 0)
    assigned = assigned.select(*members.columns, block.alias("block"), paired_block)
    return assigned.withColumns(
        {"low": F.least("block", "with"), "high": F.greatest("block", "with")}
    ).drop("with")


def group_by_tile(rows: DataFrame) -> GroupedData:
    """Group the output of :func:`with_tiles` by tile for ``applyInArrow``."""
    return rows.groupBy(*_TILE)


def map_tiles(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` to batches of complete tiles, passing a slice for each tile with at least two rows.

    When most tiles are small, this avoids the cost of the per-tile JVM-to-Python round trip that comes with
    :func:`group_by_tile`. A task holds at most one Arrow batch and one tile in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            bounds = np.append(_find_tile_starts(batch), len(batch))
            yield function(
                batch,
                [
                    slice(*bounds[i : i + 2].tolist())
                    for i in np.flatnonzero(np.diff(bounds) > 1)
                ],
            )

    return (
        rows.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(process_partition, schema)
    )


def rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile spans two batches. The input must be sorted by tile."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        if last_tile_start := int(_find_tile_starts(combined)[-1]):
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([batch[name].to_numpy() for name in _TILE])
    return np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
