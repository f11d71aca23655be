"""Disk-efficient shuffles for large numbers of small rows with uniformly distributed 64-bit keys.

The key space is split into one range per pass, and each pass into one shard per task. Rows are shuffled in
compressed blocks, because Spark's per-row overhead would be several times the size of the payload.
"""

import math
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import lru_cache, partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.operators.groups import task_count

BLOCKS = "shard int, block binary"
REQUESTS = f"{BLOCKS}, sender long, notes array<binary>"
RUNS = "low long, high long, block binary"
PASS_BYTES = 128 << 20
SHARD_BYTES = 16 << 20
# Every pass rescans the input, so beyond this limit only the shard count grows.
MAX_PASSES = 6


class KeyRangePass(NamedTuple):
    """An inclusive key range from ``low`` to ``high``, and the number of shards it is split into."""

    low: int
    high: int
    shards: int

    def holds(self, keys: Column | np.ndarray) -> Column | np.ndarray:
        """Return whether each key is within this pass's range."""
        return (keys >= self.low) & (keys <= self.high)

    def lows(self) -> list[int]:
        """Return the inclusive lower bound of each shard."""
        return [
            self.low + (self.high - self.low) * shard // self.shards
            for shard in range(self.shards)
        ]

    def packed(
        self, keys: np.ndarray, rows: pa.Table, repeating: Collection[str] = ()
    ) -> pa.Table:
        """Serialize ``rows`` into one block per non-empty shard. Runs on executors.

        ``keys`` must be sorted in ascending order and within this pass's range.
        """
        offsets = np.append(np.searchsorted(keys, self.lows()), len(keys))
        nonempty_shards = np.flatnonzero(np.diff(offsets))
        blocks = [
            serialize_block(rows[offsets[shard] : offsets[shard + 1]], repeating)
            for shard in nonempty_shards
        ]
        return pa.table(
            {
                "shard": nonempty_shards.astype(np.int32),
                "block": pa.array(blocks, pa.binary()),
            }
        )

    def gathered(self, blocks: DataFrame) -> DataFrame:
        """Repartition ``blocks`` into one partition per shard."""
        return blocks.repartitionById(self.shards, "shard")


class ShardedLookup:
    """Distributed lookup that routes keys to the shards of a stored table and returns the values to each sender.

    Shuffle size scales with the number of keys, regardless of the shard count. The table itself is not shuffled:
    it is stored as Parquet files of :func:`run` rows, and each shard reads the files that overlap its key range.
    """

    def __init__(
        self,
        runs: DataFrame,
        size: int,
        columns: dict[str, Callable[[pa.Table], np.ndarray]],
        repeating: Collection[str] = (),
    ):
        """Set up a lookup of ``columns`` by key, with enough shards for ``size`` bytes of table data and requests."""
        (self.layout,) = plan_passes(runs.sparkSession, size, most=1)
        key_ranges = runs.select(F.input_file_name().alias("file"), "low", "high")
        files = [
            tuple(row)
            for row in key_ranges.groupBy("file")
            .agg(F.min("low"), F.max("high"))
            .collect()
        ]
        self._reply = partial(
            _serve_lookup_requests, self.layout, files, columns, repeating
        )

    def answered(
        self,
        requests: DataFrame,
        finalize: Callable[..., pa.Table],
        schema: str | StructType,
        metadata: DataFrame | None = None,
    ) -> DataFrame:
        """Resolve the output of :func:`build_lookup_requests` and call ``finalize`` once per sender.

        ``finalize`` receives a table with one row per key (null for missing keys), then the sender's metadata tables.
        Metadata that is already stored can bypass the shards: pass it as rows of ``sender`` and ``notes``.
        """

        def finalize_sender(responses: pa.Table) -> pa.Table:
            values = pa.concat_tables(
                map(from_block, responses.sort_by("shard")["block"].drop_null())
            )
            return finalize(
                values, *map(from_block, responses["notes"].combine_chunks().flatten())
            )

        responses = self.layout.gathered(requests).mapInArrow(self._reply, REQUESTS)
        if metadata is not None:
            responses = responses.unionByName(metadata, allowMissingColumns=True)
        return responses.groupBy("sender").applyInArrow(finalize_sender, schema)


def build_lookup_requests(
    layout: KeyRangePass, sender_id: int, keys: np.ndarray, metadata: list[bytes]
) -> pa.Table:
    """Build lookup requests for ascending ``keys``. The ``metadata`` blocks are returned with the values.

    Runs on executors. Sender ids must be unique, and a retried task must produce the same requests.
    """
    blocks = layout.packed(keys, key_table := pa.table({"key": keys}))
    if not len(keys):
        # Emit an empty block so the metadata still has a row to attach to.
        blocks = pa.table(
            {
                "shard": [sender_id % layout.shards],
                "block": [serialize_block(key_table)],
            },
            schema=blocks.schema,
        )
    metadata_index = zlib.crc32(str(sender_id).encode()) % max(len(blocks), 1)
    metadata_column = pa.array(
        [metadata if i == metadata_index else [] for i in range(len(blocks))],
        pa.list_(pa.binary()),
    )
    return blocks.append_column(
        "sender", pa.array(np.full(len(blocks), sender_id))
    ).append_column("notes", metadata_column)


def lookup_values(table: pa.Table, lookup_keys: np.ndarray) -> pa.Table:
    """Return the value columns of ``table`` for each lookup key, or nulls if the key is missing.

    Runs on executors. ``table`` must be sorted by ``key`` in ascending order.
    """
    keys = table["key"].to_numpy()
    indices = np.searchsorted(keys, lookup_keys)
    is_missing = (
        keys.take(indices, mode="clip") != lookup_keys
        if len(keys)
        else np.ones(len(lookup_keys), bool)
    )
    return table.drop_columns("key").take(pa.array(indices, mask=is_missing))


def plan_passes(
    spark: SparkSession, size: int, most: int = MAX_PASSES
) -> list[KeyRangePass]:
    """Split the key space into up to ``most`` disjoint passes for an input of about ``size`` bytes."""
    n_passes = min(max(math.ceil(size / PASS_BYTES), 1), most, MAX_PASSES)
    bounds = [(n << 64) // n_passes - (1 << 63) for n in range(n_passes + 1)]
    return [
        KeyRangePass(low, stop - 1, task_count(spark, size / n_passes, SHARD_BYTES))
        for low, stop in pairwise(bounds)
    ]


def tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Spark's small Arrow batches into tables large enough to serialize efficiently. Runs on executors."""
    return map(pa.Table.from_batches, batched(batches, 32))


def run(rows: pa.Table) -> pa.Table:
    """Serialize ``rows`` into one block, with the minimum and maximum ``key`` as ``low`` and ``high``.

    Runs on executors. Returns an empty table if ``rows`` is empty.
    """
    keys = rows["key"].to_numpy() if len(rows) else np.zeros(1, np.int64)
    return pa.table(
        {"low": [keys.min()], "high": [keys.max()], "block": [serialize_block(rows)]}
    )[: len(rows)]


def to_sorted_runs(rows: DataFrame, size: int) -> DataFrame:
    """Range-partition ``rows`` (about ``size`` bytes) into sorted runs with non-overlapping keys."""
    (layout,) = plan_passes(rows.sparkSession, size, most=1)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(_sort_by_key, tables(batches)):
            yield from layout.packed(table["key"].to_numpy(), table).to_batches()

    def merge_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunks := list(deserialize_blocks(blocks)):
            yield from run(_sort_by_key(pa.concat_tables(chunks))).to_batches()

    return layout.gathered(rows.mapInArrow(serialize_partition, BLOCKS)).mapInArrow(
        merge_blocks, RUNS
    )


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one deserialized table per block. Runs on executors."""
    for batch in batches:
        yield from map(from_block, batch["block"])


def ascending(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of ``keys``.

    Presorting the high bits packed with the row indices is faster, as the final sort gets nearly sorted input.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    return order[np.argsort(keys[order], kind="stable")]


def serialize_block(rows: pa.Table, repeating: Collection[str] = ()) -> bytes:
    """Serialize ``rows`` to compressed Parquet bytes.

    The ``key`` column is delta-encoded, which is compact when it is sorted. Other numeric columns use byte stream
    split encoding, except those in ``repeating``, where it would hide repeated values from the compressor.
    """
    column_types = (
        (field.name, field.type) for field in rows.schema if field.name not in repeating
    )
    numeric_columns = [
        name
        for name, dtype in column_types
        if pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    ]
    fields = [
        field.with_nullable(column.null_count > 0)
        for field, column in zip(rows.schema, rows.columns)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows.columns, schema=pa.schema(fields)),
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=dict.fromkeys(numeric_columns, "BYTE_STREAM_SPLIT")
        | {"key": "DELTA_BINARY_PACKED"},
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def from_block(block: pa.BinaryScalar) -> pa.Table:
    """Deserialize a block written by :func:`serialize_block`."""
    rows = pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)
    return pa.table(rows.columns, rows.column_names)


def _sort_by_key(rows: pa.Table) -> pa.Table:
    return rows.take(np.argsort(rows["key"].to_numpy(), kind="stable"))


def _read_key_range(
    files: list[tuple[str, int, int]], low: int, high: int
) -> Iterator[pa.Table]:
    for uri in (
        uri for uri, min_key, max_key in files if min_key <= high and max_key >= low
    ):
        filesystem, path = FileSystem.from_uri(uri)
        with pq.ParquetFile(path, filesystem=filesystem) as file:
            runs = file.read(use_threads=False)
        for min_key, max_key, block in zip(
            runs["low"].to_pylist(), runs["high"].to_pylist(), runs["block"]
        ):
            if min_key <= high and max_key >= low:
                rows = from_block(block)
                yield rows.filter(
                    KeyRangePass(low, high, 1).holds(rows["key"].to_numpy())
                )


def _serve_lookup_requests(
    layout: KeyRangePass,
    files: list[tuple[str, int, int]],
    columns: dict[str, Callable],
    repeating: Collection[str],
    asked: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream one shard's requests batch by batch, replacing each block of keys with a block of their values."""
    bounds = [*layout.lows(), layout.high + 1]

    @lru_cache(maxsize=1)
    def load_shard(shard: int) -> pa.Table:
        chunks = [
            pa.table(
                {"key": np.empty(0, np.int64)} | dict.fromkeys(columns, np.empty(0))
            )
        ]
        for rows in _read_key_range(files, bounds[shard], bounds[shard + 1] - 1):
            chunks.append(
                pa.table(
                    {"key": rows["key"]}
                    | {name: compute(rows) for name, compute in columns.items()}
                )
            )
        return _sort_by_key(pa.concat_tables(chunks))

    def lookup_block(shard: int, block: pa.BinaryScalar) -> bytes:
        return serialize_block(
            lookup_values(load_shard(shard), from_block(block)["key"].to_numpy()),
            repeating,
        )

    for batch in asked:
        blocks = pa.array(
            map(lookup_block, batch["shard"].to_pylist(), batch["block"]), pa.binary()
        )
        yield batch.set_column(batch.schema.get_field_index("block"), "block", blocks)
