"""Test that rebatching keeps each tile in a single batch, regardless of the input Arrow batch boundaries."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalbox.llm import tiles

SCHEMA = pa.schema({"group": pa.int64(), "low": pa.int64(), "high": pa.int64()})
KEY_STRATEGY = st.tuples(
    st.sampled_from([-(2**63), 0, 2**63 - 2, 2**63 - 1]),
    st.integers(0, 1),
    st.integers(0, 1),
)


@settings(deadline=None, database=None)
@given(st.lists(KEY_STRATEGY, max_size=40), st.lists(st.integers(0, 40), max_size=10))
def test_rebatching_preserves_rows_and_never_splits_a_tile(keys, split_points):
    record_batch = pa.RecordBatch.from_pylist(
        [dict(zip(SCHEMA.names, key)) for key in sorted(keys)], SCHEMA
    )
    input_batches = [
        record_batch[start:stop]
        for start, stop in pairwise([0, *sorted(split_points), 40])
    ]

    batches = [
        [tuple(row.values()) for row in batch.to_pylist()]
        for batch in tiles.rebatch_by_tile(input_batches)
    ]

    assert [key for batch in batches for key in batch] == sorted(keys)
    assert all(previous[-1] != current[0] for previous, current in pairwise(batches))
