"""Test source mixing: targets match brute force, and dependent rounding preserves totals and marginal probabilities."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.llm import mixing, queries
from tests.llm.corpus import collect_by_id, make_df, split_words
from tests.support import group_rows, records, to_sorted_tuples


def brute_force_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(rows: list[dict]) -> None:
    rows_by_source = {
        source: source_rows
        for (source,), source_rows in group_rows(rows, "source").items()
    }
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            {row["copies"] for row in source_rows}
            <= {math.floor(sampling_rate), math.ceil(sampling_rate)}
            <= {0, 1, 2, 3}
        )
        assert abs(
            sum(row["size"] * row["copies"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Return skewed rows: one dominant source, several that successively hit the upsampling cap, and edge-case names."""
    rng = random.Random(7)
    counts = {"big": 900, "B": 60, "a": 30, "é": 45, "😀": 2, "￿": 90, "": 5, None: 70}
    sources = [source for source, n in counts.items() for _ in range(n)]
    rows = [
        (n, "w " * rng.randint(0, 30), None, source) for n, source in enumerate(sources)
    ]
    return [*rows, (-1, None, None, "wordless")]


def test_each_source_is_within_one_document_of_target_size(
    spark, corpus_folder, documents
):
    mix = collect_by_id(queries.source_mix(spark, corpus_folder))
    expected_sizes = {row["doc_id"]: len(split_words(row["text"])) for row in documents}
    assert {doc_id: row["size"] for doc_id, row in mix.items()} == expected_sizes
    assert all(row["taken"] == row["size"] * row["copies"] for row in mix.values())
    assert_valid_mix(list(mix.values()))


def test_sampling_with_small_fan_in_meets_targets_and_is_independent_of_partitioning(
    spark, lopsided
):
    sizes_df = mixing.compute_document_sizes(make_df(spark, "documents", lopsided))
    targets_df = mixing.compute_source_targets(
        sizes_df, mixing.assign_cyclic_weights(sizes_df, [1, 2, 3])
    )
    copies_df = mixing.sample_copy_counts(sizes_df, targets_df, fan_in=8)
    assert_valid_mix(records(copies_df))
    assert to_sorted_tuples(
        mixing.sample_copy_counts(sizes_df.repartition(3), targets_df, fan_in=8)
    ) == to_sorted_tuples(copies_df)


def test_pivotal_sampling_preserves_total_and_marginal_probabilities():
    rng = np.random.default_rng(0)
    sizes = [40, 7, 7, 3, 1, 0, 5]
    probabilities = [0.3, 0.9, 0.5, 0.1, 0.6, 0.25, 0.0]
    outcomes = np.array(
        [
            mixing.pivotal_sample(sizes, probabilities, rng.random(len(sizes)))
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(sizes, probabilities))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_replicates_rows_and_preserves_all_columns(spark):
    rows = [
        (1, "a", None, "small"),
        (1, "a", None, "small"),
        (None, "b", None, None),
        (2, "c " * 99, None, "unwanted"),
    ]
    conflicting_columns = {name: F.lit(9) for name in ("copies", "size", "row", "id")}
    documents_df = make_df(spark, "documents", rows).withColumns(conflicting_columns)
    sizes_df = mixing.compute_document_sizes(documents_df)
    weights_df = spark.createDataFrame(
        [("small", 1), (None, 2), ("absent", 5)], "source string, weight int"
    )
    mixed_df = mixing.replicate_documents(
        documents_df,
        mixing.sample_copy_counts(
            sizes_df, mixing.compute_source_targets(sizes_df, weights_df)
        ),
    )
    assert mixed_df.columns == documents_df.columns
    assert Counter(to_sorted_tuples(mixed_df.select("doc_id", "copies"))) == {
        (1, 9): 6,
        (None, 9): 3,
    }
