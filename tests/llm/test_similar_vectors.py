"""Test near-duplicate embedding detection against a brute-force reference."""

import math
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.llm import queries, tiles
from signalbox.llm.similar_vectors import SearchConfig, cluster_similar_vectors
from tests.llm.corpus import collect_by_id, components, make_df, write_corpus
from tests.support import read_table_rows, to_sorted_tuples


def make_vector_with_similarity(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ) * rng.uniform(0.1, 10)


def brute_force_clusters(vectors: list) -> list[tuple]:
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    cluster_ids = components(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    return to_sorted_tuples(
        (n, int(adjacency[n].sum()) - 1, cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(unit_vectors))
    )


def test_finds_near_duplicates_injected_into_sample(spark, sample_folder, tmp_path):
    rng = np.random.default_rng(0)
    vectors = [
        np.array(row["embedding"])
        for row in read_table_rows(sample_folder, "embeddings")
    ]
    vectors += [
        make_vector_with_similarity(rng, vector, rng.choice([0.9, 0.949, 0.98, 0.999]))
        for vector in vectors[:200]
    ] + vectors[:9]
    folder = write_corpus(
        tmp_path,
        embeddings=[(n, list(vector), n % 3) for n, vector in enumerate(vectors)],
    )
    assert to_sorted_tuples(
        queries.embedding_components(spark, folder)
    ) == brute_force_clusters(vectors)


def test_dense_cluster_in_oversized_buckets_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    chain = [rng.standard_normal(16)]
    for _ in range(20):
        chain.append(make_vector_with_similarity(rng, chain[-1], 0.96))
    dense_cluster = [
        make_vector_with_similarity(rng, centre, cosine)
        for cosine in [*rng.uniform(0.99, 1, 150), *rng.uniform(0.9, 0.99, 90)]
    ]
    vectors = [
        *rng.standard_normal((30, 16)),
        *chain,
        *dense_cluster,
        *dense_cluster[::7],
        *[centre] * 40,
    ]
    df = make_df(
        spark, "embeddings", [(n, list(vector)) for n, vector in enumerate(vectors)]
    )
    assert to_sorted_tuples(
        cluster_similar_vectors(df, SearchConfig(miss_rate=1e-7, block_size=40))
    ) == brute_force_clusters(vectors)


@pytest.mark.parametrize("bucket_size", [256, 1])
def test_recall_at_threshold_holds_for_any_number_of_projections(spark, bucket_size):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((200, 64)))
    vectors += [make_vector_with_similarity(rng, vector, 0.9501) for vector in vectors]
    df = make_df(
        spark, "embeddings", [(n, list(vector)) for n, vector in enumerate(vectors)]
    )
    link_counts = [
        row["n_links"]
        for row in collect_by_id(
            cluster_similar_vectors(df, SearchConfig(bucket_size=bucket_size))
        ).values()
    ]
    assert max(link_counts) == 1 and np.mean(link_counts) >= 0.99


def test_only_vectors_passing_sketch_filter_are_shuffled_to_buckets(spark, monkeypatch):
    rng = np.random.default_rng(3)
    captured_dfs = []
    original_map_tiles = tiles.map_tiles
    vectors = list(rng.standard_normal((600, 256)))
    vectors += [
        make_vector_with_similarity(rng, vector, 0.96) for vector in vectors[:10]
    ]
    monkeypatch.setattr(
        tiles,
        "map_tiles",
        lambda df, *args: captured_dfs.append(df) or original_map_tiles(df, *args),
    )
    df = make_df(
        spark, "embeddings", [(n, list(vector)) for n, vector in enumerate(vectors)]
    )
    assert to_sorted_tuples(cluster_similar_vectors(df)) == brute_force_clusters(
        vectors
    )
    (full_vectors_df,) = (df for df in captured_dfs if "embedding" in df.columns)
    assert {row.node for row in full_vectors_df.select("node").collect()} == {
        *range(10),
        *range(600, 610),
    }


@pytest.mark.parametrize("min_cosine", [0.5, 0.95, 0.999, 1])
def test_sketch_false_negative_rate_is_at_most_a_tenth_of_miss_rate(min_cosine):
    max_flips = SearchConfig(min_cosine=min_cosine, miss_rate=0.01).max_flips
    flip_probability = math.acos(min_cosine) / math.pi
    binomial_pmf = reduce(np.convolve, [[1 - flip_probability, flip_probability]] * 128)
    assert binomial_pmf[max_flips + 1 :].sum() <= 0.001 < binomial_pmf[max_flips:].sum()


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e-30, 0.0]),
        (21, [3e38, -0.0]),
        (21, [3e38, 0.0]),
        (22, [1.0]),
        (None, [1.0]),
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("a", "node", "n_links", "copies")
    }
    expected = (
        [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 22, None]]
        + [(20, 1, 20, True)]
        + [(21, 1, 20, False)] * 2
    )
    assert to_sorted_tuples(
        cluster_similar_vectors(
            make_df(spark, "embeddings", rows).withColumns(conflicting_columns)
        )
    ) == to_sorted_tuples(expected)
