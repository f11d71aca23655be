"""Test near-duplicate detection against brute force, and ProbMinHash estimates against exact similarity."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalbox.llm import near_duplicates, probminhash, queries, tiles
from signalbox.llm.components import find_connected_components
from signalbox.llm.near_duplicates import MatchConfig
from tests.llm.corpus import (
    collect_by_id,
    components,
    make_df,
    generate_text,
    split_words,
)
from tests.support import group_rows, records, to_sorted_tuples


def count_shingles(text: str | None, width: int = 5) -> Counter:
    words = [word.lower() for word in split_words(text)]
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def similarity(a: Counter, b: Counter) -> float:
    weight_pairs = Counter((a[shingle], b[shingle]) for shingle in a | b)
    return sum(
        n / sum(m * max(p / x, q / y) for (p, q), m in weight_pairs.items())
        for (x, y), n in weight_pairs.items()
        if x and y
    )


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }

    def is_near_duplicate(a: Counter, b: Counter) -> bool:
        shared = a.keys() & b.keys()
        has_min_overlap = all(
            sum(counts[shingle] for shingle in shared) >= 0.79 * counts.total()
            for counts in (a, b)
        )
        return has_min_overlap and similarity(a, b) >= 0.8 - 1e-9

    return components(
        texts,
        [
            (a, b)
            for a, b in candidate_pairs
            if is_near_duplicate(shingles[a], shingles[b])
        ],
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def collect_class_ids(df) -> dict[int, int]:
    rows = collect_by_id(df)
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in rows.items()
    )
    return {doc_id: row["class_id"] for doc_id, row in rows.items()}


def test_clusters_match_brute_force(spark, corpus_folder, documents):
    expected = brute_force_clusters({row["doc_id"]: row["text"] for row in documents})
    assert (
        collect_class_ids(queries.near_duplicate_classes(spark, corpus_folder))
        == expected
    )
    assert len(set(expected.values())) < len({row["text"] for row in documents}) - 3


@pytest.mark.parametrize("block_bytes", [MatchConfig.block_bytes, 12_000])
def test_dense_and_chained_clusters_match_brute_force_for_any_block_size(
    spark, block_bytes
):
    rng = random.Random(4)
    base_text = generate_text(rng, 150)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(90)
    ]
    texts = [
        *chain,
        *variants,
        *(apply_random_edits(rng, text, 2) for text in variants[:40]),
        *[base_text] * 30,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    df = make_df(spark, "documents", texts.items())
    assert collect_class_ids(
        near_duplicates.find_duplicate_clusters(
            df, MatchConfig(block_bytes=block_bytes)
        )
    ) == brute_force_clusters(texts)


def test_prunes_candidate_pairs_for_texts_sharing_a_template(spark, monkeypatch):
    rng = random.Random(5)
    plans = []
    original_tile_plan = tiles.tile_plan
    template = generate_text(rng, 204)
    texts = dict(
        enumerate(
            [
                *(
                    f"{template} {generate_text(rng, rng.randint(30, 70))}"
                    for _ in range(200)
                ),
                template,
            ]
        )
    )
    monkeypatch.setattr(
        tiles,
        "tile_plan",
        lambda *args: plans.append(original_tile_plan(*args)) or plans[-1],
    )
    df = make_df(spark, "documents", texts.items())
    clusters = collect_class_ids(
        near_duplicates.find_duplicate_clusters(df, MatchConfig(block_bytes=20_000))
    )
    assert (
        clusters == brute_force_clusters(texts)
        and 50 < len(set(clusters.values())) < 150
    )
    assert plans[0].agg(F.max("other_blocks")).first()[0] == 1


def test_matches_pair_at_similarity_threshold_but_not_below(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    df = make_df(
        spark,
        "documents",
        enumerate(
            [
                make_text("a", 100),
                make_text("A", 80),
                make_text("b", 100),
                make_text("b", 79),
            ]
        ),
    )
    assert collect_class_ids(near_duplicates.find_duplicate_clusters(df)) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
        (5, None),
        (6, " "),
        (None, "a b"),
        (None, "c"),
        (7, "c"),
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("kept", "class_id", "node", "digest")
    }
    documents_df = make_df(spark, "documents", rows).withColumns(conflicting_columns)
    deduplicated_df = near_duplicates.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(3, "a b"), (5, None), (7, "c"), (None, "a b"), (None, "c")]
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text", "kept")) == [
        (*row, "mine") for row in expected
    ]


def test_duplicate_id_merges_clusters_of_all_its_texts(spark):
    df = make_df(
        spark,
        "documents",
        [(1, "first"), (2, "first"), (2, "second"), (3, "SECOND"), (4, "third")],
    )
    clusters_df = near_duplicates.find_duplicate_clusters(df).drop("kept")
    assert to_sorted_tuples(clusters_df) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_signature_collision_rate_approximates_probability_jaccard():
    rng = random.Random(5)
    texts = [
        " ".join(
            rng.choices("abcdefghij", [rng.random() ** 3 for _ in range(10)], k=60)
        )
        for _ in range(8)
    ]
    texts.append("a")
    shingles = probminhash.build_weighted_shingles(pa.array(texts), 1)
    signatures = probminhash.compute_signatures(shingles, 4096)
    bounds = probminhash.compute_similarity_bounds(shingles)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(count_shingles(texts[a], 1), count_shingles(texts[b], 1))
        assert probminhash.probability_jaccard(shingles, a, b) == pytest.approx(
            expected
        )
        assert bounds[a, b] >= expected - 1e-6
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )
    single_doc_signatures = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(pa.array(texts[3:4]), 1), 4096
    )
    assert (single_doc_signatures[0] == signatures[3]).all()


def test_tiles_cover_each_unresolved_pair_once_and_skip_pairs_within_largest_component(
    spark,
):
    members_df = spark.range(80).selectExpr(
        "1 AS group", "id AS node", "greatest(id, 59) AS label", "1 AS cost"
    )
    tiled_rows = records(tiles.with_tiles(members_df, tiles.tile_plan(members_df, 8)))
    pair_counts = Counter()
    for (low, high), tile in group_rows(tiled_rows, "low", "high").items():
        assert len(tile) < 40
        pairs = [
            (a, b)
            for a, b in combinations(tile, 2)
            if {a["block"], b["block"]} == {low, high}
        ]
        pair_counts.update(tuple(sorted((a["node"], b["node"]))) for a, b in pairs)
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(80), 2) if b > 59
    )


def test_connected_components_match_union_find_when_edges_span_many_tasks(spark):
    nodes = random.Random(6).sample(range(-900, 900), 600)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *((nodes[300], node) for node in nodes[301:550]),
    ]
    edges += list(zip(nodes[550::2], nodes[551::2]))
    labels_df = find_connected_components(
        spark.createDataFrame([*edges, (999, 999)], "a long, b long"), links_per_task=60
    )
    assert dict(to_sorted_tuples(labels_df)) == components(nodes, edges)


def test_deduplication_keeps_max_text_per_id_regardless_of_row_order(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "d"),
        (2, "c"),
        (3, None),
        (3, None),
        (4, "b"),
        (4, "z"),
        (5, "e"),
        (None, "a"),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    conflicting_df = documents_df.selectExpr(
        "map(1, 2) AS row", "text", "doc_id", "false AS kept", "0 AS count"
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(conflicting_df)
    assert deduplicated_df.columns == conflicting_df.columns
    actual = [
        (row.doc_id, row.text) for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert actual == [(None, "a"), (1, "b"), (2, "d"), (3, None), (5, "e")]
