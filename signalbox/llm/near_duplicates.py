"""Near-duplicate detection using ProbMinHash signatures, LSH banding, exact verification and connected components.

Candidate pairs are never materialized as rows. Texts that share a band are grouped under their minimum id. Each
task compares a bounded block of a group in memory and emits only edges that merge separate components.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm import batches, probminhash, tiles
from signalbox.llm.columns import content_digest, sanitize_text
from signalbox.llm.components import relabel_nodes, find_connected_components
from signalbox.workspace import materialize_to_parquet

_TEXTS_PER_BLOCK = 512
_SINGLE_PRECISION, _DOUBLE_PRECISION = 1e-3, 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts of similarity s share a band with probability 1 - (1 - s ** band_slots) ** bands. With the defaults,
    the false negative rate is 1 in 17,000 at 0.8 and 1 in 4 million at 0.85. ``block_bytes`` bounds memory per task
    and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    block_bytes: int = 2 << 20


def find_duplicate_clusters(
    documents: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, returning ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the minimum id reachable through verified edges, and ``kept`` is true when it equals ``doc_id``.
    Texts shorter than a shingle match only if their words are identical. All texts with no words, including nulls,
    form one cluster. Rows that share an id are treated as one document, which can match on any of its texts. Rows
    with a null id have no cluster and are kept.
    """
    texts = documents.filter(F.col("doc_id").isNotNull())
    texts = texts.select(
        F.col("doc_id").cast("long").alias("node"), sanitize_text().alias("text")
    )
    unique_sketches, exact_edges = _deduplicate_exact(texts, config)
    members = _find_candidate_groups(unique_sketches)
    candidates = materialize_to_parquet(
        texts.join(members, "node", "left_semi").distinct()
    )
    n_blocks = F.ceil(F.sum("cost") / config.block_bytes).alias("blocks")
    large_groups = materialize_to_parquet(
        members.groupBy("group").agg(n_blocks).filter(F.col("blocks") > 1)
    )

    labels = find_connected_components(
        exact_edges.union(
            _find_edges_within_blocks(members, large_groups, candidates, config)
        )
    )
    singletons = documents.select(
        "doc_id", F.col("doc_id").cast("long").alias("class_id")
    )
    clusters = relabel_nodes(singletons, labels, ["class_id"])
    if not large_groups.isEmpty():
        large_group_members = members.join(
            large_groups, "group", "left_semi"
        ).withColumn("component", F.col("node"))
        cross_block_edges = _find_edges_across_blocks(
            materialize_to_parquet(
                relabel_nodes(large_group_members, labels, ["component"])
            ),
            candidates,
            config,
        )
        clusters = relabel_nodes(
            clusters, find_connected_components(cross_block_edges), ["class_id"]
        )
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(
    documents: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each cluster, and any row with a null id, preserving all columns.

    If several rows share that id, one with the greatest text is kept. Only those rows are grouped to break the tie.
    """
    has_id = F.col("doc_id").isNotNull()
    is_kept = F.col("kept")
    id_counts = (
        find_duplicate_clusters(documents, config)
        .filter(has_id)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize_to_parquet(
        id_counts.filter(~is_kept | (F.col("count") > 1)).drop("count")
    )
    unique_rows = documents.filter(has_id).join(
        duplicate_ids.select("doc_id"), "doc_id", "left_anti"
    )
    rows = documents.select(
        "doc_id", sanitize_text().alias("text"), F.struct("*").alias("row")
    )
    tied_rows = rows.join(
        materialize_to_parquet(duplicate_ids.filter(is_kept)), "doc_id", "left_semi"
    )
    deduplicated = (
        tied_rows.groupBy("doc_id")
        .agg(F.max_by("row", "text").alias("row"))
        .select("row.*")
    )
    return documents.filter(~has_id).unionByName(unique_rows).unionByName(deduplicated)


def _make_band_hash_udf(config: MatchConfig) -> Callable[[Column], Column]:
    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        shingles = probminhash.build_weighted_shingles(texts, config.shingle_words)
        signatures = probminhash.compute_signatures(
            shingles, config.bands * config.band_slots
        )
        banded = batches.mix64(signatures).reshape(len(texts), config.bands, -1)
        hashes = batches.hash_tuples(banded) + np.arange(config.bands, dtype=np.uint64)
        return batches.list_array(
            np.full(len(texts), config.bands), hashes.view(np.int64).ravel()
        )

    return batches.text_udf(compute_band_hashes, "array<long>")


def _deduplicate_exact(
    texts: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text's sketch, keyed by its minimum id, and edges from that id to its exact duplicates."""
    text = F.col("text")
    cost = F.greatest(
        F.octet_length(text), F.lit(max(config.block_bytes // _TEXTS_PER_BLOCK, 1))
    )
    sketch_columns = (
        content_digest(text).alias("digest"),
        cost.alias("cost"),
        _make_band_hash_udf(config)(text).alias("bands"),
    )
    sketches = materialize_to_parquet(texts.select("node", *sketch_columns))
    id_ranges = sketches.groupBy("digest").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    duplicate_digests = materialize_to_parquet(
        id_ranges.filter(F.col("a") < F.col("last")).drop("last")
    )
    duplicates = materialize_to_parquet(
        sketches.join(duplicate_digests, "digest")
        .select("digest", "a", "node")
        .filter("a < node")
    )
    return sketches.join(
        duplicates, ["node", "digest"], "left_anti"
    ), duplicates.select("a", F.col("node").alias("b"))


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return distinct ``group``, ``node`` and ``cost`` rows such that texts sharing a band also share a group.

    Groups are keyed by their minimum node id, so multiple bands shared by the same texts collapse into one group.
    """
    buckets = sketches.select("node", "cost", F.explode("bands").alias("band"))
    id_ranges = buckets.groupBy("band").agg(
        F.min("node").alias("group"), F.max("node").alias("last")
    )
    shared_bands = materialize_to_parquet(
        id_ranges.filter(F.col("group") < F.col("last")).drop("last")
    )
    return materialize_to_parquet(
        buckets.join(shared_bands, "band").select("group", "node", "cost").distinct()
    )


def _find_edges_within_blocks(
    members: DataFrame, large_groups: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find verified edges within each block, which fully covers groups that fit in a single block.

    Larger groups are hash-partitioned into blocks, with the group's minimum node replicated to every block.
    """
    n_blocks = F.coalesce("blocks", F.lit(1))
    hashed_block = F.array(F.pmod(F.xxhash64("group", "node"), n_blocks))
    block_ids = F.when(
        F.col("node") == F.col("group"), F.sequence(F.lit(0), n_blocks - 1)
    ).otherwise(hashed_block)
    assignments = members.join(large_groups, "group", "left").select(
        "group", "node", F.explode(block_ids).alias("block")
    )
    block_texts = assignments.join(texts, "node").select(
        "group", "block", F.col("node").alias("component"), "text"
    )
    return block_texts.groupBy("group", "block").applyInArrow(
        _make_pair_verifier(config), "a long, b long"
    )


def _find_edges_across_blocks(
    large_group_members: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find edges between the remaining components of large groups, pruning texts that cannot match.

    The weight of a text's unique shingles bounds its similarity to any other text. This prunes groups that only
    share a template. Groups of true duplicates are skipped because they already form a single component.
    """
    max_unique_weight = 1 - config.threshold + _SINGLE_PRECISION
    unique_weight = F.col("private")
    weighted_texts = _with_unique_shingle_weight(
        texts.join(large_group_members, "node", "left_semi"), config
    )
    members = large_group_members.join(
        materialize_to_parquet(
            weighted_texts.filter(unique_weight <= max_unique_weight)
        ),
        "node",
    )
    # Two texts above this weight cannot reach the similarity threshold, so they all share one label.
    component_label = F.when(
        unique_weight <= max_unique_weight / (1 + config.threshold), F.col("component")
    )
    members = members.withColumn("label", F.struct(component_label.alias("component")))
    tiled = tiles.with_tiles(members, tiles.tile_plan(members, config.block_bytes))
    return tiles.group_by_tile(tiled).applyInArrow(
        _make_pair_verifier(config), "a long, b long"
    )


def _with_unique_shingle_weight(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Add ``private``, the total weight of each text's shingles that occur in none of the other ``texts``."""

    def count_shingles(batch: pa.RecordBatch) -> pa.Table:
        shingles = probminhash.build_weighted_shingles(
            batch["text"], config.shingle_words
        )
        hashes, first_indices, doc_freqs = np.unique(
            shingles.hashes.view(np.int64), return_index=True, return_counts=True
        )
        text_keys = batch["holder"].take(shingles.rows[first_indices])
        return pa.table(
            {
                "shingle": hashes,
                "holders": doc_freqs,
                "holder": text_keys,
                "weight": shingles.weights[first_indices],
            }
        )

    texts = texts.withColumn("holder", F.xxhash64("node", "text"))
    partial_counts = batches.map_slices(
        texts, count_shingles, "shingle long, holders long, holder long, weight double"
    )
    aggregations = {"holders": F.sum, "holder": F.min, "weight": F.min}
    totals = partial_counts.groupBy("shingle").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    unique_weights = materialize_to_parquet(
        totals.filter(F.col("holders") == 1)
        .groupBy("holder")
        .agg(F.sum("weight").alias("private"))
    )
    return (
        texts.join(unique_weights, "holder", "left")
        .fillna(0.0, "private")
        .drop("holder")
    )


def _make_pair_verifier(config: MatchConfig) -> Callable[[pa.Table], pa.Table]:
    def find_spanning_edges(block: pa.Table) -> pa.Table:
        """Return a spanning forest over the components connected by the block's similar pairs."""
        shingles = probminhash.build_weighted_shingles(
            block["text"].combine_chunks(), config.shingle_words
        )
        candidate_mask = np.triu(
            probminhash.compute_similarity_bounds(shingles)
            >= config.threshold - _SINGLE_PRECISION,
            1,
        )
        labels = block["component"].to_numpy().copy()
        edges = []
        for a in np.flatnonzero(candidate_mask.any(axis=1)):
            for b in np.flatnonzero(candidate_mask[a] & (labels != labels[a])):
                if labels[a] == labels[b]:
                    continue
                if (
                    probminhash.probability_jaccard(shingles, a, b)
                    >= config.threshold - _DOUBLE_PRECISION
                ):
                    edges.append((labels[a], labels[b]))
                    labels[labels == labels[b]] = labels[a]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    return find_spanning_edges
