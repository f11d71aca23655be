"""Near-duplicate embedding detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, SoCG 2004).

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Each hash table buckets vectors by a
few quantized Gaussian projections, and tasks compute exact cosine similarities within each bucket, one bounded
tile at a time. Pairs are never materialized as rows: a tile emits each vector's link count and a single edge
that preserves its connected component.

Most bucket collisions are false positives. Tiles are therefore prefiltered with 16-byte SimHash sketches
(Charikar, STOC 2002), and a full vector is shuffled only to tiles where its sketch is close to another.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm import batches, tiles
from signalbox.llm.components import (
    find_local_components,
    relabel_nodes,
    find_connected_components,
)
from signalbox.workspace import materialize_to_parquet

_SLICE_COMPONENTS = 1 << 18
_CELL_WIDTH_IN_RADII = 4
_MIN_RADIUS = 1e-3
_MIN_PROJECTIONS = 4
_SKETCH_BITS = 128
# Fraction of the false negative budget allocated to the sketch filter; the hash tables get the rest.
_SKETCH_SHARE = 0.1

_Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and LSH tuning parameters."""

    min_cosine: float = 0.95
    miss_rate: float = (
        1e-3  # false negative rate for a pair exactly at the threshold, at any dataset size
    )
    bucket_size: int = (
        256  # expected collisions with unrelated vectors, per vector and hash table
    )
    block_size: int = 1024  # bounds memory use per task
    seed: int = 0

    @property
    def radius(self) -> float:
        return max(math.sqrt(2 - 2 * self.min_cosine), _MIN_RADIUS)

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and projections per table that meet ``miss_rate`` and ``bucket_size``."""
        p_near, p_far = (
            _collision_probability(_CELL_WIDTH_IN_RADII * self.radius / distance)
            for distance in (self.radius, math.sqrt(2))
        )
        n_projections = max(
            _MIN_PROJECTIONS,
            math.ceil(math.log(self.bucket_size / max(n_vectors, 1), p_far)),
        )
        return (
            math.ceil(
                math.log(
                    (1 - _SKETCH_SHARE) * self.miss_rate, 1 - p_near**n_projections
                )
            ),
            n_projections,
        )

    @property
    def max_flips(self) -> int:
        """Maximum Hamming distance between matching sketches. Bits differ independently with probability angle / pi."""
        p_flip = math.acos(self.min_cosine) / math.pi
        tail_probability = 0.0
        for flips in range(_SKETCH_BITS, 0, -1):
            tail_probability += (
                math.comb(_SKETCH_BITS, flips)
                * p_flip**flips
                * (1 - p_flip) ** (_SKETCH_BITS - flips)
            )
            if tail_probability > _SKETCH_SHARE * self.miss_rate:
                return flips
        return 0


def cluster_similar_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of similar vectors), ``component_id``
    (the smallest id in the component) and ``kept``.

    Two vectors are linked if their cosine similarity is at least ``min_cosine`` in double precision. Vectors that
    are null, empty, all zero or contain null or non-finite values have no links, and vectors of different dimensions
    are never linked to each other. Rows that share an id are treated as one vector, the greatest valid one. A row
    with a null id has no links and is kept.
    """
    vector = F.col("embedding")
    valid_vectors = _select_valid_vectors(embeddings)
    distinct = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    bucket_udf = _make_bucket_udf(config, *config.shape(embeddings.count()))
    hashed = materialize_to_parquet(
        distinct.withColumns(
            {"buckets": bucket_udf(vector), "sketch": _make_sketch_udf(config)(vector)}
        )
    )

    points, plan = _precluster_and_plan_tiles(hashed, config)
    candidates = _find_candidates(points, plan, config)
    verified_edges = tiles.map_tiles(
        candidates, _make_pair_verifier(config), "a long, b long, n long"
    )
    precluster_sizes = materialize_to_parquet(
        points.groupBy("label")
        .agg(F.sum("copies").alias("vectors"))
        .filter(F.col("vectors") > 1)
    )
    precluster_edges = points.join(precluster_sizes, "label").select(
        "node", "label", F.col("vectors") - 1
    )
    edges = materialize_to_parquet(verified_edges.union(precluster_edges))

    duplicates = materialize_to_parquet(
        hashed.filter(F.col("copies") > 1).select("embedding", "node")
    )
    canonical_ids = valid_vectors.join(duplicates, "embedding").select("vec_id", "node")
    rows = relabel_nodes(
        embeddings.select("vec_id", F.col("vec_id").cast("long").alias("a")),
        canonical_ids,
        ["a"],
    )
    rows = rows.join(
        materialize_to_parquet(edges.groupBy("a").agg(F.sum("n").alias("n"))),
        "a",
        "left",
    )
    return relabel_nodes(rows, find_connected_components(edges), ["a"]).select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        F.col("a").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("a")).alias("kept"),
    )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the greatest valid ``embedding`` per ``vec_id``. Only embeddings with duplicate ids are shuffled."""
    vector = F.col("embedding")
    rows = embeddings.select(F.col("vec_id").cast("long"), vector).dropna(
        subset="vec_id"
    )
    duplicate_ids = materialize_to_parquet(
        rows.groupBy("vec_id").count().filter(F.col("count") > 1)
    )
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_rows = rows.filter(is_finite & F.exists(vector, lambda x: x != 0))
    deduplicated = (
        valid_rows.join(duplicate_ids, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.max(vector).alias("embedding"))
    )
    return valid_rows.join(duplicate_ids, "vec_id", "left_anti").union(
        materialize_to_parquet(deduplicated)
    )


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, where ``ratio`` is cell width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _to_matrix(lists: pa.Array) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _vector_udf(
    hash_fn: Callable[[np.ndarray], np.ndarray], width: int
) -> Callable[[Column], Column]:
    """Wrap ``hash_fn`` in an Arrow UDF. It must map unit vectors of equal dimension to ``width`` integers each."""

    def hash_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for chunk in batches.slice_by_size(
                pc.list_value_length(array), _SLICE_COMPONENTS
            ):
                dims = pc.list_value_length(array[chunk]).to_numpy()
                hashes = np.empty((len(dims), width), np.int64)
                for dim in np.unique(dims):
                    hashes[dims == dim] = hash_fn(
                        _normalize_rows(array[chunk].filter(dims == dim))
                    )
                yield batches.list_array(np.full(len(hashes), width), hashes.ravel())

    return F.arrow_udf(hash_batches, "array<long>")


def _make_bucket_udf(
    config: SearchConfig, n_tables: int, n_projections: int
) -> Callable[[Column], Column]:
    def compute_buckets(unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        rng = np.random.default_rng([config.seed, dim])
        projections = rng.standard_normal((dim, n_tables * n_projections)) / (
            _CELL_WIDTH_IN_RADII * config.radius
        )
        cells = np.floor(
            unit_vectors @ projections + rng.random(n_tables * n_projections)
        ).astype(np.int64)
        salted = batches.mix64(
            cells + rng.integers(1 << 62, size=n_tables * n_projections)
        )
        return batches.hash_tuples(salted.reshape(-1, n_tables, n_projections)).view(
            np.int64
        )

    return _vector_udf(compute_buckets, n_tables)


def _make_sketch_udf(config: SearchConfig) -> Callable[[Column], Column]:
    def compute_sketches(unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        hyperplanes = np.random.default_rng(
            [config.seed, dim, _SKETCH_BITS]
        ).standard_normal((dim, _SKETCH_BITS))
        return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)

    return _vector_udf(compute_sketches, _SKETCH_BITS // 64)


def _precluster_and_plan_tiles(
    hashed: DataFrame, config: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Label preclusters of mutually linked vectors, and plan tiles for oversized buckets.

    Each oversized bucket uses a random member as its center. Vectors within half the threshold angle of a center
    are labeled with its id: by the triangle inequality, their links can be counted without pairwise comparison.
    """
    memberships = hashed.select("node", F.explode("buckets").alias("group"))
    bucket_stats = memberships.groupBy("group").agg(
        F.count("*").alias("size"), F.min_by("node", F.xxhash64("node")).alias("label")
    )
    oversized = materialize_to_parquet(
        memberships.join(
            materialize_to_parquet(
                bucket_stats.filter(F.col("size") > config.block_size)
            ),
            "group",
        )
    )
    assignments = oversized.groupBy("node").agg(
        F.max_by("label", F.struct("size", "group")).alias("label")
    )
    centers = hashed.select(
        F.col("node").alias("label"), F.col("embedding").alias("centre")
    )
    with_centers = assignments.join(hashed, "node").join(
        materialize_to_parquet(centers.join(assignments, "label", "left_semi")), "label"
    )
    is_near_center = _cosine_similarity("embedding", "centre").between(
        math.cos(math.acos(config.min_cosine) / 2) + 1e-9, 2
    )
    labels = materialize_to_parquet(
        with_centers.filter(is_near_center).select("node", "label")
    )

    def add_labels(df: DataFrame) -> DataFrame:
        return relabel_nodes(df.withColumn("label", F.col("node")), labels, ["label"])

    return add_labels(hashed), tiles.tile_plan(
        add_labels(oversized).withColumn("cost", F.lit(1)), config.block_size
    )


def _cosine_similarity(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(
            F.zip_with(x, y, lambda p, q: p.cast("double") * q),
            F.lit(0.0),
            lambda acc, z: acc + z,
        )

    return F.try_divide(dot(a, b), F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def _find_candidates(
    points: DataFrame, plan: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the (vector, tile) rows that pass the sketch filter, with ``buckets`` limited to earlier hash tables."""
    sketches = tiles.with_tiles(
        points.select("node", "label", "sketch", F.explode("buckets").alias("group")),
        plan,
    )
    candidates = tiles.map_tiles(
        sketches,
        _make_candidate_filter(config),
        sketches.drop("label", "sketch").schema,
    )
    earlier_buckets = F.slice(
        "buckets", 1, F.array_position("buckets", F.col("group")).cast("int") - 1
    )
    return (
        materialize_to_parquet(candidates)
        .join(points.drop("sketch"), "node")
        .withColumn("buckets", earlier_buckets)
    )


def _make_pair_finder(
    batch: pa.RecordBatch, min_dot_product: float
) -> Callable[[slice, np.ndarray], _Pairs]:
    labels, blocks, lows, highs = (
        batch[name].to_numpy() for name in ("label", "block", "low", "high")
    )

    def find_pairs(tile: slice, vectors: np.ndarray) -> _Pairs:
        """Return tile-local index pairs with different labels and a dot product of at least ``min_dot_product``."""
        low, high = lows[tile.start], highs[tile.start]
        left = np.flatnonzero(blocks[tile] == low)
        right = np.flatnonzero(blocks[tile] == high)
        a, b = np.divmod(
            np.flatnonzero(vectors[left] @ vectors[right].T >= min_dot_product),
            len(right),
        )
        a, b = left[a], right[b]
        is_new_pair = (labels[tile][a] != labels[tile][b]) & ((a < b) | (low != high))
        return a[is_new_pair], b[is_new_pair]

    return find_pairs


def _make_candidate_filter(
    config: SearchConfig,
) -> Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch]:
    min_dot_product = _SKETCH_BITS - 2 * config.max_flips

    def filter_candidates(
        batch: pa.RecordBatch, tile_slices: list[slice]
    ) -> pa.RecordBatch:
        signs = (
            2
            * np.unpackbits(_to_matrix(batch["sketch"]).view(np.uint8), axis=1).astype(
                np.float32
            )
            - 1
        )
        find_pairs = _make_pair_finder(batch, min_dot_product)
        has_match = np.zeros(len(batch), bool)
        for tile in tile_slices:
            has_match[tile][np.concatenate(find_pairs(tile, signs[tile]))] = True
        return batch.drop_columns(["label", "sketch"]).filter(has_match)

    return filter_candidates


def _make_pair_verifier(
    config: SearchConfig,
) -> Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch]:
    def verify_pairs(batch: pa.RecordBatch, tile_slices: list[slice]) -> pa.RecordBatch:
        """Return each linked vector ``a``, its component root ``b`` within the tile, and its link count ``n``.

        Pairs that collide in an earlier hash table are skipped to avoid double counting.
        """
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        vectors = batch["embedding"]
        find_pairs = _make_pair_finder(batch, config.min_cosine)
        link_counts = np.zeros(len(batch), np.int64)
        roots = nodes.copy()
        for tile in tile_slices:
            a, b = find_pairs(tile, _normalize_rows(vectors[tile]))
            for earlier_buckets in (
                _to_matrix(batch["buckets"][tile]).T if len(a) else ()
            ):
                is_new_pair = earlier_buckets[a] != earlier_buckets[b]
                a, b = a[is_new_pair], b[is_new_pair]
            if len(a):
                size = tile.stop - tile.start
                weights = copies[tile]
                link_counts[tile] = np.bincount(a, weights[b], size) + np.bincount(
                    b, weights[a], size
                )
                roots[tile] = nodes[tile][find_local_components(size, a, b)]
        return pa.record_batch({"a": nodes, "b": roots, "n": link_counts}).filter(
            link_counts > 0
        )

    return verify_pairs
