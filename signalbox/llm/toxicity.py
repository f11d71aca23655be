"""Toxicity scores from two Kneser-Ney bigram models, one of toxic and one of ordinary text.

Both models cover every unigram and bigram in the training examples. They are tables, joined to texts on 64-bit hashes.
The n-grams take several times the space of the texts, so they are counted and joined in multiple passes, and
are stored and shuffled in serialized blocks. A fixed number of the most frequent n-grams is broadcast for scoring.

Toxic text is scarce, so for most n-grams the two models differ only by chance, and in an unweighted sum that noise
outweighs the few informative words. The score therefore weights each n-gram's likelihood ratio by the probability
that it really is more frequent in toxic texts. That weight grows with every toxic example that contains the n-gram,
starting with the first.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.llm import batches, near_duplicates, shards
from signalbox.llm.columns import sanitize_text
from signalbox.sources.folders import create_empty_df
from signalbox.workspace import (
    MaterializedUnion,
    short_lived_shuffles,
    materialize_to_parquet,
)

# With a key and two values each, this many n-grams stay below Spark's default broadcast threshold of 10 MB.
MAX_COMMON = 400_000

_CLASSES = ("toxic", "ordinary")
# An n-gram is a (previous, next) word pair. Unigrams use _ANY as the previous word, and _EDGE marks text boundaries.
_ANY, _EDGE = -1, -2
_TEXTS = [f"{name}_texts" for name in _CLASSES]
_FOLLOWERS = [f"{name}_{stat}" for name in _CLASSES for stat in ("total", "kinds")]
_CONTINUATIONS = [*_CLASSES, "shared"]
_WORD_VALUES = [*_FOLLOWERS, *(f"{name}_word" for name in _CLASSES)]
_CHANCES = ("", "_word", "_backoff")
_RATIOS = "key long, log_ratio float, gain float, toxic_texts long, ordinary_texts long"
# A chunk of counts is dictionary-encoded as two blocks: its distinct words, and its pairs as indices into those words.
_CHUNKS = "words binary, pairs binary"
_CHUNK_ROWS = 1 << 19
_SLICE_BYTES = 5 << 20
# In-memory size of a word and its counts in a task: in bytes, and as a multiple of its serialized size.
_WORD_BYTES, _WORD_GROWTH = 56, 4
# Sums of multiples of a power of two are exact, so they do not depend on summation order.
_GRID = 2.0**-26
_CALIBRATION_BINS_PER_UNIT = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a model."""

    min_lift: float = (
        4.0  # a frequent n-gram gets half weight if about this many times more common in toxic texts
    )
    prior_odds: float = (
        1e-4  # odds that an n-gram is more frequent in toxic texts, before any occurrence is seen
    )
    discount: float = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """A text's log-likelihood ratio is the sum of ``log_ratio`` over its n-grams, plus ``unseen`` per word.

    A unigram's ``gain`` is its context-free log ratio, and a bigram's is what the context adds to that.
    """

    ratios: DataFrame  # materialized runs of each n-gram's key, log_ratio, gain, toxic_texts and ordinary_texts
    common: (
        pa.Table
    )  # the rows of ``ratios`` with the top document frequency, sorted by key; does not affect scores
    unseen: float  # the log ratio of an out-of-vocabulary word
    prior: float
    training: TrainingConfig
    slope: float = 0.0
    intercept: float = 0.0


class SmoothedBigramModel(NamedTuple):
    """Bigram models in backoff form. Each table has one column per class."""

    pairs: DataFrame  # P(next | previous), with its <class>_word and <class>_backoff from the next two tables
    words: DataFrame  # P(next), to which an unseen bigram backs off
    backoffs: DataFrame  # the weight applied to P(next) for an unseen bigram starting with ``previous``
    unseen: dict[str, float]  # P(next) of an out-of-vocabulary word


def fit(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of all documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Exact duplicates count once, as toxic if any copy is. Near duplicates with the same label also count once. Null
    ids and labels are ignored. Without examples of both classes the model gives every text the same score, which is 0
    if no example is toxic.
    """
    with short_lived_shuffles(documents.sparkSession):
        examples = _build_training_examples(documents, labels)
        model = _fit_model(examples.rows.drop("part"), training)
    examples.remove()
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio``, the toxic minus the ordinary log-likelihood per word, and ``score``, from 0 to 1.

    The score is based on the weighted ratio, so it may rank texts differently. Only ``text`` is read. A text without
    words gets a null ratio and the fraction of toxic examples as its score.
    """
    means = _compute_per_word_means(
        documents,
        model,
        log_ratio=itemgetter("log_ratio"),
        evidence=_make_evidence_scorer(model),
    )
    logit = (
        model.slope * _scale_by_length(means["evidence"], means["words"])
        + model.intercept
    )
    # Hash before the join so that the text is not shuffled if the caller drops it.
    input_df = documents.drop("log_ratio", "score").alias("documents")
    hashed_df = input_df.select(
        "*", F.xxhash64(sanitize_text()).alias(join_key := f"text_{uuid.uuid4().hex}")
    )
    return hashed_df.join(means, F.col(join_key) == means["text_hash"], "left").select(
        "documents.*",
        (means["log_ratio"] + model.unseen).alias("log_ratio"),
        F.coalesce(1 / (1 + F.exp(-logit)), F.lit(model.prior)).alias("score"),
    )


def fit_kneser_ney(pairs: DataFrame, discount: float) -> SmoothedBigramModel:
    """Convert the ``toxic`` and ``ordinary`` counts of each (``previous``, ``next``) bigram to smoothed probabilities.

    A class's bigrams back off to its own continuation counts, then to the continuation counts shared by all
    classes, and finally to a uniform distribution over the vocabulary plus one out-of-vocabulary token.
    """
    columns = pairs.columns

    def serialize_chunks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_serialize_counts, shards.tables(record_batches))

    def smooth_counts(counts: pa.Table, words: pa.Table) -> pa.Table:
        return pa.table(
            {name: counts[name] for name in columns}
            | _compute_bigram_probabilities(counts, words, discount)
        )

    chunks = materialize_to_parquet(
        _with_unique_id(pairs.mapInArrow(serialize_chunks, _CHUNKS))
    )
    words, unseen_probs = _vocabulary(
        materialize_to_parquet(_aggregate_word_counts(chunks)), discount
    )
    prob_columns = {
        name + suffix: F.lit(0.0) for suffix in _CHANCES for name in _CLASSES
    }
    schema = pairs.withColumns(
        prob_columns | {name: F.col(name).cast("long") for name in ("previous", "next")}
    ).schema
    return SmoothedBigramModel(
        _map_chunks_with_words(
            chunks,
            _build_word_lookup(materialize_to_parquet(_build_word_runs(words))),
            smooth_counts,
            schema,
        ),
        words.filter("is_next > 0").selectExpr(
            "key AS next", *(f"{name}_word AS {name}" for name in _CLASSES)
        ),
        words.filter("is_previous > 0").selectExpr(
            "key AS previous", *(f"{c}_backoff AS {c}" for c in _CLASSES)
        ),
        unseen_probs,
    )


def _get_labelled_texts(documents: DataFrame, labels: DataFrame) -> MaterializedUnion:
    """Return each distinct labelled ``text``, whether any copy of it is ``toxic``, and its hash as ``doc_id``."""
    spark = documents.sparkSession
    toxic = F.col("toxic").cast("int")
    text_hash = F.xxhash64("text")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & toxic.isin(0, 1)).select(
        "doc_id", (toxic == 1).alias("toxic")
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    # Texts take much less space than their n-grams, so fewer passes are needed.
    passes = shards.plan_passes(spark, _sum_column_bytes(documents), most=3)
    joined_parts = (
        texts.filter(key_pass.holds(text_hash)).join(valid_labels, "doc_id")
        for key_pass in passes
    )
    deduplicated_parts = (
        part.groupBy("text").agg(F.max("toxic").alias("toxic")) for part in joined_parts
    )
    return MaterializedUnion(
        spark, (part.withColumn("doc_id", text_hash) for part in deduplicated_parts)
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame
) -> MaterializedUnion:
    """Deduplicate the labelled texts, keeping one per near-duplicate cluster and label."""
    labelled = _get_labelled_texts(documents, labels)
    distinct_texts = labelled.rows.drop("part")
    clusters = materialize_to_parquet(
        near_duplicates.find_duplicate_clusters(distinct_texts).join(
            distinct_texts.drop("text"), "doc_id"
        )
    )
    # Near duplicates may differ only by an insult, so keep one text per label in each cluster.
    representatives = clusters.groupBy("class_id", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicate_ids = materialize_to_parquet(
        clusters.select("doc_id").join(representatives, "doc_id", "left_anti")
    )
    examples = MaterializedUnion(
        documents.sparkSession,
        [distinct_texts.join(duplicate_ids, "doc_id", "left_anti").drop("doc_id")],
    )
    labelled.remove()
    return examples


def _fit_model(examples: DataFrame, training: TrainingConfig) -> ToxicityModel:
    spark = examples.sparkSession
    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_toxic = class_counts.get(True, 0)
    n_ordinary = class_counts.get(False, 0)
    if not n_toxic or not n_ordinary:
        empty_df = create_empty_df(spark, shards.RUNS)
        intercept = math.inf if n_toxic else -math.inf
        return ToxicityModel(
            empty_df,
            _get_most_common_ngrams(empty_df),
            0.0,
            float(n_toxic > 0),
            training,
            intercept=intercept,
        )

    text_bytes = _sum_column_bytes(examples)
    counts = MaterializedUnion(
        spark,
        (
            _count_ngrams(examples, key_pass)
            for key_pass in shards.plan_passes(spark, text_bytes)
        ),
    )
    word_counts = MaterializedUnion(spark, [_aggregate_word_counts(counts.rows)])
    words, unseen_probs = _vocabulary(word_counts.rows, training.discount)
    unseen_ratio = math.log(unseen_probs["toxic"] / unseen_probs["ordinary"])
    # Smoothing a part needs space for both its counts and its ratios, so each part gets up to two passes.
    n_passes = len(shards.plan_passes(spark, 2 * min(text_bytes, shards.PASS_BYTES)))
    word_runs = MaterializedUnion(spark, [_build_word_runs(words)])
    bigram_ratios = _compute_bigram_ratios(
        counts, _build_word_lookup(word_runs.rows), training.discount, n_passes
    )
    ratios = MaterializedUnion(
        spark,
        chain([_compute_unigram_ratios(words, unseen_ratio)], bigram_ratios),
        rows_per_file=1,
    ).rows.drop("part")
    word_counts.remove()
    word_runs.remove()
    model = ToxicityModel(
        ratios,
        _get_most_common_ngrams(ratios),
        unseen_ratio,
        n_toxic / (n_toxic + n_ordinary),
        training,
    )
    return _calibrate_model(model, examples)


def _sum_column_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def _hash_bigram(
    previous: Column | np.ndarray | int, following: Column | np.ndarray | int
) -> Column | np.ndarray | int:
    """Combine two word hashes into a bigram hash, with the same result in Spark and NumPy.

    Passing the bigram hash in place of the second word recovers that word's hash.
    """
    if isinstance(previous, Column):
        return F.shiftleft(previous.cast("long"), 1).bitwiseXOR(following.cast("long"))
    return previous << 1 ^ following


def _group_ngram_occurrences(
    words: np.ndarray, text_indices: np.ndarray
) -> list[tuple[np.ndarray | int, ...]]:
    """Return groups of (previous word, next word, text index) occurrences; each n-gram appears in only one group."""
    is_first = _is_run_start(text_indices)
    is_last = np.roll(is_first, -1)
    bigrams = np.where(is_first, _EDGE, np.roll(words, 1)), words, text_indices
    return [
        bigrams,
        (_ANY, words, text_indices),
        (_ANY, _EDGE, text_indices[is_first]),
        (words[is_last], _EDGE, text_indices[is_last]),
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, text_indices = batches.hash_normalized_terms(texts)
    return hashes.view(np.int64), text_indices.astype(np.int32)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _count_ngrams(examples: DataFrame, key_pass: shards.KeyRangePass) -> DataFrame:
    """Return chunks with the per-class occurrence count and document frequency of each n-gram in the pass."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        groups = (
            np.broadcast_arrays(*group)
            for group in _group_ngram_occurrences(*_hash_words(batch["text"]))
        )
        previous, following, text_indices = map(np.concatenate, zip(*groups))
        keys = _hash_bigram(previous, following)
        selected = np.flatnonzero(key_pass.holds(keys) & (following != _EDGE))
        selected = selected[shards.ascending(keys[selected])]
        keys = keys[selected]
        text_indices = text_indices[selected]
        starts = np.flatnonzero(_is_run_start(keys))
        is_first_in_text = _is_run_start(keys) | _is_run_start(text_indices)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        # The next word can be recovered from these two columns, and a sorted key takes less space.
        columns = {"key": keys[starts], "previous": previous[selected[starts]]}
        for suffix, count_mask in (("", True), ("_texts", is_first_in_text)):
            for name, class_mask in zip(_CLASSES, (is_toxic, ~is_toxic)):
                columns[name + suffix] = _sum_runs(
                    class_mask & count_mask, starts
                ).astype(np.int32)
        return key_pass.packed(
            columns["key"], pa.table(columns), repeating=["previous"]
        )

    def merge_counts(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(shards.deserialize_blocks(blocks)):
            rows = pa.concat_tables(parts)
            for totals in _sum_by_key(
                rows, rows["key"].to_numpy(), ["key", "previous"]
            ).to_batches(_CHUNK_ROWS):
                following = _hash_bigram(
                    totals["previous"].to_numpy(), totals["key"].to_numpy()
                )
                yield _serialize_counts(
                    totals.set_column(0, "next", pa.array(following))
                )

    return _with_unique_id(
        key_pass.gathered(
            batches.map_slices(examples, count_batch, shards.BLOCKS)
        ).mapInArrow(merge_counts, _CHUNKS)
    )


def _sum_runs(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, starts, dtype=np.int64)


def _sum_by_key(rows: pa.Table, keys: np.ndarray, names: list[str]) -> pa.Table:
    """Group and sort by key, keeping the ``names`` columns (constant per key) and summing the rest."""
    order = shards.ascending(keys)
    starts = np.flatnonzero(_is_run_start(keys[order]))
    sums = {
        name: _sum_runs(rows[name].to_numpy()[order], starts)
        for name in rows.drop_columns(names).column_names
    }
    return pa.table(
        {name: rows[name].to_numpy()[order[starts]] for name in names} | sums
    )


def _serialize_counts(counts: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    words = np.concatenate(
        [counts["previous"].to_numpy(), counts["next"].to_numpy()], dtype=np.int64
    )
    order = shards.ascending(words)
    word_indices = np.empty(len(words), np.int32)
    is_first = _is_run_start(words := words[order])
    word_indices[order] = np.cumsum(is_first) - 1
    pairs = dict(zip(counts.column_names, counts.columns)) | dict(
        zip(("previous", "next"), np.split(word_indices, 2))
    )
    blocks = {"words": {"key": words[is_first]}, "pairs": pairs}
    return pa.record_batch(
        {
            name: [shards.serialize_block(pa.table(columns))]
            for name, columns in blocks.items()
        }
    )


def _with_unique_id(df: DataFrame) -> DataFrame:
    return df.withColumn("number", F.monotonically_increasing_id())


def _aggregate_word_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate continuation counts, successor counts and document frequencies by word ``key``."""
    (key_pass,) = shards.plan_passes(
        chunks.sparkSession, _WORD_GROWTH * _sum_column_bytes(chunks, "words"), most=1
    )
    names = ["key", "is_previous", "is_next", *_CONTINUATIONS, *_FOLLOWERS, *_TEXTS]

    def count_chunk(words: pa.BinaryScalar, pairs: pa.BinaryScalar) -> pa.Table:
        keys = shards.from_block(words)["key"].to_numpy()
        rows = shards.from_block(pairs)
        previous, following = (
            rows[name].to_numpy().astype(np.intp) for name in ("previous", "next")
        )
        is_bigram = keys[previous] != _ANY
        bigram_counts = {name: rows[name].to_numpy() * is_bigram for name in _CLASSES}
        bincount_args = {
            "is_previous": (previous, is_bigram),
            "is_next": (following, is_bigram),
        }
        bincount_args["shared"] = following, sum(bigram_counts.values()) > 0
        for (name, n), texts_col in zip(bigram_counts.items(), _TEXTS):
            bincount_args |= {
                name: (following, n > 0),
                f"{name}_total": (previous, n),
                f"{name}_kinds": (previous, n > 0),
            }
            bincount_args[texts_col] = following, ~is_bigram * (
                rows[texts_col].to_numpy() if texts_col in rows.column_names else 0
            )
        columns = {
            name: np.bincount(*bincount_args[name], len(keys)).astype(np.int64)
            for name in names[1:]
        }
        return key_pass.packed(keys, pa.table({"key": keys} | columns))

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for blocks in map(count_chunk, batch["words"], batch["pairs"]):
                yield from blocks.to_batches()

    def merge_counts(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(shards.deserialize_blocks(blocks)):
            rows = pa.concat_tables(parts)
            yield from _sum_by_key(rows, rows["key"].to_numpy(), ["key"]).to_batches(
                1 << 16
            )

    blocks = key_pass.gathered(chunks.mapInArrow(count_partition, shards.BLOCKS))
    return blocks.mapInArrow(
        merge_counts, ", ".join(f"{name} long" for name in names)
    ).filter(F.col("key") != _ANY)


def _vocabulary(
    counts: DataFrame, discount: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return the word counts with ``<class>_word`` and ``<class>_backoff``, and the out-of-vocabulary probabilities."""
    totals = [F.sum(level).alias(f"{level}_total") for level in _CONTINUATIONS]
    distinct_counts = [
        F.count_if(F.col(level) > 0).alias(f"{level}_kinds") for level in _CONTINUATIONS
    ]
    global_stats = {
        name: F.lit(n or 0)
        for name, n in counts.agg(*totals, *distinct_counts).first().asDict().items()
    }

    def interpolate(
        count: Column,
        level: str,
        backoff: Column,
        get_stat: Callable[[str], Column] = global_stats.get,
    ) -> Column:
        smoothed_count = (
            F.greatest(count - discount, F.lit(0))
            + discount * get_stat(f"{level}_kinds") * backoff
        )
        return F.coalesce(
            F.try_divide(smoothed_count, get_stat(f"{level}_total")), backoff
        )

    shared_prob = interpolate(
        F.col("shared"), "shared", 1 / (global_stats["shared_kinds"] + 1)
    )
    class_probs = {
        name: interpolate(F.col(name), name, shared_prob) for name in _CLASSES
    }
    prob_columns = {f"{name}_word": class_probs[name] for name in _CLASSES}
    prob_columns |= {
        f"{name}_backoff": interpolate(F.lit(0), name, F.lit(1.0), F.col)
        for name in _CLASSES
    }
    unseen_df = counts.sparkSession.range(1).select(
        *(F.lit(0).alias(name) for name in _CONTINUATIONS)
    )
    return (
        counts.withColumns(prob_columns),
        unseen_df.select(*(class_probs[name].alias(name) for name in _CLASSES))
        .first()
        .asDict(),
    )


def _build_word_runs(words: DataFrame) -> DataFrame:
    columns = (F.col(name).cast("double") for name in _WORD_VALUES)
    return shards.to_sorted_runs(
        words.select("key", *columns), _WORD_BYTES * words.count()
    )


def _build_word_lookup(runs: DataFrame) -> shards.ShardedLookup:
    columns = {name: itemgetter(name) for name in _WORD_VALUES}
    # These values repeat often: words with equal counts have equal probabilities, and most counts are small.
    low_cardinality_cols = [f"{name}_word" for name in _CLASSES]
    return shards.ShardedLookup(
        runs,
        _WORD_GROWTH * _sum_column_bytes(runs, "block"),
        columns,
        low_cardinality_cols,
    )


def _map_chunks_with_words(
    chunks: DataFrame,
    table: shards.ShardedLookup,
    transform: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``transform`` to each chunk's pairs and words; the words have ``key`` and the columns from ``table``."""
    layout = table.layout

    def build_requests(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk_id, words in zip(batch["number"].to_pylist(), batch["words"]):
                yield from shards.build_lookup_requests(
                    layout, chunk_id, shards.from_block(words)["key"].to_numpy(), []
                ).to_batches()

    def transform_chunk(values: pa.Table, words: pa.Table, pairs: pa.Table) -> pa.Table:
        return transform(pairs, values.append_column("key", words["key"]))

    context_df = chunks.select(
        F.col("number").alias("sender"), F.array("words", "pairs").alias("notes")
    )
    return table.answered(
        chunks.select("number", "words").mapInArrow(build_requests, shards.REQUESTS),
        transform_chunk,
        schema,
        context_df,
    )


def _compute_bigram_probabilities(
    pairs: pa.Table, words: pa.Table, discount: float
) -> dict[str, np.ndarray]:
    """Return each bigram's word hashes and, per class, P(next | previous), P(next) and the backoff of ``previous``."""
    previous, following = (
        pairs[name].to_numpy().astype(np.intp) for name in ("previous", "next")
    )
    word_stats = {name: words[name].to_numpy() for name in words.column_names}
    probs = {
        "previous": word_stats["key"][previous],
        "next": word_stats["key"][following],
    }
    for name in _CLASSES:
        total = word_stats[f"{name}_total"][previous]
        discounted_mass = discount * word_stats[f"{name}_kinds"][previous]
        word_prob = probs[f"{name}_word"] = word_stats[f"{name}_word"][following]
        smoothed_count = (
            np.maximum(pairs[name].to_numpy() - discount, 0)
            + discounted_mass * word_prob
        )
        probs[name] = np.divide(
            smoothed_count, total, out=word_prob.copy(), where=total > 0
        )
        probs[f"{name}_backoff"] = np.divide(
            discounted_mass, total, out=np.ones(len(total)), where=total > 0
        )
    return probs


def _compute_unigram_ratios(words: DataFrame, unseen_ratio: float) -> DataFrame:
    """Compute unigram log ratios, each with a backoff term that a known next bigram or the end of the text cancels."""

    def select_ratios(
        previous: Column, following: Column, log_ratio: Column, gain: Column
    ) -> DataFrame:
        key = _hash_bigram(previous, following).alias("key")
        return words.select(
            key,
            log_ratio.cast("float").alias("log_ratio"),
            gain.cast("float").alias("gain"),
            *_TEXTS,
        )

    ratio, backoff = (
        F.log(F.col(f"toxic_{suffix}") / F.col(f"ordinary_{suffix}"))
        for suffix in ("word", "backoff")
    )
    ratio = F.when(F.col("is_next") > 0, ratio)
    word = F.col("key")
    unigram_ratios = select_ratios(
        F.lit(_ANY),
        word,
        F.coalesce(ratio - unseen_ratio, F.lit(0)) + backoff,
        F.coalesce(ratio, F.lit(0)),
    )
    return shards.to_sorted_runs(
        unigram_ratios.union(select_ratios(word, F.lit(_EDGE), -backoff, F.lit(0))),
        _WORD_BYTES * words.count(),
    )


def _compute_bigram_ratios(
    counts: MaterializedUnion,
    table: shards.ShardedLookup,
    discount: float,
    n_passes: int,
) -> Iterator[DataFrame]:
    """Yield the bigram log ratios for each part of ``counts``, removing the parts as they are consumed."""

    def compute_ratios(pairs: pa.Table, words: pa.Table) -> pa.Table:
        probs = _compute_bigram_probabilities(pairs, words, discount)
        bigram_ratio, unigram_ratio, backoff = (
            np.log(probs[f"toxic{suffix}"] / probs[f"ordinary{suffix}"])
            for suffix in _CHANCES
        )
        gain = bigram_ratio - unigram_ratio
        keys = _hash_bigram(probs["previous"], probs["next"])
        columns = {
            "key": keys,
            "log_ratio": (gain - backoff).astype(np.float32),
            "gain": gain.astype(np.float32),
        }
        columns |= {name: pairs[name] for name in _TEXTS}
        return shards.run(pa.table(columns).filter(probs["previous"] != _ANY))

    for part in counts.drain():
        for pass_index in range(n_passes):
            chunks = counts.rows.filter(
                (F.col("part") == part) & (F.col("number") % n_passes == pass_index)
            )
            yield _map_chunks_with_words(chunks, table, compute_ratios, shards.RUNS)


def _get_most_common_ngrams(ratios: DataFrame) -> pa.Table:
    """Return up to ``MAX_COMMON`` n-grams with the highest document frequency."""

    def bucketize_frequency(rows: pa.Table) -> np.ndarray:
        """Bucket document frequencies in steps of 1%, giving a few thousand buckets at most. Keys break ties."""
        doc_frequency = (
            sum(rows[name].to_numpy() for name in _TEXTS)
            + rows["key"].to_numpy() % 100 / 100
        )
        return (100 * np.log1p(doc_frequency)).astype(np.int64)

    def build_histogram(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in shards.deserialize_blocks(runs):
            yield pa.record_batch(
                list(np.unique(bucketize_frequency(rows), return_counts=True)),
                ["level", "size"],
            )

    bucket_sizes = (
        ratios.mapInArrow(build_histogram, "level long, size long")
        .groupBy("level")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_sizes = bucket_sizes.withColumn(
        "reached", F.sum("size").over(Window.orderBy(F.desc("level")))
    )
    cutoff = (
        cumulative_sizes.filter(F.col("reached") > MAX_COMMON)
        .agg(F.coalesce(F.max("level"), F.lit(-1)))
        .first()[0]
    )

    def filter_common(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in shards.deserialize_blocks(runs):
            yield from rows.filter(bucketize_frequency(rows) > cutoff).to_batches()

    return ratios.mapInArrow(filter_common, _RATIOS).toArrow().sort_by("key")


def _make_evidence_scorer(
    model: ToxicityModel, without: str | None = None
) -> Callable[[pa.Table], np.ndarray]:
    """Return a function that weights an n-gram's gain by the posterior probability that toxic texts use it more.

    Toxic texts use it either as often as ordinary texts or ``min_lift`` squared times as often, so that ``min_lift``
    is the geometric midpoint. One text of class ``without`` is left out so that an example's own label does not leak.
    """
    lift = model.training.min_lift**2
    prior = model.prior
    prior_odds = model.training.prior_odds

    def compute_evidence(ratios: pa.Table) -> np.ndarray:
        n_toxic, n_ordinary = (
            ratios[f"{name}_texts"].to_numpy() - int(name == without)
            for name in _CLASSES
        )
        log_odds = n_toxic * math.log(lift) - (n_toxic + n_ordinary) * math.log1p(
            prior * (lift - 1)
        )
        with np.errstate(over="ignore"):
            return ratios["gain"].to_numpy() / (1 + np.exp(-log_odds) / prior_odds)

    return compute_evidence


def _compute_per_word_means(
    documents: DataFrame,
    model: ToxicityModel,
    **terms: Callable[[pa.Table], np.ndarray],
) -> DataFrame:
    """Return the word count (``words``) and each term's per-word mean by ``text_hash``, omitting texts without words.

    Each pass handles a subset of the texts. Lookup results are routed back to the requesting slice, so each text is
    tokenized once and summed once.
    """
    spark = documents.sparkSession
    scorers = {name: partial(_quantize_term, term) for name, term in terms.items()}
    schema = ", ".join(
        ["text_hash long", *(f"{name} double" for name in ("words", *terms))]
    )
    passes = shards.plan_passes(spark, text_bytes := _sum_column_bytes(documents))
    lookup = shards.ShardedLookup(
        model.ratios,
        max(text_bytes // len(passes), _sum_column_bytes(model.ratios, "block")),
        scorers,
    )
    common_rates = {name: scorer(model.common) for name, scorer in scorers.items()}
    common_broadcast = spark.sparkContext.broadcast(
        pa.table({"key": model.common["key"]} | common_rates)
    )

    def compute_means(key_pass: shards.KeyRangePass) -> DataFrame:
        texts = documents.filter(key_pass.holds(F.xxhash64("text"))).select(
            sanitize_text().alias("text")
        )
        # Sort so that a retried task produces the same slices with the same ids.
        texts = _with_unique_id(
            texts.withColumn("text_hash", F.xxhash64("text")).sortWithinPartitions(
                "text_hash"
            )
        )
        requests = batches.map_slices(
            texts,
            partial(_requests, lookup.layout, common_broadcast),
            shards.REQUESTS,
            _SLICE_BYTES,
        )
        return lookup.answered(requests, _average_by_text, schema)

    with short_lived_shuffles(spark):
        parts = MaterializedUnion(spark, map(compute_means, passes))
        text_means = materialize_to_parquet(
            parts.rows.drop("part").dropDuplicates(["text_hash"])
        )
    parts.remove()
    common_broadcast.destroy()
    return text_means


def _quantize_term(
    term: Callable[[pa.Table], np.ndarray], ratios: pa.Table
) -> np.ndarray:
    return np.rint(np.asarray(term(ratios), float) / _GRID) * _GRID


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key and text index of every n-gram occurrence, and each text's word count."""
    words, text_indices = _hash_words(texts)
    groups = [
        np.broadcast_arrays(_hash_bigram(*pair), indices)
        for *pair, indices in _group_ngram_occurrences(words, text_indices)
    ]
    return *map(np.concatenate, zip(*groups)), np.bincount(
        text_indices, minlength=len(texts)
    ).astype(float)


def _extract_distinct_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, pa.Table, np.ndarray]:
    """Like :func:`_extract_ngrams`, but with sorted distinct keys. Occurrences have a ``row`` and a ``first`` flag."""
    keys, text_indices, word_counts = _extract_ngrams(texts)
    order = shards.ascending(keys)
    is_first = _is_run_start(keys := keys[order])
    return (
        keys[np.flatnonzero(is_first)],
        pa.table({"row": text_indices[order], "first": is_first}),
        word_counts,
    )


def _get_ngram_indices(uses: pa.Table) -> np.ndarray:
    """Return each occurrence's index into the distinct n-grams."""
    return np.cumsum(uses["first"].to_numpy()) - 1


def _sum_by_text(
    rates: pa.Table, uses: pa.Table, n_texts: int
) -> dict[str, np.ndarray]:
    text_indices = uses["row"].to_numpy().astype(np.intp)
    ngram_indices = _get_ngram_indices(uses)
    return {
        c: np.bincount(
            text_indices, rates[c].fill_null(0).to_numpy()[ngram_indices], n_texts
        )
        for c in rates.column_names
    }


def _requests(
    layout: shards.KeyRangePass, common: Broadcast, batch: pa.RecordBatch
) -> pa.Table:
    """Sum the rates of a slice's ``common`` n-grams, and request each remaining n-gram once from the lookup.

    The request context carries the partial sums and records which texts contain the remaining n-grams.
    """
    keys, occurrences, word_counts = _extract_distinct_ngrams(batch["text"])
    rates = shards.lookup_values(common.value, keys)
    is_rare = rates[0].is_null().to_numpy()
    partial_sums = pa.table(
        {"text_hash": batch["text_hash"], "words": word_counts}
        | _sum_by_text(rates, occurrences, len(batch))
    )
    context = [
        shards.serialize_block(table)
        for table in (
            partial_sums,
            occurrences.filter(is_rare[_get_ngram_indices(occurrences)]),
        )
    ]
    return shards.build_lookup_requests(
        layout, batch["number"][0].as_py(), keys[is_rare], context
    )


def _average_by_text(rates: pa.Table, texts: pa.Table, uses: pa.Table) -> pa.Table:
    """Add the looked-up ``rates`` to the sums in ``texts`` and divide by word count, dropping texts without words."""
    word_counts = texts["words"].to_numpy()
    rare_sums = _sum_by_text(rates, uses, len(texts))
    means = {
        name: (texts[name].to_numpy() + rare_sum) / np.maximum(word_counts, 1)
        for name, rare_sum in rare_sums.items()
    }
    return pa.table(
        {"text_hash": texts["text_hash"], "words": word_counts} | means
    ).filter(word_counts > 0)


def _scale_by_length(mean: Column, words: Column) -> Column:
    """Scale a mean by sqrt(length) to normalize its standard error, and apply asinh so outliers do not skew the fit."""
    return F.asinh(10 * mean * F.sqrt(words))


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling with Newton's method on a histogram of the examples' weighted ratios."""
    means = _compute_per_word_means(
        examples,
        model,
        **{
            f"if_{name}": _make_evidence_scorer(model, without=name)
            for name in _CLASSES
        },
    )
    evidence = F.when(F.col("toxic"), F.col("if_toxic")).otherwise(F.col("if_ordinary"))
    scored_df = examples.select("toxic", F.xxhash64("text").alias("text_hash")).join(
        means, "text_hash"
    )
    scored_df = scored_df.withColumn(
        "bin",
        F.round(
            _scale_by_length(evidence, F.col("words")) * _CALIBRATION_BINS_PER_UNIT
        ),
    )
    histogram = sorted(scored_df.groupBy("bin", "toxic").count().collect())
    bins, labels, weights = np.array(histogram, float).reshape(-1, 3).T
    features = np.column_stack([bins / _CALIBRATION_BINS_PER_UNIT, np.ones(len(bins))])
    # A unit L2 penalty keeps the coefficients finite when the classes are perfectly separable.
    coefficients, penalty = np.zeros(2), np.eye(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (features.T * weights * probs * (1 - probs)) @ features + penalty, gradient
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )
