"""Predefined queries that run the corpus operators on a folder with one ``<name>.parquet`` per table."""

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm import (
    capture_index,
    licences,
    mixing,
    near_duplicates,
    pieces,
    pii,
    quality,
    similar_vectors,
    token_counts,
    toxicity,
    warc,
)
from signalbox.llm.columns import content_digest, sanitize_text
from signalbox.llm.licence_templates import BASE_PHRASES
from signalbox.llm.pii_candidates import BASE_KINDS
from signalbox.llm.pii_examples import generate_synthetic_examples
from signalbox.sources.tables import get_table_path
from signalbox.workspace import new_scratch_path, materialize_to_parquet

SOURCE_WEIGHTS = (1, 2, 3)
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

_FOLDS = 5
# Spark's base-32 alphabet, followed by the RFC 4648 alphabet.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(get_table_path(folder, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition and symbol counts, distances to the nearest language, and ``kept`` flag."""
    return quality.evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "nearest_lang",
        "char_distance",
        "word_distance",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0
    documents = read_table(spark, folder, "documents")
    model = toxicity.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = toxicity.score(documents, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "log_ratio"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the representative to keep."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, folder, "documents")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and index all pages, then look up each by URL and return the metadata of the record read back."""
    pages = read_table(spark, folder, "pages")
    output_dir = new_scratch_path(spark, "web-archive")
    captures = warc.write_archives(
        pages, f"{output_dir}/records", captured_at=dt.datetime.now(dt.UTC)
    )
    capture_index.write_index(captures, f"{output_dir}/index")
    records = warc.read_records(
        capture_index.lookup_urls(pages, f"{output_dir}/index"), f"{output_dir}/records"
    )
    return records.withColumn("sha1", F.sha1("payload")).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        _hex_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.95), its connected component, and whether to keep it."""
    return similar_vectors.cluster_similar_vectors(
        read_table(spark, folder, "embeddings")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, cycling source weights 1, 2 and 3."""
    mix_plan = mixing.plan_cyclic_mix(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the spans flagged ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span.certain)
    return pii.detect_pii(
        read_table(spark, folder, "documents"),
        pii.fit(generate_synthetic_examples(spark)),
    ).select(
        "doc_id",
        *map(count_certain_spans, BASE_KINDS),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize each document's SentencePiece token IDs and check whether they decode to the original text."""
    model = pieces.PieceModel(tokenizer_path(PIECE_MODEL))
    encoded_df = pieces.encode(read_table(spark, folder, "documents"), model)
    materialized_df = materialize_to_parquet(
        encoded_df.select(
            "doc_id", "token_ids", content_digest(sanitize_text()).alias("digest")
        )
    )
    return pieces.decode(materialized_df, model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (content_digest(F.col("text")) == F.col("digest")).alias("round_trip"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens using a new cache, and flag documents that exceed the context window."""
    counter = token_counts.TokenCounter(tokenizer_path(COUNTING_TOKENIZER))
    cache_path = new_scratch_path(spark, "token-counts")
    counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), counter, cache_path
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licences and the positions of base-phrase matches for three common licences."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    base_matches = F.filter(
        "licences", lambda match: match.template < len(BASE_PHRASES)
    )
    return licences.detect_licences(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start_word).alias("first_word"),
        F.array_max(base_matches.start_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.col("licences").score), F.lit(0.0)).alias("score"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        quality_verdicts,
        toxicity_scores,
        near_duplicate_classes,
        archived_pages,
        embedding_components,
        source_mix,
        personal_data,
        piece_round_trip,
        document_tokens,
        licence_findings,
    )
}


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to 32 base-32 digits, mapping each chunk of 10 hex digits to 8 base-32 digits."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*chunks), *_BASE32_ALPHABETS)
