"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
Statistics such as language references and source sizes are computed from each stage's own input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm import mixing, near_duplicates, pieces, pii, quality
from signalbox.llm.pii_examples import generate_synthetic_examples
from signalbox.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_table,
    tokenizer_path,
)
from signalbox.workspace import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``."""
    return pii.redact_pii(docs, pii.fit(generate_synthetic_examples(spark))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three rows each, to match the target source weights."""
    return mixing.replicate_documents(
        docs, mixing.plan_cyclic_mix(docs, SOURCE_WEIGHTS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return ``doc_id``, ``lang``, ``source``, ``n_tokens`` and ``token_ids``."""
    encoded_df = pieces.encode(docs, pieces.PieceModel(tokenizer_path(PIECE_MODEL)))
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
