"""Test the pipeline end to end, validating each stage against its input, and run every query on empty tables."""

import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from signalbox.llm import queries
from signalbox.llm.__main__ import main
from signalbox.workspace import materialize_to_parquet
from tests.llm.corpus import write_corpus
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_pii import certain_spans
from tests.llm.test_quality import compute_base_metrics
from tests.support import records


@pytest.mark.parametrize(
    "query",
    [*queries.QUERIES.values(), corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_returns_empty_result_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, corpus_folder, documents, tmp_path):
    main(
        [
            "licence_findings",
            "--tables",
            corpus_folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(documents)


def test_each_stage_transforms_previous_stage_output(spark, corpus_folder, documents):
    df = queries.read_table(spark, corpus_folder, "documents")
    df = df.union(df.filter("doc_id < 20")).withColumns(
        {name: F.lit(7) for name in ("kept", "spans", "copies")}
    )
    columns, outputs = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = materialize_to_parquet(stage(spark, df, corpus_folder))
        outputs.append(records(df))
    filtered, deduplicated, redacted, mixed, tokenized = outputs

    texts = {row["doc_id"]: row["text"] for row in filtered}
    assert 0.7 * len(documents) < len(texts) < len(documents)
    assert not any(compute_base_metrics(text)["base_failed"] for text in texts.values())
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        set(brute_force_clusters(texts).values())
    )

    redacted_texts = {row["doc_id"]: row["text"] for row in redacted}
    assert len(redacted) == len(deduplicated) and all(
        row["n_chars"] == len(row["text"]) for row in redacted
    )
    assert any(map(certain_spans, texts.values())) and not any(
        map(certain_spans, redacted_texts.values())
    )
    assert all(
        redacted_texts[doc_id] == texts[doc_id]
        for doc_id in redacted_texts
        if not re.search("[0-9@]", texts[doc_id])
    )

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert {copy_counts[doc_id] for doc_id in redacted_texts} == {0, 1, 2, 3}
    assert all(
        row["text"] == redacted_texts[row["doc_id"]] and row["copies"] == 7
        for row in mixed
    )

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    assert Counter(row["doc_id"] for row in tokenized) == copy_counts
    assert all(
        tokenizer.decode(row["token_ids"]) == redacted_texts[row["doc_id"]]
        for row in tokenized
    )
