"""Test quality rules: base metrics against brute force, and filtering on synthetic and labelled sample documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.llm import quality, queries
from tests.llm.corpus import collect_by_id, make_df, generate_text, split_words
from tests.support import read_table_rows, to_sorted_tuples


def compute_base_metrics(text: str | None) -> dict:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


@pytest.fixture(scope="module")
def verdicts(spark, corpus_folder) -> dict[int, dict]:
    return collect_by_id(queries.quality_verdicts(spark, corpus_folder))


@pytest.fixture(scope="module")
def clean_rows() -> list[tuple]:
    rng = random.Random(1)
    return [
        (n, generate_text(rng, rng.randint(12, 400), lang), lang)
        for n, lang in enumerate(["en", "de"] * 30)
    ]


def test_base_metrics_match_brute_force(verdicts, documents):
    assert len(verdicts) == len(documents)
    for document in documents:
        expected, verdict = (
            compute_base_metrics(document["text"]),
            verdicts[document["doc_id"]],
        )
        assert {name: verdict[name] for name in expected} == expected
        assert not (verdict["base_failed"] and verdict["kept"])


def test_filter_agrees_with_quality_labels_for_documents_passing_base_rules(
    verdicts, sample_folder
):
    labelled = [
        (row["quality"], verdicts[row["doc_id"]])
        for row in read_table_rows(sample_folder, "labels")
    ]
    pass_rates = {
        label: np.mean(
            [v["kept"] for q, v in labelled if q == label and not v["base_failed"]]
        )
        for label in (0, 1)
    }
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.15


def test_each_histogram_check_rejects_outliers(spark, clean_rows):
    rng = random.Random(2)
    rare_word_text = " ".join(
        word for word in split_words(generate_text(rng, 900)) if len(word) > 4
    )
    cases = {
        100: (generate_text(rng, 200).upper(), "en", False),
        101: (" ".join(str(rng.random()) for _ in range(40)), "en", False),
        102: (rare_word_text, "en", False),
        103: (rare_word_text, "a language without a reference", True),
        104: (" ".join(rare_word_text.split()[:40]), "en", True),
        105: ("A B C D E F G H I J K", "en", True),
        106: (generate_text(rng, 300, "de"), "en", True),
        107: (generate_text(rng, 300, "de"), None, True),
    }
    rows = clean_rows + [
        (doc_id, text, lang) for doc_id, (text, lang, _) in cases.items()
    ]
    results = collect_by_id(quality.evaluate_quality(make_df(spark, "documents", rows)))
    assert {doc_id: results[doc_id]["kept"] for doc_id in cases} == {
        doc_id: case[2] for doc_id, case in cases.items()
    }
    assert all(results[doc_id]["kept"] for doc_id, *_ in clean_rows)
    assert results[106]["nearest_lang"] == results[107]["nearest_lang"] == "de"


def test_only_base_rules_apply_without_reference_distribution(spark):
    result_df = quality.evaluate_quality(
        make_df(spark, "documents", [(1, "a b c d e f g h i j"), (2, None)])
    )
    assert to_sorted_tuples(result_df.select("doc_id", "kept", "char_distance")) == [
        (1, True, None),
        (2, False, None),
    ]


def test_uses_corpus_as_reference_when_language_labels_are_missing(spark, clean_rows):
    rows = [(doc_id, text) for doc_id, text, lang in clean_rows if lang == "en"]
    uppercase_row = (-1, generate_text(random.Random(3), 200).upper())
    result_df = quality.evaluate_quality(
        make_df(spark, "documents", [*rows, uppercase_row])
    )
    assert to_sorted_tuples(result_df.filter("NOT kept").select("doc_id")) == [(-1,)]


def test_filter_preserves_duplicate_rows_and_conflicting_columns(spark, clean_rows):
    df = make_df(
        spark,
        "documents",
        [*clean_rows, clean_rows[0], (None, clean_rows[1][1]), (99, "short")],
    )
    df = df.withColumns(
        {name: F.lit("mine") for name in ("kept", "n_words", "row", "a.b")}
    )
    filtered_df = quality.drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        df.filter("text != 'short'")
    )


def test_jensen_shannon_distance_matches_definition():
    distances = quality.jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 7], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
