"""Tests for toxicity scoring: held-out accuracy, Kneser-Ney smoothing and score invariance."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalbox.llm import batches, queries, shards, toxicity
from signalbox.sources.folders import create_empty_df
from signalbox.workspace import SHUFFLE_CLEANUP_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    is_held_out,
    generate_text,
    write_corpus,
)
from tests.support import read_table_rows, to_sorted_tuples


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = collect_by_id(queries.toxicity_scores(spark, data_dir))
    labels = [
        row for row in read_table_rows(data_dir, "labels") if is_held_out(row["doc_id"])
    ]
    positive_rates = {
        label: np.mean(
            [
                scores[row["doc_id"]]["predicted"]
                for row in labels
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    }
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, corpus_folder, documents, tmp_path
):
    scores = collect_by_id(queries.toxicity_scores(spark, corpus_folder))
    assert len(scores) == len(documents)
    for doc_id, row in scores.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["held_out"] == is_held_out(doc_id)
    labels = read_table_rows(corpus_folder, "labels")
    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if is_held_out(row["doc_id"]) else row
        for row in labels
    ]
    modified_dir = write_corpus(
        tmp_path,
        documents=[(row["doc_id"], row["text"]) for row in documents],
        labels=flipped_labels,
    )
    assert collect_by_id(queries.toxicity_scores(spark, modified_dir)) == scores


def test_learns_toxic_bigram_of_neutral_words(spark):
    rng = random.Random(3)
    # Synthetic insult: both classes use both words, but only toxic texts use them in this order.
    texts = [
        f"{generate_text(rng, 15)} {'get lost' if n % 4 == 0 else 'lost get'} {generate_text(rng, 15)}"
        for n in range(400)
    ]
    documents_df = make_df(spark, "documents", enumerate(texts))
    model = toxicity.fit(
        documents_df,
        make_df(spark, "labels", [(n, 1, int(n % 4 == 0)) for n in range(300)]),
    )
    scores = collect_by_id(toxicity.score(documents_df, model))
    assert all((scores[n]["score"] >= 0.5) == (n % 4 == 0) for n in range(300, 400))


def test_toxic_near_duplicates_do_not_bias_neutral_words(spark):
    rng = random.Random(4)
    # "blorg" is a synthetic insult.
    template = f"{generate_text(rng, 60)} blorg {generate_text(rng, 60)}"
    toxic_texts = [f"{template} {n}" for n in range(100)] + [
        f"{generate_text(rng, 30)} blorg {generate_text(rng, 30)}" for _ in range(30)
    ]
    documents_df = make_df(
        spark,
        "documents",
        enumerate(toxic_texts + [generate_text(rng, 60) for _ in range(170)]),
    )
    model = toxicity.fit(
        documents_df,
        make_df(
            spark, "labels", [(n, 1, int(n < len(toxic_texts))) for n in range(300)]
        ),
    )
    test_df = make_df(
        spark, "documents", enumerate([template.replace("blorg", ""), template])
    )
    assert to_sorted_tuples(
        toxicity.score(test_df, model).selectExpr("doc_id", "score >= 0.5")
    ) == [(0, False), (1, True)]


def test_learns_phrase_repeated_across_distinct_texts(spark):
    rng = random.Random(5)
    # A synthetic insult whose words occur nowhere else.
    texts = [
        f"{generate_text(rng, 20)} {'zorp blag fnord' if n % 4 == 0 else ''} {generate_text(rng, 20)}"
        for n in range(400)
    ]
    documents_df = make_df(spark, "documents", enumerate(texts))
    model = toxicity.fit(
        documents_df,
        make_df(spark, "labels", [(n, 1, int(n % 4 == 0)) for n in range(300)]),
    )
    scores = collect_by_id(toxicity.score(documents_df, model))
    assert [n for n in range(300, 400) if scores[n]["score"] >= 0.5] == list(
        range(300, 400, 4)
    )


def test_rare_toxic_word_increases_score(spark):
    rng = random.Random(6)
    # Synthetic insults: one is common, one occurs in four examples and one in a single example.
    insults = ["blorg"] * 30 + ["snarp"] * 4 + ["quib"] + [""] * 265
    documents_df = make_df(
        spark,
        "documents",
        enumerate(
            f"{generate_text(rng, 20)} {insult} {generate_text(rng, 20)}"
            for insult in insults
        ),
    )
    model = toxicity.fit(
        documents_df,
        make_df(
            spark,
            "labels",
            [(n, 1, int(bool(insult))) for n, insult in enumerate(insults)],
        ),
    )
    test_df = make_df(
        spark,
        "documents",
        enumerate(f"the {word} of it" for word in ("unseen", "quib", "snarp")),
    )
    score_unseen, score_seen_once, score_seen_four_times = (
        score
        for _, score in to_sorted_tuples(
            toxicity.score(test_df, model).select("doc_id", "score")
        )
    )
    assert score_unseen < score_seen_once < 0.5 <= score_seen_four_times


def test_log_ratios_match_full_vocabulary_reference(spark):
    rng = random.Random(7)
    texts = [
        re.findall("[a-z]+", generate_text(rng, rng.randint(1, 150)))
        for _ in range(120)
    ]
    bigram_counts = [
        Counter(
            bigram for text in texts[label:100:2] for bigram in pairwise(["^", *text])
        )
        for label in (0, 1)
    ]
    pooled_continuations = Counter(
        word for _, word in bigram_counts[0] | bigram_counts[1]
    )
    class_continuations = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    next_word_counts = defaultdict(Counter)
    for label, counts in enumerate(bigram_counts):
        for (previous, word), count in counts.items():
            next_word_counts[label, previous][word] = count

    def log_probability(label: int, previous: str, word: str) -> float:
        probability = 1 / (len(pooled_continuations) + 1)
        for counts in filter(
            None,
            (
                pooled_continuations,
                class_continuations[label],
                next_word_counts[label, previous],
            ),
        ):
            probability = (
                max(counts[word] - 0.75, 0) + 0.75 * len(counts) * probability
            ) / counts.total()
        return np.log(probability)

    texts.append(texts[-1])
    documents_df = make_df(spark, "documents", enumerate(map(" ".join, texts)))
    model = toxicity.fit(
        documents_df, make_df(spark, "labels", [(n, 1, n % 2) for n in range(100)])
    )
    scores = collect_by_id(toxicity.score(documents_df, model))
    assert len(pooled_continuations) > 2000
    for n in range(90, len(texts)):
        expected = np.mean(
            [
                log_probability(1, *bigram) - log_probability(0, *bigram)
                for bigram in pairwise(["^", *texts[n]])
            ]
        )
        assert scores[n]["log_ratio"] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.0), ([(4, 1, 0), (None, 1, 1), (5, 1, None)], 0.0), ([(4, 1, 1)], 1.0)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    documents_df = make_df(
        spark, "documents", [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    )
    documents_df = documents_df.withColumns({"score": F.lit("mine"), "toxic": F.lit(1)})
    scored_df = toxicity.score(
        documents_df, toxicity.fit(documents_df, make_df(spark, "labels", labels))
    )
    assert to_sorted_tuples(scored_df.select("score")) == [(expected,)] * (
        len(EDGE_CASE_TEXTS) + 2
    )


def test_fit_handles_blank_examples(spark):
    documents_df = make_df(spark, "documents", [(1, ""), (2, " "), (3, "unlabelled")])
    model = toxicity.fit(documents_df, make_df(spark, "labels", [(1, 1, 1), (2, 1, 0)]))
    assert (
        to_sorted_tuples(toxicity.score(documents_df, model).select("score"))
        == [(0.5,)] * 3
    )


def test_kneser_ney_smoothing_matches_formula(spark):
    counts = np.random.default_rng(0).poisson(0.7, (2, 6, 5)).astype(float)
    discount = 0.75
    counts[0, 2] = counts[:, :, 4] = 0

    def smooth(word_counts: list[float], word: int, backoff: float) -> float:
        if not sum(word_counts):
            return backoff
        return (
            max(word_counts[word] - discount, 0)
            + discount * np.count_nonzero(word_counts) * backoff
        ) / sum(word_counts)

    bigrams = [(*bigram, *map(int, counts[:, *bigram])) for bigram in np.ndindex(6, 5)]
    bigrams = spark.createDataFrame(
        bigrams, "previous long, next long, toxic long, ordinary long"
    )
    probabilities = np.zeros_like(counts)
    for row in toxicity.fit_kneser_ney(bigrams, discount).pairs.collect():
        probabilities[:, row.previous, row.next] = row.toxic, row.ordinary
    for (label, previous, word), probability in np.ndenumerate(probabilities):
        pooled_backoff = smooth(
            [np.count_nonzero(counts.sum(axis=0)[:, w]) for w in range(5)], word, 1 / 5
        )
        class_backoff = smooth(
            [np.count_nonzero(counts[label, :, w]) for w in range(5)],
            word,
            pooled_backoff,
        )
        assert probability == pytest.approx(
            smooth(list(counts[label, previous]), word, class_backoff)
        )
    assert probabilities.min() > 0 and probabilities.sum(axis=2) == pytest.approx(1)


def test_multiple_passes_preserve_scores_and_clean_up_examples_and_counts(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(8)
    # "blorg" is a synthetic insult.
    texts = [
        f"{generate_text(rng, 30)} {'blorg' if n % 4 == 0 else ''}" for n in range(80)
    ]
    documents_df = make_df(
        spark, "documents", enumerate([*texts, *texts[:3], *EDGE_CASE_TEXTS])
    )
    labels_df = make_df(spark, "labels", [(n, 1, int(n % 4 == 0)) for n in range(60)])
    single_pass_scores = collect_by_id(
        toxicity.score(documents_df, toxicity.fit(documents_df, labels_df))
    )

    monkeypatch.setattr(shards, "PASS_BYTES", 1)
    monkeypatch.setattr(shards, "MAX_PASSES", 2)
    monkeypatch.setattr("signalbox.workspace.shared_folder", lambda _: str(tmp_path))
    assert (
        collect_by_id(
            toxicity.score(documents_df, toxicity.fit(documents_df, labels_df))
        )
        == single_pass_scores
    )
    stored_columns = [
        set(pq.read_schema(path).names) for path in tmp_path.rglob("*.parquet")
    ]
    assert stored_columns and not any(
        {"text", "toxic"} <= columns or {"previous", "next"} <= columns
        for columns in stored_columns
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_tokenizes_and_aggregates_each_text_once_across_shards_and_passes(
    spark, monkeypatch
):
    rng = random.Random(9)
    # "blorg" is a synthetic insult.
    texts = [
        f"{generate_text(rng, 40)} {'blorg' if n % 4 == 0 else ''}" for n in range(1000)
    ]
    documents_df = make_df(spark, "documents", enumerate(texts))
    model = toxicity.fit(
        documents_df,
        make_df(spark, "labels", [(n, 1, int(n % 4 == 0)) for n in range(60)]),
    )
    single_pass_scores = collect_by_id(toxicity.score(documents_df, model))
    tokenized_count = spark.sparkContext.accumulator(0)
    output_count = spark.sparkContext.accumulator(0)
    map_in_arrow = type(documents_df).mapInArrow

    def count_rows(record_batches, accumulator):
        for batch in record_batches:
            accumulator.add(len(batch))
            yield batch

    def spy_map_in_arrow(df, func, schema):
        has_text = "text" in df.columns
        return map_in_arrow(
            df,
            lambda record_batches: count_rows(
                func(
                    count_rows(record_batches, tokenized_count)
                    if has_text
                    else record_batches
                ),
                output_count,
            ),
            schema,
        )

    monkeypatch.setattr(type(documents_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(shards, "task_count", lambda *_: 12)
    monkeypatch.setattr(shards, "PASS_BYTES", 1)
    monkeypatch.setattr(shards, "MAX_PASSES", 2)
    assert collect_by_id(toxicity.score(documents_df, model)) == single_pass_scores
    assert output_count.value <= len(texts)
    assert tokenized_count.value == len(texts)


def test_common_ngrams_are_capped_skip_lookups_and_preserve_scores(spark, monkeypatch):
    rng = random.Random(10)
    # "blorg" is a synthetic insult.
    texts = [
        f"{generate_text(rng, 40)} {'blorg' if n % 4 == 0 else ''}" for n in range(80)
    ]
    edge_case_rows = [
        (0, texts[0]),
        (1, "one id with two texts"),
        (None, texts[2]),
        (None, None),
    ]
    documents_df = make_df(
        spark, "documents", [*enumerate([*texts, *EDGE_CASE_TEXTS]), *edge_case_rows]
    )
    labels_df = make_df(
        spark,
        "labels",
        [*((n, 1, int(n % 4 == 0)) for n in range(70)), (None, 1, 1), (71, 1, None)],
    )
    lookup_count = spark.sparkContext.accumulator(0)
    original_requests = toxicity._requests

    def spy_requests(*args):
        blocks = original_requests(*args)
        lookup_count.add(sum(map(len, shards.deserialize_blocks(blocks.to_batches()))))
        return blocks

    monkeypatch.setattr(toxicity, "_requests", spy_requests)
    scores, lookups_per_run = [], []
    for max_common in (0, 200, 100_000):
        monkeypatch.setattr(toxicity, "MAX_COMMON", max_common)
        model = toxicity.fit(documents_df, labels_df)
        count_before = lookup_count.value
        assert len(model.common) <= max_common
        scores.append(Counter(toxicity.score(documents_df, model).collect()))
        lookups_per_run.append(lookup_count.value - count_before)
    assert scores[0] == scores[1] == scores[2]
    assert lookups_per_run[0] > lookups_per_run[1] > 2 * lookups_per_run[2]
    # When model.common holds the entire model, only n-grams unseen in training trigger a lookup.
    count_before = lookup_count.value
    assert set(
        toxicity.score(
            make_df(spark, "documents", enumerate(texts[:70])), model
        ).collect()
    ) <= set(scores[0])
    assert lookup_count.value == count_before


def test_lookup_without_keys_returns_request_metadata(spark):
    lookup = shards.ShardedLookup(
        create_empty_df(spark, shards.RUNS), 0, {"rate": itemgetter("rate")}
    )
    requests = shards.build_lookup_requests(
        lookup.layout,
        7,
        np.empty(0, np.int64),
        [shards.serialize_block(pa.table({"note": [1, 2]}))],
    )
    result_df = lookup.answered(
        spark.createDataFrame(requests, shards.REQUESTS),
        lambda _, metadata: metadata,
        "note long",
    )
    assert to_sorted_tuples(result_df) == [(1,), (2,)]


def test_bigram_counts_are_not_shuffled_through_word_shards(spark, monkeypatch):
    metadata_counts = []
    original_answered = shards.ShardedLookup.answered

    def spy_answered(lookup, requests_df, *args):
        monkeypatch.undo()
        metadata_counts.append(requests_df.agg(F.sum(F.size("notes"))).first()[0])
        return original_answered(lookup, requests_df, *args)

    monkeypatch.setattr(shards.ShardedLookup, "answered", spy_answered)
    bigrams_df = spark.createDataFrame(
        [(1, 2, 3, 0), (2, 1, 0, 1)],
        "previous long, next long, toxic long, ordinary long",
    )
    assert to_sorted_tuples(
        toxicity.fit_kneser_ney(bigrams_df, 0.75).pairs.select("previous", "next")
    ) == [(1, 2), (2, 1)]
    assert metadata_counts == [0]


def test_serialized_bigram_count_is_smaller_than_two_word_hashes(spark, monkeypatch):
    rng = random.Random(11)
    # Synthetic texts of numbered words.
    texts = [
        (" ".join(f"w{rng.randrange(2000)}" for _ in range(500)), n % 4 == 0)
        for n in range(100)
    ]
    examples_df = spark.createDataFrame(texts, "text string, toxic boolean").coalesce(1)
    stages = []
    map_in_arrow = type(examples_df).mapInArrow

    def spy_map_in_arrow(*args):
        stages.append(map_in_arrow(*args))
        return stages[-1]

    monkeypatch.setattr(type(examples_df), "mapInArrow", spy_map_in_arrow)
    toxicity._count_ngrams(examples_df, shards.KeyRangePass(-(2**63), 2**63 - 1, 2))
    blocks = stages[0].toArrow()
    assert blocks.nbytes < 12 * sum(
        map(len, shards.deserialize_blocks(blocks.to_batches()))
    )


def test_sort_is_stable_for_keys_differing_only_in_low_bits():
    rng = np.random.default_rng(0)
    keys = rng.choice([-(2**63), -8, 0, 2**63 - 8], 1000) + rng.integers(0, 8, 1000)
    for subset in (keys[:0], keys[:1], keys):
        assert np.array_equal(
            shards.ascending(subset), np.argsort(subset, kind="stable")
        )


def test_blocks_partition_and_compress_keys(spark):
    passes = shards.plan_passes(spark, 10**9)
    random_keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    keys = np.sort(
        np.append(
            random_keys,
            [
                bound
                for key_range in passes
                for bound in (key_range.low, key_range.high)
            ],
        )
    )
    blocks = pa.concat_tables(
        key_range.packed(
            pass_keys := keys[key_range.holds(keys)], pa.table({"key": pass_keys})
        )
        for key_range in passes
    )
    assert np.array_equal(
        pa.concat_tables(shards.deserialize_blocks(blocks.to_batches()))["key"], keys
    )
    assert (
        len(blocks) == sum(key_range.shards for key_range in passes)
        and blocks.nbytes < keys.nbytes
    )


@pytest.mark.parametrize(
    "texts",
    [[""], [" ", "?"], ["a", "b", "", " a"], [text or "" for text in EDGE_CASE_TEXTS]],
)
def test_hashes_match_iff_normalized_terms_match(texts):
    spellings = "«ÉTÉ» été — … İx ix 12345678 123456789 12345678abcdefgh87654321 1234567887654321abcdefgh a—b"
    for array in (pa.array(texts), pa.array(["skipped", *texts, spellings])[1:]):
        terms, (hashes, row_indices) = batches.split_normalized_terms(
            array
        ), batches.hash_normalized_terms(array)
        assert np.array_equal(row_indices, terms.rows)
        assert (
            len(set(zip(hashes, terms.ids))) == len(set(hashes)) == len(set(terms.ids))
        )
