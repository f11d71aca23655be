"""Test licence detection against a brute-force reference, and fuzzy matching of licence templates."""

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from signalbox.llm import licences, queries
from signalbox.llm.licence_templates import BASE_PHRASES, TEMPLATES
from tests.llm.corpus import collect_by_id, make_df, write_corpus
from tests.support import to_sorted_tuples


def brute_force_licence_stats(text: str | None) -> dict:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(label, phrase.split()) for label, phrase in BASE_PHRASES]
    matches = [
        (i, label)
        for label, tokens in phrases
        for i in range(len(words))
        if words[i : i + len(tokens)] == tokens
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_base_phrase_detection_matches_brute_force(spark, documents, tmp_path):
    rng = random.Random(9)
    fragments = [
        "CC",
        "by",
        "nc",
        "cc-BY-nc",
        "under the",
        "MIT_License",
        "mİt",
        "apache",
        "license, version",
        "2.0",
        "é",
    ]
    fuzz_docs = [
        {
            "doc_id": 10**6 + n,
            "text": " ".join(rng.choices(fragments, k=rng.randint(1, 90))),
        }
        for n in range(300)
    ]
    findings = collect_by_id(
        queries.licence_findings(
            spark, write_corpus(tmp_path, documents=documents + fuzz_docs)
        )
    )
    for document in documents + fuzz_docs:
        expected, row = (
            brute_force_licence_stats(document["text"]),
            findings[document["doc_id"]],
        )
        assert {name: row[name] for name in expected} == expected
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_each_template_matches_its_own_text(spark):
    findings = collect_by_id(
        licences.detect_licences(
            make_df(spark, "documents", enumerate(text for _, text in TEMPLATES))
        )
    )
    for template_id, (label, _) in enumerate(TEMPLATES):
        assert {match["label"] for match in findings[template_id]["licences"]} == {
            label
        }
        assert {
            match["template"]: match["score"]
            for match in findings[template_id]["licences"]
        }[template_id] == 1


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    texts = [
        "x you may [freely copy] this little work of ours [without fee]",
        "you may freely copy all of this work, truly, without fee",
        "you may freely copy this little work of ours for a fee",
        "you may freely copy " + "padding " * 20 + "without fee",
        "without fee you may freely copy",
    ]
    df = make_df(spark, "documents", [*enumerate(texts), (0, texts[0])]).withColumn(
        "licences", F.lit("mine")
    )
    index = licences.build_index(
        df,
        [("made-up", "you may [freely copy] this little work of ours [without fee]")],
    )
    matches = to_sorted_tuples(
        licences.detect_licences(df, index)
        .select("doc_id", F.inline("licences"))
        .drop("template", "label")
    )
    assert [match[:2] for match in matches] == [(0, 3), (0, 3), (1, 2)]
    assert matches[0][2] == 1 > matches[2][2] > 0.5


def test_key_phrase_offset_tolerance_is_independent_of_word_rarity(spark):
    gaps = [(before, between) for before in range(12) for between in range(16)]
    texts = [
        f"common {'x ' * before} rare {'x ' * between} rarer"
        for before, between in gaps
    ]
    df = make_df(spark, "documents", enumerate([*texts, "common"]))
    index = licences.build_index(
        df, [("made-up", "[common] a b c d [rare] e f [rarer]")]
    )
    matched_df = (
        licences.detect_licences(df, index)
        .filter(F.size("licences") == 1)
        .select("doc_id")
    )
    expected = [
        (n,)
        for n, (before, between) in enumerate(gaps)
        if abs(before - 4) <= 4 and abs(before + between - 6) <= 4
    ]
    assert to_sorted_tuples(matched_df) == to_sorted_tuples(expected)


def test_rejects_key_phrase_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        licences.build_index(
            make_df(spark, "documents", []), [("empty", "some [--] text")]
        )
