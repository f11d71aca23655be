"""Test PII detection: rule-based spans against reference regexes, and the model on unseen sentences.

All addresses, numbers and tokens in this file are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from signalbox.llm import pii, queries
from signalbox.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import collect_by_id, make_df, write_corpus
from tests.support import to_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "😀é Write to jo.doe@mail.example.org, please.": "😀é Write to [EMAIL], please.",
    "Reach me as jo (at) example (dot) org today": "Reach me as [EMAIL] today",
    "Our desk answers on (202) 555-0143 until noon.": "Our desk answers on [PHONE] until noon.",
    "It came from 2001:db8:85a3::8a2e:370:7334 twice": "It came from [IP] twice",
    "Pay with 4111 1111 1111 1111 12 26 now": "Pay with [CARD] now",
    "My Visa is 4111-1111-1111-1112, I think": "My Visa is [CARD], I think",
    "SSN: 000-12-3456﻿ and IBAN DE00 1234 5678 9012 3456 78.": "SSN: [NATIONAL_ID]﻿ and IBAN [IBAN].",
    'api_key = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"': 'api_key = "[SECRET]"',
    "10.0.0.1@host.example +1 10.20.30.40": "[EMAIL] [PHONE]",
}
NON_PII_TEXTS = [
    "Released on 2021-03-04 at 10:15:30 as version 2.0.",
    "Between 1999-2004 the town grew to 1 234 567 people.",
    "Your order 1234567812345678 ships in 3 days for 19.99 EUR.",
    "See commit 0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c in docs/guides/2024/setup.",
    "Pi is about 3.14159265358979, says ISBN 978-0-000-00000-1.",
    "",
    None,
]


def is_valid_pii(pii_type: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    return pii_type == "email" or 9 <= len(digits) <= 15


def certain_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
        for rank, (pii_type, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid_pii(pii_type, match.group())
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark) -> pii.SpanModel:
    return pii.fit(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, documents, tmp_path):
    rng = random.Random(8)
    fragments = [
        *"a_%@@..--++  ()😀é\n0179",
        "255",
        "256",
        "0001",
        "1.2.3.4",
        "b.c",
        "4111111111111111",
        "+49 30 1234",
    ]
    fuzz_docs = [
        {"doc_id": 10**6 + n, "text": "".join(rng.choices(fragments, k=60))}
        for n in range(400)
    ]
    findings = collect_by_id(
        queries.personal_data(
            spark, write_corpus(tmp_path, documents=documents + fuzz_docs)
        )
    )
    for document in documents + fuzz_docs:
        expected, row = certain_spans(document["text"]), findings[document["doc_id"]]
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == sum(span.startswith(pii_type) for span in expected)
            for pii_type in PATTERNS
        )
        assert not row["spans"] or re.search("[0-9@]", document["text"])


def test_model_redacts_pii_and_leaves_other_text_unchanged(spark, model):
    cases = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    redacted = collect_by_id(
        pii.redact_pii(make_df(spark, "documents", enumerate(cases)), model)
    )
    assert [redacted[n]["text"] for n in range(len(cases))] == list(cases.values())


def test_adversarial_input_does_not_cause_quadratic_time_or_deep_recursion(
    spark, model
):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "a@" + "b." * 200_000,
        "1" * 300_000,
        "é a@b.example\n" * 20_000,
    ]
    redacted = collect_by_id(
        pii.redact_pii(make_df(spark, "documents", enumerate(texts)), model)
    )
    assert redacted[0]["text"] == texts[0]
    assert redacted[2]["text"] == "[EMAIL]."
    assert redacted[4]["text"] == "é [EMAIL]\n" * 20_000


def test_redaction_uses_no_shuffle_or_udf_and_preserves_other_columns(
    spark, model, tmp_path, capsys
):
    folder = write_corpus(
        tmp_path, documents=[(1, "a@b.example"), (1, "a@b.example"), (None, None)]
    )
    conflicting_columns = {name: F.lit("mine") for name in ("spans", "features", "row")}
    df = queries.read_table(spark, folder, "documents").withColumns(conflicting_columns)
    redacted_df = pii.redact_pii(df, model)
    redacted_df.explain()
    assert not re.search("Exchange|Python|Arrow|UDF", capsys.readouterr().out)
    assert redacted_df.columns == df.columns
    assert to_sorted_tuples(redacted_df.select("doc_id", "text", "spans")) == [
        (1, "[EMAIL]", "mine")
    ] * 2 + [(None, None, "mine")]
