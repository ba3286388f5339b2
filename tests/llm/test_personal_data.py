"""Tests for PII detection (rule-based spans against reference regexes, model spans on unseen text) and redaction.

All addresses, numbers and credentials here are synthetic.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from mainsight.llm.personal_data.boosting import BoostedTrees
from mainsight.llm.personal_data.detection import (
    LABELLED_SCHEMA,
    default_detector,
    fit_detector,
    redact,
    with_personal_spans,
)
from mainsight.llm.personal_data.examples import generate_synthetic_examples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    has_no_python_udfs,
    generate_prose,
    with_conflicting_columns,
)


def reference_spans(text: str) -> set[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return {
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    }


def detect_spans(spark, texts, detector=None) -> list[list]:
    spans_df = with_personal_spans(
        documents(spark, enumerate(texts), 8), detector or default_detector(spark)
    )
    return [row.spans for row in sorted(spans_df.select("doc_id", "spans").collect())]


def test_rule_based_spans_match_reference_regexes(spark):
    fragments = [
        *"@.+- ()_a1é😀\n",
        "255",
        "256",
        "0007",
        "a@b.c",
        "1.2.3.4",
        "4111111111111111",
        "+33 1 23 45 67 89",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "0" * 30 + "1.2.3.4",
        "+1234567890128",
        *EDGE_CASE_TEXTS,
    ]
    for text, spans in zip(texts, detect_spans(spark, texts), strict=True):
        assert sorted(span[:3] for span in spans if span.is_certain) == sorted(
            reference_spans(text or "")
        ), text


def test_redaction_handles_long_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é x@y.org " * 20_000,
    ]
    rows = sorted(
        redact(documents(spark, enumerate(texts), 8), default_detector(spark)).collect()
    )
    assert [row.text for row in rows] == [*texts[:3], "[EMAIL]", "é [EMAIL] " * 20_000]


def test_precision_and_recall_on_unseen_examples(spark):
    examples = generate_synthetic_examples(900, seed=99)
    spans_by_doc = detect_spans(spark, [example["text"] for example in examples])
    predicted = {
        (doc_id, *span[:3])
        for doc_id, spans in enumerate(spans_by_doc)
        for span in spans
    }
    expected = {
        (doc_id, *span.values())
        for doc_id, example in enumerate(examples)
        for span in example["spans"]
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_depends_on_format_and_context(spark):
    expected_redactions = {
        "😀 mail ann@example.org,\ufeff or 10.0.0.1\ufeff!": "😀 mail [EMAIL],\ufeff or [IP]\ufeff!",
        "You can call 2025550143 after five": "You can call [PHONE] after five",
        "Our office: (202) 555-0143.": "Our office: [PHONE].",
        "ask ann [at] example [dot] org today": "ask [EMAIL] today",
        "both +1 (202) 555-0143 4111111111111111 here": "both [PHONE] [CARD] here",
        "pay into DE89 3704 0044 0532 0130 00 soon": "pay into [IBAN] soon",
        'so token = "0123456789abcdef0123456789abcdef01234567" it': 'so token = "[SECRET]" it',
        "use password=4fe1c093f22d3955ea there": "use password=[SECRET] there",
        "x@1.2.3.4": "[EMAIL]",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "fixed in commit 0123456789abcdef0123456789abcdef01234567 today",
        "Apache License, Version 2.0, of 2004-01-15 at 12:30:45, pages 10-12",
        "a town of 1 250 000 people (1990-2010), see https://example.org/town",
        generate_prose(3, 500),
        *EDGE_CASE_TEXTS,
    ]
    texts = [*expected_redactions, *non_pii_texts, non_pii_texts[0]]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, text) for text in texts])
    )
    redacted_df = redact(docs, default_detector(spark))
    rows = redacted_df.collect()
    assert (
        len(rows) == len(texts)
        and redacted_df.columns == docs.columns
        and has_no_python_udfs(redacted_df)
    )
    assert {row.lang: row.text for row in rows} == expected_redactions | {
        text: text for text in non_pii_texts
    }
    assert redact(documents(spark, []), default_detector(spark)).collect() == []


def test_detector_without_training_data_returns_only_rule_based_spans(spark):
    detector = fit_detector(spark.createDataFrame([(None, None)], LABELLED_SCHEMA))
    (spans,) = detect_spans(spark, ["call (202) 555-0143 or a@b.org"], detector)
    assert [span.kind for span in spans] == ["email"]


def test_boosted_trees_learn_xor_and_sql_matches_predictions(spark):
    features = np.random.default_rng(0).integers(0, 8, (900, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 4)
    model = BoostedTrees.fit(features[:600], labels[:600], 20, 3, 0.5).calibrated(
        features[600:800], labels[600:800]
    )
    probabilities = model.probabilities(features[800:])
    assert np.abs(probabilities - labels[800:]).max() < 0.1
    features_df = spark.createDataFrame(
        [(row,) for row in features[800:].tolist()], "features array<int>"
    )
    assert [
        row[0] for row in features_df.select(F.expr(model.sql("features"))).collect()
    ] == pytest.approx(probabilities)
