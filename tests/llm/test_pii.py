"""Tests for PII detection: fixed formats against reference regexes, and the model on held-out text.

All addresses and numbers in this file are synthetic.
"""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from starloom.llm.boosting import calibrate_threshold, fit_boosted_trees
from starloom.llm.pii import redact_pii, build_starter_examples, train_detector
from starloom.llm.pii_examples import generate_synthetic_examples
from starloom.llm.queries import personal_data_spans
from tests.llm.support import documents, sort_rows, edge_case_rows
from tests.support import collect_sorted_rows


def extract_digits(value):
    return [int(char) for char in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = "".join(
        str(digit * (1 + n % 2))
        for n, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
)


def reference_span_labels(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [label for *_, label in matches]


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(build_starter_examples(spark))


def test_query_fixed_format_spans_match_reference_rules(spark, folder_of):
    rng = Random(18)
    fragments = ["1.", "0255.", "256", "4111", "00", "+1", "a@b.c", *" -(_@\U0001d49c"]
    texts = [None, *("".join(rng.choices(fragments, k=60)) for _ in range(3000))]
    result = collect_sorted_rows(
        personal_data_spans(spark, folder_of(enumerate(texts)))
    )
    for text, (_, *counts, digest, spans) in zip(texts, result, strict=True):
        expected = reference_span_labels(text)
        assert counts == [
            sum(label.startswith(kind) for label in expected)
            for kind, *_ in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [label for label in spans.split(",") if label in expected] == expected
    assert all(any(row[column] for row in result) for column in range(1, 5))


def test_detector_has_high_precision_and_recall_on_held_out_examples(detector):
    predicted_spans, true_spans = set(), set()
    for example_id, (text, spans) in enumerate(
        generate_synthetic_examples(1500, seed=99)
    ):
        true_spans |= {(example_id, *span) for span in spans}
        predicted_spans |= {(example_id, *span) for span in detector.spans(text)}
    model_spans = {span[:4] for span in predicted_spans if not span[4]}
    assert len(model_spans & true_spans) > 0.95 * len(model_spans)
    assert len({span[:4] for span in predicted_spans} & true_spans) > 0.95 * len(
        true_spans
    )


def test_redaction_uses_context_and_preserves_edge_case_rows(spark, detector):
    cases = [
        ("É ana@mail.example, from 192.0.2.7.", "É [EMAIL], from [IP]."),
        ("You can call 415-555-0133 at night", "You can call [PHONE] at night"),
        ("We shipped your order 415-555-0133 at night", None),
        ("She paid with 4000 1234 5678 9011 twice", "She paid with [CARD] twice"),
        ("Its serial is 4000123456789011", None),
        ("Ask rui [at] mail [dot] org first", "Ask [EMAIL] first"),
        ("On 2024-05-17, version 2.0 had 1500000 users", None),
        ("9" * 100_000 + "a" * 100_000 + "@", None),
    ]
    edge_cases = [row[:2] for row in edge_case_rows()]
    docs = documents(
        spark, [*((n, text) for n, (text, _) in enumerate(cases)), *edge_cases]
    )
    expected = [(n, redacted or text) for n, (text, redacted) in enumerate(cases)]
    result = redact_pii(docs, detector)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result.select("doc_id", "text")) == sort_rows(
        expected + edge_cases
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((2000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = fit_boosted_trees(features[:1500], labels[:1500], trees=20)
    assert ((model.score(features[1500:]) > 0) == labels[1500:]).mean() > 0.95


def test_calibrates_threshold_from_held_out_labels():
    scores = np.arange(6.0)
    labels = np.array([0, 0, 1, 0, 1, 1])
    assert 1 <= calibrate_threshold(scores, labels, 0.4) < 2
    assert 3 <= calibrate_threshold(scores, labels, 0.9) < 4
    assert calibrate_threshold(scores[:0], labels[:0], 0.5) == 0
