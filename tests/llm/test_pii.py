"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from opsmart.llm.boosting import BoostedTrees
from opsmart.llm.pii import find_personal_data, fit_span_model
from opsmart.llm.pii_candidates import STRICT_KINDS
from opsmart.llm.pii_examples import ANNOTATED_SCHEMA, made_up_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_random_texts,
    sample_texts,
    spans_to_tuples,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def by_format(text):
    matches = [
        (kind, match)
        for kind, (pattern, _) in FORMATS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if FORMATS[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], STRICT_KINDS.index(span[0])))


def run_pii_detection(spark, model, texts):
    return collect_sorted_by_id(
        find_personal_data(create_documents_df(spark, texts), model)
    )


def test_strict_spans_match_reference_regexes(spark, span_model, sample_lake):
    fragments = [
        "a@b.c",
        *"_@..0",
        "25",
        "255.",
        "256",
        "0001.",
        "1.2.",
        "4242",
        "42 42-",
        *" -",
        "+1",
        *"(😀é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(fragments, 4000, 14),
        *generate_random_texts(["4242", " ", "18"], 300, 8),
        *sample_texts(sample_lake),
    ]
    rows = run_pii_detection(spark, span_model, texts)
    strict_spans = [
        spans_to_tuples(span for span in row["personal_data"] if span["certain"])
        for row in rows
    ]
    assert strict_spans == [by_format(text or "") for text in texts]
    assert {span[0] for spans in strict_spans[:4300] for span in spans} == set(
        STRICT_KINDS
    )


def test_documents_without_pii_are_unchanged(spark, span_model, sample_lake):
    clean_texts = [
        text
        for text in sample_texts(sample_lake)
        if not by_format(text) and "@" not in text
    ]
    assert [
        row["redacted"] for row in run_pii_detection(spark, span_model, clean_texts)
    ] == clean_texts


def test_redaction_depends_on_format_and_context(spark, span_model):
    cases = {
        "Ring (415) 555-0134 after six.": "Ring [PHONE] after six.",
        "You can call 4155550134 any time.": "You can call [PHONE] any time.",
        "Your order 4155550134 has shipped.": None,
        "It ran for 1699999999 seconds.": None,
        "Her SSN is 078-05-1120.": "Her SSN is [SSN].",
        "Mail jo.doe [at] example [dot] org today": "Mail [EMAIL] today",
        "😀 rené.7@example.com!": "😀 [EMAIL]!",
        "Paid with 4111 1111 1111 1111 12/29.": "Paid with [CARD] 12/29.",
        "Paid with 4111 1111 1111 1112.": None,
        "Send it to GB82 WEST 1234 5698 7654 32, please": "Send it to [IBAN], please",
        "Seen at 2001:db8::8a2e:370:7334 and 192[.]0[.]2[.]17": "Seen at [IP] and [IP]",
        "At 12:30:45 on 05.03.2021 pi was 3.141592653.": None,
        "Call +44 20 7946 0958 or see 192.0.2.1": "Call [PHONE] or see [IP]",
    }
    redacted = [
        row["redacted"] for row in run_pii_detection(spark, span_model, list(cases))
    ]
    assert redacted == [expected or text for text, expected in cases.items()]


def test_high_recall_and_specificity_on_held_out_examples(spark, span_model):
    with made_up_examples(spark, 2000, seed=1) as examples:
        rows = find_personal_data(examples, span_model).toArrow().to_pylist()
    is_true_positive = [
        set(spans_to_tuples(row["spans"])) <= set(spans_to_tuples(row["personal_data"]))
        for row in rows
        if row["spans"]
    ]
    is_true_negative = [
        all(span["certain"] for span in row["personal_data"])
        for row in rows
        if not row["spans"]
    ]
    assert np.mean(is_true_positive) >= 0.97 and np.mean(is_true_negative) >= 0.97


def test_long_inputs_avoid_recursion_and_quadratic_time(spark, span_model):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+" + "1-" * 100_000,
    ]
    texts.append("at 10.0.0.1, " * 10_000)
    rows = run_pii_detection(spark, span_model, texts)
    assert [sum(span["certain"] for span in row["personal_data"]) for row in rows] == [
        0,
        0,
        0,
        1,
        0,
        10_000,
    ]
    assert rows[-1]["redacted"] == "at [IP], " * 10_000


def test_boosted_trees_predict_calibrated_probabilities_in_spark(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (9000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 4) != (features[:, 1] > 1), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    model = BoostedTrees.fit(
        features[:6000], labels[:6000], trees=15, depth=3
    ).calibrated(features[6000:], labels[6000:])
    assert np.abs(model.predict(features) - true_probs).mean() < 0.04
    df = spark.createDataFrame(
        [(row,) for row in features[:200].tolist()], "features array<double>"
    )
    scored_df = df.select(model.probability(col("features")))
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        model.predict(features[:200])
    )


def test_fit_raises_on_too_few_candidates(spark):
    annotated_df = spark.createDataFrame(
        [("plain words", []), (None, None)], ANNOTATED_SCHEMA
    )
    with pytest.raises(ValueError, match="too few candidates"):
        fit_span_model(annotated_df)
