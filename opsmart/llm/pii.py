"""Find and redact personal data, with Spark's own functions alone.

Strict formats are always reported. Looser ones propose candidates, which may overlap. Boosted trees score
each candidate by its format and its context, and a calibrated threshold per kind selects the redactions.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    exists,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from opsmart.llm.boosting import BoostedTrees
from opsmart.llm.frames import prefix_scan, let, with_fields
from opsmart.llm.pii_candidates import (
    STRICT_PATTERNS,
    KINDS,
    CANDIDATE_PATTERNS,
    prefilter_flags,
    extract_features,
    find_matches,
)
from opsmart.llm.pii_examples import made_up_examples
from opsmart.llm.spans import sort_spans, redact

_FOLDS = 4


class SpanModel(NamedTuple):
    """Classifies a candidate as PII if its probability from `trees` is at least the threshold for its kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_span_model(
    annotated_df: DataFrame, *, max_examples: int = 50_000, recall_weight: float = 2.0
) -> SpanModel:
    """Fit the model to rows of `text` and `spans`, where `spans` lists all personal data of the text.

    A candidate is positive if a span has its kind, start and end, and left out if it only overlaps one. At
    most `max_examples` candidates are used, chosen by hash. Those of a quarter of the texts calibrate the
    probabilities, and set each kind's threshold to its best F-score with recall counting `recall_weight`
    times. It is an error if there are too few candidates for both parts.
    """
    text = col("text")
    spans = col("spans")
    candidate = col("candidate")
    start = candidate.match.start
    end = candidate.match.end
    is_exact_match = exists(
        spans,
        lambda span: (span.kind == candidate.kind)
        & (span.start == start)
        & (span.end == end),
    )
    has_overlap = exists(spans, lambda span: (span.start < end) & (start < span.end))
    candidates = let(
        prefilter_flags(text),
        lambda flags: find_matches(text, CANDIDATE_PATTERNS, flags),
    )
    sample = (
        annotated_df.select(text, spans, explode(candidates).alias("candidate"))
        .filter(is_exact_match.eqNullSafe(has_overlap))
        .select(
            xxhash64(text, candidate).alias("order"),
            (pmod(xxhash64(text), lit(_FOLDS)) == 0).alias("held_out"),
            candidate.kind,
            coalesce(is_exact_match, lit(False)),
            extract_features(candidate),
        )
        .orderBy("order")
        .limit(max_examples)
        .collect()
    )
    if len({row.held_out for row in sample}) < 2:
        raise ValueError(
            "The annotated texts hold too few candidates to fit and calibrate a model."
        )
    _, held_out, kinds, labels, features = map(np.array, zip(*sample))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    holdout_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_threshold(
            trees.predict(features[mask]), labels[mask], recall_weight
        )
        for kind, mask in holdout_masks.items()
    }
    return SpanModel(trees, thresholds)


def fit_default_span_model(spark: SparkSession) -> SpanModel:
    """Fit a model on synthetic sentences. Annotations from the target corpus give a better model."""
    with made_up_examples(spark) as examples_df:
        return fit_span_model(examples_df)


def find_personal_data(
    documents: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Add `personal_data` (the PII spans in the full text, sorted by start and kind) and `redacted`.

    A span is `certain` if it matches a strict pattern: an email address, an IPv4 address, a card number that
    passes the Luhn check, or a phone number with a country code. These are always reported, even when they
    overlap. Other spans are selected by the model and carry its `probability`. A model-selected span is
    dropped if another span fully contains it; for identical ranges, the more probable span is kept.

    Null or empty text has no spans and is left unchanged. Returns one row per input row, including
    duplicates, without a shuffle. Existing columns with the same names are overwritten.
    """
    text_col = col(text)
    thresholds = create_map(
        *(lit(x) for item in model.thresholds.items() for x in item)
    )

    def build_span(detection: Column, certain: bool, probability: Column) -> Column:
        fields = {
            "kind": detection.kind,
            "start": detection.match.start,
            "end": detection.match.end,
        }
        fields |= {"certain": lit(certain), "probability": probability}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def detect_spans(flags: Column) -> Column:
        strict_spans = transform(
            find_matches(text_col, STRICT_PATTERNS, flags),
            lambda detection: build_span(detection, True, lit(1.0)),
        )
        scored_spans = transform(
            find_matches(text_col, CANDIDATE_PATTERNS, flags),
            lambda candidate: build_span(
                candidate,
                False,
                let(extract_features(candidate), model.trees.probability),
            ),
        )
        selected_spans = F.filter(
            scored_spans,
            lambda candidate: candidate.probability >= thresholds[candidate.kind],
        )
        return sort_spans(
            _drop_nested_spans(concat(strict_spans, selected_spans)), KINDS
        )

    def build_output(spans: Column) -> Column:
        return struct(
            spans.alias("personal_data"), redact(text_col, spans).alias("redacted")
        )

    return with_fields(
        documents, let(let(prefilter_flags(text_col), detect_spans), build_output)
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans that are fully contained in another span, unless they are marked `certain`."""

    def sort_key(span: Column) -> Column:
        return struct(
            span.start, -span.end, ~span.certain, -span.probability, span.alias("span")
        )

    def drop_contained(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans.getField("end"), greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span.certain
                | (i == 0)
                | (span.end > get(max_ends, i - 1)),
            ),
        )

    return let(sort_array(transform(spans, sort_key)).getField("span"), drop_contained)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the highest F-beta score, breaking ties by closeness to 0.5."""

    def f_score(threshold: float) -> float:
        predicted = probabilities >= threshold
        return np.sum(predicted & labels) / max(
            recall_weight**2 * labels.sum() + predicted.sum(), 1
        )

    return max(
        (step / 20 for step in range(2, 20)),
        key=lambda threshold: (f_score(threshold), -abs(threshold - 0.5)),
    )
