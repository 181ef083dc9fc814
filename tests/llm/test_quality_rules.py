"""Test the quality rules against a pure Python reference implementation."""

import math
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, col

from opsmart.llm.corpus import read_table
from opsmart.llm.languages import CHARACTER_CLASSES, LANGUAGES
from opsmart.llm.quality_rules import apply_quality_rules, fit_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_random_texts,
    generate_random_words,
    sample_texts,
)

PROSE = (
    "The committee met on Tuesday to discuss the plan for a new bridge over the river. It was clear from the start "
    "that the members were divided, and the chair asked each of them to state a view in turn. Some said that the cost "
    "was too high for a small town, while others pointed to the long queues at the ferry. In the end they agreed to "
    "ask an engineer for a second estimate, which is due by the middle of May. Until then the ferry will run as before."
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_gibberish(num_words):
    """Generate random words, capitalized and punctuated like prose."""
    words = generate_random_words(num_words)
    return " ".join(
        " ".join(words[start : start + 6]).capitalize() + "."
        for start in range(0, num_words, 6)
    )


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": len(words) < 20 or 100 * num_repeated > 30 * len(words),
    }


def distance(counts, reference_probs):
    probs = [count / sum(counts) for count in counts]
    return math.sqrt(
        sum(
            x * math.log2(2 * x / (p + q)) / 2
            for p, q in zip(probs, reference_probs)
            for x in (p, q)
            if x
        )
    )


def test_counts_match_reference(spark, sample_lake):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(40_000) * 2),
        *sample_texts(sample_lake),
    ]
    texts += generate_random_texts(
        ["a ", "a ", "a ", "b ", "a\n", "\n", "\r", "#", "😀", "\t"], 1500, 60
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(apply_quality_rules(create_documents_df(spark, texts))),
        strict=True,
    ):
        expected = reference_counts(text or "")
        assert {name: row[name] for name in expected} == expected, text
        assert row["kept"] == (row["reason"] is None) and not (
            row["kept"] and row["base_failed"]
        )


def test_distances_match_jensen_shannon_formula(spark, sample_lake):
    texts = [
        text
        for text in [PROSE + " ¿É 12½ 😀 «x»", *sample_texts(sample_lake)[:60]]
        if len(split_words(text)) >= 80
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(apply_quality_rules(create_documents_df(spark, texts))),
    ):
        class_counts = [
            len(regex.findall(f"[{chars}]", text))
            for chars in CHARACTER_CLASSES.values()
        ]
        word_counts = Counter(split_words(text.lower()))
        candidates = []
        for lang, (char_probs, word_probs) in LANGUAGES.items():
            counts = [word_counts[word] for word in word_probs]
            word_distance = distance(
                [*counts, word_counts.total() - sum(counts)],
                [*word_probs.values(), 1 - sum(word_probs.values())],
            )
            candidates.append(
                (
                    word_distance,
                    distance(
                        [*class_counts, len(text) - sum(class_counts)], char_probs
                    ),
                    lang,
                )
            )
        assert (
            row["word_distance"],
            row["char_distance"],
            row["nearest_lang"],
        ) == pytest.approx(min(candidates))


def test_each_rule_reports_its_rejection_reason(spark):
    # The rejected texts are deliberately corrupted for the test.
    cases = {
        PROSE: None,
        None: "too short",
        " ".join(PROSE.split()[:19]): "too short",
        " ".join(PROSE.split()[:20]): None,
        PROSE + " " + PROSE: "repetitive",
        PROSE.upper(): "characters",
        PROSE.replace(" ", "### "): "characters",
        " ".join(map(str, range(1000, 1200))): "characters",
        generate_gibberish(200): "words",
        generate_gibberish(79): None,
    }
    rows = collect_sorted_by_id(
        apply_quality_rules(create_documents_df(spark, list(cases)))
    )
    assert [row["reason"] for row in rows] == list(cases.values())


def test_language_without_reference_profile_uses_only_count_rules(spark):
    gibberish = generate_gibberish(200)
    rows = [
        (0, gibberish, "fi"),
        (1, gibberish, "en"),
        (2, gibberish, None),
        (3, "short", "fi"),
        (4, PROSE, "de"),
    ]
    result_df = apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        lang="lang",
    )
    assert [row["reason"] for row in collect_sorted_by_id(result_df)] == [
        None,
        "words",
        "words",
        "too short",
        None,
    ]


@pytest.mark.parametrize("fitted", [False, True])
def test_rejects_low_quality_and_keeps_high_quality_documents(
    spark, sample_lake, fitted
):
    labelled_df = read_table(spark, sample_lake, "documents").join(
        read_table(spark, sample_lake, "labels"), "doc_id"
    )
    languages = (
        fit_languages(labelled_df.filter("quality = 1"), [*LANGUAGES, "absent"])
        if fitted
        else LANGUAGES
    )
    assert (
        languages.keys() == LANGUAGES.keys()
        and next(iter(languages["en"].words)) == "the"
    )
    result_df = apply_quality_rules(labelled_df, languages=languages).filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        result_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.995 and pass_rates[0] <= 0.1
