"""Heuristic quality rules that reject texts that are too short, repetitive, or unlike natural language.

A text's character class and common word histograms are compared with each language profile using
Jensen-Shannon distance. The rules run as a single Spark expression per row, with no shuffle or Python UDF.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from opsmart.llm.frames import let, with_fields
from opsmart.llm.languages import CHARACTER_CLASSES, LANGUAGES, LanguageProfile

_SPACE = CHARACTER_CLASSES["space"]
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A histogram is only checked if the text has the minimum number of characters or words. Its distance
    threshold is raised to allow for the sampling noise expected at that sample size.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_histogram_chars: int = 100
    max_char_distance: float = 0.2
    min_histogram_words: int = 80
    max_word_distance: float = 0.32


def apply_quality_rules(
    documents: DataFrame,
    *,
    text: str = "text",
    lang: str | None = None,
    languages: Mapping[str, LanguageProfile] = LANGUAGES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for the full text, a `kept` flag, and the first rejection `reason`.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars`, `n_symbols`
    (any of #*$%&|<>), `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words`
    (words in n-grams that occur more than once). `base_failed` flags texts that are too short or repetitive.
    `char_distance` and `word_distance` range from 0 to 1 and are measured against `nearest_lang` (ties are
    broken by name), so a wrong or missing language label does not affect them. Each is null for a text below
    its minimum size. Distance checks are skipped when the `lang` column names a language with no profile.

    Null text is treated as empty: its counts are 0 and `kept` is false. Returns one row per input row,
    including duplicates. Existing columns with the same names are overwritten.
    """
    text_col = coalesce(col(text), lit(""))
    common_words = sorted(
        {word for profile in languages.values() for word in profile.words}
    )
    char_bins = len(CHARACTER_CLASSES)
    word_bins = max(len(profile.words) for profile in languages.values())
    has_no_profile = ~col(lang).isin(list(languages)) if lang else lit(False)

    def compute_metrics(words: Column, stripped_text: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            F.length(regexp_replace(stripped_text, f"[^{_SYMBOLS}]+", ""))
            .cast("long")
            .alias("n_symbols"),
            _duplicate_lines(text_col).cast("long").alias("n_dup_lines"),
            _repeated_words(words, limits.window_words)
            .cast("long")
            .alias("n_repeat_words"),
            F.length(text_col).cast("long").alias("n_chars"),
            _class_counts(text_col, words, stripped_text).alias("classes"),
            _word_counts(words, common_words).alias("common"),
        )

    def evaluate_rules(counts: Column, nearest: Column) -> Column:
        is_too_short = counts.n_words < limits.min_words
        is_repetitive = (
            100 * counts.n_repeat_words > limits.max_repeat_percent * counts.n_words
        )
        reason = (
            when(is_too_short, "too short")
            .when(is_repetitive, "repetitive")
            .when(has_no_profile, None)
            .when(
                nearest.chars
                > _adjust_threshold(
                    limits.max_char_distance, char_bins, counts.n_chars
                ),
                "characters",
            )
            .when(
                nearest.words
                > _adjust_threshold(
                    limits.max_word_distance, word_bins, counts.n_words
                ),
                "words",
            )
        )
        return struct(
            counts.n_words.alias("n_words"),
            (counts.n_chars - counts.classes[0]).alias("word_chars"),
            *(
                counts[name].alias(name)
                for name in ("n_symbols", "n_dup_lines", "n_repeat_words")
            ),
            (is_too_short | is_repetitive).alias("base_failed"),
            reason.isNull().alias("kept"),
            reason.alias("reason"),
            when(
                coalesce(nearest.chars, nearest.words).isNotNull(), nearest.lang
            ).alias("nearest_lang"),
            nearest.chars.alias("char_distance"),
            nearest.words.alias("word_distance"),
        )

    metrics = let(
        _words(text_col),
        lambda words: let(
            _strip_spaces_and_lowercase(text_col),
            lambda stripped_text: compute_metrics(words, stripped_text),
        ),
    )
    result = let(
        metrics,
        lambda m: let(
            _nearest_language(m, languages, common_words, limits),
            lambda nearest: evaluate_rules(m, nearest),
        ),
    )
    return with_fields(documents, result)


def fit_languages(
    reference_df: DataFrame,
    names: Sequence[str],
    *,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 20,
) -> dict[str, LanguageProfile]:
    """Build a profile for each language in `names` from all of its documents in `reference_df`.

    Ties in word frequency are broken alphabetically. Languages with no words are omitted.
    """
    texts_df = reference_df.filter(col(lang).isin(list(names)))
    texts_df = texts_df.select(
        col(lang).alias("lang"), coalesce(col(text), lit("")).alias("text")
    )
    text_col = col("text")
    class_counts = let(
        _strip_spaces_and_lowercase(text_col),
        lambda stripped_text: _class_counts(text_col, _words(text_col), stripped_text),
    )
    class_counts_df = (
        texts_df.select("lang", posexplode(class_counts))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("count"))
    )
    word_counts_df = (
        texts_df.select("lang", explode(_words(lower(text_col))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words_df = (
        word_counts_df.filter(col("word").rlike(r"^\p{L}+\z"))
        .withColumn("place", rank)
        .filter(f"place <= {common_words}")
    )
    totals_df = word_counts_df.groupBy("lang").agg(F.sum("count").alias("total"))

    word_freqs, char_counts = {}, {}
    for row in top_words_df.join(totals_df, "lang").orderBy("lang", "place").collect():
        word_freqs.setdefault(row.lang, {})[row.word] = row["count"] / row.total
    for row in class_counts_df.orderBy("pos").collect():
        char_counts.setdefault(row.lang, []).append(row["count"])
    return {
        name: LanguageProfile(
            tuple(n / sum(char_counts[name]) for n in char_counts[name]),
            word_freqs[name],
        )
        for name in word_freqs
    }


def jensen_shannon(counts: Column, total: Column, expected_probs: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between a histogram of `total` observations and `expected_probs`."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        counts,
        expected_probs,
        lambda count, prob: kl_term(count / total, prob) + kl_term(prob, count / total),
    )
    return sqrt(greatest(_array_sum(terms, 0.0) / 2, lit(0.0)))


def _nearest_language(
    counts: Column,
    languages: Mapping[str, LanguageProfile],
    common_words: Sequence[str],
    limits: QualityThresholds,
) -> Column:
    def profile_to_struct(name: str, profile: LanguageProfile) -> Column:
        return struct(
            lit(name).alias("lang"),
            _array_literal(profile.characters, "double").alias("classes"),
            _array_literal(
                [common_words.index(word) for word in profile.words], "int"
            ).alias("places"),
            _array_literal(
                [*profile.words.values(), max(1 - sum(profile.words.values()), 0)],
                "double",
            ).alias("words"),
        )

    def compute_distances(profile: Column) -> Column:
        profile_counts = transform(profile.places, lambda index: counts.common[index])
        histogram = let(
            profile_counts,
            lambda observed: array_append(
                observed, counts.n_words.cast("int") - _array_sum(observed, 0)
            ),
        )
        char_distance = jensen_shannon(counts.classes, counts.n_chars, profile.classes)
        word_distance = jensen_shannon(histogram, counts.n_words, profile.words)
        return struct(
            when(
                counts.n_words >= max(limits.min_histogram_words, 1), word_distance
            ).alias("words"),
            when(
                counts.n_chars >= max(limits.min_histogram_chars, 1), char_distance
            ).alias("chars"),
            profile.lang.alias("lang"),
        )

    return array_min(
        transform(
            array(*(profile_to_struct(*item) for item in languages.items())),
            compute_distances,
        )
    )


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal with a single call into Spark instead of one per element."""
    return expr(
        f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<{element_type}>)"
    )


def _adjust_threshold(threshold: float, num_bins: int, sample_size: Column) -> Column:
    return sqrt(
        threshold**2 + try_divide(lit(num_bins / (8 * math.log(2))), sample_size)
    )


def _array_sum(values: Column, zero: float) -> Column:
    return aggregate(values, lit(zero), lambda acc, value: acc + value)


def _words(text: Column) -> Column:
    # Splitting on a single literal character avoids the regex engine, and other whitespace is rare.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _strip_spaces_and_lowercase(text: Column) -> Column:
    """Remove whitespace and lowercase letters, so the other character classes are counted on a shorter string."""
    return regexp_replace(
        regexp_replace(text, "[a-z ]+", ""),
        f"[{_SPACE}{CHARACTER_CLASSES['letter']}]+",
        "",
    )


def _class_counts(text: Column, words: Column, stripped_text: Column) -> Column:
    rare_classes = list(CHARACTER_CLASSES.values())[2:]
    remainders = [text, concat_ws("", words), stripped_text]
    remainders += [
        regexp_replace(stripped_text, f"[{''.join(rare_classes[: n + 1])}]+", "")
        for n in range(len(rare_classes))
    ]
    return let(
        array(*map(F.length, remainders)),
        lambda lengths: transform(
            lengths, lambda length, i: length - coalesce(get(lengths, i + 1), lit(0))
        ),
    )


def _word_counts(words: Column, common_words: Sequence[str]) -> Column:
    case_variants = sorted(
        {
            variant
            for word in common_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    matched_words = split(
        lower(concat_ws(" ", F.filter(words, lambda word: word.isin(case_variants)))),
        " ",
    )
    vocabulary = split(lit(" ".join(common_words)), " ")

    def build_histogram(matches: Column) -> Column:
        return transform(
            vocabulary, lambda word: size(matches) - size(array_remove(matches, word))
        )

    return let(matched_words, build_histogram)


def _duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams, compared by 64-bit hash. Only texts with a repeat need a sort."""

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def matches_adjacent(ngram: Column, i: Column) -> Column:
            return (ngram.hash == get(sorted_ngrams, i - 1).hash) | (
                ngram.hash == get(sorted_ngrams, i + 1).hash
            )

        return F.filter(sorted_ngrams, matches_adjacent)

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            ),
            0,
        )

    def count_repeated_words(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                hashes,
                lambda ngram_hash, i: struct(
                    ngram_hash.alias("hash"), i.alias("start")
                ),
            )
        )
        starts = sort_array(let(sorted_ngrams, find_duplicates).getField("start"))
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(starts, count_covered_words),
        ).otherwise(0)

    ngram_starts = sequence(lit(1), size(words) - ngram_size + 1)
    ngram_hashes = transform(
        ngram_starts, lambda start: xxhash64(F.slice(words, start, ngram_size))
    )
    return when(
        size(words) > ngram_size, let(ngram_hashes, count_repeated_words)
    ).otherwise(0)
