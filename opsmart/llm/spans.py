"""Find, format and redact text spans using built-in Spark functions.

A span is a struct of `kind`, `start` and `end`. Offsets are zero-based code points, and `end` is exclusive.
"""

import codecs
from collections.abc import Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from opsmart.llm.frames import prefix_scan, let

CONTEXT_CHARS = 32

# Decoding UTF-32 strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
_BOM = codecs.BOM_UTF32_BE


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must never match an empty string.

    Each match has a `value`, `start` and `end`, plus up to `CONTEXT_CHARS` of unmatched text `before` and
    `after` it. Returns null if there is no match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ),
    )


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start, then by the position of their kind in `kinds`, then by end."""

    def add_sort_key(span: Column) -> Column:
        return struct(
            span.start,
            array_position(lit(list(kinds)), span.kind),
            span.end,
            span.alias("span"),
        )

    return sort_array(transform(spans, add_sort_key)).getField("span")


def format_spans(spans: Column) -> Column:
    """Format spans as a single string, such as 'email:4:19,ip:25:33'."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder for its kind, such as '[EMAIL]'.

    `spans` must be sorted by start. Overlapping spans share the first span's placeholder. Text without
    spans, including null text, is returned unchanged.
    """

    def replace_spans(utf32_text: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BOM), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(running_max_ends, -1), length(text)),
        )

    # Slicing UTF-8 rescans the text from the start for every span; fixed-width UTF-32 avoids this.
    running_max_ends = prefix_scan(spans.getField("end"), greatest)
    redacted = let(
        encode(text, "UTF-32"),
        lambda utf32_text: let(
            running_max_ends, lambda ends: replace_spans(utf32_text, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)
