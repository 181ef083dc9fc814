"""Tests for column expressions, using hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, concat, lit, repeat
from pyspark.sql.types import DataType

from opsmart.functions import dates, numbers, parsing, text
from opsmart.sources.literals import create_literal_df
from tests.support.spark import to_tuples


def assert_expression_results(spark, schema, expression, cases):
    """Check `expression` against `cases`, a mapping from input row or scalar to expected result."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = to_tuples(create_literal_df(spark, rows, schema).select(expression))
    assert {case: result for case, (result,) in zip(cases, results)} == cases


def test_short_name_keeps_separator_when_parts_are_null(spark):
    cases = {("Ana", "Ray"): "Ana Ray", ("Ana", None): "Ana ", (None, None): " "}
    assert_expression_results(
        spark, "first_name string, last_name string", text.short_name(), cases
    )


def test_full_name_omits_only_null_middle_name_and_truncates_by_code_point(spark):
    cases = {
        ("A", "B", "C"): "A B C",
        ("A", None, "C"): "A C",
        ("A", "", "C"): "A  C",
        (None, "B", None): " B ",
        ("𝒜" * 100, None, "C"): "𝒜" * 90,
    }
    assert_expression_results(
        spark,
        "first_name string, middle_name string, last_name string",
        text.full_name(),
        cases,
    )


def test_leading_and_trailing_digit_match_a_single_ascii_digit(spark):
    digits = array(text.leading_digit(col("name")), text.trailing_digit(col("name")))
    cases = {
        "12a34": [1, 4],
        "7": [7, 7],
        "a1\n": [None, None],
        "٣": [None, None],
        "": [None, None],
    }
    assert_expression_results(spark, "name string", digits, cases)


@pytest.mark.parametrize(
    ("values", "mean"),
    [([1, 2], 1), ([-1, -2], -1), ([None], None), ([3, None], 3), ([], None)],
)
def test_integer_mean_truncates_toward_zero(spark, values, mean):
    df = create_literal_df(spark, [(value,) for value in values], "value int")
    assert to_tuples(df.agg(numbers.integer_mean(col("value")))) == [(mean,)]


@pytest.mark.parametrize(
    ("values", "mean"), [([0, 1, 1], "0.666666"), ([0, -1, -1], "-0.666666")]
)
def test_decimal_mean_truncates_to_six_places(spark, values, mean):
    df = create_literal_df(spark, [(value,) for value in values], "value decimal(4,2)")
    assert to_tuples(df.agg(numbers.decimal_mean(col("value")))) == [(Decimal(mean),)]


def test_percentages_truncate_or_round_to_nearest_integer(spark):
    part, total = col("part"), col("total")
    percentages = array(
        numbers.truncated_percent(part, total), numbers.rounded_percent(part, total)
    )
    cases = {
        (1, 8): [12, 13],
        (2, 3): [66, 67],
        (9, 1000): [0, 1],
        (1, 0): [None, None],
        (None, 5): [None, None],
    }
    assert_expression_results(spark, "part bigint, total bigint", percentages, cases)


def test_date_differences_count_calendar_boundaries_crossed(spark):
    diff_funcs = (dates.days_between, dates.weeks_between, dates.years_between)
    diffs = array(*(diff_func(col("a"), col("b")) for diff_func in diff_funcs))
    cases = {
        ("2015-12-31 23:00", "2016-01-01 01:00"): [1, 0, 1],
        ("2017-04-01", "2017-04-24"): [23, 4, 0],
        ("2017-04-02", "2017-04-24"): [22, 3, 0],
        ("2017-04-23", "2017-04-22"): [-1, -1, 0],
        ("1969-12-27", "1969-12-28"): [1, 1, 0],
    }
    assert_expression_results(spark, "a timestamp_ntz, b timestamp_ntz", diffs, cases)


def test_week_starts_on_sunday():
    assert dates.week_start(date(2017, 4, 24), weeks_back=3) == date(2017, 4, 2)
    assert dates.week_start(date(2017, 4, 23)) == date(2017, 4, 23)
    assert dates.week_start(date(2017, 4, 22)) == date(2017, 4, 16)


def test_as_of_date_defaults_to_current_date(spark):
    [(default_date, explicit_date)] = to_tuples(
        spark.range(1).select(dates.as_of_date(), dates.as_of_date(date(2001, 2, 3)))
    )
    assert abs(default_date - date.today()) <= timedelta(1)
    assert explicit_date == date(2001, 2, 3)


@pytest.mark.parametrize(
    ("data_type", "converted", "refused"),
    [
        (
            "int",
            {"007": 7, "-0": 0, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1\n", "1.0", "", "٣"],
        ),
        (
            "decimal(8,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "999999.994": Decimal("999999.99"),
            },
            ["999999.995", "1.", ".5", "1e2", "1,5"],
        ),
        ("boolean", {"False": False, "1": True}, ["yes", "t"]),
        ("date", {"20160101": date(2016, 1, 1)}, ["2016"]),
        (
            "timestamp_ntz",
            {
                "20160229": datetime(2016, 2, 29),
                "2016-03-13 2:30 AM": datetime(2016, 3, 13, 2, 30),
                "2016-03-13 12:01 AM": datetime(2016, 3, 13, 0, 1),
                "2016-03-13 12:01 PM": datetime(2016, 3, 13, 12, 1),
                "2016-03-13   10:00  PM": datetime(2016, 3, 13, 22),
                "2016-03-13 01:00 PM": datetime(2016, 3, 13, 13),
                "0001-01-01  23:59:59.250": datetime(1, 1, 1, 23, 59, 59, 250000),
            },
            [
                "20170229",
                "0000-01-01",
                "2016-03-13 0:30 AM",
                "2016-03-13 1:00 pm",
                "2016-03-13 ",
            ]
            + ["2016-03-13 24:00:00.000"],
        ),
    ],
)
def test_parse_accepts_only_supported_formats(spark, data_type, converted, refused):
    parsed = parsing.parse(col("text"), DataType.fromDDL(data_type))
    assert_expression_results(
        spark, "text string", parsed, converted | dict.fromkeys(refused)
    )


def test_json_fields_preserves_numeric_literals_verbatim(spark):
    cases = {
        '{"a": 12345678.90, "b":1e3,"c": -0}': [
            ("a", "12345678.90"),
            ("b", "1e3"),
            ("c", "-0"),
        ],
        '{"a": ": 5", "b\\": 6": "x\\\\", "c": 7}': [
            ("a", ": 5"),
            ('b": 6', "x\\"),
            ("c", "7"),
        ],
        ' {"a": null}\n': [("a", None)],
        "{}": [],
    }
    assert_expression_results(
        spark, "payload string", parsing.json_fields(col("payload")), cases
    )


def test_json_fields_returns_null_unless_payload_is_a_single_object(spark):
    # Synthetic malformed payloads.
    malformed = [
        None,
        "",
        "null",
        "1",
        '"a"',
        '{"a": "1"',
        '[{"a": 1}]',
        "{} x",
        "{},{}",
        "{'a': 1}",
        '{"a": 007}',
    ]
    assert_expression_results(
        spark,
        "payload string",
        parsing.json_fields(col("payload")),
        dict.fromkeys(malformed),
    )


def test_json_fields_parses_large_payload_without_truncation(spark):
    payload = concat(lit('{"a": "'), repeat(lit('x\\"'), 200_000), lit('", "b": 1.50}'))
    fields_df = spark.range(1).select(parsing.json_fields(payload).alias("fields"))
    assert to_tuples(fields_df.selectExpr("length(fields.a)", "fields.b")) == [
        (400_000, "1.50")
    ]
