"""Exact arithmetic. Avoids floating point so that results do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, when

MEAN_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(38,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def money_total(value: Column | str) -> Column:
    """Cast a monetary total to two decimal places for reporting, replacing null with 0."""
    return zero_if_null(value).cast(TOTAL_TYPE)


def integer_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero to an integer. Returns null if the divisor is 0."""
    return when(divisor != 0, call_function("div", dividend, divisor))


def integer_mean(value: Column) -> Column:
    """Aggregate integers to their mean, truncated toward zero: 1 and 2 give 1; -1 and -2 give -1."""
    return integer_quotient(F.sum(value), count(value))


def decimal_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero to six decimal places, unlike Spark's division, which rounds."""
    return (
        integer_quotient(dividend * 1_000_000, divisor) * lit(Decimal("0.000001"))
    ).cast(MEAN_TYPE)


def decimal_mean(value: Column) -> Column:
    """Aggregate decimals to their mean, truncated toward zero to six places: 0, 1 and 1 give 0.666666."""
    return decimal_quotient(F.sum(value), count(value))


def truncated_percent(part: Column, total: Column) -> Column:
    """Return `part` as an integer percentage of `total`, truncated toward zero."""
    return integer_quotient(part * 100, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return one count as an integer percentage of another, rounded half up."""
    return integer_quotient(part * 200 + total, total * 2)
