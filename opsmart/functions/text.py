"""String expressions for names, labels and pattern matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    right,
    substring,
)

FULL_NAME_WIDTH = 90


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns of any type and string literals, treating nulls as empty strings."""
    return concat_ws("", *(lit(part).cast("string") for part in parts))


def truncate_text(value: Column, max_length: int) -> Column:
    """Cast a value to string and truncate it to `max_length` code points."""
    return substring(value.cast("string"), 1, max_length)


def short_name() -> Column:
    """Concatenate first and last name, keeping the separating space even if either is null."""
    return concat_text(col("first_name"), " ", col("last_name"))


def full_name() -> Column:
    """Concatenate first, middle and last name. A separating space is omitted only for a null middle name."""
    middle = concat("middle_name", lit(" "))
    return truncate_text(
        concat_text(col("first_name"), " ", middle, col("last_name")), FULL_NAME_WIDTH
    )


def placeholder_email(person_id: Column) -> Column:
    """Build an undeliverable placeholder for a missing email address, since every person needs a unique one."""
    return concat_text("person-", person_id, "@unknown.invalid")


def leading_digit(text: Column) -> Column:
    """Return the first character as an integer, or null if it is not an ASCII digit."""
    # Cast only digits: a failed cast throws a costly exception inside Spark, even with `try_cast`.
    return nullif(regexp_extract(text, r"\A[0-9]", 0), lit("")).cast("int")


def trailing_digit(text: Column) -> Column:
    """Return the last character as an integer, or null if it is not an ASCII digit."""
    return leading_digit(right(text, lit(1)))
