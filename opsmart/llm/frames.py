"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    floor,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    translate,
    when,
)

# Tens of megabytes for rows with a few numeric columns.
BROADCAST_ROWS = 1_000_000


def columns_except(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of `rows` that are not in `names` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in excluded
    ]


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row. The generator blocks predicate pushdown on its fields,
    which would otherwise make Spark evaluate the whole struct a second time.
    """
    names = rows.select(struct_col).schema[0].dataType.names
    return rows.select(*columns_except(rows, names), inline(array(struct_col)))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row `count` is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def sample_by_hash(rows: DataFrame, hash_col: Column, count: int) -> DataFrame:
    """Return a deterministic sample: the `count` rows with the lowest values of the 64-bit `hash_col`.

    Pre-filters on the hash so that every partition does not send `count` rows to the single final task.
    """
    fraction = (2 * count + 100) / max(rows.count(), 1)
    return (
        rows.filter(hash_col <= min(int((fraction - 0.5) * 2**64), 2**63 - 1))
        .orderBy(hash_col)
        .limit(count)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` and its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Each pass doubles the range that an element covers (Hillis-Steele scan). Appending one element at a time
    would take quadratic time.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda xs: aggregate(
            sequence(lit(0), floor(log2(size(xs) + 1))), xs, scan_step
        ),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
