"""Build DataFrames from literal rows, such as seed data or job arguments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal tuples and a DDL `schema`.

    The rows are embedded in the query plan as constants, so reading them does not start a Python worker.
    """
    row_array = array(*(struct(*map(_to_literal, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_array.cast(f"array<struct<{schema}>>"))
    )


def _to_literal(value: object) -> Column:
    """Build a literal, passing dates and timestamps as ISO strings to avoid time zone or calendar shifts."""
    return lit(value.isoformat() if isinstance(value, date) else value)
