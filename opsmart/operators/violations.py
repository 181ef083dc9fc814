"""Find constraint violations in a stored table or in a batch before it is written."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, StringType

from opsmart.operators.constraints import any_of
from opsmart.operators.joins import join_skewed, dangling, resolve


def find_primary_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the primary keys that are duplicated or contain a null, with their row count `n`."""
    counts_df = df.groupBy(*key_cols).agg(count("*").alias("n"))
    return counts_df.filter(
        (col("n") > 1) | any_of(col(column).isNull() for column in key_cols)
    )


def find_duplicate_values(df: DataFrame, id_col: str, column: str) -> DataFrame:
    """Return each duplicated `value`, including null, with its row count `n` and lowest row ID."""
    counts_df = df.groupBy(col(column).alias("value")).agg(
        count("*").alias("n"), F.min(id_col).alias("first_id")
    )
    return counts_df.filter(col("n") > 1)


def find_orphans(
    df: DataFrame, parent_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `join_keys` are all non-null and have no match in `parent_df`."""
    return join_skewed(
        df.dropna(subset=list(join_keys)), parent_df, join_keys, "left_anti"
    )


def find_foreign_key_violations(
    df: DataFrame, id_col: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `row_id`, `column_name` and the `missing` key as a string for each unmatched foreign key."""
    checks = {
        column: (dangling(column), col(column).cast("string")) for column in parents
    }
    return _explode_violations(
        resolve(df, **parents), id_col, checks, "column_name", "missing"
    )


def find_missing_values(
    df: DataFrame, id_col: str, required: Sequence[str]
) -> DataFrame:
    """Return `row_id` and `column_name` for each null in a required column."""
    return _explode_violations(
        df,
        id_col,
        {column: (col(column).isNull(),) for column in required},
        "column_name",
    )


def find_rule_violations(
    df: DataFrame, id_col: str, rules: Mapping[str, str]
) -> DataFrame:
    """Return `row_id` and `rule` for each named SQL condition that evaluates to false. Null results pass."""
    return _explode_violations(
        df, id_col, {name: (~expr(rule),) for name, rule in rules.items()}, "rule"
    )


def find_oversized_values(
    df: DataFrame, id_col: str, limits: Mapping[str, int]
) -> DataFrame:
    """Return `row_id`, `column_name` and `size` for each value that exceeds its size limit.

    Size is the number of code points for strings and the number of integer digits for decimals.
    """
    sizes = {column: _value_size(df, column) for column in limits}
    checks = {column: (size > limits[column], size) for column, size in sizes.items()}
    return _explode_violations(df, id_col, checks, "column_name", "size")


def _explode_violations(
    df: DataFrame, id_col: str, checks: Mapping[str, tuple[Column, ...]], *columns: str
) -> DataFrame:
    """Return one row per violation in a single scan. Each check is a violation condition plus any details."""
    structs = [
        when(condition, struct(lit(name), *details))
        for name, (condition, *details) in checks.items()
    ]
    invalid_df = df.filter(any_of(condition for condition, *_ in checks.values()))
    return (
        invalid_df.select(id_col, inline(array(*structs)))
        .toDF("row_id", *columns)
        .dropna(subset=columns[0])
    )


def _value_size(df: DataFrame, column: str) -> Column:
    data_type = df.schema[column].dataType
    if isinstance(data_type, StringType):
        return length(column)
    if isinstance(data_type, DecimalType):
        return length(floor(F.abs(column)).cast("string"))
    raise TypeError(f"Column {column} of type {data_type.simpleString()} has no width.")
