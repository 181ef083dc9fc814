"""Shared join helpers. Spark chooses between broadcast and shuffle joins based on runtime statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
    unix_date,
    when,
)

_PERIOD_BUCKET_DAYS = 32


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which is typically aggregated by `join_keys`.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    but a plain join would reuse the aggregate's partitioning. Null-safe equality forces a separate shuffle
    on each side. Null keys still do not match unless `nulls_match` is set.
    """
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    lookup_df = (
        lookup_df
        if nulls_match
        else lookup_df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in join_keys))
    )
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{key_aliases[key]}`" for key in join_keys)
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def resolve(rows: DataFrame, **parents: DataFrame) -> DataFrame:
    """Left join each foreign key column to its parent's primary key, for use with `is_resolved` and `dangling`."""
    for column, parent_df in parents.items():
        match_col = _match_flag_name(column)
        rows = rows.join(
            parent_df.select(parent_df[0].alias(match_col)),
            col(column) == col(match_col),
            "left",
        )
    return rows


def is_resolved(column: str) -> Column:
    """Return whether a foreign key matched a parent row in `resolve`. False for a null key."""
    return col(_match_flag_name(column)).isNotNull()


def dangling(column: str) -> Column:
    """Return whether a foreign key is non-null but matched no parent row in `resolve`."""
    return col(column).isNotNull() & ~is_resolved(column)


def anti_join_not_in(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `excluded_df`, with SQL NOT IN null semantics.

    A null key in `excluded_df` makes the result empty, and a row with a null key is kept only if
    `excluded_df` is empty. Spark's native NOT IN broadcasts the right side regardless of its size, so this
    uses a regular anti join and a scalar subquery instead.
    """
    has_null = excluded_df.agg(F.max(col(key).isNull())).scalar()
    passes_null_check = has_null.isNull() | (~has_null & col(key).isNotNull())
    return rows.filter(passes_null_check).join(
        excluded_df.select(key).distinct(), key, "left_anti"
    )


def join_periods_to_days(
    periods_df: DataFrame,
    days_df: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Range join each period to the dates with the same `key` between `start_col` and `end_col`, inclusive.

    `days_df` must be unique by `key` and `date_col`. The join uses the key and a date bucket of about a
    month, so each period is compared only with nearby dates rather than every date for its key.
    """
    min_date, max_date = (
        days_df.agg(agg_func(date_col)).scalar() for agg_func in (F.min, F.max)
    )
    start = greatest(start_col, min_date)
    end = least(end_col, max_date)
    buckets = when(start <= end, sequence(_bucket(start), _bucket(end)))
    return (
        periods_df.filter(col(start_col) <= col(end_col))
        .withColumn("_bucket", explode(buckets))
        .join(days_df.withColumn("_bucket", _bucket(col(date_col))), [key, "_bucket"])
        .filter(col(date_col).between(col(start_col), col(end_col)))
        .drop("_bucket")
    )


def _match_flag_name(column: str) -> str:
    return f"_found_{column}"


def _bucket(day: Column) -> Column:
    return floor(unix_date(day) / _PERIOD_BUCKET_DAYS)
