"""Insert, update, delete and upsert operations, each returning a new version of the target table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.sequences import add_row_numbers


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Conform `df` to `schema` by matching columns by name, casting them and dropping extra columns.

    Missing columns are filled with their default, or null. Nulls in existing columns are preserved.
    """
    missing_defaults = {
        name: lit(value)
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    return df.withColumns(missing_defaults).to(schema.toNullable())


def insert_rows(
    target_df: DataFrame,
    new_df: DataFrame,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append `new_df` to `target_df`. Columns in `new_df` may be missing or in any order."""
    return target_df.union(conform_to_schema(new_df, target_df.schema, defaults))


def generate_keys(
    new_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    only: Column | None = None,
) -> DataFrame:
    """Assign consecutive surrogate keys to `new_df`, ordered by `order_by`.

    Keys start after the maximum of the first column of `existing_df`. If `only` is given, rows where it is
    not true get a null key and do not advance the sequence.
    """
    generated_key = zero_if_null(existing_df.agg(F.max(existing_df[0])).scalar()) + col(
        key
    )
    if only is None:
        return add_row_numbers(new_df, order_by, key).withColumn(key, generated_key)
    return add_row_numbers(new_df, [only.desc(), *order_by], key).withColumn(
        key, when(only, generated_key)
    )


def update_where(
    target_df: DataFrame, condition: Column, **assignments: Column
) -> DataFrame:
    """Update the rows where `condition` is true, preserving column types."""
    schema = target_df.schema
    return target_df.withColumns(
        {
            name: when(condition, value.cast(schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def update_from(
    target_df: DataFrame, source_df: DataFrame, key: str, **assignments: Column
) -> DataFrame:
    """Update the target rows that have a match in `source_df`, which must be unique by `key`.

    `assignments` can reference target columns by name and source columns through the `new` struct. Without
    `assignments`, each source column overwrites the target column of the same name.
    """
    assignments = assignments or {
        name: col("new")[name] for name in source_df.columns if name != key
    }
    joined_df = target_df.join(
        source_df.select(key, struct("*").alias("new")), key, "left"
    )
    return update_where(joined_df, col("new").isNotNull(), **assignments).select(
        *target_df.columns
    )


def update_members(
    target_df: DataFrame, keys_df: DataFrame, key: str, **assignments: Column
) -> DataFrame:
    """Update the target rows whose `key` appears in `keys_df`, which may contain duplicates."""
    return update_from(target_df, keys_df.select(key).distinct(), key, **assignments)


def delete_where(target_df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows where `condition` is true. Rows where it is null are kept."""
    return target_df.filter(~condition.eqNullSafe(True))


def upsert_sums(
    target_df: DataFrame,
    increments_df: DataFrame,
    keys: Sequence[str],
    measure_col: str,
) -> DataFrame:
    """Upsert by `keys`, incrementing `measure_col` for existing keys and inserting rows for new keys.

    Duplicate target rows for an incremented key are merged into one. All other rows are unchanged.
    """
    totals_df = increments_df.groupBy(*keys).agg(F.sum(measure_col).alias(measure_col))
    affected_keys_df = totals_df.select(*keys)
    merged_df = (
        target_df.join(affected_keys_df, list(keys), "left_semi")
        .unionByName(totals_df)
        .groupBy(*keys)
        .agg(F.sum(measure_col).alias(measure_col))
    )
    return target_df.join(affected_keys_df, list(keys), "left_anti").unionByName(
        merged_df
    )
