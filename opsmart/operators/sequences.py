"""Row numbers and running aggregates that avoid moving a whole table or a hot key into a single task.

Rows are range-partitioned and checkpointed to keep the partition boundaries stable. Each partition is then
processed independently, and only one summary row per partition is needed to combine the results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.joins import join_skewed
from opsmart.sources.scratch import materialize


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows with the same `keys`, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, using one shuffle. `order_by` must have no ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    if _is_single_partition(partitioned_df):
        return partitioned_df.withColumn(output_col, col(output_col) + 1).drop("_range")
    stats_df = partitioned_df.groupBy("_range").agg(
        count("*").alias("rows"), F.min(output_col).alias("first")
    )
    preceding_count = zero_if_null(
        F.sum("rows").over(preceding_rows_window([], ["_range"]))
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    offsets_df = broadcast(
        stats_df.select("_range", (preceding_count + 1 - col("first")).alias("_shift"))
    )
    numbered_df = partitioned_df.join(offsets_df, "_range").withColumn(
        output_col, col(output_col) + col("_shift")
    )
    return numbered_df.drop("_range", "_shift")


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows with the same `keys`, excluding the current row.

    With no preceding values, a sum is 0 and a maximum is null. `order_by` must have no ties within a key.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    local_keys = [*keys, "_range"]
    local_window = preceding_rows_window(local_keys, order_by)
    local_df = partitioned_df.withColumns(
        {
            name: zero_if_null(F.sum(value).over(local_window))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(local_window) for name, value in maxima.items()}
    )
    if _is_single_partition(partitioned_df):
        return local_df.drop("_range")

    # Only a partition's last key can continue into the next partition, so both broadcasts contain at most
    # two rows per shuffle partition.
    boundary_keys_df = (
        partitioned_df.groupBy("_range")
        .agg(F.max(struct(*keys)).alias("key"))
        .select("key.*")
    )
    subtotals_df = (
        join_skewed(
            partitioned_df,
            broadcast(boundary_keys_df),
            keys,
            "left_semi",
            nulls_match=True,
        )
        .groupBy(*local_keys)
        .agg(*(agg_func(value).alias(name) for name, agg_func, value in aggregates))
    )
    carry_window = preceding_rows_window(keys, ["_range"])
    carry_struct = struct(
        *(
            agg_func(name).over(carry_window).alias(name)
            for name, agg_func, _ in aggregates
        )
    )
    carry_df = broadcast(
        subtotals_df.select(*local_keys, carry_struct.alias("_carried"))
    )
    totals = {name: col(name) + zero_if_null(col("_carried")[name]) for name in sums}
    totals |= {name: greatest(name, col("_carried")[name]) for name in maxima}
    return (
        join_skewed(local_df, carry_df, local_keys, nulls_match=True)
        .withColumns(totals)
        .drop("_range", "_carried")
    )


def _is_single_partition(df: DataFrame) -> bool:
    """Return whether `df` has at most one partition, so no cross-partition merge is needed."""
    return df.rdd.getNumPartitions() <= 1
