"""Top-N and dense rank operators. Groups are reduced before the shuffle, so skewed groups stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from opsmart.operators.joins import join_skewed
from opsmart.operators.sequences import add_row_numbers


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per group by `order_by`, with their 1-based row number as `place`.

    Spark also applies a small limit map-side, so each task shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], score_col: str, n: int = 1
) -> DataFrame:
    """Return all rows with one of their group's `n` highest distinct scores. Nulls rank last.

    Only the distinct scores are ranked and then joined back to the rows, so this scales to any number of
    ties. If `keys` is empty, the whole DataFrame is one group.
    """
    if n == 1:
        top_scores_df = df.groupBy(*keys).agg(F.max(score_col).alias(score_col))
    else:
        top_scores_df = top_n_per_group(
            df.select(*keys, score_col).distinct(), keys, [desc(score_col)], n
        )
    return join_skewed(
        df, top_scores_df, [*keys, score_col], "left_semi", nulls_match=True
    )


def add_dense_ranks(
    df: DataFrame, value_col: str, ascending: str, descending: str
) -> DataFrame:
    """Add global dense ranks of `value_col` in both directions, as the columns named by `ascending` and `descending`.

    Only the distinct values are sorted and numbered; the ranks are then joined back to the rows.
    """
    ranks_df = add_row_numbers(df.select(value_col).distinct(), [value_col], ascending)
    ranks_df = ranks_df.withColumn(
        descending, ranks_df.agg(count("*")).scalar() + 1 - col(ascending)
    )
    return join_skewed(df, ranks_df, [value_col], "inner", nulls_match=True)
