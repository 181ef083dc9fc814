"""Product rating aggregates and batch rating lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, try_divide, when

from opsmart.functions.numbers import decimal_quotient
from opsmart.operators.joins import join_skewed
from opsmart.sources.lake import Lake, Source, open_lake

LOWEST_RATE, HIGHEST_RATE = 0, 10


def rating_aggregates() -> list[Column]:
    """Return the sum and count of ratings. Unlike a mean, these can be re-aggregated after a join.

    The cast widens the precision so that summing trillions of ratings does not overflow.
    """
    return [
        F.sum(col("rate").cast("decimal(8,2)")).alias("rate_sum"),
        count("rate").alias("rates"),
    ]


def rating_totals(lake: Lake, by: str) -> DataFrame:
    """Return the sum (`rate_sum`) and count (`rates`) of stored ratings for each value of `by`."""
    return lake.shared(_feedback_totals, by).drop("feedbacks")


def feedback_counts(lake: Lake, by: str) -> DataFrame:
    """Return the feedback count (`feedbacks`) for each value of `by`, including rows with a null rating."""
    return lake.shared(_feedback_totals, by).select(by, "feedbacks")


def mean_rating() -> Column:
    """Compute the mean rating from one row of totals, truncated to six decimal places."""
    return decimal_quotient(col("rate_sum"), col("rates"))


def pooled_mean_rating() -> Column:
    """Aggregate rows of totals into a pooled mean rating, truncated to six decimal places."""
    return decimal_quotient(F.sum("rate_sum"), F.sum("rates"))


def rating() -> Column:
    """Compute the customer-facing mean rating from one row of totals, rounded to two decimal places."""
    return try_divide("rate_sum", "rates").cast("decimal(10,2)")


def label_of(value: Column) -> Column:
    """Map a rating to its label, or to null if it is out of range."""
    return (
        when(value.isNull(), "No rating")
        .when(value.between(8, HIGHEST_RATE), "Good")
        .when(value.between(5, 8), "Average")
        .when(value.between(LOWEST_RATE, 5), "Poor")
    )


def rating_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rating label for each `get_rating` call, matching product names case-insensitively.

    If several products share a name, the oldest (lowest ID) is used.
    """
    lake = open_lake(spark, source)
    join_key = lower("product_name").alias("name")
    products = (
        lake["products"].groupBy(join_key).agg(F.min("product_id").alias("product_id"))
    )
    product_ratings = products.join(
        rating_totals(lake, "product_id"), "product_id", "left"
    )
    calls_with_ratings = join_skewed(
        lake.calls("get_rating").select("seq", join_key), product_ratings, ["name"]
    )
    return calls_with_ratings.select(
        "seq", "product_id", label_of(rating()).alias("label")
    )


def _feedback_totals(lake: Lake, by: str) -> DataFrame:
    return (
        lake.once("feedbacks", by, "rate")
        .groupBy(by)
        .agg(*rating_aggregates(), count("*").alias("feedbacks"))
    )
