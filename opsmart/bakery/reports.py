"""Bakery reports. Feedback is pre-aggregated to sums and counts before it is joined to other tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    desc,
    explode,
    first,
    inline,
    lit,
    lower,
    struct,
    when,
)

from opsmart.bakery.ratings import (
    feedback_counts,
    mean_rating,
    pooled_mean_rating,
    rating_totals,
)
from opsmart.functions.text import short_name
from opsmart.operators.joins import join_skewed, anti_join_not_in
from opsmart.operators.ranking import top_n_with_ties
from opsmart.sources.lake import Lake, Source, open_lake


def top_products(spark: SparkSession, source: Source, *, count: int = 10) -> DataFrame:
    """Return the top `count` products by mean rating, grouping those with the same name and description."""
    lake = open_lake(spark, source)
    return (
        rating_totals(lake, "product_id")
        .join(lake["products"], "product_id")
        .groupBy(col("product_name").alias("name"), "description")
        .agg(
            pooled_mean_rating().alias("average_rate"),
            F.sum("rates").alias("feedbacks_amount"),
        )
        .orderBy(desc("average_rate"), desc("feedbacks_amount"), "name", "description")
        .limit(count)
    )


def low_feedback(spark: SparkSession, source: Source, *, below: int = 5) -> DataFrame:
    """Return feedback rated lower than `below`, with the customer's age and gender."""
    lake = open_lake(spark, source)
    feedback = lake.once(
        "feedbacks", "product_id", "rate", "description", "customer_id"
    )
    return (
        feedback.filter(col("rate") < below)
        .join(lake["customers"], "customer_id")
        .select(*feedback.columns, "age", "gender")
        .orderBy(desc("product_id"), "rate", "feedback_id")
    )


def silent_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with no feedback. As with SQL NOT IN, any null feedback `customer_id` yields no rows."""
    lake = open_lake(spark, source)
    return (
        anti_join_not_in(
            lake["customers"], feedback_counts(lake, "customer_id"), "customer_id"
        )
        .withColumns({"customer_name": short_name(), "phone_number": col("phone")})
        .select("customer_id", "customer_name", "phone_number", "gender")
        .orderBy("customer_id")
    )


def frequent_reviewers(
    spark: SparkSession, source: Source, *, at_least: int = 3
) -> DataFrame:
    """Return all feedback from customers with `at_least` or more feedback entries."""
    lake = open_lake(spark, source)
    reviewers = (
        feedback_counts(lake, "customer_id")
        .filter(col("feedbacks") >= at_least)
        .join(lake["customers"], "customer_id")
        .select("customer_id", short_name().alias("customer_name"))
    )
    sort_cols = ["product_id", "customer_name", "feedback_id"]
    # Range partitioning for the sort co-locates duplicates, so deduplicating here avoids reshuffling the descriptions.
    return (
        join_skewed(lake["feedbacks"], reviewers, ["customer_id"], "inner")
        .repartitionByRange(*sort_cols)
        .groupBy(*sort_cols)
        .agg(first("description").alias("description"))
        .select("feedback_id", "product_id", "customer_name", "description")
        .orderBy(*sort_cols)
    )


def customer_search(
    spark: SparkSession,
    source: Source,
    *,
    min_age: int = 21,
    name_part: str = "an",
    phone_ending: str = "38",
    outside: str = "Greece",
) -> DataFrame:
    """Filter customers by minimum age and first-name substring, or by phone suffix and excluded country."""
    lake = open_lake(spark, source)
    name_filter = (col("age") >= min_age) & lower("first_name").contains(
        name_part.lower()
    )
    phone_filter = col("phone").endswith(phone_ending) & (
        col("country_name") != outside
    )
    return (
        lake["customers"]
        .join(lake["countries"], "country_id")
        .filter(name_filter | phone_filter)
        .select("customer_id", "first_name", "age", col("phone").alias("phone_number"))
        .orderBy("first_name", desc("age"), "customer_id")
    )


def mid_rated_supply(
    spark: SparkSession, source: Source, *, low: int = 5, high: int = 8
) -> DataFrame:
    """Return distributors and ingredients of products with a mean rating from `low` to `high`, grouped by name."""
    lake = open_lake(spark, source)
    group_cols = ["distributor_name", "ingredient_name", "product_name"]
    return (
        lake["products"]
        .join(rating_totals(lake, "product_id"), "product_id")
        .withColumn("ingredient_code", explode("ingredients"))
        .join(_supplied_ingredients(lake), "ingredient_code")
        .groupBy(*group_cols)
        .agg(pooled_mean_rating().alias("average_rate"))
        .filter(col("average_rate").between(low, high))
        .orderBy(*group_cols)
    )


def best_country(spark: SparkSession, source: Source) -> DataFrame:
    """Return the country whose customers give the highest mean rating, including ties."""
    lake = open_lake(spark, source)
    country_ratings = (
        rating_totals(lake, "customer_id")
        .join(lake["customers"], "customer_id")
        .join(lake["countries"], "country_id")
        .groupBy("country_name")
        .agg(pooled_mean_rating().alias("feedback_rate"))
    )
    return top_n_with_ties(country_ratings, [], "feedback_rate")


def top_distributors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distributor that supplies the most ingredients in each country, including ties."""
    lake = open_lake(spark, source)
    group_cols = ["country_name", "distributor_name"]
    ingredient_counts = (
        _supplied_ingredients(lake)
        .join(lake["countries"], "country_id")
        .groupBy(*group_cols)
        .count()
    )
    return (
        top_n_with_ties(ingredient_counts, ["country_name"], "count")
        .select(*group_cols)
        .orderBy(*group_cols)
    )


def single_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return products that depend on exactly one distributor, with their mean rating.

    A product that also has an ingredient with no known distributor gets a second row with a null distributor.
    """
    lake = open_lake(spark, source)
    single_source_products = (
        lake["products"]
        .select(
            "product_id",
            "product_name",
            explode("ingredients").alias("ingredient_code"),
        )
        .join(_supplied_ingredients(lake), "ingredient_code", "left")
        .groupBy("product_id", "product_name")
        .agg(
            F.min("distributor_id").alias("distributor_id"),
            (F.min("distributor_id") == F.max("distributor_id")).alias("only_one"),
            bool_or(col("distributor_id").isNull()).alias("has_unsourced"),
        )
        .filter("only_one")
    )
    origin = struct(
        "distributor_name", col("country_name").alias("distributor_country")
    )
    null_origin = struct(
        *(lit(None).alias(name) for name in ("distributor_name", "distributor_country"))
    )
    origins = array_distinct(
        array(origin, when(col("has_unsourced"), null_origin).otherwise(origin))
    )
    return (
        single_source_products.join(lake["distributors"], "distributor_id")
        .join(lake["countries"], "country_id", "left")
        .join(rating_totals(lake, "product_id"), "product_id", "left")
        .select(
            "product_id",
            "product_name",
            mean_rating().alias("product_average_rate"),
            inline(origins),
        )
        .orderBy("product_id", "distributor_name", "distributor_country")
    )


def _supplied_ingredients(lake: Lake) -> DataFrame:
    return lake["ingredients"].join(lake["distributors"], "distributor_id")


REPORTS = (
    top_products,
    low_feedback,
    silent_customers,
    frequent_reviewers,
    customer_search,
    mid_rated_supply,
    best_country,
    top_distributors,
    single_source,
)
