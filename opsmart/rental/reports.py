"""Car rental reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from opsmart.functions.numbers import (
    TOTAL_TYPE,
    decimal_mean,
    zero_if_null,
    truncated_percent,
    integer_quotient,
)
from opsmart.functions.text import short_name, concat_text
from opsmart.operators.ranking import top_n_with_ties
from opsmart.sources.lake import Lake, Source, open_lake


def expired_card_bills(
    spark: SparkSession, source: Source, *, tiers: int = 2
) -> DataFrame:
    """Return rentals collected on an expired card, limited to the top `tiers` distinct bills per town."""
    expired_card_rentals = open_lake(spark, source).shared(_bills_on_expired_cards)
    return (
        top_n_with_ties(expired_card_rentals, ["town"], "bill", tiers)
        .orderBy("town", "bill", "client_id", "rental_id")
        .select("rental_id", short_name().alias("client_name"), "email", "bill", "town")
    )


def offices_per_town(spark: SparkSession, source: Source) -> DataFrame:
    """Count offices per town, omitting towns with none. Towns with the same name are grouped together."""
    lake = open_lake(spark, source)
    return (
        lake["offices"]
        .join(lake["towns"], "town_id")
        .groupBy("town_name")
        .agg(F.count("*").alias("offices_number"))
        .orderBy(desc("offices_number"), "town_name")
    )


def model_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Count rentals per car model, including models that were never rented."""
    lake = open_lake(spark, source)
    return (
        lake["car_models"]
        .join(_rentals_per_model(lake), "model_id", "left")
        .groupBy("manufacturer", col("model_name").alias("model"))
        .agg(zero_if_null(F.sum("rentals")).alias("times_ordered"))
        .orderBy(desc("times_ordered"), desc("manufacturer"), "model")
    )


def preferred_class(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's most rented car class, with ties. Clients with the same name are ranked together."""
    scores = open_lake(spark, source).shared(_class_scores)
    return (
        top_n_with_ties(scores, ["first_name", "last_name"], "score")
        .select("client_id", short_name().alias("names"), "car_class")
        .orderBy("names", "car_class", "client_id")
    )


def cohort_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and average mileage by client birth decade: 1970s, 1980s, 1990s and all others."""
    lake = open_lake(spark, source)
    year = F.year("birth_date")
    decade = when(
        year.between(1970, 1999), concat_text(year % 100 - year % 10, "'s")
    ).otherwise("Others")
    return (
        lake["rentals"]
        .groupBy("client_id")
        .agg(
            F.sum("bill").alias("billed"),
            F.sum("total_mileage").alias("driven"),
            F.count("total_mileage").alias("drives"),
        )
        .join(_get_clients(lake), "client_id")
        .groupBy(decade.alias("age_group"))
        .agg(
            F.sum("billed").cast(TOTAL_TYPE).alias("revenue"),
            integer_quotient(F.sum("driven"), F.sum("drives")).alias("average_mileage"),
        )
        .orderBy("age_group")
    )


def popular_consumption(
    spark: SparkSession, source: Source, *, count: int = 7, low: int = 5, high: int = 15
) -> DataFrame:
    """Return manufacturers whose average consumption is between `low` and `high`.

    Only the `count` most rented (manufacturer, consumption) pairs are considered.
    """
    lake = open_lake(spark, source)
    return (
        _rentals_per_model(lake)
        .join(lake["car_models"], "model_id")
        .groupBy("manufacturer", "consumption")
        .agg(F.sum("rentals").alias("rentals"))
        .orderBy(desc("rentals"), "manufacturer", "consumption")
        .limit(count)
        .groupBy("manufacturer")
        .agg(decimal_mean(col("consumption")).alias("average_consumption"))
        .filter(col("average_consumption").between(low, high))
        .orderBy("manufacturer")
    )


def gender_split(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of each town's rentals made by men and by women.

    A gender with no rentals gets null rather than 0. Both percentages are null for towns with a null name.
    """
    lake = open_lake(spark, source)

    def rental_percentage(gender: str) -> Column:
        rental_count = F.sum(
            when((col("gender") == gender) & col("town").isNotNull(), col("count"))
        )
        return truncated_percent(rental_count, F.sum("count"))

    counts = (
        lake["rentals"]
        .join(_get_clients(lake), "client_id")
        .groupBy("town_id", "gender")
        .count()
    )
    return (
        lake["towns"]
        .withColumnRenamed("town_name", "town")
        .join(counts, "town_id", "left")
        .groupBy("town")
        .agg(
            rental_percentage("M").alias("male_percentage"),
            rental_percentage("F").alias("female_percentage"),
        )
    )


def _get_clients(lake: Lake) -> DataFrame:
    """Return customers keyed by `client_id`, dropping their home `town_id` to avoid a clash with the rental's."""
    return (
        lake["customers"].withColumnRenamed("customer_id", "client_id").drop("town_id")
    )


def _bills_on_expired_cards(lake: Lake) -> DataFrame:
    return (
        lake["rentals"]
        .filter(col("bill").isNotNull())
        .join(lake["towns"].withColumnRenamed("town_name", "town"), "town_id")
        .join(_get_clients(lake), "client_id")
        .filter(col("card_validity") < col("collection_date"))
        .select(
            "rental_id", "client_id", "first_name", "last_name", "email", "bill", "town"
        )
    )


def _class_scores(lake: Lake) -> DataFrame:
    vehicle_classes = (
        lake["vehicles"]
        .join(lake["car_models"], "model_id")
        .select("vehicle_id", "car_class")
    )
    return (
        lake["rentals"]
        .join(vehicle_classes, "vehicle_id")
        .groupBy("client_id", "car_class")
        .agg(F.count("car_class").alias("score"))
        .join(_get_clients(lake), "client_id")
        .select("client_id", "first_name", "last_name", "car_class", "score")
    )


def _rentals_per_model(lake: Lake) -> DataFrame:
    rentals_per_vehicle = (
        lake["rentals"]
        .groupBy("vehicle_id")
        .count()
        .join(lake["vehicles"], "vehicle_id")
    )
    return rentals_per_vehicle.groupBy("model_id").agg(F.sum("count").alias("rentals"))


REPORTS = (
    expired_card_bills,
    offices_per_town,
    model_popularity,
    preferred_class,
    cohort_revenue,
    popular_consumption,
    gender_split,
)
