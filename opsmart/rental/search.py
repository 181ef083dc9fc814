"""Batch processing of vehicle searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, when

from opsmart.functions.text import concat_text
from opsmart.operators.joins import join_skewed
from opsmart.operators.ranking import top_n_per_group
from opsmart.sources.lake import Source, open_lake

# Messages returned when a search has no match.
UNKNOWN_TOWN = "Invalid Town"
NO_VEHICLE = "NO SUCH VEHICLE FOUND"


def find_vehicle(spark: SparkSession, source: Source) -> DataFrame:
    """Match each `find_vehicle` call to an office in the requested town and a model with the exact seat count.

    If several offices match, the first by name is used. Offers are deduplicated per town and seat count
    before the join, so each call joins to at most one row regardless of how many vehicles match.
    """
    lake = open_lake(spark, source)
    normalized_name = lower("town_name").alias("name")
    towns = (
        lake["towns"].groupBy(normalized_name).agg(F.min("town_id").alias("town_id"))
    )
    fleet = (
        lake["vehicles"]
        .join(lake["car_models"], "model_id")
        .join(lake["offices"], "office_id")
    )
    offers = top_n_per_group(
        fleet, ["town_id", "seats"], ["office_name", "vehicle_id"]
    ).select(
        "town_id",
        "seats",
        concat_text(col("office_name"), " - ", col("model_name")).alias("offer"),
    )
    calls = join_skewed(
        lake.calls("find_vehicle").select("seq", normalized_name, "seats"),
        towns,
        ["name"],
    )
    error_message = when(col("town_id").isNull(), UNKNOWN_TOWN).otherwise(NO_VEHICLE)
    calls_with_offers = join_skewed(calls, offers, ["town_id", "seats"])
    return calls_with_offers.select(
        "seq", coalesce("offer", error_message).alias("answer")
    )
