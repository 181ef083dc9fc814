"""Room, hotel and town joins shared by the hotel jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from opsmart.functions.numbers import zero_if_null
from opsmart.sources.lake import Lake


def hotel_rooms(lake: Lake, how: str = "inner") -> DataFrame:
    """Join rooms to their hotels."""
    return lake["rooms"].drop("code").join(lake["hotels"].drop("code"), "hotel_id", how)


def located_rooms(lake: Lake) -> DataFrame:
    """Join rooms to their hotels and towns, dropping unmatched rooms."""
    return hotel_rooms(lake).join(lake["towns"], "town_id")


def booking_price() -> Column:
    """Return the price per booking for a `hotel_rooms` row, regardless of stay length or guest count."""
    return zero_if_null("base_rate") + col("price")
