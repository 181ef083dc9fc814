"""Export tables to downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from opsmart.operators.changes import conform_to_schema
from opsmart.rental.database import RENTALS
from opsmart.sources.lake import Source, open_lake


def read_table(
    spark: SparkSession, source: Source, *, name: str = "customers"
) -> DataFrame:
    """Read a full table or entity from the lake by name, using its declared schema."""
    return open_lake(spark, source)[name]


def archive_rentals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Archive rentals with their declared schema, partitioned by year to allow partition pruning."""
    lake = open_lake(spark, source)
    version = lake.next_version(output, "archive_rentals")
    if not version.committed:
        rentals = conform_to_schema(lake["rentals"], RENTALS.schema).withColumn(
            "year", year("collection_date")
        )
        version.stage(
            "archive", rentals.hint("rebalance", "year"), partition_by=["year"]
        )
        version.commit()
    return version.read("archive")
