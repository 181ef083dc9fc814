"""Car rental table definitions and the jobs that load them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from opsmart.operators.constraints import Table, one_of
from opsmart.plans.database import build_database, database_outcomes
from opsmart.plans.loading import LoadSpec, load_rows
from opsmart.sources import schemas
from opsmart.sources.lake import Source, open_lake

TOWNS = Table("towns", "town", "town_id bigint, town_name string")
CAR_MODELS = Table(
    "car_models",
    "car_model",
    """model_id bigint, manufacturer string, model_name string, seats int, car_class string,
    consumption decimal(14,2)""",
    required=["manufacturer", "model_name"],
    checks=["seats >= 0"],
)
CLIENTS = Table(
    "customers",
    "customer",
    """customer_id bigint, first_name string, last_name string, gender string, birth_date date,
    card_validity timestamp_ntz, email string""",
    required=["first_name", "last_name"],
    checks=[one_of("gender", schemas.GENDERS)],
)
OFFICES = Table(
    "offices",
    "office",
    "office_id bigint, office_name string, parking_places int, town_id bigint",
    required=["town_id"],
    checks=["parking_places >= 0"],
    references={"town_id": "towns"},
)
VEHICLES = Table(
    "vehicles",
    "vehicle",
    "vehicle_id bigint, model_id bigint, office_id bigint, mileage bigint",
    required=["model_id", "office_id"],
    checks=["mileage >= 0"],
    references={"model_id": "car_models", "office_id": "offices"},
)
RENTALS = Table(
    "rentals",
    "rental",
    schemas.TABLES["rentals"],
    required=[
        "client_id",
        "town_id",
        "vehicle_id",
        "collection_date",
        "collection_office_id",
        "return_date",
    ],
    checks=["total_mileage >= 0"],
    references={
        "client_id": "customers",
        "town_id": "towns",
        "vehicle_id": "vehicles",
        "collection_office_id": "offices",
        "return_office_id": "offices",
    },
)

TABLES = (TOWNS, CAR_MODELS, CLIENTS, OFFICES, VEHICLES, RENTALS)

# Imported models also include `production_year`, the start of production. Despite its name, it is a timestamp.
NEW_CAR_MODELS = replace(
    CAR_MODELS,
    columns="""model_id bigint, manufacturer string, model_name string, production_year timestamp_ntz, seats int,
    car_class string, consumption decimal(14,2)""",
    widths={"manufacturer": 50, "model_name": 50, "car_class": 10},
    sent_as={"model_name": "name"},
)


def create_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the six car rental tables, enforcing their constraints, and return each row's outcome."""
    version = build_database(
        open_lake(spark, source), output, "rental_create_database", TABLES
    )
    return database_outcomes(version, TABLES)


def load_rentals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append rentals from `insert_rental` calls with generated keys and return each call's outcome."""
    lake = open_lake(spark, source)
    spec = LoadSpec("insert_rental", RENTALS, keys_after=lake.used_keys("rentals"))
    [outcomes_df] = load_rows(lake, output, "rental_load_rentals", spec)
    return outcomes_df.select(
        "seq", "outcome", "rental_id", "collection_date", "return_date", "bill"
    )


def load_models(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append imported car models with generated keys, without deduplicating, and return each row's outcome."""
    lake = open_lake(spark, source)
    spec = LoadSpec(
        "insert_car_model", NEW_CAR_MODELS, keys_after=lake.used_keys("lookups")
    )
    [outcomes_df] = load_rows(lake, output, "rental_load_models", spec)
    return outcomes_df.select(
        "seq", "outcome", *NEW_CAR_MODELS.schema.names
    ).withColumnsRenamed(NEW_CAR_MODELS.sent_as)
