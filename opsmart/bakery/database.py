"""Bakery table definitions and the jobs that load them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from opsmart.bakery.ratings import HIGHEST_RATE, LOWEST_RATE
from opsmart.functions.text import placeholder_email
from opsmart.operators.constraints import Table, one_of
from opsmart.plans.database import LinkTable, build_database, database_outcomes
from opsmart.plans.loading import LoadSpec, load_rows
from opsmart.sources.lake import Source, open_lake
from opsmart.sources.schemas import GENDERS

COUNTRIES = Table(
    "countries",
    "country",
    "country_id bigint, country_name string",
    unique="country_name",
)
DISTRIBUTORS = Table(
    "distributors",
    "distributor",
    "distributor_id bigint, distributor_name string, country_id bigint",
    references={"country_id": "countries"},
    unique="distributor_name",
)
INGREDIENTS = Table(
    "ingredients",
    "ingredient",
    "ingredient_id bigint, ingredient_code string, ingredient_name string, distributor_id bigint",
    references={"distributor_id": "distributors"},
)
PRODUCTS = Table(
    "products",
    "product",
    "product_id bigint, product_name string, description string, recipe string, price decimal(19,4)",
    checks=["price >= 0"],
    unique="product_name",
)
CUSTOMERS = Table(
    "customers",
    "customer",
    """customer_id bigint, first_name string, last_name string, gender string, age int, phone string,
    country_id bigint""",
    checks=[one_of("gender", GENDERS), "age >= 0"],
    references={"country_id": "countries"},
    widths={"first_name": 25, "last_name": 25, "gender": 1, "phone": 10},
)
FEEDBACKS = Table(
    "feedbacks",
    "feedback",
    "feedback_id bigint, product_id bigint, customer_id bigint, rate decimal(4,2), description string",
    checks=[f"rate BETWEEN {LOWEST_RATE} AND {HIGHEST_RATE}"],
    references={"product_id": "products", "customer_id": "customers"},
    repeats=True,
)

TABLES = (COUNTRIES, DISTRIBUTORS, INGREDIENTS, PRODUCTS, CUSTOMERS, FEEDBACKS)
LINKS = (
    LinkTable(
        "product_ingredients", PRODUCTS, "ingredients", INGREDIENTS, "ingredient_code"
    ),
)

# Imported distributors have more columns than those already in the lake.
NEW_DISTRIBUTORS = replace(
    DISTRIBUTORS,
    columns="distributor_id bigint, distributor_name string, country_id bigint, address_text string, summary string",
    widths={"distributor_name": 25, "address_text": 30, "summary": 200},
    sent_as={"distributor_name": "name"},
)


def create_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the seven bakery tables, enforcing their constraints, and return each row's load outcome."""
    version = build_database(
        open_lake(spark, source), output, "bakery_create_database", TABLES, LINKS
    )
    return database_outcomes(version, TABLES, LINKS, "links_loaded")


def load_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append customers from `insert_customer` calls with new surrogate keys, and return each call's outcome."""
    lake = open_lake(spark, source)
    email = placeholder_email(col("customer_id"))
    spec = LoadSpec(
        "insert_customer",
        CUSTOMERS,
        keys_after=lake.used_keys("people"),
        derived={"email": email},
    )
    [outcomes] = load_rows(lake, output, "bakery_load_customers", spec)
    return outcomes.selectExpr(
        "seq", "outcome", "customer_id AS person_id", "first_name", "age", "phone"
    )


def load_distributors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append imported distributors with new surrogate keys, skipping duplicate names, and return each outcome."""
    lake = open_lake(spark, source)
    existing_names = lake["distributors"].select("distributor_name")
    spec = LoadSpec(
        "insert_distributor",
        NEW_DISTRIBUTORS,
        keys_after=lake.used_keys("lookups"),
        taken=existing_names,
    )
    [outcomes] = load_rows(lake, output, "bakery_load_distributors", spec)
    result = outcomes.select("seq", "outcome", *NEW_DISTRIBUTORS.schema.names)
    return result.withColumnsRenamed(NEW_DISTRIBUTORS.sent_as)
