"""Repair shop table definitions and load jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from opsmart.functions.text import placeholder_email
from opsmart.operators.constraints import Table, one_of
from opsmart.plans.database import LinkTable, build_database, database_outcomes
from opsmart.plans.loading import LoadSpec, load_rows
from opsmart.sources.lake import Lake, Source, open_lake
from opsmart.sources.schemas import JOB_STATUSES

CLIENTS = Table(
    "customers",
    "customer",
    "customer_id bigint, first_name string, last_name string, phone string",
    widths={"first_name": 50, "last_name": 50, "phone": 12},
)
MECHANICS = Table(
    "mechanics", "mechanic", "mechanic_id bigint, first_name string, last_name string"
)
APPLIANCES = Table(
    "appliances", "appliance", "model_id bigint, model_name string", unique="model_name"
)
VENDORS = Table(
    "vendors", "vendor", "vendor_id bigint, vendor_name string", unique="vendor_name"
)
SPARES = Table(
    "spares",
    "spare",
    """spare_id bigint, serial_number string, description string, price decimal(15,2), vendor_id bigint,
    stock_qty bigint""",
    checks=["price > 0", "stock_qty >= 0"],
    references={"vendor_id": "vendors"},
    defaults={"stock_qty": 0},
)
JOBS = Table(
    "repair_jobs",
    "job",
    """job_id bigint, model_id bigint, status string, client_id bigint, mechanic_id bigint, issue_date date,
    finish_date date""",
    checks=[one_of("status", JOB_STATUSES)],
    references={
        "model_id": "appliances",
        "client_id": "customers",
        "mechanic_id": "mechanics",
    },
    defaults={"status": "Pending"},
)
ORDERS = Table(
    "orders",
    "order",
    "order_id bigint, job_id bigint, issue_date date, delivered boolean",
    references={"job_id": "repair_jobs"},
    defaults={"delivered": False},
)

TABLES = (CLIENTS, MECHANICS, APPLIANCES, VENDORS, SPARES, JOBS, ORDERS)
LINKS = (
    LinkTable(
        "spares_needed",
        JOBS,
        "spares_needed",
        SPARES,
        "serial_number",
        checks=["quantity > 0"],
    ),
    LinkTable(
        "order_lines", ORDERS, None, SPARES, "serial_number", checks=["quantity > 0"]
    ),
)

# New spares are validated against narrower types than existing rows.
NEW_SPARES = replace(
    SPARES,
    columns="""spare_id bigint, serial_number string, description string, price decimal(8,2), vendor_id bigint,
    stock_qty int""",
    required=["serial_number"],
    widths={"serial_number": 50, "description": 255},
)


def create_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the nine repair shop tables with constraints enforced, and return each row's outcome."""
    version = build_database(
        open_lake(spark, source), output, "repair_create_database", TABLES, LINKS
    )
    return database_outcomes(version, TABLES, LINKS, "lines_loaded")


def load_spares(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append spares from `insert_spare` calls with new surrogate keys, and return each call's outcome."""
    lake = open_lake(spark, source)
    spec = LoadSpec(
        "insert_spare",
        NEW_SPARES,
        keys_after=lake.used_keys("assets"),
        taken=get_existing_asset_codes(lake),
    )
    [outcomes] = load_rows(lake, output, "repair_load_spares", spec)
    return outcomes.selectExpr(
        "seq", "outcome", "spare_id AS asset_id", "serial_number", "price", "stock_qty"
    )


def load_clients(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append imported clients as customers with new surrogate keys, and return each row's outcome.

    Clients are not deduplicated by name.
    """
    lake = open_lake(spark, source)
    email = placeholder_email(col("customer_id"))
    spec = LoadSpec(
        "insert_client",
        CLIENTS,
        keys_after=lake.used_keys("people"),
        derived={"email": email},
    )
    [outcomes] = load_rows(lake, output, "repair_load_clients", spec)
    return outcomes.selectExpr(
        "seq", "outcome", "customer_id AS person_id", "first_name", "last_name", "phone"
    )


def load_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append imported spare requirements and order lines, and return each row's outcome.

    A spare must be unique within a job or order, and quantity defaults to 1. Stock is not changed.
    """
    lake = open_lake(spark, source)
    specs = [
        _build_line_load_spec(lake, "insert_need", "spares_needed", JOBS),
        _build_line_load_spec(lake, "insert_order_line", "order_lines", ORDERS),
    ]
    requirement_outcomes, line_outcomes = (
        outcomes.withColumns({"kind": lit(spec.kind), "parent_id": col(spec.table.key)})
        for spec, outcomes in zip(
            specs, load_rows(lake, output, "repair_load_lines", *specs)
        )
    )
    columns = ["seq", "kind", "outcome", "parent_id", "serial_number", "quantity"]
    return requirement_outcomes.select(*columns).union(line_outcomes.select(*columns))


def get_existing_asset_codes(lake: Lake) -> DataFrame:
    """Return the codes of all assets, not just spares, for the uniqueness check on a new `serial_number`."""
    return lake["assets"].selectExpr("code AS serial_number")


def _build_line_load_spec(
    lake: Lake, kind: str, table_name: str, parent: Table
) -> LoadSpec:
    key_cols = [parent.key, "serial_number"]
    table = Table(
        table_name,
        "line",
        f"{parent.key} bigint, serial_number string, quantity int",
        required=key_cols,
        checks=["quantity > 0"],
        references={parent.key: parent.name, "serial_number": "spares"},
        defaults={"quantity": 1},
    )
    return LoadSpec(
        kind,
        table,
        taken=lake[table_name].select(*key_cols),
        parents={"spares": lake["spares"].select("serial_number")},
    )
