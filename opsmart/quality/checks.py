"""Data quality checks, one per constraint type. Each returns all violations; an empty result is a pass."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, col, explode, lit, size

from opsmart.operators import violations
from opsmart.operators.constraints import one_of
from opsmart.sources.lake import Lake, Source, open_lake
from opsmart.sources.schemas import (
    FLIGHT_STATUSES,
    GENDERS,
    JOB_STATUSES,
    TABLES_WITH_DUPLICATES,
    SEAT_CLASSES,
)

# Arrays whose elements are keyed by the owner's key plus a string. Maps the owner table to that string's path.
LIST_KEYS = {
    "products": "ingredients",
    "repair_jobs": "spares_needed.serial_number",
    "trips": "guests.email",
}

UNIQUE_COLUMNS = {
    "product.name": ("products", "product_name"),
    "customer.username": ("customers", "username"),
    "country.name": ("countries", "country_name"),
    "distributor.name": ("distributors", "distributor_name"),
    "vendor.name": ("vendors", "vendor_name"),
    "appliance.name": ("appliances", "model_name"),
}

REFERENCES = {
    "feedbacks": {"product_id": "products", "customer_id": "customers"},
    "repair_jobs": {"client_id": "customers", "mechanic_id": "mechanics"},
    "repair_orders": {"job_id": "repair_jobs"},
    "rentals": {
        "client_id": "customers",
        "vehicle_id": "vehicles",
        "return_office_id": "offices",
    },
    "issue_reports": {
        "category_id": "categories",
        "user_id": "customers",
        "employee_id": "employees",
    },
    "tickets": {"customer_id": "customers", "flight_id": "flights"},
    "trips": {"room_id": "rooms"},
}

# Keyed by (table, kind).
REQUIRED_COLUMNS = {
    ("people", "customer"): ("first_name", "last_name", "birth_date", "username"),
    ("people", "employee"): ("department_id",),
    ("assets", "hotel"): ("name", "town_id"),
    ("assets", "room"): ("price", "room_type", "beds"),
    ("assets", "office"): ("town_id",),
    ("assets", "vehicle"): ("model_id", "site_id"),
}

ROW_RULES = {
    "people": {"gender": one_of("gender", GENDERS), "age": "age >= 0"},
    "assets": {
        "price": "CASE kind WHEN 'product' THEN price >= 0 WHEN 'spare' THEN price > 0 END",
        "stock_qty": "stock_qty >= 0",
    },
    "feedbacks": {"rate": "rate BETWEEN 0 AND 10"},
    "repair_jobs": {
        "status": one_of("status", JOB_STATUSES),
        "quantity": "array_min(spares_needed.quantity) > 0",
    },
    "rentals": {"total_mileage": "total_mileage >= 0"},
    "flights": {"status": one_of("status", FLIGHT_STATUSES)},
    "tickets": {"seat_class": one_of("seat_class", SEAT_CLASSES)},
    "trips": {
        "book_date": "book_date < arrival_date",
        "arrival_date": "arrival_date < return_date",
        "luggage": "array_min(guests.luggage) >= 0",
    },
}
ORDER_LINE_RULES = {"quantity": "quantity > 0"}

# Keyed by (table, kind); None matches all rows. Limits are code points for strings, integer digits for prices.
WIDTHS = {
    ("people", None): {
        "first_name": 25,
        "middle_name": 20,
        "last_name": 25,
        "phone": 10,
    },
    ("assets", "product"): {"name": 25, "description": 250},
    ("assets", "spare"): {"price": 6},
    ("feedbacks", None): {"description": 255},
    ("repair_jobs", None): {"status": 11},
    ("issue_reports", None): {"description": 200},
    ("tickets", None): {"seat": 5},
}


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary keys that are duplicated or contain a null, in both tables and array columns."""
    lake = open_lake(spark, source)
    key_dfs = [
        lake[table].selectExpr(
            f"'{table}' AS source", f"{_get_key_column(lake, table)} AS key_id"
        )
        for table in TABLES_WITH_DUPLICATES
    ]
    entry_dfs = [
        lake["order_lines"].selectExpr(
            "'order_lines' source", "order_id key_id", "serial_number key_code"
        )
    ]
    for table, path in LIST_KEYS.items():
        # Each owner has one row, so violations can be detected within its array; valid arrays are never shuffled.
        invalid_df = lake[table].filter(
            size(array_distinct(array_compact(path))) < size(path)
        )
        label = lit(path.partition(".")[0]).alias("source")
        owner_key = col(_get_key_column(lake, table)).alias("key_id")
        entry_dfs.append(
            invalid_df.select(label, owner_key, explode(path).alias("key_code"))
        )
    array_violations_df = violations.find_primary_key_violations(
        _union(entry_dfs), ["source", "key_id", "key_code"]
    )
    table_violations_df = violations.find_primary_key_violations(
        _union(key_dfs), ["source", "key_id"]
    )
    return array_violations_df.unionByName(
        table_violations_df, allowMissingColumns=True
    )


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate values in unique columns among rows of the same kind. Nulls are treated as equal."""
    lake = open_lake(spark, source)
    return _union(
        _add_labels(
            violations.find_duplicate_values(
                lake[table], _get_key_column(lake, table), column
            ),
            rule=rule,
        )
        for rule, (table, column) in UNIQUE_COLUMNS.items()
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys with no matching parent row. Nulls pass, and violations do not cascade."""
    lake, violation_dfs = open_lake(spark, source), []
    for table, references in REFERENCES.items():
        parents = {column: lake[parent] for column, parent in references.items()}
        orphans_df = violations.find_foreign_key_violations(
            _get_rows(lake, table), _get_key_column(lake, table), parents
        )
        violation_dfs.append(_add_labels(orphans_df, table_name=table))
    guests_df = lake["trips"].select("trip_id", explode("guests.email").alias("email"))
    for table, array_col, entries_df, join_key, parent in (
        (
            "repair_orders",
            "order_lines",
            lake["order_lines"],
            "serial_number",
            "spares",
        ),
        ("trips", "guests", guests_df, "email", "customers"),
    ):
        keys_df = entries_df.selectExpr(
            f"{_get_key_column(lake, table)} AS row_id", f"{join_key} AS missing"
        )
        orphans_df = violations.find_orphans(
            keys_df, lake[parent].selectExpr(f"{join_key} AS missing"), ["missing"]
        )
        violation_dfs.append(
            _add_labels(orphans_df, table_name=table, column_name=array_col)
        )
    return (
        _union(violation_dfs)
        .select("table_name", "column_name", "row_id", "missing")
        .distinct()
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Empty strings and unmatched foreign keys are non-null, so they pass."""
    lake = open_lake(spark, source)
    return _union(
        _add_labels(
            violations.find_missing_values(
                _get_rows(lake, table, kind), _get_key_column(lake, table), columns
            ),
            entity=kind,
        )
        for (table, kind), columns in REQUIRED_COLUMNS.items()
    )


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows that violate a rule on allowed values, ranges or date ordering."""
    lake = open_lake(spark, source)
    line_violations_df = violations.find_rule_violations(
        lake["order_lines"], "order_id", ORDER_LINE_RULES
    ).distinct()
    row_violation_dfs = (
        _label_table_violations(
            table,
            violations.find_rule_violations(
                lake[table], _get_key_column(lake, table), rules
            ),
        )
        for table, rules in ROW_RULES.items()
    )
    return _union(
        [
            *row_violation_dfs,
            _label_table_violations("repair_orders", line_violations_df),
        ]
    )


def check_type_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that exceed their column's declared length or precision."""
    lake = open_lake(spark, source)
    return _union(
        _label_table_violations(
            table,
            violations.find_oversized_values(
                _get_rows(lake, table, kind), _get_key_column(lake, table), limits
            ),
        )
        for (table, kind), limits in WIDTHS.items()
    )


def _get_key_column(lake: Lake, table: str) -> str:
    return lake[table].columns[0]


def _get_rows(lake: Lake, table: str, kind: str | None = None) -> DataFrame:
    """Read a table, optionally filtered by `kind`. Orders exclude their lines, which are checked separately."""
    df = lake["orders" if table == "repair_orders" else table]
    return df if kind is None else df.filter(col("kind") == kind)


def _add_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")


def _label_table_violations(table: str, violations_df: DataFrame) -> DataFrame:
    return _add_labels(
        violations_df.distinct() if table in TABLES_WITH_DUPLICATES else violations_df,
        table_name=table,
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
