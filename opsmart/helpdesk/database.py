"""Helpdesk table definitions and the job that loads them."""

from pyspark.sql import DataFrame, SparkSession

from opsmart.operators.constraints import Table, one_of
from opsmart.plans.database import build_database, database_outcomes
from opsmart.sources import schemas
from opsmart.sources.lake import Source, open_lake

_PERSON_COLUMNS = (
    "first_name string, last_name string, gender string, birth_date date, age int"
)
_PERSON_CHECKS = (one_of("gender", schemas.GENDERS), "age >= 0")

STATUSES = Table(
    "statuses",
    "status",
    "status_id bigint, status_name string",
    required=["status_name"],
)
DEPARTMENTS = Table(
    "departments",
    "department",
    "department_id bigint, department_name string",
    required=["department_name"],
)
CATEGORIES = Table(
    "categories",
    "category",
    "category_id bigint, category_name string, department_id bigint",
    required=["category_name"],
    references={"department_id": "departments"},
)
EMPLOYEES = Table(
    "employees",
    "employee",
    f"employee_id bigint, {_PERSON_COLUMNS}, department_id bigint",
    required=["department_id"],
    checks=_PERSON_CHECKS,
    references={"department_id": "departments"},
)
USERS = Table(
    "customers",
    "customer",
    f"customer_id bigint, username string, {_PERSON_COLUMNS}, email string",
    required=["username"],
    checks=_PERSON_CHECKS,
    unique="username",
)
ISSUE_REPORTS = Table(
    "issue_reports",
    "report",
    schemas.TABLES["issue_reports"],
    references={
        "category_id": "categories",
        "status_id": "statuses",
        "user_id": "customers",
        "employee_id": "employees",
    },
)

TABLES = (STATUSES, DEPARTMENTS, CATEGORIES, EMPLOYEES, USERS, ISSUE_REPORTS)


def create_database(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build the six helpdesk tables, enforcing their constraints, and return each row's load outcome."""
    version = build_database(
        open_lake(spark, source), output, "helpdesk_create_database", TABLES
    )
    return database_outcomes(version, TABLES)
