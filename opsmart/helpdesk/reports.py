"""Helpdesk reports. Issues are heavily skewed by category, so they are aggregated before joining."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_format,
    dayofyear,
    desc,
    lit,
    when,
)

from opsmart.functions.dates import days_between, in_year
from opsmart.functions.numbers import (
    rounded_percent,
    zero_if_null,
    truncated_percent,
    integer_quotient,
)
from opsmart.functions.text import (
    leading_digit,
    short_name,
    concat_text,
    trailing_digit,
)
from opsmart.sources.lake import Lake, Source, open_lake

# Statuses of unresolved issues.
WAITING, IN_PROGRESS = "waiting", "in progress"


def assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return assigned issues with their employee, ordered by employee and open date."""
    lake = open_lake(spark, source)
    formatted_date = date_format(col("open_date").cast("date"), "yyyy-MM-dd")
    return (
        lake["issue_reports"]
        .join(lake["employees"], "employee_id")
        .orderBy("employee_id", "open_date", "report_id")
        .select(
            "report_id",
            "first_name",
            "last_name",
            "description",
            formatted_date.alias("open_date"),
        )
    )


def category_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues per category, highest count first. Categories with the same name are combined."""
    lake = open_lake(spark, source)
    return (
        _issues_per_category(lake)
        .join(lake["categories"], "category_id")
        .groupBy("category_name")
        .agg(F.sum("issues").alias("reports_numbers"))
        .orderBy(desc("reports_numbers"), "category_name")
    )


def category_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees in each category's department, summing over categories with the same name."""
    lake = open_lake(spark, source)
    return (
        lake["employees"]
        .groupBy("department_id")
        .count()
        .join(department_categories(lake), "department_id")
        .groupBy("category_name")
        .agg(F.sum("count").alias("employees_number"))
        .orderBy("category_name")
    )


def employee_load(spark: SparkSession, source: Source) -> DataFrame:
    """Count issues per employee, including those with none. Employees with the same name are combined."""
    lake = open_lake(spark, source)
    return (
        lake["employees"]
        .join(
            lake["issue_reports"].groupBy("employee_id").count(), "employee_id", "left"
        )
        .groupBy("first_name", "last_name")
        .agg(zero_if_null(F.sum("count")).alias("users_number"))
        .select(short_name().alias("name"), "users_number")
        .orderBy(desc("users_number"), "name")
    )


def birthday_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return categories in which a user opened an issue on their birthday.

    Dates are matched by day of year, so leap and non-leap years are off by one day after February.
    """
    lake = open_lake(spark, source)
    birthdays = lake["customers"].select(
        col("customer_id").alias("user_id"), dayofyear("birth_date").alias("day")
    )
    birthday_category_ids = (
        lake["issue_reports"]
        .withColumn("day", dayofyear("open_date"))
        .join(birthdays, ["user_id", "day"], "left_semi")
        .select("category_id")
        .distinct()
    )
    return (
        lake["categories"]
        .join(birthday_category_ids, "category_id")
        .select("category_id", col("category_name").alias("name"))
        .orderBy("name", "category_id")
    )


def digit_usernames(spark: SparkSession, source: Source) -> DataFrame:
    """Return users whose username starts or ends with a digit matching the category ID of one of their issues."""
    lake = open_lake(spark, source)
    # collect_set is bounded to ten digits per user.
    user_category_digits = (
        lake["issue_reports"]
        .filter(col("category_id").between(0, 9))
        .join(lake["categories"], "category_id", "left_semi")
        .groupBy("user_id")
        .agg(collect_set(col("category_id").cast("int")).alias("digits"))
    )
    username_digits = array(
        leading_digit(col("username")), trailing_digit(col("username"))
    )
    return (
        lake["customers"]
        .join(user_category_digits, col("customer_id") == col("user_id"))
        .filter(arrays_overlap("digits", username_digits))
        .select("user_id", "username")
        .orderBy("username", "user_id")
    )


def closed_opened(
    spark: SparkSession, source: Source, *, year: int = 2016
) -> DataFrame:
    """Count each employee's issues closed and opened in `year`, formatted as '<closed>/<opened>'."""
    lake = open_lake(spark, source)
    closed_in_year = in_year(col("close_date"), year)
    opened_in_year = in_year(col("open_date"), year)
    return (
        lake["issue_reports"]
        .filter(closed_in_year | opened_in_year)
        .groupBy("employee_id")
        .agg(
            concat_text(count_if(closed_in_year), "/", count_if(opened_in_year)).alias(
                "closed_open_reports"
            )
        )
        .join(lake["employees"], "employee_id")
        .select("employee_id", short_name().alias("name"), "closed_open_reports")
        .orderBy("name", "employee_id")
    )


def close_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each department's average time to close an issue in whole days, or 'no info' if none are closed."""
    lake = open_lake(spark, source)
    days_to_close = days_between(col("open_date"), col("close_date"))
    avg_days = integer_quotient(F.sum("days"), F.sum("closed"))
    return (
        lake["issue_reports"]
        .groupBy("category_id")
        .agg(F.sum(days_to_close).alias("days"), count(days_to_close).alias("closed"))
        .join(department_categories(lake), "category_id")
        .groupBy("department_name")
        .agg(
            coalesce(avg_days.cast("string"), lit("no info")).alias("average_duration")
        )
        .orderBy("department_name")
    )


def category_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's rounded percentage of its department's issues, excluding shares below 1%.

    Departments with the same name are combined only if their issue totals also match.
    """
    lake = open_lake(spark, source)
    issues, total = col("issues"), col("total")
    return (
        _issues_per_category(lake)
        .join(department_categories(lake), "category_id")
        .withColumn("total", F.sum(issues).over(Window.partitionBy("department_id")))
        .groupBy("department_name", "category_name", "total")
        .agg(F.sum(issues).alias("issues"))
        .filter(truncated_percent(issues, total) >= 1)
        .select(
            "department_name",
            "category_name",
            rounded_percent(issues, total).alias("percentage"),
        )
        .orderBy("department_name", "category_name", "percentage")
    )


def main_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count waiting or in-progress issues per category and report the more frequent of the two statuses."""
    lake = open_lake(spark, source)
    count_diff = F.sum(
        when(col("status_name") == WAITING, col("count")).otherwise(-col("count"))
    )
    majority_status = (
        when(count_diff > 0, WAITING)
        .when(count_diff < 0, IN_PROGRESS)
        .otherwise("equal")
    )
    return (
        lake["issue_reports"]
        .groupBy("category_id", "status_id")
        .count()
        .join(
            lake["statuses"].filter(col("status_name").isin(WAITING, IN_PROGRESS)),
            "status_id",
        )
        .join(lake["categories"], "category_id")
        .groupBy("category_name")
        .agg(
            F.sum("count").alias("reports_number"), majority_status.alias("main_status")
        )
        .orderBy("category_name")
    )


def department_categories(lake: Lake) -> DataFrame:
    """Join categories to their departments, dropping unmatched categories."""
    return lake["categories"].join(lake["departments"], "department_id")


def _issues_per_category(lake: Lake) -> DataFrame:
    return lake["issue_reports"].groupBy("category_id").agg(count("*").alias("issues"))


REPORTS = (
    assignments,
    category_volume,
    category_staff,
    employee_load,
    birthday_categories,
    digit_usernames,
    closed_opened,
    close_time,
    category_share,
    main_status,
)
