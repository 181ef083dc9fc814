"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, expr
from pyspark.sql.classic.dataframe import DataFrame

from opsmart import Version
from opsmart.jobs import all_jobs, writes_output
from opsmart.operators.changes import update_from
from opsmart.operators.joins import join_skewed
from tests.support.ahead import run_ahead
from tests.support.spark import configured, get_physical_plan

JOBS = all_jobs()
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan(spark, sample_lake):
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": 2_000, **NO_BROADCAST_SETTINGS}
    ):
        yield lambda name: get_physical_plan(JOBS[name](spark, sample_lake))


@pytest.fixture(scope="module")
def written_plans(request, spark, dirty_lake):
    """Capture the physical plans of each write job's writes, checkpoints and result."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet
    original_checkpoint = DataFrame.checkpoint

    def record_plan(df):
        plans[df.sparkSession].append(get_physical_plan(df))

    def run_job(name):
        session = spark.newSession()
        with configured(session, NO_BROADCAST_SETTINGS):
            record_plan(JOBS[name](session, dirty_lake))
        return "\n".join(plans[session])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: record_plan(writer._df)
            or original_write(writer, path),
        )
        patch.setattr(
            DataFrame,
            "checkpoint",
            lambda df: record_plan(df) or original_checkpoint(df),
        )
        with run_ahead(request, run_job) as results:
            yield results


def assert_scalable(physical_plan):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|SinglePartition, REPARTITION|Coalesce 1",
        physical_plan,
    )
    # `contract` is allowed because it is vectorized over edge arrays and runs in every partition.
    assert all("contract" in node for node in re.findall("InArrow.*", physical_plan))
    # `_range` marks the tables that have one row per shuffle partition.
    assert all(
        "_range" in join for join in re.findall("BroadcastHashJoin.*", physical_plan)
    )
    unpartitioned_windows = re.findall(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", physical_plan
    )
    assert all("_range" in window for window in unpartitioned_windows)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if not writes_output(job)]
)
def test_query_plan_has_only_equi_joins_and_no_python_udfs_or_unbounded_broadcasts(
    plan, name
):
    physical_plan = plan(name)
    assert_scalable(physical_plan)
    assert "InArrow" not in physical_plan


# Script and publish jobs are excluded because they only chain the other jobs.
@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if writes_output(job) and not re.search("publish|script", name)
    ],
)
def test_all_write_job_plans_are_scalable(written_plans, name):
    assert_scalable(written_plans[name].result())


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("bakery.low_feedback", "LessThan(rate,5.00)"),
        ("repair.recent_spend", "GreaterThanOrEqual(issue_date,2017-04-02)"),
        ("helpdesk.closed_opened", "LessThan(open_date,2017-01-01T00:00)"),
        ("helpdesk.digit_usernames", "LessThanOrEqual(category_id,9)"),
        ("helpdesk.report_count", "EqualTo(kind,count_reports)"),
        ("airline.delayed_tickets", "EqualTo(status,Delayed)"),
        ("hotel.young_accounts", "GreaterThan(birth_date,1991-12-31)"),
        ("hotel.email_prefix", "StringStartsWith(email,e)"),
    ],
)
def test_predicate_is_pushed_down_to_scan(plan, name, condition):
    assert condition in " ".join(
        re.findall(r"PushedFilters: \[.*?\], ReadSchema", plan(name))
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("bakery.top_products", "recipe"),
        ("bakery.best_country", "description"),
        ("bakery.rating_label", "payload"),
        ("repair.finished_costs", "spares_needed"),
        ("hotel.trip_revenue", "guests"),
        ("hotel.itineraries", "luggage"),
        ("hotel.top_travellers", "luggage"),
    ],
)
def test_unused_column_is_pruned(plan, name, column):
    assert column not in " ".join(re.findall("ReadSchema: .*", plan(name)))


@pytest.mark.parametrize(
    "name",
    ["bakery.top_products", "airline.delayed_tickets", "airline.last_departures"],
)
def test_top_n_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


@pytest.mark.parametrize(
    "name", ["rental.find_vehicle", "rental.expired_card_bills", "hotel.top_travellers"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search("WindowGroupLimit.*Partial", plan(name))


def test_skewed_partition_is_split_even_when_joined_to_aggregate(spark):
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("try_mod(if(id % 3 = 0, 0, id), 1000)")
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, NO_BROADCAST_SETTINGS | skew_settings):
        joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_small_staged_change_set_does_not_shuffle_target_table(spark, tmp_path):
    target_df = spark.range(10**12).withColumn("value", col("id"))
    changes_df = (
        spark.range(3_000_000)
        .groupBy((col("id") % 3).alias("id"))
        .agg(count("*").alias("value"))
    )
    updated_df = update_from(
        target_df, Version(spark, tmp_path, "job").stage("changes", changes_df), "id"
    )
    assert "hashpartitioning" not in get_physical_plan(updated_df)
