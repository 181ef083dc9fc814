"""Tests comparing approximate aggregates with exact results and predictions with holdout data."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from opsmart import Lake
from opsmart.bakery.predictions import predict_rates
from opsmart.helpdesk.workload import close_time_percentiles, users_served_approx
from opsmart.repair.predictions import predict_service_days
from tests.support.lakes import run_sql
from tests.support.spark import to_multiset, to_tuples

USABLE_FEEDBACK_SQL = """
    SELECT DISTINCT feedback_id, product_id, customer_id, rate FROM feedbacks
    WHERE product_id IS NOT NULL AND customer_id IS NOT NULL AND rate BETWEEN 0 AND 10"""
JOB_DAYS_SQL = """
    SELECT job_id, finish_date, if(finish_date >= issue_date, finish_date - issue_date, NULL) AS days
    FROM repair_jobs"""


@pytest.fixture(params=["large_sample_lake", "dirty_lake", "empty_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def test_approx_user_counts_are_within_five_percent(spark, lake):
    query = """
        SELECT category_id, count(*), count(DISTINCT user_id) FROM issue_reports
        SEMI JOIN lookups ON lookup_id = category_id AND kind = 'category' GROUP BY ALL ORDER BY ALL"""
    exact = to_tuples(run_sql(lake, query))
    estimated = sorted(to_tuples(users_served_approx(spark, lake)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_approx_percentiles_are_observed_durations_within_one_percent_rank_error(
    spark, lake
):
    query = """
        SELECT department.lookup_id, list_sort(list((epoch_us(close_date) - epoch_us(open_date)) // 1000000))
        FROM issue_reports
        JOIN lookups category ON category.lookup_id = category_id AND category.kind = 'category'
        JOIN lookups department ON department.lookup_id = category.parent_id AND department.kind = 'department'
        WHERE close_date IS NOT NULL GROUP BY ALL"""
    durations = dict(to_tuples(run_sql(lake, query)))
    estimated = to_tuples(close_time_percentiles(spark, lake))
    assert {row[0]: row[1] for row in estimated} == {
        department: len(values) for department, values in durations.items()
    }
    for department, closed_count, median, p90 in estimated:
        assert median <= p90
        for quantile, value in ((0.5, median), (0.9, p90)):
            ranks = [
                rank
                for rank, duration in enumerate(durations[department], start=1)
                if duration == value
            ]
            assert (
                min(abs(rank - quantile * closed_count) for rank in ranks)
                <= 1 + closed_count / 100
            )


def test_all_holdout_feedback_gets_a_predicted_rate_in_range(spark, any_lake):
    predictions_df = predict_rates(spark, any_lake)
    assert to_multiset(predictions_df.drop("predicted_rate")) == to_multiset(
        run_sql(any_lake, f"{USABLE_FEEDBACK_SQL} AND feedback_id % 5 = 0")
    )
    assert all(0 <= row[-1] <= 10 for row in to_tuples(predictions_df))


def test_all_open_and_holdout_jobs_get_a_finite_prediction(spark, any_lake):
    expected_sql = f"SELECT job_id, days FROM ({JOB_DAYS_SQL}) WHERE finish_date IS NULL OR (days IS NOT NULL AND job_id % 5 = 0)"
    predictions_df = predict_service_days(spark, any_lake)
    assert to_multiset(predictions_df.drop("predicted_days")) == to_multiset(
        run_sql(any_lake, expected_sql)
    )
    assert all(0 <= row[-1] < math.inf for row in to_tuples(predictions_df))


@pytest.mark.parametrize("lake", ["sample_lake", "large_sample_lake"], indirect=True)
def test_predicted_rates_outperform_mean_baseline(spark, lake):
    [(mean,)] = to_tuples(
        run_sql(
            lake,
            f"SELECT avg(rate) FROM ({USABLE_FEEDBACK_SQL} AND feedback_id % 5 <> 0)",
        )
    )
    actual, predicted = np.array(
        to_tuples(predict_rates(spark, lake).select("rate", "predicted_rate")), float
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(actual - mean)


@pytest.mark.parametrize("lake", ["sample_lake", "large_sample_lake"], indirect=True)
def test_predicted_days_outperform_mean_baseline(spark, lake):
    [(mean,)] = to_tuples(
        run_sql(lake, f"SELECT avg(days) FROM ({JOB_DAYS_SQL}) WHERE job_id % 5 <> 0")
    )
    _, actual, predicted = np.array(
        to_tuples(predict_service_days(spark, lake).dropna())
    ).T
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - mean).mean()


@pytest.mark.parametrize(
    ("job", "table", "column", "tampered"),
    [
        (
            predict_rates,
            "feedbacks",
            "rate",
            "if(feedback_id % 5 = 0, 10 - rate, rate)",
        ),
        (
            predict_service_days,
            "repair_jobs",
            "finish_date",
            "if(job_id % 5 = 0 AND finish_date >= issue_date, finish_date + 50, finish_date)",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_lake, job, table, column, tampered
):
    source_df = Lake(spark, sample_lake)[table]
    original_predictions, tampered_predictions = (
        {row[0]: row[-1] for row in to_tuples(job(spark, {table: input_df}))}
        for input_df in (source_df, source_df.withColumn(column, expr(tampered)))
    )
    assert tampered_predictions == pytest.approx(original_predictions)


def test_predicted_rate_falls_back_to_default_without_training_data(spark, make_lake):
    lake = make_lake(
        feedbacks=[
            {"feedback_id": -5, "product_id": 1, "customer_id": 1, "rate": Decimal(9)}
        ]
    )
    assert to_tuples(predict_rates(spark, lake)) == [(-5, 1, 1, Decimal(9), 5.0)]
