"""Tests for versioned outputs: atomic commits, idempotent reruns, and lake overlays for downstream jobs."""

import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from opsmart import Lake, Version
from opsmart.bakery.changes import add_distributors
from opsmart.bakery.database import load_customers
from opsmart.hotel.changes import raise_prices
from opsmart.jobs import all_jobs, writes_output
from opsmart.quality.checks import check_not_null
from opsmart.repair.changes import receive_deliveries
from opsmart.sources.files import Folder
from opsmart.sources.scratch import scratch_table, shared_folder
from tests.support.ahead import run_ahead
from tests.support.lakes import asset, call, lookup, person, spares
from tests.support.spark import to_multiset, to_tuples

# Restarts of multi-step jobs are covered by the publishing tests.
WRITER_JOBS = [
    name
    for name, job in all_jobs().items()
    if writes_output(job) and not re.search("publish|script", name)
]


def get_parquet_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_commit_is_atomic_when_a_table_write_fails(spark, tmp_path):
    failing_df = spark.range(1).select(raise_error("stop").cast("int").alias("never"))
    with pytest.raises(Exception, match="stop"):
        Version(spark, tmp_path, "job").commit(
            results={"good": spark.range(3), "bad": failing_df}
        )
    assert not Version(spark, tmp_path).committed

    Version(spark, tmp_path, "job").commit(results={"good": spark.range(2)})
    assert to_multiset(Version(spark, tmp_path).read("good")) == to_multiset(
        [(0,), (1,)]
    )


def test_only_one_concurrent_run_commits(spark, tmp_path):
    first_writer = Version(spark, tmp_path, "job")
    second_writer = Version(spark, tmp_path, "job")
    first_writer.commit(results={"rows": spark.range(1)})
    with pytest.raises(OSError):
        second_writer.commit(results={"rows": spark.range(2)})
    assert Version(spark, tmp_path).read("rows").count() == 1


def test_rerun_rejects_different_parameters_or_input(
    spark, dirty_lake, empty_lake, tmp_path
):
    raise_prices(spark, dirty_lake, tmp_path)
    raise_prices(spark, f"file://{dirty_lake}/", tmp_path)
    with pytest.raises(ValueError, match="holds"):
        raise_prices(spark, dirty_lake, tmp_path, factor=Decimal(2))
    for other_lake in (empty_lake, Lake(spark, dirty_lake).after(tmp_path)):
        with pytest.raises(ValueError, match="holds"):
            raise_prices(spark, other_lake, tmp_path)


def test_overlay_rejects_outputs_with_divergent_lineage(spark, dirty_lake, tmp_path):
    for output_name in ("a", "b"):
        raise_prices(spark, dirty_lake, tmp_path / output_name)
    with pytest.raises(ValueError, match="not made on top of"):
        Lake(spark, dirty_lake).after(tmp_path / "a").after(tmp_path / "b")


def test_overlay_rejects_uncommitted_output(spark, dirty_lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lake(spark, dirty_lake).after(tmp_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_job_output_defaults_to_checkpoint_dir(spark, dirty_lake):
    files = raise_prices(spark, dirty_lake).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.fixture(scope="module")
def two_runs(request, spark, dirty_lake, tmp_path_factory):
    """Run each job twice, recording its result and the input and output Parquet mtimes after each run."""
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(name):
        return (
            to_multiset(all_jobs()[name](spark, dirty_lake, output_root / name)),
            get_parquet_mtimes(dirty_lake),
            get_parquet_mtimes(output_root / name),
        )

    input_mtimes = get_parquet_mtimes(dirty_lake)
    with run_ahead(
        request, lambda name: (input_mtimes, run_job(name), run_job(name))
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", WRITER_JOBS)
def test_rerun_returns_same_result_without_writing(two_runs, name):
    input_mtimes, (first_result, _, output_mtimes), second_run = two_runs[name].result()
    assert output_mtimes and second_run == (first_result, input_mtimes, output_mtimes)


def test_retry_after_failed_commit_raises_prices_once(
    spark, make_lake, tmp_path, monkeypatch
):
    lake = make_lake(
        assets=[asset("room", 1, site_id=5, price=Decimal("10.25"), beds=2)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "rename", lambda *_: 1 / 0)
        raise_prices(spark, lake, tmp_path)
    assert to_tuples(raise_prices(spark, lake, tmp_path)) == [(1, 5, Decimal("11.69"))]
    assert to_tuples(
        Lake(spark, lake).after(tmp_path)["rooms"].select("price", "beds")
    ) == [(Decimal("11.69"), 2)]


def test_incremental_run_applies_only_new_requests_including_late_arrivals(
    spark, make_lake, tmp_path
):
    def make_delivery(seq):
        return call(
            "update_order",
            seq,
            order_id=1,
            old_row={"delivered": False},
            new_row={"delivered": True},
        )

    tables = {
        "assets": [asset("spare", 1, stock_qty=10)],
        "repair_orders": [{"order_id": 1, "order_lines": spares(("C1", 2))}],
    }
    monday_lake = make_lake(**tables, requests=[make_delivery(5)])
    tuesday_lake = make_lake(
        **tables,
        requests=[
            make_delivery(5),
            make_delivery(5),
            make_delivery(3),
            make_delivery(8),
        ],
    )
    assert to_tuples(receive_deliveries(spark, monday_lake, tmp_path / "monday")) == [
        (1, 2, 12)
    ]
    assert to_tuples(
        receive_deliveries(spark, Lake(spark, tuesday_lake).after(tmp_path / "monday"))
    ) == [(1, 4, 16)]


def test_surrogate_keys_continue_from_previous_run(spark, make_lake, tmp_path):
    employees = [person("employee", 9)]
    first_request = call("insert_customer", 1, payload='{"first_name": "A"}')
    load_customers(
        spark, make_lake(people=employees, requests=[first_request]), tmp_path / "a"
    )
    lake = Lake(
        spark,
        make_lake(
            people=employees,
            requests=[first_request, call("insert_customer", 2, payload="{}")],
        ),
    )
    load_customers(spark, lake.after(tmp_path / "a"), tmp_path / "b")
    for updated_lake in (
        lake.after(tmp_path / "b"),
        lake.after(tmp_path / "a").after(tmp_path / "b").after(tmp_path / "b"),
    ):
        assert to_multiset(
            updated_lake["customers"].select("customer_id", "first_name")
        ) == to_multiset([(10, "A"), (11, None)])


def test_not_null_check_on_shared_table_reflects_entity_changes(
    spark, make_lake, tmp_path
):
    requests = [
        call("insert_customer", 1, payload='{"first_name": "A", "last_name": "B"}')
    ]
    lake = Lake(spark, make_lake(people=[person("employee", 9)], requests=requests))
    load_customers(spark, lake, tmp_path)
    expected_violations = [
        ("employee", 9, "department_id"),
        ("customer", 10, "birth_date"),
        ("customer", 10, "username"),
    ]
    assert to_multiset(check_not_null(spark, lake.after(tmp_path))) == to_multiset(
        expected_violations
    )


def test_scratch_table_cleans_up_only_its_own_files(spark):
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    with scratch_table(spark.range(3)) as scratch_df:
        assert (
            scratch_df.count() == 3
            and len(set(shared_dir.iterdir()) - existing_paths) == 1
        )
    assert set(shared_dir.iterdir()) == existing_paths


def test_only_original_writer_can_discard_table(spark, tmp_path):
    writer = Version(spark, tmp_path, "job")
    writer.commit(results={"rows": spark.range(1)})
    with pytest.raises(KeyError):
        Version(spark, tmp_path).discard("rows")
    assert get_parquet_mtimes(tmp_path)
    writer.discard("rows")
    assert not get_parquet_mtimes(tmp_path)


def test_cluster_accepts_local_path_readable_by_executors(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_add_distributors_is_idempotent(spark, make_lake, tmp_path):
    lake = Lake(
        spark,
        make_lake(
            lookups=[
                lookup("distributor", 1, "Teskil Foods", parent_id=4),
                lookup("town", 7),
            ]
        ),
    )
    expected = to_multiset(
        [
            (1, "Teskil Foods", 4),
            (8, "Orvane Mills", None),
            (9, "Brunmora Trading", None),
        ]
    )
    assert to_multiset(add_distributors(spark, lake, tmp_path)) == expected
    assert to_multiset(add_distributors(spark, lake.after(tmp_path))) == expected
