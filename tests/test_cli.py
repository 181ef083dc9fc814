"""Tests for the CLI, run in the shared test Spark session."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from opsmart.cli import main
from opsmart.jobs import all_jobs
from opsmart.streaming.ratings import ratings_table
from tests.support.lakes import asset, lookup, write_table
from tests.support.spark import to_tuples


def run(command):
    main(command.split())


def test_list_shows_all_jobs_with_descriptions(capsys):
    run("list")
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == all_jobs().keys()


def test_report_reads_output_of_previous_job(make_lake, tmp_path):
    room = asset("room", 2, site_id=1, room_type="Loft", price=Decimal(10))
    lake = make_lake(
        lookups=[lookup("town", 1, "T")],
        assets=[asset("hotel", 1, name="H", town_id=1), room],
    )
    run(
        f"run hotel.raise_prices --lake {lake} --output {tmp_path}/raised --set hotels=1,3 --set factor=1.5"
    )
    run(
        f"run hotel.rooms_of_type --lake {lake} --after {tmp_path}/raised --set room_type=Loft --save {tmp_path}/rooms"
    )
    assert to_tuples(pq.read_table(tmp_path / "rooms")) == [(2, Decimal(15), "H", "T")]


@pytest.mark.parametrize("as_of", ["2030-01-02", ""])
def test_date_parameter_accepts_iso_date_or_empty_value(dirty_lake, capsys, as_of):
    run(f"run analyses.expired_cards --lake {dirty_lake} --set as_of={as_of}")
    stdout = capsys.readouterr().out
    assert as_of in stdout and "2017-04-24" not in stdout


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("hotel.raise_prices", "needs --output"),
        ("bakery.top_products --output x", "takes no --output"),
        ("bakery.top_products --set size=3", "this job has: count"),
        ("bakery.top_products --set count=many", "no valid value"),
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(arguments, message):
    with pytest.raises(SystemExit, match=message):
        run(f"run {arguments} --lake nowhere")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_sql_saves_result_in_requested_format(spark, make_lake, tmp_path, file_format):
    lake = make_lake(assets=[asset("hotel", 1, name="H"), asset("room", 2, site_id=1)])
    output_path = str(tmp_path / "saved")
    statement = "SELECT hotel_name FROM rooms JOIN hotels USING (hotel_id)"
    main(
        [
            "sql",
            statement,
            "--lake",
            lake,
            "--save",
            output_path,
            "--format",
            file_format,
        ]
    )
    assert to_tuples(
        spark.read.load(output_path, file_format, header=True).select("hotel_name")
    ) == [("H",)]


def test_publish_prints_manifest(dirty_lake, tmp_path, capsys):
    run(f"publish --lake {dirty_lake} --output {tmp_path} --business rental")
    assert capsys.readouterr().out.count("|rental_") == 7


def test_follow_processes_available_files(spark, make_lake, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_table(
        tmp_path / "inbox/a.parquet",
        "feedbacks",
        [{"feedback_id": 1, "product_id": 1, "rate": Decimal(8)}],
    )
    lake = make_lake(assets=[asset("product", 1)])
    run(
        f"follow feedback --lake {lake} --inbox {tmp_path}/inbox --output {tmp_path}/ratings"
    )
    assert to_tuples(ratings_table(spark, tmp_path / "ratings").current()) == [
        (1, 1, Decimal(8), "Good")
    ]
