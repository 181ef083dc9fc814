"""Test that streaming results match batch results regardless of micro-batch boundaries, duplicates and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from opsmart import Lake, Version
from opsmart.airline.changes import purchase_tickets
from opsmart.helpdesk.changes import complete_reports
from opsmart.repair.changes import receive_deliveries
from opsmart.statements import get_sql_statement
from opsmart.streaming import completions, purchases, ratings, stock
from opsmart.streaming.feeds import Inbox, read_inbox
from opsmart.streaming.tables import ROWS_TABLE, StreamTable
from tests.support.lakes import read_lake, run_sql, write_table
from tests.support.spark import to_multiset, to_tuples

BACKFILLS = [
    ratings.product_ratings,
    stock.stock_deliveries,
    completions.report_completion,
    purchases.ticket_purchases,
]


def write_inbox_file(inbox, table, rows):
    inbox.mkdir(exist_ok=True)
    write_table(inbox / f"{len(list(inbox.iterdir()))}.parquet", table, rows)


def fail_in_second_batch(patch, after_commit):
    """Make the second micro-batch fail, either before or after it commits its tables."""
    original_commit = Version.commit

    def failing_commit(version, **tables):
        is_second_batch = version.folder.path.endswith("0001")
        if after_commit or not is_second_batch:
            original_commit(version, **tables)
        if is_second_batch:
            raise InterruptedError

    patch.setattr(Version, "commit", failing_commit)


@pytest.mark.parametrize(
    ("table", "follow", "stored", "job"),
    [
        (
            "feedbacks",
            ratings.follow_feedback,
            ratings.ratings_table,
            ratings.product_ratings,
        ),
        (
            "requests",
            stock.follow_deliveries,
            stock.stock_table,
            stock.stock_deliveries,
        ),
        (
            "requests",
            completions.follow_report_changes,
            completions.reports_table,
            completions.report_completion,
        ),
    ],
)
def test_handles_out_of_order_batches_and_late_duplicates(
    spark, dirty_lake, tmp_path, table, follow, stored, job
):
    rows = read_lake(dirty_lake)[table]
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    for batch in (rows[0::3], rows[1::3], [], rows[2::3] + rows[0::6]):
        write_inbox_file(inbox, table, batch)
        follow(spark, dirty_lake, inbox, output).awaitTermination()
        assert stored(spark, output).current().count() > 0
    assert to_multiset(stored(spark, output).current()) == to_multiset(
        run_sql(dirty_lake, get_sql_statement(job))
    )


def test_purchases_are_deduplicated_across_batches(spark, dirty_lake, tmp_path):
    rows = read_lake(dirty_lake)["requests"]
    inbox = tmp_path / "inbox"
    output = tmp_path / "output"
    seqs = sorted({row["seq"] for row in rows})
    for max_seq in (seqs[400], seqs[401], seqs[1200], seqs[-1]):
        batch = [row for row in rows if row["seq"] <= max_seq]
        write_inbox_file(
            inbox, "requests", random.Random(max_seq).sample(batch, len(batch))
        )
        purchases.follow_purchases(spark, dirty_lake, inbox, output).awaitTermination()
    accounts = purchases.accounts_table(spark, output)
    accepted_df = purchase_tickets(spark, dirty_lake).filter("outcome = 'accepted'")
    expected = run_sql(dirty_lake, get_sql_statement(purchases.ticket_purchases))
    assert to_multiset(
        accounts.current().drop("last_seq", "last_ticket_id")
    ) == to_multiset(expected)
    sold_df = accounts.history(purchases.SOLD_TICKETS)
    assert to_multiset(sold_df.select("seq", "ticket_id")) == to_multiset(
        accepted_df.select("seq", "ticket_id")
    )
    purchases.export_sales(spark, dirty_lake, output, tmp_path / "sales")
    assert purchase_tickets(
        spark, Lake(spark, dirty_lake).after(tmp_path / "sales")
    ).isEmpty()


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize("job", BACKFILLS)
def test_stream_recovers_from_failure_without_data_loss_or_duplicates(
    spark, dirty_lake, tmp_path, job, committed
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_in_second_batch(patch, committed)
        job(spark, dirty_lake, tmp_path)
    assert to_multiset(job(spark, dirty_lake, tmp_path)) == to_multiset(
        run_sql(dirty_lake, get_sql_statement(job))
    )


def test_stream_table_stores_only_deltas_between_snapshots(spark, tmp_path):
    table = StreamTable(spark, tmp_path, "product_id", snapshot_every=3)
    inbox = tmp_path / "inbox"
    expected = {}
    for batch_id, products in enumerate([(1, 2, 3), (1,), (1, 4), (2,), (4,)]):
        write_inbox_file(
            inbox,
            "feedbacks",
            [{"feedback_id": batch_id, "product_id": product} for product in products],
        )
        stream = read_inbox(spark, inbox, "feedbacks").select(
            "product_id", "feedback_id"
        )
        table.follow(
            stream, lambda batch_df, _: {ROWS_TABLE: batch_df}
        ).awaitTermination()
        expected |= dict.fromkeys(products, batch_id)
        assert to_multiset(table.current()) == to_multiset(list(expected.items()))
    assert len(to_tuples(table.history(ROWS_TABLE))) == 3 + 1 + 2 + 4 + 1


def test_running_stream_does_not_retain_input_or_superseded_rows(spark, tmp_path):
    table = StreamTable(spark, tmp_path, "product_id", snapshot_every=2)
    inbox = tmp_path / "inbox"
    for batch_id in range(7):
        write_inbox_file(
            inbox, "feedbacks", [{"feedback_id": batch_id, "product_id": batch_id}]
        )
    stream = read_inbox(spark, Inbox(str(inbox), batch_bytes=1), "feedbacks").select(
        "product_id"
    )
    table.follow(stream, lambda batch_df, _: {ROWS_TABLE: batch_df}).awaitTermination()
    assert to_multiset(table.current()) == to_multiset(
        [(product,) for product in range(7)]
    )
    assert sorted(
        int(folder.parent.name) for folder in tmp_path.glob("batches/*/*/")
    ) == [4, 5, 6]


@pytest.mark.parametrize(
    ("job", "batch_job", "kind", "tables"),
    [
        (
            purchases.ticket_purchases,
            purchase_tickets,
            "buy_ticket",
            ["tickets", "customers"],
        ),
        (stock.stock_deliveries, receive_deliveries, "update_order", ["spares"]),
        (
            completions.report_completion,
            complete_reports,
            "update_report",
            ["issue_reports"],
        ),
    ],
)
def test_stream_and_batch_job_produce_same_lake_state(
    spark, dirty_lake, tmp_path, job, batch_job, kind, tables
):
    lake = Lake(spark, dirty_lake)
    job(spark, lake, tmp_path / "stream")
    batch_job(spark, lake, tmp_path / "batch")
    stream_lake = lake.after(tmp_path / "stream")
    batch_lake = lake.after(tmp_path / "batch")
    assert stream_lake.pending(kind).isEmpty()
    assert all(
        to_multiset(stream_lake[table])
        == to_multiset(batch_lake[table])
        != to_multiset(lake[table])
        for table in tables
    )


@pytest.mark.parametrize("job", BACKFILLS)
def test_reusing_stream_output_with_different_lake_raises(
    spark, empty_lake, dirty_lake, tmp_path, job
):
    job(spark, empty_lake, tmp_path)
    with pytest.raises(ValueError, match="holds"):
        job(spark, dirty_lake, tmp_path)


def test_multi_file_table_is_streamed_in_place(
    spark, dirty_lake, tmp_path, monkeypatch
):
    lake = tmp_path / "lake"
    output = tmp_path / "output"
    feedback = read_lake(dirty_lake)["feedbacks"]
    lake.mkdir()
    (lake / "assets.parquet").symlink_to(Path(dirty_lake) / "assets.parquet")
    for part in range(6):
        write_inbox_file(lake / "feedbacks.parquet", "feedbacks", feedback[part::6])
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("The caller's session was changed.")
    )
    result = ratings.product_ratings(spark, lake, output)
    assert to_multiset(result) == to_multiset(
        run_sql(dirty_lake, get_sql_statement(ratings.product_ratings))
    )
    assert (
        ratings.ratings_table(spark, output).last_batch() >= 2
        and not (output / "feed").exists()
    )
    with pytest.raises(ValueError, match="holds"):
        ratings.follow_feedback(spark, dirty_lake, lake / "feedbacks.parquet", output)


def test_partitioned_table_preserves_partition_column(spark, dirty_lake, tmp_path):
    (tmp_path / "assets.parquet").symlink_to(Path(dirty_lake) / "assets.parquet")
    Lake(spark, dirty_lake)["feedbacks"].write.partitionBy("product_id").parquet(
        str(tmp_path / "feedbacks.parquet")
    )
    expected = run_sql(dirty_lake, get_sql_statement(ratings.product_ratings))
    assert to_multiset(ratings.product_ratings(spark, tmp_path)) == to_multiset(
        expected
    )
