"""Streaming sources: inbox folders of incoming files, and backfills from stored tables."""

import math
from collections.abc import Callable
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from opsmart.sources.files import Folder
from opsmart.sources.lake import Lake
from opsmart.sources.schemas import TABLES

BACKFILL_BATCHES = 3
BATCH_BYTES = 16 * 2**30

_BYTES_PER_STATE_STORE = 32 * 2**20
_POLL_INTERVAL = "50 milliseconds"


class Inbox(NamedTuple):
    """A landing folder for incoming Parquet files.

    Attributes:
        batch_bytes: Approximate micro-batch size when processing a backlog.
        state_partitions: Number of state store partitions, fixed when the stream first starts. Defaults
            to the session's shuffle partition count.
    """

    path: str
    batch_bytes: int = BATCH_BYTES
    state_partitions: int | None = None


InboxSource = str | PathLike | Inbox


def read_inbox(
    spark: SparkSession, inbox: InboxSource, table: str, whole: bool = False
) -> DataFrame:
    """Read the files under `inbox` recursively as a stream with the schema of `table`.

    Set `whole` to read all available files in one micro-batch when deliveries must not be split.
    """
    inbox = inbox if isinstance(inbox, Inbox) else Inbox(str(inbox))
    if inbox.state_partitions:
        spark = _clone_session(
            spark, {"spark.sql.shuffle.partitions": inbox.state_partitions}
        )
    options = {"recursiveFileLookup": True} | (
        {} if whole else {"maxBytesPerTrigger": inbox.batch_bytes}
    )
    return spark.readStream.schema(TABLES[table]).options(**options).parquet(inbox.path)


def backfill(
    lake: Lake,
    table: str,
    df: DataFrame,
    folder: str,
    batches: int,
    start_stream: Callable[[Inbox], StreamingQuery],
) -> None:
    """Replay a stored table through `start_stream` in about `batches` micro-batches, in no guaranteed order.

    A multi-file table is streamed in place and read once. `df` is staged first only if the table is a
    single file, has overlays applied, or stores partition columns in its folder names.
    """
    path = lake.files_of(table)
    files = lake.stored(table).inputFiles()
    if path is None or len(files) < 2 or "=" in files[0].split("/")[-2]:
        feed = lake.next_version(f"{folder}/feed", "backfill", batches=batches)
        if not feed.committed:
            feed.stage("rows", df, file_rows=math.ceil(df.count() / batches))
            feed.commit()
        path = feed.path("rows")
    size_bytes = Folder(lake.spark, path).size()
    start_stream(
        Inbox(
            path,
            min(math.ceil(size_bytes / batches), BATCH_BYTES),
            _estimate_state_partitions(size_bytes),
        )
    ).awaitTermination()


def backfill_in_order(
    lake: Lake,
    df: DataFrame,
    folder: str,
    batches: int,
    start_stream: Callable[..., StreamingQuery],
) -> None:
    """Replay `df` through a stream in about `batches` ascending ranges of its first column.

    `start_stream` takes an inbox and a trigger `interval`. A single write partitions the rows by range. Each
    range is delivered in full and processed before the next, and a restart resumes at the interrupted range.
    """
    feed = lake.next_version(f"{folder}/feed", "backfill_in_order", batches=batches)
    if not feed.committed:
        key = col(df.columns[0])
        quantiles = [index / batches for index in range(1, batches + 1)]
        bounds = df.agg(percentile_approx(key, quantiles)).first()[0] or []
        ranges_df = df.withColumn(
            "range",
            lpad(size(F.filter(lit(bounds), lambda bound: bound < key)), 6, "0"),
        )
        feed.stage("ranges", ranges_df, partition_by=["range"] if bounds else [])
        feed.commit()
    ranges_dir = Folder(lake.spark, feed.path("ranges"))
    inbox = Folder(lake.spark, feed.folder / "inbox")
    inbox.create()
    query = start_stream(Inbox(inbox.path), interval=_POLL_INTERVAL)
    try:
        query.processAllAvailable()
        for name in ranges_dir.names():
            if not name.startswith(("_", ".")):
                feed.folder.rename(
                    (ranges_dir / name).removeprefix(feed.folder / ""), f"inbox/{name}"
                )
                query.processAllAvailable()
    finally:
        query.stop()


def _estimate_state_partitions(size_bytes: int) -> int:
    """Scale the partition count with input size, since every state store commits in every micro-batch."""
    return max(1, math.ceil(size_bytes / _BYTES_PER_STATE_STORE))


def _clone_session(spark: SparkSession, overrides: dict[str, object]) -> SparkSession:
    """Clone the session with config `overrides`, leaving the caller's session unchanged."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in overrides.items():
        cloned_session.conf.set(name, value)
    return cloned_session
