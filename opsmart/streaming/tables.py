"""A keyed table that a stream upserts into."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from opsmart.operators.ranking import top_n_per_group
from opsmart.session import run_concurrently
from opsmart.sources.files import Folder
from opsmart.sources.lake import Lake
from opsmart.sources.scratch import scratch_table
from opsmart.sources.versions import Version

ROWS_TABLE = "rows"
SNAPSHOT_INTERVAL = 16

# Maps a micro-batch and the previous table state (initially None) to the tables to write. `ROWS_TABLE` is upserted.
BatchHandler = Callable[[DataFrame, DataFrame | None], Mapping[str, DataFrame]]


class StreamTable:
    """A table with one row per `key`, stored in `folder` as one committed version per micro-batch.

    Each batch writes only its changed rows. A full snapshot is written every `snapshot_every` batches,
    which bounds the number of versions a reader must merge. After each snapshot, a running stream deletes
    the rows it wrote before the previous snapshot. Writes are idempotent: a batch that Spark replays after
    a restart is skipped if its version is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.key = key
        self.snapshot_every = snapshot_every
        self._written: dict[int, Version] = {}

    def tied_to(self, lake: Lake) -> "StreamTable":
        """Record `lake` as this table's source and return self. Raise if it was initialized from another lake."""
        origin = lake.next_version(f"{self.folder}/origin", "stream", key=self.key)
        if not origin.committed:
            origin.commit()
        return self

    def follow(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that applies `stream_df` to the table, resuming from the last checkpoint.

        With a trigger `interval` such as '1 minute', the query runs indefinitely. Otherwise it processes
        all available data and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(batch_df, batch_id, handler)
            )
            .trigger(**trigger)
            .start()
        )

    def current(self) -> DataFrame:
        """Return the table as of the latest committed batch."""
        return self.after(self.last_batch())

    def after(self, batch_id: int) -> DataFrame:
        """Return the table as of a committed batch, which can be as old as the second most recent snapshot."""
        snapshot_id = batch_id - batch_id % self.snapshot_every
        snapshot_df = self._version(snapshot_id).read(ROWS_TABLE)
        deltas = [
            self._version(delta_id).read(ROWS_TABLE).withColumn("_batch", lit(delta_id))
            for delta_id in range(snapshot_id + 1, batch_id + 1)
        ]
        if not deltas:
            return snapshot_df
        latest_df = top_n_per_group(
            reduce(DataFrame.unionByName, deltas), [self.key], [desc("_batch")]
        )
        return self._overlay(snapshot_df, latest_df.select(*snapshot_df.columns))

    def history(self, table_name: str, last_batch_id: int | None = None) -> DataFrame:
        """Return all rows that committed batches wrote to `table_name`, through `last_batch_id` if given."""
        batch_ids = range(
            1 + (self.last_batch() if last_batch_id is None else last_batch_id)
        )
        versions = run_concurrently(self.spark, self._version, batch_ids)
        reader = self.spark.read.schema(versions[-1].read(table_name).schema)
        return reader.parquet(*(version.path(table_name) for version in versions))

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch."""
        batch_ids = map(
            int, reversed(Folder(self.spark, f"{self.folder}/batches").names())
        )
        for batch_id in batch_ids:
            if self._version(batch_id).committed:
                return batch_id
        raise FileNotFoundError(f"No batch has been committed to {self.folder}.")

    def _apply(self, batch_df: DataFrame, batch_id: int, handler: BatchHandler) -> None:
        version = self._version(batch_id)
        if version.committed:
            # A replayed batch must still be fully consumed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        previous_df = self.after(batch_id - 1) if batch_id else None
        is_snapshot = batch_id % self.snapshot_every == 0
        # Materialize the batch so its stateful operators run only once and downstream joins run outside
        # the streaming session, where adaptive query execution (and thus skew join handling) is disabled.
        with scratch_table(batch_df, self.spark) as materialized_df:
            tables = dict(handler(materialized_df, previous_df))
            if previous_df is not None and is_snapshot:
                tables[ROWS_TABLE] = self._overlay(previous_df, tables[ROWS_TABLE])
            version.commit(results=tables)
        self._written[batch_id] = version
        if is_snapshot:
            for expired_id in [
                written_id
                for written_id in self._written
                if written_id < batch_id - self.snapshot_every
            ]:
                self._written.pop(expired_id).discard(ROWS_TABLE)

    def _overlay(self, target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            target_df.join(updates_df.select(self.key), self.key, "left_anti")
        )

    def _version(self, batch_id: int) -> Version:
        folder = f"{self.folder}/batches/{batch_id:012d}"
        return Version(
            self.spark,
            folder,
            "batch",
            key=self.key,
            snapshot_every=self.snapshot_every,
        )
