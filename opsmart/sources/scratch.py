"""Materialize intermediate results in shared storage accessible to all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from opsmart.sources.files import Folder

_verified_shared_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    A local session without one gets a temporary folder that lasts as long as the process. A cluster
    without one is refused, because a folder on one machine is invisible to the others. So is a cluster
    whose folder is a local path that an executor cannot read.
    """
    sc = spark.sparkContext
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _local_folder(sc.master)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    if not sc.master.startswith("local") and folder not in _verified_shared_folders:
        _require_shared_folder(spark, folder)
        _verified_shared_folders.add(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_table(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Write `rows` to a temporary Parquet table, yield it, and delete it on exit.

    Iterative self-joins need this between iterations. A checkpoint inherits its plan's size estimate,
    which every join multiplies, until Spark spends minutes computing million-digit estimates.
    The table is read with the `reader` session, which defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    with Folder(spark, shared_folder(spark)).temporary() as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


class ScratchTables:
    """A Parquet-backed cache under `path`. The first thread to request a key writes it while the others block."""

    def __init__(self, path: str):
        self._path = path
        self._locks: dict[Hashable, Lock] = {}
        self._tables: dict[Hashable, DataFrame] = {}

    def get(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table cached under `key`, calling `build` on a cache miss."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._tables:
                df = build()
                path = f"{self._path}/{uuid.uuid4().hex}"
                df.write.parquet(path)
                self._tables[key] = df.sparkSession.read.schema(df.schema).parquet(path)
            return self._tables[key]


def _require_shared_folder(spark: SparkSession, folder: str) -> None:
    """Check that an executor can read a probe file from a local path, since it may be a network mount."""
    if not Folder(spark, folder).uri.startswith("file:"):
        return
    with Folder(spark, folder).temporary() as path:
        Folder(spark, path).write_text("probe.txt", "shared")
        try:
            spark.read.option("ignoreMissingFiles", False).text(path).collect()
        except (Py4JJavaError, PySparkException) as error:
            raise RuntimeError(
                f"The executors cannot read {folder}, which spark.checkpoint.dir names."
            ) from error


def _local_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="opsmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
