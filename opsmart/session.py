"""SparkSession builders and configuration tuned for the jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark remove a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode most stages are small, so per-task overhead and code generation dominate the runtime.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:+AlwaysPreTouch -Xms1500m -Xmn600m -XX:MetaspaceSize=512m"
    ),
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.showConsoleProgress": "false",
}

# Use RocksDB on a cluster, where streaming state may not fit in the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use a shuffled hash join, which avoids sorting, when runtime statistics show all partitions of one side are small.
# Larger joins still use sort-merge, which can spill. Spark ignores a threshold below the advisory partition size.
HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}


def cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session for a `spark-submit` job. These settings affect performance only, not results."""
    return _get_or_create_session({**CLUSTER_SETTINGS, **(settings or {})})


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _get_or_create_session(
        {**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})}
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_or_create_session(settings: Mapping[str, str]) -> SparkSession:
    return (
        SparkSession.builder.appName("opsmart")
        .config(map={**SETTINGS, **settings})
        .getOrCreate()
    )
