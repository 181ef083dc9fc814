"""Helpers for inspecting Spark results and query plans, and for overriding session configuration."""

from collections import Counter
from contextlib import contextmanager

# Keep small datasets in multiple partitions so that keys span partitions as they would on a cluster.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 7,
}


def to_tuples(table):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(table):
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(table if isinstance(table, list) else to_tuples(table))


def get_physical_plan(df):
    """Return the physical plan as a string. After an action on `df`, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
