"""Build a business's validated tables from the raw tables in the lake.

Tables are written in dependency order, and child rows are validated against the stored parents. Rejections
therefore cascade, so no stored row references a rejected one. All rejected rows go to a quarantine table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from opsmart.functions.numbers import zero_if_null
from opsmart.operators.changes import conform_to_schema
from opsmart.operators.constraints import (
    Table,
    first_violation,
    reject_duplicates,
    validate_rows,
)
from opsmart.operators.joins import is_resolved, resolve
from opsmart.session import run_concurrently
from opsmart.sources.lake import Lake
from opsmart.sources.scratch import materialize
from opsmart.sources.versions import Version, quarantine_table_name

LOADED = "loaded"


@dataclass(frozen=True)
class LinkTable:
    """A many-to-many table built from an array column of the owner table, keyed by owner and target.

    Attributes:
        name: The table name.
        owner: The table that contains the array column.
        entries: The array column, or None if the entries are in a lake table called `name`.
        target: The table that the entries reference.
        match: The join key in `target`, matched against the entry or its field of the same name.
        required: Entry fields that must not be null.
        checks: SQL conditions on entry fields that must not evaluate to false.
    """

    name: str
    owner: Table
    entries: str | None
    target: Table
    match: str
    required: Sequence[str] = ()
    checks: Sequence[str] = ()


def build_database(
    lake: Lake,
    output: str | None,
    job_name: str,
    tables: Sequence[Table],
    links: Sequence[LinkTable] = (),
) -> Version:
    """Write `tables`, `links` and their quarantine tables, unless already committed to `output`.

    Foreign keys to tables outside `tables` are validated against the lake.
    """
    version = lake.next_version(output, job_name)
    if version.committed:
        return version
    specs = {spec.name: spec for spec in (*tables, *links)}
    dependencies = {table.name: set(table.references.values()) for table in tables}
    dependencies |= {link.name: {link.owner.name, link.target.name} for link in links}
    stored: dict[str, DataFrame] = {}

    def stage_table(name: str) -> DataFrame:
        spec = specs.get(name)
        if spec is None:
            return lake[name]
        validate = (
            _validate_link_table if isinstance(spec, LinkTable) else _validate_table
        )
        return version.stage_screened(name, validate(lake, spec, stored))

    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    while sorter.is_active():
        ready_tables = sorter.get_ready()
        stored.update(
            zip(ready_tables, run_concurrently(lake.spark, stage_table, ready_tables))
        )
        sorter.done(*ready_tables)
    version.commit()
    return version


def table_outcomes(version: Version, table: Table) -> DataFrame:
    """Return `entity`, `row_id` and `outcome` for each loaded or quarantined row of a table."""
    loaded_df = version.read(table.name).withColumn("outcome", lit(LOADED))
    combined_df = loaded_df.unionByName(version.read(quarantine_table_name(table.name)))
    return combined_df.select(
        lit(table.entity).alias("entity"), col(table.key).alias("row_id"), "outcome"
    )


def database_outcomes(
    version: Version,
    tables: Sequence[Table],
    links: Sequence[LinkTable] = (),
    link_count_col: str = "",
) -> DataFrame:
    """Return row outcomes for all `tables`, with each loaded owner row's link count in `link_count_col`."""
    outcomes = {table.name: table_outcomes(version, table) for table in tables}
    for link in links:
        counts_df = (
            version.read(link.name).groupBy(col(link.owner.key).alias("row_id")).count()
        )
        link_count = when(col("outcome") == LOADED, zero_if_null("count")).alias(
            link_count_col
        )
        joined_df = outcomes[link.owner.name].join(counts_df, "row_id", "left")
        outcomes[link.owner.name] = joined_df.select(
            "entity", "row_id", "outcome", link_count
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), outcomes.values()
    )


def _validate_table(
    lake: Lake, table: Table, stored: Mapping[str, DataFrame]
) -> DataFrame:
    df = conform_to_schema(lake[table.name], table.schema)
    checked_df = validate_rows(df.distinct() if table.repeats else df, table, stored)
    return (
        reject_duplicates(materialize(checked_df), [table.unique], table.key, "unique")
        if table.unique
        else checked_df
    )


def _validate_link_table(
    lake: Lake, link: LinkTable, stored: Mapping[str, DataFrame]
) -> DataFrame:
    owner_key = link.owner.key
    target_key = link.target.key
    df = _explode_link_entries(lake, link)
    joined_df = resolve(df, **{owner_key: stored[link.owner.name]}).join(
        stored[link.target.name].select(link.match, target_key), link.match, "left"
    )
    is_orphan = ~is_resolved(owner_key) | col(target_key).isNull()
    checked_df = joined_df.withColumn(
        "outcome", first_violation(link.required, link.checks, is_orphan)
    )

    # Each window partition is bounded by the size of one owner row's array.
    is_duplicate = (
        row_number().over(
            Window.partitionBy(owner_key, target_key, "outcome").orderBy("position")
        )
        > 1
    )
    outcome = coalesce("outcome", when(is_duplicate, "primary_key"))
    return checked_df.select(
        owner_key,
        target_key,
        *df.drop(owner_key, "position").columns,
        outcome.alias("outcome")
    )


def _explode_link_entries(lake: Lake, link: LinkTable) -> DataFrame:
    """Return the owner key and fields of each entry, with a `position` for ordering duplicates."""
    if link.entries is None:
        return lake[link.name].withColumn("position", struct("*"))
    owner_key = link.owner.key
    entries_df = lake[link.owner.name].select(
        owner_key, posexplode(link.entries).alias("position", "entry")
    )
    is_struct = isinstance(entries_df.schema["entry"].dataType, StructType)
    return entries_df.select(
        owner_key,
        "position",
        "entry.*" if is_struct else col("entry").alias(link.match),
    )
