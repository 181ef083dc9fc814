"""Read access to the tables of the six businesses, with optional overlays from earlier jobs."""

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    inline_outer,
    lit,
    struct,
)

from opsmart.sources.files import Folder
from opsmart.sources.schemas import (
    CALL_ARGUMENTS,
    ENTITIES,
    IMPORT_KINDS,
    LIST_COLUMNS,
    TABLES,
)
from opsmart.sources.scratch import ScratchTables
from opsmart.sources.versions import TableRole, Version

APPLIED_CALLS = "applied_calls"

# Maps each journal to the table that tracks its applied `seq` values.
_RECEIPT_TABLES = {"requests": APPLIED_CALLS, "imports": "applied_imports"}


def select_calls(requests: DataFrame, kind: str) -> DataFrame:
    """Filter a batch or stream of requests by `kind` and select `seq` and the named call arguments."""
    return requests.filter(col("kind") == kind).selectExpr(
        "seq", *CALL_ARGUMENTS[kind].split(",")
    )


class Lake:
    """A read-only view of the stored tables, optionally overlaid with changes from earlier jobs.

    `lake["trips"]` is a stored table and `lake["rooms"]` is an entity: the rows of one kind in a shared
    table. `lake["orders"]` and `lake["order_lines"]` are the flattened repair orders. Changes apply to these
    two tables because a growing order may not fit in one row of `repair_orders`. Once they change,
    `repair_orders` is rebuilt by aggregating each order's lines, so jobs avoid reading it in that case.
    Each table's files are listed once, so every part of a job reads the same snapshot.
    """

    def __init__(
        self, spark: SparkSession, source: str | PathLike | Mapping[str, DataFrame]
    ):
        self.spark = spark
        self._source = source
        self._stored: dict[str, DataFrame] = {}
        self._changed: dict[str, DataFrame] = {}
        self._versions: dict[str, str] = {}
        self._scratch: ScratchTables | None = None

    def stored(self, table: str) -> DataFrame:
        """Return a source table with its declared schema and no overlays applied."""
        if isinstance(self._source, Mapping):
            return self._source[table]
        if table not in self._stored:
            df = self.spark.read.schema(TABLES[table]).parquet(
                f"{self._source}/{table}.parquet"
            )
            self._stored.setdefault(table, df)
        return self._stored[table]

    def files_of(self, table: str) -> str | None:
        """Return a table's path, or None if it is not file-backed or jobs have changed it or applied its calls."""
        is_changed = (
            self[table] is not self.stored(table)
            or _RECEIPT_TABLES.get(table) in self._changed
        )
        return (
            None
            if is_changed or isinstance(self._source, Mapping)
            else f"{self._source}/{table}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name == "repair_orders" and self._has_flat_orders():
            return self["orders"].join(
                _collect_lists_by_key(self["order_lines"], "order_lines"),
                "order_id",
                "left",
            )
        if name in TABLES:
            return self._with_changed_kinds(name)
        if name in self._changed:
            return self._changed[name]
        if name == "orders":
            return self._whole("repair_orders").drop("order_lines")
        if name == "order_lines":
            return self._whole("repair_orders").select(
                "order_id", inline("order_lines")
            )
        if name == "spares_needed":
            return self["repair_jobs"].select("job_id", inline("spares_needed"))
        table, kind, columns = ENTITIES[name]
        return (
            self._whole(table)
            .filter(col("kind") == kind)
            .selectExpr(*columns.split(","))
        )

    def once(self, table: str, *columns: str) -> DataFrame:
        """Return the key and `columns` of a table, deduplicated.

        Duplicate rows are identical, so only the requested columns need to be read and shuffled.
        """
        df = self[table]
        return df.select(df.columns[0], *columns).distinct()

    def shared(self, transform: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return `transform(self, *args)`. Inside `sharing`, the result is materialized once and reused."""
        if self._scratch is None:
            return transform(self, *args)
        return self._scratch.get((transform, *args), lambda: transform(self, *args))

    @contextmanager
    def sharing(self, folder: str) -> Iterator["Lake"]:
        """Yield a copy of this lake that caches `shared` results in a subfolder of `folder`, deleted on exit."""
        with Folder(self.spark, folder).temporary() as path:
            lake = copy(self)
            lake._scratch = ScratchTables(path)
            yield lake

    def ordered_spares(self, keep_empty: bool = False) -> DataFrame:
        """Return one row per repair order line, including the columns of its order.

        With `keep_empty`, an order without lines also produces one row.
        """
        if self._has_flat_orders():
            return self["orders"].join(
                self["order_lines"], "order_id", "left" if keep_empty else "inner"
            )
        inline_fn = inline_outer if keep_empty else inline
        return (
            self["repair_orders"]
            .select("*", inline_fn("order_lines"))
            .drop("order_lines")
        )

    def used_keys(self, table: str) -> DataFrame:
        """Return a table's key column, including the keys of stored rows that have since been deleted."""
        keys = self[table].select(self[table].columns[0])
        return (
            keys.union(self.stored(table).select(*keys.columns))
            if self._changed and table in TABLES
            else keys
        )

    def pending(self, *kinds: str) -> DataFrame:
        """Return the unapplied calls of `kinds`, including duplicates. All kinds must share one journal."""
        journal = _get_journal_name(kinds)
        calls = self[journal].filter(col("kind").isin(*kinds))
        applied_calls = self._changed.get(_RECEIPT_TABLES[journal])
        return (
            calls
            if applied_calls is None
            else calls.join(applied_calls, "seq", "left_anti")
        )

    def calls(self, kind: str) -> DataFrame:
        """Return the deduplicated pending calls of one kind with their named arguments."""
        return select_calls(self.pending(kind), kind).distinct()

    def receipts(self, *kinds: str) -> dict[str, DataFrame]:
        """Return the rows to append, by table name, so later jobs see the pending calls of `kinds` as applied."""
        return {
            _RECEIPT_TABLES[_get_journal_name(kinds)]: self.pending(*kinds).select(
                "seq"
            )
        }

    def create_views(self) -> None:
        """Register every table and entity as a temporary view for Spark SQL queries."""
        for name in (*TABLES, *ENTITIES, "orders", "order_lines"):
            self[name].createOrReplaceTempView(name)

    def next_version(
        self, output: str | None, job: str, **parameters: object
    ) -> Version:
        """Return the output version for `job` on this lake. It is already committed if the job has run before."""
        source_uri = (
            None
            if isinstance(self._source, Mapping)
            else Folder(self.spark, self._source).uri
        )
        return Version(
            self.spark, output, job, self._versions, lake=source_uri, **parameters
        )

    def after(self, output: str | PathLike) -> "Lake":
        """Return a copy of this lake with the version in `output` and its upstream versions applied.

        After a database build, the result excludes the rows and array elements that the build rejected.
        """
        target_version = Version(self.spark, str(output))
        lake = copy(self)
        lake._changed, lake._versions, lake._scratch = (
            dict(self._changed),
            dict(self._versions),
            None,
        )
        for version_id, folder in {
            **target_version.earlier,
            target_version.id: target_version.folder.uri,
        }.items():
            if version_id not in lake._versions:
                lake._apply(Version(self.spark, folder))
        return lake

    def _apply(self, version: Version) -> None:
        if not version.committed:
            raise FileNotFoundError(
                f"No job has committed its tables to {version.folder.path}."
            )
        if list(version.earlier) != list(self._versions):
            raise ValueError(
                f"{version.folder.path} was not made on top of {list(self._versions.values())}."
            )
        for name, role in version.roles().items():
            if role is not TableRole.RESULT:
                self._changed |= self._overlay(name, role, version.read(name))
        self._versions[version.id] = version.folder.uri

    def _overlay(
        self, name: str, role: TableRole, df: DataFrame
    ) -> dict[str, DataFrame]:
        if role is TableRole.REPLACE or (
            name in _RECEIPT_TABLES.values() and name not in self._changed
        ):
            return {name: df}
        join_key = df.columns[0]
        if name in LIST_COLUMNS:
            parent, column = LIST_COLUMNS[name]
            if role is TableRole.APPEND:
                merged_array = coalesce(concat(column, "added"), column, "added")
                parent_df = self[parent].join(
                    _collect_lists_by_key(df, "added"), join_key, "left"
                )
                return {
                    parent: parent_df.withColumn(column, merged_array).drop("added")
                }
            # A link table holds two keys and the array element. The rebuilt array is no larger than the stored one.
            return {
                parent: self[parent]
                .drop(column)
                .join(
                    _collect_lists_by_key(df.drop(df.columns[1]), column),
                    join_key,
                    "left",
                )
            }
        if role is TableRole.APPEND:
            return {name: self[name].unionByName(df, allowMissingColumns=True)}
        if name == "order_lines":
            return {name: df.select(*self[name].columns)}
        return {name: self[name].join(df, join_key, "left_semi")}

    def _has_flat_orders(self) -> bool:
        return bool(self._changed.keys() & {"orders", "order_lines"})

    def _whole(self, table: str) -> DataFrame:
        return self._changed[table] if table in self._changed else self.stored(table)

    def _with_changed_kinds(self, table: str) -> DataFrame:
        df = self._whole(table)
        for name, entity in ENTITIES.items():
            if entity.table == table and name in self._changed:
                entity_df = (
                    self._changed[name].select(*entity.names).toDF(*entity.stored_names)
                )
                entity_df = entity_df.withColumn("kind", lit(entity.kind))
                df = df.filter(col("kind") != entity.kind).unionByName(
                    entity_df, allowMissingColumns=True
                )
        return df


def _get_journal_name(kinds: Sequence[str]) -> str:
    [journal] = {"imports" if kind in IMPORT_KINDS else "requests" for kind in kinds}
    return journal


def _collect_lists_by_key(df: DataFrame, name: str) -> DataFrame:
    """Group by the first column and collect the remaining columns into the array column `name`."""
    key, *fields = df.columns
    return df.groupBy(key).agg(
        collect_list(struct(*fields) if fields[1:] else fields[0]).alias(name)
    )


Source = str | PathLike | Mapping[str, DataFrame] | Lake


def open_lake(spark: SparkSession, source: Source) -> Lake:
    """Return a lake for `source`: a folder of `<table>.parquet`, DataFrames by name, or an existing `Lake`."""
    return source if isinstance(source, Lake) else Lake(spark, source)
