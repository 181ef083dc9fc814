"""Load rows from JSON payloads with string values: parse, validate, generate keys and append."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    map_contains_key,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField, StructType

from opsmart.functions.parsing import json_fields, parse
from opsmart.operators.changes import conform_to_schema, generate_keys
from opsmart.operators.constraints import (
    ACCEPTED,
    Table,
    any_of,
    first_rejection_reason,
    reject_duplicates,
    validate_rows,
)
from opsmart.session import run_concurrently
from opsmart.sources.lake import Lake
from opsmart.sources.scratch import materialize
from opsmart.sources.versions import quarantine_table_name


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading journal rows of one `kind` into a target `table`.

    Attributes:
        keys_after: Existing keys. New keys are generated in `seq` order, starting after their maximum.
            If None, each payload supplies its own key.
        taken: Existing values of the columns that must be unique, under the same column names.
        parents: Parent keys by table name, overriding the lake's tables in foreign key checks.
        derived: Additional columns to store with each accepted row.
    """

    kind: str
    table: Table
    keys_after: DataFrame | None = None
    taken: DataFrame | None = None
    parents: Mapping[str, DataFrame] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)


def parse_payloads(
    calls_df: DataFrame, table: Table, fields: Sequence[StructField]
) -> DataFrame:
    """Parse each call's `payload` into typed `fields`. `outcome` is 'malformed', 'type' or null."""

    def get_raw_value(name: str) -> Column:
        payload_key = table.sent_as.get(name, name)
        raw_value = try_element_at("fields", lit(payload_key))
        if name not in table.defaults:
            return raw_value
        return when(map_contains_key("fields", payload_key), raw_value).otherwise(
            str(table.defaults[name])
        )

    raw_df = calls_df.withColumn("fields", json_fields(col("payload"))).select(
        "seq",
        "payload",
        col("fields").isNull().alias("malformed"),
        *(get_raw_value(field.name).alias(f"{field.name}_text") for field in fields),
    )
    parsed_cols = {
        field.name: parse(col(f"{field.name}_text"), field.dataType) for field in fields
    }
    type_errors = [
        col(f"{name}_text").isNotNull() & col(name).isNull() for name in parsed_cols
    ]
    type_errors += [
        length(name) > max_length for name, max_length in table.widths.items()
    ]
    outcome = first_rejection_reason(
        (col("malformed"), "malformed"), (any_of(type_errors), "type"), otherwise=None
    )
    return raw_df.withColumns(parsed_cols).select(
        "seq", "payload", *parsed_cols, outcome.alias("outcome")
    )


def load_rows(
    lake: Lake, output: str | None, job_name: str, *specs: LoadSpec
) -> list[DataFrame]:
    """Append the valid rows for all `specs` in one commit and quarantine the rejected payloads.

    Returns one DataFrame per spec with each row's `seq`, `outcome` and loaded columns, which are null for
    rejected rows. Columns that are new to the target table are null in its existing rows.
    """
    version = lake.next_version(output, job_name)
    if not version.committed:
        appends = lake.receipts(*(spec.kind for spec in specs))
        results = {}
        for spec, checked_df in zip(
            specs,
            run_concurrently(
                lake.spark, lambda spec: _validate_load(lake, spec), specs
            ),
        ):
            table_name, existing_schema = spec.table.name, lake[spec.table.name].schema
            valid_df = (
                checked_df.filter(col("outcome").isNull())
                .drop("payload")
                .fillna({"outcome": ACCEPTED})
            )
            if spec.keys_after is not None:
                valid_df = generate_keys(
                    valid_df, spec.keys_after, spec.table.key, ["seq"]
                )
            rejected_df = checked_df.filter(col("outcome").isNotNull()).select(
                "seq", "payload", "outcome"
            )
            schema = StructType(
                [
                    *existing_schema,
                    *(
                        f
                        for f in spec.table.schema
                        if f.name not in existing_schema.names
                    ),
                ]
            )
            appends[table_name] = conform_to_schema(
                valid_df.withColumns(dict(spec.derived)), schema
            )
            results[quarantine_table_name(table_name)] = rejected_df
            results[f"{table_name}_outcomes"] = valid_df.unionByName(
                rejected_df.drop("payload"), allowMissingColumns=True
            )
        version.commit(append=appends, results=results)
    return [version.read(f"{spec.table.name}_outcomes") for spec in specs]


def _validate_load(lake: Lake, spec: LoadSpec) -> DataFrame:
    table = spec.table
    fields = [
        field
        for field in table.schema
        if spec.keys_after is None or field.name != table.key
    ]
    parents = {
        parent: lake[parent] for parent in table.references.values()
    } | spec.parents
    checked_df = materialize(
        validate_rows(
            parse_payloads(lake.calls(spec.kind), table, fields), table, parents
        )
    )
    if spec.taken is None:
        return checked_df
    reason = "primary_key" if table.key in spec.taken.columns else "unique"
    return materialize(
        reject_duplicates(checked_df, spec.taken.columns, "seq", reason, spec.taken)
    )
