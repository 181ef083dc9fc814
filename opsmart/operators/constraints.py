"""Table constraints. Parquet does not enforce them, so rows are validated here before being written."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import StructType

from opsmart.operators.joins import join_skewed, dangling, resolve

ACCEPTED = "accepted"


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. Nulls satisfy every constraint except `required` and `unique`.

    Attributes:
        name: Table name in the data lake.
        entity: Name of the entity that one row represents.
        columns: Schema as a DDL string. The first column is the primary key.
        required: NOT NULL columns.
        checks: CHECK constraints, as SQL conditions that must not be false.
        references: Mapping from each foreign key column to its parent table.
        unique: Column with a unique constraint. Two nulls count as duplicates.
        widths: Maximum string length per column for incoming rows, in code points.
        defaults: Default values for columns missing from incoming rows.
        sent_as: Source column names in incoming rows, where they differ from the table's.
        repeats: Whether the stored table may contain exact duplicate rows.
    """

    name: str
    entity: str
    columns: str
    required: Sequence[str] = ()
    checks: Sequence[str] = ()
    references: Mapping[str, str] = field(default_factory=dict)
    unique: str | None = None
    widths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    sent_as: Mapping[str, str] = field(default_factory=dict)
    repeats: bool = False

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.columns.split()[0]

    @cached_property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)


def one_of(column: str, values: Iterable[str]) -> str:
    """Build a SQL IN condition for `column`. Values must be simple strings that need no escaping."""
    return f"{column} IN ({', '.join(map(repr, values))})"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_rejection_reason(
    *rules: tuple[Column, str], otherwise: str | None = ACCEPTED
) -> Column:
    """Return the reason of the first rule whose condition is true. A null condition does not reject the row."""
    reason = reduce(lambda acc, rule: acc.when(*rule), rules[1:], when(*rules[0]))
    return reason.otherwise(otherwise)


def is_accepted() -> Column:
    """Return whether a row's `outcome` is `ACCEPTED`."""
    return col("outcome") == ACCEPTED


def first_violation(
    required: Sequence[str], checks: Sequence[str], has_orphan: Column
) -> Column:
    """Return the type of the first constraint that a row violates, or null if there is none."""
    return first_rejection_reason(
        (_violates_any([f"{column} IS NOT NULL" for column in required]), "not_null"),
        (_violates_any(checks), "check"),
        (has_orphan, "foreign_key"),
        otherwise=None,
    )


def validate_rows(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Set `outcome` to the first row-level constraint violation, leaving it null for valid rows.

    An existing outcome takes precedence. Uniqueness is checked separately by `reject_duplicates`.
    """
    resolved_df = resolve(
        df, **{column: parents[parent] for column, parent in table.references.items()}
    )
    violation = first_violation(
        table.required, table.checks, any_of(map(dangling, table.references))
    )
    outcome = coalesce("outcome", violation) if "outcome" in df.columns else violation
    return resolved_df.select(*df.drop("outcome").columns, outcome.alias("outcome"))


def reject_duplicates(
    validated_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    reason: str,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Keep the first valid row per key, ordered by `order_col`, and mark the other valid rows as rejected.

    `taken` holds existing keys, with one column per entry in `keys`; every row that matches one is rejected.
    Nulls compare as equal. Rows that are already rejected are ignored when detecting duplicates.
    """
    first_seen_df = (
        validated_df.filter(col("outcome").isNull())
        .groupBy(*keys)
        .agg(F.min(order_col).alias("_first"))
    )
    if taken is not None:
        first_seen_df = join_skewed(
            first_seen_df, taken.toDF(*keys), keys, "left_anti", nulls_match=True
        )
    duplicate_reason = when(~col(order_col).eqNullSafe(col("_first")), reason)
    joined_df = join_skewed(validated_df, first_seen_df, keys, nulls_match=True)
    return joined_df.withColumn("outcome", coalesce("outcome", duplicate_reason)).drop(
        "_first"
    )


def _violates_any(conditions: Sequence[str]) -> Column:
    return expr(
        " OR ".join(f"NOT ({condition})" for condition in conditions) or "false"
    )
