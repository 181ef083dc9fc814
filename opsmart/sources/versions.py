"""Versioned job output: a set of Parquet tables committed atomically.

Each attempt writes to its own folders and then creates a small manifest that lists them. Readers resolve
tables through the manifest, so they never see files from an incomplete attempt, and a rerun that finds the
manifest can skip its work. Nothing is overwritten, and committing moves no data files.
"""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from opsmart.session import run_concurrently
from opsmart.sources.files import Folder
from opsmart.sources.scratch import shared_folder

log = logging.getLogger(__name__)

MANIFEST = "_version.json"

Tables = Mapping[str, DataFrame]


class TableRole(StrEnum):
    """How an output table is applied to the lake table of the same name.

    `REPLACE` is a full replacement, `APPEND` holds new rows, `SCREENED` holds the rows that passed
    validation, and `RESULT` is a standalone output that does not change the lake.
    """

    REPLACE = "replace"
    APPEND = "append"
    SCREENED = "screened"
    RESULT = "result"


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return `output` if given, otherwise a unique path under the session's shared folder."""
    return str(output) if output else f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table, which holds the rejected rows of `table` and their `outcome`."""
    return f"{table}_quarantine"


class Version:
    """The tables that `job` writes to the `output` folder.

    A folder is bound to one job, one set of `parameters` and one chain of upstream versions (`earlier`,
    a mapping of version id to folder). Reusing it for a different run raises an error, since the caller
    would otherwise silently get stale results. Omit `job` to read the folder without this check.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        job: str = "",
        earlier: Mapping[str, str] | None = None,
        **parameters: object,
    ):
        self.spark = spark
        self.folder = Folder(spark, output_folder(spark, output, job))
        self.id = uuid.uuid4().hex[:12]
        self.earlier = dict(earlier or {})
        run_config = {"job": job, "after": list(self.earlier), **parameters}
        self._run = json.loads(json.dumps(run_config, default=str))
        self._tables: dict[str, dict] = {}
        self.committed = self.folder.holds(MANIFEST)
        if self.committed:
            manifest = json.loads(self.folder.read_text(MANIFEST))
            if job and manifest["run"] != self._run:
                raise ValueError(
                    f"{self.folder.path} holds {manifest['run']}, not {self._run}."
                )
            self.id = manifest["id"]
            self.earlier = manifest["earlier"]
            self._tables = manifest["tables"]

    def roles(self) -> dict[str, TableRole]:
        """Return a mapping of table name to role."""
        return {
            name: TableRole(metadata["role"]) for name, metadata in self._tables.items()
        }

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet folder."""
        return self.folder / self._tables[name]["folder"]

    def read(self, name: str) -> DataFrame:
        """Read a committed table, or one staged by this attempt."""
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def stage(
        self,
        name: str,
        df: DataFrame,
        role: TableRole = TableRole.RESULT,
        partition_by: Sequence[str] = (),
        file_rows: int = 0,
    ) -> DataFrame:
        """Write a table for a later commit and return a DataFrame backed by the written files.

        Spark knows a stored table's actual size, so staging changes before joining them to a large table
        lets it broadcast a small change set and avoid shuffling the table. `file_rows` caps the rows per file.
        """
        folder = self.folder.new_name(name)
        writer = (
            df.write.option("maxRecordsPerFile", file_rows) if file_rows else df.write
        )
        writer.partitionBy(*partition_by).parquet(self.folder / folder)
        return self._register(name, folder, df.schema, role)

    def discard(self, name: str) -> None:
        """Delete the files of a table staged by this instance. Call only when nothing will read it again."""
        self.folder.discard(self._tables[name]["folder"])

    def stage_screened(self, name: str, validated_df: DataFrame) -> DataFrame:
        """Stage valid rows (null `outcome`) as `name` and quarantine the rest, in a single pass."""
        folder = f"{name}-screened-{self.id}"
        flagged_df = validated_df.withColumn(
            "rejected", col("outcome").isNotNull()
        ).fillna({"outcome": "none"})
        flagged_df.write.partitionBy("rejected", "outcome").parquet(
            self.folder / folder
        )
        for table, partition_path, df, role in (
            (
                name,
                f"{folder}/rejected=false/outcome=none",
                validated_df.drop("outcome"),
                TableRole.SCREENED,
            ),
            (
                quarantine_table_name(name),
                f"{folder}/rejected=true",
                validated_df,
                TableRole.RESULT,
            ),
        ):
            if self.folder.holds(partition_path):
                self._register(table, partition_path, df.schema, role)
            else:
                self.stage(table, df.limit(0), role)
        return self.read(name)

    def commit(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        results: Tables | None = None,
    ) -> None:
        """Write the given tables concurrently, then publish them atomically with any staged tables.

        `replace` holds full table replacements and `append` holds only new rows, so the cost of an
        append depends on the batch size rather than the table size. `results` holds standalone outputs,
        such as outcomes and quarantined rows.
        """
        tables_by_role = {
            TableRole.REPLACE: replace,
            TableRole.APPEND: append,
            TableRole.RESULT: results,
        }
        writes = [
            (*table, role)
            for role, tables in tables_by_role.items()
            for table in (tables or {}).items()
        ]
        run_concurrently(self.spark, lambda stage_args: self.stage(*stage_args), writes)
        manifest = {
            "id": self.id,
            "run": self._run,
            "earlier": self.earlier,
            "tables": self._tables,
        }
        self.folder.write_text(MANIFEST, json.dumps(manifest))
        self.committed = True
        log.info(
            "Committed %s to %s", ", ".join(sorted(self._tables)), self.folder.path
        )

    def _register(
        self, name: str, folder: str, schema: StructType, role: TableRole
    ) -> DataFrame:
        self._tables[name] = {
            "folder": folder,
            "role": role,
            "schema": schema.jsonValue(),
        }
        return self.read(name)
