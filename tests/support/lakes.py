"""Helpers for writing small test lakes from Python rows and reading lakes without Spark."""

from datetime import datetime
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsmart.sources.schemas import TABLES


def write_table(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLES[table]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_lake(folder, **tables):
    assert tables.keys() <= TABLES.keys()
    for table in TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


@cache
def read_lake(folder):
    """Read every table as a list of dicts, keyed by table name."""
    return {
        table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        for table in TABLES
    }


def run_sql(folder, statement):
    """Run a SQL statement against the lake in DuckDB and return an Arrow table."""
    return _open_database(folder).sql(statement).to_arrow_table()


@cache
def _open_database(folder):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def lookup(kind, key, name=None, **columns):
    return {"lookup_id": key, "kind": kind, "name": name, **columns}


def person(kind, key, **columns):
    return {"person_id": key, "kind": kind, "email": f"{key}@example.test", **columns}


def asset(kind, key, **columns):
    return {"asset_id": key, "kind": kind, "code": f"C{key}", **columns}


def call(kind, seq, **arguments):
    return {"seq": seq, "sent_at": datetime(2017, 5, 1), "kind": kind, **arguments}


def spares(*entries):
    return [
        {"serial_number": serial_number, "quantity": quantity}
        for serial_number, quantity in entries
    ]
