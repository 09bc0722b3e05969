"""Helpers for building small tables and comparing results."""

import csv
import io
import json
import math
import os
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from firmatlas.layouts import SCHEMAS

LIST_COLUMNS = "nome cnpj endereco municipio uf email email_contato ddd_1 telefone_1 ddd_2 telefone_2 telefones_norm"
TABLE_SCHEMAS = {name: schema for name, schema in SCHEMAS.items() if name != "lookups"}
TABLE_SCHEMAS["prospects"] = ", ".join(
    ["row_id bigint", *(f"{column} string" for column in LIST_COLUMNS.split())]
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """A table with its full schema. Unnamed columns are null, and rows are numbered unless they have an id."""
    fields = map(str.split, TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[kind]) for column, kind in fields])
    key = schema.names[0]
    numbered = [
        ({key: number} if key.endswith("_id") else {}) | row
        for number, row in enumerate(rows, start=1)
    ]
    assert all(set(row) <= set(schema.names) for row in numbered)
    return pa.Table.from_pylist(numbered, schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write a complete folder of tables, in which those that aren't given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_folder_contents(folder: Path, contents: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(sql))


def read_csv_rows(folder: str | Path) -> list[dict]:
    """A CSV table as another program would read it, part after part."""
    parts = sorted(Path(folder).glob("*.csv"))
    assert parts, f"There is no CSV table in {folder}."
    return [
        row
        for part in parts
        for row in csv.DictReader(io.StringIO(part.read_bytes().decode(), newline=""))
    ]


def read_json_rows(folder: str | Path) -> list[dict]:
    return [
        json.loads(line)
        for part in Path(folder).glob("*.json")
        for line in part.read_bytes().splitlines()
    ]


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Every file below a folder with the time of its last change."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def rows_of(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows as tuples of plain values, in a fixed order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Require equal column names and equal rows in any order. Only floats may differ, by rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    sizes = f"{actual.num_rows} rows, {expected.num_rows} expected"
    for got, wanted in zip(rows_of(actual), rows_of(expected)):
        differing = {
            name: pair
            for name, *pair in zip(actual.column_names, got, wanted)
            if not _values_equal(*pair)
        }
        assert not differing, f"{sizes}; {differing} in {got}"
    assert actual.num_rows == expected.num_rows, sizes


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    """Floats come last, so that rounding cannot change the order."""
    exact = [
        (0, v) if isinstance(v, int) else (1, repr(v))
        for v in row
        if not isinstance(v, float)
    ]
    return exact + [(2, v) for v in row if isinstance(v, float)]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)
