"""Test helpers for writing small station datasets and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coachyard.schema.column_types import Amount, Text, Timestamp
from coachyard.schema.tables import STORED_TABLES, TABLES, TRIPS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime(2025, 3, 10, 12)


def _arrow_field(field) -> tuple[str, pa.DataType]:
    if isinstance(field.type, Amount):
        return field.name, pa.decimal128(field.type.precision, field.type.scale)
    return field.name, ARROW_TYPES[field.type.spark_type]


_TRIP_IMAGE_TYPE = pa.struct([_arrow_field(TRIPS[name]) for name in TRIPS.attributes])
ARROW_SCHEMAS = {
    **{
        table.name: pa.schema(map(_arrow_field, table.fields))
        for table in STORED_TABLES
    },
    "trip_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "request_kind": pa.string(),
            "trip_id": pa.int64(),
            "price": pa.decimal128(7, 2),
            "quantity": pa.int32(),
            "new_status": pa.string(),
            "user_id": pa.string(),
            "requested_at": pa.timestamp("us"),
        }
    ),
    "trip_changes": pa.schema(
        {
            "change_seq": pa.int64(),
            "trans_action": pa.string(),
            "trip_id": pa.int64(),
            "old_row": _TRIP_IMAGE_TYPE,
            "new_row": _TRIP_IMAGE_TYPE,
            "user_id": pa.string(),
            "changed_at": pa.timestamp("us"),
        }
    ),
    "staged_rows": pa.schema(
        {
            "row_id": pa.int64(),
            "table_name": pa.string(),
            "payload": pa.string(),
            "received_at": pa.timestamp("us"),
        }
    ),
}
DEFAULT_NULL_COLUMNS = {
    "booking_details": {"extension_id", "refund_id"},
    "trip_requests": {"trip_id", "price", "quantity", "new_status"},
    "trip_changes": {"old_row", "new_row"},
}


def sample_folder(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows, filling omitted required columns with safe defaults."""

    def resolve_value(row: dict, field: pa.Field):
        if field.name in row or field.name in DEFAULT_NULL_COLUMNS.get(table_name, ()):
            value = row.get(field.name)
        elif pa.types.is_timestamp(field.type):
            value = NOON
        elif pa.types.is_string(field.type):
            value = {"status": "Booked", "trip_status": "Scheduled"}.get(
                field.name, "x"
            )
        else:
            value = 1
        is_decimal = value is not None and pa.types.is_decimal(field.type)
        return Decimal(str(value)) if is_decimal else value

    schema = ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [{f.name: resolve_value(row, f) for f in schema} for row in rows], schema
    )


def write_station(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet station export. Omitted tables and feeds are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in ARROW_SCHEMAS:
        table = to_arrow(name, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=2000)
    return str(folder)


def make_records(column_names: str, *rows: tuple) -> list[dict]:
    """Build records for ``write_station`` from space-separated column names and row tuples."""
    return [dict(zip(column_names.split(), row)) for row in rows]


def staged(
    row_id: int, table_name: str, omit: tuple[str, ...] = (), **overrides
) -> dict:
    """Build a staged row with valid values for required columns, unless overridden or omitted."""
    payload = {}
    for field in TABLES[table_name].fields:
        if field.required and field.default is None and field.name not in omit:
            payload[field.name] = {Text: "x", Timestamp: "10/03/2025"}.get(
                type(field.type), "1"
            )
    payload.update(
        {
            name: None if value is None else str(value)
            for name, value in overrides.items()
        }
    )
    return {"row_id": row_id, "table_name": table_name, "payload": json.dumps(payload)}


def make_df(spark: SparkSession, column_names: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame from space-separated column names and row tuples."""
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), map(list, zip(*rows)))))
    )


def run_sql(folder: str, sql: str, tables: Iterable[str] = ARROW_SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats match within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
