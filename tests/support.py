"""Helpers for building test data and comparing results with each other and with DuckDB."""

import json
import math
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tradelake.queries.statements import load_statement
from tradelake.sources.tables import INPUT_TABLES


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_message(trade_id="T1", **overrides) -> dict:
    """Build a raw message from valid defaults and any ``overrides``."""
    return {
        "trade_id": trade_id,
        "version": "1",
        "symbol": "ALDER",
        "side": "BUY",
        "quantity": "100",
        "price": "10.5",
        "executed_at": "2026-07-01T10:00:00Z",
        "desk": "EQUITY",
        "ingested_at": parse_utc("2026-07-01 12:00"),
        "source_file": "a.json",
        **overrides,
    }


def trade(trade_id="T1", quantity=100, price=10, **overrides) -> dict:
    """Build a staged or curated trade row."""
    quantity = Decimal(quantity)
    price = Decimal(price)
    return {
        "trade_id": trade_id,
        "version": 1,
        "symbol": "ALDER",
        "side": "BUY",
        "quantity": quantity,
        "price": price,
        "notional": round(quantity * price, 6),
        "executed_at": parse_utc("2026-07-01 10:00"),
        "desk": "EQUITY",
        "updated_at": parse_utc("2026-07-02 05:30"),
        **overrides,
    }


def record(record_id, trade_id="T1", **overrides) -> dict:
    """Build a clearing record that matches ``trade(trade_id)``."""
    return {
        **trade(trade_id),
        "record_id": record_id,
        "received_at": parse_utc("2026-07-01 18:00"),
        **overrides,
    }


def job(name, *depends_on, **overrides) -> dict:
    """Build a job catalog row."""
    defaults = {"command": "run", "max_retries": 3, "priority": "Normal"}
    return {"job_name": name, "depends_on": list(depends_on), **defaults, **overrides}


def run(
    run_id, name="A", status="Succeeded", start="06:00", end="06:10", **overrides
) -> dict:
    """Build a job run row dated 1 July 2026."""
    started_at, completed_at = (
        time and parse_utc(f"2026-07-01 {time}") for time in (start, end)
    )
    timestamps = {"started_at": started_at, "completed_at": completed_at}
    return {
        "run_id": run_id,
        "job_name": name,
        "status": status,
        "attempt": 1,
        **timestamps,
        **overrides,
    }


def attempt(
    run_id, attempt_no, status="Failed", start="06:00:00", end="06:00:10", error=None
) -> dict:
    """Build a row for one attempt of a job run, dated 1 July 2026."""
    return {
        **run(run_id, status=status, start=start, end=end),
        "attempt_no": attempt_no,
        "error_message": error,
    }


def drop(folder: Path, name: str, *lines: dict | str) -> None:
    """Write a JSON Lines landing file to ``folder``. Dicts are serialized and strings are written verbatim."""
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(
        "\n".join(
            x if isinstance(x, str) else json.dumps(x, default=str) for x in lines
        )
    )


def stop(*_):
    """Simulate a job interruption when patched in place of a step."""
    raise InterruptedError("stopped")


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts. Keys not in the schema are ignored, and missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(
            list(rows_by_table.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps as timezone-aware datetimes."""
    return _normalize_arrow_types(df.toArrow()).to_pylist()


def values(df, *columns) -> list:
    """Collect sorted rows as tuples, or as scalars if exactly one column is specified."""
    rows = _sorted_tuples((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each input table registered as a view of the same name."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_duckdb(df, name: str, data_dir) -> None:
    """Assert that ``df`` has the same columns, types and rows as the named query run in DuckDB."""
    assert_tables_equal(
        df.toArrow(),
        connect_duckdb(data_dir).sql(load_statement(name)).to_arrow_table(),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    actual = _normalize_arrow_types(actual)
    expected = _normalize_arrow_types(expected)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    for got, wanted in zip(_sorted_tuples(actual), _sorted_tuples(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"
    assert actual.num_rows == expected.num_rows


def _normalize_arrow_types(table: pa.Table) -> pa.Table:
    """Normalize type details that vary between engines: time zones and list element nullability."""

    def normalize_type(dtype):
        if pa.types.is_list(dtype):
            return pa.list_(dtype.value_type)
        return pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            [sort_key(item) for item in value] if isinstance(value, list) else value,
        )

    rows = zip(
        *(column.to_pylist() for column in _normalize_arrow_types(table).columns)
    )
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
