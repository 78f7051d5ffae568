"""Helpers for building small test inputs and comparing results. All records are synthetic."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from topupflow.operators.records import FIELDS
from topupflow.plans.expected import load_expected_sql, inline_shared_views
from topupflow.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 5, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def format_timestamp(timestamp: datetime) -> str:
    return (
        f"{timestamp.year:04}{timestamp:%m%d%H%M%S}{timestamp.microsecond // 1000:03}"
    )


def make_notification(
    start: datetime = NOON, suffix: str = "1", took_ms: int = 1000, **overrides
) -> dict:
    """Build a valid, successful notification, then apply any field overrides by JSON key."""
    return {
        "serviceName": "reChargeNotifyReq",
        "requestId": format_timestamp(start) + suffix,
        "receiveNotifyTime": format_timestamp(start + timedelta(milliseconds=took_ms)),
        "chargefee": "10",
        "provinceCode": "1",
        "bussinessRst": "0000",
        **overrides,
    }


def failure(start: datetime = NOON, suffix: str = "1", **overrides) -> dict:
    return make_notification(start, suffix, **{"bussinessRst": "9999", **overrides})


def request(start: datetime = NOON, suffix: str = "1", **overrides) -> dict:
    return make_notification(
        start,
        suffix,
        **{"serviceName": "sendRechargeReq", "receiveNotifyTime": None, **overrides},
    )


def as_text(record: dict | str | None) -> str | None:
    return json.dumps(record) if isinstance(record, dict) else record


def make_history_row(record_id: int, record: dict, logged_at: datetime = NOON) -> tuple:
    return (record_id, logged_at, *(record.get(key) for key in FIELDS))


def make_message_row(
    message_id: int,
    record: dict | str | None,
    arrived_at: datetime = NOON,
    shard: int = 0,
) -> tuple:
    return (message_id, shard, message_id * 3, arrived_at, as_text(record))


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    fields = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_folder(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each source table as Parquet and return the directory path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _run_sql(data_dir: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(data_dir: Path | str, query: str) -> list[tuple]:
    """Run a DuckDB query against the shared views over the data directory and return its rows."""
    return _run_sql(data_dir, inline_shared_views(query))[1]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    actual_df: DataFrame, plan_name: str, data_dir: Path | str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the plan's reference SQL query."""
    expected_columns, expected_rows = _run_sql(data_dir, load_expected_sql(plan_name))
    assert actual_df.columns == expected_columns
    assert_rows_equal(actual_df, expected_rows)
