"""Helpers for building small test archives, running reference SQL in DuckDB and comparing results."""

import json
import math
import os
import threading
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.definitions import build_reference_sql
from tillstream.scratch import create_scratch_dir

NOON = datetime(2024, 3, 12, 12, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_CDC_COLUMNS_TYPE = pa.list_(
    pa.struct({"col_name": pa.string(), "col_value": pa.string()})
)
_TOPIC_SCHEMA = pa.schema(
    {"msg_id": pa.int64(), "arrived_at": _TIMESTAMP_TYPE, "payload": pa.string()}
)
SCHEMAS = {
    **dict.fromkeys(
        ["startup_topic", "event_topic", "order_topic", "detail_topic", "user_topic"],
        _TOPIC_SCHEMA,
    ),
    "cdc_entries": pa.schema(
        {
            "entry_id": pa.int64(),
            "executed_at": _TIMESTAMP_TYPE,
            **dict.fromkeys(["entry_type", "source_table", "event_type"], pa.string()),
            "row_images": pa.list_(
                pa.struct(
                    {"before_cols": _CDC_COLUMNS_TYPE, "after_cols": _CDC_COLUMNS_TYPE}
                )
            ),
        }
    ),
    "device_reviews": pa.schema(
        {
            "review_id": pa.int64(),
            "mid": pa.string(),
            "reviewed_at": _TIMESTAMP_TYPE,
            "is_abuser": pa.bool_(),
        }
    ),
    "search_requests": pa.schema(
        {
            "request_id": pa.int64(),
            **dict.fromkeys(["dt", "keyword", "user_level"], pa.string()),
            **dict.fromkeys(["startpage", "page_size"], pa.int32()),
        }
    ),
    "payload_repairs": pa.schema(
        {
            "repair_id": pa.int64(),
            "topic": pa.string(),
            "msg_id": pa.int64(),
            "payload": pa.string(),
        }
    ),
    "provinces": pa.schema(
        dict.fromkeys(["province_id", "province_name"], pa.string())
    ),
}

_DATABASES = {}
_DATABASE_LOCK = threading.Lock()


def at(seconds):
    """Return the timestamp ``seconds`` after noon UTC on 2024-03-12."""
    return NOON + timedelta(seconds=seconds)


def epoch_millis_at(seconds):
    return round(at(seconds).timestamp() * 1000)


def get_sample_data_dir(scale):
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_temp_dir(spark):
    return create_scratch_dir(spark, "test").removeprefix("file:")


def messages(*timed_payloads, first_id=0):
    """Build topic rows from (seconds after noon, payload) pairs, serializing dict payloads as JSON."""
    return [
        (
            msg_id,
            at(seconds),
            json.dumps(payload) if isinstance(payload, dict) else payload,
        )
        for msg_id, (seconds, payload) in enumerate(timed_payloads, first_id)
    ]


def append_rows(archive_dir, **tables):
    """Append row tuples to the named tables in ``archive_dir``, writing one Parquet file per table."""
    for name, rows in tables.items():
        table_dir = Path(archive_dir, f"{name}.parquet")
        table_dir.mkdir(exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
        )
        pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def create_archive(spark, **tables):
    """Create an archive of all input tables and return its path. Unspecified tables are empty."""
    archive_dir = create_temp_dir(spark)
    append_rows(archive_dir, **dict.fromkeys(SCHEMAS, ()) | tables)
    return archive_dir


def read_table_rows(archive_dir, name):
    """Read an input table as a list of row tuples."""
    table = pq.read_table(f"{archive_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(name, archive_dir):
    """Run the named reference query against an archive and return an Arrow table."""
    with _DATABASE_LOCK:
        if archive_dir not in _DATABASES:
            connection = _DATABASES[archive_dir] = duckdb.connect(config={"threads": 2})
            for table_name in SCHEMAS:
                connection.register(
                    table_name, pq.read_table(f"{archive_dir}/{table_name}.parquet")
                )
            connection.execute(
                f"CREATE TABLE messages AS {build_reference_sql('messages')}"
            )
        return (
            _DATABASES[archive_dir]
            .sql(build_reference_sql(name, given=["messages"]))
            .to_arrow_table()
        )


def to_sorted_tuples(data):
    """Convert a DataFrame or Arrow table to sorted row tuples, with timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [
        (
            [
                value and value.astimezone(UTC)
                for value in column.cast(_TIMESTAMP_TYPE).to_pylist()
            ]
            if pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame's rows equal the expected tuples, ignoring row order."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def assert_matches_reference(actual_df, name, archive_dir):
    """Assert that a DataFrame's schema and rows match the result of the named reference query."""
    actual = actual_df.toArrow()
    expected = run_reference_sql(name, archive_dir)
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    assert_rows_equal(actual, to_sorted_tuples(expected))


def _columns(table):
    return from_arrow_schema(table.schema).simpleString()


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
