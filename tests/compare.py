"""Order-independent DataFrame assertions and helpers for running reference SQL in DuckDB."""

import hashlib
import math
from pathlib import Path

import duckdb

TABLES = (
    "feed_actions",
    "message_actions",
    "feed_export_lines",
    "message_export_lines",
    "experiment_plans",
    "slice_history",
)

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def database(data_dir):
    """Return an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def list_data_files(directory):
    """Return the Parquet files under a directory. Rewritten files get new names, so rewrites can be detected."""
    return set(Path(directory).rglob("*.parquet"))


def md5_group(identifier, salt, n_groups):
    """Assign an identifier to a group by salted MD5 hash, using Python's arbitrary-precision integers."""
    return (
        int.from_bytes(hashlib.md5(f"{identifier}-{salt}".encode()).digest(), "big")
        % n_groups
    )


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows, including duplicates; floats may differ by ``tolerance``."""
    actual = collect_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the column names, column types and rows of a DuckDB query."""
    connection = database(data_dir)
    expected = connection.sql(sql)
    expected_types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} != {expected.columns} {expected_types}"
    assert_rows(df, expected.fetchall(), tolerance=1e-7)


def _values_equal(a, b, tolerance):
    if (
        a is not None
        and b is not None
        and (isinstance(a, float) or isinstance(b, float))
    ):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b


def _sort_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 5) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
