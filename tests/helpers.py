"""Helpers for building small test inputs and comparing results."""

import math
import sys
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from selvedge.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def at(hours):
    """Return the timestamp ``hours`` hours after the start of 2026."""
    return datetime(2026, 1, 1) + timedelta(hours=hours)


def table(spark, name, *records, **defaults):
    """Build an input DataFrame from dicts. Columns missing from both a record and ``defaults`` are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    rows = [
        [{**defaults, **record}.get(column) for column in schema.names]
        for record in records
    ]
    return spark.createDataFrame(rows, schema)


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(df["value"])).collect()]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return normalize_rows((df.select(*columns) if columns else df).collect())


def normalize_rows(rows):
    """Convert rows to tuples with naive UTC timestamps, sorted by non-float values with floats as tiebreakers."""

    def normalize_value(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            (is_not_null, type(value).__name__, value)
            for is_not_null, value in non_floats
        ], repr(row)

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def assert_same_rows(actual, expected):
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_same_value, left, right)
        ), f"{left} != {right}"


def _same_value(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def get_reference_sql(query):
    """Return the reference SQL for a query function from its module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(df, sql, data_dir, ignore_columns=()):
    """Assert that the schema and rows match DuckDB's result. ``ignore_columns`` are the columns that the SQL omits."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert set(ignore_columns) <= set(df.columns)
    actual_df = df.drop(*ignore_columns)
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df.collect(), expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
