"""Helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from tabflow.execution import create_local_table

NAN, INF = math.nan, math.inf


def frame(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return create_local_table(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_arrow_type, actual.schema.types)) == list(
        map(_normalize_arrow_type, expected.schema.types)
    )
    try:
        assert_same_rows(
            *(
                [row.values() for row in table.to_pylist()]
                for table in (actual, expected)
            )
        )
    except AssertionError as error:
        error.add_note(f"On the tables in {data_dir}.")
        raise


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, _rows(rows)), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_file_mtimes(directory):
    """Return the modification time of each part file, for checking that no data was rewritten."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _rows(rows):
    return rows.collect() if hasattr(rows, "collect") else rows


def _normalize_arrow_type(arrow_type):
    return str(getattr(arrow_type, "value_type", arrow_type))


def _row_sort_key(row):
    """Build a sort key with non-float values first, so that floating-point error cannot reorder rows."""
    float_mask = [isinstance(value, float) for value in row]
    exact_values = [
        repr(value) for value, is_float in zip(row, float_mask) if not is_float
    ]
    return exact_values, [
        repr(round(value, 6) + 0.0)
        for value, is_float in zip(row, float_mask)
        if is_float
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
