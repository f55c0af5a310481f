"""Helpers for collecting and comparing query results."""

from __future__ import annotations

import io
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime

import duckdb

from ledgertrail.plans.definitions import build_definition
from ledgertrail.sources.tables import SCHEMAS, table_path


def normalize_value(value):
    """Recursively convert timestamps to epoch seconds, and structs and arrays to tuples."""
    if isinstance(value, datetime):
        return (value if value.tzinfo else value.replace(tzinfo=UTC)).timestamp()
    if isinstance(value, dict):
        return tuple(map(normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(normalize_value, value))
    return value


def rows(df):
    """Collect a DataFrame as a sorted list of normalized tuples."""
    return sort_nulls_first(normalize_value(df.toArrow().to_pylist()))


def sort_nulls_first(records):
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_explain_output(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_sql(folder, sql):
    """Run DuckDB SQL over the tables in `folder` and return the column names and sorted, normalized rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(folder, table_name)).create_view(
                table_name
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], sort_nulls_first(
            normalize_value(cursor.fetchall())
        )


def run_reference_query(folder, name):
    """Run the named SQL definition in DuckDB and return its rows."""
    return run_sql(folder, build_definition(name))[1]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point summation error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(sort_nulls_first(actual), sort_nulls_first(expected)):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"


@contextmanager
def prefetch_query_results(request, spark, plans, folders):
    """Yield futures of `(columns, rows)`, keyed by the `(name, tables)` parameters of the module's selected tests.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name, tables):
        df = plans[name](spark, folders[tables])
        return df.columns, rows(df)

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "tables" in item.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run_query, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _approx_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
