"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Dataset:
    """A directory of Parquet input tables that can be read without Spark."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.dir = str(folder)

    def rows(self, table: str, tool: str | None = None) -> list[dict]:
        """Return the rows of a table, optionally filtered by tool."""
        rows = pq.read_table(self.folder / f"{table}.parquet").to_pylist()
        return [row for row in rows if tool is None or row["tool"] == tool]

    def sql(self, query: str) -> list[dict]:
        """Run a DuckDB query over the tables and return the rows as dicts."""
        result = self._connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    @cached_property
    def _connection(self):
        connection = duckdb.connect()
        for file in self.folder.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
            )
        return connection


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted columns default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns).orderBy(*columns))
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def collect_with_json(df: DataFrame, column: str) -> list[dict]:
    """Collect all rows as dicts, parsing the given column as JSON."""
    return [{**row, column: json.loads(row[column])} for row in records(df)]


def pick_columns(row: dict, columns: str) -> dict:
    """Return a copy of the row with only the given space-separated columns."""
    return {column: row[column] for column in columns.split()}


def omit_columns(row: dict, *columns: str) -> dict:
    """Return a copy of the row without the given columns."""
    return {column: value for column, value in row.items() if column not in columns}


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of shuffle bytes written by its jobs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def count_scanned_rows(df: DataFrame) -> int:
    """Run a single-table query with no shuffles and return its scan's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and float rounding errors."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\ngot    {actual_row!r:.1500}\nwanted {expected_row!r:.1500}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _sort_key(row: dict) -> tuple:
    row_values = [row[column] for column in sorted(row)]
    exact_values = [
        repr(value)
        for value in row_values
        if not isinstance(value, float | list | dict)
    ]
    return exact_values, [value for value in row_values if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_is_close(a[key], b[key]) for key in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    both_floats = isinstance(a, float) and isinstance(b, float)
    return both_floats and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
