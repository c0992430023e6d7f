"""Helpers for comparing DataFrames with expected rows or DuckDB results and inspecting query plans."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
        assert columns == list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert_rows_equal(actual, expected.fetchall())


def read_report(report_dir: Path) -> list[dict[str, str]]:
    """Read the records from CSV part files in filename order, using Python's ``csv`` module."""
    records = []
    for part_path in sorted(report_dir.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if node_name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
