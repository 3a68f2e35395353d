"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from loamline.definitions import build_query
from loamline.schemas import INPUT_TABLES
from loamline.storage import table_path

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_TABLES:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
    return connection


def query(input_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the input tables in ``input_dir`` and return its rows."""
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def read_output_rows(output_dir: Path | str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns (default: all) of a job's output table as tuples, without Spark."""
    return [
        tuple(row.values()) for row in read_output_records(output_dir, table, *columns)
    ]


def read_output_records(
    output_dir: Path | str, table: str, *columns: str
) -> list[dict]:
    """Like ``read_output_rows``, but return dicts keyed by column name.

    Depending on the layout, read the active slices, a plain table, or the union of all batches.
    """
    batches = sorted(
        Path(output_dir).glob("batch=*"),
        key=lambda path: int(path.name[len("batch=") :]),
    )
    plain_path = Path(table_path(str(output_dir), table))
    selected_columns = list(columns) or None
    if any((batch / f"table={table}").exists() for batch in batches):
        manifest = pq.read_table(
            batches[-1] / "in_force.parquet", partitioning=None
        ).to_pylist()
        slices = (row for row in manifest if row["table"] == table)
        path_template = "batch={batch}/table={table}/part={part}/slice={slice}"
        paths = [Path(output_dir, path_template.format(**row)) for row in slices]
    elif plain_path.exists() or not batches:
        return pq.read_table(plain_path, columns=selected_columns).to_pylist()
    else:
        paths = Path(output_dir).glob(f"batch=*/{plain_path.name}")
    parts = (
        pq.read_table(path, columns=selected_columns, partitioning=None)
        for path in paths
    )
    return [row for part in parts for row in part.to_pylist()]


def fail_after(monkeypatch, cls: type, method_name: str) -> None:
    """Patch a method to raise after it completes, simulating a crash at that point."""
    original_method = getattr(cls, method_name)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(cls, method_name, call_then_raise)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert equal rows, including duplicates, in any order and with a 1e-9 float tolerance."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and (
            actual_row == expected_row or all(map(_is_close, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, input_dir: str
) -> None:
    """Assert that the result has the same schema and rows as the named reference query."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(build_query(query_name))
        spark_types = [
            DUCKDB_TO_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, spark_types)), result.dtypes
        assert_same_rows(result, expected.fetchall())


def _sort_key(row: Sequence) -> tuple[str, list[str]]:
    exact_values = [value for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{round(value, 9) + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
    return repr(exact_values), rounded_floats


def _is_close(got: object, due: object) -> bool:
    if isinstance(got, float) and isinstance(due, float):
        both_nan = math.isnan(got) and math.isnan(due)
        return both_nan or math.isclose(got, due, rel_tol=1e-9, abs_tol=1e-9)
    return got == due
