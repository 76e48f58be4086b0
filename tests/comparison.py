"""Helpers for comparing Spark results with DuckDB reference SQL and expected rows."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boothplan.sql_statements import SqlStatements


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert collect_row_counts(df) == Counter(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in the directory."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return conn


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the schema and rows match the SQL result, comparing doubles with a relative tolerance."""
    with connect_duckdb(data_dir) as conn:
        conn.execute(f"CREATE TEMP TABLE expected AS {statement}")
        conn.register("actual", df.toArrow())
        schema = [row[:2] for row in conn.sql("DESCRIBE expected").fetchall()]
        assert [row[:2] for row in conn.sql("DESCRIBE actual").fetchall()] == schema
        order_by = ", ".join(
            f'"{name}"'
            for name, dtype in sorted(schema, key=lambda column: column[1] == "DOUBLE")
        )
        actual, expected = (
            pa.table(conn.sql(f"FROM {table} ORDER BY {order_by}"))
            for table in ("actual", "expected")
        )
    assert actual.num_rows == expected.num_rows
    for name, dtype in schema:
        if dtype == "DOUBLE":
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                (left, right) for left, right in row_pairs if left[name] != right[name]
            )
            raise AssertionError(
                f"{name} differs: found {actual_row}, expected {expected_row}"
            )


def list_data_files(data_dir: str) -> set[Path]:
    """List the Parquet part files under a directory, recursively. Every write produces new file names."""
    return set(Path(data_dir).rglob("part-*.parquet"))


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[i] + (left_char != right_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def fetch_sql_rows(data_dir: str, name: str) -> list[dict]:
    """Fetch the rows of a raw table or of one of the package's SQL statements."""
    statements = SqlStatements()
    with connect_duckdb(data_dir) as conn:
        return pa.table(
            conn.sql(
                statements.standalone(name) if name in statements else f"FROM {name}"
            )
        ).to_pylist()
