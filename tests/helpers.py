"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb

from skyalmanac.plans.columns import small_frame
from skyalmanac.sources.schemas import LINES_SCHEMA


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Build a (file name, line number, text) row for each line of each file."""
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def make_lines_df(spark, lines: list[str], file_name: str = "input.txt"):
    return small_frame(spark, make_line_rows({file_name: lines}), LINES_SCHEMA)


def write_files(
    directory: Path,
    files: dict[str, list[str]],
    line_end: str = "\n",
    encoding: str = "utf-8",
) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes(
            "".join(line + line_end for line in lines).encode(encoding)
        )
    return str(directory)


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `root` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(root).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other and type(one) is type(other)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same multiset of rows, within floating-point tolerance."""
    for one, other in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"{one} is not the expected {other}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not the expected {len(expected)}"


def assert_matches_sql(df, root: str, sql: str) -> None:
    columns, expected = run_sql(root, sql)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
