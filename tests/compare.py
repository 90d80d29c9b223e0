"""Helpers for running DuckDB queries on a folder of tables and comparing results in any row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, query: str, setup: str = "") -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        if setup:
            connection.execute(setup)
        return pa.table(connection.sql(query))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in a sort order that is robust to floating-point rounding."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    count_message = f"{len(actual_rows)} rows found, {len(expected_rows)} expected"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}; {count_message}"
    assert len(actual_rows) == len(expected_rows), count_message


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def snapshot_files(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in local(folder).rglob("*") if path.is_file()
    }


def read_export_files(folder: str) -> list[list[list[str]]]:
    """Read an export's part files in order, splitting each line into tab-separated fields."""
    files = sorted(local(folder).glob("part-*"))
    return [
        [line.split("\t") for line in file.read_text().splitlines()] for file in files
    ]


def read_export_lines(folder: str) -> list[list[str]]:
    """Return an export's header and then its data lines, asserting that all files share the header."""
    files = read_export_files(folder)
    assert all(file[0] == files[0][0] for file in files)
    return [files[0][0], *(line for file in files for line in file[1:])]


def get_file_min_max(df: DataFrame, column: str) -> list[tuple]:
    """Return the min and max of ``column`` for each input file, from its Parquet statistics."""
    ranges = []
    for metadata in map(pq.read_metadata, map(local, df.inputFiles())):
        column_index = metadata.schema.names.index(column)
        stats = [
            metadata.row_group(n).column(column_index).statistics
            for n in range(metadata.num_row_groups)
        ]
        if stats := [stat for stat in stats if stat.has_min_max]:
            ranges.append(
                (min(stat.min for stat in stats), max(stat.max for stat in stats))
            )
    return sorted(ranges)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(mine, theirs) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float):
        return math.isclose(mine, theirs, rel_tol=1e-9)
    return mine == theirs
