"""Test helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from itertools import compress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from lotwise.jobs import JOBS
from lotwise.sources.schemas import INPUT_TABLES

MONDAY = datetime(2025, 10, 6)

_ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "double": "float64",
    "timestamp_ntz": "timestamp[us]",
}


def arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.split(","))
    return pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from flat rows, using Arrow to avoid starting a Python worker."""
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn("value")).toArrow()[0].to_pylist()


def make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table. Required IDs and timestamps get defaults; other columns default to null."""
    schema = arrow_schema(INPUT_TABLES[name])
    records = []
    for row_number, row in enumerate(rows, 1):
        assert set(row) <= set(schema.names), set(row) - set(schema.names)
        defaults = {
            "objectid": f"{row_number:06d}",
            "file_name": f"file_{row_number}",
            "app": "owner",
            "kind": "tap",
        }
        defaults |= dict.fromkeys(
            ["file_id", "search_id", "request_id", "boundary_id", "filter_id"],
            row_number,
        )
        defaults |= {
            column: MONDAY for column in schema.names if column.endswith("_at")
        }
        records.append(defaults | row)
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, rows), INPUT_TABLES[name])


def write_inputs(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_input_table(name, tables.pop(name, [])), input_dir / f"{name}.parquet"
        )
    assert not tables
    return str(input_dir)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After the DataFrame has been collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def current_release(output_dir: Path, series: str = "maps") -> Path:
    """Return the release directory that the series' current.json points to."""
    series_dir = output_dir / "public" / series
    return series_dir / json.loads((series_dir / "current.json").read_text())["release"]


def tile_files(output_dir: Path, series: str = "maps") -> dict[tuple[int, ...], Path]:
    tiles_dir = current_release(output_dir, series) / "tiles/properties"
    files = (path for path in tiles_dir.rglob("*") if path.is_file())
    return {
        tuple(
            map(int, str(path.relative_to(tiles_dir)).removesuffix(".pbf").split("/"))
        ): path
        for path in files
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference SQL from its sibling `_sql` module, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a relative or absolute tolerance."""

    def sort_key(row: tuple) -> tuple:
        float_mask = [
            isinstance(value, float) and math.isfinite(value) for value in row
        ]
        exact_part = [
            "float" if is_finite_float else repr(value)
            for value, is_finite_float in zip(row, float_mask)
        ]
        return exact_part, [
            float(f"{value:.7g}") for value in compress(row, float_mask)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            ) or repr(left) == repr(right)
        return left == right and type(left) is type(right)

    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def assert_matches_sql(result_df: DataFrame, job_name: str, data_dir: str) -> None:
    assert_same_table(
        result_df.toArrow(),
        connect_duckdb(data_dir).sql(get_reference_sql(job_name)).to_arrow_table(),
    )
