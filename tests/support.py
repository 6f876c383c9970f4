"""Helpers for comparing Spark results with DuckDB and pure Python references."""

import inspect
import math
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotaste.plans.common_sql import RATED, WATCHED


def runs(*queries):
    """Parametrize a test over ``queries`` so that it checks the ``outcome`` of each."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@dataclass(frozen=True)
class Outcome:
    """A query's result and its output directory."""

    result: pa.Table
    out_dir: Path


@dataclass(frozen=True)
class Dataset:
    """A data directory and the Spark session used to query it."""

    spark: SparkSession
    folder: str

    def run(self, query, **options) -> DataFrame:
        return query(self.spark, self.folder, **options)

    def outcome(self, query, out_dir: Path) -> Outcome:
        options = (
            {"out_dir": str(out_dir)}
            if "out_dir" in inspect.signature(query).parameters
            else {}
        )
        return Outcome(self.run(query, **options).toArrow(), out_dir)

    def sql(self, statement: str) -> pa.Table:
        return run_sql(self.folder, statement)

    def ratings(self, condition: str = "true") -> pd.DataFrame:
        """Return the valid ratings that match ``condition``."""
        return self.sql(
            f"WITH {RATED} SELECT * FROM rated WHERE {condition}"
        ).to_pandas()

    def watches(self, condition: str = "true") -> pd.DataFrame:
        """Return the watches with non-null user and item ids that match ``condition``."""
        return self.sql(
            f"WITH {WATCHED} SELECT * FROM watched WHERE {condition}"
        ).to_pandas()


def table(spark: SparkSession, values: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in values], arrow_schema
        )
    )


def collect_sets_by_key(
    df: pd.DataFrame, key_col: str, value_col: str
) -> dict[int, set[int]]:
    """Return the distinct values of ``value_col``, grouped by ``key_col``."""
    return {key: set(values) for key, values in df.groupby(key_col)[value_col]}


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write ``lines`` as a text file without a trailing newline and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def read_text(directory: Path | str) -> list[str]:
    """Read the lines of all part files in ``directory``, in filename order."""
    return (
        b"".join(part.read_bytes() for part in sorted(Path(directory).glob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def get_file_timestamps(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, for asserting that nothing changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect(config={"threads": 4, "memory_limit": "6GB"}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect sorted rows as tuples, converting structs and lists to tuples and timestamps to epoch seconds."""
    columns = (
        [_plain(value) for value in column.to_pylist()]
        for column in _to_arrow(result).columns
    )
    return sorted(zip(*columns), key=lambda row: [_sort_key(value) for value in row])


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to nine decimals."""
    actual_table = _to_arrow(actual)
    assert [(f.name, _normalise_type(f.type)) for f in actual_table.schema] == [
        (f.name, _normalise_type(f.type)) for f in expected.schema
    ]
    assert (
        actual_table.num_rows == expected.num_rows
    ), f"{actual_table.num_rows} rows, not {expected.num_rows}"
    for got, wanted in zip(rows(actual_table), rows(expected)):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, list):
        return tuple(map(_plain, value))
    return value.timestamp() if isinstance(value, datetime) else value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1, float(f"{value:.12g}") if isinstance(value, float) else value)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted


def _normalise_type(data_type: pa.DataType):
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return [_normalise_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalise_type(field.type) for field in data_type}
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )
