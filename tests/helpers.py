"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_input_file(table_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to a table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in to_tuples(df.select(name))]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(query))


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares floats last, so rounding differences cannot misalign rows."""
    exact_key = tuple(
        "" if value is None or isinstance(value, float | list) else str(value)
        for value in row
    )
    return exact_key, tuple(
        value if isinstance(value, float) else -math.inf for value in row
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 0.0,
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use the relative ``tolerance``."""
    actual_rows = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is\n{mismatches[0][0]} for\n{mismatches[0][1]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, query: str, data_dir: str, tolerance: float = 0.0
) -> None:
    actual_table = actual_df.toArrow()
    expected_table = run_sql(query, data_dir)
    assert actual_table.column_names == expected_table.column_names
    nullable_schema = pa.schema(
        [field.with_nullable(True) for field in actual_table.schema]
    )
    assert_rows_equal(
        to_tuples(actual_table),
        to_tuples(expected_table.cast(nullable_schema)),
        tolerance,
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
