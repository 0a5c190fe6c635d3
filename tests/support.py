"""Shared test helpers for loading input data into DuckDB and comparing results regardless of row order."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skillgrade.queries import QUERIES
from skillgrade.schemas import INPUT_SCHEMAS
from skillgrade.sources.tables import create_literal_df
from skillgrade.sources.workspace import CHECKPOINT_SETTING, scratch
from skillgrade.statements import load_statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load each input table found in ``data_dir`` under its own name."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(path)]
            )
    return connection


def run_reference_sql(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return the result as an Arrow table."""
    return connection.sql(load_statement(name)).to_arrow_table()


def replace_table_rows(
    connection: duckdb.DuckDBPyConnection, name: str, rows: Iterable[Mapping]
) -> None:
    """Replace the rows of a DuckDB input table, filling missing columns with nulls."""
    table = pa.Table.from_pylist(
        list(rows), connection.sql(f"FROM {name} LIMIT 0").to_arrow_table().schema
    )
    connection.register("replacement", table)
    connection.execute(f"CREATE OR REPLACE TABLE {name} AS FROM replacement")


def create_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with nulls."""
    return create_literal_df(
        spark,
        [dict.fromkeys(INPUT_SCHEMAS[name]) | dict(row) for row in rows],
        INPUT_SCHEMAS[name],
    )


def _run_query_with_cleanup(spark: SparkSession, data_dir: str, name: str) -> pa.Table:
    with scratch() as scratch_scope:
        result_df = scratch_scope.keep(QUERIES[name](spark, data_dir))
        assert not list(
            scratch_scope
        ), f"{name} leaves scratch tables that its result does not read: {list(scratch_scope)}"
    return result_df.toArrow()


def run_queries(
    spark: SparkSession, data_dir: str, query_names: Iterable[str]
) -> dict[str, Future]:
    """Return a completed future of each query's Arrow table. Small queries mostly wait, so run them concurrently."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(_run_query_with_cleanup, spark, data_dir, name)
            for name in query_names
        }


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the library's scratch tables in the session's checkpoint directory."""
    return {
        path.name
        for path in Path(spark.conf.get(CHECKPOINT_SETTING)).glob(
            f"*-{'[0-9a-f]' * 32}"
        )
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive query execution (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect and sort rows, comparing floating-point columns last so rounding errors do not disturb the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    non_float_indices = [
        index
        for index, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    float_indices = [
        index for index in range(table.num_columns) if index not in non_float_indices
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index])
            for index in (*non_float_indices, *float_indices)
        ],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, including duplicates, in any row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for left, right in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
