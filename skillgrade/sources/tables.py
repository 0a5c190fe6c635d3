"""Read input tables and validate them against their declared schemas."""

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skillgrade.schemas import INPUT_SCHEMAS, Schema
from skillgrade.session import run_concurrently

# Prefix that marks an input location as a catalog database instead of a directory, e.g. ``db:staging``.
DATABASE_PREFIX = "db:"


class MissingTable(LookupError):
    """Raised when a table does not exist in the Spark catalog."""


class MissingColumns(ValueError):
    """Raised when an input is missing required columns."""


def conform_to_schema(df: DataFrame, schema: Schema, name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` in order and cast them to their declared types.

    A missing column raises an error, because filling it with nulls would be scored as if nobody had been rated.
    """
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [column for column in schema if column not in existing_columns]
    if missing_columns:
        raise MissingColumns(f"{name} lacks the columns {', '.join(missing_columns)}")
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


def read_named_table(spark: SparkSession, table_name: str, schema: Schema) -> DataFrame:
    """Read the declared columns of a catalog table or view, refreshing it first to avoid stale cached data."""
    if not spark.catalog.tableExists(table_name):
        raise MissingTable(f"there is no table {table_name}")
    spark.catalog.refreshTable(table_name)
    return conform_to_schema(spark.table(table_name), schema, table_name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, either a single file or a partitioned directory.

    If ``data_dir`` is ``db:<database>``, read the catalog table ``<database>.<name>`` instead.
    """
    if data_dir.startswith(DATABASE_PREFIX):
        return read_named_table(
            spark,
            f"{data_dir.removeprefix(DATABASE_PREFIX)}.{name}",
            INPUT_SCHEMAS[name],
        )
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), INPUT_SCHEMAS[name], name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files and reading their Parquet footers concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a small, possibly empty DataFrame of job state without using Python workers."""
    if not rows:
        return spark.range(0).selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in schema.items())
        )
    return conform_to_schema(
        spark.createDataFrame(pa.Table.from_pylist(list(rows))), schema, "literal rows"
    )
