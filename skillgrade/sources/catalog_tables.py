"""Partitioned tables in the Spark catalog, used as load targets."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.schemas import Schema
from skillgrade.session import enable_concurrent_writers
from skillgrade.sources.metastore import (
    describe_table,
    quote_sql_string,
    partition_clause,
    partition_name,
    list_partitions,
)
from skillgrade.sources.state import Folder
from skillgrade.sources.tables import conform_to_schema, read_named_table


class UnsuitableTable(ValueError):
    """Raised when a catalog table's format or partitioning does not support overwriting by period."""


class CatalogTable:
    """An existing Parquet or ORC table with one partition column, read and written like a ``PublishedTable``.

    A partition is overwritten by writing a new directory under the table location and updating the partition location
    in a single statement. Columns are matched by name, and those missing from ``schema`` are null in new rows.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: Schema, partition_column: str
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_by = (partition_column,)
        metadata = describe_table(spark, name)
        self._format = metadata.get("Provider", "").lower()
        table_partition_columns = [
            column.name
            for column in spark.catalog.listColumns(name)
            if column.isPartition
        ]
        if self._format not in ("parquet", "orc") or list(
            map(str.lower, table_partition_columns)
        ) != [partition_column]:
            raise UnsuitableTable(
                f"{name} must be a Parquet or ORC table that is partitioned by {partition_column}"
            )
        self._column = table_partition_columns[0]
        self._folder = Folder(spark, metadata["Location"])
        self.uri = self._folder.uri
        self._own_writes: list[str] = []

    def read(self, only: Iterable[int | None] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the partition values in ``only``."""
        df = read_named_table(self.spark, self.name, self.schema)
        partition_column = F.col(self.partition_by[0])
        if only is None:
            return df
        values = set(only)
        return df.where(
            partition_column.isin(list(values - {None}))
            | (partition_column.isNull() & F.lit(None in values))
        )

    def values(self) -> set[int | None]:
        """Return the values of the non-empty partitions."""
        return {
            value
            for (value,) in self.read().select(*self.partition_by).distinct().collect()
        }

    def replace(self, df: DataFrame, clearing: Iterable[int | None] = ()) -> None:
        """Overwrite the partitions present in ``df``, and empty any others listed in ``clearing``."""
        conformed_df = conform_to_schema(df, self.schema, self.name)
        table_schema = self.spark.table(self.name).schema
        exprs = (
            F.col(field.name) if field.name.lower() in self.schema else F.lit(None)
            for field in table_schema
        )
        columns = (
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, table_schema)
        )
        write_dir = self._new_write()
        enable_concurrent_writers(conformed_df.sparkSession)
        conformed_df.select(*columns).write.format(self._format).partitionBy(
            self._column
        ).save(write_dir.uri)
        self._point_at(write_dir, write_dir.glob(f"{self._column}=*"), clearing)

    def withdraw(self, partition_values: Iterable[int | None]) -> None:
        """Empty the given partitions. Dropping them would make Spark delete files that this run did not write."""
        self._point_at(self._new_write(), [], partition_values)

    def superseded(self) -> list[str]:
        """Return the non-empty data directories that are no longer referenced by any partition."""
        partition_metadata = (
            describe_table(self.spark, self.name, name)
            for name in list_partitions(self.spark, self.name)
        )
        active_uris = {
            Folder(self.spark, metadata["Location"]).uri
            for metadata in partition_metadata
        }
        stored_dirs = (
            name
            for prefix in ("", "_write-*/")
            for name in self._folder.glob(f"{prefix}{self._column}=*")
        )
        stale_dirs = (
            name
            for name in stored_dirs
            if f"{self.uri}/{name}" not in active_uris
            and self._folder.glob(f"{name}/*")
        )
        return [f"{self.uri}/{name}" for name in stale_dirs]

    def expire(self) -> list[str]:
        """Delete the superseded directories written by this instance, and return those left by other writers."""
        for uri in self.superseded():
            relative_path = uri.removeprefix(f"{self.uri}/")
            if relative_path.partition("/")[0] in self._own_writes:
                self._folder.remove(relative_path)
        return self.superseded()

    def _new_write(self) -> Folder:
        self._own_writes.append(f"_write-{uuid4().hex}")
        return Folder(self.spark, f"{self.uri}/{self._own_writes[-1]}")

    def _point_at(
        self,
        write_dir: Folder,
        written_partitions: Iterable[str],
        clearing: Iterable[int | None],
    ) -> None:
        existing = list_partitions(self.spark, self.name)
        for name in sorted(
            {*written_partitions}
            | existing.intersection(
                partition_name(self._column, value) for value in clearing
            )
        ):
            Folder(self.spark, f"{write_dir.uri}/{name}").create()
            action = (
                f"{partition_clause(name)} SET"
                if name in existing
                else f"ADD {partition_clause(name)}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} {action} LOCATION {quote_sql_string(f'{write_dir.uri}/{name}')}"
            )
