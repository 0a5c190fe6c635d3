"""Parquet tables with copy-on-write partition overwrites."""

from collections.abc import Iterable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skillgrade.schemas import Schema, to_ddl
from skillgrade.session import enable_concurrent_writers
from skillgrade.sources.metastore import (
    drop_stale_partitions,
    partition_name,
    partition_value,
    publish_partition_view,
)
from skillgrade.sources.state import Folder, VersionedJsonStore
from skillgrade.sources.tables import conform_to_schema, create_literal_df


class PublishedTable:
    """A table where each write goes to a new ``write=<id>`` directory and a manifest tracks the active partitions.

    A failed write leaves the table unchanged, readers never see a partially written partition,
    and a write may read from the table it overwrites. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._folder = Folder(spark, path)
        self.uri = self._folder.uri
        self._manifest = VersionedJsonStore(spark, f"{path}/_manifest")
        self._own_writes: list[str] = []

    def read(self, only: Iterable[int | None] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtering the first partition column to the values in ``only``."""
        partitions = self._partitions()
        if only is not None:
            partitions = {
                name: partitions[name] for name in self._under(partitions, only)
            }
        return self._scan(
            [f"{write_dir}/{name}" for name, write_dir in partitions.items()]
        )

    def read_stored(self) -> DataFrame:
        """Read all rows still in storage, including those outside the current snapshot."""
        return self._scan(self._stored())

    def values(self) -> set[int | None]:
        """Return the distinct values of the first partition column in the current snapshot."""
        return set(map(partition_value, self._partitions()))

    def replace(
        self, df: DataFrame, clearing: Iterable[int | None] = (), mark: Any = None
    ) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned.

        Partition values in ``clearing`` are cleared even if ``df`` has no rows for them. ``mark`` is
        stored in the same commit, so that a restarted job can check whether this write succeeded.
        """
        write_dir = f"write={uuid4().hex}"
        target_path = f"{self.uri}/{write_dir}"
        self._own_writes.append(write_dir)
        if self.partition_by:
            enable_concurrent_writers(df.sparkSession)
        conform_to_schema(df, self.schema, self.uri).write.partitionBy(
            *self.partition_by
        ).parquet(target_path)
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        written_partitions = (
            Folder(self.spark, target_path).glob(pattern) if pattern else [""]
        )
        self._commit(
            {
                "partitions": self._without(clearing)
                | dict.fromkeys(written_partitions, write_dir),
                "mark": mark,
            }
        )

    def withdraw(self, partition_values: Iterable[int | None]) -> None:
        """Logically delete the rows whose first partition column is in ``partition_values``."""
        self._commit({"partitions": self._without(partition_values)})

    def mark(self) -> Any:
        """Return the commit marker of the latest write, or None."""
        return self._manifest.read().get("mark")

    def superseded(self) -> list[str]:
        """Return the unreferenced directories, which a retention job may delete while no write is running."""
        return [f"{self.uri}/{name}" for name in self._superseded()]

    def expire(self) -> list[str]:
        """Delete the superseded directories written by this instance, and return those left by earlier runs.

        This invalidates any DataFrame that reads from the deleted directories.
        """
        for name in self._superseded():
            if name.partition("/")[0] in self._own_writes:
                self._folder.remove(name)
        if view := self._show():
            drop_stale_partitions(self.spark, view, self._in_force())
        return self.superseded()

    def serve_as(self, view: str) -> None:
        """Publish the current snapshot as a SQL view. Each later write updates the view atomically."""
        name_exists = any(map(self.spark.catalog.tableExists, (view, f"{view}_writes")))
        if name_exists and self._manifest.read().get("served_as") != view:
            raise FileExistsError(f"the name {view} is in use for something else")
        self._commit({"served_as": view})

    def _commit(self, changes: dict[str, Any]) -> None:
        self._manifest.update(changes)
        self._show()

    def _show(self) -> str | None:
        """Refresh the table's view, if it has one, and return its name."""
        if view := self._manifest.read().get("served_as"):
            publish_partition_view(
                self.spark,
                view,
                self.uri,
                self.schema,
                ("write", *self.partition_by),
                self._in_force(),
            )
        return view

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{to_ddl(self.schema)}, write string").option(
            "basePath", self.uri
        )
        return reader.parquet(
            *(f"{self.uri}/{folder}" for folder in folders)
        ).selectExpr(*self.schema)

    def _in_force(self) -> set[str]:
        return {
            f"{write_dir}/{name}".rstrip("/")
            for name, write_dir in self._partitions().items()
        }

    def _stored(self) -> list[str]:
        return self._folder.glob(
            "/".join(f"{column}=*" for column in ("write", *self.partition_by))
        )

    def _superseded(self) -> list[str]:
        # A job killed mid-write leaves its rows in Spark's _temporary directory.
        temp_dirs = self._folder.glob("write=*/_temporary") if self.partition_by else []
        return sorted({*self._stored(), *temp_dirs} - self._in_force())

    def _partitions(self) -> dict[str, str]:
        return self._manifest.read().get("partitions", {})

    def _under(
        self, partition_names: Iterable[str], partition_values: Iterable[int | None]
    ) -> set[str]:
        prefixes = {
            partition_name(self.partition_by[0], value) for value in partition_values
        }
        return {name for name in partition_names if name.split("/")[0] in prefixes}

    def _without(self, partition_values: Iterable[int | None]) -> dict[str, str]:
        partitions = self._partitions()
        excluded = self._under(partitions, partition_values)
        return {
            name: write_dir
            for name, write_dir in partitions.items()
            if name not in excluded
        }
