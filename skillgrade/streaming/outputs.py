"""Streaming sink tables, stored as plain Parquet with one ``batch_id=<n>`` partition per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.operators.groups import aggregate
from skillgrade.schemas import Schema, to_ddl
from skillgrade.sources.state import Folder
from skillgrade.sources.tables import conform_to_schema, create_literal_df


class AppendOnlyTable:
    """An append-only table partitioned by batch ID and readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already written.

        Only the latest batch can be replayed, so this raises ``RuntimeError`` if the next batch exists.
        """
        if self._folder.has(f"batch_id={batch_id + 1}"):
            raise RuntimeError(
                f"{self._folder.uri} is beyond batch {batch_id}: the checkpoint does not belong to it"
            )
        return self._folder.has(f"batch_id={batch_id}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Atomically write the batch's partition, unless it already exists."""
        if not self.has(batch_id):
            self._folder.create_folder(
                f"batch_id={batch_id}",
                conform_to_schema(df, self._schema, "a batch").write.parquet,
            )

    def read(self) -> DataFrame:
        schema = {**self._schema, "batch_id": "bigint"}
        if not self._folder.exists():
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(to_ddl(schema)).parquet(self._folder.uri)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest record for each key, by batch ID."""
        aggregations = {
            name: F.max_by(name, "batch_id")
            for name in self._schema
            if name not in keys
        }
        return aggregate(self.read(), keys, aggregations)
