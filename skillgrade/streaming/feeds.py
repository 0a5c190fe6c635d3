"""Helpers for starting streaming jobs on landing directories and replaying historical data through them."""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from skillgrade.schemas import INPUT_SCHEMAS, to_ddl
from skillgrade.session import run_concurrently
from skillgrade.sources.workspace import new_output_path, scoped

REPLAY_ROUNDS = 3
BATCH_BYTES = 16 << 30


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader that ingests all files in micro-batches of at most ``batch_bytes``.

    ``maxFileAge`` is raised because by default Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFileAge="365000d", maxBytesPerTrigger=batch_bytes
    )


def read_feed(
    spark: SparkSession, landing_dir: str, table_name: str, batch_bytes: int
) -> DataFrame:
    """Stream the Parquet files in ``<landing_dir>/<table_name>`` using the table's input schema."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(to_ddl(INPUT_SCHEMAS[table_name]))
        .parquet(f"{landing_dir}/{table_name}")
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode ``foreachBatch`` query, resuming from the checkpoint under ``path``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Otherwise it stops once all available
    data is processed. Temporary tables are cleaned up after each micro-batch.

    Spark updates its state store as rows are consumed, so for a stateful stream ``process_batch`` must read them
    exactly once, even in a replayed batch whose results are already written.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(scoped(process_batch))
        .outputMode("update")
        .option("checkpointLocation", f"{path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def in_waves(
    df: DataFrame, arrival: Column, num_chunks: int = REPLAY_ROUNDS
) -> list[DataFrame]:
    """Split ``df`` into consecutive chunks of roughly equal size by ``arrival``, which must be numeric and non-null."""
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    quantiles = df.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, relativeError=0.01
    )
    bounds = [float("-inf"), *(quantiles or [0.0] * (num_chunks - 1)), float("inf")]
    return [
        df.where((arrival > low) & (arrival <= high)) for low, high in pairwise(bounds)
    ]


def load_arrival_order() -> Column:
    """Return a sort key that orders rows by load, then by hash, so a person's ratings can span several chunks."""
    return (
        F.col("id_carga")
        + F.hash("matricula", "matricula_calificador", "n_nivel") / 2**32
    )


def replay(
    tables: Mapping[str, DataFrame],
    arrival: Column,
    start_query: Callable[[str], StreamingQuery],
) -> None:
    """Write the tables to a new landing directory in chunks, running the query to completion after each round."""
    spark = next(iter(tables.values())).sparkSession
    landing_dir = new_output_path(spark, "landing")
    for chunks in zip(
        *run_concurrently(
            spark, *(partial(in_waves, df, arrival) for df in tables.values())
        )
    ):
        for table_name, df in zip(tables, chunks):
            df.write.mode("append").parquet(f"{landing_dir}/{table_name}")
        start_query(landing_dir).awaitTermination()
