"""Corpus table loading and DataFrame helpers shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.operators.groups import top_per_group
from skillgrade.operators.joins import broadcast_if, fits_broadcast
from skillgrade.sources.workspace import materialize

SALTS = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. Text batches would reach that limit, and each has several off-heap copies.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) and configure the session for small Arrow batches."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_valid_text(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_cols`` to avoid name collisions. Drop null IDs."""
    return docs.select(
        F.col("doc_id").cast("long"), to_valid_text("text"), *extra_cols
    ).where("doc_id IS NOT NULL")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise an intermediate result in the shared workspace and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Prepare a materialised table for a broadcast join if it is small enough, or a shuffle join otherwise."""
    return broadcast_if(fits_broadcast(df), df)


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``, also dropping rows with a null ID."""
    excluded_ids = broadcast_if_small(store(excluded.select("doc_id"), "dropped"))
    return docs.where("doc_id IS NOT NULL").join(excluded_ids, "doc_id", "left_anti")


def deduplicate_by_id(docs: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per ``doc_id`` according to ``order_by``. Only rows with duplicate IDs are sorted."""
    duplicate_ids = broadcast_if_small(
        store(
            docs.groupBy("doc_id").count().where("count > 1").select("doc_id"),
            "repeated-ids",
        )
    )
    deduplicated = top_per_group(
        docs.join(duplicate_ids, "doc_id", "left_semi"),
        ["doc_id"],
        order_by,
        1,
        "_copy",
    ).drop("_copy")
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def salt(*salt_cols: str) -> Column:
    """Return a deterministic salt in ``[0, SALTS)`` for splitting skewed groups into buckets."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(SALTS)).alias("salt")


def with_group_min(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add each group's minimum ``value`` to all its rows, salting the keys to spread skewed groups across tasks."""
    salted = df.select("*", salt(*salt_cols))
    group_mins = salted.groupBy(*keys, "salt").agg(F.min(value).alias(output_col))
    group_mins = group_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(group_mins, [*keys, "salt"]).drop("salt")
