"""Skew-resistant operators that add per-group results to every row.

A window partitioned by person or file sends all of a group's rows to one task, and a shared contractor id
can account for a third of a load. These operators split each group into buckets, aggregate each bucket, run
the window over the few partial aggregates only, and join the result back on the key and bucket.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrade.operators.joins import join_null_safe, union_by_name
from skillgrade.sources.workspace import materialize

SALT_COLUMN = "_salt"
SALTS = 4096
ROWS_PER_TASK = 500_000


def aggregate(
    df: DataFrame, keys: Sequence[Column | str], measures: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_task: int | None = None
) -> DataFrame:
    """Hash-partition about ``n_rows`` rows by ``keys`` so that tasks average at most ``rows_per_task`` rows.

    Intended for high-cardinality keys with small groups, where map-side aggregation saves little and makes each scan
    task hold nearly all of its input. When aggregating after this step, a task holds only its share of the groups,
    regardless of the session's partition count. All rows of a group go to one task, so use fine-grained keys.
    """
    n_tasks = math.ceil(n_rows / (rows_per_task or ROWS_PER_TASK))
    return df.repartition(
        max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def with_salt(df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    """Add a deterministic salt that splits a group into one bucket per distinct ``salt_by`` value, up to ``SALTS``."""
    return df.withColumn(SALT_COLUMN, F.pmod(F.xxhash64(*salt_by), F.lit(SALTS)))


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` with few rows per key, using a salted, null-safe join.

    Lookup rows are replicated only for the salt values that occur with their key in ``df``.
    """
    salted = with_salt(df, salt_by)
    replicated = join_null_safe(
        salted.select(*keys, SALT_COLUMN).distinct(), lookup, keys
    )
    return join_null_safe(salted, replicated, [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def reuse_shuffle(df: DataFrame) -> DataFrame:
    """Let multiple branches of a query plan reuse the scans and shuffles that produce ``df``.

    Spark reuses an exchange only between identical subplans, and per-branch column pruning and predicate
    pushdown make them differ. This always-true filter acts as a barrier to both optimizations.
    """
    return df.where((F.spark_partition_id() >= 0) | (F.expr("hash(*)") == 0))


def reuse_aggregate_shuffle(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``reuse_shuffle``, but for an aggregation result. Filters on ``keys`` are still pushed down to the scans.

    Branches reuse the shuffle as long as they all get the same filters. The always-true predicates only stop measures from
    being pruned. Each references one column: Spark would infer a copy of a multi-column one for every set of its aliases.
    """
    return totals.where(
        " AND ".join(
            f"hash({name}) >= {-(2**31)}" for name in totals.columns if name not in keys
        )
    )


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the non-key columns of ``lookup``, which must have one row for each key in ``df``. Null keys match.

    Spark does not propagate a key filter across a null-safe join, but it does push one through a window and into
    both sides of a union. All rows with the same key go to one task, so salt the keys first.
    """
    payload_cols = [name for name in df.columns if name not in keys]
    # Aliasing lets Spark optimize the first side of the union like the second, so that they can share a shuffle.
    aliased = [F.col(name).alias(f"_{name}") for name in (*keys, *payload_cols)]
    lookup_cols = [name for name in lookup.columns if name not in keys]
    unioned = union_by_name(
        [
            df.select(*aliased, F.lit(True).alias("_is_row")),
            lookup.select(*aliased[: len(keys)], *lookup_cols),
        ]
    )
    key_window = Window.partitionBy(*(f"_{key}" for key in keys))
    enriched = unioned.withColumns(
        {name: F.max(name).over(key_window) for name in lookup_cols}
    ).where("_is_row")
    return enriched.select(
        *(F.col(f"_{name}").alias(name) for name in df.columns), *lookup_cols
    )


def with_totals_in_one_pass(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Add each group's additive ``measures`` to all its rows, computing and shuffling ``df`` only once.

    The salt comes from the input partition id, so even many identical rows are spread across tasks. The partial
    aggregates are read from the same shuffle that feeds the rows to the join.
    """
    salted_key = F.struct(*keys, (F.spark_partition_id() % SALTS).alias(SALT_COLUMN))
    shuffled = reuse_shuffle(
        df.withColumn("_slice", salted_key).drop(*keys).repartition("_slice")
    )
    window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    totals = aggregate(shuffled, ["_slice"], measures).withColumns(
        {name: F.sum(name).over(window) for name in measures}
    )
    return (
        shuffled.join(totals, "_slice")
        .select("*", "_slice.*")
        .select(*df.columns, *measures)
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    salt_by: Sequence[str],
    **combiners: Callable[[str], Column],
) -> DataFrame:
    """Add each group's ``measures`` to all its rows. Null keys form their own group.

    Per-salt partial aggregates are summed, unless ``combiners`` specifies another function for a measure.
    """
    salted = with_salt(df, salt_by)
    window = Window.partitionBy(*keys)
    combined = {
        name: combiners.get(name, F.sum)(name).over(window) for name in measures
    }
    totals = aggregate(salted, [*keys, SALT_COLUMN], measures).withColumns(combined)
    return join_null_safe(salted, totals, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], block: Column
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group sorted by ``order_by``, and ``group_size``.

    ``block`` buckets the sort order and must be non-decreasing in it. Each block is numbered
    independently, then offset by the total size of the preceding blocks.
    """
    bucketed = reuse_shuffle(df).withColumn("_block", block)
    window = Window.partitionBy(*keys).orderBy("_block")
    block_sizes = bucketed.groupBy(*keys, "_block").count()
    offsets = block_sizes.select(
        *keys,
        "_block",
        (F.sum("count").over(window) - F.col("count")).alias("_offset"),
        F.sum("count")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("group_size"),
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    with_offsets = join_null_safe(bucketed, offsets, [*keys, "_block"])
    return with_offsets.withColumn(
        "position", F.col("_offset") + block_row_number - 1
    ).drop("_block", "_offset")


def with_sorted_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply ``with_positions`` with range partitions as blocks, for a sort order that has no natural buckets.

    Range partitioning relies on non-deterministic sampling, so the ranges are materialized before use.
    """
    ranges = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    return with_positions(
        materialize(ranges, "ranges"), keys, order_by, F.col("_range")
    ).drop("_range")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so no task receives a large group in full.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= k)
