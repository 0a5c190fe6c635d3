"""Null-safe joins and the size check that guards every broadcast."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 256 * 1024 * 1024


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def fits_broadcast(*tables: DataFrame) -> bool:
    """Return whether the tables, and any lookup built by joining them on unique keys, are small enough to broadcast.

    Such a lookup has no more rows than the tables combined, and no row wider than one row from each table.
    The scan stops at the row limit, so the check is cheap even for large tables.
    """
    widths = union_by_name(
        table.selectExpr("octet_length(to_json(struct(*))) AS width")
        for table in tables
    )
    ((n_rows, max_width),) = (
        widths.coalesce(1)
        .limit(BROADCAST_ROWS + 1)
        .selectExpr("count(*)", "max(width)")
        .collect()
    )
    return (
        n_rows <= BROADCAST_ROWS
        and n_rows * (max_width or 0) * len(tables) <= BROADCAST_BYTES
    )


def broadcast_if(is_small: bool, table: DataFrame) -> DataFrame:
    """Broadcast ``table`` if it passed the size check. Otherwise Spark shuffles it and splits skewed keys."""
    return F.broadcast(table) if is_small else table
