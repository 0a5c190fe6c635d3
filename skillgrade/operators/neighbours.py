"""Nearest-neighbour search by Jaccard similarity, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrade.operators.groups import join_salted, reuse_shuffle, top_per_group
from skillgrade.sources.workspace import materialize


def find_nearest_neighbours(
    members: DataFrame,
    k: int,
    threshold: float,
    bands: int = 20,
    crowd: int | None = 10,
) -> DataFrame:
    """Return up to ``k`` neighbours per ``member`` whose ``items`` have a Jaccard similarity of at least ``threshold``.

    ``items`` is a sorted array of distinct numbers. The result has ``member``, ``neighbour``, ``rank`` and
    the exact ``similarity``.

    Identical sets are deduplicated before the search. In each of the MinHash ``bands``, sets are bucketed by their
    minimum hash, and buckets with more than ``crowd`` sets are split recursively by the next hash. A split can
    separate a set from all its neighbours, so it is also paired with ``crowd + 1`` sets from its last oversized bucket,
    resampled in each band. Each set is thus compared with at most ``2 * bands * crowd`` others. Unless buckets
    overflow, a pair with similarity ``s`` is missed with probability ``(1 - s) ** bands``.

    With ``crowd=None`` the search is exact and unbounded. It compares all sets that could reach the
    threshold, so its cost is quadratic in the size of the largest cluster of similar sets.
    """
    sets = materialize(_deduplicate_sets(members, k + 1), "sets")
    pairs = (
        _find_prefix_candidate_pairs(sets, threshold)
        if crowd is None
        else find_lsh_candidate_pairs(sets, bands, crowd)
    )
    top_neighbours = (
        _select_top_neighbours(pairs, sets, k + 1, threshold)
        .join(sets, "id")
        .select("items", "best")
    )
    excluding_self = F.expr(
        f"slice(filter(best, entry -> entry.neighbour != member), 1, {k})"
    )
    matched = join_salted(members, top_neighbours, ["items"], ["member"])
    ranked = matched.select(
        "member", F.posexplode(excluding_self).alias("place", "entry")
    )
    return ranked.selectExpr(
        "member", "entry.neighbour", "place + 1 AS rank", "-entry.negated AS similarity"
    )


def _deduplicate_sets(members: DataFrame, limit: int) -> DataFrame:
    """Return each distinct set with its lowest ``limit`` members as ``firsts`` and the lowest of them as ``id``."""
    lowest_members = top_per_group(members, ["items"], ["member"], limit, "place")
    distinct_sets = lowest_members.groupBy("items").agg(
        F.sort_array(F.collect_list("member")).alias("firsts")
    )
    return distinct_sets.selectExpr("firsts[0] AS id", "items", "firsts")


def find_lsh_candidate_pairs(sets: DataFrame, bands: int, crowd: int) -> DataFrame:
    """Return the distinct (``id``, ``other_id``) pairs of sets that share an LSH bucket, including self-pairs.

    A bucket at ``depth`` d holds the sets with the same d smallest hashes. At a depth of its size plus one, a set is alone.
    A set is paired with all sets in its first bucket of size at most ``crowd``, and a sample of the oversized ``parent``.
    """
    hashes = "sort_array(transform(items, item -> xxhash64(band, item))) AS hashes"
    banded = sets.hint("rebalance").selectExpr(
        "id", "items", f"explode(sequence(1, {bands})) AS band"
    )
    prefixes = banded.selectExpr("id", "band", hashes).selectExpr(
        "*", "explode(sequence(1, size(hashes) + 1)) AS depth"
    )
    bucket = "xxhash64(depth, slice(hashes, 1, depth)) AS bucket"
    parent = "xxhash64(depth - 1, slice(hashes, 1, depth - 1)) AS parent"
    prefixes = prefixes.selectExpr("id", "depth", bucket, parent)

    # One row over the size limit is enough to detect an oversized bucket, so it is never collected in full.
    sampled = top_per_group(
        prefixes, ["bucket"], [F.xxhash64("bucket", "id"), "id"], crowd + 1, "place"
    )
    buckets = reuse_shuffle(
        sampled.groupBy("bucket", "parent", "depth").agg(
            F.collect_list("id").alias("ids")
        )
    )
    oversized = buckets.where(F.size("ids") > crowd).selectExpr(
        "bucket AS parent", "ids AS near"
    )
    within_limit = buckets.where(F.size("ids") <= crowd).join(
        oversized, "parent", "left"
    )
    leaf_buckets = within_limit.where("depth = 1 OR near IS NOT NULL")
    candidates = leaf_buckets.selectExpr(
        "explode(ids) AS id", "array_union(ids, coalesce(near, ids)) AS others"
    )
    return candidates.select("id", F.explode("others").alias("other_id")).distinct()


def _find_prefix_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs by prefix filtering. Sets that reach ``threshold`` always share a prefix item."""
    prefix_length = F.floor(F.size("items") * (1 - threshold) + 1e-9) + 1
    prefixes = sets.select(
        "id", F.explode(F.slice("items", 1, prefix_length.cast("int"))).alias("item")
    )
    return (
        join_salted(prefixes, prefixes.toDF("other_id", "item"), ["item"], ["id"])
        .select("id", "other_id")
        .distinct()
    )


def _select_top_neighbours(
    pairs: DataFrame, sets: DataFrame, limit: int, threshold: float
) -> DataFrame:
    """Return each set's top (negated similarity, neighbour) entries as ``best``. The first is one of its own members."""
    other_sets = sets.selectExpr("id AS other_id", "items AS others", "firsts")
    candidates = pairs.join(other_sets, "other_id").join(
        sets.select("id", "items"), "id"
    )
    overlap = F.size(F.array_intersect("items", "others"))
    scored = candidates.withColumn(
        "negated", -overlap / (F.size("items") + F.size("others") - overlap)
    )
    nearest = top_per_group(
        scored, ["id"], ["negated", "other_id"], limit, "place"
    ).where(f"negated <= -{threshold}")
    entries = nearest.selectExpr(
        "id", "negated", "explode(firsts) AS neighbour"
    ).groupBy("id")
    return entries.agg(
        F.slice(
            F.sort_array(F.collect_list(F.struct("negated", "neighbour"))), 1, limit
        ).alias("best")
    )
