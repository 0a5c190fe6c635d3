"""Exact top-k maximum inner product search, with vectors bucketed by L2 norm.

Vectors are sorted by descending norm and split into shards, and each task splits its shard into buckets of similar
norm. Searching the first shard gives every query a score threshold ``t``. For a bucket with maximum norm ``l``,
this implies a cosine threshold of ``t / (|q| l)``. If that exceeds 1, the bucket or the whole shard is skipped.
If it is close to 1, only a narrow range of each coordinate is feasible, so candidates are pruned by coordinate.
Otherwise they are pruned by norm. Full inner products are computed for the remaining candidates.
"""

from collections.abc import Iterator
from functools import partial
from math import sumprod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skillgrade.llm.arrays import run_indices, concat_ranges
from skillgrade.llm.corpus import read_corpus_table, broadcast_if_small, store
from skillgrade.operators.groups import top_per_group, with_sorted_positions
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import scoped

register_module_by_value(__name__)

_BUCKET_ROWS = range(32, 1025)
_BUCKET_LENGTH_RATIO = 0.9
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 6
# Relax pruning bounds by this much so that rounding errors never prune a tie.
_TOLERANCE = 1e-6
_QUERIES_PER_STEP = 1024
# Integer scores that overflow 64 bits saturate at +/- this value, and only raise an error if they reach the result.
_OVERFLOW = 2**63 - 1


@scoped
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return each query's top ``k`` vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches the vector with its own id.
    Scores are exact integers if both inputs hold integers, and doubles otherwise. Each task processes one shard of
    ``shard_rows`` vectors and one block of ``block_rows`` queries. Queries that can prune a similar number of shards
    share a block, and a shard is replicated only to the blocks that cannot prune it.

    Ties are broken by ascending ``vec_id``. Rows with a null id, a null vector, or a null or non-finite element
    are dropped. An error is raised if an integer score in the result overflows 64 bits. Vectors with fewer
    dimensions are zero-padded. Duplicate ids are deduplicated by keeping the greatest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    inputs = queries, vectors
    is_integer = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integer else "double"
    ranked = with_sorted_positions(
        _prepare_embeddings(vectors, element_type), [], [F.desc("length"), "vec_id"]
    )
    shard = F.expr(f"position DIV {shard_rows}").alias("shard")
    shards = store(ranked.select("vec_id", "embedding", "length", shard), "shards")
    max_norms = store(
        shards.groupBy("shard").agg(F.max("length").alias("longest")), "shard-lengths"
    )
    n_shards = max_norms.count()

    def assign_blocks(probes: DataFrame, *order_by: Column) -> DataFrame:
        sorted_probes = with_sorted_positions(probes, [], [*order_by, "vec_id"])
        return store(
            sorted_probes.selectExpr(
                *probes.columns, f"position DIV {block_rows} AS block"
            ),
            "queries",
        )

    def search(routed: DataFrame) -> DataFrame:
        block_counts = store(
            routed.groupBy("shard").agg((F.max("block") + 1).alias("n_blocks")),
            "wanted-shards",
        )
        replicated = shards.join(broadcast_if_small(block_counts), "shard").withColumn(
            "block", _explode_range(F.col("n_blocks"))
        )
        cogrouped = replicated.groupBy("shard", "block").cogroup(
            routed.groupBy("shard", "block")
        )
        scored = cogrouped.applyInArrow(
            partial(_search_shard, k),
            f"query_id long, vec_id long, score {element_type}",
        )
        return _top_k_per_query(scored, k).drop("rank")

    probes = assign_blocks(_prepare_embeddings(queries, element_type))
    initial_hits = store(
        search(
            probes.withColumns({"shard": F.lit(0).cast("long"), "bar": F.lit(-np.inf)})
        ),
        "first-shard",
    )
    threshold = F.when(F.count("*") == k, F.min("score").cast("double")).alias("bar")
    bounded = probes.drop("block").join(
        initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(threshold),
        "vec_id",
        "left",
    )
    bounded = assign_blocks(
        bounded.fillna({"bar": -np.inf}), F.try_divide("bar", "length")
    )
    routed = bounded.withColumn("shard", _explode_range(F.lit(n_shards))).join(
        broadcast_if_small(max_norms), "shard"
    )
    remaining_hits = search(
        routed.where(f"shard > 0 AND length * longest * {1 + _TOLERANCE} >= bar")
    )

    is_overflow = F.lit(is_integer) & (F.abs("score") == _OVERFLOW)
    overflow_error = F.raise_error(
        F.format_string(
            "the product of %d and %d does not fit 64 bits", "query_id", "vec_id"
        )
    )
    score = F.when(is_overflow, overflow_error).otherwise(F.col("score")).alias("score")
    return _top_k_per_query(initial_hits.unionByName(remaining_hits), k).select(
        "query_id", "rank", "vec_id", score
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _prepare_embeddings(df: DataFrame, element_type: str) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_df = df.where(F.col("vec_id").isNotNull() & (norm < np.inf))
    return (
        valid_df.groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("length", norm)
    )


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    sizes = pc.list_value_length(table["embedding"]).to_numpy()
    values = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(table), n_dims), values.dtype)
    matrix[np.arange(n_dims) < sizes[:, None]] = values
    return matrix


def _buckets(norms: np.ndarray) -> Iterator[slice]:
    start = 0
    while start < len(norms):
        has_similar_norm = (
            norms[start : start + _BUCKET_ROWS[-1]]
            >= _BUCKET_LENGTH_RATIO * norms[start]
        )
        end = start + max(int(has_similar_norm.sum()), _BUCKET_ROWS[0])
        yield slice(start, end)
        start = end


def _search_shard(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    shard = shard.sort_by([("length", "descending"), ("vec_id", "ascending")])
    n_dims = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (shard, block)
    )
    vectors = _to_matrix(shard, n_dims)
    ids = shard["vec_id"].to_numpy()
    norms = shard["length"].to_numpy()
    batches = (
        block.slice(start, _QUERIES_PER_STEP)
        for start in range(0, max(len(block), 1), _QUERIES_PER_STEP)
    )
    return pa.concat_tables(
        _search_buckets(k, vectors, ids, norms, batch) for batch in batches
    )


def _search_buckets(
    k: int, vectors: np.ndarray, ids: np.ndarray, norms: np.ndarray, block: pa.Table
) -> pa.Table:
    queries = _to_matrix(block, vectors.shape[1])
    query_ids = block["vec_id"].to_numpy()
    query_norms = block["length"].to_numpy()
    thresholds = block["bar"].to_numpy().copy()
    query_idx, vector_idx, scores = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, vectors.dtype),
    )

    for bucket in _buckets(norms):
        max_scores = query_norms * norms[bucket.start]
        min_cosines = (
            np.divide(
                thresholds,
                max_scores,
                out=np.where(thresholds > 0, np.inf, -np.inf),
                where=max_scores > 0,
            )
            - _TOLERANCE
        )
        coord_prune_idx = np.flatnonzero(
            (min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1)
        )
        norm_prune_idx = np.flatnonzero(min_cosines < _COORDINATE_COSINE)
        is_candidate = np.zeros((len(queries), len(ids[bucket])), bool)
        is_candidate[norm_prune_idx] = (
            np.outer(query_norms[norm_prune_idx], norms[bucket]) * (1 + _TOLERANCE)
            >= thresholds[norm_prune_idx, None]
        )
        if len(coord_prune_idx):
            unit_vectors = (
                vectors[bucket]
                / np.maximum(norms[bucket], np.finfo(float).tiny)[:, None]
            )
            row, column = _find_candidate_pairs(
                queries[coord_prune_idx] / query_norms[coord_prune_idx, None],
                min_cosines[coord_prune_idx],
                unit_vectors,
            )
            is_candidate[coord_prune_idx[row], column] = True
        is_candidate &= query_ids[:, None] != ids[bucket]

        row, column, products = _verified(
            queries,
            vectors[bucket],
            is_candidate,
            thresholds,
            max_scores * _TOLERANCE,
            k,
        )
        query_idx, vector_idx, scores = map(
            np.append,
            (query_idx, vector_idx, scores),
            (row, bucket.start + column, products),
        )
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        rank = concat_ranges(0, np.bincount(query_idx))
        thresholds[query_idx[order[rank == k - 1]]] = scores[order[rank == k - 1]]
        query_idx, vector_idx, scores = (
            values[order[rank < k]] for values in (query_idx, vector_idx, scores)
        )
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": ids[vector_idx], "score": scores}
    )


def _find_candidate_pairs(
    queries: np.ndarray, min_cosines: np.ndarray, unit_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vector pairs that may meet the cosine threshold, pruning on each query's largest coordinates.

    By the triangle inequality, two vectors' angles to any axis differ by at most the angle between the vectors.
    """
    top_dims = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(np.take_along_axis(queries, top_dims, 1).clip(-1, 1))
    max_angles = np.arccos(min_cosines)[:, None]
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

    # Concatenate one sorted list per coordinate, offset so that their value ranges do not overlap.
    order = np.argsort(unit_vectors.T, axis=1)
    sorted_coords = (
        np.take_along_axis(unit_vectors.T, order, 1)
        + 4 * np.arange(len(order))[:, None]
    ).ravel()
    starts, ends = (
        np.searchsorted(sorted_coords, bound[:, 0] + 4 * top_dims[:, 0])
        for bound in (lower, upper)
    )
    row = run_indices(ends - starts)
    column = order.ravel()[concat_ranges(starts, ends - starts)]
    for i in range(1, top_dims.shape[1]):
        values = unit_vectors[column, top_dims[row, i]]
        in_bounds = (values >= lower[row, i]) & (values <= upper[row, i])
        row, column = row[in_bounds], column[in_bounds]
    return row, column


def _verified(
    queries: np.ndarray,
    vectors: np.ndarray,
    is_candidate: np.ndarray,
    thresholds: np.ndarray,
    error_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs that may enter a query's top ``k``, with their inner products.

    Candidates are prefiltered with a floating-point matrix product. The few that pass are rescored pairwise in
    their original dtype, so that scores are exact and independent of bucketing.
    """
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    mask = is_candidate[rows][:, columns]
    approx_scores = np.where(
        mask, queries[rows].astype(float) @ vectors[columns].astype(float).T, -np.inf
    )
    cutoffs = (
        np.maximum(thresholds[rows], np.partition(approx_scores, -k, axis=1)[:, -k])
        if len(columns) > k
        else thresholds[rows]
    )
    row, column = np.nonzero(
        mask & (approx_scores >= (cutoffs - error_bounds[rows])[:, None])
    )
    row, column = rows[row], columns[column]
    products = np.zeros(len(row), vectors.dtype)
    for query_coords, vector_coords in zip(queries.T, vectors.T):
        products += query_coords[row] * vector_coords[column]
    if products.dtype.kind == "i":
        for pair in np.flatnonzero(
            error_bounds[row] >= _TOLERANCE * _OVERFLOW / 2
        ).tolist():
            exact_product = sumprod(
                queries[row[pair]].tolist(), vectors[column[pair]].tolist()
            )
            products[pair] = max(-_OVERFLOW, min(exact_product, _OVERFLOW))
    meets_threshold = products >= thresholds[row]
    return row[meets_threshold], column[meets_threshold], products[meets_threshold]


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner product neighbours of every 50th embedding, in fixed point with 8 fractional bits."""

    def to_fixed_point(x: Column) -> Column:
        return F.when(F.abs(x) < np.inf, F.floor(x.cast("double") * 256))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
