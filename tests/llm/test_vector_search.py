"""Compare the pruned top-k inner product search with a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from skillgrade.llm.vector_search import (
    _find_candidate_pairs,
    nearest_embeddings,
    top_inner_products,
)
from tests.llm.support import table


def create_vectors_df(spark, rows, element_type=pa.int64()):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(element_type))


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_integer_vectors_with_ties_and_edge_cases_match_brute_force(spark, spread):
    rng = np.random.default_rng(4)
    directions = rng.normal(size=(700, 4))
    scales = 200 * rng.lognormal(0, spread, 700) / np.linalg.norm(directions, axis=1)
    vectors = dict(enumerate((directions * scales[:, None]).astype(int).tolist()))
    vectors |= dict.fromkeys(range(700, 1000), vectors[10]) | {
        1000: [0, 0, 0, 0],
        1010: [],
        1020: [-90],
        -10: [1] * 6,
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    edge_case_rows = [
        (None, [9, 9]),
        (2000, None),
        (2010, [1, None]),
        (10, vectors[10]),
    ]
    result_df = top_inner_products(
        create_vectors_df(spark, [*queries.items(), *edge_case_rows]),
        create_vectors_df(spark, [*vectors.items(), *edge_case_rows]),
        5,
        150,
        block_rows=40,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(queries, vectors, 5)


def test_handles_fewer_than_k_candidates_and_skips_non_finite_vectors(spark):
    vectors = {1: [0.5, 1.0], 2: [-2.0, 0.25], 3: [-1.0, -1.0]}
    vectors_df = create_vectors_df(
        spark,
        [*vectors.items(), (4, [math.nan, 1.0]), (5, [-math.inf, 1.0])],
        pa.float64(),
    )
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 5, shard_rows=1).collect()
    ) == brute_force_top_k(vectors, vectors, 5)


def test_inner_products_beyond_double_precision_are_exact(spark):
    vectors = {vec_id: [2_000_000_001, vec_id] for vec_id in range(1, 9)}
    vectors_df = create_vectors_df(spark, vectors.items())
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 2).collect()
    ) == brute_force_top_k(vectors, vectors, 2)


def test_large_norm_vectors_raise_only_when_a_top_k_score_overflows(spark):
    vectors = {
        1: [5_120_000_000, 0],
        2: [3, 1],
        3: [2**62, 5 - 2**62],
        4: [-(2**62), 0],
        5: [0, -1],
    }
    query_df = create_vectors_df(spark, [(0, [256, 256])])
    vectors_df = create_vectors_df(spark, vectors.items())
    assert sorted(
        top_inner_products(query_df, vectors_df, 4).collect()
    ) == brute_force_top_k({0: [256, 256]}, vectors, 4)
    with pytest.raises(PySparkException, match="of 0 and 4 does not fit"):
        top_inner_products(query_df, vectors_df, 5).collect()


def test_shards_are_routed_only_to_query_blocks_that_need_them(spark):
    vectors = {
        vec_id: [1000 + vec_id if vec_id < 20 else 1, 1] for vec_id in range(2000)
    }
    queries = {vec_id: vectors[vec_id] for vec_id in range(0, 2000, 20)} | {1: [0, -1]}
    result_df = top_inner_products(
        create_vectors_df(spark, queries.items()),
        create_vectors_df(spark, vectors.items()),
        5,
        20,
        block_rows=10,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(queries, vectors, 5)
    required_shards_df = spark.read.parquet(
        *(path for path in result_df.inputFiles() if "wanted-shards" in path)
    )
    assert sorted(required_shards_df.collect()) == [
        (shard, 1) for shard in range(1, 100)
    ]


def test_coordinate_pruning_drops_most_pairs_without_false_negatives():
    directions = np.random.default_rng(5).normal(size=(600, 8))
    directions /= np.linalg.norm(directions, axis=1)[:, None]
    candidate_pairs = set(
        zip(*_find_candidate_pairs(directions[:50], np.full(50, 0.9), directions))
    )
    assert (
        set(zip(*np.nonzero(directions[:50] @ directions.T >= 0.9))) <= candidate_pairs
    )
    assert len(candidate_pairs) < 0.1 * 50 * 600


def test_sample_embedding_neighbours_match_brute_force(spark, small_dir):
    embedding_rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = {
        row.vec_id: [math.floor(256 * x) for x in row.embedding]
        for row in embedding_rows
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    assert sorted(nearest_embeddings(spark, small_dir).collect()) == brute_force_top_k(
        queries, vectors, 5
    )


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert (
        top_inner_products(empty_df, single_row_df, 3).collect()
        == top_inner_products(single_row_df, empty_df, 3).collect()
        == []
    )
