"""Compare the distributed operators with brute-force implementations on adversarial inputs."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrade.models.strengths import explode_baskets
from skillgrade.operators.chains import roll_up_chains
from skillgrade.operators.components import connected_components
from skillgrade.operators.groups import (
    join_salted,
    with_group_totals,
    with_positions,
    with_sorted_positions,
)
from skillgrade.operators.joins import BROADCAST_ROWS, fits_broadcast, join_null_safe
from skillgrade.operators.linear import iterate_conjugate_gradient
from skillgrade.operators.neighbours import (
    find_lsh_candidate_pairs,
    find_nearest_neighbours,
)
from skillgrade.sources.tables import create_literal_df
from tests import plain
from tests.support import assert_same_rows, collect_sorted_rows, settings

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _create_df(spark, rows, **schema) -> DataFrame:
    return create_literal_df(spark, [dict(zip(schema, row)) for row in rows], schema)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    return spark.range(8_000).selectExpr("id", "if(id % 2 = 0, NULL, id % 50) AS key")


def test_group_totals_match_window_aggregates_without_partition_skew(spark, skewed):
    window = Window.partitionBy("key")
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        totals_df = with_group_totals(
            skewed, ["key"], {"n": F.count("*"), "low": F.min("id")}, ["id"], low=F.min
        )
        assert_same_rows(
            totals_df,
            skewed.withColumns(
                {"n": F.count("*").over(window), "low": F.min("id").over(window)}
            ),
        )
        assert (
            max(
                size
                for _, size in collect_sorted_rows(
                    totals_df.groupBy(F.spark_partition_id()).count()
                )
            )
            < 8_000 / 6
        )


def test_positions_match_window_row_numbers(spark, skewed):
    window = Window.partitionBy("key")
    position = F.row_number().over(window.orderBy(F.desc("id"))).cast("bigint") - 1
    expected_df = skewed.withColumns(
        {"group_size": F.count("*").over(window), "position": position}
    )
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert_same_rows(
            with_positions(skewed, ["key"], [F.desc("id")], F.expr("-id div 97")),
            expected_df,
        )
        assert_same_rows(
            with_sorted_positions(skewed, ["key"], [F.desc("id")]), expected_df
        )


def test_fits_broadcast_checks_row_count_and_size(spark):
    assert fits_broadcast(spark.range(0), spark.range(1_000))
    assert not fits_broadcast(spark.range(10**12))
    assert not fits_broadcast(
        spark.range(BROADCAST_ROWS // 10).selectExpr(
            "repeat('x', if(id = 7, 100000, 1)) AS text"
        )
    )


def test_salted_join_matches_unsalted_join(spark):
    left_df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 50) AS key"
    )
    right_df = spark.range(40).selectExpr("nullif(id % 30, 7) AS key", "id AS value")
    assert_same_rows(
        join_salted(left_df, right_df, ["key"], ["id"], "left"),
        join_null_safe(left_df, right_df, ["key"], "left"),
    )


def test_large_basket_is_exploded_across_partitions(spark):
    exploded_df = explode_baskets(spark.sql("SELECT sequence(1L, 300L) AS items"))
    partition_costs = (
        exploded_df.groupBy(F.spark_partition_id())
        .agg(F.expr("sum(size(later) * size(later))"))
        .collect()
    )
    assert len(partition_costs) == 8 and max(
        row[1] for row in partition_costs
    ) < 0.25 * sum(row[1] for row in partition_costs)


def test_connected_components_handle_long_path_hub_and_isolated_nodes_in_small_chunks(
    spark,
):
    rng = random.Random(5)
    edges = list(pairwise(f"path{i:04}" for i in range(1_500)))
    edges += [("hub", f"leaf{i}") for i in range(1_000)] + [
        ("alone", "alone"),
        ("", "é"),
    ]
    edges += [(f"n{rng.randrange(600)}", f"n{rng.randrange(600)}") for _ in range(400)]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        node_labels = collect_sorted_rows(
            connected_components(
                _create_df(spark, edges, a="string", b="string"), batches_per_chunk=1
            )
        )
    expected = plain.find_connected_components(edges)
    assert len(node_labels) == len(expected)
    assert all(label in expected[node] for node, label in node_labels)
    assert len({label for _, label in node_labels}) == len(
        {min(component) for component in expected.values()}
    )


def test_chain_rollup_handles_cycles_branches_and_deep_hierarchies(spark):
    rng = random.Random(8)
    parents = dict(pairwise(f"deep{i}" for i in range(70))) | {"a": "b", "b": "a"}
    cycle = rng.sample([f"ring{i}" for i in range(37)], 37)
    parents |= dict(pairwise([*cycle, cycle[0]]))
    for i in range(300):
        parents[f"tail{i}"] = rng.choice(list(parents))
    parents |= {f"any{i}": f"any{(i + rng.randrange(1, 80)) % 80}" for i in range(80)}
    weights = {node: rng.randint(0, 1) for node in parents}
    edges_df = _create_df(
        spark,
        [(node, parent, weights[node]) for node, parent in parents.items()],
        node="string",
        parent="string",
        weight="bigint",
    )
    actual = collect_sorted_rows(roll_up_chains(edges_df, nodes_per_block=5))
    assert actual == sorted(
        (node, *totals)
        for node, totals in plain.compute_descendant_stats(parents, weights).items()
    )


def test_conjugate_gradient_iterates_stay_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr("skillgrade.operators.linear._ENTRIES_PER_SLICE", 3)
    rng = np.random.default_rng(2)
    upper_triangle = np.triu(
        rng.normal(size=(30, 30)) * (rng.random((30, 30)) < 0.2), 1
    )
    matrix = upper_triangle + upper_triangle.T
    matrix += np.diag(np.abs(matrix).sum(axis=1) + 1)
    rhs = rng.normal(size=30)
    entries_df = _create_df(
        spark,
        [(i, j, value) for (i, j), value in np.ndenumerate(matrix) if value],
        unknown="int",
        other="int",
        value="double",
    )
    for solution_df, error_bound in iterate_conjugate_gradient(
        entries_df, _create_df(spark, enumerate(rhs), unknown="int", value="double")
    ):
        assert (
            np.abs(
                np.array(collect_sorted_rows(solution_df))[:, 1]
                - np.linalg.solve(matrix, rhs)
            ).max()
            <= error_bound
        )
        if error_bound <= 1e-3:
            break


def _collect_neighbours(spark, sets: dict, **search_options: int) -> list[tuple]:
    members_df = _create_df(
        spark,
        [(member, sorted(items)) for member, items in sets.items()],
        member="string",
        items="array<bigint>",
    )
    return collect_sorted_rows(
        find_nearest_neighbours(members_df, k=5, threshold=0.5, **search_options)
    )


@pytest.mark.parametrize("crowd", [300, None])
def test_neighbour_similarities_are_exact_with_large_or_no_buckets(spark, crowd):
    rng = random.Random(4)
    sets = {f"m{i}": set(rng.sample(range(24), rng.randint(3, 14))) for i in range(250)}
    sets |= {f"copy{i}": {1, 2, 3} for i in range(120)} | {
        "large": set(range(100, 200)),
        "larger": set(range(99, 200)),
    }
    actual = _collect_neighbours(spark, sets, crowd=crowd)
    assert sorted(
        (member, rank, similarity) for member, _, rank, similarity in actual
    ) == sorted(
        (member, rank, similarity)
        for member, _, rank, similarity in plain.nearest(sets, 5, 0.5)
    )
    assert all(
        member_id != neighbour_id
        and similarity
        == len(sets[member_id] & sets[neighbour_id])
        / len(sets[member_id] | sets[neighbour_id])
        for member_id, neighbour_id, _, similarity in actual
    )


def test_splitting_oversized_buckets_still_finds_near_neighbours(spark):
    rng = random.Random(6)
    sets = {f"m{i}": set(rng.sample(range(11), rng.randint(5, 9))) for i in range(500)}
    actual = _collect_neighbours(spark, sets)
    expected = plain.nearest(sets, 5, 0.5)
    assert sum(row[-1] for row in actual) >= 0.92 * sum(row[-1] for row in expected)


@pytest.mark.parametrize("n_variants", [100, 300])
def test_near_duplicate_sets_all_get_neighbours(spark, n_variants):
    sets = {f"m{i}": {*range(8), 100 + i} for i in range(n_variants)}
    actual = _collect_neighbours(spark, sets)
    expected = plain.nearest(sets, 5, 0.5)
    assert len(actual) == len(expected)
    assert sorted((row[0], *row[2:]) for row in actual) == sorted(
        (row[0], *row[2:]) for row in expected
    )


@pytest.mark.parametrize("n_unrelated", [0, 200])
def test_neighbours_do_not_depend_on_unrelated_members(spark, n_unrelated):
    sets = {
        "a": set(range(70)),
        "b": set(range(1, 71)),
        "c": set(range(100, 112)),
        "d": set(range(100, 109)),
    }
    actual = _collect_neighbours(
        spark, sets | {f"m{i}": {500, 501, 502} for i in range(n_unrelated)}
    )
    assert [row[:2] for row in actual if row[0] in sets] == [
        ("a", "b"),
        ("b", "a"),
        ("c", "d"),
        ("d", "c"),
    ]


def test_lsh_candidate_count_scales_linearly(spark):
    rng = random.Random(8)
    distinct_sets = {tuple(sorted(rng.sample(range(30), 6))) for _ in range(4_000)}
    sets_df = _create_df(
        spark,
        list(enumerate(map(list, distinct_sets))),
        id="bigint",
        items="array<bigint>",
    )
    subset_count, full_count = (
        find_lsh_candidate_pairs(df, bands=10, crowd=10).count()
        for df in (sets_df.where("id < 500"), sets_df)
    )
    assert full_count < 12 * subset_count
