"""Roll up values along parent chains of any depth, in a graph with at most one parent per node and possible cycles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrade.operators.groups import join_salted
from skillgrade.operators.joins import union_by_name
from skillgrade.sources.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
    scoped,
)

_CYCLE_NODES_PER_BLOCK = 65_536


@scoped
def roll_up_chains(
    edges: DataFrame, nodes_per_block: int = _CYCLE_NODES_PER_BLOCK
) -> DataFrame:
    """Aggregate the direct and indirect descendants of every parent, excluding the parent itself.

    ``edges`` has one row per ``node`` with its ``parent``, which must be a different node, and its ``weight``.
    A chain follows parent pointers and stops before revisiting a node. The result has the columns ``node``,
    ``n_direct``, ``n_total``, ``max_depth`` and ``total_weight``.

    Pointer jumping avoids building the transitive closure. Each iteration keeps one row per node and doubles
    the distance that the row covers, so a chain of a million nodes takes twenty iterations.
    """
    endpoints = union_by_name(
        [edges, edges.selectExpr("parent AS node", "true AS is_child")]
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("own_weight"),
        F.count("is_child").alias("n_direct"),
    )
    initial_columns = (
        "parent AS jump",
        "node AS lowest",
        "0L AS to_lowest",
        "1L AS size",
        "own_weight AS weight",
        "0L AS height",
    )
    state = materialize(nodes.selectExpr("*", *initial_columns), "chains")

    # The set of jump targets shrinks until only cycle nodes remain.
    span, prev_target_count = 1, None
    while True:
        prev_state = state
        state, metrics = materialize_with_metrics(
            _double_span(state, span),
            "chains",
            landed=F.count_if("landed_on"),
            moved=F.expr("count_if(landed_on AND moved)"),
        )
        drop_materialized(prev_state)
        if metrics["landed"] in (0, prev_target_count) and not metrics["moved"]:
            break
        span = span * 2
        prev_target_count = metrics["landed"]

    totals = state.where("NOT landed_on AND n_direct > 0")
    if metrics["landed"]:
        totals = union_by_name([totals, _compute_cycle_totals(state, nodes_per_block)])
    return totals.selectExpr(
        "node",
        "n_direct",
        "size - 1 AS n_total",
        "int(height) AS max_depth",
        "weight - own_weight AS total_weight",
    )


def _double_span(state: DataFrame, span: int) -> DataFrame:
    """Run one pointer jumping iteration, extending each row's coverage from ``span`` hops to twice as many.

    ``size``, ``weight`` and ``height`` aggregate the node and its descendants within the span.
    ``lowest`` is the minimum node within the span up the chain, ``to_lowest`` hops away. ``jump`` is the
    first ancestor beyond the span.
    """
    descendant_totals = (
        state.where("jump IS NOT NULL")
        .groupBy(F.col("jump").alias("node"))
        .agg(
            F.sum("size").alias("more_size"),
            F.sum("weight").alias("more_weight"),
            F.max("height").alias("more_height"),
        )
    )
    ancestors = state.selectExpr(
        "node AS target",
        "jump AS far_jump",
        "lowest AS far_lowest",
        "to_lowest AS far_to_lowest",
    )
    # A finished node joins to itself. Salt the join because all other jumps may converge on a few nodes of one cycle.
    with_target = state.withColumn("target", F.coalesce("jump", "node"))
    joined = join_salted(with_target, ancestors, ["target"], ["node"]).join(
        descendant_totals, "node", "left"
    )
    return joined.withColumn("moved", F.col("far_lowest") < F.col("lowest")).selectExpr(
        "node",
        "parent",
        "own_weight",
        "n_direct",
        "far_jump AS jump",
        "if(moved, far_lowest, lowest) AS lowest",
        f"if(moved, far_to_lowest + {span}, to_lowest) AS to_lowest",
        "size + coalesce(more_size, 0) AS size",
        "weight + coalesce(more_weight, 0) AS weight",
        f"coalesce(more_height + {span}, height) AS height",
        "more_size IS NOT NULL AS landed_on",
        "moved",
    )


def _compute_cycle_totals(state: DataFrame, nodes_per_block: int) -> DataFrame:
    """Compute totals for cycle nodes. Every chain that enters a cycle visits all of its nodes.

    A cycle is identified by its ``lowest`` node. ``reach`` is the distance to that node from the deepest node in a
    cycle node's subtree. Chains that enter the cycle closer to ``lowest`` than a given node must wrap around to reach it.
    """
    subtree_totals = (
        state.where("NOT landed_on")
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.sum("size").alias("size"),
            F.sum("weight").alias("weight"),
            (F.max("height") + 1).alias("height"),
        )
    )
    cycle_nodes = (
        state.where("landed_on")
        .select("node", "own_weight", "n_direct", "lowest", "to_lowest")
        .join(subtree_totals, "node", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "height + to_lowest AS reach",
            f"to_lowest div {nodes_per_block} AS block",
        )
    )
    cycle_window = Window.partitionBy("lowest")
    preceding_blocks = cycle_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_nodes = (
        Window.partitionBy("lowest", "block")
        .orderBy("to_lowest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = cycle_nodes.groupBy("lowest", "block").agg(
        F.sum(F.count("*")).over(cycle_window).alias("length"),
        F.sum(F.expr("sum(size + 1)")).over(cycle_window).alias("loop_size"),
        F.sum(F.expr("sum(weight + own_weight)"))
        .over(cycle_window)
        .alias("loop_weight"),
        F.max(F.max("reach")).over(cycle_window).alias("loop_reach"),
        F.max(F.max("reach")).over(preceding_blocks).alias("earlier_reach"),
    )
    wraparound_reach = F.greatest(
        "earlier_reach", F.max("reach").over(preceding_nodes)
    ) + F.col("length")
    return cycle_nodes.join(blocks, ["lowest", "block"]).select(
        "node",
        "own_weight",
        "n_direct",
        F.col("loop_size").alias("size"),
        F.col("loop_weight").alias("weight"),
        (F.greatest("loop_reach", wraparound_reach) - F.col("to_lowest")).alias(
            "height"
        ),
    )
