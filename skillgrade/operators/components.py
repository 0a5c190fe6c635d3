"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from itertools import batched, count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrade.operators.groups import join_salted
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import materialize_with_metrics

register_module_by_value(__name__)

_BATCHES_PER_CHUNK = 100
_BATCH_ROWS = 10_000


def connected_components(
    edges: DataFrame, batches_per_chunk: int = _BATCHES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to a representative node of its ``component``.

    In each iteration, tasks contract bounded chunks of edges into star graphs. Stars that share a node are
    linked through the one with the lowest random priority, and those links form the next, smaller graph.
    The iteration count is logarithmic in the graph size, regardless of path length. The edges of a high-degree
    node are never sent to a single task: a node has one row per chunk it appears in.
    """
    label_mappings = []
    node_type = edges.schema["a"].dataType.simpleString()
    for seed in count():
        stars = edges.select("a", "b").mapInArrow(
            lambda batches: _stars(batches, batches_per_chunk),
            f"node {node_type}, root {node_type}",
        )
        priority_window = Window.partitionBy("node").orderBy(
            F.xxhash64("root", F.lit(seed)), "root"
        )
        label_cols = {
            "component": F.first("root").over(priority_window),
            "is_first": F.row_number().over(priority_window) == 1,
        }
        is_link = F.col("root") != F.col("component")
        merged, metrics = materialize_with_metrics(
            stars.withColumns(label_cols), "stars", links=F.count_if(is_link)
        )
        label_mappings.append(merged.where("is_first").select("node", "component"))
        if not metrics["links"]:
            break
        edges = (
            merged.where(is_link)
            .selectExpr("component AS a", "root AS b")
            .distinct()
            .hint("rebalance", "a")
        )
        edges = edges.coalesce(
            ceil(metrics["links"] / (batches_per_chunk * _BATCH_ROWS))
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        relabelled = join_salted(mapping, final_labels, ["component"], ["node"], "left")
        labels = relabelled.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _stars(
    batches: Iterator[pa.RecordBatch], batches_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, batches_per_chunk):
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = _find_component_roots(
            *np.split(endpoints.indices.to_numpy(), 2), len(nodes)
        )
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _find_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    root = np.arange(n_nodes)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
