"""Main-text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node's subtree contains main text. Independent predictions can be
inconsistent, such as keeping a good paragraph inside a dropped comment thread, or a container without any of its
content. Each page is therefore decoded jointly into the most likely labelling in which all ancestors of a kept node
are kept and every kept container has at least one kept child.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.arrays import iter_chunks, to_list_array
from skillgrade.llm.boosting import BoostedTrees, fit_boosted_trees
from skillgrade.llm.corpus import read_corpus_table, to_valid_text
from skillgrade.llm.dom import Forest
from skillgrade.llm.page_layouts import sample_layouts
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)


def fit_extractor(labelled_pages: DataFrame, max_nodes: int = 100_000) -> BoostedTrees:
    """Train the extractor on pages with ``html`` and their main ``text``, one block per line.

    The model is fitted on a random sample of at most ``max_nodes`` nodes. Raises ``ValueError`` if there are no pages.
    """
    pages = labelled_pages.select(
        to_valid_text("html"), to_valid_text("text")
    ).repartition(_parallelism(labelled_pages))
    nodes = pages.mapInArrow(_label_nodes, "features array<float>, is_main boolean")
    sample = nodes.orderBy(F.xxhash64("features"), "is_main").limit(max_nodes).toArrow()
    if not len(sample):
        raise ValueError("there are no labelled pages to learn from")
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    )
    return fit_boosted_trees(feature_matrix, sample["is_main"].to_numpy())


def _parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        forest, is_main = Forest(chunk["html"].to_pylist()), [False]
        for root, text in zip(forest.roots, chunk["text"].to_pylist()):
            main_blocks = set(text.split("\n")) - {""}
            is_main += (
                block in main_blocks for block in forest.texts[root : forest.ends[root]]
            )
        prefix_sums = np.cumsum(is_main)
        feature_matrix = forest.features()
        features = to_list_array(
            feature_matrix.ravel(),
            np.full(len(feature_matrix), feature_matrix.shape[1]),
        )
        yield pa.record_batch(
            {
                "features": features,
                "is_main": prefix_sums[forest.ends] > prefix_sums[:-1],
            }
        )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's full ``html``, in one pass with no shuffle.

    The text has one line per block, in document order, with character references decoded and whitespace collapsed
    to single spaces. A node with zero log-odds is dropped.

    A page that is null, empty or has no main text produces an empty string, and malformed HTML is parsed on a
    best-effort basis. Every input row produces one output row, including duplicates and rows with a null id or URL.
    Other columns are ignored, and empty input returns no rows.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_valid_text("html"),
    )
    return pages.mapInArrow(
        partial(_extract_batches, model), "page_id long, url string, text string"
    )


def _extract_batches(
    model: BoostedTrees, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        forest = Forest(chunk["html"].to_pylist())
        keep_mask = decode(forest.parents, model.log_odds(forest.features()).tolist())
        blocks = [text if keep else "" for text, keep in zip(forest.texts, keep_mask)]
        texts = [
            "\n".join(filter(None, blocks[root : forest.ends[root]]))
            for root in forest.roots
        ]
        yield pa.record_batch(
            {
                "page_id": chunk["page_id"],
                "url": chunk["url"],
                "text": pa.array(texts, pa.string()),
            }
        )


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the consistent node mask that maximizes the total log-odds. Parents must precede their children."""
    scores = log_odds.copy()
    child_gain = [0.0] * len(parents)
    best_child = [None] * len(parents)
    for node, parent in reversed(list(enumerate(parents))):
        if best_child[node] is not None:
            scores[node] += child_gain[node] or scores[best_child[node]]
        if parent != node:
            child_gain[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    keep_mask = []
    for node, parent in enumerate(parents):
        keep_mask.append(
            (parent == node or keep_mask[parent])
            and (scores[node] > 0 or best_child[parent] == node)
        )
    return keep_mask


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page with boilerplate removed."""
    texts = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        fit_extractor(sample_layouts(spark)),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
