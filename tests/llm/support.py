"""Small corpora for the operator tests. All texts, addresses and numbers in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block size digest salt node score spans tokens window start length label statistics tier terms at".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ÉTÉ été Été",
    "漢字 かな 😀 x y",
    "a\0b \r\n c",
]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    partitions: int = 3,
    **columns: pa.DataType,
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    rows = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    conflicting_columns = {
        name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES if name not in columns
    }
    return (
        spark.createDataFrame(rows)
        .coalesce(partitions)
        .withColumns(conflicting_columns)
    )


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    return table(spark, rows, partitions, doc_id=pa.int64(), text=pa.string())


def build_rows_with_edge_cases(
    texts: Mapping[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Return the texts as shuffled rows, adding one duplicate row and one row with a null ID."""
    rows = [*texts.items(), next(iter(texts.items())), (None, "a row without an id")]
    random.Random(0).shuffle(rows)
    return rows


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubcdfghklmnprstéñ", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), n_edits), words(rng, n_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    )


def brute_force_similar_pairs(sets: Mapping, threshold: str) -> set[tuple]:
    """Compare all pairs of sets and return the key pairs whose Jaccard similarity is at least ``threshold``."""
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    min_similarity = Fraction(threshold)
    return {
        (a, b)
        for a, b in pairs
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    }


def compute_component_ids(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
