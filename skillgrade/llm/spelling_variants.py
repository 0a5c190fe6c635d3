"""Group rare spellings under frequent words at edit distance one, using a frequency-vector trie.

The vocabulary trie is range-partitioned into equally sized branches, one per task. The boundary paths form a
small routing trie, where the same depth-first search finds the branches reachable within a word's edit budget.
Each task indexes the words of its branch and streams the query words (``is_visitor``) routed to it. A leaf that
is larger than a branch is split across several branches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    mix64,
    concat_ranges,
    slice_by_size,
)
from skillgrade.llm.corpus import select_id_and_text, store
from skillgrade.llm.frequency_trie import (
    COUNT,
    Leaves,
    Trie,
    WordBuffer,
    WordTrie,
    to_sort_keys,
)
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import materialize_with_metrics, scoped

register_module_by_value(__name__)

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROUTED_SCHEMA = "word string, n long, branch int, is_visitor boolean, leaf int"
_LINK_FIELDS = {"word": "string", "n": "long", "other": "string", "other_n": "long"}
_BATCHES_PER_SEARCH = 8


def word_occurrences(
    docs: DataFrame, min_letters: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` ``letters``, lowercasing A-Z.

    Texts are never truncated. Null and empty texts produce no words, rows with a null ``doc_id`` are dropped,
    duplicate rows are counted separately, and other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_letters},}}"), 0)
    lowercased = F.translate("word", _CAPITALS, _CAPITALS.lower())
    words = select_id_and_text(docs).select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word",
        F.when(F.lower("word") != F.col("word"), lowercased).otherwise(F.col("word")),
    )


@scoped
def group_variants(
    occurrences: DataFrame,
    min_letters: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    **search_options: int,
) -> DataFrame:
    """Map each ``word`` with at least ``min_letters`` code points and ``min_count`` rows to its canonical spelling.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point. The output
    columns are ``word``; ``form``, its most frequent neighbour, if that is at least ``dominance`` times as frequent;
    ``root``, the end of its chain of forms, or the word itself if it has no form; its count ``n``; its neighbour count
    ``n_near``; and the form's count ``form_n``. ``search_options`` are passed to ``find_one_edit_pairs``.

    Ties between equally frequent neighbours go to the first in code-point order. Null and empty words are dropped,
    long words are never truncated, and duplicate rows are counted separately. Other columns are ignored, and empty
    input produces no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    words = (
        occurrences.select(F.make_valid_utf8("word").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = store(
        words.where(
            (F.length("word") >= max(min_letters, 1)) & (F.col("n") >= min_count)
        ),
        "words",
    )

    symmetric_pairs_expr = "array(struct(word, other, other_n), struct(other AS word, word AS other, n AS other_n))"
    top_neighbour = F.min(
        F.struct((-F.col("other_n")).alias("negated"), "other")
    ).alias("best")
    edges = find_one_edit_pairs(words, **search_options).selectExpr(
        f"inline({symmetric_pairs_expr})"
    )
    neighbour_stats = edges.groupBy("word").agg(
        F.count("*").alias("n_near"), top_neighbour
    )
    is_dominant = -F.col("best.negated") >= dominance * F.col("n")
    word_forms = words.join(neighbour_stats, "word", "left").select(
        "word",
        F.when(is_dominant, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, -F.col("best.negated")).alias("form_n"),
    )
    word_forms = store(word_forms, "forms")
    variants = word_forms.where("form IS NOT NULL").join(
        _resolve_roots(word_forms), "form"
    )
    root_words = word_forms.where("form IS NULL").withColumn("root", F.col("word"))
    return variants.unionByName(root_words).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``form``. Chains are short because counts grow geometrically along them.

    Roots propagate one edge per iteration, so a join key never has more rows than a word has neighbours.
    """
    edges = word_forms.where("form IS NOT NULL").select("word", "form")
    forms = (
        edges.select("form").distinct().join(edges.toDF("form", "next"), "form", "left")
    )
    roots = store(forms.withColumn("root", F.coalesce("next", "form")), "roots")
    n_changed = 1
    while n_changed:
        propagated = roots.where("next IS NOT NULL").join(
            roots.selectExpr("form AS next", "root AS higher"), "next"
        )
        updated = propagated.unionByName(
            roots.where("next IS NULL").withColumn("higher", F.col("root"))
        )
        updated, metrics = materialize_with_metrics(
            updated, "roots", moved=F.count_if(F.col("higher") != F.col("root"))
        )
        roots = updated.selectExpr("form", "next", "higher AS root")
        n_changed = metrics["moved"]
    return roots.drop("next")


def find_one_edit_pairs(
    words: DataFrame, n_groups: int = 13, branch_words: int = 50_000
) -> DataFrame:
    """Return each pair at edit distance one exactly once, from a materialized table of distinct ``word`` and ``n``.

    The output columns are ``word``, ``n``, ``other`` and ``other_n``. The trie has ``n_groups`` levels and each task
    indexes about ``branch_words`` words. Neither setting affects the result.
    """
    n_branches = max(
        ceil(words.count() / branch_words),
        words.sparkSession.sparkContext.defaultParallelism,
    )
    words = words.select("word", F.col("n").cast("long"))
    boundaries = _compute_branch_boundaries(words, n_groups, n_branches)
    routed = words.mapInArrow(
        partial(_route_to_branches, boundaries), _ROUTED_SCHEMA
    ).repartitionById(len(boundaries) + 1, "branch")
    sorted_words = routed.sortWithinPartitions("is_visitor", "leaf").select(
        "word", "n", "is_visitor"
    )
    return sorted_words.mapInArrow(
        partial(_search_branch, n_groups),
        ", ".join(map(" ".join, _LINK_FIELDS.items())),
    )


def _compute_branch_boundaries(
    words: DataFrame, n_groups: int, n_branches: int
) -> np.ndarray:
    """Return the starting path of every branch but the first, collecting only one short row per task to the driver."""

    def encode_paths(column: pa.Array) -> pa.Array:
        return to_binary_array(
            WordBuffer(column).paths(n_groups).ravel(), np.full(len(column), n_groups)
        )

    paths = words.select(
        F.arrow_udf(encode_paths, "binary")("word").alias("path"),
        F.hash("word").alias("within"),
    )
    branches = paths.repartitionByRange(n_branches, "path", "within").groupBy(
        F.spark_partition_id()
    )
    lower_bounds = sorted(
        bytes(row.path) for row in branches.agg(F.min("path").alias("path")).collect()
    )
    return np.frombuffer(b"".join(lower_bounds[1:]), COUNT).reshape(-1, n_groups)


def _route_to_branches(
    boundaries: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each word once for the branch that indexes it, and once as a query for each branch its search can reach."""
    routing_trie, boundary_keys, (n_boundaries, n_groups) = (
        Trie(boundaries),
        to_sort_keys(boundaries),
        boundaries.shape,
    )
    # A leaf that falls on a boundary is shared by all branches that meet at that path.
    n_sharing_branches = (
        np.searchsorted(boundary_keys, boundary_keys, "right")
        - np.arange(n_boundaries)
        + 1
    )
    for batch in batches:
        words = WordBuffer(batch["word"])
        row_idx = np.arange(len(batch))
        paths = words.paths(n_groups)
        leaves = Leaves(paths)
        routes = [np.empty(0, np.int64)]
        leaf_hashes = (
            (paths * mix64(np.arange(1, n_groups + 1, dtype=np.uint64)))
            .sum(axis=1)
            .astype(np.int32)
        )

        def build_batch(
            word_idx: np.ndarray, branches: np.ndarray, is_visitor: bool
        ) -> pa.RecordBatch:
            routing_columns = (
                branches.astype(np.int32),
                np.full(len(word_idx), is_visitor),
                leaf_hashes[word_idx],
            )
            return pa.record_batch(
                [*batch.take(word_idx).columns, *routing_columns],
                ["word", "n", "branch", "is_visitor", "leaf"],
            )

        first_branch, last_branch = (
            np.searchsorted(boundary_keys, to_sort_keys(paths), side)
            for side in ("left", "right")
        )
        salt = (words.hash_ends(row_idx, words.lengths, 0) >> 1).view(np.int64)
        yield build_batch(
            row_idx,
            first_branch + salt % (last_branch - first_branch + 1),
            is_visitor=False,
        )

        for leaf_idx, positions, shorter_by in routing_trie.search(leaves.paths):
            route_keys = leaf_idx * (n_boundaries + 1) + positions
            routes.append(
                route_keys
                if shorter_by is None
                else concat_ranges(route_keys, n_sharing_branches[positions])
            )
        word_idx, branches = leaves.per_word(
            *np.divmod(np.unique(np.concatenate(routes)), n_boundaries + 1)
        )
        for chunk in slice_by_size(words.lengths[word_idx], CHUNK_BYTES):
            yield build_batch(word_idx[chunk], branches[chunk], is_visitor=True)


def _search_branch(
    n_groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the one-edit pairs between a branch's indexed words and its queries. Indexed words must arrive first."""
    indexed_chunks, trie = [], None
    for batch_group in batched(batches, _BATCHES_PER_SEARCH):
        rows = pa.Table.from_batches(batch_group)
        queries = rows.filter(rows["is_visitor"]).select(["word", "n"])
        if trie is None:
            indexed_chunks.append(
                rows.slice(0, len(rows) - len(queries)).select(["word", "n"])
            )
        if not len(queries):
            continue
        if trie is None:
            indexed_words = pa.concat_tables(indexed_chunks).combine_chunks()
            trie = WordTrie(indexed_words["word"], n_groups)
        query_idx, match_idx = trie.near(queries["word"])
        pairs = pa.table(
            [*queries.take(query_idx).columns, *indexed_words.take(match_idx).columns],
            list(_LINK_FIELDS),
        )
        same_leaf = np.equal(
            *(
                to_sort_keys(WordBuffer(pairs[side]).paths(n_groups))
                for side in ("word", "other")
            )
        )
        yield from pairs.filter(
            pc.or_(pa.array(~same_leaf), pc.less(pairs["word"], pairs["other"]))
        ).to_batches()
