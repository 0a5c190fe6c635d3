"""Exact and near-duplicate paragraph removal using MinHash LSH.

Each paragraph gets a MinHash signature, with bands tuned so that a pair at the threshold collides with high
probability. Paragraphs without collisions are never shuffled. The rest are joined by band, and each is verified by
exact Jaccard similarity against its bucket's pivot (the most central member). Unresolved buckets fall back to an exact
similarity join of their members, so no bucket is capped or expanded into all pairs. Verified edges form connected
components, and each component keeps its first occurrence.

Passages are often pasted into the middle of a paragraph, so fixed-length excerpts are deduplicated too. Their start
positions are content-defined and therefore the same in every copy. Each removed run of excerpts is then extended to
the boundaries of the passage that it shares with its first occurrence.

Removing a near duplicate also removes its unique words. Paragraphs are therefore deduplicated first, and nothing inside
a removed near duplicate counts as a first occurrence: a line or passage is only removed if another copy is retained.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    changes,
    sliding_argmin,
    to_list_array,
    mix64,
    concat_ranges,
    find_true_runs,
)
from skillgrade.llm.blocks import BLOCK_BYTES, Blocks, CountLookup
from skillgrade.llm.corpus import read_corpus_table, store, with_group_min
from skillgrade.llm.jaccard_join import JaccardJoin
from skillgrade.llm.passages import find_passage_extensions
from skillgrade.llm.shingles import to_sorted_sets, count_shingle_overlap, shingles
from skillgrade.llm.spans import remove_spans
from skillgrade.operators.components import connected_components
from skillgrade.operators.groups import join_salted, reuse_shuffle
from skillgrade.operators.joins import union_by_name
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import scoped

register_module_by_value(__name__)

_CANDIDATE_SCHEMA = "doc_id long, start long, end long, kind int, digest binary, text string, rarity double, bands array<long>"
# Candidate kinds: long paragraph, short paragraph, single line within a run of short lines, and excerpt.
_LONG, _SHORT, _INNER, _EXCERPT = range(4)
_REASON_COLUMNS = ("n_in_copy", "n_in_paragraphs", "n_in_passages", "n_in_short_lines")
_SPAN_COLUMNS = ("doc_id", "start", "end")


def tune_bands(
    threshold: float, recall: float, max_hashes: int = 64
) -> tuple[int, int]:
    """Return the band count and rows per band that meet ``recall``, maximising rows to minimise false positives."""

    def count_required_bands(n_rows: int) -> int:
        return (
            1 if threshold == 1 else ceil(log(1 - recall) / log(1 - threshold**n_rows))
        )

    n_rows = 1
    while (n_rows + 1) * count_required_bands(n_rows + 1) <= max_hashes:
        n_rows += 1
    return count_required_bands(n_rows), n_rows


@dataclass(frozen=True)
class ParagraphRules:
    """Settings for detecting duplicate paragraphs.

    Every line containing a word is a paragraph, as is each run of consecutive lines shorter than ``long_words`` words.
    Two paragraphs are similar if their sets of ``width``-word shingles reach the Jaccard ``threshold``. Such a pair
    collides with probability at least ``recall``. A paragraph shorter than ``width`` words is a single shingle. Any
    repeated passage longer than ``passage_words`` words contains a complete excerpt of ``excerpt_words`` words.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    long_words: int = 20
    passage_words: int = 50
    excerpt_words: int = 30

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall between 0 and 1"
            )
        if not (
            self.long_words > 0
            and 0 < self.width <= self.excerpt_words <= self.passage_words
        ):
            raise ValueError(
                "word counts must be positive, and an excerpt between a shingle and a passage"
            )

    @property
    def slack_words(self) -> int:
        """Maximum number of words before a passage's first complete excerpt, or after its last."""
        return self.passage_words + 1 - self.excerpt_words


@scoped
def remove_repeated_paragraphs(
    docs: DataFrame,
    rules: ParagraphRules = ParagraphRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate paragraphs and passages within and across documents.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as UTF-8 byte offsets, and the remaining ``text``.

    Each cluster of directly or transitively similar paragraphs keeps the first occurrence in its lowest ``doc_id``.
    An exact duplicate of an earlier document is removed entirely. A repeated passage is removed from the first to
    the last word that it shares with its first occurrence.

    ``n_in_copy``, ``n_in_paragraphs``, ``n_in_passages`` and ``n_in_short_lines`` count the bytes removed for each
    reason. Each byte is attributed to the first reason that applies.

    Null text is returned as an empty string, and long text is searched without truncation. Rows with a null
    ``doc_id`` are dropped, rows sharing a ``doc_id`` are treated as one document, and other columns are ignored.
    Empty input returns no rows.
    """
    corpus = Blocks.deal(docs, block_bytes)
    candidates = corpus.with_counts(
        partial(_keys, rules), partial(_find_candidates, rules), _CANDIDATE_SCHEMA
    )
    candidates = store(candidates, "paragraphs")
    nodes = (
        candidates.where("text IS NOT NULL")
        .select("digest", "text", "rarity", "bands")
        .dropDuplicates(["digest"])
    )
    nodes = store(
        nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-paragraphs"
    )

    components = connected_components(_links(nodes, rules, block_bytes))
    clusters = store(
        components.join(nodes, "node").select("digest", "component"),
        "paragraph-classes",
    )
    spans = candidates.select(*_SPAN_COLUMNS, "kind", "digest")
    paragraphs = join_salted(
        spans.where(F.col("kind") != _EXCERPT), clusters, ["digest"], ["doc_id"], "left"
    )
    paragraphs = store(
        paragraphs.withColumn(
            "class", F.coalesce(F.unhex(F.hex("component")), "digest")
        ),
        "members",
    )

    near_duplicates = _find_duplicate_spans(
        paragraphs.where(F.col("kind") != _INNER)
    ).where("digest != first.digest")
    duplicates = store(
        _find_duplicate_spans(paragraphs, near_duplicates), "removed-paragraphs"
    )
    excerpts = spans.where(F.col("kind") == _EXCERPT).selectExpr(
        *_SPAN_COLUMNS, "digest AS class"
    )
    excluded = duplicates.where("digest != first.digest")
    origin_exprs = "first.doc_id AS first_id", "first.start AS first_start"
    excerpts = store(
        _find_duplicate_spans(excerpts, excluded).selectExpr(
            *_SPAN_COLUMNS, *origin_exprs
        ),
        "removed-excerpts",
    )
    passages = union_by_name(
        [
            excerpts,
            find_passage_extensions(
                corpus, excerpts, excluded, rules.excerpt_words, rules.slack_words
            ),
        ]
    )

    is_long = F.col("kind") == _LONG
    deduped = remove_spans(
        corpus,
        [duplicates.where(is_long), passages, duplicates.where(~is_long)],
        min_copy_bytes=1,
    )
    reason_cols = (
        F.col("shares")[i].alias(name) for i, name in enumerate(_REASON_COLUMNS)
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        "spans",
        *reason_cols,
        F.col("kept").cast("string").alias("text"),
    )


def _find_duplicate_spans(
    spans: DataFrame, excluded: DataFrame | None = None
) -> DataFrame:
    """Return the spans that follow the ``first`` occurrence of their ``class``.

    A span that overlaps an ``excluded`` span is never chosen as the first occurrence.
    """
    first = F.struct(
        *(name for name in (*_SPAN_COLUMNS, "digest") if name in spans.columns)
    )
    if excluded is not None:
        # With this ordering, each span is preceded by exactly the excluded spans that start before it ends.
        doc_window = Window.partitionBy("doc_id").orderBy(
            F.coalesce("end", "start"), F.isnull("end")
        )
        combined = union_by_name(
            [spans, excluded.selectExpr("doc_id", "start", "end AS lost_until")]
        )
        spans = reuse_shuffle(
            combined.withColumn("lost_until", F.max("lost_until").over(doc_window))
        ).where("class IS NOT NULL")
        first = F.when(
            F.coalesce(F.col("lost_until") <= F.col("start"), F.lit(True)), first
        )
    spans_with_first = with_group_min(spans, ["class"], first, "first", ["doc_id"])
    return spans_with_first.where(
        "doc_id > first.doc_id OR doc_id = first.doc_id AND start >= first.end"
    )


@scoped
def _links(paragraphs: DataFrame, rules: ParagraphRules, block_bytes: int) -> DataFrame:
    """Return verified edges that connect all similar paragraphs sharing an LSH bucket."""
    members = paragraphs.select("node", "rarity", F.explode("bands").alias("band"))
    members = with_group_min(
        members, ["band"], F.struct("rarity", "node"), "pivot", ["node"]
    )
    collisions = store(
        members.selectExpr("band", "pivot.node AS a", "node AS b").where("a != b"),
        "collisions",
    )

    pairs = join_salted(
        collisions.select("a", "b").distinct(),
        paragraphs.selectExpr("node AS a", "text"),
        ["a"],
        ["b"],
    )
    pairs = pairs.join(paragraphs.selectExpr("node AS b", "text AS other"), "b")
    is_similar = F.arrow_udf(
        lambda left, right: _are_similar(rules, left, right), "boolean"
    )("text", "other")
    checked_pairs = store(
        pairs.select("a", "b", is_similar.alias("is_alike")), "checked"
    )

    # A member that does not match the pivot may still match another member, if the bucket has one.
    is_resolved = F.bool_and("is_alike") | (F.count("*") == 1)
    buckets = (
        collisions.join(checked_pairs, ["a", "b"])
        .groupBy("band")
        .agg(is_resolved.alias("is_settled"))
    )
    unresolved_pairs = join_salted(
        collisions, buckets.where("NOT is_settled"), ["band"], ["b"]
    )
    unresolved_nodes = paragraphs.join(
        unresolved_pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
        "node",
    )
    texts = store(unresolved_nodes.selectExpr("node AS doc_id", "text"), "doubtful")
    fallback_edges = JaccardJoin(
        Blocks.deal_distinct(texts, block_bytes), rules.width, rules.threshold
    ).spanning_links()
    return checked_pairs.where("is_alike").select("a", "b").unionByName(fallback_edges)


def _are_similar(
    rules: ParagraphRules, left_texts: pa.Array, right_texts: pa.Array
) -> pa.Array:
    numerator, denominator = (
        Fraction(rules.threshold).limit_denominator(10**6).as_integer_ratio()
    )
    intersection_size, union_size = count_shingle_overlap(
        left_texts, right_texts, rules.width
    )
    return pa.array(intersection_size * denominator >= union_size * numerator)


def _compute_digests(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute an order-independent 128-bit digest of the hashes in each range, as two uint64 columns."""
    prefix_sums = np.zeros((2, len(hashes) + 1), np.uint64)
    np.cumsum(hashes, out=prefix_sums[0, 1:])
    np.cumsum(hashes * (hashes >> 32), out=prefix_sums[1, 1:])
    return (prefix_sums[:, ends] - prefix_sums[:, starts]).T


class _Chunk:
    """Paragraphs and excerpts from a chunk of documents, stored as byte ranges of ``texts`` with their hashes."""

    def __init__(self, rules: ParagraphRules, docs: pa.Table):
        self.rules = rules
        self.texts = TextBuffer(docs["text"])
        word_starts, word_ends, word_hashes = self.texts.words()

        self.starts, self.ends, is_inner = self._paragraphs(word_starts)
        start_idx = np.searchsorted(word_starts, self.starts)
        end_idx = np.searchsorted(word_starts, self.ends)
        self.kinds = np.where(
            is_inner,
            _INNER,
            np.where(end_idx - start_idx >= rules.long_words, _LONG, _SHORT),
        )
        self.shingles, self.sizes = shingles(
            word_hashes[concat_ranges(start_idx, end_idx - start_idx)],
            end_idx - start_idx,
            rules.width,
        )
        self.bands = self._bands()

        start_idx, self.excerpt_digests = self._excerpts(
            word_hashes, lengths_to_offsets(self.texts.count(word_starts))
        )
        self.excerpt_starts = word_starts[start_idx]
        self.excerpt_ends = word_ends[start_idx + rules.excerpt_words - 1]

    def _paragraphs(
        self, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each paragraph's start, end and whether it is a line within a run. Blank lines do not end a run."""
        starts, ends = find_true_runs(self.texts.data != ord("\n"), self.texts.bounds)
        n_words = np.diff(np.searchsorted(word_starts, starts), append=len(word_starts))
        starts, ends, n_words = (
            values[n_words > 0] for values in (starts, ends, n_words)
        )
        is_long = n_words >= self.rules.long_words
        is_start = (
            is_long
            | np.roll(is_long, 1)
            | changes(np.searchsorted(self.texts.bounds, starts, "right"))
        )
        is_end = np.roll(is_start, -1)
        is_inner = ~(is_start & is_end)
        starts, ends = np.append(starts[is_start], starts[is_inner]), np.append(
            ends[is_end], ends[is_inner]
        )
        return starts, ends, np.arange(len(starts)) >= is_start.sum()

    def _bands(self) -> np.ndarray:
        n_bands, n_rows = tune_bands(self.rules.threshold, self.rules.recall)
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=(n_bands, n_rows), dtype=np.uint32
            )
            | 1
        )
        hashes = self.shingles.astype(np.uint32)
        starts = lengths_to_offsets(self.sizes)[:-1]
        permuted = np.empty_like(hashes)
        bands = np.empty((len(starts), n_bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            key = np.full(len(starts), band, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(
                    key * GOLDEN_RATIO_64
                    + np.minimum.reduceat(
                        np.multiply(hashes, multiplier, out=permuted), starts
                    )
                )
            bands[:, band] = key
        return bands

    def _excerpts(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and digest of each excerpt.

        Excerpts are selected by winnowing: one starts at the minimum shingle hash of each sliding window.
        """
        rules = self.rules
        hashes, _ = shingles(word_hashes, np.array([len(word_hashes)]), rules.width)
        min_idx = sliding_argmin(hashes, rules.slack_words + 1)
        start_idx = min_idx[changes(min_idx)]
        start_idx = start_idx[
            start_idx + rules.excerpt_words
            <= bounds[np.searchsorted(bounds, start_idx, "right")]
        ]
        return start_idx, _compute_digests(
            hashes, start_idx, start_idx + rules.excerpt_words - rules.width + 1
        )


def _keys(rules: ParagraphRules, docs: pa.Table) -> np.ndarray:
    chunk = _Chunk(rules, docs)
    return np.concatenate([chunk.bands.ravel(), chunk.excerpt_digests[:, 0]])


def _find_candidates(
    rules: ParagraphRules, docs: pa.Table, lookup_counts: CountLookup
) -> pa.Table:
    """Return candidate paragraphs with their text and colliding bands, then repeated excerpts without either."""
    chunk = _Chunk(rules, docs)
    counts = lookup_counts(chunk.bands.ravel()).reshape(chunk.bands.shape)
    colliding_idx = np.flatnonzero((counts > 1).any(axis=1))
    counts = counts[colliding_idx]
    sizes = chunk.sizes[colliding_idx]
    hashes, sizes = to_sorted_sets(
        chunk.shingles[
            concat_ranges(lengths_to_offsets(chunk.sizes)[colliding_idx], sizes)
        ],
        sizes,
    )
    digests = _compute_digests(
        hashes, lengths_to_offsets(sizes)[:-1], lengths_to_offsets(sizes)[1:]
    )
    data = chunk.texts.data.tobytes()
    texts = [
        data[start:end]
        for start, end in zip(
            chunk.starts[colliding_idx].tolist(), chunk.ends[colliding_idx].tolist()
        )
    ]

    repeated_idx = np.flatnonzero(lookup_counts(chunk.excerpt_digests[:, 0]) > 1)
    starts = np.concatenate(
        [chunk.starts[colliding_idx], chunk.excerpt_starts[repeated_idx]]
    )
    ends = np.concatenate([chunk.ends[colliding_idx], chunk.excerpt_ends[repeated_idx]])
    digests = np.concatenate([digests, chunk.excerpt_digests[repeated_idx]])
    doc_idx = np.searchsorted(chunk.texts.bounds, starts, "right") - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts - chunk.texts.bounds[doc_idx],
            "end": ends - chunk.texts.bounds[doc_idx],
            "kind": np.pad(
                chunk.kinds[colliding_idx],
                (0, len(repeated_idx)),
                constant_values=_EXCERPT,
            ),
            "digest": to_binary_array(digests.ravel(), np.full(len(digests), 2)),
            "text": pa.array(texts + [None] * len(repeated_idx), pa.binary()),
            "rarity": np.pad(-np.log(counts).sum(axis=1), (0, len(repeated_idx))),
            "bands": to_list_array(
                chunk.bands[colliding_idx][counts > 1].view(np.int64),
                np.pad((counts > 1).sum(axis=1), (0, len(repeated_idx))),
            ),
        }
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate paragraphs and passages removed, along with removal statistics.

    Short lines can also repeat by chance, so they are flagged separately.
    """
    deduped = remove_repeated_paragraphs(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_removed = F.col("n_bytes") - F.octet_length("text")
    return deduped.select(
        "doc_id",
        (n_removed > F.col("n_in_short_lines")).alias("has_repeats"),
        (F.col("n_in_short_lines") > 0).alias("has_short_lines"),
        "n_bytes",
        n_removed.alias("n_removed"),
        *_REASON_COLUMNS,
        F.size("spans").cast("long").alias("n_spans"),
        "text",
    )
