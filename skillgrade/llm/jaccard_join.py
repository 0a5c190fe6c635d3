"""An exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

All n-grams are sorted in one global order, rarest first, which is range-partitioned into fragments. Each document
is thus split into one segment per fragment. The overlap of two documents is computed per fragment, and these
partial overlaps are summed per pair.

Candidate pairs come from prefix filtering on the same order: two similar sets must share one of their first few
n-grams. Documents in such an n-gram's posting list are first compared only with a central pivot of the same size, and
the pivots with each other, which connects a cluster of near-duplicates in linear time. Any document left outside the
n-gram's largest component then probes its remaining candidates in exponentially growing batches, until it joins that
component or runs out of candidates. The connected components are therefore exactly those of the full join.

Probe candidates are first pruned by XORing short bitmaps, in which common n-grams cancel out (Sandes et al.
2020, "Bitmap filter"). Near misses within a cluster thus cost a few instructions each and add no rows to a shuffle.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.llm.arrays import changes, to_list_array, run_indices
from skillgrade.llm.blocks import BLOCK_BYTES, Blocks, CountLookup
from skillgrade.llm.corpus import read_corpus_table, salt, store, with_group_min
from skillgrade.llm.shingles import to_sorted_sets, shingle_sets
from skillgrade.operators.components import connected_components
from skillgrade.operators.groups import join_salted
from skillgrade.operators.joins import union_by_name
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import scoped

register_module_by_value(__name__)

# An n-gram's global sort key is the log2 bucket of its document frequency, followed by 57 bits of its hash.
_HASH_BITS = 57
# Each frequency bucket is split into four fragments.
_FRAGMENT_BITS = _HASH_BITS - 2
_FIRST_TURN, _TURN_GROWTH = 512, 16
_BITMAP_WORDS = 16
_SET_SCHEMA = "node long, size long, n_shared int, n_prefix int, rarity double, segments array<array<long>>, bitmap array<long>"


@scoped
def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if their sets of
    ``width``-word shingles have a Jaccard similarity of at least ``threshold``, compared as exact fractions.

    A text with fewer than ``width`` words is a single shingle. A text that is null or has no words has no shingles
    and is never linked, even to an identical text. Long texts are not truncated. Rows with a null ``doc_id`` are
    dropped, rows with the same ``doc_id`` count as one document, other columns are ignored, and empty input
    returns no rows.
    """
    corpus = Blocks.deal(docs, block_bytes)
    join = JaccardJoin(corpus, width, threshold)
    sizes = join.sets.select(
        F.col("node").alias("original"), F.col("node").alias("doc_id"), "size"
    )
    members = sizes.unionByName(corpus.copies, allowMissingColumns=True)
    members = store(
        with_group_min(members, ["original"], F.col("size"), "n_shingles", ["doc_id"]),
        "members",
    )

    duplicate_links = members.where("n_shingles > 0 AND original < doc_id").selectExpr(
        "original AS a", "doc_id AS b"
    )
    labels = store(
        connected_components(join.spanning_links().unionByName(duplicate_links)),
        "classes",
    )
    component_ids = with_group_min(
        labels, ["component"], F.col("node"), "component_id", ["node"]
    )
    classes = members.join(
        component_ids.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return classes.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


class JaccardJoin:
    """A similarity self-join over the distinct texts of a corpus.

    ``sets`` has one row per text, with its id as ``node``, its ``size``, and ``segments``, the n-grams it shares
    with at least one other text, in global order. Each shared n-gram toggles one bit of its ``bitmap``. Both
    ``segments`` and ``bitmap`` are empty if the text has too few shared n-grams to meet the threshold.
    """

    def __init__(self, corpus: Blocks, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        sets = corpus.with_counts(
            lambda docs: shingle_sets(docs["text"], width)[0],
            partial(_build_ordered_sets, width, self._threshold),
            _SET_SCHEMA,
        )
        self.sets = store(sets, "ordered-sets")
        self._linkable = self.sets.where("n_prefix > 0")

        # Positional filter: overlap is at most "reach", the n-grams left in either set from their first common one on.
        prefix = F.posexplode(
            F.slice(F.flatten("segments"), 1, F.col("n_prefix"))
        ).alias("at", "gram")
        prefixes = self._linkable.select("node", "size", "rarity", "n_shared", prefix)
        self._holders = prefixes.selectExpr(
            "gram", "node", "size", "rarity", "n_shared - at AS reach"
        )

    @scoped
    def spanning_links(self) -> DataFrame:
        """Return a subset of the links (``a``, ``b``) with the same connected components as the full join."""
        star_links = self._verified(self._stars(), self._linkable)
        postings = self._holders.drop("rarity").join(
            store(connected_components(star_links), "components"), "node", "left"
        )
        postings = store(
            postings.withColumn("component", F.coalesce("component", "node")), "holders"
        )

        # If two postings of an n-gram are in different components, at least one is outside its largest component.
        counts_by_gram = postings.groupBy("gram", "component").count().groupBy("gram")
        largest = F.max(F.struct("count", "component")).component
        gram_stats = counts_by_gram.agg(
            largest.alias("home"),
            F.count("*").alias("n_parts"),
            F.sum("count").alias("n_holders"),
        )
        unresolved = join_salted(
            postings, gram_stats.where("n_parts > 1"), ["gram"], ["node"]
        )
        # Order postings by a hash of the node id alone, so all of a probe's n-grams hit the same few candidates first.
        hash_fraction = F.shiftrightunsigned(F.xxhash64("node"), 32) / 2**32
        unresolved = store(
            unresolved.withColumn("place", hash_fraction * F.col("n_holders")),
            "split-holders",
        )
        sets = store(
            self._linkable.join(unresolved.select("node").distinct(), "node"),
            "split-sets",
        )

        links = [star_links]
        probes = unresolved.where("component != home")
        start = 0
        end = _FIRST_TURN
        while not probes.isEmpty():
            batch = unresolved.where(f"place >= {start} AND place < {end}")
            new_links = self._verified(self._partners(probes, batch, sets), sets)
            links.append(new_links.select("a", "b"))
            merged_pairs = new_links.select(
                F.explode(F.array("components", F.reverse("components"))).alias("pair")
            ).distinct()
            pending = probes.where(F.col("n_holders") > end).withColumn(
                "pair", F.array("component", "home")
            )
            probes = store(
                join_salted(pending, merged_pairs, ["pair"], ["node"], "left_anti"),
                "seekers",
            )
            start, end = end, end * _TURN_GROWTH
        return union_by_name(links)

    def links(self) -> DataFrame:
        """Return every link (``a``, ``b``) once. The output is quadratic in the size of a near-duplicate cluster."""
        postings = self._holders.selectExpr(
            "*", "node AS component", "CAST(NULL AS long) AS home"
        )
        return self._verified(
            self._partners(postings, postings, self._linkable), self._linkable
        ).select("a", "b")

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )

    def _may_link(self, other: str) -> Column:
        return self._reaches(
            F.least("reach", f"{other}.reach"), F.col("size") + F.col(f"{other}.size")
        )

    def _bitmaps_allow(self, other: str) -> Column:
        """Build the bitmap filter predicate. Each differing bit implies an n-gram present in only one of the sets."""
        hamming_sql = " + ".join(
            f"bit_count(bitmap[{word}] ^ {other}.bitmap[{word}])"
            for word in range(_BITMAP_WORDS)
        )
        max_overlap = F.expr(
            f"(bigint(n_shared) + {other}.n_shared - ({hamming_sql})) DIV 2"
        )
        return self._reaches(max_overlap, F.col("size") + F.col(f"{other}.size"))

    def _stars(self) -> DataFrame:
        """Pair each posting with the pivot of its size, and each pivot with the next smaller and most central pivots."""
        posting = F.struct("rarity", "node", "size", "reach")
        with_pivot = store(
            with_group_min(self._holders, ["gram", "size"], posting, "pivot", ["node"]),
            "pivots",
        )
        gram_window = Window.partitionBy("gram")
        other_pivots = F.array(
            F.lag("pivot").over(gram_window.orderBy("size")),
            F.min("pivot").over(gram_window),
        )
        pivots = (
            with_pivot.where("node = pivot.node")
            .withColumn("others", other_pivots)
            .withColumn("pivot", F.explode("others"))
        )
        candidates = (
            with_pivot.unionByName(pivots.drop("others"))
            .where("node != pivot.node")
            .where(self._may_link("pivot"))
        )
        return candidates.selectExpr("pivot.node AS a", "node AS b")

    def _partners(
        self, probes: DataFrame, postings: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Return candidate pairs between each probe and the postings in other components.

        Postings with the same size and reach are filtered as a group, so a probe is only joined to viable candidates.
        """
        group_keys = ("gram", "size", "reach")
        bitmaps = sets.select("node", "n_shared", "bitmap")
        postings = postings.select(
            *group_keys, "node", "component", "home", salt("node")
        )
        groups = postings.groupBy(*group_keys).agg(F.collect_set("salt").alias("salts"))
        probe = F.struct(
            "node", "size", "reach", "component", "n_shared", "bitmap"
        ).alias("seeker")
        probes = probes.join(bitmaps, "node").select("gram", probe)
        postings = postings.join(bitmaps, "node")
        candidate_groups = join_salted(probes, groups, ["gram"], ["seeker"]).where(
            self._may_link("seeker")
        )
        joined = candidate_groups.select(
            *group_keys, "seeker", F.explode("salts").alias("salt")
        ).join(postings, [*group_keys, "salt"])
        candidates = joined.where("seeker.component != component").where(
            self._bitmaps_allow("seeker")
        )
        # Two probes match in both directions, so sort the pair. Any other posting goes on side "a", which may be skewed.
        sides = F.struct("node", "component"), F.struct(
            "seeker.node", "seeker.component"
        )
        pair = F.when(F.expr("component <=> home"), F.array(*sides)).otherwise(
            F.sort_array(F.array(*sides))
        )
        return candidates.select(
            pair[0].node.alias("a"),
            pair[1].node.alias("b"),
            pair.component.alias("components"),
        )

    def _segments(self, sets: DataFrame, candidates: DataFrame, side: str) -> DataFrame:
        """Join ``candidates`` to ``sets`` on column ``side`` and explode to one row per fragment, with its segment."""
        sets = sets.select(
            F.col("node").alias(side), F.col("size").alias(f"{side}_size"), "segments"
        )
        exploded = candidates.join(sets, side).select(
            *candidates.columns, f"{side}_size", F.explode("segments").alias("grams")
        )
        fragment = F.shiftright(F.col("grams")[0], _FRAGMENT_BITS)
        return exploded.withColumn("fragment", fragment).withColumnRenamed(
            "grams", f"{side}_grams"
        )

    @scoped
    def _verified(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the distinct ``candidates`` whose sets ``a`` and ``b`` meet the Jaccard threshold."""
        pairs = store(candidates.distinct(), "candidates").select("*", salt("b"))
        segment_pairs = self._segments(sets, pairs, "b").join(
            self._segments(sets, pairs.select("a", "salt").distinct(), "a"),
            ["a", "salt", "fragment"],
        )
        partial_overlap = F.size(F.array_intersect("a_grams", "b_grams"))
        overlaps = segment_pairs.groupBy(*candidates.columns, "a_size", "b_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        verified = overlaps.where(
            self._reaches(F.col("overlap"), F.col("a_size") + F.col("b_size"))
        )
        return store(verified.select(*candidates.columns), "links")


def _build_ordered_sets(
    width: int, threshold: Fraction, docs: pa.Table, lookup_counts: CountLookup
) -> pa.Table:
    hashes, sizes = shingle_sets(docs["text"], width)
    counts = lookup_counts(hashes)
    shared = np.flatnonzero(counts > 1)
    doc_idx = run_indices(sizes)[shared]
    freq_buckets = np.frexp(counts[shared] - 1)[1].astype(np.uint64)
    n_shared = np.bincount(doc_idx, minlength=len(sizes))
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    is_linkable = n_shared >= min_overlap
    sort_keys = freq_buckets << _HASH_BITS | hashes[shared] >> 64 - _HASH_BITS
    sort_keys, n_keys = to_sorted_sets(
        sort_keys[is_linkable[doc_idx]].view(np.int64), n_shared * is_linkable
    )
    key_doc_idx = run_indices(n_keys)
    segment_starts = np.flatnonzero(
        changes(sort_keys >> _FRAGMENT_BITS) | changes(key_doc_idx)
    )
    segments = to_list_array(sort_keys, np.diff(segment_starts, append=len(sort_keys)))
    bitmaps = np.zeros(is_linkable.sum() * _BITMAP_WORDS, np.int64)
    word_idx = (np.cumsum(is_linkable) - 1)[key_doc_idx] * _BITMAP_WORDS + (
        sort_keys >> 6
    ) % _BITMAP_WORDS
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (sort_keys & 63))
    return pa.table(
        {
            "node": docs["doc_id"],
            "size": sizes,
            "n_shared": n_shared,
            "n_prefix": np.maximum(n_shared - min_overlap + 1, 0),
            "rarity": -np.bincount(doc_idx, np.log(counts[shared]), len(sizes))
            / np.maximum(sizes, 1),
            "segments": to_list_array(
                segments, np.bincount(key_doc_idx[segment_starts], minlength=len(sizes))
            ),
            "bitmap": to_list_array(bitmaps, is_linkable * _BITMAP_WORDS),
        }
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
