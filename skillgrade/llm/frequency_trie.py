"""A trie over the letter-group counts of words, with vectorized search for words at edit distance 1.

Letters are assigned to groups round-robin. A word's *path* is its vector of letter counts per group, and words
with the same path share a leaf. A single edit decrements at most one count and increments at most one other,
so the search deviates from the query word's path by at most one decrement and one increment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skillgrade.llm.arrays import (
    GOLDEN_RATIO_64,
    HashTable,
    TextBuffer,
    lengths_to_offsets,
    changes,
    mix64,
    run_indices,
    concat_ranges,
    slice_by_size,
)
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

# Maps each edit budget state to its allowed (count delta, next state) transitions. For one word of any pair the
# decrement comes first, so a search that never starts with an increment finds each pair once.
_UNSPENT, _SURPLUS_LEFT, _SPENT = range(3)
_TRANSITIONS = {
    _UNSPENT: ((0, _UNSPENT), (-1, _SURPLUS_LEFT)),
    _SURPLUS_LEFT: ((0, _SURPLUS_LEFT), (1, _SPENT)),
    _SPENT: ((0, _SPENT),),
}
# Big-endian, so sorting paths by their bytes is equivalent to sorting by their counts.
COUNT = np.dtype(">u4")
# Latin letters are assigned to groups in order of English frequency, and all other characters by code point.
# A rare group near the root would create a small subtree that nearly every query visits.
_LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
_LARGE_LEAF_THRESHOLD = 4
_LETTERS_PER_STEP = 1 << 21


class WordBuffer:
    """A column of words stored as code points: word ``i`` is ``letters[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.letters = np.frombuffer(
            TextBuffer(column).data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(column).to_numpy().astype(np.int64)
        self.bounds = lengths_to_offsets(self.lengths)
        positions = concat_ranges(0, self.lengths)
        self._heads, self._tails = map(
            self._running_hash,
            (positions, positions - self.lengths.repeat(self.lengths)),
        )

    def _running_hash(self, positions: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(
                    mix64(positions.view(np.uint64) * GOLDEN_RATIO_64 + self.letters)
                ),
            ]
        )

    def paths(self, n_groups: int) -> np.ndarray:
        """Return the letter-group counts, one row per word."""
        ranks = np.arange(max(self.letters.max(initial=0), ord("z")) + 1)
        ranks[list(map(ord, _LETTERS_BY_FREQUENCY))] = range(len(_LETTERS_BY_FREQUENCY))
        flat_indices = (
            run_indices(self.lengths) * n_groups + ranks[self.letters] % n_groups
        )
        return (
            np.bincount(flat_indices, minlength=len(self.lengths) * n_groups)
            .astype(COUNT)
            .reshape(-1, n_groups)
        )

    def hash_ends(
        self, word_ids: np.ndarray, prefix_len: np.ndarray, suffix_len: np.ndarray
    ) -> np.ndarray:
        """Return a combined hash of each word's prefix and suffix of the given lengths."""
        starts = self.bounds[word_ids]
        ends = self.bounds[word_ids + 1]
        return (
            self._heads[starts + prefix_len]
            - self._heads[starts]
            + self._tails[ends]
            - self._tails[ends - suffix_len]
        )


def to_sort_keys(paths: np.ndarray) -> np.ndarray:
    """Encode each path as a single order-preserving byte string."""
    return (
        np.ascontiguousarray(paths, COUNT)
        .view(f"S{paths.shape[1] * COUNT.itemsize}")
        .ravel()
    )


class Leaves:
    """Words grouped by path. ``paths`` holds the sorted distinct paths and ``of`` maps each word to its leaf."""

    def __init__(self, paths: np.ndarray):
        self._words = np.argsort(to_sort_keys(paths), kind="stable")
        self._starts = np.flatnonzero(changes(to_sort_keys(paths)[self._words]))
        self._sizes = np.diff(self._starts, append=len(paths))
        self.paths = paths[self._words[self._starts]]
        self.of = np.empty(len(paths), np.int64)
        self.of[self._words] = run_indices(self._sizes)

    def per_word(
        self, leaf_ids: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Explode (leaf, value) pairs into one (word, value) pair per word in the leaf."""
        return self._words[
            concat_ranges(self._starts[leaf_ids], self._sizes[leaf_ids])
        ], values.repeat(self._sizes[leaf_ids])


class Trie:
    """A trie over sorted paths. A node is a run of paths with a common prefix, identified by its first index."""

    def __init__(self, paths: np.ndarray):
        self._edges = []
        nodes = np.zeros(len(paths), np.int64)
        for counts in paths.T:
            edges = nodes << 32 | counts
            nodes = np.searchsorted(edges, edges)
            self._edges.append(np.append(edges, np.iinfo(np.int64).max))

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int | None]]:
        """Run a depth-first search over every branch within each query's edit budget.

        At the end of each branch, yield the query indices, the path index each one reached, and how many letters
        shorter the words there are than the query. For a dead end, the length difference is None and the path
        index is the insertion point of the missing paths.
        """
        counts = queries.T.astype(np.int64)
        stack = [
            (0, _UNSPENT, np.arange(len(queries)), np.zeros(len(queries), np.int64))
        ]
        while stack:
            level, budget, query_ids, nodes = stack.pop()
            if level == len(self._edges):
                yield query_ids, nodes, int(budget == _SURPLUS_LEFT)
                continue
            for delta, next_budget in _TRANSITIONS[budget]:
                count = counts[level, query_ids] + delta
                edge_keys = (nodes << 32) + count
                positions = np.searchsorted(self._edges[level], edge_keys)
                exists = self._edges[level][positions] == edge_keys
                is_dead_end = ~exists & (count >= 0)
                yield query_ids[is_dead_end], positions[is_dead_end], None
                if exists.any():
                    stack.append(
                        (level + 1, next_budget, query_ids[exists], positions[exists])
                    )


class LeafWordIndex:
    """A hash index of the words in each leaf, which avoids all-pairs comparison in large leaves of anagrams.

    A single edit leaves one half of a word unchanged, so a large leaf is indexed twice, once by each half. Buckets
    that are still oversized are split recursively on each half of the remaining letters. ``halves`` records the half
    chosen at each level (0 for the prefix, 1 for the suffix).
    """

    def __init__(
        self,
        words: WordBuffer,
        word_ids: np.ndarray,
        leaf_ids: np.ndarray,
        halves: tuple[int, ...] = (),
    ):
        self._halves = halves
        keys, n_remaining = self._keys(
            words, word_ids, leaf_ids, words.lengths[word_ids]
        )
        order = np.argsort(keys)
        word_ids, leaf_ids, keys, n_remaining = (
            values[order] for values in (word_ids, leaf_ids, keys, n_remaining)
        )
        starts = np.flatnonzero(changes(keys))
        sizes = np.diff(starts, append=len(keys))
        is_oversized = (sizes > _LARGE_LEAF_THRESHOLD) & (n_remaining[starts] > 1)

        # Bucket 0 is an empty sentinel for missing keys.
        self._buckets = HashTable(2 * len(starts))
        self._buckets.add(keys[starts], np.arange(1, len(starts) + 1))
        self._members = word_ids
        self._starts = np.append(0, starts)
        self._sizes = np.append(0, sizes * ~is_oversized)
        self._is_crowded = np.append(False, is_oversized)
        to_split = np.flatnonzero(is_oversized.repeat(sizes))
        self._finer = [
            LeafWordIndex(
                words, word_ids[to_split], leaf_ids[to_split], (*halves, side)
            )
            for side in (0, 1)
            if len(to_split)
        ]

    def _keys(
        self,
        words: WordBuffer,
        word_ids: np.ndarray,
        leaf_ids: np.ndarray,
        n_remaining: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = leaf_ids.view(np.uint64) * GOLDEN_RATIO_64
        affix_lengths = [0, 0]
        for side in self._halves:
            half = (n_remaining + side) >> 1
            affix_lengths[side], n_remaining = (
                affix_lengths[side] + half,
                n_remaining - half,
            )
        return (
            keys + words.hash_ends(word_ids, *affix_lengths) if self._halves else keys
        ), n_remaining

    def candidates(
        self,
        queries: WordBuffer,
        query_ids: np.ndarray,
        leaf_ids: np.ndarray,
        length_diff: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, word) pairs from the matched leaves, including all pairs at edit distance 1."""
        buckets = self._buckets.get(
            self._keys(
                queries, query_ids, leaf_ids, queries.lengths[query_ids] - length_diff
            )[0]
        )
        hits = np.flatnonzero(self._sizes[buckets])
        starts = self._starts[buckets[hits]]
        sizes = self._sizes[buckets[hits]]
        yield query_ids[hits].repeat(sizes), self._members[concat_ranges(starts, sizes)]
        oversized_hits = np.flatnonzero(self._is_crowded[buckets])
        for subindex in self._finer if len(oversized_hits) else ():
            yield from subindex.candidates(
                queries,
                query_ids[oversized_hits],
                leaf_ids[oversized_hits],
                length_diff,
            )


def _match_lengths(
    left: np.ndarray,
    right: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching letters from each pair of start offsets, up to ``limits``.

    The stride grows as finished pairs drop out, so more letters are compared per iteration.
    """
    n_matched = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits)
    stride = 1
    while len(active):
        offsets = step * (n_matched[active, None] + np.arange(stride))
        left_letters = left.take(left_starts[active, None] + offsets, mode="clip")
        is_equal = left_letters == right.take(
            right_starts[active, None] + offsets, mode="clip"
        )
        n_new_matches = (
            np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
            if stride > 1
            else is_equal[:, 0]
        )
        n_matched[active] += n_new_matches
        active = active[
            (n_new_matches == stride) & (n_matched[active] < limits[active])
        ]
        stride = 1 + int(n_matched[active].min(initial=_LETTERS_PER_STEP)) // 16
    return np.minimum(n_matched, limits)


def is_one_edit_apart(
    left: WordBuffer, left_ids: np.ndarray, right: WordBuffer, right_ids: np.ndarray
) -> np.ndarray:
    """Return whether exactly one substitution or deletion turns each left word into the paired right word."""
    left_len = left.lengths[left_ids]
    right_len = right.lengths[right_ids]
    letters = (left.letters, right.letters)
    limits = np.minimum(left_len, right_len)
    prefix_len = _match_lengths(
        *letters, left.bounds[left_ids], right.bounds[right_ids], 1, limits
    )
    suffix_len = _match_lengths(
        *letters,
        left.bounds[left_ids + 1] - 1,
        right.bounds[right_ids + 1] - 1,
        -1,
        limits - prefix_len,
    )
    return (prefix_len + suffix_len == left_len - 1) & (right_len <= left_len)


class WordTrie:
    """A word index for finding matches at edit distance 1."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, n_groups: int):
        self._words = WordBuffer(column)
        self._n_groups = n_groups
        leaves = Leaves(self._words.paths(n_groups))
        self._trie = Trie(leaves.paths)
        self._leaf_words = LeafWordIndex(self._words, np.arange(len(column)), leaves.of)

    def near(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct index pairs of a word in ``column`` and a word in the trie at edit distance 1.

        Each pair is found in one direction only, unless both words share a leaf, in which case it is found in both.
        """
        queries = WordBuffer(column)
        n_indexed = len(self._words.lengths)
        pairs = [np.empty(0, np.int64)]
        leaves = Leaves(queries.paths(self._n_groups))
        for query_leaves, matched_leaves, length_diff in self._trie.search(
            leaves.paths
        ):
            if length_diff is not None:
                candidates = self._leaf_words.candidates(
                    queries, *leaves.per_word(query_leaves, matched_leaves), length_diff
                )
                query_ids, word_ids = map(np.concatenate, zip(*candidates))
                for batch in slice_by_size(
                    queries.lengths[query_ids], _LETTERS_PER_STEP
                ):
                    is_match = is_one_edit_apart(
                        queries, query_ids[batch], self._words, word_ids[batch]
                    )
                    pairs.append(
                        (query_ids[batch] * n_indexed + word_ids[batch])[is_match]
                    )
        return np.divmod(np.unique(np.concatenate(pairs)), max(n_indexed, 1))
