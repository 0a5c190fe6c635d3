"""A run-length grammar built by recompression, for exact longest common extension (LCE) queries.

Two steps alternate until one symbol remains. Block compression replaces each maximal run of a symbol with a new
symbol. Pair compression partitions the alphabet into left and right sets, and replaces each adjacent left-right
pair. Identical blocks and pairs get the same symbol ID, so identical substrings are parsed the same way except near
their boundaries, and a comparison skips them in a number of steps logarithmic in their length.

Based on Jeż, "Recompression: a simple and powerful technique for word equations", and I, "Longest common extensions
with recompression".
"""

from itertools import count

import numpy as np

from skillgrade.llm.arrays import changes, mix64, concat_ranges
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

FORWARDS, BACKWARDS = 0, 1


class Grammar:
    """Run-length grammar for a sequence of small integers, which must start and end with unique sentinels.

    Each symbol expands to ``_length`` terminals and, in either direction, starts with ``_power`` repeats of its
    ``_child``. For each position, ``_top`` is the highest-level symbol starting there and ``_copies`` is its
    repeat count.
    """

    def __init__(self, terminals: np.ndarray):
        self._terminals = terminals
        self.n_symbols = int(terminals.max()) + 1
        max_symbols = self.n_symbols + len(terminals)
        self._length, self._power = np.ones((2, max_symbols), np.int32)
        self._child = np.zeros((2, max_symbols), np.int32)
        self._top = np.array([terminals] * 2, np.int32)
        self._copies = np.ones((2, len(terminals)), np.int32)

        symbols = terminals.astype(np.int64)
        starts = np.arange(len(terminals))
        for phase in count():
            if len(symbols) == 1:
                break
            symbols, starts = self._compress_pairs(
                *self._compress_blocks(symbols, starts), phase
            )

    def _compress_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        run_starts = np.flatnonzero(changes(symbols))
        run_lengths = np.diff(run_starts, append=len(symbols))
        blocks = run_starts[run_lengths > 1]
        run_lengths = run_lengths[run_lengths > 1]
        members = concat_ranges(blocks, run_lengths)
        index_in_run = concat_ranges(0, run_lengths)
        self._copies[FORWARDS, starts[members]] = (
            run_lengths.repeat(run_lengths) - index_in_run
        )
        self._copies[
            BACKWARDS, starts[members] + self._length[symbols[members]] - 1
        ] = (index_in_run + 1)

        base = symbols[blocks]
        lengths = run_lengths * self._length[base]
        symbols[blocks] = self._name(
            base << 32 | run_lengths, base, base, run_lengths, lengths, starts[blocks]
        )
        return symbols[run_starts], starts[run_starts]

    def _compress_pairs(
        self, symbols: np.ndarray, starts: np.ndarray, phase: int
    ) -> tuple[np.ndarray, np.ndarray]:
        is_left = mix64((symbols | phase << 32).view(np.uint64)) >> 63 == 1
        pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        left, right = symbols[pairs], symbols[pairs + 1]
        lengths = self._length[left] + self._length[right]
        symbols[pairs] = self._name(
            left << 32 | right, left, right, 1, lengths, starts[pairs]
        )
        return np.delete(symbols, pairs + 1), np.delete(starts, pairs + 1)

    def _name(
        self,
        rules: np.ndarray,
        first_child: np.ndarray,
        last_child: np.ndarray,
        run_lengths: np.ndarray | int,
        lengths: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Assign a new symbol ID to each distinct rule, and record it in ``_top`` at both ends of each occurrence."""
        distinct, symbol_ids = np.unique(rules, return_inverse=True)
        symbol_ids += self.n_symbols
        self.n_symbols += len(distinct)
        self._length[symbol_ids], self._power[symbol_ids] = lengths, run_lengths
        for direction, child, positions in (
            (FORWARDS, first_child, starts),
            (BACKWARDS, last_child, starts + lengths - 1),
        ):
            self._child[direction, symbol_ids] = child
            self._top[direction, positions], self._copies[direction, positions] = (
                symbol_ids,
                1,
            )
        return symbol_ids

    def extensions(
        self, starts_a: np.ndarray, starts_b: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct start positions, including the positions themselves.

        Matching symbols are skipped, consuming all shared repeats at once. On a mismatch, the longer is expanded.
        """
        top = self._top[direction]
        copies = self._copies[direction]
        child = self._child[direction]
        lce, active = np.zeros(len(starts_a), np.int64), np.flatnonzero(
            self._terminals[starts_a] == self._terminals[starts_b]
        )
        positions = np.stack([starts_a[active], starts_b[active]])
        symbols, n_copies = top[positions], copies[positions]
        while len(active):
            lengths = self._length[symbols]
            are_equal = symbols[0] == symbols[1]
            skipped = are_equal * lengths[0] * n_copies.min(axis=0)
            lce[active] += skipped
            positions += -skipped if direction == BACKWARDS else skipped
            should_expand = lengths >= lengths[::-1]
            n_copies = np.where(
                are_equal,
                copies[positions],
                np.where(should_expand, self._power[symbols], n_copies),
            )
            symbols = np.where(
                are_equal,
                top[positions],
                np.where(should_expand, child[symbols], symbols),
            )
            matching = np.flatnonzero(np.equal(*self._terminals[positions]))
            active, positions, symbols, n_copies = (
                values.take(matching, -1)
                for values in (active, positions, symbols, n_copies)
            )
        return lce
