"""Vectorised SentencePiece text normalisation that tracks the source offset of every output byte.

A compiled character map is a double-array trie of the strings to replace, followed by their replacements. At each
position the longest match is replaced, and the scan resumes after it.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skillgrade.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    find_true_runs,
)
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

# The marker that represents a space in SentencePiece tokens.
SPACE_SIGN = "▁".encode()
_SPACE = ord(" ")


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


class Aligned(NamedTuple):
    """Texts in one buffer, delimited by ``bounds``. ``source`` maps each byte to the start of its input substring."""

    data: np.ndarray
    source: np.ndarray
    bounds: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return the texts with the bytes at ``positions`` removed. Positions must be in ascending order."""
        if not len(positions):
            return self
        bounds = self.bounds - np.searchsorted(positions, self.bounds)
        return Aligned(
            np.delete(self.data, positions), np.delete(self.source, positions), bounds
        )


class CharacterMap:
    """A compiled character map. ``replacements`` holds the null-terminated replacement strings."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each double-array unit: label, end-of-key flag, child offset and,
        # for leaves, the value.
        self._labels = units & 0x800000FF
        self._is_end = units & 0x100 != 0
        self._offsets = units >> 10 << (units >> 6 & 8)
        self._values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled[4 + trie_size :], np.uint8)
        self._zeros = np.flatnonzero(self.replacements == 0)

    def size_of(self, replacements: np.ndarray) -> np.ndarray:
        return self._zeros[np.searchsorted(self._zeros, replacements)] - replacements

    def longest_prefixes(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest match starting at each byte."""
        data = texts.data
        lengths, replacements = np.zeros((2, len(data)), np.int32)
        if not len(self._labels):
            return lengths, replacements
        root = self._offsets[0]
        byte_values = np.arange(256)
        starts = np.flatnonzero(
            (self._labels[root ^ byte_values] == byte_values)[data]
            & is_char_start(data)
        )
        nodes = np.full(len(starts), root)
        ends = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        length = 0
        while len(starts):
            labels, length = data[starts + length], length + 1
            units = nodes ^ labels
            has_edge = self._labels[units] == labels
            nodes = units ^ self._offsets[units]
            is_match = has_edge & self._is_end[units]
            lengths[starts[is_match]], replacements[starts[is_match]] = (
                length,
                self._values[nodes[is_match]],
            )
            is_active = has_edge & (starts + length < ends)
            starts = starts[is_active]
            nodes = nodes[is_active]
            ends = ends[is_active]
        return lengths, replacements


@dataclass(frozen=True)
class Normaliser:
    """Applies a model's normalisation rules. The output uses plain spaces where tokens use ``SPACE_SIGN``.

    Attributes:
        character_map: The replacement rules.
        protected: User-defined symbols, left unchanged even where the map would match.
        opens_with_space: Prepend a space to each text, so that its first word is encoded like any other.
        trims_spaces: Strip leading and trailing spaces, and collapse repeated spaces.
        has_space_sign: Treat ``SPACE_SIGN`` in the text as a space.
    """

    character_map: CharacterMap
    protected: Sequence[bytes]
    opens_with_space: bool
    trims_spaces: bool
    has_space_sign: bool

    def normalise(self, texts: TextBuffer) -> tuple[Aligned, np.ndarray]:
        """Return the normalised texts and their end offsets in the source, excluding stripped trailing spaces."""
        matches = self._matches(texts)
        output = self._replaced(texts, *matches)
        text_starts = texts.bounds[:-1]
        text_ends = texts.bounds[1:].copy()
        if self.trims_spaces:
            text_starts = self._behind_spaces(texts, *matches)
            output = _collapse_spaces(output)
        if self.has_space_sign:
            output = _replace_space_signs(output)
        if self.trims_spaces:
            starts, stops = find_true_runs(output.data == _SPACE, output.bounds)
            text_idx = np.searchsorted(output.bounds, starts, "right") - 1
            is_trailing = stops == output.bounds[text_idx + 1]
            text_ends[text_idx[is_trailing]] = output.source[starts[is_trailing]]
            output = output.without(
                concat_ranges(starts[is_trailing], (stops - starts)[is_trailing])
            )
        if self.opens_with_space:
            needs_prefix = np.diff((output if self.trims_spaces else texts).bounds) > 0
            positions = output.bounds[:-1][needs_prefix]
            data = np.insert(output.data, positions, _SPACE)
            source = np.insert(output.source, positions, text_starts[needs_prefix])
            output = Aligned(
                data, source, output.bounds + lengths_to_offsets(needs_prefix)
            )
        return output, text_ends

    def _matches(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and replacement offset (-1 if protected) of each leftmost-longest match."""
        lengths, replacements = self.character_map.longest_prefixes(texts)
        if self.protected:
            longest_first = sorted(self.protected, key=len, reverse=True)
            pattern = re.compile(b"(?=(%s))" % b"|".join(map(re.escape, longest_first)))
            data = texts.data.tobytes()
            for start, end in zip(texts.bounds.tolist(), texts.bounds[1:].tolist()):
                for match in pattern.finditer(data, start, end):
                    lengths[match.start()], replacements[match.start()] = (
                        len(match[1]),
                        -1,
                    )

        starts = np.flatnonzero(lengths)
        ends = starts + lengths[starts]
        is_selected = np.ones(len(starts), bool)
        # Only matches that overlap an earlier one need to be resolved sequentially.
        last_end = 0
        for i in (
            np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1
        ).tolist():
            last_end = ends[i - 1] if is_selected[i - 1] else last_end
            is_selected[i] = starts[i] >= last_end
        return (
            starts[is_selected],
            lengths[starts[is_selected]],
            replacements[starts[is_selected]],
        )

    def _replaced(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        lengths: np.ndarray,
        replacements: np.ndarray,
    ) -> Aligned:
        is_start = is_char_start(texts.data)
        is_start[concat_ranges(starts + 1, lengths - 1)] = False
        source = np.maximum.accumulate(
            np.arange(len(is_start), dtype=np.int32) * is_start
        )
        starts, lengths, replacements = (
            values[replacements >= 0] for values in (starts, lengths, replacements)
        )
        if not len(starts):
            return Aligned(texts.data, source, texts.bounds)

        sizes = self.character_map.size_of(replacements)
        n_bytes = np.ones(len(source), np.int32)
        n_bytes[concat_ranges(starts, lengths)] = 0
        n_bytes[starts] = sizes
        data = texts.data.repeat(n_bytes)
        offsets = lengths_to_offsets(n_bytes)
        data[concat_ranges(offsets[starts], sizes)] = self.character_map.replacements[
            concat_ranges(replacements, sizes)
        ]
        return Aligned(data, source.repeat(n_bytes), offsets[texts.bounds])

    def _behind_spaces(
        self,
        texts: TextBuffer,
        starts: np.ndarray,
        lengths: np.ndarray,
        replacements: np.ndarray,
    ) -> np.ndarray:
        """Return each text's start offset after skipping leading substrings that normalise to a single space."""
        is_space = texts.data == _SPACE
        mapped = np.flatnonzero(replacements >= 0)
        first_byte, second_byte = (
            self.character_map.replacements.take(replacements[mapped] + n, mode="clip")
            for n in (0, 1)
        )
        is_space[concat_ranges(starts[mapped], lengths[mapped])] = (
            (first_byte == _SPACE) & (second_byte == 0)
        ).repeat(lengths[mapped])
        run_starts, run_ends = find_true_runs(is_space, texts.bounds)
        text_idx = np.searchsorted(texts.bounds, run_starts, "right") - 1
        text_starts = texts.bounds[:-1].copy()
        is_leading = run_starts == texts.bounds[text_idx]
        text_starts[text_idx[is_leading]] = run_ends[is_leading]
        return text_starts


def _collapse_spaces(texts: Aligned) -> Aligned:
    """Strip leading spaces, and in every other run keep only the spaces that share the first one's source offset."""
    starts, stops = find_true_runs(texts.data == _SPACE, texts.bounds)
    positions = concat_ranges(starts, stops - starts)
    run_idx = run_indices(stops - starts)
    is_leading = np.isin(starts, texts.bounds)[run_idx]
    is_redundant = texts.source[positions] != texts.source[starts][run_idx]
    return texts.without(positions[is_leading | is_redundant])


def _replace_space_signs(texts: Aligned) -> Aligned:
    starts = np.flatnonzero(texts.data == SPACE_SIGN[0])
    starts = starts[
        (texts.data[starts + 1] == SPACE_SIGN[1])
        & (texts.data[starts + 2] == SPACE_SIGN[2])
    ]
    data = texts.data.copy()
    data[starts] = _SPACE
    return texts._replace(data=data).without(
        concat_ranges(starts + 1, np.full(len(starts), 2))
    )
