"""Word shingles as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skillgrade.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    TextBuffer,
    lengths_to_offsets,
    changes,
    mix64,
    concat_ranges,
    slice_by_size,
)
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)


def shingles(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in text order and the shingle count per text, given concatenated word hashes.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + len(hashes)]
    return mix64(hashes[concat_ranges(offsets[:-1], counts)]), counts


def to_sorted_sets(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each consecutive group of hashes, returning the hashes and the new group sizes."""
    hashes = hashes.copy()
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = changes(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], counts - np.diff(
        np.searchsorted(np.flatnonzero(~is_first), offsets)
    )


def shingle_sets(
    column: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts and the size of each set."""
    texts = TextBuffer(column)
    starts, _, word_hashes = texts.words()
    return to_sorted_sets(*shingles(word_hashes, texts.count(starts), width))


def count_shingle_overlap(
    left_texts: pa.Array, right_texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for each pair of texts."""
    n_intersection, n_union = np.zeros((2, len(left_texts)), np.int64)
    for rows in slice_by_size(
        pc.binary_length(left_texts).to_numpy()
        + pc.binary_length(right_texts).to_numpy(),
        CHUNK_BYTES,
    ):
        (left, n_left), (right, n_right) = shingle_sets(
            left_texts[rows], width
        ), shingle_sets(right_texts[rows], width)
        starts = lengths_to_offsets(n_left + n_right)[:-1]
        combined = np.empty(len(left) + len(right), np.uint64)
        (
            combined[concat_ranges(starts, n_left)],
            combined[concat_ranges(starts + n_left, n_right)],
        ) = (left, right)
        n_union[rows] = to_sorted_sets(combined, n_left + n_right)[1]
        n_intersection[rows] = n_left + n_right - n_union[rows]
    return n_intersection, n_union
