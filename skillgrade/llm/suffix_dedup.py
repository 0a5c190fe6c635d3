"""Exact substring deduplication using a sparse suffix sort with hash-based comparisons.

Every window of ``min_bytes`` bytes has an anchor (minimizer): the short substring in it with the smallest hash. Equal
windows have equal anchors at equal offsets, so only suffixes that start at an anchor need sorting, and only among
those with the same anchor. Most anchors occur once and are dropped. The rest are shuffled as pieces, each holding
the consecutive windows that share one anchor. Tasks sort the pieces by the text from the anchor onwards and by the
reversed text before it. Two windows are equal if their common prefixes are long enough in both sort orders.

To limit skew, a frequent anchor is first salted into slices. Each slice emits its first occurrence of every window, and
a second sort deduplicates across slices. No key in either sort has many more rows than the square root of its anchor's count.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    TextBuffer,
    lengths_to_offsets,
    changes,
    sliding_uint64,
    hash_spans,
    sliding_argmin,
    mix64,
    concat_ranges,
    slice_by_size,
    find_true_runs,
)
from skillgrade.llm.blocks import BLOCK_BYTES, Blocks, CountLookup
from skillgrade.llm.corpus import read_corpus_table
from skillgrade.llm.spans import remove_spans
from skillgrade.llm.suffix_sort import exact_extension, sort_suffixes
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import scoped

register_module_by_value(__name__)

_WINDOWS_PER_STEP = 1 << 15
_BATCHES_PER_SORT = 2
_PIECE_SCHEMA = "key long, doc_id long, start long, end long, lead int, is_sliced boolean, bytes binary"


class _Pieces(NamedTuple):
    """Runs of consecutive windows in a buffer. ``leads`` holds each anchor's offset from the start of its run."""

    keys: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    leads: np.ndarray

    def take(self, selection: np.ndarray) -> "_Pieces":
        return _Pieces(*(field[selection] for field in self))


def _concat_pieces(parts: list[_Pieces]) -> _Pieces:
    empty = _Pieces(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    return _Pieces(*map(np.concatenate, zip(empty, *parts)))


@scoped
def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    crowd: int = 512,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings never cross
    documents, may overlap, and are matched against the original input. The result has ``doc_id``, ``n_bytes``, the
    merged removed ``spans``, and the remaining UTF-8 bytes (``kept``). A span boundary may split a character. An anchor
    that occurs more than ``crowd`` times is salted into slices, which does not affect the result.

    A null text is treated as empty, and a very long text is scanned in full by one task. Rows with a null ``doc_id`` are
    dropped, rows that share a ``doc_id`` are one document, other columns are ignored, and empty input produces no rows.
    """
    if not 0 < min_bytes <= _WINDOWS_PER_STEP:
        raise ValueError(f"min_bytes must be between 1 and {_WINDOWS_PER_STEP}")
    corpus = Blocks.deal(docs, block_bytes)
    pieces = corpus.with_counts(
        partial(_anchor_keys, min_bytes),
        partial(_find_candidate_pieces, min_bytes, crowd),
        _PIECE_SCHEMA,
    )
    for _ in ("within slices", "between slices"):
        sorted_pieces = pieces.repartition("key").sortWithinPartitions(
            "key", "doc_id", "start"
        )
        pieces = sorted_pieces.mapInArrow(
            partial(_resolve_duplicates, min_bytes), _PIECE_SCHEMA
        )
    return remove_spans(corpus, [pieces], min_bytes).drop("shares")


def _anchor_keys(length: int, docs: pa.Table) -> np.ndarray:
    return _split_by_anchor(TextBuffer(docs["text"]), length).keys


def _split_by_anchor(texts: TextBuffer, length: int) -> _Pieces:
    """Group consecutive windows that share an anchor into pieces, dropping windows that cross a text boundary."""
    anchor_bytes = 1 << max(length // 3, 1).bit_length() - 1
    split_points = np.sort(np.concatenate([texts.bounds, texts.bounds - length + 1]))
    parts = []
    for offset in range(0, len(texts.data) - length + 1, _WINDOWS_PER_STEP):
        hashes = _rolling_hashes(
            texts.data[offset : offset + _WINDOWS_PER_STEP + length - 1], anchor_bytes
        )
        minimizer_idx = sliding_argmin(hashes, length - anchor_bytes + 1)
        is_start = changes(minimizer_idx)
        is_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [offset, offset + len(minimizer_idx)]
                    )
                )
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        anchors = minimizer_idx[starts]
        parts.append(
            _Pieces(
                mix64(hashes[anchors]),
                offset + starts,
                np.diff(starts, append=len(minimizer_idx)),
                anchors - starts,
            )
        )
    pieces = _concat_pieces(parts)
    return pieces.take(
        pieces.starts + length
        <= texts.bounds[np.searchsorted(texts.bounds, pieces.starts, "right")]
    )


def _rolling_hashes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the ``n_bytes`` bytes starting at each position. ``n_bytes`` must be a power of two."""
    width = min(n_bytes, 8)
    hashes = (
        sliding_uint64(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[width]
    ) * GOLDEN_RATIO_64
    while width < n_bytes:
        hashes = (hashes[:-width] ^ hashes[:-width] >> 29) * GOLDEN_RATIO_64 + hashes[
            width:
        ]
        width = 2 * width
    return hashes


def _content_hashes(
    texts: TextBuffer, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    chunk_hashes = (
        hash_spans(texts.data, starts[chunk], sizes[chunk])
        for chunk in slice_by_size(sizes, 8 * CHUNK_BYTES)
    )
    return np.concatenate([np.empty(0, np.uint64), *chunk_hashes])


def _split_local_duplicates(
    texts: TextBuffer, pieces: _Pieces, length: int
) -> tuple[_Pieces, _Pieces]:
    """Split pieces into the remaining candidates and the exact duplicates of an earlier piece in the same buffer."""
    sizes = pieces.n_windows + length - 1
    _, first_idx, inverse = np.unique(
        _content_hashes(texts, pieces.starts, sizes),
        return_index=True,
        return_inverse=True,
    )
    match_idx = np.flatnonzero(
        (first_idx[inverse] < np.arange(len(sizes)))
        & (sizes[first_idx[inverse]] == sizes)
    )
    extension = exact_extension(texts.data, 2 * length)
    is_duplicate = np.zeros(len(sizes), bool)
    is_duplicate[match_idx] = (
        extension(
            pieces.starts[first_idx[inverse[match_idx]]],
            pieces.starts[match_idx],
            sizes[match_idx],
        )
        == sizes[match_idx]
    )
    return pieces.take(~is_duplicate), pieces.take(is_duplicate)


def _find_candidate_pieces(
    length: int, crowd: int, docs: pa.Table, lookup_counts: CountLookup
) -> pa.Table:
    """Return the pieces whose anchor occurs more than once. Local duplicates are emitted with null ``bytes``."""
    texts = TextBuffer(docs["text"])
    pieces = _split_by_anchor(texts, length)
    pieces, duplicates = _split_local_duplicates(
        texts, pieces.take(lookup_counts(pieces.keys) > 1), length
    )

    counts = lookup_counts(pieces.keys)
    n_slices = np.ceil(np.minimum(counts / crowd, np.sqrt(counts))).astype(np.uint64)
    is_duplicate_start = np.zeros(len(texts.data), bool)
    is_duplicate_start[concat_ranges(duplicates.starts, duplicates.n_windows)] = True

    builder = _PieceRowBuilder(
        texts, docs["doc_id"].to_numpy(), np.zeros(len(texts), np.int64), length
    )
    salted_pieces = pieces._replace(
        keys=pieces.keys + builder.spread(pieces.starts) % n_slices * GOLDEN_RATIO_64
    )
    return pa.Table.from_batches(
        [
            builder.settled(is_duplicate_start),
            builder.unsettled(salted_pieces, n_slices > 1),
        ]
    )


class _PieceRowBuilder(NamedTuple):
    """Builds piece rows from a buffer whose ``texts`` start at byte ``offsets`` within the documents ``doc_ids``."""

    texts: TextBuffer
    doc_ids: np.ndarray
    offsets: np.ndarray
    length: int

    def _places(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_idx = np.searchsorted(self.texts.bounds, starts, "right") - 1
        return (
            self.doc_ids[text_idx],
            starts - self.texts.bounds[text_idx] + self.offsets[text_idx],
        )

    def spread(self, starts: np.ndarray) -> np.ndarray:
        """Hash the document id and byte offset of each buffer position."""
        doc_ids, doc_offsets = self._places(starts)
        return mix64(
            doc_ids.view(np.uint64) * GOLDEN_RATIO_64 + doc_offsets.view(np.uint64)
        )

    def settled(self, is_duplicate_start: np.ndarray) -> pa.RecordBatch:
        """Return the spans of the duplicate windows that start at the flagged bytes, as rows with null ``bytes``."""
        starts, ends = find_true_runs(is_duplicate_start, self.texts.bounds)
        spans = _Pieces(
            self.spread(starts), starts, ends - starts, np.zeros_like(starts)
        )
        return self._rows(spans, np.zeros(len(starts), bool), [None] * len(starts))

    def unsettled(self, pieces: _Pieces, is_sliced: np.ndarray) -> pa.RecordBatch:
        data = self.texts.data.tobytes()
        ends = pieces.starts + pieces.n_windows + self.length - 1
        return self._rows(
            pieces,
            is_sliced,
            [
                data[start:end]
                for start, end in zip(pieces.starts.tolist(), ends.tolist())
            ],
        )

    def _rows(
        self, pieces: _Pieces, is_sliced: np.ndarray, payloads: list
    ) -> pa.RecordBatch:
        doc_ids, starts = self._places(pieces.starts)
        return pa.record_batch(
            {
                "key": pieces.keys.view(np.int64),
                "doc_id": doc_ids,
                "start": starts,
                "end": starts + pieces.n_windows + self.length - 1,
                "lead": pieces.leads.astype(np.int32),
                "is_sliced": is_sliced,
                "bytes": pa.array(payloads, pa.binary()),
            }
        )


def _resolve_duplicates(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans and each slice's first occurrence of every window, given pieces sorted by key and position."""
    carryover = []
    for batch_group in batched(batches, _BATCHES_PER_SORT):
        rows = pa.Table.from_batches([*carryover, *batch_group])
        if len(pieces := rows.filter(rows["bytes"].is_valid())):
            is_duplicate, window_offsets = _flag_repeated_windows(pieces, length)
            builder = _PieceRowBuilder(
                TextBuffer(pieces["bytes"]),
                pieces["doc_id"].to_numpy(),
                pieces["start"].to_numpy(),
                length,
            )
            window_starts = concat_ranges(
                builder.texts.bounds[:-1], np.diff(window_offsets)
            )
            is_duplicate_start = np.zeros_like(builder.texts.data, bool)
            is_duplicate_start[window_starts[is_duplicate]] = True

            needs_second_pass = pieces["is_sliced"].to_numpy() & (
                np.arange(len(pieces)) >= sum(map(len, carryover))
            )
            candidate_starts = window_starts[
                needs_second_pass.repeat(np.diff(window_offsets)) & ~is_duplicate
            ]
            ones = np.ones_like(candidate_starts)
            candidates = _Pieces(
                _content_hashes(builder.texts, candidate_starts, length * ones),
                candidate_starts,
                ones,
                0 * ones,
            )
            for batch in (
                builder.settled(is_duplicate_start),
                builder.unsettled(candidates, np.zeros_like(candidate_starts, bool)),
            ):
                yield batch.cast(rows.schema)

            # The last key may continue in the next batch. Only its pieces with a first occurrence can affect later pieces.
            keys = pieces["key"].to_numpy()
            carryover = pieces.filter(
                (keys == keys[-1])
                & ~np.logical_and.reduceat(is_duplicate, window_offsets[:-1])
            ).to_batches()
        yield from rows.filter(rows["bytes"].is_null()).to_batches()


def _flag_repeated_windows(
    pieces: pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows that also occur in an earlier piece, and each piece's offset into that mask."""
    texts = TextBuffer(pieces["bytes"])
    leads = pieces["lead"].to_numpy().astype(np.int64)
    anchors = texts.bounds[:-1] + leads
    n_windows = np.diff(texts.bounds) - length + 1
    group_sizes = np.diff(
        np.flatnonzero(changes(pieces["key"].to_numpy())), append=len(pieces)
    )
    forward_ranks, forward_lcp = sort_suffixes(
        texts.data, anchors, texts.bounds[1:] - anchors, group_sizes
    )
    backward_ranks, backward_lcp = sort_suffixes(
        texts.data[::-1].copy(), len(texts.data) - anchors, leads, group_sizes
    )

    window_offsets = lengths_to_offsets(n_windows)
    n_pieces = len(pieces)
    is_duplicate = np.zeros(window_offsets[-1], bool)
    for lead in range(leads.max() + 1):
        piece_idx = np.flatnonzero((leads >= lead) & (leads - n_windows < lead))
        forward_groups = np.cumsum(forward_lcp < length - lead)[
            forward_ranks[piece_idx]
        ]
        backward_groups = np.cumsum(backward_lcp < lead)[backward_ranks[piece_idx]]
        window_keys, piece_idx = np.divmod(
            np.sort(
                (forward_groups * (n_pieces + 1) + backward_groups) * n_pieces
                + piece_idx
            ),
            n_pieces,
        )
        duplicate_idx = piece_idx[~changes(window_keys)]
        is_duplicate[window_offsets[duplicate_idx] + leads[duplicate_idx] - lead] = True
    return is_duplicate, window_offsets


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document lies in duplicate substrings of 100 bytes or more, with a checksum of the rest."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
