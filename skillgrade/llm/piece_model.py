"""SentencePiece model used within a task to encode text to token IDs with byte spans, and decode IDs to text."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from skillgrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    run_indices,
    concat_ranges,
    find_true_runs,
)
from skillgrade.llm.character_map import (
    SPACE_SIGN,
    Aligned,
    CharacterMap,
    Normaliser,
    is_char_start,
)
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

# Protobuf field numbers and enum values used in the model file.
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_BPE = 2
# Appended protobuf fields override earlier values. These disable all normalisation except whitespace escaping.
_NO_NORMALISER = bytes(
    [
        _NORMALISER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _REMOVE_EXTRA_SPACES << 3,
        0,
    ]
)

_CACHE_BYTES = 48 << 20
_BYTES_PER_ENTRY = 130


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield number, message[pos - size : pos]


def _normaliser(spec: dict, protected: list[bytes]) -> Normaliser:
    flags = (
        bool(spec.get(flag, True))
        for flag in (_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return Normaliser(CharacterMap(spec.get(_CHARACTER_MAP, b"")), protected, *flags)


class Tokens(NamedTuple):
    """Flattened tokens for a batch, with byte spans relative to each text and per-text token ``counts``."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class PieceModel:
    """Normalises, aligns and decodes text using the tables in the model file.

    The ``sentencepiece`` package is only used to encode distinct normalised segments into pieces.
    """

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        trainer, normaliser, denormaliser = (
            dict(
                chain.from_iterable(
                    _fields(value) for number, value in fields if number == spec_field
                )
            )
            for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark the space before a word with a sign are supported"
            )
        entries = [
            dict(_fields(value)) for number, value in fields if number == _PIECES
        ]
        pieces = [
            (entry[_PIECE_TEXT], entry.get(_PIECE_TYPE, _NORMAL)) for entry in entries
        ]

        self._normaliser = _normaliser(
            normaliser, [piece for piece, kind in pieces if kind == _USER_DEFINED]
        )
        self._denormaliser = (
            _normaliser(denormaliser, []) if denormaliser.get(_CHARACTER_MAP) else None
        )
        self._merger = SentencePieceProcessor(model_proto=model_proto + _NO_NORMALISER)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

        overrides = {
            _CONTROL: b"",
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        }
        surfaces = [
            (
                bytes([int(piece[1:-1], 16)])
                if kind == _BYTE
                else overrides.get(kind, piece.replace(SPACE_SIGN, b" "))
            )
            for piece, kind in pieces
        ]
        # The extra entry is the replacement character, used for byte pieces that are not valid UTF-8.
        self._surfaces = pa.array([*surfaces, "\ufffd".encode()], pa.binary())
        self._sizes = pc.binary_length(self._surfaces).to_numpy()
        self._is_byte = np.array([kind == _BYTE for _, kind in pieces])
        self._opens_word = np.array(
            [*(piece.startswith(SPACE_SIGN) for piece, _ in pieces), False]
        ) & (self._sizes > 0)

        # BPE never merges across a byte pair that appears in no piece. Other model types encode each text unsplit.
        self._may_join = np.full(1 << 16, trainer.get(_MODEL_TYPE) != _BPE)
        for surface, (_, kind) in zip(surfaces, pieces):
            if kind in (_NORMAL, _USER_DEFINED, _UNUSED):
                self._may_join[
                    [left << 8 | right for left, right in zip(surface, surface[1:])]
                ] = True

    def encode(self, texts: TextBuffer, with_markers: bool) -> Tokens:
        """Encode texts into pieces. ``with_markers`` adds the model's BOS and EOS IDs, if defined, with empty spans."""
        normalised, source_ends = self._normaliser.normalise(texts)
        ids, sizes = self._segment(normalised)
        positions = lengths_to_offsets(sizes)[:-1]
        unk_starts, unk_ends = find_true_runs(
            ids == self._merger.unk_id(), np.searchsorted(positions, normalised.bounds)
        )
        ids, positions = (
            np.delete(values, concat_ranges(unk_starts + 1, unk_ends - unk_starts - 1))
            for values in (ids, positions)
        )

        bounds = np.searchsorted(positions, normalised.bounds)
        counts = np.diff(bounds)
        text_starts = texts.bounds[:-1]
        starts = (normalised.source[positions] - text_starts.repeat(counts)).astype(
            np.int32
        )
        ends = np.roll(starts, -1)
        ends[bounds[1:][counts > 0] - 1] = (source_ends - text_starts)[counts > 0]

        markers = (self._merger.bos_id(), slice(-1), 0), (
            self._merger.eos_id(),
            slice(1, None),
            np.diff(texts.bounds),
        )
        for marker_id, side, offset in markers:
            if with_markers and marker_id >= 0:
                insert_at = lengths_to_offsets(counts)[side]
                counts = counts + 1
                ids, starts, ends = map(
                    np.insert,
                    (ids, starts, ends),
                    [insert_at] * 3,
                    (marker_id, offset, offset),
                )
        return Tokens(ids, starts, ends, counts)

    def _segment(self, normalised: Aligned) -> np.ndarray:
        """Return a two-row array of piece IDs and their lengths in normalised bytes."""
        data = normalised.data
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ] & is_char_start(data[1:])
        is_boundary[normalised.bounds] = True
        segments = to_binary_array(
            data, np.diff(np.flatnonzero(is_boundary))
        ).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        if uncached := [segment for segment in distinct if segment not in self._known]:
            self._learn(uncached)
        pieces = pa.array(
            [self._known[segment] for segment in distinct], pa.large_binary()
        ).take(segments.indices)
        return TextBuffer(pieces).data.view(np.int32).reshape(-1, 2).T

    def _learn(self, segments: list[bytes]) -> None:
        texts = [segment.decode() for segment in segments]
        encoded = self._merger.encode_as_ids(texts, num_threads=1)
        counts = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        sizes = self._sizes[ids]
        bounds = lengths_to_offsets(counts)
        for i in np.unique(run_indices(counts)[ids == self._merger.unk_id()]).tolist():
            pieces = map(str.encode, self._merger.encode_as_pieces(texts[i]))
            sizes[bounds[i] : bounds[i + 1]] = [
                len(piece.replace(SPACE_SIGN, b" ")) for piece in pieces
            ]
        packed = to_binary_array(np.stack([ids, sizes], axis=1).ravel(), 2 * counts)
        self._known.update(
            zip(segments, packed.to_numpy(zero_copy_only=False).tolist())
        )
        self._known_bytes += (
            packed.nbytes + int(sizes.sum()) + _BYTES_PER_ENTRY * len(segments)
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode flattened IDs into one text per entry of ``counts``. Out-of-range IDs map to the unknown piece."""
        ids = np.where(
            (ids >= 0) & (ids < len(self._is_byte)), ids, self._merger.unk_id()
        )
        bounds = lengths_to_offsets(counts)
        ids[self._stray_bytes(ids, bounds)] = len(self._is_byte)
        sizes = self._sizes[ids]
        data = TextBuffer(self._surfaces.take(ids)).data
        offsets = lengths_to_offsets(sizes)
        normaliser = self._normaliser

        # Strip a piece's leading space if no earlier piece in the text has produced output.
        strippable = self._opens_word[ids] & (
            normaliser.opens_with_space or normaliser.trims_spaces
        )
        n_emitted = lengths_to_offsets(sizes > (strippable & normaliser.trims_spaces))
        dropped = offsets[:-1][
            strippable & (n_emitted[:-1] == n_emitted[bounds[:-1]].repeat(counts))
        ]
        text_offsets = offsets[bounds] - np.searchsorted(dropped, offsets[bounds])
        texts = to_binary_array(np.delete(data, dropped), np.diff(text_offsets))
        if self._denormaliser:
            denormalised, _ = self._denormaliser.normalise(TextBuffer(texts))
            texts = to_binary_array(denormalised.data, np.diff(denormalised.bounds))
        return texts.cast(pa.string())

    def _stray_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the indices of byte pieces that do not form valid UTF-8 with adjacent byte pieces."""
        starts, ends = find_true_runs(self._is_byte[ids], bounds)
        indices = concat_ranges(starts, ends - starts)
        run_offsets = lengths_to_offsets(ends - starts)
        runs = np.insert(
            TextBuffer(self._surfaces.take(ids[indices])).data, run_offsets, 0
        )
        # The round trip replaces each invalid byte with one question mark and leaves all other bytes unchanged.
        round_tripped = (
            runs.tobytes().decode(errors="surrogateescape").encode(errors="replace")
        )
        return np.insert(indices, run_offsets, 0)[
            np.frombuffer(round_tripped, np.uint8) != runs
        ]
