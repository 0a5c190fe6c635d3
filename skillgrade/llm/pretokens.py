"""Pre-tokenization, with a per-worker cache of token IDs for each pre-token.

A byte-level BPE tokenizer splits text with a regex and encodes each pre-token independently, so each distinct
pre-token only needs to be encoded once. This module splits only where the neighbouring bytes guarantee that the
regex would split too. Ambiguous cases, such as contractions or non-ASCII punctuation, are left to the tokenizer.
The IDs therefore match the tokenizer's output regardless of its Unicode version.
"""

import json
import os
import re
from itertools import product
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skillgrade.llm.arrays import (
    HashTable,
    TextBuffer,
    lengths_to_offsets,
    hash_spans,
    concat_ranges,
)
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

_LETTER, _DIGIT, _SIGN, _APOSTROPHE, _WIDE, _MAYBE_BLANK, _SPACE, _BREAK = range(8)
_CACHED_PRETOKENS = 1 << 20
_CACHED_IDS = 1 << 22


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _classify_byte(byte: int) -> int:
    char = chr(byte)
    # ASCII separators and the UTF-8 lead bytes of non-ASCII whitespace characters.
    if byte in (0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3):
        return _MAYBE_BLANK
    if not char.isascii():
        return _WIDE
    if char.isspace():
        return _SPACE if char == " " else _BREAK
    return (
        _LETTER
        if char.isalpha()
        else _DIGIT if char.isdigit() else _APOSTROPHE if char == "'" else _SIGN
    )


def _is_boundary(before: int, current: int, after: int) -> bool:
    if current >= _SPACE:
        return before <= _APOSTROPHE or after <= _WIDE
    if before in (_LETTER, _DIGIT):
        return current <= _APOSTROPHE and current != before
    return before == _SIGN and current <= _DIGIT


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))
_BOUNDARY_TABLE = np.array(
    [_is_boundary(*classes) for classes in product(range(8), repeat=3)]
)


class PreTokens(NamedTuple):
    """Ordered pre-tokens for a batch of texts. ``keys`` are 64-bit hashes of their bytes."""

    texts: TextBuffer
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray

    def take(self, indices: np.ndarray) -> "PreTokens":
        return PreTokens(
            self.texts, self.starts[indices], self.lengths[indices], self.keys[indices]
        )

    def strings(self) -> list[str]:
        data = self.texts.data.tobytes()
        return [
            data[start : start + n].decode()
            for start, n in zip(self.starts.tolist(), self.lengths.tolist())
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(values)[np.searchsorted(self.starts, self.texts.bounds)]
        )


class Encoder:
    """Wraps a tokenizer with a bounded cache that is reset when full.

    Safe split points are only known for plain byte-level tokenizers. For any other, each text is one pre-token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._can_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        self._added = [
            re.compile(re.escape(token["content"].encode())) for token in added_tokens
        ]
        self._forget(0, 0)

    def _forget(self, n_pretokens: int, n_ids: int) -> None:
        self._room = max(_CACHED_PRETOKENS, n_pretokens)
        self._places = HashTable(self._room)
        self._ids, self._n_ids = np.empty(max(_CACHED_IDS, n_ids), "<u4"), 0

    def split(self, texts: TextBuffer) -> PreTokens:
        """Split texts into pre-tokens, keeping each special token intact and attached to the preceding byte."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._can_cut:
            data = texts.data.tobytes()
            classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).astype(
                np.uint16
            )
            is_boundary[1:-2] = _BOUNDARY_TABLE.take(
                classes[:-2] << 6 | classes[1:-1] << 3 | classes[2:]
            )
            is_boundary[texts.bounds[1:] - 1] = False
            for match in (
                match for pattern in self._added for match in pattern.finditer(data)
            ):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        return PreTokens(
            texts, starts, lengths, hash_spans(texts.data, starts, lengths)
        )

    def _look_up(self, pretokens: PreTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count of each pre-token, encoding any cache misses first."""
        entries = self._places.get(pretokens.keys)
        misses = np.flatnonzero(entries == 0)
        _, unique_indices, inverse = np.unique(
            pretokens.keys[misses], return_index=True, return_inverse=True
        )
        uncached = pretokens.take(misses[unique_indices])
        encoded = self._tokenizer.encode(
            uncached.strings(), is_pretokenized=True, add_special_tokens=False
        )
        if len(unique_indices) > self._room or self._n_ids + len(encoded) > len(
            self._ids
        ):
            self._forget(len(entries), len(encoded) + int((entries & 0xFFFFFFFF).sum()))
            return self._look_up(pretokens)

        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(unique_indices)
        )
        new_entries = (
            self._n_ids + 1 + lengths_to_offsets(lengths)[:-1]
        ) << 32 | lengths
        self._ids[self._n_ids : self._n_ids + len(encoded)] = encoded.ids
        self._n_ids, self._room = self._n_ids + len(encoded), self._room - len(
            unique_indices
        )
        self._places.add(uncached.keys, new_entries)
        entries[misses] = new_entries[inverse]
        return (entries >> 32) - 1, entries & 0xFFFFFFFF

    def lengths(self, pretokens: PreTokens) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._look_up(pretokens)[1]

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        pretokens = self.split(texts)
        starts, lengths = self._look_up(pretokens)
        return self._ids[concat_ranges(starts, lengths)], pretokens.sum_by_text(lengths)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(tokenizer: Broadcast) -> Encoder:
    """Return this worker's encoder, stored in its copy of the broadcast so that the cache is reused across tasks."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"])
    return worker_state["encoder"]
