"""Hierarchical packing of documents into training sequences of several context lengths.

Each document is assigned to the smallest tier it fits in. Tiers are packed longest first using best-fit decreasing,
and remaining capacity is filled from the shorter tiers. Each task packs bounded pools from its own partition, so
tokens are never shuffled. Only one small row per sequence is shuffled, to group sequences of similar cost into
training steps across the corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
)
from skillgrade.llm.corpus import select_id_and_text, read_corpus_table, store
from skillgrade.llm.pretokens import (
    default_tokenizer,
    broadcast_tokenizer,
    get_worker_encoder,
)
from skillgrade.operators.groups import with_sorted_positions
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

TIERS = (512, 1024, 2048)
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tier long, ids binary"
_first = itemgetter(0)


class PackedCorpus(NamedTuple):
    """A corpus packed into training sequences.

    ``pieces`` has one row per document span: ``doc_id``, ``start``, ``length``, ``doc_tokens``, its
    ``sequence_id`` and ``offset`` within that sequence, and its token ``ids`` as little-endian uint32 values.
    ``sequences`` has ``sequence_id``, ``tier``, ``n_tokens``, ``attention_cost`` and ``step``, which is numbered
    from 0 within each tier.
    """

    pieces: DataFrame
    sequences: DataFrame

    def manifest(self) -> DataFrame:
        """Return every piece with its tier and step, replacing the token ids with a CRC32 checksum."""
        placement_cols = "doc_tokens", "sequence_id", "offset"
        pieces = self.pieces.select(
            "doc_id",
            "start",
            "length",
            F.crc32("ids").alias("ids_crc32"),
            *placement_cols,
        )
        return pieces.join(self.sequences, "sequence_id").select(
            *pieces.columns, "tier", "step"
        )


class _Piece(NamedTuple):
    length: int
    start: int
    doc_id: int
    tokens: np.ndarray

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        return self._replace(length=length), self._replace(
            length=self.length - length, start=self.start + length
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    tiers: Sequence[int] = TIERS,
    eos_id: int = 1,
    step_tokens: int = 1 << 16,
    pool_tokens: int = 1 << 21,
) -> PackedCorpus:
    """Tokenize and pack every document, with ``eos_id`` appended, so that each token is in exactly one piece.

    Every sequence is exactly as long as its tier, except the last of each input partition, which needs
    padding to the longest tier. A step holds ``step_tokens`` tokens in sequences of one tier that are adjacent when
    ranked by attention cost (the sum of squared piece lengths), which balances the load across devices.

    A null text is treated as empty and produces one piece containing only ``eos_id``. A text longer than the longest
    tier is split. Rows with a null ``doc_id`` are dropped, duplicate rows are packed separately, pieces of equal
    length keep their input order, other columns are ignored, and empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError("tiers must be positive, and a step must hold the longest")
    pack = partial(
        _pack_partition,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        tiers,
        eos_id,
        pool_tokens,
    )
    pieces = store(select_id_and_text(docs).mapInArrow(pack, _PIECE_SCHEMA), "pieces")

    sequences = pieces.groupBy("sequence_id", "tier").agg(
        F.sum("length").alias("n_tokens"),
        F.sum(F.col("length") * F.col("length")).alias("attention_cost"),
    )
    ranked = with_sorted_positions(
        sequences, ["tier"], ["attention_cost", "sequence_id"]
    )
    step = F.expr(f"position DIV ({step_tokens} DIV tier)").alias("step")
    return PackedCorpus(pieces.drop("tier"), ranked.select(*sequences.columns, step))


def _pack_partition(
    tokenizer: Broadcast,
    tiers: list[int],
    eos_id: int,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    remainder = []
    for pool in _iter_pools(tokenizer, tiers[-1], eos_id, pool_tokens, batches):
        sequences, remainder = _pack_pool(remainder + pool, tiers)
        if sequences:
            yield _build_piece_batch(sequences, next_id)
        next_id += len(sequences)
    if remainder:
        yield _build_piece_batch([(tiers[-1], remainder)], next_id)


def _iter_pools(
    tokenizer: Broadcast,
    max_len: int,
    eos_id: int,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[_Piece]]:
    pool, n_tokens = [], 0
    for chunk in iter_chunks(batches):
        ids, lengths = get_worker_encoder(tokenizer).encode(TextBuffer(chunk["text"]))
        ids = np.insert(ids, np.cumsum(lengths), eos_id)
        for doc_id, tokens in zip(
            chunk["doc_id"].to_pylist(), np.split(ids, np.cumsum(lengths + 1)[:-1])
        ):
            pool += (
                _Piece(min(max_len, len(tokens) - start), start, doc_id, tokens)
                for start in range(0, len(tokens), max_len)
            )
            n_tokens += len(tokens)
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    yield pool


def _pack_pool(
    pool: list[_Piece], tiers: list[int]
) -> tuple[list[tuple[int, list[_Piece]]], list[_Piece]]:
    """Return the full sequences as (tier, pieces) pairs, and the remaining pieces that cannot fill a sequence."""
    pending, packed = sorted(pool, key=_first), []
    for lower_tier, tier in reversed(list(zip([0, *tiers], tiers))):
        split_idx = bisect_right(pending, lower_tier, key=_first)
        pending, sequences = pending[:split_idx], _best_fit_decreasing(
            pending[split_idx:], tier
        )
        while sequences:
            gap, pieces = sequences.pop(0)
            while gap and (pending or sequences):
                # If no shorter pieces remain, unpack this tier's emptiest sequence and use its pieces to fill gaps.
                pending = pending or sorted(sequences.pop()[1], key=_first)
                pieces.append(_take_piece_for_gap(pending, gap))
                gap -= pieces[-1].length
            if gap:
                return packed, pieces
            packed.append((tier, pieces))
        if pending and pending[-1].length > lower_tier:
            break
    return packed, pending


def _best_fit_decreasing(
    sorted_pieces: list[_Piece], tier: int
) -> list[tuple[int, list[_Piece]]]:
    """Place each piece, longest first, in the smallest gap it fits, and return (gap, pieces) pairs, fullest first.

    ``sorted_pieces`` must be in ascending order of length.
    """
    sequences = []
    for piece in reversed(sorted_pieces):
        best_idx = bisect_left(sequences, piece.length, key=_first)
        gap, pieces = (
            sequences.pop(best_idx) if best_idx < len(sequences) else (tier, [])
        )
        pieces.append(piece)
        insort(sequences, (gap - piece.length, pieces), key=_first)
    return sequences


def _take_piece_for_gap(pending: list[_Piece], gap: int) -> _Piece:
    """Pop the longest pending piece that fits in ``gap``. If none fits, split the shortest and return its head."""
    n_fitting = bisect_right(pending, gap, key=_first)
    if n_fitting:
        return pending.pop(n_fitting - 1)
    head, pending[0] = pending[0].cut(gap)
    return head


def _build_piece_batch(
    sequences: list[tuple[int, list[_Piece]]], first_id: int
) -> pa.RecordBatch:
    pieces = [piece for _, sequence_pieces in sequences for piece in sequence_pieces]
    n_pieces = np.array([len(sequence_pieces) for _, sequence_pieces in sequences])
    lengths = np.array([piece.length for piece in pieces])
    offsets = lengths_to_offsets(lengths)[:-1]
    ids = np.concatenate(
        [piece.tokens[piece.start : piece.start + piece.length] for piece in pieces]
    )
    return pa.record_batch(
        {
            "doc_id": [piece.doc_id for piece in pieces],
            "start": [piece.start for piece in pieces],
            "length": lengths,
            "doc_tokens": [len(piece.tokens) for piece in pieces],
            "sequence_id": np.repeat(first_id + np.arange(len(sequences)), n_pieces),
            "offset": offsets
            - np.repeat(offsets[lengths_to_offsets(n_pieces)[:-1]], n_pieces),
            "tier": np.repeat([tier for tier, _ in sequences], n_pieces),
            "ids": to_binary_array(ids, lengths),
        }
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512, 1,024 and 2,048 tokens and return the manifest."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer()
    ).manifest()
