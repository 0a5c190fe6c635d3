"""Compute corpus-wide counts for each document's keys without shuffling one row per key.

Documents are hash-partitioned once into blocks of bounded size. Each block pre-aggregates its keys and sends the
partial counts, packed into arrays, to the tasks that own those key ranges. These tasks sum the counts and return
totals only for keys that occur more than once. A hot key costs one entry per block, and a unique key four bytes.

Each task emits at most ``FAN_OUT`` rows. With more blocks than that, counts are routed through multiple shuffle
hops, each of which sets one more digit of the destination block id.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import md5
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillgrade.llm.arrays import (
    LOW_32_MASK,
    HashTable,
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    changes,
    iter_chunks,
    run_indices,
    concat_ranges,
)
from skillgrade.llm.corpus import select_id_and_text, store, with_group_min
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 6 << 20
FAN_OUT = 512
_ROW_BYTES = 32
_BUNDLE_SCHEMA = "block long, senders binary, receivers binary, sizes binary, keys binary, counts binary"

KeyExtractor = Callable[[pa.Table], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into blocks. ``copies`` maps each duplicate's ``doc_id`` to its lowest-id ``original``."""

    texts: DataFrame
    copies: DataFrame
    count: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Compute the block count and find exact duplicates. For a repeated id, use the text with the lowest MD5."""
        texts = select_id_and_text(docs)
        digests = texts.select(
            "doc_id",
            F.unhex(F.md5("text")).alias("digest"),
            F.octet_length("text").alias("size"),
        )
        aggregates = F.min("digest").alias("digest"), F.sum("size").alias("size")
        digests = store(digests.groupBy("doc_id").agg(*aggregates), "digests")
        originals = with_group_min(
            digests, ["digest"], F.col("doc_id"), "original", ["doc_id"]
        )
        duplicates = store(
            originals.where("original < doc_id").select("doc_id", "original"), "copies"
        )
        n_bytes = digests.agg(F.sum(F.col("size") + _ROW_BYTES)).first()[0]
        return cls(
            texts, duplicates, _block_count(docs.sparkSession, n_bytes, block_bytes)
        )

    @classmethod
    def deal_distinct(
        cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> "Blocks":
        """Create blocks from a materialized, already deduplicated table of ``doc_id`` and ``text``."""
        n_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0]
        duplicates = texts.sparkSession.range(0).selectExpr(
            "id AS doc_id", "id AS original"
        )
        return cls(
            texts, duplicates, _block_count(texts.sparkSession, n_bytes, block_bytes)
        )

    def _blocked(self, df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(self.count)))

    def _apply(
        self,
        annotations: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        # Use an identical expression each time so that all passes in a query reuse one shuffle of the texts.
        return (
            self._blocked(self.texts)
            .groupBy("block")
            .cogroup(annotations.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def with_counts(
        self,
        extract_keys: KeyExtractor,
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit keys across the deduplicated documents, then apply ``func`` to them with a count lookup.

        ``extract_keys`` and ``func`` receive one chunk of documents at a time, sorted by id. Keys are truncated for
        the shuffle, so they occasionally collide. Counts are never underestimated and are consistent across blocks.
        """
        duplicates = self._blocked(self.copies.select("doc_id"))
        first_stride, *remaining_strides = _hop_strides(self.count)
        forward_steps = [
            partial(_forward_bundles, stride) for stride in remaining_strides
        ]
        bundles = self._apply(
            duplicates,
            partial(_count_block_keys, extract_keys, self.count, first_stride),
            _BUNDLE_SCHEMA,
        )
        for step in (
            *forward_steps,
            partial(_sum_range_counts, first_stride),
            *forward_steps,
        ):
            bundles = _apply_per_block(bundles, step)
        annotations = bundles.unionByName(duplicates, allowMissingColumns=True)
        return self._apply(
            annotations,
            partial(_apply_with_counts, func, self.count, _empty_table(schema)),
            schema,
        )

    def with_notes(
        self,
        annotations: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents, sorted by id, and ``annotations`` co-partitioned by ``doc_id``."""
        return self._apply(
            self._blocked(annotations),
            lambda docs, block_annotations: func(
                _deduplicate_by_id(docs), block_annotations
            ),
            schema,
        )

    def with_noted_chunks(
        self,
        annotations: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``with_notes``, but process only annotated documents, one chunk at a time."""
        return self.with_notes(
            annotations,
            partial(_apply_with_annotations, func, _empty_table(schema)),
            schema,
        )


def _block_count(spark: SparkSession, n_bytes: int | None, block_bytes: int) -> int:
    return max(
        ceil((n_bytes or 0) / block_bytes), spark.sparkContext.defaultParallelism
    )


def _empty_table(schema: str) -> pa.Table:
    return to_arrow_schema(StructType.fromDDL(schema)).empty_table()


def _deduplicate_by_id(
    docs: pa.Table, excluded_ids: np.ndarray | tuple = ()
) -> pa.Table:
    ids, row_indices, inverse, counts = np.unique_all(docs["doc_id"].to_numpy())
    duplicate_rows = np.flatnonzero(counts[inverse] > 1).tolist()
    for row in sorted(
        duplicate_rows,
        key=lambda row: md5(docs["text"][row].as_buffer()).digest(),
        reverse=True,
    ):
        row_indices[inverse[row]] = row
    return docs.select(["doc_id", "text"]).take(
        row_indices[~np.isin(ids, excluded_ids)]
    )


def _iter_unique_doc_chunks(
    docs: pa.Table, annotations: pa.Table
) -> Iterator[pa.Table]:
    return iter_chunks(
        [_deduplicate_by_id(docs, annotations["doc_id"].drop_null().to_numpy())]
    )


def _apply_with_annotations(
    func: Callable[[pa.Table, pa.Table], pa.Table],
    empty: pa.Table,
    docs: pa.Table,
    annotations: pa.Table,
) -> pa.Table:
    annotated_ids = annotations["doc_id"].to_numpy()
    chunks = iter_chunks(
        [docs.filter(np.isin(docs["doc_id"].to_numpy(), annotated_ids))]
        if len(annotated_ids)
        else []
    )
    results = (
        func(
            chunk,
            annotations.filter(np.isin(annotated_ids, chunk["doc_id"].to_numpy())),
        ).cast(empty.schema)
        for chunk in chunks
    )
    return pa.concat_tables([empty, *results])


def _compact_keys(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Replace the high 32 bits of each key with its range id, keeping the low 32 bits."""
    return ((keys >> 32) * np.uint64(n_ranges) & ~LOW_32_MASK) | (keys & LOW_32_MASK)


def _hop_strides(n_blocks: int) -> list[int]:
    """Return each hop's stride: the place value of the block id digit that the hop sets."""
    n_hops = max(ceil(log(n_blocks, FAN_OUT)), 1)
    return [
        ceil(n_blocks ** (1 / n_hops)) ** exponent
        for exponent in reversed(range(n_hops))
    ]


def _apply_per_block(
    bundles: DataFrame, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    # Wrap in a lambda because Spark inspects the function's type hints, which fails on a partial.
    return bundles.groupBy("block").applyInArrow(
        lambda group: func(group), _BUNDLE_SCHEMA
    )


class _Parcels(NamedTuple):
    """Count messages exchanged between blocks and key ranges. Message ``i`` holds ``sizes[i]`` keys (low 32 bits)."""

    senders: np.ndarray
    receivers: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, bundles: pa.Table) -> "_Parcels":
        return cls(
            *(TextBuffer(bundles[name]).data.view(np.uint32) for name in cls._fields)
        )

    def bundled(self, stride: int) -> pa.Table:
        """Serialize to one row per next hop, whose id combines the receiver's high and the sender's low digits."""
        next_hops = (self.receivers // stride * stride + self.senders % stride).astype(
            np.int64
        )
        order = np.flatnonzero(self.sizes)
        order = order[np.argsort(next_hops[order], kind="stable")]
        key_indices = concat_ranges(
            lengths_to_offsets(self.sizes)[order], self.sizes[order]
        )
        group_starts = np.flatnonzero(changes(next_hops[order]))
        n_messages = np.diff(group_starts, append=len(order))
        n_keys = np.diff(
            lengths_to_offsets(self.sizes[order])[group_starts], append=len(key_indices)
        )
        columns = [
            to_binary_array(values[order].astype(np.uint32), n_messages)
            for values in self[:3]
        ]
        columns += [to_binary_array(values[key_indices], n_keys) for values in self[3:]]
        return pa.table(
            [next_hops[order][group_starts], *columns], ["block", *self._fields]
        )


def _count_block_keys(
    extract_keys: KeyExtractor,
    n_ranges: int,
    stride: int,
    docs: pa.Table,
    duplicates: pa.Table,
) -> pa.Table:
    chunk_keys = [
        _compact_keys(extract_keys(chunk), n_ranges)
        for chunk in _iter_unique_doc_chunks(docs, duplicates)
    ]
    keys, counts = np.unique(
        np.concatenate([np.empty(0, np.uint64), *chunk_keys]), return_counts=True
    )
    range_starts = np.flatnonzero(changes(keys >> 32))
    addresses = np.full(len(range_starts), docs["block"][0].as_py()), (
        keys[range_starts] >> 32
    ).astype(np.int64)
    payload = keys.astype(np.uint32), counts.astype(np.uint32)
    return _Parcels(
        *addresses, np.diff(range_starts, append=len(keys)), *payload
    ).bundled(stride)


def _forward_bundles(stride: int, bundles: pa.Table) -> pa.Table:
    return _Parcels.of(bundles).bundled(stride)


def _sum_range_counts(stride: int, bundles: pa.Table) -> pa.Table:
    senders, receivers, sizes, keys, counts = _Parcels.of(bundles)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (indexed_keys & LOW_32_MASK).view(np.int64)
    group_starts = np.flatnonzero(changes(indexed_keys >> 32))
    sums = np.minimum(
        np.add.reduceat(counts[order], group_starts, dtype=np.uint64), LOW_32_MASK
    )
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.repeat(sums, np.diff(group_starts, append=len(keys)))
    repeated_indices = np.flatnonzero(totals > 1)
    sizes = np.bincount(run_indices(sizes)[repeated_indices], minlength=len(sizes))
    return _Parcels(
        receivers, senders, sizes, keys[repeated_indices], totals[repeated_indices]
    ).bundled(stride)


def _apply_with_counts(
    func: Callable[[pa.Table, CountLookup], pa.Table],
    n_ranges: int,
    empty: pa.Table,
    docs: pa.Table,
    annotations: pa.Table,
) -> pa.Table:
    responses = _Parcels.of(annotations.filter(annotations["keys"].is_valid()))
    totals = HashTable(2 * len(responses.keys), np.uint32)
    totals.add(
        responses.senders.astype(np.uint64).repeat(responses.sizes) << 32
        | responses.keys,
        responses.counts,
    )

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        return np.maximum(totals.get(_compact_keys(keys, n_ranges)), 1)

    results = (
        func(chunk, lookup_counts).cast(empty.schema)
        for chunk in _iter_unique_doc_chunks(docs, annotations)
    )
    return pa.concat_tables([empty, *results])
