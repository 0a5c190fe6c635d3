"""Remove byte spans from documents."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    to_list_array,
    run_indices,
    find_true_runs,
)
from skillgrade.llm.blocks import Blocks
from skillgrade.operators.joins import union_by_name
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, shares array<long>, kept binary"


def remove_spans(
    corpus: Blocks, spans_by_reason: Sequence[DataFrame], min_copy_bytes: int
) -> DataFrame:
    """Remove spans and return each document's ``n_bytes``, merged removed ``spans`` and remaining bytes (``kept``).

    ``spans_by_reason`` holds one DataFrame of ``doc_id``, ``start`` and ``end`` per removal reason. Spans may overlap.
    An exact duplicate of an earlier document is removed entirely if it has at least ``min_copy_bytes`` bytes.
    ``shares`` counts the bytes removed as an exact duplicate, followed by the additional bytes removed for each reason.
    """
    duplicate_spans = corpus.copies.select(
        "doc_id", F.lit(0).alias("start"), F.lit(-1).alias("end")
    )
    indexed_dfs = enumerate([duplicate_spans, *spans_by_reason])
    all_spans = union_by_name(
        spans.select("doc_id", "start", "end", F.lit(reason).alias("reason"))
        for reason, spans in indexed_dfs
    )
    return corpus.with_notes(
        all_spans,
        partial(_remove_chunk_spans, min_copy_bytes, len(spans_by_reason) + 1),
        _RESULT_SCHEMA,
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, n_bytes: int) -> np.ndarray:
    endpoints = np.concatenate([starts, ends])
    order = np.argsort(endpoints, kind="stable")
    depth = np.cumsum(np.where(order < len(starts), 1, -1))
    return np.repeat(
        np.append(False, depth > 0),
        np.diff(endpoints[order], prepend=0, append=n_bytes),
    )


def _remove_chunk_spans(
    min_copy_bytes: int, n_reasons: int, docs: pa.Table, spans: pa.Table
) -> pa.Table:
    texts = TextBuffer(docs["text"])
    sizes = np.diff(texts.bounds)
    reasons = spans["reason"].to_numpy()
    doc_idx = np.searchsorted(docs["doc_id"].to_numpy(), spans["doc_id"].to_numpy())
    ends = spans["end"].to_numpy()
    ends = np.where(ends < 0, sizes[doc_idx] * (sizes[doc_idx] >= min_copy_bytes), ends)
    buffer_spans = texts.bounds[doc_idx] + [spans["start"].to_numpy(), ends]

    n_removed = np.zeros((len(texts), n_reasons + 1), np.int64)
    for reason in range(n_reasons):
        is_removed = _coverage_mask(
            *buffer_spans[:, reasons <= reason], len(texts.data)
        )
        starts, ends = find_true_runs(is_removed, texts.bounds)
        n_spans = texts.count(starts)
        doc_idx = run_indices(n_spans)
        n_removed[:, reason + 1] = np.bincount(doc_idx, ends - starts, len(texts))
    merged_spans = pa.StructArray.from_arrays(
        [starts - texts.bounds[doc_idx], ends - texts.bounds[doc_idx]], ["start", "end"]
    )
    n_kept = sizes - n_removed[:, -1]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": sizes,
            "spans": to_list_array(merged_spans, n_spans),
            "shares": to_list_array(
                np.diff(n_removed).ravel(), np.full(len(texts), n_reasons)
            ),
            "kept": to_binary_array(texts.data[~is_removed], n_kept),
        }
    )
