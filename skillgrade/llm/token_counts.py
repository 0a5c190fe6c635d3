"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of frequent pre-tokens. Other pre-tokens fall back
to a per-worker cache, which encodes them on a cache miss. The corpus is scanned in place and no pre-token is
ever shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.llm.arrays import HashTable, TextBuffer, iter_chunks
from skillgrade.llm.corpus import select_id_and_text, read_corpus_table
from skillgrade.llm.pretokens import (
    default_tokenizer,
    broadcast_tokenizer,
    get_worker_encoder,
)
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

CONTEXT_LIMIT = 1024
_SAMPLE_TASKS = 8
_TOKEN_COUNT_DTYPE = np.dtype(
    [("key", np.int64), ("n_tokens", np.int64), ("n_seen", np.int64)]
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 1 << 17,
    sample_docs: int = 4000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each text, without truncation or added special tokens.

    The broadcast table holds the ``table_size`` most frequent pre-tokens from a random sample of about
    ``sample_docs`` documents, at 18 bytes per entry. Both settings affect only performance, never the counts.

    A null text is treated as empty and has no tokens. Rows with a null ``doc_id`` are dropped, duplicate rows are
    counted separately, other columns are ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    sample = texts.sample(
        min(1.0, sample_docs / max(texts.count(), 1)), seed=0
    ).repartition(_SAMPLE_TASKS)
    partial_counts = sample.mapInArrow(
        partial(_count_frequent_pretokens, tokenizer, table_size),
        "key long, n_tokens long, n_seen long",
    )
    columns = [column.to_numpy() for column in partial_counts.toArrow().columns]
    top_pretokens = _merge_most_frequent(
        np.rec.fromarrays(columns, dtype=_TOKEN_COUNT_DTYPE), table_size
    )
    top_pretokens = top_pretokens[
        (top_pretokens["n_tokens"] > 0) & (top_pretokens["n_tokens"] < 256)
    ]

    lookup_table = HashTable(table_size, np.uint8)
    lookup_table.add(top_pretokens["key"].astype(np.uint64), top_pretokens["n_tokens"])
    slots = spark.sparkContext.broadcast((lookup_table.keys, lookup_table.values))
    return texts.mapInArrow(
        partial(_count_batch_tokens, tokenizer, slots),
        "doc_id long, n_bytes long, n_tokens long",
    )


def _merge_most_frequent(counts: np.ndarray, size: int) -> np.ndarray:
    _, first_idx, inverse = np.unique(
        counts["key"], return_index=True, return_inverse=True
    )
    merged = counts[first_idx]
    merged["n_seen"] = np.bincount(inverse, counts["n_seen"])
    return merged[np.argsort(-merged["n_seen"], kind="stable")[:size]]


def _count_frequent_pretokens(
    tokenizer: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, counts = get_worker_encoder(tokenizer), np.empty(0, _TOKEN_COUNT_DTYPE)
    for chunk in iter_chunks(batches):
        pretokens = encoder.split(TextBuffer(chunk["text"]))
        keys, first_idx, n_seen = np.unique(
            pretokens.keys, return_index=True, return_counts=True
        )
        chunk_counts = np.rec.fromarrays(
            [keys.view(np.int64), encoder.lengths(pretokens.take(first_idx)), n_seen],
            dtype=_TOKEN_COUNT_DTYPE,
        )
        counts = _merge_most_frequent(np.concatenate([counts, chunk_counts]), size)
    yield pa.record_batch(
        {name: counts[name].copy() for name in _TOKEN_COUNT_DTYPE.names}
    )


def _count_batch_tokens(
    tokenizer: Broadcast, slots: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = get_worker_encoder(tokenizer)
    lookup_table = HashTable.over(*slots.value)
    for chunk in iter_chunks(batches):
        texts = TextBuffer(chunk["text"])
        pretokens = encoder.split(texts)
        token_counts = lookup_table.get(pretokens.keys).astype(np.int64)
        miss_idx = np.flatnonzero(token_counts == 0)
        token_counts[miss_idx] = encoder.lengths(pretokens.take(miss_idx))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(texts.bounds),
                "n_tokens": pretokens.sum_by_text(token_counts),
            }
        )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the 1,024-token context limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)
