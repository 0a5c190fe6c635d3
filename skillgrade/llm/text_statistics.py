"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skillgrade.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    changes,
    iter_chunks,
    hash_spans,
    to_list_array,
    mix64,
    run_indices,
    find_true_runs,
)
from skillgrade.llm.corpus import select_id_and_text
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

_BYTE_CLASSES = {
    "upper_share": bytes(range(ord("A"), ord("Z") + 1)),
    "digit_share": b"0123456789",
    "space_share": b" \t\n\v\f\r",
    "stop_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+=@^~",
    "markup_share": b"|<>{}[]\\_`",
}
STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array in ``STATISTICS`` order. All values are 0 for an empty text."""
    return select_id_and_text(docs).mapInArrow(
        _compute_batch_statistics, "doc_id long, statistics array<float>"
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = TextBuffer(chunk["text"])
        stats = _byte_statistics(texts) | _word_statistics(texts)
        values = np.column_stack([stats[name] for name in STATISTICS]).astype(
            np.float32
        )
        column = to_list_array(values.ravel(), np.full(len(texts), len(STATISTICS)))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "statistics": column})


def _byte_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.bounds[1:-1])
        ]
    )
    shares = counts / np.maximum(np.diff(texts.bounds), 1)[:, None]
    stats = {
        name: shares[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return stats | {
        "byte_entropy": -(
            shares * np.log2(shares, out=np.zeros_like(shares), where=shares > 0)
        ).sum(1)
    }


def _word_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    starts, ends, word_hashes = texts.words()
    n_words = texts.count(starts)
    text_idx = run_indices(n_words)

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(n_words, 1)

    word_text_idx, word_counts = _frequencies(text_idx, word_hashes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, word_text_idx, word_counts)
    is_within_text = text_idx[2:] == text_idx[:-2]
    trigrams = mix64(
        (word_hashes[:-2] * GOLDEN_RATIO_64 + word_hashes[1:-1]) * GOLDEN_RATIO_64
        + word_hashes[2:]
    )
    trigram_text_idx, trigram_counts = _frequencies(
        text_idx[2:][is_within_text], trigrams[is_within_text]
    )

    line_starts, line_ends = find_true_runs(texts.data != ord("\n"), texts.bounds)
    n_lines = texts.count(line_starts)
    line_text_idx, line_counts = _frequencies(
        run_indices(n_lines),
        hash_spans(texts.data, line_starts, line_ends - line_starts),
    )
    return {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(average_per_word(text_idx, ends - starts)),
        "short_word_share": average_per_word(text_idx, ends - starts <= 3),
        "distinct_word_share": average_per_word(word_text_idx),
        "top_word_share": np.maximum(top_word_counts - 1, 0) / np.maximum(n_words, 1),
        "doubled_word_share": average_per_word(
            text_idx[1:],
            (word_hashes[1:] == word_hashes[:-1]) & (text_idx[1:] == text_idx[:-1]),
        ),
        "repeated_trigram_share": average_per_word(
            trigram_text_idx, trigram_counts - 1
        ),
        "repeated_line_share": np.bincount(line_text_idx, line_counts - 1, len(texts))
        / np.maximum(n_lines, 1),
    }


def _frequencies(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    packed_keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
    group_starts = np.flatnonzero(changes(packed_keys))
    return packed_keys[group_starts] >> 40, np.diff(
        group_starts, append=len(packed_keys)
    )
