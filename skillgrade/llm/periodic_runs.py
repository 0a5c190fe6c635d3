"""Detect and collapse periodic runs of words (tandem repeats), which are common in generated and scraped text.

A run of period ``q`` contains a long sequence of words that each equal the word ``q`` positions later, so it is enough
to sample positions with that sequence's minimum length as the stride. Across all periods the sample count is a harmonic
sum, about ``n log n`` for ``n`` words. Each match is extended in both directions with longest common extension queries
on a recompression grammar. Words and rules are identified by content rather than by hash, so the results are exact.

Runs in a single pass with no shuffle. Each task builds one grammar per chunk of about a megabyte of documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
    run_indices,
    concat_ranges,
    slice_by_size,
    find_true_runs,
)
from skillgrade.llm.corpus import select_id_and_text
from skillgrade.llm.recompression import BACKWARDS, FORWARDS, Grammar
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

_RUN_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
_POINTS_PER_STEP = 1 << 19


def collapse_runs(
    docs: DataFrame, min_words: int = 12, min_repeats: int = 2
) -> DataFrame:
    """Collapse periodic runs, returning each document's ``doc_id``, ``n_words``, ``runs`` and remaining ``text``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal word sequence with smallest ``period``
    q whose length is at least ``min_words`` and at least ``min_repeats`` times q. Runs may overlap, and are sorted by
    ``start`` (a word index), then by period. A word is dropped if it falls in any run after that run's first q words.
    The remaining words are joined with single spaces.

    Null text is treated as empty. Long text is searched for every period without truncation, and needs about forty
    times its size in memory. Rows with a null ``doc_id`` are dropped, duplicate rows each produce an output row, and
    other columns are ignored. Empty input returns no rows.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    return select_id_and_text(docs).mapInArrow(
        partial(_collapse_batches, min_words, min_repeats), _RUN_SCHEMA
    )


def with_longest_run(df: DataFrame) -> DataFrame:
    """Add the longest run's ``start``, ``length``, ``period`` and ``exponent_milli``, or nulls if ``runs`` is empty.

    Ties are broken by earliest start, then shortest period. ``exponent_milli`` is the repeat count times 1000,
    rounded down.
    """
    sort_keys = F.transform(
        "runs", lambda run: F.struct((-run.length).alias("negated"), run.alias("run"))
    )
    with_longest = df.withColumn("_longest", F.array_min(sort_keys).run)
    flattened = with_longest.withColumns(
        {name: F.col(f"_longest.{name}") for name in ("start", "length", "period")}
    )
    return flattened.withColumn(
        "exponent_milli", F.expr("1000 * length DIV period")
    ).drop("_longest")


def _collapse_batches(
    min_words: int, min_repeats: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = TextBuffer(chunk["text"])
        in_word = (texts.data != ord(" ")) & (texts.data - np.uint8(ord("\t")) > 4)
        starts, ends = find_true_runs(in_word, texts.bounds)
        words = to_binary_array(texts.data[in_word], ends - starts)
        n_words = texts.count(starts)

        # Concatenate the documents between unique sentinels so that no match extends across a document boundary.
        sentinel_idx = lengths_to_offsets(n_words + 1)
        word_idx = concat_ranges(sentinel_idx[:-1] + 1, n_words)
        terminals = np.empty(sentinel_idx[-1] + 1, np.int32)
        terminals[sentinel_idx] = np.arange(len(sentinel_idx))
        terminals[word_idx] = words.dictionary_encode().indices.to_numpy() + len(
            sentinel_idx
        )
        starts, ends, periods = _find_runs(
            terminals, sentinel_idx, min_words, min_repeats
        )

        coverage_deltas = np.bincount(
            starts + periods, minlength=len(terminals)
        ) - np.bincount(ends, minlength=len(terminals))
        keep_mask = np.cumsum(coverage_deltas)[word_idx] == 0
        retained_words = to_list_array(
            words.filter(keep_mask),
            np.diff(lengths_to_offsets(keep_mask)[lengths_to_offsets(n_words)]),
        )
        n_runs = np.diff(np.searchsorted(starts, sentinel_idx))
        fields = {
            "start": starts - sentinel_idx[:-1].repeat(n_runs) - 1,
            "length": ends - starts,
            "period": periods,
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": n_words,
                "runs": to_list_array(
                    pa.record_batch(fields).to_struct_array(), n_runs
                ),
                "text": pc.binary_join(retained_words, b" ").cast(pa.string()),
            }
        )


def _find_runs(
    terminals: np.ndarray, sentinel_idx: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the starts, ends and periods of the runs between sentinels as three rows, sorted by start, then period."""
    grammar = Grammar(terminals)
    n_words = np.diff(sentinel_idx) - 1
    doc_idx = run_indices(n_words // min_repeats)
    periods = concat_ranges(1, n_words // min_repeats)
    strides = np.maximum(min_words, min_repeats * periods) - periods
    n_points = (n_words[doc_idx] - periods) // strides
    runs = np.empty((3, 0), np.int64)
    for batch_slice in slice_by_size(n_points, _POINTS_PER_STEP):
        grid_idx = run_indices(n_points[batch_slice]) + batch_slice.start
        positions = sentinel_idx[doc_idx[grid_idx]] + strides[grid_idx] * concat_ranges(
            1, n_points[batch_slice]
        )
        match_idx = np.flatnonzero(
            terminals[positions] == terminals[positions + periods[grid_idx]]
        )
        positions = positions[match_idx]
        period = periods[grid_idx[match_idx]]
        stride = strides[grid_idx[match_idx]]
        starts = positions - grammar.extensions(
            positions - 1, positions + period - 1, BACKWARDS
        )
        ends = (
            positions
            + period
            + grammar.extensions(positions, positions + period, FORWARDS)
        )
        runs = np.hstack(
            [
                runs,
                np.stack([starts, ends, period])[:, ends - starts >= period + stride],
            ]
        )
        # Deduplicate by (start, end): a run is found from each of its sample points and for multiples of its period.
        # Periods are processed in ascending order, so the smallest is kept.
        runs = runs[:, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]]
    return runs[:, np.lexsort((runs[2], runs[0]))]
