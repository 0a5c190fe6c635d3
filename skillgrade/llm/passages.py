"""Extend duplicate excerpts to the full passages that contain them.

Excerpts start only at selected words, leaving a few words uncovered at either end of a passage. The outermost
excerpts of each run are extended for as long as their context words match those around the first occurrence.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
)
from skillgrade.llm.blocks import Blocks
from skillgrade.llm.corpus import store
from skillgrade.operators.groups import join_salted
from skillgrade.operators.joins import union_by_name
from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

_ORIGIN_COLUMNS = ("first_id", "first_start", "step")
_CONTEXT_SCHEMA = "first_id long, first_start long, step int, flank binary"
_SPAN_SCHEMA = "doc_id long, start long, end long"


def find_passage_extensions(
    corpus: Blocks, excerpts: DataFrame, lost: DataFrame, excerpt_words: int, reach: int
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) that extend runs of duplicate ``excerpts`` over matching context.

    An excerpt covers ``excerpt_words`` words from byte ``start`` to ``end`` of ``doc_id``, and first occurs at
    ``first_start`` of ``first_id``. Extensions are limited to ``reach`` words, since a longer match would contain
    another excerpt. Context is looked up once per first occurrence, regardless of its number of duplicates, and
    attached with a salted join. Context words inside the ``lost`` (removed) spans never count as matches.
    """
    alignment_window = Window.partitionBy(
        "doc_id", "first_id", F.col("start") - F.col("first_start")
    ).orderBy("start")
    is_start = F.coalesce(
        F.lag("end").over(alignment_window) <= F.col("start"), F.lit(True)
    )
    is_end = F.coalesce(
        F.lead("start").over(alignment_window) >= F.col("end"), F.lit(True)
    )
    boundaries = excerpts.withColumn(
        "steps", F.array_compact(F.array(F.when(is_start, -1), F.when(is_end, 1)))
    )
    boundaries = store(
        boundaries.withColumn("step", F.explode("steps")).select(
            "doc_id", "start", *_ORIGIN_COLUMNS
        ),
        "passage-edges",
    )

    lookup_keys = boundaries.selectExpr(
        "first_id AS doc_id", "first_start AS start", "step"
    ).distinct()
    annotations = union_by_name([lookup_keys, lost.select("doc_id", "start", "end")])
    contexts = corpus.with_noted_chunks(
        annotations, partial(_lookup_context, excerpt_words, reach), _CONTEXT_SCHEMA
    )
    with_context = join_salted(
        boundaries, contexts, _ORIGIN_COLUMNS, ["doc_id"]
    ).select("doc_id", "start", "step", "flank")
    return corpus.with_noted_chunks(
        with_context, partial(_extend_matches, excerpt_words, reach), _SPAN_SCHEMA
    )


class _ExcerptContext:
    """Context words before (``step`` -1) or after (``step`` 1) each excerpt in a batch.

    ``hashes`` has one row per excerpt, nearest word first. Positions outside the document or inside the
    ``lost`` spans are zero.
    """

    def __init__(
        self,
        excerpt_words: int,
        reach: int,
        docs: pa.Table,
        boundaries: pa.Table,
        lost: pa.Table | None = None,
    ):
        texts = TextBuffer(docs["text"])
        self.word_starts, self.word_ends, word_hashes = texts.words()
        doc_idx = np.searchsorted(
            docs["doc_id"].to_numpy(), boundaries["doc_id"].to_numpy()
        )
        self.doc_starts = texts.bounds[doc_idx]
        self.steps = boundaries["step"].to_numpy()
        first_word_idx = np.searchsorted(
            self.word_starts, self.doc_starts + boundaries["start"].to_numpy()
        )
        self.outermost = first_word_idx + (self.steps > 0) * (excerpt_words - 1)

        context_idx = self.outermost[:, None] + self.steps[:, None] * np.arange(
            1, reach + 1
        )
        doc_bounds = lengths_to_offsets(texts.count(self.word_starts))
        in_bounds = (context_idx >= doc_bounds[doc_idx, None]) & (
            context_idx < doc_bounds[doc_idx + 1, None]
        )
        word_hashes = word_hashes.astype(np.uint32) | 1
        if lost:
            doc_offsets = texts.bounds[
                np.searchsorted(docs["doc_id"].to_numpy(), lost["doc_id"].to_numpy())
            ]
            start_idx, end_idx = np.searchsorted(
                self.word_starts,
                doc_offsets + [lost["start"].to_numpy(), lost["end"].to_numpy()],
            )
            word_hashes[concat_ranges(start_idx, end_idx - start_idx)] = 0
        self.hashes = word_hashes.take(context_idx, mode="clip") * in_bounds


def _lookup_context(
    excerpt_words: int, reach: int, docs: pa.Table, annotations: pa.Table
) -> pa.Table:
    boundaries = annotations.filter(annotations["step"].is_valid())
    excluded = annotations.filter(annotations["step"].is_null())
    contexts = to_binary_array(
        _ExcerptContext(
            excerpt_words, reach, docs, boundaries, excluded
        ).hashes.ravel(),
        np.full(len(boundaries), reach),
    )
    return pa.table(
        [boundaries["doc_id"], boundaries["start"], boundaries["step"], contexts],
        [*_ORIGIN_COLUMNS, "flank"],
    )


def _extend_matches(
    excerpt_words: int, reach: int, docs: pa.Table, boundaries: pa.Table
) -> pa.Table:
    context = _ExcerptContext(excerpt_words, reach, docs, boundaries)
    origin_hashes = (
        TextBuffer(boundaries["flank"]).data.view(np.uint32).reshape(-1, reach)
    )
    n_matched = np.logical_and.accumulate(
        (context.hashes == origin_hashes) & (origin_hashes != 0), axis=1
    ).sum(axis=1)
    last_match_idx = context.outermost + context.steps * n_matched
    starts = (
        context.word_starts[np.minimum(context.outermost, last_match_idx)]
        - context.doc_starts
    )
    ends = (
        context.word_ends[np.maximum(context.outermost, last_match_idx)]
        - context.doc_starts
    )
    return pa.table(
        {"doc_id": boundaries["doc_id"], "start": starts, "end": ends}
    ).filter(n_matched > 0)
