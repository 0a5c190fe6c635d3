"""Test periodic run detection and longest common extension queries against brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillgrade.llm.periodic_runs import collapse_runs, with_longest_run
from skillgrade.llm.recompression import BACKWARDS, FORWARDS, Grammar
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_periodic_runs(
    words: list[str], min_words: int = 12, min_repeats: int = 2
) -> tuple[list[tuple], str]:
    """Return the (start, length, period) runs and the collapsed text by comparing the text with every shift of itself."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            run_words = words[start : end + period]
            if not any(
                run_words[shorter_period:] == run_words[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((start, len(run_words), period))
    removed_offsets = {
        offset
        for start, length, period in runs
        for offset in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for offset, word in enumerate(words) if offset not in removed_offsets
    )
    return sorted(runs, key=lambda run: (run[0], run[2])), collapsed_text


def get_runs_and_text(row: dict) -> tuple[list[tuple], str]:
    return [tuple(run.values()) for run in row["runs"]], row["text"]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(2, 4), max_size=5), st.integers(1, 6)),
        max_size=6,
    )
)
def test_longest_common_extensions_match_brute_force(segments):
    sequence = [
        0,
        *(symbol for pattern, repeats in segments for symbol in pattern * repeats),
        1,
    ]
    grammar, (left_positions, right_positions) = Grammar(
        np.array(sequence)
    ), np.triu_indices(len(sequence), 1)
    for direction, step in ((FORWARDS, 1), (BACKWARDS, -1)):
        expected = [
            next(
                n
                for n in range(len(sequence))
                if sequence[a + step * n] != sequence[b + step * n]
            )
            for a, b in zip(left_positions, right_positions)
        ]
        assert (
            grammar.extensions(left_positions, right_positions, direction).tolist()
            == expected
        )


def test_repetitive_sequence_compresses_to_small_grammar():
    assert Grammar(np.array([0, *[2, 3, 3, 4, 2] * 50_000, 1])).n_symbols < 40


@pytest.mark.parametrize("limits", [(12, 2), (1, 2), (5, 3)])
def test_runs_match_reference(spark, limits):
    rng, fibonacci = random.Random(3), ["a", "a b"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [
        *EDGE_CASE_TEXTS,
        fibonacci[-1],
        "x " * 11,
        "x " * 12,
        "x " * 12,
        "x\tX\n" * 8,
        "ü\u00a0ü " * 12,
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 150))) for _ in range(100)]
    texts += [
        f"{generate_random_text(rng, 9)} {(generate_random_text(rng, n) + ' ') * rng.randint(1, 4)}{generate_random_text(rng, 3)}"
        for n in range(1, 60)
    ]
    result_df = collapse_runs(
        create_documents_df(spark, build_rows_with_edge_cases(dict(enumerate(texts)))),
        *limits,
    )
    assert result_df.count() == len(texts) + 1 and "Exchange" not in get_physical_plan(
        result_df
    )
    for doc_id, row in collect_by_doc_id(result_df).items():
        words = split_words(texts[doc_id])
        assert (row["n_words"], get_runs_and_text(row)) == (
            len(words),
            reference_periodic_runs(words, *limits),
        )


def test_very_long_texts_and_periods(spark):
    passage = " ".join(f"w{index}" for index in range(70_001))
    rows_by_id = collect_by_doc_id(
        collapse_runs(
            create_documents_df(
                spark, [(1, f"intro {passage} {passage} w0 end"), (2, "la " * 400_000)]
            )
        )
    )
    assert get_runs_and_text(rows_by_id[1]) == (
        [(1, 140_003, 70_001)],
        f"intro {passage} end",
    )
    assert get_runs_and_text(rows_by_id[2]) == ([(0, 400_000, 1)], "la")


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs_df = create_documents_df(
        spark, [(1, "z " * 12 + "a b c " * 4 + "a b x " + "y " * 14), (2, None)]
    )
    longest_run_df = with_longest_run(collapse_runs(docs_df)).select(
        "doc_id", "start", "length", "period", "exponent_milli"
    )
    assert sorted(longest_run_df.collect()) == [
        (1, 12, 14, 3, 4666),
        (2, None, None, None, None),
    ]


def test_empty_table_and_invalid_min_repeats(spark):
    assert collapse_runs(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(create_documents_df(spark, []), min_repeats=1)
