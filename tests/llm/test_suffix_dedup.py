"""Compare suffix sorting with Python's sort, and substring deduplication with a sliding-window reference."""

import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from skillgrade.llm.suffix_dedup import (
    _anchor_keys,
    _resolve_duplicates,
    _find_candidate_pieces,
    remove_repeats,
    repeated_substrings,
)
from skillgrade.llm.suffix_sort import HASH_BASE, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan, settings


def reference_suffix_dedup(texts: dict, window_size: int) -> list[tuple]:
    seen_windows, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen_windows:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen_windows.add(data[start : start + window_size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return rows


# Base 1 reduces the hash to a byte sum, which forces frequent collisions.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
def test_suffixes_are_sorted_within_groups(base):
    rng = np.random.default_rng(11)
    data = rng.integers(2, size=600, dtype=np.uint8)
    group_sizes = np.array([1, 2, 3, 64, 130])
    starts = rng.integers(560, size=200)
    lengths = rng.integers(41, size=200)
    ranks, lcp_lengths = sort_suffixes(data, starts, lengths, group_sizes, base)
    suffixes = [
        (g, data[s : s + n].tobytes())
        for g, s, n in zip(np.repeat(range(5), group_sizes), starts, lengths)
    ]
    sorted_suffixes = [suffixes[index] for index in np.argsort(ranks)]
    assert sorted_suffixes == sorted(suffixes)
    adjacent_pairs = zip([(None, b""), *sorted_suffixes], sorted_suffixes)
    assert lcp_lengths.tolist() == [
        len(commonprefix([a, b])) if g == h else -1 for (g, a), (h, b) in adjacent_pairs
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    passage = generate_random_text(rng, 40)
    line = generate_random_text(rng, 9)
    long_text = generate_random_text(rng, 30_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 300),
        "a" * 70_000,
        "ab" * 400,
        "é" * 99,
    ]
    corpus += [f"{n}{passage[:n]}{n}" for n in range(80, 110)]
    corpus += [
        f"{generate_random_text(rng, rng.randint(0, 9))} {rng.choice([passage, line])} {generate_random_text(rng, 9)}"
        for _ in range(120)
    ]
    corpus += [
        "".join(rng.choices(["a" * 20, "b" * 30, "ab" * 9], k=25)) for _ in range(20)
    ]
    corpus += [passage[:60], passage[60:120], *[corpus[-1]] * 80]
    return dict(zip(rng.sample(range(-50, 3000), len(corpus)), corpus))


@pytest.mark.parametrize("length, crowd", [(100, 50_000), (100, 3), (9, 40)])
def test_deduplication_matches_reference(spark, texts, length, crowd):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        actual = remove_repeats(
            create_documents_df(spark, build_rows_with_edge_cases(texts)),
            length,
            crowd,
            block_bytes=40_000,
        ).collect()
    assert sorted(actual) == reference_suffix_dedup(texts, length)


def test_hot_keys_are_split_into_small_sort_groups():
    rng = random.Random(13)
    line = generate_random_text(rng, 25)
    docs = pa.table(
        {
            "doc_id": range(4000),
            "text": [
                f"{generate_random_text(rng, 5)} {line} {generate_random_text(rng, 5)}"
                for _ in range(4000)
            ],
        }
    )
    keys, counts = np.unique(_anchor_keys(100, docs), return_counts=True)
    batches = (docs.slice(start, 4) for start in range(0, len(docs), 4))
    candidates = pa.concat_tables(
        _find_candidate_pieces(100, 64, batch, lambda k: counts[keys.searchsorted(k)])
        for batch in batches
    )
    for _ in range(2):
        assert 30 < np.unique(candidates["key"], return_counts=True)[1].max() < 110
        sorted_candidates = candidates.sort_by(
            [(name, "ascending") for name in ("key", "doc_id", "start")]
        )
        candidates = pa.Table.from_batches(
            _resolve_duplicates(100, sorted_candidates.to_batches())
        )
    assert candidates["bytes"].null_count == len(candidates)


def test_duplicate_ids_are_treated_as_one_document(spark):
    docs_df = create_documents_df(
        spark, [(1, "first"), (1, "second"), (2, "first"), (3, "second")]
    )
    joined_df = docs_df.join(docs_df.select("doc_id").distinct(), "doc_id")
    assert sorted(remove_repeats(joined_df, 5).collect()) == reference_suffix_dedup(
        {1: "first", 2: "first", 3: "second"}, 5
    )


def test_sample_corpus_matches_reference_with_single_scan(spark, medium_dir):
    texts = {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    }
    result_df = repeated_substrings(spark, medium_dir)
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_suffix_dedup(texts, 100)
    ]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[doc_id#\d+L,text", get_physical_plan(result_df)
            )
        )
        == 1
    )


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
