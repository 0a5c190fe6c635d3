"""Test the Jaccard similarity join against a brute-force, all-pairs reference."""

import random
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skillgrade.llm import blocks
from skillgrade.llm.blocks import Blocks
from skillgrade.llm.jaccard_join import (
    JaccardJoin,
    near_duplicate_classes,
    similarity_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    create_documents_df,
    apply_random_edits,
    compute_component_ids,
    generate_random_text,
    shingle_set,
    build_rows_with_edge_cases,
    words,
)


def compute_expected_rows(
    texts: dict, shingle_size: int, threshold: str
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    component_ids = compute_component_ids(
        shingle_sets, brute_force_similar_pairs(shingle_sets, threshold)
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    boilerplate = generate_random_text(rng, 60)
    long_text = generate_random_text(rng, 30_000)
    boundary_words = words(rng, 23)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    corpus += [" ".join(boundary_words[:length]) for length in (23, 20, 16)]
    corpus += [
        f"{generate_random_text(rng, rng.randint(1, 12))} {boilerplate}"
        for _ in range(40)
    ]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(4, 30))) for _ in range(60)]
    for _ in range(6):
        variants = [generate_random_text(rng, rng.randint(50, 200))]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 4))
            )
        corpus += variants[rng.randint(0, 3) :]
    corpus += [corpus[-1]] * 120
    return dict(zip(rng.sample(range(-100, 5000), len(corpus)), corpus))


def test_similarity_classes_match_brute_force(spark, texts):
    result_df = similarity_classes(
        create_documents_df(spark, build_rows_with_edge_cases(texts)),
        4,
        0.85,
        block_bytes=30_000,
    )
    assert sorted(result_df.collect()) == compute_expected_rows(texts, 4, "0.85")


def test_finds_all_similar_pairs_at_low_threshold(spark, texts):
    distinct_texts = {
        doc_id: text
        for text, doc_id in {
            text or "": doc_id for doc_id, text in texts.items()
        }.items()
    }
    edges = (
        JaccardJoin(
            Blocks.deal(create_documents_df(spark, distinct_texts.items())), 2, 0.5
        )
        .links()
        .collect()
    )
    assert sorted(edges) == sorted(
        brute_force_similar_pairs(
            {doc_id: shingle_set(text, 2) for doc_id, text in distinct_texts.items()},
            "0.5",
        )
    )


def test_multi_hop_shuffle_matches_direct_shuffle(spark, texts, monkeypatch):
    corpus = Blocks.deal(create_documents_df(spark, texts.items()), block_bytes=30_000)
    single_hop_rows = sorted(JaccardJoin(corpus, 4, 0.85).sets.collect())
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    assert sorted(JaccardJoin(corpus, 4, 0.85).sets.collect()) == single_hop_rows

    senders, receivers = np.divmod(np.arange(50 * 50), 50)
    messages = blocks._Parcels(senders, receivers, *np.ones((3, 50 * 50), np.uint32))
    batches = [
        blocks._Parcels(*(field[senders == block] for field in messages))
        for block in range(50)
    ]
    for stride in blocks._hop_strides(50):
        outgoing = [batch.bundled(stride) for batch in batches]
        assert max(map(len, outgoing)) <= 4
        rows = pa.concat_tables(outgoing)
        batches = [
            blocks._Parcels.of(rows.filter(pc.field("block") == block))
            for block in np.unique(rows["block"])
        ]
    assert [batch.receivers.tolist() for batch in batches] == [
        [block] * 50 for block in range(50)
    ]


@pytest.fixture
def n_compared(spark, monkeypatch):
    """Return a function that counts the candidate pairs verified when clustering a text's edited copies and prefixes."""

    def count_comparisons(n_copies: int, prefix_lengths: tuple) -> int:
        rng = random.Random(10)
        candidate_counts = []
        original_verify = JaccardJoin._verified
        base_text = generate_random_text(rng, 150)
        texts = [" ".join(base_text.split()[:length]) for length in prefix_lengths]
        texts += [
            apply_random_edits(rng, base_text, rng.randint(1, 5))
            for _ in range(n_copies)
        ]

        def verify_spy(join, candidates_df, sets_df):
            candidate_counts.append(candidates_df.distinct().count())
            return original_verify(join, candidates_df, sets_df)

        with monkeypatch.context() as patch:
            patch.setattr(JaccardJoin, "_verified", verify_spy)
            edges = (
                JaccardJoin(
                    Blocks.deal(create_documents_df(spark, enumerate(texts))), 4, 0.85
                )
                .spanning_links()
                .collect()
            )
        if n_copies <= 1500:
            expected = {
                row[0]: row[2]
                for row in compute_expected_rows(dict(enumerate(texts)), 4, "0.85")
            }
            assert compute_component_ids(expected, edges) == expected
        assert len(edges) > n_copies / 5
        return sum(candidate_counts)

    return count_comparisons


def test_near_duplicate_cluster_avoids_all_pairs_comparison(n_compared):
    assert n_compared(1500, (60, 110, 150)) < 1500


def test_comparisons_scale_linearly_when_pivot_similarity_is_just_below_threshold(
    n_compared,
):
    small_count = n_compared(1500, (60, 110))
    large_count = n_compared(6000, (60, 110))
    assert small_count < 0.02 * comb(1500, 2) and large_count < 6 * small_count, (
        small_count,
        large_count,
    )


def test_prunes_pairs_just_below_threshold_before_verification(spark, monkeypatch):
    rng = random.Random(11)
    candidate_counts = []
    original_verify = JaccardJoin._verified
    base_text = generate_random_text(rng, 600)
    texts = [apply_random_edits(rng, base_text, 10) for _ in range(400)]
    texts = dict(
        enumerate(
            texts
            + [apply_random_edits(rng, text, rng.randint(9, 14)) for text in texts[:40]]
        )
    )

    def verify_spy(join, candidates_df, sets_df):
        candidate_counts.append(candidates_df.distinct().count())
        return original_verify(join, candidates_df, sets_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    edges = (
        JaccardJoin(Blocks.deal(create_documents_df(spark, texts.items())), 4, 0.85)
        .spanning_links()
        .collect()
    )
    expected = {row[0]: row[2] for row in compute_expected_rows(texts, 4, "0.85")}
    assert compute_component_ids(expected, edges) == expected and 400 < len(
        set(expected.values())
    ) < len(texts)
    assert sum(candidate_counts) < 5 * len(texts), candidate_counts


def test_sample_corpus(spark, small_dir):
    texts = {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    }
    assert sorted(
        near_duplicate_classes(spark, small_dir).collect()
    ) == compute_expected_rows(texts, 4, "0.85")


def test_empty_table(spark):
    assert similarity_classes(create_documents_df(spark, [])).collect() == []
