"""Test token counting and sequence packing, using the tokenizers library as the reference."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skillgrade.llm import pretokens
from skillgrade.llm.arrays import HashTable, TextBuffer
from skillgrade.llm.packing import pack_documents, packed_sequences
from skillgrade.llm.pretokens import Encoder, default_tokenizer
from skillgrade.llm.token_counts import count_tokens, document_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    build_rows_with_edge_cases,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85  　'.,<|>7٣aZé漢😀’",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer()).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    sizes = [rng.choice([3, 20, 60, 150]) for _ in range(150)]
    return dict(
        enumerate(
            [
                *(generate_random_text(rng, n) for n in sizes),
                *EDGE_CASE_TEXTS,
                generate_random_text(rng, 9000),
                "x <|endoftext|> y",
            ]
        )
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pretokenization_preserves_token_ids(encoder, ids_of, samples):
    ids, lengths = encoder.encode(TextBuffer(pa.array(samples)))
    assert [
        sample_ids.tolist() for sample_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == list(map(ids_of, samples))


def test_encoding_is_correct_after_cache_reset(ids_of, monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHED_PRETOKENS", 50)
    monkeypatch.setattr(pretokens, "_CACHED_IDS", 100)
    small_cache_encoder = Encoder(Path(default_tokenizer()).read_text(encoding="utf-8"))
    rng = random.Random(2)
    for text in (
        f"the {generate_random_text(rng, n)} the" for n in (10, 30, 200, 5, 40)
    ):
        assert small_cache_encoder.encode(TextBuffer(pa.array([text])))[
            0
        ].tolist() == ids_of(text)


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = Path(default_tokenizer()).with_name("word_bpe_49k.json")
    text = "It's A  test,\nof 12 words."
    ids, lengths = Encoder(path.read_text(encoding="utf-8")).encode(
        TextBuffer(pa.array([text, " "]))
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )
    assert lengths[1] == 0


def test_hash_table_returns_stored_values_and_zero_for_missing_keys():
    keys = np.random.default_rng(0).permutation(3000).astype(np.uint64)
    hash_table = HashTable(2000)
    hash_table.add(keys[:2000], np.arange(1, 2001))
    assert hash_table.get(keys).tolist() == [*range(1, 2001), *[0] * 1000]


@pytest.mark.parametrize("table_size", [4, 1 << 16])
def test_token_counts_are_independent_of_table_size(spark, ids_of, texts, table_size):
    rows = build_rows_with_edge_cases(texts)
    counts_df = count_tokens(
        create_documents_df(spark, rows), default_tokenizer(), table_size
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    assert sorted(counts_df.collect()) == sorted(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_sample_corpus_token_counts_match_reference(spark, ids_of, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = {row.doc_id: len(ids_of(row.text)) for row in docs}
    actual = collect_by_doc_id(document_token_counts(spark, small_dir))
    assert {doc_id: row["n_tokens"] for doc_id, row in actual.items()} == expected
    assert all(row["over_limit"] == (row["n_tokens"] > 1024) for row in actual.values())


@pytest.fixture(scope="module")
def packing(spark, texts):
    docs_df = create_documents_df(spark, [*texts.items(), (None, "no id")])
    return pack_documents(
        docs_df, default_tokenizer(), (64, 128, 256), step_tokens=1024, pool_tokens=4000
    )


def test_packed_pieces_reconstruct_every_document(packing, ids_of, texts):
    reconstructed = defaultdict(list)
    for piece in sorted(packing.pieces.collect()):
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        reconstructed[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed == {
        doc_id: [*ids_of(text), 1] for doc_id, text in texts.items()
    }
    for row in packing.manifest().collect():
        token_ids = np.array(reconstructed[row.doc_id], "<u4")
        assert (row.doc_tokens, row.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[row.start : row.start + row.length]),
        )


def test_sequences_are_contiguous_and_full_except_one_per_partition(packing):
    sequence_lengths = Counter()
    for piece in sorted(packing.pieces.collect(), key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    sequences = packing.sequences.collect()
    assert {row.sequence_id: row.n_tokens for row in sequences} == sequence_lengths
    assert {row.tier for row in sequences} == {64, 128, 256}
    assert all(row.n_tokens <= row.tier for row in sequences)
    assert sum(row.n_tokens < row.tier for row in sequences) <= 3


def test_steps_have_equal_token_budgets_and_are_ordered_by_attention_cost(packing):
    costs_by_step = defaultdict(list)
    for row in packing.sequences.collect():
        costs_by_step[row.tier, row.step].append(row.attention_cost)
    for (tier, step), next_key in pairwise(sorted(costs_by_step)):
        if next_key[0] == tier:
            assert len(costs_by_step[tier, step]) * tier == 1024 and max(
                costs_by_step[tier, step]
            ) <= min(costs_by_step[next_key])


def test_packs_sample_corpus_into_2048_token_sequences(spark, medium_dir, ids_of):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    tokens_by_doc = {
        doc.doc_id: np.array([*ids_of(doc.text), 1], "<u4") for doc in docs
    }
    pieces = packed_sequences(spark, medium_dir).collect()
    packed_doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        packed_doc_lengths
        == {doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()}
        and max(sequence_lengths.values()) == 2048
    )
    assert (
        sum(2048 - size for size in sequence_lengths.values() if size.bit_count() > 1)
        < 0.005 * packed_doc_lengths.total()
    )


def test_duplicate_rows_are_each_packed(spark):
    pieces = pack_documents(
        create_documents_df(spark, [(1, "same"), (1, "same")], 1), default_tokenizer()
    ).pieces.collect()
    assert sorted((piece.start, piece.offset) for piece in pieces) == [(0, 0), (0, 2)]


def test_empty_table(spark):
    assert (
        count_tokens(create_documents_df(spark, []), default_tokenizer()).collect()
        == []
    )
    assert (
        pack_documents(create_documents_df(spark, []), default_tokenizer())
        .manifest()
        .collect()
        == []
    )
