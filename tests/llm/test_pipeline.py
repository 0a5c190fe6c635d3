"""Test the pipeline end to end on the sample corpus with injected synthetic documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import DOCUMENT, STAGES, run
from skillgrade.llm.corpus import deduplicate_by_id, store
from skillgrade.llm.identifiers import find_identifiers
from skillgrade.llm.pretokens import default_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    collect_by_doc_id,
    apply_random_edits,
    compute_component_ids,
    generate_random_text,
    shingle_set,
    table,
)
from tests.support import list_scratch_tables

DOCUMENT_COLUMN_TYPES = dict(
    zip(DOCUMENT, [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()])
)
JUNK, COPY, NEAR_COPY, LEAK, PRIVATE, LONG = range(1000, 1006)


@pytest.fixture(scope="module")
def outputs(spark, small_dir):
    docs_df, labels_df, benchmark_df = (
        spark.read.parquet(f"{small_dir}/{table_name}.parquet")
        for table_name in ("documents", "labels", "benchmark")
    )
    high_quality_texts = [
        row.text
        for row in sorted(
            docs_df.join(labels_df, "doc_id")
            .where("quality = 1 AND n_chars > 2000")
            .collect()
        )
    ]
    rng = random.Random(17)

    def shuffle_words(text: str) -> str:
        return " ".join(rng.sample(text.split(" "), len(text.split(" "))))

    injected_texts = {
        JUNK: "buy### now$$$ " * 200,
        COPY: high_quality_texts[0],
        NEAR_COPY: apply_random_edits(rng, high_quality_texts[1], 2),
        LEAK: f"{shuffle_words(high_quality_texts[2])} {benchmark_df.first().text}",
        PRIVATE: f"{shuffle_words(high_quality_texts[3])} someone@example.org",
        LONG: shuffle_words(" ".join(high_quality_texts)),
    } | dict(enumerate(EDGE_CASE_TEXTS, 2000))
    rows = [
        *docs_df.collect(),
        *((doc_id, text, None, None, None) for doc_id, text in injected_texts.items()),
    ]
    rows += [
        next(row for row in rows if row[0] == PRIVATE),
        (None, high_quality_texts[4], "en", "web", 1),
    ]
    current_df = table(spark, rows, **DOCUMENT_COLUMN_TYPES)
    stage_outputs = {}
    for name, stage in STAGES:
        current_df = stage_outputs[name] = store(
            stage(spark, current_df, small_dir), name
        )
    return stage_outputs


def test_stages_preserve_document_columns(outputs):
    assert all(outputs[name].columns == list(DOCUMENT) for name, _ in STAGES[:-1])


def test_quality_filter_drops_junk_and_keeps_high_quality_documents(
    spark, small_dir, outputs
):
    retained_docs = collect_by_doc_id(outputs["quality"])
    assert not {JUNK, None} & set(retained_docs) and {
        COPY,
        NEAR_COPY,
        LEAK,
        PRIVATE,
        LONG,
    } <= set(retained_docs)
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    assert (
        np.mean([(row.doc_id in retained_docs) == row.quality for row in labels]) > 0.95
    )


def test_keeps_one_document_per_near_duplicate_cluster(outputs):
    shingle_sets = {
        doc_id: shingle_set(row["text"], 5)
        for doc_id, row in collect_by_doc_id(outputs["quality"]).items()
    }
    retained_ids = sorted(row.doc_id for row in outputs["near_duplicates"].collect())
    assert retained_ids == sorted(
        set(
            compute_component_ids(
                shingle_sets, brute_force_similar_pairs(shingle_sets, "0.8")
            ).values()
        )
    )
    assert not {COPY, NEAR_COPY} & set(retained_ids)


def test_deduplicate_by_id_keeps_first_row_in_sort_order(spark):
    rows = [(1, "alone"), (2, "b"), (2, "a"), (3, None), *[(4, "same")] * 500]
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string())
    deduplicated_df = deduplicate_by_id(docs_df, ["text"])
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "alone"),
        (2, "a"),
        (3, None),
        (4, "same"),
    ]


def test_removes_contaminated_documents(outputs):
    before = set(collect_by_doc_id(outputs["near_duplicates"]))
    after = set(collect_by_doc_id(outputs["decontamination"]))
    assert LEAK in before - after and len(after) > 0.9 * len(before)


def test_masks_pii_and_preserves_other_data(outputs):
    before = collect_by_doc_id(outputs["decontamination"])
    after = collect_by_doc_id(outputs["personal_data"])
    assert set(before) == set(after) and after[PRIVATE]["text"].endswith(" [EMAIL]")
    for doc_id, row in after.items():
        text = before[doc_id]["text"] or ""
        assert (row["text"] != text) == any(find_identifiers(text)) and not any(
            find_identifiers(row["text"])
        )
        assert row == before[doc_id] | {
            "text": row["text"],
            "n_chars": len(row["text"]),
        }


def test_packed_token_ids_decode_to_masked_texts(outputs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    token_ids_by_doc = {}
    for chunk in sorted(outputs["packing"].collect()):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    masked_texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(outputs["personal_data"]).items()
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == masked_texts


@pytest.mark.parametrize("name, stage", STAGES[1:])
def test_stage_handles_edge_case_rows_in_isolation(spark, small_dir, name, stage):
    rng = random.Random(19)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_random_text(rng, 60_000),
                *[f"{generate_random_text(rng, 30)} someone@example.org"] * 2,
            ]
        )
    )
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = table(
        spark,
        [*rows, rows[0], rows[3], (None, "no id", "en", "web", 5)],
        **DOCUMENT_COLUMN_TYPES,
    )
    result_df = stage(spark, docs_df, small_dir)
    assert name == "packing" or result_df.columns == list(DOCUMENT)
    retained_ids = sorted(
        row.doc_id for row in result_df.collect() if name != "packing" or row.start == 0
    )
    assert retained_ids == (
        list(texts)[:-1] if name == "near_duplicates" else sorted([*texts, 0, 3])
    )


def test_run_cleans_up_intermediate_tables(spark, small_dir):
    existing_tables = list_scratch_tables(spark)
    assert run(spark, small_dir).count() > 0
    assert [
        name.partition("-")[0] for name in list_scratch_tables(spark) - existing_tables
    ] == ["packing"]


@pytest.mark.parametrize("name, stage", STAGES)
def test_empty_table(spark, small_dir, name, stage):
    assert (
        stage(spark, table(spark, [], **DOCUMENT_COLUMN_TYPES), small_dir).collect()
        == []
    )
