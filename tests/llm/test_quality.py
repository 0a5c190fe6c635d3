"""Test the quality classifier against closed-form solutions and held-out labels."""

import random
import shutil

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skillgrade.llm.quality import (
    FourierFeatures,
    classify_quality,
    fit_quality_model,
    is_held_out,
    fit_isotonic_curve,
    quality_scores,
)
from skillgrade.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_text,
    table,
    build_rows_with_edge_cases,
    words,
)
from tests.support import assert_same_rows


def create_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_text_statistics_match_hand_computed_values(spark):
    rows_by_id = collect_by_doc_id(
        text_statistics(
            create_documents_df(spark, [(1, "go go GO 42\nstop!\nstop!"), (2, None)])
        )
    )
    actual = dict(zip(STATISTICS, rows_by_id[1]["statistics"]))
    expected = {
        "digit_share": 2 / 23,
        "distinct_word_share": 3 / 6,
        "doubled_word_share": 3 / 6,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert actual["repeated_line_share"] == pytest.approx(1 / 3) and not any(
        rows_by_id[2]["statistics"]
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    z = FourierFeatures.draw(np.ones(3), 20_000, 2.0, seed=1).of(
        pa.record_batch({"statistics": list(points)})
    )
    assert z @ z.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, len(STATISTICS)))
    labels = rng.integers(2, size=200)
    rows = zip(points.tolist(), labels.tolist())
    training_df = table(
        spark, rows, 5, statistics=pa.list_(pa.float64()), label=pa.int32()
    )
    model = fit_quality_model(
        training_df.select("statistics", "label"), n_features=40, ridge=0.3
    )
    z = model.features.of(pa.record_batch({"statistics": list(points)}))
    assert model.weights == pytest.approx(
        np.linalg.solve(z.T @ z + 0.3 * np.eye(40), z.T @ (labels - labels.mean()))
    )


def test_isotonic_curve_pools_violators():
    _, curve = fit_isotonic_curve(
        [(0.0, 0, 2), (0.1, 3, 4), (0.2, 1, 2), (0.3, 0, 2), (0.4, 5, 5)]
    )
    assert curve.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_rejects_unlabelled_junk_and_scores_edge_case_rows(spark):
    rng = random.Random(6)
    junk_factories = [
        lambda: " ".join(words(rng, 2) * 40),
        lambda: "### ".join(words(rng, 80)),
    ]
    texts = {
        doc_id: (
            generate_random_text(rng, rng.randint(40, 400))
            if doc_id % 3
            else rng.choice(junk_factories)()
        )
        for doc_id in range(240)
    }
    edge_cases = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_random_text(rng, 300_000)], 500)
    )
    labels = [
        *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)),
        (1, 1),
        (None, 0),
        (151, None),
        (152, 7),
        (999, 0),
    ]
    result = classify_quality(
        create_documents_df(spark, build_rows_with_edge_cases(texts | edge_cases)),
        create_labels_df(spark, labels),
    ).collect()
    assert sorted(row.doc_id for row in result) == sorted([0, *texts, *edge_cases])
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0) for row in result if row.doc_id in texts
    )


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = (
        quality_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.95
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.02


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, small_dir)
    )


def test_empty_labels_or_documents(spark):
    assert classify_quality(
        create_documents_df(spark, [(1, "text")]), create_labels_df(spark, [])
    ).collect() == [(1, 0.5, 1)]
    assert (
        classify_quality(
            create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
