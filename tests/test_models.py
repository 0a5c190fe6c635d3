"""Tests that evaluate the models against exact solutions, held-out data and injected outliers."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skillgrade.models.comments import check_comments
from skillgrade.models.missing_ratings import estimate_unrated
from skillgrade.models.outliers import rank_unusual
from skillgrade.models.people import MEAN_COLUMNS, cluster_profiles, forecast_rises
from skillgrade.queries import QUERIES
from skillgrade.scoring.staging import open_standing
from tests import plain
from tests.builders import CAPABILITIES, make_catalog, make_rating, make_staging
from tests.support import collect_sorted_rows, run_reference_sql


def _get_valid_rows(db, query_name: str) -> pd.DataFrame:
    """Return a reference query's rows, filtered to active loads and levels between 0 and 5."""
    df = run_reference_sql(db, query_name).to_pandas()
    return df[
        df.id_carga.isin(
            run_reference_sql(db, "standing_loads")["id_carga"].to_pylist()
        )
        & df.n_nivel.between(0, 5)
    ]


def test_rater_bias_adjustment_converges_to_exact_solution(
    spark, medium_dir, medium_db
):
    ratings_df = _get_valid_rows(medium_db, "standing_capabilities").dropna(
        subset=["matricula", "matricula_calificador"]
    )
    levels_by_person = ratings_df.groupby(["fecha", "matricula"]).n_nivel
    person_idx = levels_by_person.ngroup().to_numpy()
    rater_idx = ratings_df.groupby("matricula_calificador").ngroup().to_numpy()
    centered_levels = (ratings_df.n_nivel - ratings_df.n_nivel.mean()).to_numpy()
    rater_bias = np.zeros(rater_idx.max() + 1)
    for _ in range(1_500):
        person_effect = np.bincount(
            person_idx, centered_levels - rater_bias[rater_idx]
        ) / (np.bincount(person_idx) + 5)
        rater_bias = np.bincount(
            rater_idx, centered_levels - person_effect[person_idx]
        ) / (np.bincount(rater_idx) + 5)

    actual_df = (
        QUERIES["rater_bias_adjustment"](spark, medium_dir)
        .toPandas()
        .set_index(["fecha", "matricula"])
        .sort_index()
    )
    assert actual_df.n_ratings.to_dict() == levels_by_person.size().to_dict()
    assert np.allclose(actual_df.raw_mean, levels_by_person.mean())
    assert np.allclose(
        actual_df.adjusted_level,
        ratings_df.n_nivel.mean() + person_effect,
        rtol=0.001,
        atol=0,
    )


def test_approx_similar_people_meets_quality_threshold(spark, medium_dir, medium_db):
    high_ratings_df = (
        _get_valid_rows(medium_db, "standing_capabilities")
        .query("n_nivel >= 4")
        .dropna(subset=["item"])
    )
    skill_sets = {
        person: items
        for person, items in high_ratings_df.groupby("matricula")["item"]
        .agg(set)
        .items()
        if len(items) >= 3
    }
    actual = collect_sorted_rows(QUERIES["approx_similar_people"](spark, medium_dir))
    assert sum(row[-1] for row in actual) >= 0.92 * sum(
        row[-1] for row in plain.nearest(skill_sets, 5, 0.5)
    )
    neighbours_by_person = {}
    for person, neighbour, rank, similarity in actual:
        assert (
            person != neighbour
            and similarity
            == len(skill_sets[person] & skill_sets[neighbour])
            / len(skill_sets[person] | skill_sets[neighbour])
            >= 0.5
        )
        neighbours_by_person.setdefault(person, []).append(
            (-similarity, neighbour, rank)
        )
    assert all(
        [rank for *_, rank in sorted(entries)] == [1, 2, 3, 4, 5][: len(entries)]
        for entries in neighbours_by_person.values()
    )


def test_missing_rating_predictions_outperform_capability_mean_baseline(
    spark, medium_dir, medium_db
):
    ratings_df = _get_valid_rows(medium_db, "capability_fact").query("matricula != ''")
    mean_levels_df = ratings_df.groupby(
        ["fk_fecha", "matricula", "fk_capacidad"], as_index=False
    ).n_nivel.mean()
    is_held_out = (
        mean_levels_df.fk_capacidad
        + mean_levels_df.matricula.map(lambda person: ord(person[-1]))
    ) % 5 == 0
    train_df = mean_levels_df[~is_held_out]

    predictions_df = (
        QUERIES["predict_missing_ratings"](spark, medium_dir)
        .toPandas()
        .sort_values(["fk_fecha", "matricula", "fk_capacidad"])
    )
    assert (
        predictions_df.drop(columns="predicted").values.tolist()
        == mean_levels_df[is_held_out].values.tolist()
    )
    assert predictions_df.predicted.between(0, 5).all()
    baseline = predictions_df.fk_capacidad.map(
        train_df.groupby("fk_capacidad").n_nivel.mean()
    ).fillna(train_df.n_nivel.mean())
    assert (
        np.linalg.norm(predictions_df.predicted - predictions_df.actual)
        / np.linalg.norm(baseline - predictions_df.actual)
        <= 0.75
    )


def test_estimates_are_written_for_unrated_required_capabilities(spark, tmp_path):
    ratings = [
        make_rating(person, name, level)
        for person, level in (("able", 5), ("new", 1))
        for name in CAPABILITIES[1:]
    ]
    estimate_unrated(
        make_staging(spark, ratings).standing(),
        make_catalog(spark),
        str(tmp_path / "estimates"),
    )
    expert_row, novice_row = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "estimates")).drop("fk_fecha")
    )
    assert (
        (expert_row[:2], novice_row[:2]) == (("able", 1), ("new", 1))
        and expert_row[2] > 4
        and novice_row[2] < 2
    )


def test_level_rise_forecast_meets_auc_threshold_without_leakage(
    spark, medium_dir, medium_db
):
    steps_df = (
        run_reference_sql(medium_db, "person_steps")
        .to_pandas()
        .dropna(subset=["overall_level"])
    )
    previous_levels, latest_levels = (
        steps_df[steps_df.step == steps_df.step.max() - lag]
        .set_index("matricula")
        .overall_level
        for lag in (1, 0)
    )
    predictions_df = (
        QUERIES["predict_level_rise"](spark, medium_dir)
        .toPandas()
        .set_index("matricula")
    )
    assert (
        predictions_df.rose.to_dict()
        == (
            (latest_levels - previous_levels[previous_levels < 5]).dropna() > 0
        ).to_dict()
    )
    assert predictions_df.probability.between(0, 1).all()
    n_positives = predictions_df.rose.sum()
    assert (
        predictions_df.probability.rank()[predictions_df.rose].mean()
        - (n_positives + 1) / 2
    ) / (len(predictions_df) - n_positives) >= 0.66

    active_staging, catalog = open_standing(spark, medium_dir)
    perturbed_level = F.when(F.col("fecha") == active_staging.periods[-1], 5).otherwise(
        F.col("n_nivel")
    )
    perturbed_predictions_df = forecast_rises(
        replace(
            active_staging,
            capabilities=active_staging.capabilities.withColumn(
                "n_nivel", perturbed_level
            ),
        ),
        catalog,
    )
    assert np.allclose(
        perturbed_predictions_df.toPandas()
        .set_index("matricula")
        .probability[predictions_df.index],
        predictions_df.probability,
        atol=1e-6,
    )


def test_skill_profiles_have_low_within_cluster_variance(spark, medium_dir, medium_db):
    actual_df = (
        QUERIES["skill_profile_clusters"](spark, medium_dir)
        .toPandas()
        .set_index(["fk_fecha", "matricula"])
        .sort_index()
    )
    ratings_df = _get_valid_rows(medium_db, "capability_counters")
    category_dfs = [
        ratings_df[ratings_df.tipo_capacidad.str.rstrip(" ").str.lower() == category]
        for category in ("principal", "complementaria")
    ]
    category_dfs.append(
        _get_valid_rows(medium_db, "staged_ratings")
        .query("kind == 'comportamiento'")
        .rename(columns={"fecha": "fk_fecha"})
    )
    expected_df = (
        pd.concat(
            [
                df.groupby(["fk_fecha", "matricula"]).n_nivel.mean()
                for df in category_dfs
            ],
            axis=1,
        )
        .dropna()
        .sort_index()
    )
    features = actual_df[list(MEAN_COLUMNS)].to_numpy()
    assert list(actual_df.index) == list(expected_df.index) and np.allclose(
        features, expected_df
    )

    centroids_df = actual_df.groupby("cluster").mean()
    assert list(centroids_df.index) == list(range(6))
    squared_distances = ((features[:, None] - centroids_df.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == actual_df.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), actual_df.cluster].sum()
        / ((features - features.mean(axis=0)) ** 2).sum()
        <= 0.25
    )


def test_comment_model_outperforms_mean_baseline(spark, medium_dir, medium_db):
    ratings_df = _get_valid_rows(medium_db, "standing_capabilities")
    commented_df = ratings_df[ratings_df.comentario.fillna("").str.strip(" ") != ""]
    is_latest_period = commented_df.fecha == ratings_df.fecha.max()
    predictions_df = QUERIES["comment_level_model"](spark, medium_dir).toPandas()
    assert sorted(predictions_df.comentario) == sorted(
        commented_df.comentario[is_latest_period]
    )
    assert (
        predictions_df.predicted.between(0, 5).all()
        and predictions_df.groupby("comentario").predicted.nunique().max() == 1
    )
    abs_errors = (predictions_df.predicted - predictions_df.n_nivel).abs()
    assert predictions_df.contradicts.equals(abs_errors >= 2)
    assert (
        abs_errors.mean()
        / (predictions_df.n_nivel - commented_df.n_nivel[~is_latest_period].mean())
        .abs()
        .mean()
        <= 0.65
    )


def test_comment_model_handles_unobserved_levels(spark):
    labelled_comments = (("needs help", 1), ("leads others", 4))
    ratings = [
        make_rating("p", "c1", level, comentario=text, id_carga=load_id, fecha=load_id)
        for load_id in (1, 2)
        for text, level in labelled_comments
    ]
    predictions = dict(
        collect_sorted_rows(
            check_comments(make_staging(spark, ratings).standing()).select(
                "n_nivel", "predicted"
            )
        )
    )
    assert predictions == pytest.approx({1: 1, 4: 4}, abs=0.1)


def test_single_person_yields_one_cluster_and_no_forecast(spark):
    active_staging = make_staging(
        spark,
        [make_rating("p", name, 3) for name in CAPABILITIES],
        [make_rating("p", "b1", 2)],
    ).standing()
    assert collect_sorted_rows(
        cluster_profiles(active_staging, make_catalog(spark))
    ) == [(20240630, "p", 3.0, 3.0, 2.0, 0)]
    assert forecast_rises(active_staging, make_catalog(spark)).isEmpty()


def test_injected_outlier_ranks_first_and_consistent_high_performer_is_not_flagged(
    spark,
):
    rng, ratings = random.Random(9), []
    for person, base_level in {
        "star": 5,
        "planted": 1,
        **{f"p{index}": rng.randint(1, 2) for index in range(40)},
    }.items():
        for period in (1, 2, 3):
            for rater in ("lead", "peer"):
                level = (
                    5
                    if (person, period, rater) == ("planted", 3, "peer")
                    else base_level
                )
                overrides = {
                    "id_carga": period,
                    "fecha": period,
                    "matricula_calificador": rater,
                }
                ratings += [
                    make_rating(person, name, level - rng.randint(0, 1), **overrides)
                    for name in CAPABILITIES
                ]
    ranked_df = rank_unusual(
        make_staging(spark, ratings).standing(), make_catalog(spark)
    ).toPandas()
    assert sorted(ranked_df.unusual_rank) == sorted(list(range(1, 85)) * 3)
    flagged_df = ranked_df[ranked_df.flagged][
        ["fk_fecha", "matricula", "matricula_calificador", "unusual_rank"]
    ]
    assert flagged_df.values.tolist() == [[3, "planted", "peer", 1]]


def test_outlier_detection_ranks_sample_assessments_with_low_flag_rate(
    spark, medium_dir, medium_db
):
    facts_df = run_reference_sql(medium_db, "warehouse_backfill").to_pandas()
    ranked_df = QUERIES["unusual_assessments"](spark, medium_dir).toPandas()
    assert (
        len(ranked_df.merge(facts_df))
        == len(ranked_df)
        > 0.95 * facts_df.matricula.count()
    )
    assert 0 < ranked_df.flagged.mean() < 0.05
    for _, period_df in ranked_df.sort_values("unusual_rank").groupby("fk_fecha"):
        assert (
            period_df.unusual_rank.tolist() == list(range(1, len(period_df) + 1))
            and period_df.score.is_monotonic_decreasing
        )
