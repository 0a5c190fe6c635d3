"""Edge cases (nulls, duplicates, cycles and unusual IDs) for the jobs that have no reference SQL."""

import random

import numpy as np
import pytest

from skillgrade.models.outliers import rank_unusual
from skillgrade.models.rater_bias import adjust_for_raters
from skillgrade.models.strengths import find_stand_ins
from skillgrade.quality.ratings import quarantine_invalid_ratings
from skillgrade.reports.development import assign_mentors
from skillgrade.reports.network import find_rating_components, roll_up_to_leads
from skillgrade.reports.sketches import estimate_score_percentiles
from tests.builders import CAPABILITIES, make_catalog, make_rating, make_staging
from tests.support import assert_same_rows, collect_sorted_rows


def _make_rating_by_rater(
    rater: str | None,
    person: str | None,
    level: int | None = 3,
    item: str | None = "c1",
    **overrides,
) -> dict:
    return make_rating(person, item, level, matricula_calificador=rater, **overrides)


def test_quarantine_split_preserves_all_input_rows(spark, tmp_path):
    valid_rating = _make_rating_by_rater(
        "lead", "p", chapter="DATA ", comentario="kept", flag_conocimiento=1
    )
    staging = make_staging(
        spark,
        [
            valid_rating,
            valid_rating,
            _make_rating_by_rater(" ", None, 6, "b1", fecha=None),
        ],
        [_make_rating_by_rater("lead", "", None, "b1")],
    )
    result_df = quarantine_invalid_ratings(
        staging, make_catalog(spark, chapters=("Data", "data")), str(tmp_path / "split")
    )
    assert_same_rows(result_df.drop("faults", "outcome"), staging.ratings())
    assert collect_sorted_rows(result_df.select("outcome", "faults")) == [
        ("clean", ""),
        ("clean", ""),
        ("quarantined", "no_period,no_person,no_rater,unknown_item,level_off_scale"),
        ("quarantined", "no_person,no_level"),
    ]


def test_rating_components_handle_null_empty_and_special_character_ids(spark):
    edges = [
        ("a|b", ""),
        ("", "z"),
        (None, "alone"),
        ("rater only", None),
        (None, None),
        ("self", "self"),
    ]
    ratings = [_make_rating_by_rater(*edge) for edge in edges] + [
        _make_rating_by_rater("z", "alone", id_carga=2, fecha=-1)
    ]
    assert collect_sorted_rows(
        find_rating_components(make_staging(spark, ratings).standing())
    ) == [
        (-1, "alone", "alone", 2),
        (-1, "z", "alone", 2),
        (20240630, "", "", 3),
        (20240630, "alone", "alone", 1),
        (20240630, "a|b", "", 3),
        (20240630, "rater only", "rater only", 1),
        (20240630, "self", "self", 1),
        (20240630, "z", "", 3),
    ]


def test_rollup_selects_leads_by_row_count_and_does_not_double_count_cycles(spark):
    ratings = [
        _make_rating_by_rater("b", "a"),
        _make_rating_by_rater("a", "b", rol_calificador="Lider "),
        _make_rating_by_rater("c", "d"),
        _make_rating_by_rater("z", "d"),
    ]
    ratings += [_make_rating_by_rater("a", "c", 5, name) for name in CAPABILITIES]
    ratings += [
        _make_rating_by_rater("0", "c"),
        _make_rating_by_rater("d", "d"),
        _make_rating_by_rater("d", "d"),
        _make_rating_by_rater(None, "d"),
        _make_rating_by_rater("peer", "e", rol_calificador="PAR"),
    ]
    rollup_df = roll_up_to_leads(
        make_staging(spark, ratings).standing(), make_catalog(spark)
    )
    assert collect_sorted_rows(rollup_df.drop("fecha")) == [
        ("a", 2, 3, 2, 1),
        ("b", 1, 3, 3, 1),
        ("c", 1, 1, 1, 0),
    ]


def test_single_mentor_is_assigned_three_lowest_rated_learners(spark):
    levels_by_person = {
        "mentor": [1, 5],
        "a": [2],
        "b": [0, 0],
        "c": [1, None],
        "d": [1, 99],
        "fine": [3],
        None: [5],
    }
    ratings = [
        make_rating(person, "c1", level)
        for person, levels in levels_by_person.items()
        for level in levels
    ]
    ratings += [make_rating("a", "C2 ", 0), make_rating("a", "x1", 0)]
    assignments_df = assign_mentors(
        make_staging(spark, ratings).standing(), make_catalog(spark)
    )
    assert collect_sorted_rows(
        assignments_df.select("capacidad", "matricula", "mentor")
    ) == [
        ("c1", "a", None),
        ("c1", "b", "mentor"),
        ("c1", "c", "mentor"),
        ("c1", "d", "mentor"),
        ("c2", "a", None),
    ]


def test_stand_ins_ignore_duplicates_case_and_out_of_range_levels(spark):
    strengths = {
        "p": ["a", "A ", "b", "c", None],
        "q": ["a", "b", "c", "d"],
        "few": ["a", "b"],
        None: ["a", "b", "c"],
    }
    ratings = [
        make_rating(person, name, 4)
        for person, names in strengths.items()
        for name in names
    ]
    ratings += [make_rating("few", "c", level) for level in (3, 6, None)]
    stand_ins_df = find_stand_ins(make_staging(spark, ratings).capabilities)
    assert collect_sorted_rows(stand_ins_df) == [
        ("p", "q", 1, 0.75),
        ("q", "p", 1, 0.75),
    ]


def test_percentiles_count_each_person_once(spark):
    ratings = [
        make_rating("p", "c1", level, chapter=None) for level in (1, 1, 4, 99, None)
    ]
    ratings += [
        make_rating(None, "c1", 5, chapter=None),
        make_rating("q", "c1", 5, chapter=None),
    ]
    assert collect_sorted_rows(
        estimate_score_percentiles(make_staging(spark, ratings).capabilities)
    ) == [(20240630, None, 2, 2, 2, 5)]


def test_rater_effects_match_dense_ridge_regression(spark, tmp_path):
    rng = random.Random(12)
    people = ["", "p|1", "r", "shared"]
    raters = ["", "p", *(f"r{i}" for i in range(10))]
    observations = [
        (rng.choice(people[:3]), rng.choice(raters[:4]), rng.randint(0, 5))
        for _ in range(60)
    ]
    observations += [("shared", rater, rng.randint(0, 5)) for rater in raters * 3]
    invalid_ratings = [
        _make_rating_by_rater(None, "r"),
        _make_rating_by_rater("p", None),
        _make_rating_by_rater("p", "r", 7),
        _make_rating_by_rater("p", "r", None),
    ]
    ratings_df = make_staging(
        spark,
        [
            _make_rating_by_rater(rater, person, level)
            for person, rater, level in observations
        ]
        + invalid_ratings,
    ).capabilities

    design_matrix = np.array(
        [
            [x == person for x in people] + [x == rater for x in raters]
            for person, rater, _ in observations
        ],
        float,
    )
    levels = np.array([level for *_, level in observations])
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1]),
        design_matrix.T @ (levels - levels.mean()),
    )

    adjusted_df = adjust_for_raters(ratings_df, str(tmp_path / "effects")).select(
        "matricula", "adjusted_level"
    )
    assert dict(collect_sorted_rows(adjusted_df)) == pytest.approx(
        dict(zip(people, levels.mean() + effects)), rel=0.001
    )
    saved_effects = dict(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "effects")))
    )
    assert saved_effects == pytest.approx(
        dict(zip(raters, effects[len(people) :])), abs=0.001
    )


def test_assessment_without_baseline_is_not_flagged_as_outlier(spark):
    ratings = [
        _make_rating_by_rater(None, "p", rol=None, chapter=None),
        _make_rating_by_rater("lead", "q", None),
        _make_rating_by_rater("lead", None),
    ]
    ranked_df = rank_unusual(
        make_staging(spark, ratings).standing(), make_catalog(spark)
    )
    assert collect_sorted_rows(
        ranked_df.select("matricula", "role_gap", "score", "flagged", "unusual_rank")
    ) == [("p", None, 0, False, 1)]
