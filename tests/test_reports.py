"""Check reports that have no reference SQL against brute-force results or their guaranteed bounds."""

import random
from collections import Counter, defaultdict
from statistics import mean

from skillgrade.quality.ratings import suggest_names
from skillgrade.queries import QUERIES
from skillgrade.reports.comments import rank_low_mark_words
from skillgrade.reports.sketches import (
    combine_coverage,
    find_heavy_hitters,
    summarise_coverage,
)
from skillgrade.scoring.staging import Staging
from tests import plain
from tests.builders import make_catalog, make_rating, make_staging
from tests.support import collect_sorted_rows, run_reference_sql


def _normalise_name(name: str | None) -> str | None:
    return name and name.rstrip(" ").lower()


def _get_active_ratings(db) -> list[dict]:
    active_load_ids = set(
        run_reference_sql(db, "standing_loads")["id_carga"].to_pylist()
    )
    return [
        row
        for row in run_reference_sql(db, "staged_ratings").to_pylist()
        if row["id_carga"] in active_load_ids
    ]


def test_unmatched_names(spark, rough_dir, rough_db):
    name_counts = Counter()
    for row in run_reference_sql(rough_db, "staged_ratings").to_pylist():
        name_counts.update(
            pair
            for pair in (("chapter", row["chapter"]), (row["kind"], row["item"]))
            if pair[1] is not None
        )
    dimensions = {
        name: rough_db.sql(f"FROM d_{name} WHERE descripcion IS NOT NULL").fetchall()
        for name in {name for name, _ in name_counts}
    }
    expected = []
    for (dimension, name), n_rows in name_counts.items():
        if all(
            _normalise_name(name) != _normalise_name(catalog_name)
            for _, catalog_name in dimensions[dimension]
        ):
            distance, key, catalog_name = min(
                (
                    plain.edit_distance(
                        _normalise_name(name), _normalise_name(catalog_name)
                    ),
                    key,
                    catalog_name,
                )
                for key, catalog_name in dimensions[dimension]
            )
            expected.append(
                (
                    dimension,
                    name,
                    n_rows,
                    *(
                        (key, catalog_name, distance)
                        if distance <= 3
                        else (None, None, None)
                    ),
                )
            )
    assert collect_sorted_rows(QUERIES["unmatched_names"](spark, rough_dir)) == sorted(
        expected
    )


def test_name_suggestions_match_brute_force_edit_distance_on_code_points(spark):
    rng = random.Random(2)
    names = list(
        dict.fromkeys(
            "".join(rng.choices("aé😀b", k=rng.randint(0, 14))) for _ in range(1_200)
        )
    )
    catalog_names, raw_names = names[:40], names[40:]
    expected = []
    for name in raw_names:
        distance, key = min(
            (plain.edit_distance(name, candidate), key)
            for key, candidate in enumerate(catalog_names, 1)
        )
        expected.append((name, key, distance) if distance <= 3 else (name, None, None))
    staging = make_staging(
        spark, [make_rating("p", "c1", 3, chapter=name) for name in raw_names]
    )
    suggestions_df = suggest_names(staging, make_catalog(spark, chapters=catalog_names))
    assert collect_sorted_rows(
        suggestions_df.select("raw_name", "suggested_key", "edits")
    ) == sorted(expected)


def test_words_are_extracted_from_full_comment_in_unicode_composed_form(spark):
    comments = [
        "revisión",
        "REVISIÓN revisión",
        "ok 12 " * 20_000 + "Revisión",
        "",
        "sí",
    ]
    ratings_df = make_staging(
        spark, [make_rating("p", "c1", 1, comentario=comment) for comment in comments]
    ).capabilities
    assert collect_sorted_rows(rank_low_mark_words(ratings_df, min_low=1)) == [
        ("data", 1, "revisión", 3, 3, 1.0)
    ]


def test_calibration_groups(spark, rough_dir, rough_db):
    edges = []
    for row in _get_active_ratings(rough_db):
        if ids := [
            (row["fecha"], row[name])
            for name in ("matricula", "matricula_calificador")
            if row[name] is not None
        ]:
            edges.append((ids[0], ids[-1]))
    expected = [
        (*node, min(component)[1], len(component))
        for node, component in plain.find_connected_components(edges).items()
    ]
    assert collect_sorted_rows(
        QUERIES["calibration_groups"](spark, rough_dir)
    ) == sorted(expected)


def test_lead_chain_rollup(spark, medium_dir, medium_db):
    rating_counts = Counter(
        (row["fecha"], row["matricula"], row["matricula_calificador"])
        for row in run_reference_sql(medium_db, "standing_capabilities").to_pylist()
        if _normalise_name(row["rol_calificador"]) == "lider"
        and len({None, row["matricula"], row["matricula_calificador"]}) == 3
    )
    leads = {}
    for period, person, lead in sorted(
        rating_counts, key=lambda key: (-rating_counts[key], key)
    ):
        leads.setdefault((period, person), (period, lead))
    people = run_reference_sql(medium_db, "person_levels").to_pylist()
    is_competent = {
        (row["fk_fecha"], row["matricula"]): (row["overall_level"] or 0) >= 3
        for row in people
    }
    expected = [
        (*lead, *totals)
        for lead, totals in plain.compute_descendant_stats(leads, is_competent).items()
    ]
    assert collect_sorted_rows(
        QUERIES["lead_chain_rollup"](spark, medium_dir)
    ) == sorted(expected)


def test_mentors_are_assigned_lowest_rated_learners_up_to_capacity(
    spark, medium_dir, medium_db
):
    groups = defaultdict(list)
    for *group, person, level in collect_sorted_rows(
        run_reference_sql(medium_db, "best_core_levels")
    ):
        groups[tuple(group)].append((level, person))
    mentors = {
        group: {person for level, person in people if level >= 4}
        for group, people in groups.items()
    }
    expected = [
        (*group, person, level, rank < 3 * len(mentors[group]))
        for group, people in groups.items()
        for rank, (level, person) in enumerate(sorted(people))
        if level <= 2
    ]
    actual = collect_sorted_rows(QUERIES["mentor_matching"](spark, medium_dir))
    assert [row[:-1] for row in actual] == sorted(expected)
    assert all(
        row[-1] in mentors[row[:3]] if row[-2] else row[-1] is None for row in actual
    )
    assert max(Counter((row[:3], row[-1]) for row in actual if row[-2]).values()) <= 3


def test_coverage_estimates(spark, rough_dir, rough_db):
    exact_counts = rough_db.sql(
        """SELECT ['period_chapter', 'period', 'chapter', 'all'][grouping(fecha, folded) + 1], fecha, folded, count(*),
                  count(DISTINCT matricula), count(DISTINCT matricula_calificador)
           FROM (SELECT *, lower(rtrim(chapter, ' ')) AS folded FROM resultado_capacidad)
           GROUP BY CUBE (fecha, folded)"""
    )
    for actual, expected in zip(
        collect_sorted_rows(QUERIES["approx_people_covered"](spark, rough_dir)),
        collect_sorted_rows(exact_counts.to_arrow_table()),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[4:], expected[4:])
        )


def test_merging_overlapping_coverage_sketches_does_not_double_count_people(spark):
    columns = (
        "1 AS fecha",
        "'a' AS chapter",
        "string(id) AS matricula",
        "string(NULL) AS matricula_calificador",
    )
    first_df, second_df = (
        summarise_coverage(spark.range(start, start + 200_000).selectExpr(*columns))
        for start in (0, 100_000)
    )
    total = combine_coverage(first_df.union(second_df)).where("grain = 'all'").first()
    assert (total.n_ratings, total.raters) == (400_000, 0) and abs(
        total.people - 300_000
    ) < 15_000


def test_score_quantiles(spark, medium_dir, medium_db):
    levels = defaultdict(lambda: defaultdict(list))
    for row in run_reference_sql(medium_db, "standing_capabilities").to_pylist():
        if row["matricula"] is not None and row["n_nivel"] in range(6):
            levels[row["fecha"], _normalise_name(row["chapter"])][
                row["matricula"]
            ].append(row["n_nivel"])
    actual = collect_sorted_rows(QUERIES["approx_score_quantiles"](spark, medium_dir))
    assert len(actual) == len(levels)
    for period, chapter, n_people, *estimates in actual:
        scores = [
            mean(person_levels) for person_levels in levels[period, chapter].values()
        ]
        assert n_people == len(scores)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in scores
            assert mean(score < estimate for score in scores) <= quantile + 0.01
            assert mean(score <= estimate for score in scores) >= quantile - 0.01


def test_heavy_hitters(spark, medium_dir, medium_db):
    ratings = run_reference_sql(medium_db, "staged_ratings")
    total = ratings.num_rows
    counts = Counter(
        (name, value)
        for name in ("matricula", "matricula_calificador")
        for value in ratings[name].drop_null().to_pylist()
    )
    actual = collect_sorted_rows(QUERIES["approx_heavy_ids"](spark, medium_dir))
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= {
        row[:2] for row in actual
    }
    for *key, estimate, n_total in actual:
        assert (
            n_total == total
            and counts[tuple(key)] >= 0.005 * total
            and abs(estimate - counts[tuple(key)]) <= 0.002 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END AS matricula",
        "string(NULL) AS matricula_calificador",
    )
    ((column, value, estimate, total),) = collect_sorted_rows(
        find_heavy_hitters(Staging(df, df.where("false")))
    )
    assert (column, value, total) == ("matricula", "heavy", 300_000) and abs(
        estimate - 3_000
    ) <= 600
