"""Hand-calculated cases for domain and overall levels under the warehouse and workbook rules.

The test role has three core and five complementary capabilities.
"""

import random
from dataclasses import replace

import pytest

from skillgrade.scoring.warehouse import (
    KeyedRatings,
    explain_capabilities,
    to_result_rows,
)
from skillgrade.scoring.workbook import (
    build_behaviour_results,
    build_capability_results,
    with_sheet_position,
    build_overall_results,
)
from tests.builders import (
    CAPABILITIES,
    CATALOG_ENTRIES,
    CATALOG_VERSIONS,
    make_catalog,
    make_rating,
    make_sheets,
    make_staging,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Each case holds the eight capability levels per rater ("-" is unrated, "N" is a null level), followed
# by the expected domain level under the warehouse rules and under the workbook rules.
DOMAIN_CASES = {
    "least that earns 5": ("554 55000", 5, 5),
    "rung 4 holds while rung 3 fails": ("544 55000", 4, 4),
    "one complementary short of 4": ("444 42200", 3, 3),
    "two of five is not half": ("333 22111", 2, 2),
    "complementaries cannot replace a core": ("332 55555", 2, 2),
    "one of three is not half": ("322 00000", 1, 1),
    "least that earns 1": ("220 00000", 1, 1),
    "no rung": ("211 55555", 0, 0),
    "unrated core": ("55- 55---", 1, 5),
    "null level still counts as rated": ("55N 55---", 1, 1),
    "uncatalogued role": ("000 00000", 0, 3),
    "raters are pooled": ("440 40000/440 40000", 4, 1),
    "no core rated": ("--- 00000", 0, 2),
    "levels above the scale count": ("777 77000", 5, 5),
}

# Each case holds the level of every capability (and so the domain level), the behaviour levels per rater
# ("?" marks a null name), and the expected overall level under the warehouse and workbook rules.
OVERALL_CASES = {
    "domain 5 decides alone": (5, "0 0 0", 5, 5),
    "one behaviour at 4 is enough": (4, "4 0 0", 4, 4),
    "no behaviour at 4": (4, "3 3 3", 3, 3),
    "behaviours cannot lift past 3": (3, "5 5 5", 3, 3),
    "weakest behaviour": (3, "3 3 2", 2, 2),
    "weakest is the domain": (0, "5 5 5", 0, 0),
    "a zero": (3, "3 3 0", 0, 0),
    "three rows": (3, "3 3", 3, 0),
    "five rows": (3, "3 3 3 0", 0, 3),
    "null level is left out": (3, "3 3 N", 3, 0),
    "behaviour without a name": (4, "4? 1 1", 1, 4),
    "only null levels": (None, "N N N", 3, 0),
    "negative level": (3, "3 3 -1", None, 0),
    "capabilities only": (4, "", 3, 0),
    "behaviours only": (None, "5 5 5", 3, 0),
    "two raters reach the quorum": (3, "3 0 0/3 0 0", 0, 3),
}


def _build_case_ratings() -> tuple[list[dict], list[dict]]:
    capabilities, behaviours = [], []
    for case, (rater_levels, _, _) in DOMAIN_CASES.items():
        for rater, levels in enumerate(rater_levels.split("/")):
            overrides = {
                "matricula_calificador": str(rater),
                "rol": "Intern" if case == "uncatalogued role" else "Dev",
            }
            for name, level in zip(CAPABILITIES, levels.replace(" ", "")):
                if level != "-":
                    capabilities.append(
                        make_rating(
                            case,
                            name,
                            None if level == "N" else int(level),
                            **overrides,
                        )
                    )
    for case, (domain, rater_levels, _, _) in OVERALL_CASES.items():
        for rater, levels in enumerate(rater_levels.split("/")):
            overrides = {"matricula_calificador": str(rater)}
            capabilities += [
                make_rating(case, name, domain, **overrides)
                for name in CAPABILITIES
                if domain is not None
            ]
            for name, level in zip(("b1", "b2", "b3", "b5"), levels.split()):
                behaviours.append(
                    make_rating(
                        case,
                        None if "?" in level else name,
                        None if level == "N" else int(level.strip("?")),
                        **overrides,
                    )
                )
    return capabilities, behaviours


def _score_with_warehouse_rules(
    spark, capabilities, behaviours=(), **catalog
) -> set[tuple]:
    scores_df = KeyedRatings.from_staging(
        make_staging(spark, capabilities, behaviours), make_catalog(spark, **catalog)
    ).scores()
    return set(
        collect_sorted_rows(
            scores_df.select("matricula", "domain_level", "overall_level")
        )
    )


def _score_with_workbook_rules(
    spark, capabilities, behaviours=(), **catalog
) -> set[tuple]:
    sheets = make_sheets(spark, capabilities, behaviours, **catalog)
    domain_levels = dict(
        collect_sorted_rows(
            build_capability_results(sheets, sheets.tallies()).select(
                "matricula", "n_nivel_expertise"
            )
        )
    )
    overall_levels = collect_sorted_rows(
        build_overall_results(sheets.tallies()).select("matricula", "n_nivel")
    )
    return {
        (person, domain_levels.get(person), level) for person, level in overall_levels
    }


@pytest.fixture(scope="module")
def scored_cases(spark):
    return [
        score_fn(spark, *_build_case_ratings())
        for score_fn in (_score_with_warehouse_rules, _score_with_workbook_rules)
    ]


@pytest.mark.parametrize("case", DOMAIN_CASES)
def test_domain_level(scored_cases, case):
    actual = tuple(
        domain
        for scores in scored_cases
        for person, domain, _ in scores
        if person == case
    )
    assert actual == DOMAIN_CASES[case][-2:]


@pytest.mark.parametrize("case", OVERALL_CASES)
def test_overall_level(scored_cases, case):
    actual = tuple(
        overall
        for scores in scored_cases
        for person, _, overall in scores
        if person == case
    )
    assert actual == OVERALL_CASES[case][-2:]


def test_scoring_handles_null_ids_manual_domain_rows_and_multiple_roles(spark):
    capabilities = [
        make_rating(person, name, 5)
        for person in (None, "two roles")
        for name in CAPABILITIES
    ]
    capabilities += [
        make_rating("two roles", "c1", 5, rol="Intern"),
        make_rating("typed", "c1", 0),
    ]
    behaviours = [make_rating("typed", "Domain expertise", 5)]
    assert _score_with_warehouse_rules(spark, capabilities, behaviours) == {
        (None, 5, 5),
        ("two roles", 5, 5),
        ("two roles", 0, 5),
        ("typed", 0, 5),
    }
    assert _score_with_workbook_rules(spark, capabilities, behaviours) == {
        (None, 0, 0),
        ("two roles", 5, 5),
        ("typed", 0, 5),
    }


def test_warehouse_lookups_normalise_names_and_keep_unmatched_rows(spark):
    versions = [
        CATALOG_VERSIONS[0],
        CATALOG_VERSIONS[0],
        CATALOG_VERSIONS[1] | {"fk_fecha_fin": 29991231},
    ]
    rows = [
        make_rating("loose", "C1 ", 7, rol="DEV", chapter="data  "),
        make_rating("expired", "c2", 0),
        make_rating("unknown", " c1", 5, chapter="Dáta"),
    ]
    catalog = make_catalog(spark, versions)
    ratings = KeyedRatings.from_staging(make_staging(spark, rows), catalog)
    assert collect_sorted_rows(
        ratings.capability_rows().select(
            "matricula", "fk_chapter", "fk_capacidad", "nivel"
        )
    ) == [
        ("expired", 1, 2, "No evidenciado"),
        ("loose", 1, 1, None),
        ("unknown", None, None, "Master"),
    ]
    explained_df = explain_capabilities(ratings, catalog)
    assert collect_sorted_rows(
        explained_df.select("matricula", "tipo_capacidad", "n_cores", "my5_core")
    ) == [
        ("expired", None, 2, 0),
        ("loose", "Principal", 2, 2),
        ("loose", "Principal", 2, 2),
        ("unknown", None, None, 0),
    ]
    labels = dict(
        collect_sorted_rows(
            to_result_rows(ratings.domain_scores(), "domain_level").select(
                "matricula", "nivel"
            )
        )
    )
    assert labels == {
        "expired": "Pre novato",
        "loose": "Competente",
        "unknown": "Pre novato",
    }


def test_duplicate_chapter_in_dimension_doubles_counters(spark):
    assert _score_with_warehouse_rules(
        spark, [make_rating("p", "c1", 3)], chapters=("Data", "DATA")
    ) == {("p", 1, 1)}


def test_workbook_lookups_use_concatenated_keys_and_case_sensitive_categories(spark):
    entries = [
        {
            "rol": "A",
            "chapter": "BC",
            "capacidad": "c1",
            "subcategoria_capacidad": "PRINCIPAL",
        },
        {
            "rol": None,
            "chapter": "Data",
            "capacidad": "c2",
            "subcategoria_capacidad": "PRINCIPAL",
        },
        CATALOG_ENTRIES[2] | {"subcategoria_capacidad": "Principal"},
        CATALOG_ENTRIES[0],
    ]
    rows = [
        make_rating("collides", "c1", 0.0, rol="AB", chapter="C"),
        make_rating("null key", None, 0.0),
        make_rating("other case", "c3", 0.0),
        make_rating("not a number", "c1", float("nan")),
        make_rating("fraction", "c1", 2.9),
    ]
    levels = {
        person: domain
        for person, domain, _ in _score_with_workbook_rules(
            spark, rows, entries=entries
        )
    }
    assert levels == {
        "collides": 0,
        "null key": 0,
        "other case": 3,
        "not a number": 0,
        "fraction": 1,
    }


def test_behaviour_sheet_orders_domain_rows_first_within_each_source_file(spark):
    capabilities = [
        make_rating("q", "c1", 5, row_index=200_000),
        make_rating("p", "c1", 0, row_index=7),
        make_rating("p", "c1", 5, source_file="b.xlsx"),
    ]
    sheets = make_sheets(
        spark, capabilities, [make_rating("p", "b1", 2, evidencia="seen")]
    )
    sheet_df = with_sheet_position(build_behaviour_results(sheets, sheets.tallies()))
    assert collect_sorted_rows(
        sheet_df.select(
            "source_file",
            "position",
            "matricula",
            "competencia",
            "n_nivel",
            "evidencia",
        )
    ) == [
        ("a.xlsx", 0, "p", "Domain expertise", 0, None),
        ("a.xlsx", 1, "q", "Domain expertise", 3, None),
        ("a.xlsx", 2, "p", "b1", 2, "seen"),
        ("b.xlsx", 0, "p", "Domain expertise", 3, None),
    ]


def _generate_complete_assessments(rng: random.Random) -> tuple[list[dict], list[dict]]:
    base_levels = {f"p{i}": rng.randint(1, 4) for i in range(200)}
    return tuple(
        [
            make_rating(person, name, base_level + rng.randint(-1, 1))
            for person, base_level in base_levels.items()
            for name in names
        ]
        for names in (CAPABILITIES, ("b1", "b2", "b3"))
    )


def test_rule_sets_agree_on_complete_assessments_and_scoring_is_monotonic(spark):
    rng = random.Random(3)
    ratings = _generate_complete_assessments(rng)
    levels = _score_with_warehouse_rules(spark, *ratings)
    assert levels == _score_with_workbook_rules(spark, *ratings)
    assert {overall for _, _, overall in levels} == set(range(6))

    increased_ratings = (
        [row | {"n_nivel": row["n_nivel"] + rng.randint(0, 1)} for row in rows]
        for rows in ratings
    )
    for before, after in zip(
        sorted(levels),
        sorted(_score_with_warehouse_rules(spark, *increased_ratings)),
        strict=True,
    ):
        assert after[1] >= before[1] and after[2] >= before[2]


def test_scores_are_independent_of_partitioning_and_broadcasting(spark):
    staging = make_staging(spark, *_build_case_ratings())
    catalog = make_catalog(spark)
    repartitioned = replace(
        staging,
        capabilities=staging.capabilities.repartition(7),
        behaviours=staging.behaviours.repartition(3),
    )
    assert_same_rows(
        KeyedRatings.from_staging(
            repartitioned, replace(catalog, is_small=False)
        ).scores(),
        KeyedRatings.from_staging(staging, catalog).scores(),
    )
