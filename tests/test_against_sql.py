"""Check that every query with a reference SQL statement returns the same rows as that statement on dirty data."""

from pathlib import Path

import pytest

import skillgrade
from skillgrade.queries import QUERIES
from tests.support import (
    assert_same_rows,
    replace_table_rows,
    collect_sorted_rows,
    run_queries,
    run_reference_sql,
)

_SQL_STATEMENT_NAMES = {
    path.stem for path in Path(skillgrade.__file__).parent.glob("*/sql/*.sql")
}
STATEMENT_BY_QUERY = {
    name: name for name in QUERIES if name in _SQL_STATEMENT_NAMES
} | {
    "stream_domain_level": "domain_level_warehouse",
    "stream_overall_level": "overall_level_warehouse",
}


@pytest.fixture(scope="module")
def results(request, spark, rough_dir):
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    )
    return run_queries(
        spark, rough_dir, (item.callspec.params["name"] for item in selected_tests)
    )


@pytest.mark.parametrize("name", STATEMENT_BY_QUERY)
def test_query_matches_its_statement(results, rough_db, name):
    expected = run_reference_sql(rough_db, STATEMENT_BY_QUERY[name])
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def test_results_are_unaffected_by_salt_collisions(
    spark, rough_dir, rough_db, monkeypatch
):
    monkeypatch.setattr("skillgrade.operators.groups.SALTS", 2)
    query_names = [
        "warehouse_load",
        "behaviour_counters",
        "workbook_export",
        "rater_pooling_effect",
        "rater_leniency",
    ]
    for name, future in run_queries(spark, rough_dir, query_names).items():
        assert_same_rows(future.result(), run_reference_sql(rough_db, name))


def test_rescore_matches_backfill_with_merged_catalog(spark, rough_dir, rough_db):
    before = collect_sorted_rows(run_reference_sql(rough_db, "warehouse_backfill"))
    replace_table_rows(
        rough_db,
        "f_capacidad_categoria",
        run_reference_sql(rough_db, "catalog_version_merge").to_pylist(),
    )
    after = collect_sorted_rows(run_reference_sql(rough_db, "warehouse_backfill"))
    assert before != after
    assert collect_sorted_rows(QUERIES["warehouse_rescore"](spark, rough_dir)) == [
        old[:-1] + new[-2:] for old, new in zip(before, after)
    ]


def _get_versions_valid_in(period: int, versions: list[dict]) -> list[dict]:
    versions_by_key = {}
    for row in versions:
        role = row["rol"] and row["rol"].rstrip(" ").lower()
        versions_by_key.setdefault(
            (row["fk_chapter"], role, row["fk_capacidad"]), []
        ).append(row)
    valid_versions = []
    for rows in versions_by_key.values():
        end_date = min(
            (
                row["fk_fecha_fin"]
                for row in rows
                if (row["fk_fecha_fin"] or 0) >= period
            ),
            default=None,
        )
        valid_versions += [
            row | {"fk_fecha_fin": None}
            for row in rows
            if row["fk_fecha_fin"] == end_date
        ]
    return valid_versions


def test_as_of_rescore_matches_scoring_with_point_in_time_catalog(
    spark, rough_dir, rough_db
):
    versions = rough_db.sql("FROM f_capacidad_categoria").to_arrow_table().to_pylist()
    current_levels = collect_sorted_rows(
        run_reference_sql(rough_db, "domain_level_warehouse")
    )
    expected = set()
    for load in run_reference_sql(rough_db, "standing_loads").to_pylist():
        replace_table_rows(
            rough_db,
            "f_capacidad_categoria",
            _get_versions_valid_in(load["period"], versions),
        )
        as_of_levels = collect_sorted_rows(
            run_reference_sql(rough_db, "domain_level_warehouse")
        )
        expected |= {
            (*current[1:-1], as_of[-2])
            for current, as_of in zip(current_levels, as_of_levels)
            if current[0] == load["id_carga"]
        }
    actual = collect_sorted_rows(QUERIES["catalog_as_of_rescore"](spark, rough_dir))
    assert any(row[-1] != row[-2] for row in expected)
    assert len(actual) == len(expected) and set(actual) == expected


def test_profile_comparison_matches_scoring_loads_as_workbooks(
    spark, rough_dir, rough_db
):
    people = run_reference_sql(rough_db, "person_levels").to_pylist()
    ratings = [
        row
        | {
            "source_file": str(row["id_carga"]),
            "row_index": index,
            "capacidad": row["item"],
            "competencia": row["item"],
        }
        for index, row in enumerate(
            run_reference_sql(rough_db, "staged_ratings").to_pylist()
        )
    ]
    catalog_entries = [
        row
        | {
            "row_index": index,
            "subcategoria_capacidad": (row["tipo_capacidad"] or "").rstrip(" ").upper(),
        }
        for index, row in enumerate(
            run_reference_sql(rough_db, "current_catalog").to_pylist()
        )
    ]
    replace_table_rows(
        rough_db,
        "hoja_capacidades",
        (row for row in ratings if row["kind"] == "capacidad"),
    )
    replace_table_rows(
        rough_db,
        "hoja_comportamiento",
        (row for row in ratings if row["kind"] == "comportamiento"),
    )
    replace_table_rows(rough_db, "hoja_categoria", catalog_entries)
    domain_levels, overall_levels = (
        {
            (int(row["source_file"]), row["matricula"]): row[level_col]
            for row in run_reference_sql(rough_db, name).to_pylist()
        }
        for name, level_col in (
            ("domain_level_workbook", "n_nivel_expertise"),
            ("overall_level_workbook", "n_nivel"),
        )
    )
    expected = []
    for person in people:
        key = person["id_carga"], person["matricula"]
        levels = (
            person["domain_level"],
            domain_levels.get(key),
            person["overall_level"],
            overall_levels[key],
        )
        expected.append(
            (
                person["fk_fecha"],
                person["matricula"],
                *levels,
                levels[0::2] == levels[1::2],
            )
        )
    assert collect_sorted_rows(
        QUERIES["profile_comparison"](spark, rough_dir)
    ) == sorted(expected)
