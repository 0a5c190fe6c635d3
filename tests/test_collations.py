"""Tests for scoring under each supported collation."""

import re
import unicodedata
from collections import Counter

import pytest

from skillgrade.functions.text import COLLATIONS
from skillgrade.plans.catalog_update import update_catalog
from skillgrade.plans.dimension_repair import repair_names
from skillgrade.plans.loader import Loader
from skillgrade.plans.recovery_drills import FailingStore, Outage
from skillgrade.quality.catalogs import audit_roles
from skillgrade.quality.collations import warehouse_collation
from skillgrade.quality.ratings import validate_ratings
from skillgrade.reports.development import rank_roles
from skillgrade.sources.facts import CAPABILITY, OVERALL, FactStore
from skillgrade.sources.tables import create_literal_df
from tests.builders import (
    CAPABILITIES,
    CATALOG_ENTRIES,
    make_catalog,
    make_rating,
    make_staging,
)
from tests.support import (
    connect_duckdb,
    replace_table_rows,
    collect_sorted_rows,
    run_reference_sql,
    create_input_df,
)

_TABLES_WITH_NAMES = "resultado_capacidad resultado_comportamiento f_capacidad_categoria d_chapter d_capacidad d_comportamiento"


def reference_collation_key(collation: str, name: str) -> str:
    name = name.rstrip(" ") if collation == "cs_as" else name.rstrip(" ").lower()
    return (
        re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", name))
        if collation == "ci_ai"
        else name
    )


def reference_person_results(collation: str, data_dir: str) -> dict[tuple, tuple]:
    """Return levels and null-key row counts from the reference SQL, normalizing names to emulate the collation."""
    db, role_indexes = connect_duckdb(data_dir), {}
    categories = {
        reference_collation_key(collation, name): name
        for name in ("Principal", "Complementaria")
    }

    def normalize_value(column: str, value):
        if value is None or not re.fullmatch(
            "chapter|capacidad|comportamiento|descripcion|rol|subcategoria.*", column
        ):
            return value
        key = reference_collation_key(collation, value)
        if column.startswith("subcategoria"):
            return categories.get(key)
        # Pad with trailing spaces so roles that compare equal still form separate assessments.
        return key.encode().hex() + " " * (
            role_indexes.setdefault(value, len(role_indexes)) if column == "rol" else 0
        )

    for table in _TABLES_WITH_NAMES.split():
        rows = db.sql(f"FROM {table}").to_arrow_table().to_pylist()
        replace_table_rows(
            db,
            table,
            (
                {
                    column: normalize_value(column, value)
                    for column, value in row.items()
                }
                for row in rows
            ),
        )
    null_key_counts = Counter(
        (row["fk_fecha"], row["matricula"])
        for row in run_reference_sql(db, "warehouse_load").to_pylist()
        if row["fact"] != OVERALL
        and None in (row["fk_chapter"], row[f"fk_{row['fact']}"])
    )
    return {
        row[:2]: (*row[3:5], null_key_counts[row[:2]])
        for row in collect_sorted_rows(run_reference_sql(db, "person_levels"))
    }


def test_all_collations_match_reference_on_dirty_data(spark, rough_dir):
    results = {
        collation: reference_person_results(collation, rough_dir)
        for collation in COLLATIONS
    }
    expected = [
        (
            collation,
            *person_key,
            *result,
            result[:2] != results["ci_as"][person_key][:2],
        )
        for collation in sorted(results)
        for person_key, result in sorted(results[collation].items())
    ]
    assert results["cs_as"] != results["ci_as"] != results["ci_ai"] and any(
        row[-1] for row in expected
    )
    assert collect_sorted_rows(warehouse_collation(spark, rough_dir)) == expected


def test_collation_keys_match_reference(spark):
    names = [
        "Diseño  ",
        "DISEÑO",
        " a\t",
        "a ",
        "Straße",
        "Øl",
        "ﬁn",
        "İ",
        "한",
        "a \u0301",
        "",
    ]
    names_df = create_literal_df(
        spark, [{"name": name} for name in [*names, None]], {"name": "string"}
    )
    keys = names_df.select(
        "name", *(key_fn("name") for key_fn in COLLATIONS.values())
    ).collect()
    assert keys == [
        *(
            (
                name,
                *(reference_collation_key(collation, name) for collation in COLLATIONS),
            )
            for name in names
        ),
        (None,) * 4,
    ]


@pytest.mark.parametrize(
    ("collation", "levels"), [("cs_as", [5, 0, 0]), ("ci_ai", [5, 5, 5])]
)
def test_loader_uses_catalog_collation(spark, tmp_path, collation, levels):
    spellings = {
        "p": {},
        "q": {"chapter": "DATA"},
        "r": {"chapter": "Dáta", "rol": "dév"},
    }
    ratings = [
        make_rating(person, name, 5, **overrides)
        for person, overrides in spellings.items()
        for name in CAPABILITIES
    ]
    loader = Loader(
        make_staging(spark, ratings),
        make_catalog(spark).under(collation),
        FactStore(spark, str(tmp_path)),
    )
    loader.load(1)
    assert collect_sorted_rows(
        loader.store.read(OVERALL).select("matricula", "n_nivel")
    ) == list(zip(spellings, levels))
    with pytest.raises(ValueError, match="one of"):
        loader.catalog.under("binary")


@pytest.mark.parametrize(
    ("collation", "unknown"),
    [("cs_as", ["DATA", "Dáta"]), ("ci_as", ["Dáta"]), ("ci_ai", [])],
)
def test_audits_use_catalog_collation(spark, collation, unknown):
    staging = make_staging(
        spark,
        [make_rating("p", "c1", 3, chapter=name) for name in ("Data", "DATA", "Dáta")],
    )
    catalog = make_catalog(spark).under(collation)
    invalid_df = validate_ratings(staging, catalog).where("faults != ''")
    assert collect_sorted_rows(invalid_df.select("chapter", "faults")) == [
        (name, "unknown_chapter") for name in unknown
    ]
    roles_df = audit_roles(staging, catalog).select("status", "n_ratings")
    assert collect_sorted_rows(roles_df) == [("uncatalogued", 1)] * len(unknown) + [
        ("used", 3 - len(unknown))
    ]


@pytest.mark.parametrize(
    ("collation", "fitting"), [("cs_as", "p"), ("ci_as", "pq"), ("ci_ai", "pqr")]
)
def test_role_ranking_matches_capabilities_by_collation(spark, collation, fitting):
    letters = {"p": "c", "q": "C", "r": "ç"}
    ratings = [
        make_rating(person, name.replace("c", letter), 5)
        for person, letter in letters.items()
        for name in CAPABILITIES
    ]
    role_fit_df = rank_roles(
        make_staging(spark, ratings).standing(), make_catalog(spark).under(collation)
    )
    assert collect_sorted_rows(role_fit_df.select("matricula", "fit_level")) == [
        (person, 5) for person in fitting
    ]


@pytest.mark.parametrize(
    ("collation", "added"),
    [
        ("cs_as", ["DISEÑO", "Diseno", "Diseño"]),
        ("ci_as", ["diseno", "diseño"]),
        ("ci_ai", ["diseno"]),
    ],
)
def test_dimension_repair_deduplicates_new_members_by_collation(
    spark, tmp_path, collation, added
):
    ratings = [
        make_rating("p", "c1", 3, chapter=name)
        for name in ("Data", "Dáta", "Diseño", "DISEÑO", "Diseno")
    ]
    staging, catalog = repair_names(
        make_staging(spark, ratings),
        make_catalog(spark).under(collation),
        str(tmp_path),
    )
    assert [name for _, name in collect_sorted_rows(catalog.dimensions["chapter"])] == [
        "Data",
        *added,
    ]
    keys = collect_sorted_rows(
        catalog.with_keys(staging.capabilities, "chapter").select("fk_chapter")
    )
    assert len(keys) == len(ratings) and (None,) not in keys


@pytest.mark.parametrize(
    ("collation", "actions"),
    [
        ("cs_as", {"kept": 4, "closed": 4, "added": 2}),
        ("ci_as", {"kept": 6, "closed": 2, "added": 1}),
        ("ci_ai", {"kept": 8}),
    ],
)
def test_catalog_merge_keeps_entries_equal_under_collation(
    spark, tmp_path, collation, actions
):
    overrides = dict(
        enumerate(
            [{"chapter": "DATA"}, {"chapter": "Dáta"}, {"rol": "DEV"}, {"rol": "Dév"}]
        )
    )
    rows = (
        {"row_index": index, **entry, **overrides.get(index, {})}
        for index, entry in enumerate(CATALOG_ENTRIES)
    )
    edition_df = create_input_df(spark, "hoja_categoria", rows)
    catalog = make_catalog(spark).under(collation)
    merged_df = update_catalog(edition_df, catalog, str(tmp_path), 20241231)
    assert dict(merged_df.groupBy("action").count().collect()) == actions


def test_resume_and_rescore_preserve_original_load_collation(spark, tmp_path):
    period_by_load = {1: 20240630, 2: 20241231}
    ratings = [
        make_rating(
            "p", name, 5, rol="dév", id_carga=load_id, fecha=period_by_load[load_id]
        )
        for load_id in period_by_load
        for name in CAPABILITIES
    ]
    staging = make_staging(spark, ratings)
    catalog = make_catalog(spark)
    with pytest.raises(Outage):
        Loader(
            staging,
            catalog.under("ci_ai"),
            FailingStore(spark, str(tmp_path), [CAPABILITY]),
        ).load(1)

    loader = Loader(staging, catalog, FactStore(spark, str(tmp_path)))
    loader.load(2)
    for operation in (loader.resume, loader.rescore):
        operation()
        assert collect_sorted_rows(
            loader.store.read(OVERALL).select("fk_fecha", "n_nivel")
        ) == [(period_by_load[1], 5), (period_by_load[2], 0)]
