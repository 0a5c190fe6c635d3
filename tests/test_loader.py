"""Tests for publishing, rejecting, withdrawing, rescoring and resuming small synthetic loads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skillgrade.plans.catalog_update import REJECTED_SCHEMA, update_catalog
from skillgrade.plans.current_levels import CurrentLevels
from skillgrade.plans.dispatch import dispatch_request, process_requests
from skillgrade.plans.loader import Loader, LoadRefused
from skillgrade.plans.recovery_drills import FailingStore, Outage
from skillgrade.scoring.staging import Staging
from skillgrade.sources.facts import BEHAVIOUR, CAPABILITY, OVERALL, FactStore
from skillgrade.sources.published import PublishedTable
from skillgrade.sources.tables import MissingColumns
from tests.builders import (
    CAPABILITIES,
    CATALOG_ENTRIES,
    CATALOG_VERSIONS,
    make_catalog,
    make_rating,
    make_staging,
)
from tests.support import collect_sorted_rows, create_input_df

JUNE, DECEMBER = 20240630, 20241231


@pytest.fixture(scope="module")
def inputs(spark):
    """Build staging data and a catalog. Load 3 reloads June without Bo or behaviours; loads 4 to 7 are invalid."""
    assessments = [
        (1, JUNE, "Al", 3),
        (1, JUNE, "Bo", 5),
        (2, DECEMBER, "Al", 5),
        (3, JUNE, "Al", 0),
        (3, JUNE, "Cy", 4),
    ]
    capabilities = [
        make_rating(person, name, level, id_carga=load_id, fecha=period)
        for load_id, period, person, level in assessments
        for name in CAPABILITIES
    ]
    capabilities += [
        make_rating("Al", "c1", 1, id_carga=load_id, fecha=period)
        for load_id, period in ((4, JUNE), (4, DECEMBER), (5, None), (6, JUNE))
    ]
    behaviours = [
        make_rating("Al", "Domain expertise", 3, id_carga=load_id, fecha=period)
        for load_id, period in ((1, JUNE), (6, None), (7, JUNE))
    ]
    return make_staging(spark, capabilities, behaviours), make_catalog(spark)


@pytest.fixture
def loader(spark, inputs, tmp_path):
    return Loader(*inputs, FactStore(spark, str(tmp_path)))


def _read_overall_levels(loader: Loader) -> list[tuple]:
    return collect_sorted_rows(
        loader.store.read(OVERALL).select("fk_fecha", "matricula", "n_nivel")
    )


def test_reload_overwrites_only_its_partition(loader, tmp_path):
    loader.backfill(before=3)
    files_before = set(tmp_path.rglob("*.parquet"))
    assert _read_overall_levels(loader) == [
        (JUNE, "Al", 3),
        (JUNE, "Bo", 5),
        (DECEMBER, "Al", 5),
    ]

    loader.load(3)
    rows_after_reload = collect_sorted_rows(loader.store.read_all())
    assert _read_overall_levels(loader) == [
        (JUNE, "Al", 0),
        (JUNE, "Cy", 3),
        (DECEMBER, "Al", 5),
    ]
    assert loader.store.read(BEHAVIOUR, [JUNE]).count() == 2
    assert [
        Path(directory).name for directory in loader.store.tables[OVERALL].superseded()
    ] == [f"fk_fecha={JUNE}"]
    assert files_before < set(tmp_path.rglob("*.parquet"))

    loader.load(3)
    assert collect_sorted_rows(loader.store.read_all()) == rows_after_reload


@pytest.mark.parametrize(
    ("load_id", "verdict"),
    [
        (4, "several_periods"),
        (5, "null_period"),
        (6, "stray_behaviours"),
        (7, "no_capabilities"),
    ],
)
def test_invalid_load_is_rejected_before_any_write(loader, tmp_path, load_id, verdict):
    with pytest.raises(LoadRefused, match=verdict):
        loader.load(load_id)
    assert not list(tmp_path.iterdir())


def test_dispatch_request_outcomes(loader, tmp_path):
    requests = [
        ("CATALOGO", 1),
        (None, 1),
        (" EXPERTISE", 1),
        ("EXPERTISE", None),
        ("EXPERTISE", 99),
        ("expertise", 4),
    ]
    assert [dispatch_request(loader, *request) for request in requests] == [
        "ignored"
    ] * 3 + ["empty"] * 2 + ["refused"]
    assert not list(tmp_path.iterdir())
    assert dispatch_request(loader, "Expertise  ", 2) == "loaded"
    assert loader.periods() == [DECEMBER]


def test_highest_request_id_takes_precedence_over_load_id_and_arrival_order(
    spark, loader
):
    def submit_requests(*requests: tuple[int, int]) -> None:
        rows = (
            {
                "id_solicitud": request_id,
                "id_carga": load_id,
                "accion_carga": "EXPERTISE",
            }
            for request_id, load_id in requests
        )
        process_requests(loader, create_input_df(spark, "solicitud_carga", rows))

    submit_requests((20, 1), (10, 3))
    submit_requests((15, 3), (30, 6))
    assert _read_overall_levels(loader) == [(JUNE, "Al", 3), (JUNE, "Bo", 5)]


def test_fact_tables_remain_readable_after_withdrawal(loader):
    loader.backfill()
    assert [
        load_id for load_id, _ in collect_sorted_rows(loader.store.refusals.read())
    ] == [4, 5, 6, 7]
    for period in (None, 19990101, JUNE, JUNE):
        loader.withdraw(period)
    assert collect_sorted_rows(
        loader.store.read_all().select("fk_fecha").distinct()
    ) == [(DECEMBER,)]
    loader.withdraw(DECEMBER)
    assert loader.store.read_all().count() == 0 and loader.resume() == []


@pytest.mark.parametrize("surviving", [[], [BEHAVIOUR], [CAPABILITY, OVERALL]])
def test_interrupted_load_resumes_from_persisted_state(
    spark, inputs, loader, surviving
):
    loader.load(1)
    with pytest.raises(Outage):
        Loader(*inputs, FailingStore(spark, loader.store.path, surviving)).load(3)
    with pytest.raises(RuntimeError, match="unfinished"):
        loader.rescore()

    assert [(change.fk_fecha, change.id_carga) for change in loader.resume()] == [
        (JUNE, 3)
    ]
    assert collect_sorted_rows(
        loader.store.read_all().groupBy("matricula").count()
    ) == [("Al", 10), ("Cy", 10)]
    assert all(change.finished for change in loader.store.changes().values())


def test_interrupted_rescore_resumes_without_staging_and_preserves_manual_ratings(
    spark, loader
):
    loader.load(1)
    rescore_inputs = make_staging(spark, []), make_catalog(
        spark, [row | {"rol": "Other"} for row in CATALOG_VERSIONS]
    )
    with pytest.raises(Outage):
        Loader(
            *rescore_inputs, FailingStore(spark, loader.store.path, [BEHAVIOUR])
        ).rescore()
    Loader(*rescore_inputs, loader.store).resume()
    assert _read_overall_levels(loader) == [(JUNE, "Al", 0), (JUNE, "Bo", 0)]
    assert collect_sorted_rows(
        loader.store.read(BEHAVIOUR).select("matricula", "fk_comportamiento", "n_nivel")
    ) == [
        ("Al", 4, 0),
        ("Al", 4, 3),
        ("Bo", 4, 0),
    ]


def test_staging_raises_on_missing_required_column(spark, small_dir, tmp_path):
    for name, missing_columns in (
        ("resultado_capacidad", []),
        ("resultado_comportamiento", ["n_nivel"]),
    ):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").drop_columns(missing_columns),
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(
        MissingColumns, match="resultado_comportamiento lacks the columns n_nivel"
    ):
        Staging.open(spark, str(tmp_path))


def test_current_levels_handle_late_arriving_loads_and_removed_people(spark, tmp_path):
    assessments = [
        (1, DECEMBER, "Al"),
        (1, DECEMBER, "Bo"),
        (1, DECEMBER, "Cy"),
        (2, JUNE, "Al"),
        (2, JUNE, "Bo"),
        (3, DECEMBER, "Al"),
    ]
    staging = make_staging(
        spark,
        [
            make_rating(person, "c1", 3, id_carga=load_id, fecha=period)
            for load_id, period, person in assessments
        ],
    )
    levels = CurrentLevels(spark, str(tmp_path))
    catalog = make_catalog(spark)
    levels.update(staging.only([1, 2]), catalog)
    assert collect_sorted_rows(levels.read().select("matricula", "id_carga")) == [
        ("Al", 1),
        ("Bo", 1),
        ("Cy", 1),
    ]
    assert [load.id_carga for load in levels.update(staging, catalog)] == [3]
    assert levels.update(staging, catalog) == []
    assert collect_sorted_rows(levels.read().select("matricula", "id_carga")) == [
        ("Al", 3),
        ("Bo", 2),
    ]


def test_catalog_merge_is_idempotent(spark, tmp_path):
    updated_entry = CATALOG_ENTRIES[1] | {"subcategoria_capacidad": "complementaria "}
    invalid_entries = [
        CATALOG_ENTRIES[2] | overrides
        for overrides in (
            {"chapter": "?"},
            {"capacidad": None},
            {"rol": None},
            {"subcategoria_capacidad": "x"},
        )
    ]
    rows = [CATALOG_ENTRIES[0], CATALOG_ENTRIES[1], updated_entry, *invalid_entries]
    edition_df = create_input_df(
        spark,
        "hoja_categoria",
        (row | {"row_index": index} for index, row in enumerate(rows)),
    )
    catalog = make_catalog(spark, CATALOG_VERSIONS[:3])
    first_result, second_result = (
        collect_sorted_rows(
            update_catalog(edition_df, catalog, str(tmp_path), end_date).drop(
                "fk_chapter", "rol"
            )
        )
        for end_date in (JUNE, DECEMBER)
    )
    assert first_result == [
        (1, "Principal", None, "kept"),
        (2, "Complementaria", None, "added"),
        (2, "Principal", JUNE, "closed"),
        (3, "Principal", JUNE, "closed"),
    ]
    assert [row[:-1] for row in second_result] == [row[:-1] for row in first_result]
    rejected_df = PublishedTable(
        spark, f"{tmp_path}/rejected_rows", REJECTED_SCHEMA
    ).read()
    assert [row[-1] for row in collect_sorted_rows(rejected_df)] == [
        "unknown_chapter",
        "unknown_capability",
        "no_role",
        "unknown_category",
    ]
