"""Tests for SQL serving, retention, erasure, data repair and drift detection, using synthetic ratings."""

import re
import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skillgrade.operators.joins import union_by_name
from skillgrade.plans.dimension_repair import repair_names, warehouse_dimension_repair
from skillgrade.plans.dispatch import process_requests
from skillgrade.plans.erasure import erase_people
from skillgrade.plans.loader import Loader
from skillgrade.plans.reconcile import reconcile_facts
from skillgrade.plans.retention import count_stored_rows, retain_latest_periods
from skillgrade.quality.drift import measure_drift
from skillgrade.scoring.staging import StagingStore
from skillgrade.sources.facts import (
    BEHAVIOUR,
    CAPABILITY,
    FACT_SCHEMAS,
    OVERALL,
    CopiesRemain,
    FactStore,
)
from tests.builders import (
    CAPABILITIES,
    CATALOG_VERSIONS,
    make_catalog,
    make_rating,
    make_staging,
)
from tests.support import (
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_sql,
    create_input_df,
)

JUNE, DECEMBER = 20240630, 20241231


@pytest.fixture
def loader(spark, tmp_path):
    loads = [(1, JUNE, "Al"), (2, JUNE, "Bo"), (3, JUNE, "Cy"), (4, DECEMBER, "Di")]
    capabilities = [
        make_rating(person, "c1", 3, id_carga=load_id, fecha=period)
        for load_id, period, person in loads
    ]
    capabilities.append(
        make_rating(
            "Ed",
            "c1",
            3,
            id_carga=3,
            matricula_calificador="CY ",
            comentario="made-up remark",
        )
    )
    return Loader(
        make_staging(spark, capabilities),
        make_catalog(spark),
        FactStore(spark, str(tmp_path / "the facts")),
    )


def _read_stored_values(directory) -> set:
    rows = (
        row
        for file in directory.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return {value for row in rows for value in row.values()}


def test_views_return_current_rows_after_every_change(spark, loader):
    prefix = f"facts_{uuid4().hex}"
    loader.store.serve_as(prefix)
    second_loader = Loader(
        loader.staging, loader.catalog, FactStore(spark, loader.store.path)
    )
    for operation in (
        list,
        lambda: loader.load(1),
        second_loader.backfill,
        lambda: second_loader.withdraw(DECEMBER),
    ):
        operation()
        for fact in FACT_SCHEMAS:
            stored_df = loader.store.read(fact)
            assert collect_sorted_rows(
                spark.sql(f"SELECT {', '.join(stored_df.columns)} FROM {prefix}_{fact}")
            ) == collect_sorted_rows(stored_df)


def test_reload_updates_view_atomically(spark, loader, monkeypatch):
    prefix = f"facts_{uuid4().hex}"
    original_sql = spark.sql
    snapshots = []
    loader.load(1)
    table = loader.store.tables[BEHAVIOUR]
    table.serve_as(prefix)
    pre_reload_df = spark.table(prefix).select("matricula")

    def run_sql_and_snapshot(statement: str):
        result = original_sql(statement)
        snapshots.append(
            collect_sorted_rows(original_sql(f"SELECT matricula FROM {prefix}"))
        )
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", run_sql_and_snapshot)
        loader.backfill()
    before = [("Al",)]
    after = [("Cy",), ("Di",), ("Ed",)]
    assert (
        len(snapshots) > 2
        and snapshots == [before] * (len(snapshots) - 1) + [after]
        and collect_sorted_rows(pre_reload_df) == before
    )
    assert re.search(
        r"PartitionFilters: \[.*fk_fecha",
        get_physical_plan(spark.table(prefix).where(f"fk_fecha = {JUNE}")),
    )

    table.expire()
    assert (
        collect_sorted_rows(spark.table(f"{prefix}_writes").select("matricula"))
        == after
    )
    with pytest.raises(FileExistsError, match="in use"):
        loader.store.tables[OVERALL].serve_as(prefix)


def test_retention_fails_until_stale_files_are_purged(spark, loader, tmp_path):
    Loader(loader.staging, loader.catalog, FactStore(spark, loader.store.path)).load(1)
    loader.backfill()
    with pytest.raises(CopiesRemain) as exc_info:
        retain_latest_periods(loader.store, 1)
    assert _read_stored_values(tmp_path) & {"Al", "Cy", "Di"} == {"Al", "Di"}
    assert (OVERALL, JUNE, 1) in collect_sorted_rows(
        count_stored_rows(loader.store, "n")
    )

    for directory in exc_info.value.folders:
        shutil.rmtree(directory.removeprefix("file:"))
    files_before = set(tmp_path.rglob("*"))
    assert (
        retain_latest_periods(FactStore(spark, loader.store.path), 1) == [DECEMBER]
        and set(tmp_path.rglob("*")) == files_before
    )
    assert collect_sorted_rows(
        count_stored_rows(loader.store, "n")
    ) == collect_sorted_rows(loader.store.census("n"))


def test_reconciliation_repairs_only_mismatched_periods(spark, loader, tmp_path):
    loader.backfill()
    store = loader.store
    expected_rows = collect_sorted_rows(loader.store.read_all())
    december_files = store.read(OVERALL, [DECEMBER]).inputFiles()
    june_df = store.read(CAPABILITY, [JUNE])
    # Inject errors: two duplicates of a row, a modified comment, and rows with a null or unknown period.
    duplicate_df = june_df.where("matricula = 'Cy'")
    store.replace(
        CAPABILITY,
        union_by_name(
            [
                duplicate_df,
                duplicate_df,
                june_df.withColumn("comentario", F.upper("comentario")),
            ]
        ),
    )
    store.replace(
        OVERALL,
        store.read(OVERALL, [DECEMBER]).withColumn(
            "fk_fecha", F.expr("explode(array(NULL, 1))")
        ),
    )

    report = reconcile_facts(loader, str(tmp_path / "dry"), repair=False)
    assert report.where("repaired OR rows_after != rows_before").isEmpty()
    report = collect_sorted_rows(reconcile_facts(loader, str(tmp_path / "first")))
    assert [row for row in report if row[0] != BEHAVIOUR] == [
        (CAPABILITY, JUNE, 4, 2, 3, 1, 2, True, 2),
        (CAPABILITY, DECEMBER, 1, 1, 0, 0, 0, False, 1),
        (OVERALL, None, 1, 0, 1, 0, 1, True, 0),
        (OVERALL, 1, 1, 0, 1, 0, 1, True, 0),
        (OVERALL, JUNE, 2, 2, 0, 0, 0, True, 2),
        (OVERALL, DECEMBER, 1, 1, 0, 0, 0, False, 1),
    ]
    diff_df = spark.read.parquet(str(tmp_path / "first" / CAPABILITY)).select(
        "comentario", "n_surplus", "n_missing"
    )
    assert collect_sorted_rows(diff_df) == [
        (None, 2, 0),
        ("MADE-UP REMARK", 1, 0),
        ("made-up remark", 0, 1),
    ]
    assert (
        collect_sorted_rows(store.read_all()) == expected_rows
        and store.read(OVERALL, [DECEMBER]).inputFiles() == december_files
    )
    assert reconcile_facts(loader, str(tmp_path / "second")).where("repaired").isEmpty()


def test_expire_deletes_only_superseded_files_from_current_run(spark, loader, tmp_path):
    Loader(loader.staging, loader.catalog, FactStore(spark, loader.store.path)).load(1)
    unmanaged_file = tmp_path / "the facts" / "f_resultado_expertise" / "notes.txt"
    unmanaged_file.write_text("somebody else's")
    loader.load(2)
    loader.load(3)
    assert len(loader.store.expire()) == len(FACT_SCHEMAS) and unmanaged_file.exists()
    assert _read_stored_values(tmp_path) & {"Al", "Bo", "Cy"} == {"Al", "Cy"}
    assert collect_sorted_rows(loader.store.read(OVERALL).select("matricula")) == [
        ("Cy",),
        ("Ed",),
    ]


def test_late_arriving_request_does_not_overwrite_direct_load(spark, loader):
    def submit_request(request_id: int, load_id: int) -> None:
        row = {
            "id_solicitud": request_id,
            "id_carga": load_id,
            "accion_carga": "EXPERTISE",
        }
        process_requests(loader, create_input_df(spark, "solicitud_carga", [row]))

    submit_request(10, 2)
    loader.load(3)
    submit_request(5, 1)
    assert loader.store.changes()[JUNE].id_carga == 3


def test_process_requests_handles_large_batch(spark, loader):
    requests_df = spark.range(150_000).selectExpr(
        "-id AS id_solicitud", "id AS id_carga", "'EXPERTISE' AS accion_carga"
    )
    assert (
        process_requests(loader, requests_df).where("outcome = 'loaded'").count() == 4
    )
    assert {
        period: change.id_carga for period, change in loader.store.changes().items()
    } == {JUNE: 1, DECEMBER: 4}


def test_erasure_removes_all_copies_and_is_idempotent(spark, loader, tmp_path):
    staging_store = StagingStore(spark, str(tmp_path / "staging"))
    staging_store.replace(loader.staging)
    loader.backfill()
    ids_df = spark.sql("SELECT 'cy' AS matricula")
    tables = (staging_store.tables | loader.store.tables).values()
    erase_people(ids_df, tables)

    remaining_df = loader.store.read(CAPABILITY).select(
        "matricula", "matricula_calificador", "comentario", "n_nivel"
    )
    assert collect_sorted_rows(remaining_df) == [
        ("Di", "lead", None, 3),
        ("Ed", None, None, 3),
    ]
    files = set(tmp_path.rglob("*.parquet"))
    values = _read_stored_values(tmp_path)
    assert "Al" in values and not values & {"Cy", "CY ", "made-up remark"}
    erase_people(ids_df, tables)
    assert set(tmp_path.rglob("*.parquet")) == files


def test_dimension_repair_corrects_misspellings_and_assigns_unused_surrogate_keys(
    spark, tmp_path
):
    names = ["Dta", "Zeta Practice ", "zeta practice", "Another Practice", "Data", None]
    staging = make_staging(
        spark,
        [
            make_rating(str(index), "quite a new skill", 3, chapter=name)
            for index, name in enumerate(names)
        ],
    )
    versions_with_orphan = [
        *CATALOG_VERSIONS,
        CATALOG_VERSIONS[0] | {"fk_capacidad": 900},
    ]
    repaired_staging, catalog = repair_names(
        staging, make_catalog(spark, versions_with_orphan), str(tmp_path)
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            repaired_staging.capabilities.select("matricula", "chapter")
        )
    ] == ["Data", *names[1:]]
    assert collect_sorted_rows(catalog.dimensions["chapter"]) == [
        (1, "Data"),
        (5, "another practice"),
        (6, "zeta practice"),
    ]
    assert collect_sorted_rows(catalog.dimensions["capacidad"]) == [
        *enumerate(CAPABILITIES, 1),
        (901, "quite a new skill"),
    ]


def test_dimension_repair_preserves_rows_and_adds_members_on_sample_data(
    spark, small_dir
):
    report = warehouse_dimension_repair(spark, small_dir).collect()
    chapter_keys = run_reference_sql(connect_duckdb(small_dir), "warehouse_backfill")[
        "fk_chapter"
    ].drop_null()
    assert sum(row.rows_before for row in report if row.dimension == "chapter") == len(
        chapter_keys
    )
    assert all(
        row.rows_after >= row.rows_before
        for row in report
        if row.dimension == "capacidad"
    )
    assert any(row.rows_after for row in report if row.added)
    assert not any(row.rows_before for row in report if row.added)


def test_drift_report_includes_chapters_from_either_load(spark):
    baseline_levels = {
        "steady": [2, 4],
        "moved": [1] * 50,
        "lost": [3],
        "blanked": [3],
        None: [0, 0, 5, 5],
    }
    current_levels = {
        "STEADY ": [2, 4, 99],
        "moved": [1, 3] * 25,
        "found": [3],
        "blanked": [None],
        None: [0, 5, 5, 5],
    }
    ratings = [
        make_rating("p", "c1", level, id_carga=load_id, fecha=period, chapter=chapter)
        for load_id, period, chapters in (
            (1, JUNE, baseline_levels),
            (2, DECEMBER, current_levels),
        )
        for chapter, levels in chapters.items()
        for level in levels
    ]
    actual = collect_sorted_rows(measure_drift(make_staging(spark, ratings)))
    assert [(row[1], row[3], row[-1]) for row in actual[:5]] == [
        (None, "no_baseline", False)
    ] * 5
    assert actual[5:] == [
        (2, 1, None, "compared", 4, 4, 1.25, 0.25, False),
        (2, 1, "blanked", "compared", 0, 1, None, None, True),
        (2, 1, "found", "new", 1, 0, None, None, True),
        (2, 1, "lost", "vanished", 0, 1, None, None, True),
        (2, 1, "moved", "compared", 50, 50, 1.0, 0.5, True),
        (2, 1, "steady", "compared", 2, 2, 0.0, 0.0, False),
    ]
