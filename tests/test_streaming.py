"""Tests for streaming jobs across micro-batches, failures and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from skillgrade.plans.loader import Loader
from skillgrade.plans.recovery_drills import FailingStore, Outage
from skillgrade.sources.facts import CAPABILITY, FactStore
from skillgrade.sources.rating_workbooks import (
    BEHAVIOUR_SHEET,
    CAPABILITY_SHEET,
    CATALOG_SHEET,
)
from skillgrade.streaming.arrivals import read_new_file_stream
from skillgrade.streaming.inbox import WorkbookStream
from skillgrade.streaming.levels import (
    BEHAVIOURS,
    CAPABILITIES,
    CatalogChanged,
    LiveLevels,
)
from skillgrade.streaming.loads import REQUESTS_TABLE, RequestStream
from skillgrade.streaming.outputs import AppendOnlyTable
from skillgrade.streaming.progress import CampaignProgress
from tests.builders import (
    COMPLEMENTARY_CAPABILITIES,
    CORE_CAPABILITIES,
    CATALOG_VERSIONS,
    make_catalog,
    make_rating,
    make_row_xml,
    make_staging,
    make_xlsx,
)
from tests.support import collect_sorted_rows, list_scratch_tables, create_input_df


@pytest.fixture
def land(spark, tmp_path):
    def append_to_landing(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            create_input_df(spark, name, rows).write.mode("append").parquet(
                str(tmp_path / "landing" / name)
            )
        return str(tmp_path / "landing")

    return append_to_landing


@pytest.fixture
def crash(monkeypatch):
    """Run a query that fails right after a table write, before Spark commits the batch to the checkpoint."""

    def run_with_failure(start_query) -> None:
        original_append = AppendOnlyTable.append

        def append_then_fail(*args):
            original_append(*args)
            raise Outage

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Outage"
        ):
            patch.setattr(AppendOnlyTable, "append", append_then_fail)
            start_query().awaitTermination()

    return run_with_failure


def test_levels_update_incrementally_and_batch_replay_is_idempotent(
    spark, tmp_path, land, crash
):
    levels = LiveLevels(
        spark, str(tmp_path / "job"), make_catalog(spark), with_behaviours=True
    )

    def read_levels() -> list[tuple]:
        return collect_sorted_rows(
            levels.read().select("matricula", "matricula_calificador", "n_nivel")
        )

    # A single core rating gives level 0; double-counting it would give level 1.
    landing_dir = land(
        **{
            CAPABILITIES: [make_rating(person, "c1", 3) for person in ("p", "q")],
            BEHAVIOURS: [],
        }
    )
    crash(lambda: levels.start(landing_dir))
    levels.start(landing_dir).awaitTermination()
    assert read_levels() == [("p", "lead", 0), ("q", "lead", 0)]

    land(
        **{
            CAPABILITIES: [
                make_rating("p", name, 3, matricula_calificador="peer")
                for name in CORE_CAPABILITIES[1:] + COMPLEMENTARY_CAPABILITIES
            ]
        }
    )
    levels.start(landing_dir).awaitTermination()
    assert read_levels() == [("p", "lead", 3), ("p", "peer", 3), ("q", "lead", 0)]

    land(**{BEHAVIOURS: [make_rating("p", "b1", 1)]})
    levels.start(landing_dir).awaitTermination()
    assert read_levels() == [("p", "lead", 1), ("p", "peer", 1), ("q", "lead", 0)]


def test_rating_in_one_role_updates_domain_level_of_other_role(spark, tmp_path, land):
    catalog = make_catalog(
        spark, [*CATALOG_VERSIONS, CATALOG_VERSIONS[0] | {"rol": "Ops"}]
    )
    levels = LiveLevels(spark, str(tmp_path / "job"), catalog, with_behaviours=False)
    assert levels.read().isEmpty()
    landing_dir = land(
        **{
            CAPABILITIES: [
                make_rating(None, "c1", 1, rol="Ops"),
                make_rating(None, "c1", 5, rol="unknown"),
            ]
        }
    )
    levels.start(landing_dir).awaitTermination()
    assert collect_sorted_rows(levels.read().select("rol", "n_nivel")) == [
        ("Ops", 0),
        ("unknown", 0),
    ]
    levels.start(
        land(**{CAPABILITIES: [make_rating(None, "c2", 3)]})
    ).awaitTermination()
    assert collect_sorted_rows(levels.read().select("rol", "n_nivel")) == [
        ("Dev", 0),
        ("Ops", 3),
        ("unknown", 0),
    ]


def test_levels_stream_resumes_only_with_unchanged_catalog(spark, tmp_path, land):
    def run_stream(catalog, *capabilities: str) -> list[tuple]:
        levels = LiveLevels(
            spark, str(tmp_path / "job"), catalog, with_behaviours=False
        )
        levels.start(
            land(**{CAPABILITIES: [make_rating("p", name, 3) for name in capabilities]})
        ).awaitTermination()
        return collect_sorted_rows(levels.read().select("n_nivel"))

    assert run_stream(make_catalog(spark), "c1") == [(0,)]
    catalog_with_duplicates = make_catalog(
        spark, CATALOG_VERSIONS + CATALOG_VERSIONS[:1] * 2
    )
    renamed_catalog = make_catalog(spark, chapters=["Design"])
    for changed_catalog in (
        catalog_with_duplicates,
        renamed_catalog,
        make_catalog(spark).under("cs_as"),
    ):
        with pytest.raises(CatalogChanged):
            run_stream(changed_catalog)
    assert run_stream(
        make_catalog(
            spark,
            [
                *reversed(CATALOG_VERSIONS),
                CATALOG_VERSIONS[0] | {"fk_fecha_fin": 20201231},
            ],
        ),
        "c2",
    ) == [(1,)]


@pytest.mark.parametrize("job", ["levels", "progress"])
def test_new_rating_for_hot_key_reads_no_output_and_writes_at_most_two_rows(
    spark, tmp_path, land, job, monkeypatch
):
    job_dir = tmp_path / "job"
    scratch_tables_before = list_scratch_tables(spark)
    levels = LiveLevels(spark, str(job_dir), make_catalog(spark), with_behaviours=True)
    stream = levels if job == "levels" else CampaignProgress(spark, str(job_dir))
    initial_ratings = [
        make_rating("shared", "c1", 3, matricula_calificador=f"lead {i}")
        for i in range(99)
    ]
    stream.start(
        land(**{CAPABILITIES: initial_ratings, BEHAVIOURS: []})
    ).awaitTermination()
    files_before = set(job_dir.rglob("*.parquet"))

    monkeypatch.delattr(AppendOnlyTable, "read")
    query = stream.start(
        land(
            **{
                BEHAVIOURS: [
                    make_rating("shared", "b1", 1, matricula_calificador="lead 7")
                ]
            }
        )
    )
    query.awaitTermination()
    monkeypatch.undo()
    assert (
        1
        <= sum(
            pq.read_metadata(file).num_rows
            for file in set(job_dir.rglob("*.parquet")) - files_before
        )
        <= 2
    )
    state_operators = query.lastProgress.stateOperators
    assert (
        sum(op.numRowsTotal for op in state_operators) >= 100
        and sum(op.numRowsUpdated for op in state_operators) == 2
    )
    assert list_scratch_tables(spark) == scratch_tables_before
    if job == "levels":
        assert collect_sorted_rows(levels.read().groupBy("n_nivel").count()) == [
            (1, 99)
        ]


def test_output_is_plain_parquet_with_atomic_idempotent_appends(spark, tmp_path):
    output = AppendOnlyTable(spark, str(tmp_path), {"id": "bigint"})
    output.append(spark.range(2), 0)
    with pytest.raises(PySparkException):
        output.append(
            spark.range(0, 8, numPartitions=8).selectExpr(
                "if(id = 7, raise_error('lost'), id) AS id"
            ),
            1,
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, 0), (1, 0)]
    for _ in range(2):
        output.append(spark.range(5, 6), 1)
    assert (
        collect_sorted_rows(output.read())
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)))
        == [(0, 0), (1, 0), (5, 1)]
    )


def test_new_file_writes_one_listing_page_and_gets_its_own_batch(spark, tmp_path):
    input_dir = tmp_path / "in"
    log_dir = tmp_path / "log"
    batches = []
    input_dir.mkdir()

    def create_and_ingest_files(*names: str) -> None:
        for name in names:
            (input_dir / name).touch()
        writer = read_new_file_stream(
            spark, str(input_dir), str(log_dir), batch_bytes=1 << 20, page_files=16
        ).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(
                sorted(row.name for row in batch_df.collect())
            )
        )
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()

    initial_files = sorted(f"{i}.xlsx" for i in range(200))
    create_and_ingest_files()
    create_and_ingest_files(*initial_files)
    n_pages = len(list(log_dir.iterdir()))
    create_and_ingest_files("late.xlsx")
    assert [batch for batch in batches if batch] == [initial_files, ["late.xlsx"]]
    assert n_pages > 5 and len(list(log_dir.iterdir())) == n_pages + 1


def test_progress_recovers_from_failure_after_write(spark, tmp_path, land, crash):
    progress = CampaignProgress(spark, str(tmp_path / "job"))
    landing_dir = land(
        **{
            CAPABILITIES: [make_rating("p", "c1", None), make_rating("q", "c1", 2)],
            BEHAVIOURS: [],
        }
    )
    crash(lambda: progress.start(landing_dir))
    land(
        **{
            BEHAVIOURS: [
                make_rating("p", "b1", 1, chapter="DATA "),
                make_rating(None, "b1", 1),
            ]
        }
    )
    progress.start(landing_dir).awaitTermination()
    assert collect_sorted_rows(progress.read()) == [
        (1, 20240630, "data", 1, 1, 1, 4, 1)
    ]
    with pytest.raises(RuntimeError, match="checkpoint does not belong"):
        progress.counts.append(spark.range(0), batch_id=0)


def test_request_stream_resumes_after_failure_and_reads_newly_staged_loads(
    spark, tmp_path, land
):
    facts_dir = str(tmp_path / "facts")
    catalog = make_catalog(spark)
    staged_ratings, stores = [make_rating("first", "c1", 3)], [
        FailingStore(spark, facts_dir, [CAPABILITY])
    ]
    stream = RequestStream(
        lambda: Loader(make_staging(spark, staged_ratings), catalog, stores[-1])
    )

    def submit_requests(*requests: tuple[int, int]) -> str:
        return land(
            **{
                REQUESTS_TABLE: [
                    {
                        "id_solicitud": request_id,
                        "id_carga": load_id,
                        "accion_carga": "EXPERTISE",
                    }
                    for request_id, load_id in requests
                ]
            }
        )

    with pytest.raises(StreamingQueryException, match="Outage"):
        stream.start(submit_requests((20, 1))).awaitTermination()
    stores.append(FactStore(spark, facts_dir))
    staged_ratings += [
        make_rating("second", "c1", 3, id_carga=2),
        make_rating("faulty", "c1", 3, id_carga=3, fecha=None),
    ]
    stream.start(submit_requests((10, 2), (30, 3))).awaitTermination()

    assert collect_sorted_rows(
        stream.overall_by_request().select("matricula", "id_solicitud")
    ) == [("first", 20)]
    assert collect_sorted_rows(
        stream.outcomes.read().select("id_solicitud", "outcome", "verdict")
    ) == [
        (10, "loaded", "accepted"),
        (20, "loaded", "accepted"),
        (30, "refused", "null_period"),
    ]


def test_workbooks_are_scored_exactly_once_regardless_of_file_age(
    spark, tmp_path, crash
):
    inbox = tmp_path / "in box"
    (inbox / "old").mkdir(parents=True)
    (tmp_path / "catalog.xlsx").write_bytes(
        make_xlsx({CATALOG_SHEET.name: make_row_xml(*CATALOG_SHEET.required)})
    )
    capabilities_xml = make_row_xml(*CAPABILITY_SHEET.required) + make_row_xml(
        "p", "Dev", "lead", "LIDER", "Data", "c1", 3
    )
    workbook = make_xlsx(
        {
            CAPABILITY_SHEET.name: capabilities_xml,
            BEHAVIOUR_SHEET.name: make_row_xml(*BEHAVIOUR_SHEET.required),
        }
    )
    stream = WorkbookStream(
        spark, str(inbox), str(tmp_path / "catalog.xlsx"), str(tmp_path / "job")
    )

    for name, content in {
        "a #1 100%.xlsx": workbook,
        "old/b.xlsx": workbook,
        "empty.xlsx": b"",
        "text.xlsx": b"made up",
    }.items():
        (inbox / name).write_bytes(content)
    crash(stream.start)
    (inbox / "ancient.xlsx").write_bytes(workbook)
    os.utime(inbox / "ancient.xlsx", (86_400, 86_400))
    (inbox / "late + empty.xlsx").touch()
    stream.start(batch_bytes=1).awaitTermination()

    for name, table in stream.tables.items():
        unusable_files = ["empty.xlsx", "late + empty.xlsx", "text.xlsx"]
        expected = (
            unusable_files
            if name == "unusable_workbooks"
            else ["a #1 100%.xlsx", "ancient.xlsx"]
        )
        assert [
            row[0] for row in collect_sorted_rows(table.read().select("source_file"))
        ] == expected


def test_workbook_deleted_during_outage_is_reported(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "fleeting.xlsx").touch()
    stream = WorkbookStream(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "catalog.xlsx"),
        str(tmp_path / "job"),
    )
    with pytest.raises(StreamingQueryException, match="no catalog workbook"):
        stream.start()
    (tmp_path / "in" / "fleeting.xlsx").unlink()
    (tmp_path / "catalog.xlsx").write_bytes(
        make_xlsx({CATALOG_SHEET.name: make_row_xml(*CATALOG_SHEET.required)})
    )
    stream.start()
    assert collect_sorted_rows(
        stream.tables["unusable_workbooks"].read().select("source_file", "reason")
    ) == [("fleeting.xlsx", "the file had gone before it was read")]
