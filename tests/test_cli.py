"""End-to-end tests for the command-line interface."""

import shutil

import duckdb
import pytest

from skillgrade.cli import COPIES_REMAIN, REFUSED, main
from skillgrade.queries import QUERIES
from skillgrade.sources.facts import OVERALL, FactStore
from skillgrade.sources.rating_workbooks import (
    CATALOG_FILE,
    INPUT_FOLDER,
    restore_shared_folder,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    list_scratch_tables,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def share(spark, small_dir):
    return restore_shared_folder(spark, small_dir, "archivos", "archivo_catalogo")


def test_queries_command_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_query_command_writes_parquet(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "role_requirements",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_reference_sql(connect_duckdb(small_dir), "role_requirements"),
    )


def test_load_merge_rescore_and_withdraw(spark, small_dir, share, tmp_path):
    loads = sorted(
        run_reference_sql(
            connect_duckdb(small_dir), "warehouse_load_validation"
        ).to_pylist(),
        key=lambda load: load["id_carga"],
    )
    accepted_load, rejected_load = (
        next(load for load in loads if (load["verdict"] == "accepted") is accepted)
        for accepted in (True, False)
    )
    data_args = ["--data", small_dir]
    facts_args = ["--facts", f"{tmp_path}/facts"]
    catalog_args = ["--catalog-store", f"{tmp_path}/catalog"]
    store = FactStore(spark, f"{tmp_path}/facts")

    assert (
        main(
            [
                "load",
                *data_args,
                *facts_args,
                "--load-id",
                str(rejected_load["id_carga"]),
            ]
        )
        == 1
    )
    assert (
        main(
            [
                "load",
                *data_args,
                *facts_args,
                "--load-id",
                str(accepted_load["id_carga"]),
            ]
        )
        == 0
    )
    assessments = collect_sorted_rows(store.read(OVERALL).drop("n_nivel", "nivel"))
    assert {row[0] for row in assessments} == {accepted_load["fk_fecha"]}

    assert (
        main(
            [
                "merge-catalog",
                *data_args,
                *catalog_args,
                "--catalog-file",
                f"{share}/{CATALOG_FILE}",
                "--end-date",
                "20241231",
            ]
        )
        == 0
    )
    assert main(["rescore", *data_args, *facts_args, *catalog_args]) == 0
    assert (
        collect_sorted_rows(store.read(OVERALL).drop("n_nivel", "nivel")) == assessments
    )

    assert (
        main(
            [
                "withdraw",
                *data_args,
                *facts_args,
                "--period",
                str(accepted_load["fk_fecha"]),
            ]
        )
        == 0
    )
    assert store.read_all().isEmpty()


def test_erase_fails_while_copies_from_previous_runs_remain(
    spark, small_dir, tmp_path, capsys
):
    store_args = [
        "--facts",
        f"{tmp_path}/stored/facts",
        "--staging-store",
        f"{tmp_path}/stored/staging",
    ]
    erase_args = ["erase", *store_args, "--ids", f"{tmp_path}/ids"]
    spark.sql("SELECT 'ext000000' AS matricula").write.parquet(f"{tmp_path}/ids")

    def count_matching_rows_on_disk() -> int:
        parquet_scan = f"read_parquet('{tmp_path}/stored/**/*.parquet', union_by_name = true, hive_partitioning = false)"
        return len(
            duckdb.sql(
                f"FROM {parquet_scan} WHERE 'EXT000000' IN (matricula, matricula_calificador)"
            )
        )

    assert main(erase_args) == REFUSED
    assert main(["store-loads", "--staging", small_dir, *store_args[2:]]) == 0
    assert main(["backfill", "--data", small_dir, *store_args]) == 0
    capsys.readouterr()
    assert main(erase_args) == COPIES_REMAIN and count_matching_rows_on_disk() > 0
    for stale_dir in capsys.readouterr().out.splitlines():
        shutil.rmtree(stale_dir.removeprefix("file:"))
    assert main(erase_args) == 0 and count_matching_rows_on_disk() == 0
    assert main(["retain", *store_args[:2], "--keep", "2"]) == COPIES_REMAIN
    assert len(FactStore(spark, store_args[1]).periods()) == 2


def test_workbooks_command_writes_scores_to_output_dir(spark, share, tmp_path, capsys):
    io_args = ["--inputs", f"{share}/{INPUT_FOLDER}", "--output", f"{tmp_path}/out"]
    scratch_before = list_scratch_tables(spark)
    assert main(["workbooks", *io_args, "--catalog-file", f"{share}/absent.xlsx"]) == 1
    assert (
        main(["workbooks", *io_args, "--catalog-file", f"{share}/{CATALOG_FILE}"]) == 0
    )
    assert capsys.readouterr().out.startswith(
        f"{len(list((tmp_path / 'out').iterdir()))} results"
    )
    assert [
        name.partition("-")[0] for name in list_scratch_tables(spark) - scratch_before
    ] == ["batch"]
