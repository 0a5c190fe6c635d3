"""Tests that partition sizes stay bounded as tables grow and that plans avoid unnecessary computation and sorts."""

import re
from unittest.mock import Mock, patch

from pyspark.sql import functions as F

from skillgrade.plans import reconcile
from skillgrade.plans.loader import Loader
from skillgrade.plans.result_workbooks import export_sheets, read_results
from skillgrade.quality.ratings import suggest_names
from skillgrade.quality.reloads import compare_ratings
from skillgrade.reports.development import compare_rater_kinds
from skillgrade.reports.skills import rank_experts
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.sources import workbook_writer
from skillgrade.sources.facts import OVERALL, FactStore
from skillgrade.sources.published import PublishedTable
from skillgrade.sources.workspace import save
from tests.builders import (
    make_catalog,
    read_workbook_cells,
    make_rating,
    make_sheets,
    make_staging,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings


def _get_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each hash shuffle in the plan, in reverse execution order."""
    return [
        int(n_partitions)
        for n_partitions in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan
        )
    ]


def test_reconciliation_scores_once_and_scales_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("skillgrade.operators.groups.ROWS_PER_TASK", 2)
    n = spark.sparkContext.defaultParallelism + 1
    ratings = [
        make_rating(f"p{i}", "c1", 3, id_carga=i % 2, fecha=i % 2) for i in range(n)
    ]
    loader = Loader(
        make_staging(spark, ratings),
        make_catalog(spark),
        FactStore(spark, str(tmp_path / "facts")),
    )
    loader.backfill()
    expected = collect_sorted_rows(loader.store.read_all())
    loader.store.tables[OVERALL].withdraw([1])
    monkeypatch.setattr(reconcile, "save", save_spy := Mock(wraps=reconcile.save))
    with patch.object(
        KeyedRatings, "scores", autospec=True, side_effect=KeyedRatings.scores
    ) as scores_spy:
        reconcile.reconcile_facts(loader, str(tmp_path / "report"))
    assert (
        collect_sorted_rows(loader.store.read_all()) == expected
        and scores_spy.call_count == 1
    )
    (comparison_df,) = (
        call.args[0]
        for call in save_spy.call_args_list
        if call.args[1].endswith("capacidad")
    )
    assert _get_shuffle_partition_counts(get_physical_plan(comparison_df)) == [n]


def test_reload_comparison_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("skillgrade.operators.groups.ROWS_PER_TASK", 2)
    n = spark.sparkContext.defaultParallelism + 1
    ratings = [
        make_rating(f"p{i}", "c1", None if i else load_id, id_carga=load_id)
        for i in range(n)
        for load_id in (1, 2)
    ]
    changes_df = compare_ratings(make_staging(spark, ratings))
    assert _get_shuffle_partition_counts(get_physical_plan(changes_df)) == [n]
    assert collect_sorted_rows(
        changes_df.select("matricula", "old_level", "new_level")
    ) == [("p0", 1, 2)]


def test_sheet_writer_scales_partitions_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbook_writer, "_ROWS_PER_TASK", 4)
    monkeypatch.setattr(
        workbook_writer,
        "for_each_partition",
        sink_spy := Mock(wraps=workbook_writer.for_each_partition),
    )
    n = spark.sparkContext.defaultParallelism + 1
    cells = F.array(workbook_writer.number_cell("id"))
    df = spark.range(3 * n).withColumns(
        {"source_file": F.expr(f"string(id % {n})"), "cells": cells}
    )
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.shuffle.partitions": "999",
        },
    ):
        workbook_writer.write_sheets({"s": (["N"], df)}, df, ["id"], str(tmp_path))
        assert (
            _get_shuffle_partition_counts(
                get_physical_plan(sink_spy.call_args.args[0])
            )[0]
            == n
        )
    for i in range(n):
        assert [
            row["N"]
            for row in read_workbook_cells((tmp_path / str(i)).read_bytes())["s"]
        ] == ["N", i, i + n, i + 2 * n]


def test_export_sorts_once_on_raw_values(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        workbook_writer,
        "for_each_partition",
        sink_spy := Mock(wraps=workbook_writer.for_each_partition),
    )
    ratings = [
        make_rating("p", "c1", 3, observacion="007"),
        make_rating("p", "unlisted", 2),
    ]
    manifest_df = export_sheets(make_sheets(spark, ratings), str(tmp_path))
    plan = get_physical_plan(sink_spy.call_args.args[0])
    assert "inlineStr" not in plan and "transform(extras" not in plan
    assert len(re.findall(r"Sort \[.*sheet_no", plan)) == 1
    exported_df = read_results(manifest_df).where("sheet_no = 1").select("item", "note")
    assert collect_sorted_rows(exported_df) == [("c1", "007"), ("unlisted", None)]


def _sorts_before_writing(spark, write_fn) -> bool:
    """Run ``write_fn`` with default settings, then return whether Spark plans a sort for a partitioned insert."""
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    write_fn(spark.range(100).selectExpr("id", "id % 40 AS part").coalesce(1))
    spark.sql(
        "CREATE TABLE by_part (id bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )
    try:
        return (
            "Sort ["
            in spark.sql(
                "EXPLAIN INSERT INTO by_part SELECT id, id % 3 FROM range(9)"
            ).first()[0]
        )
    finally:
        spark.sql("DROP TABLE by_part")


def test_partitioned_save_avoids_sort(spark, tmp_path):
    def save_and_verify(df):
        assert collect_sorted_rows(
            save(df, str(tmp_path / "copy"), ["part"])
        ) == collect_sorted_rows(df)

    assert not _sorts_before_writing(spark, save_and_verify)


def test_name_suggestions_aggregate_before_unpivot(spark):
    ratings = [
        make_rating("p", "c9", 3, chapter=chapter) for chapter in ("Dta", "Dta", None)
    ]
    suggestions_df = suggest_names(
        make_staging(spark, ratings, [make_rating("p", None, 3, chapter="Dta")]),
        make_catalog(spark),
    )
    assert re.search(
        r"Generate stack.*\n.*HashAggregate", get_physical_plan(suggestions_df)
    )
    assert collect_sorted_rows(
        suggestions_df.select("raw_name", "n_rows", "suggested_name")
    ) == [("Dta", 3, "Data"), ("c9", 3, "c1")]


def test_feedback_aggregation_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("skillgrade.operators.groups.ROWS_PER_TASK", 2)
    n = spark.sparkContext.defaultParallelism + 1
    ratings = [
        make_rating(f"p{i}", item, level)
        for i in range(n)
        for item, level in (("c1", 2), ("C1 ", 3))
    ]
    feedback_df = compare_rater_kinds(make_staging(spark, ratings))
    assert (
        _get_shuffle_partition_counts(get_physical_plan(feedback_df)) == [n]
        and "Aggregate" not in get_physical_plan(feedback_df).rpartition("Exchange")[2]
    )
    assert (
        collect_sorted_rows(feedback_df.select("item", "n_ratings", "lead_level"))
        == [("c1", 2, 2.5)] * n
    )


def test_expert_aggregation_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("skillgrade.operators.groups.ROWS_PER_TASK", 2)
    n = spark.sparkContext.defaultParallelism + 1
    ratings = [
        make_rating(f"p{i}", item, level)
        for i in range(n)
        for item, level in (("c1", 2), ("C1 ", 3))
    ]
    experts_df = rank_experts(make_staging(spark, ratings).capabilities, top=1)
    assert (
        _get_shuffle_partition_counts(get_physical_plan(experts_df))[-1] == n
        and "Aggregate" not in get_physical_plan(experts_df).rpartition("Exchange")[2]
    )
    assert collect_sorted_rows(experts_df.drop("fecha")) == [("c1", 1, "p0", 2.5, 2)]


def test_publishing_periods_avoids_sort(spark, tmp_path):
    table = PublishedTable(
        spark, str(tmp_path), {"id": "bigint", "part": "bigint"}, ["part"]
    )
    assert not _sorts_before_writing(spark, table.replace)
    assert collect_sorted_rows(table.read()) == [(i, i % 40) for i in range(100)]
