"""Check that scratch tables are dropped when their scope exits, unless its result still reads them."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from skillgrade.queries import QUERIES
from skillgrade.scoring.staging import Staging
from skillgrade.session import run_concurrently
from skillgrade.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    new_output_path,
    drop_materialized,
    scoped,
    scratch,
)
from tests.support import list_scratch_tables


@pytest.fixture
def left(spark):
    """Return a callable listing the name prefixes of the tables the test has left in the checkpoint directory."""
    existing_tables = list_scratch_tables(spark)
    return lambda: sorted(
        name.rpartition("-")[0] for name in list_scratch_tables(spark) - existing_tables
    )


def test_scope_retains_result_dependencies_and_inputs(spark, left):
    @scoped
    def run_job(input_df):
        first_df, _ = run_concurrently(
            spark,
            lambda: materialize(input_df, "first"),
            lambda: materialize(input_df, "unused"),
        )
        return (
            Staging(
                materialize(first_df, "second").join(input_df, "id"),
                first_df.where("false"),
            ),
            "a note",
        )

    with scratch():
        result, _ = run_job(materialize(spark.range(3), "input"))
        assert left() == ["input", "second"]
        assert (result.capabilities.count(), result.behaviours.count()) == (3, 0)
    assert left() == []


def test_scope_drops_scratch_tables_on_failure(spark, left):
    with pytest.raises(PySparkException), scratch():
        materialize(
            materialize(spark.range(3), "done")
            .selectExpr("int(raise_error('lost'))")
            .coalesce(1),
            "half",
        )
    assert left() == []


def test_sweep_drops_tables_from_previous_iterations(spark, left):
    with scratch() as scope:
        df = spark.range(3)
        for _ in range(3):
            df = materialize(df.selectExpr("id + 1 AS id"), "pass")
            scope.sweep(df)
            assert left() == ["pass"]
        scope.keep(df)
    assert sorted(df.collect()) == [(3,), (4,), (5,)]


@pytest.mark.parametrize(
    ("name", "outputs"),
    [
        ("warehouse_load", ["facts"]),
        ("workbook_consolidation", ["consolidated", "share"]),
        ("stream_warehouse_loads", ["facts", "landing"]),
    ],
)
def test_job_retains_only_inputs_and_outputs(spark, small_dir, left, name, outputs):
    assert QUERIES[name](spark, small_dir).count() > 0 and left() == outputs


def test_materialize_uses_checkpoint_dir_and_only_scratch_tables_can_be_dropped(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    file_uri, *_ = materialized_df.inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in file_uri
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(file_uri))
    drop_materialized(materialized_df)
    assert not Path(file_uri.removeprefix("file://")).parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_output_path(SimpleNamespace(conf={}, sparkContext=spark_context), "numbers")
