"""Recovery drills on scratch copies: interrupt a job midway, restart it, and report the stored results.

Use them to verify recovery against a deployment's own data and storage before a real failure.
"""

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.plans.loader import Loader, restore_before_last_load
from skillgrade.plans.output_names import with_output_path
from skillgrade.plans.result_workbooks import ROW_COUNT_COLUMNS
from skillgrade.plans.workbook_batch import WorkbookBatch, count_result_rows
from skillgrade.sources.facts import CAPABILITY, FactStore
from skillgrade.sources.files import list_files
from skillgrade.sources.rating_workbooks import restore_shared_folder
from skillgrade.sources.workbook_reader import spread
from skillgrade.sources.workspace import materialize, materialize_with_metrics, scoped


class Outage(RuntimeError):
    """A simulated failure injected by a recovery drill."""


class FailingStore(FactStore):
    """A fact store that fails writes to any table not in ``writable_facts``."""

    def __init__(self, spark: SparkSession, path: str, writable_facts: Iterable[str]):
        super().__init__(spark, path)
        self._surviving = set(writable_facts)

    def replace(self, fact: str, df: DataFrame, periods: Iterable[int] = ()) -> None:
        if fact not in self._surviving:
            raise Outage(f"stopped before writing {fact}")
        super().replace(fact, df, periods)


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the last load with only the capability fact written, resume it, and count the stored rows per level."""
    initial_loader = Loader.open(spark, data_dir)
    inputs = (initial_loader.staging, initial_loader.catalog)
    facts_dir = initial_loader.store.path
    load_id = restore_before_last_load(initial_loader)
    with suppress(Outage):
        Loader(*inputs, FailingStore(spark, facts_dir, [CAPABILITY])).load(load_id)

    restarted_loader = Loader(*inputs, FactStore(spark, facts_dir))
    restarted_loader.resume()
    return (
        restarted_loader.store.read_all()
        .groupBy("fact", "fk_fecha", "n_nivel")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("matricula").alias("n_people"),
        )
    )


@scoped
def workbook_batch_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the batch after writing about half its results, resume it, and list all new files."""
    shared_dir = restore_shared_folder(spark, data_dir, "archivos", "archivo_catalogo")
    interrupted_batch = WorkbookBatch.in_share(spark, shared_dir)
    existing_files_df = materialize(
        list_files(spark, interrupted_batch.output_dir), "files"
    )
    interrupted_batch.begin().write(
        interrupted_batch.manifest.read().sample(0.5, seed=1), interrupted_batch.stamp()
    )

    manifest_df = WorkbookBatch.in_share(
        spark, shared_dir, interrupted_batch.run_dir
    ).run()
    new_files_df = list_files(spark, interrupted_batch.output_dir).join(
        existing_files_df, "name", "left_anti"
    )
    joined_df = new_files_df.withColumnRenamed("name", "output_name").join(
        manifest_df.drop("path"), "output_name", "left"
    )
    result_files_df, metrics = materialize_with_metrics(
        joined_df, "files", size=F.sum("n_bytes")
    )
    row_counts_df = with_output_path(
        count_result_rows(spread(result_files_df, metrics["size"]))
    )
    return row_counts_df.select("output_path", "source_file", *ROW_COUNT_COLUMNS)
