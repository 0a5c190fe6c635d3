"""Stage rating workbooks as warehouse loads, so that teams using spreadsheets feed the same fact tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.plans.loader import Loader
from skillgrade.schemas import INPUT_SCHEMAS
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Staging
from skillgrade.session import run_concurrently
from skillgrade.sources.facts import OVERALL, FactStore
from skillgrade.sources.rating_workbooks import (
    BEHAVIOUR_SHEET,
    CAPABILITY_SHEET,
    INPUT_FOLDER,
    Inbox,
    extract_ratings,
    restore_shared_folder,
)
from skillgrade.sources.tables import conform_to_schema, read_table
from skillgrade.sources.workbook_reader import SheetSpec
from skillgrade.sources.workspace import new_output_path, save, scoped


def get_last_period_end(timestamp_col: str) -> Column:
    """Return the latest 30 June or 31 December on or before the timestamp's UTC date, as yyyymmdd."""
    next_day = F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int") + 1
    )
    year = F.year(next_day)
    return F.when(F.month(next_day) > 6, year * 10_000 + 630).otherwise(
        (year - 1) * 10_000 + 1231
    )


def stage_workbooks(inbox: Inbox, staging_dir: str) -> Staging:
    """Write an inbox to two new staging tables with one load per period, using the period as the load ID.

    Each file is assigned to the latest period end as of its modification time. Levels are truncated to
    integers. Unusable files are listed in ``unusable_workbooks`` alongside the tables.
    """
    periods = inbox.files.select(
        F.col("name").alias("source_file"),
        get_last_period_end("modificado_en").alias("fecha"),
    )
    derived_columns = {
        "id_carga": F.col("fecha"),
        "n_nivel": F.col("n_nivel").try_cast("int"),
        "flag_conocimiento": F.lit(None),
        "comentario": F.lit(None),
    }

    def stage_sheet(sheet: SheetSpec, table: str) -> DataFrame:
        ratings = (
            extract_ratings(inbox.scan, sheet)
            .withColumnRenamed("competencia", "comportamiento")
            .join(periods, "source_file")
        )
        staged = conform_to_schema(
            ratings.withColumns(derived_columns), INPUT_SCHEMAS[table], table
        )
        return save(staged, f"{staging_dir}/{table}.parquet", partition_by=["id_carga"])

    capabilities, behaviours, _ = run_concurrently(
        inbox.files.sparkSession,
        lambda: stage_sheet(CAPABILITY_SHEET, "resultado_capacidad"),
        lambda: stage_sheet(BEHAVIOUR_SHEET, "resultado_comportamiento"),
        lambda: save(inbox.unusable(), f"{staging_dir}/unusable_workbooks"),
    )
    return Staging(capabilities, behaviours)


def restore_modification_times(inbox: Inbox, archive: DataFrame) -> Inbox:
    """Return the inbox with the modification times from the archive table, since restoring files resets them."""
    restored_files = inbox.files.drop("modificado_en").withColumn(
        "ruta", F.concat(F.lit(f"{INPUT_FOLDER}/"), "name")
    )
    return replace(
        inbox,
        files=restored_files.join(archive.select("ruta", "modificado_en"), "ruta"),
    )


@scoped
def workbooks_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and publish the archived workbooks by the warehouse rules, and return the stored overall fact."""
    inbox, catalog, archive = run_concurrently(
        spark,
        lambda: Inbox.read(
            spark,
            f"{restore_shared_folder(spark, data_dir, 'archivos')}/{INPUT_FOLDER}",
        ),
        lambda: Catalog.open(spark, data_dir),
        lambda: read_table(spark, data_dir, "archivos"),
    )
    staging = stage_workbooks(
        restore_modification_times(inbox, archive), new_output_path(spark, "staging")
    )
    loader = Loader(staging, catalog, FactStore(spark, new_output_path(spark, "facts")))
    loader.backfill()
    return loader.store.read(OVERALL)
