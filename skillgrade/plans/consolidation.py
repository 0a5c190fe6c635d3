"""Consolidate a directory of independently scored workbooks into one level per person and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.operators.groups import join_salted
from skillgrade.plans.workbook_staging import (
    restore_modification_times,
    get_last_period_end,
)
from skillgrade.scoring.pooling import score_people
from skillgrade.scoring.profiles import WORKBOOK_PROFILE
from skillgrade.scoring.workbook import Sheets
from skillgrade.session import run_concurrently
from skillgrade.sources.rating_workbooks import (
    CATALOG_FILE,
    INPUT_FOLDER,
    RATING_SHEETS,
    Inbox,
    extract_ratings,
    read_catalog,
    restore_shared_folder,
)
from skillgrade.sources.tables import read_table
from skillgrade.sources.workspace import materialize, new_output_path, save, scoped

_PERSON_KEY = ["fecha", "matricula"]


def compute_levels_by_workbook(inbox: Inbox, catalog: DataFrame) -> DataFrame:
    """Compute domain and overall levels per identified person and usable workbook.

    Each row includes the file's period, modification time and digest.
    """
    sheets = Sheets.of(
        *(extract_ratings(inbox.scan, sheet) for sheet in RATING_SHEETS), catalog
    )
    person_levels = score_people(
        sheets.evidence().where("matricula IS NOT NULL"), WORKBOOK_PROFILE
    )
    file_metadata = inbox.files.withColumnRenamed("name", "source_file").join(
        inbox.scan.digests(), "source_file"
    )
    with_period = person_levels.join(file_metadata, "source_file").withColumn(
        "fecha", get_last_period_end("modificado_en")
    )
    return with_period.select(
        *_PERSON_KEY,
        "source_file",
        "modificado_en",
        "digest",
        "domain_level",
        "overall_level",
    )


def consolidate_levels(levels: DataFrame) -> DataFrame:
    """Deduplicate the output of ``compute_levels_by_workbook`` to one row per period and person.

    The most recently modified workbook takes precedence, with ties broken by ascending file name. A person is
    ``conflicting`` if their workbooks give different overall levels. ``n_distinct`` counts duplicate workbooks once.
    """
    latest = F.min(
        F.struct(
            -F.unix_micros("modificado_en"),
            "source_file",
            "domain_level",
            "overall_level",
        )
    )
    min_level = F.min("overall_level")
    max_level = F.max("overall_level")
    return levels.groupBy(*_PERSON_KEY).agg(
        *(
            latest[name].alias(name)
            for name in ("source_file", "domain_level", "overall_level")
        ),
        F.count("*").alias("n_workbooks"),
        F.count_distinct("digest").alias("n_distinct"),
        min_level.alias("lowest_level"),
        max_level.alias("highest_level"),
        (min_level != max_level).alias("conflicting"),
    )


@scoped
def consolidate_workbooks(
    inbox: Inbox, catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Write three new tables under ``output_dir`` and return ``levels``.

    ``levels`` holds the consolidated levels, ``conflicts`` holds the per-workbook levels of each conflicting
    person, and ``unusable_workbooks`` lists the skipped files with the reason.
    """
    by_workbook = materialize(compute_levels_by_workbook(inbox, catalog), "levels")
    levels = save(consolidate_levels(by_workbook), f"{output_dir}/levels")
    conflicts = join_salted(
        by_workbook,
        levels.where("conflicting").select(*_PERSON_KEY),
        _PERSON_KEY,
        ["source_file"],
    )
    run_concurrently(
        catalog.sparkSession,
        lambda: save(conflicts, f"{output_dir}/conflicts"),
        lambda: save(inbox.unusable(), f"{output_dir}/unusable_workbooks"),
    )
    return levels


@scoped
def workbook_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the archived workbooks into one level per person and period, flagging conflicts."""
    shared_dir = restore_shared_folder(spark, data_dir, "archivos", "archivo_catalogo")
    inbox, (catalog, _) = run_concurrently(
        spark,
        lambda: Inbox.read(spark, f"{shared_dir}/{INPUT_FOLDER}"),
        lambda: read_catalog(spark, f"{shared_dir}/{CATALOG_FILE}"),
    )
    inbox_with_mtimes = restore_modification_times(
        inbox, read_table(spark, data_dir, "archivos")
    )
    return consolidate_workbooks(
        inbox_with_mtimes, catalog, new_output_path(spark, "consolidated")
    )
