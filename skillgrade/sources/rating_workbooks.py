"""Validate the rating and catalog workbooks and parse them into typed rows."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.text import parse_decimal
from skillgrade.operators.joins import union_by_name
from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.sources.files import list_files, extract_archive
from skillgrade.sources.state import Folder
from skillgrade.sources.tables import create_literal_df, read_tables
from skillgrade.sources.workbook_reader import (
    OK,
    SheetSpec,
    WorkbookScan,
    scan_workbooks,
    spread,
)
from skillgrade.sources.workspace import (
    materialize_with_metrics,
    new_output_path,
    scoped,
)

log = logging.getLogger(__name__)

# Shared folder layout, and the required sheets and headers of its workbooks.
INPUT_FOLDER = "Excel_entrada"
OUTPUT_FOLDER = "Resultado"
CATALOG_FILE = "CapacidadCategoria/diccionario_CapacidadCategoria.xlsx"
ASSESSMENT_HEADERS = tuple(name.upper() for name in ASSESSMENT_NAME_COLUMNS)
CAPABILITY_SHEET = SheetSpec(
    "CapacidadesV1", (*ASSESSMENT_HEADERS, "CAPACIDAD", "N_NIVEL")
)
BEHAVIOUR_SHEET = SheetSpec(
    "ComportamientoV1", (*ASSESSMENT_HEADERS, "COMPETENCIA", "N_NIVEL")
)
CATALOG_SHEET = SheetSpec(
    "CapacidadCategoria", ("ROL", "CHAPTER", "CAPACIDAD", "SUBCATEGORIA_CAPACIDAD")
)
RATING_SHEETS = (CAPABILITY_SHEET, BEHAVIOUR_SHEET)

SKIPPED = "skipped"
UNUSABLE_FILE_SCHEMA = {"source_file": "string", "status": "string", "reason": "string"}


class UnusableCatalog(ValueError):
    """Raised when the catalog workbook is unreadable or is missing its sheet or a required column."""


def is_input_workbook(path_column: str) -> Column:
    """Check whether a relative path is a top-level ``.xlsx`` file, excluding lock files and hidden files."""
    return F.col(path_column).rlike(r"\A(?!~\$|[_.])[^/]*\.xlsx\z")


def extract_ratings(scan: WorkbookScan, sheet: SheetSpec) -> DataFrame:
    """Return the rows of a rating sheet. Levels that are neither numeric nor plain decimal text become null."""
    return scan.rows(sheet).withColumn("n_nivel", parse_decimal("n_nivel"))


@dataclass(frozen=True)
class Inbox:
    """A materialized snapshot of an input folder: all its ``files`` and the ``scan`` of its input workbooks."""

    files: DataFrame
    scan: WorkbookScan

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        sheets: Sequence[SheetSpec] = RATING_SHEETS,
        only: DataFrame | None = None,
        with_rows: bool = True,
    ) -> "Inbox":
        """List the folder and read each input workbook once, optionally limited to those in ``only.source_file``.

        Invalid files are recorded without failing the job. If ``with_rows`` is False, only validation results are stored.
        """
        if not Folder(spark, folder).exists():
            raise FileNotFoundError(f"there is no input folder {folder}")
        listing_df = list_files(spark, folder, recursive=True)
        if only is not None:
            listing_df = listing_df.join(
                only.selectExpr("source_file AS name"), "name", "left_semi"
            )
        return cls.of(listing_df, sheets, with_rows)

    @classmethod
    def of(
        cls,
        listing_df: DataFrame,
        sheets: Sequence[SheetSpec] = RATING_SHEETS,
        with_rows: bool = True,
    ) -> "Inbox":
        """Read the input workbooks in a listing produced by ``list_files``."""
        files_df, listing_metrics = materialize_with_metrics(
            listing_df,
            "files",
            size=F.sum(F.when(is_input_workbook("name"), F.col("n_bytes"))),
        )
        inputs_df = spread(
            files_df.where(is_input_workbook("name")).withColumnRenamed(
                "name", "source_file"
            ),
            listing_metrics["size"],
        )
        invalid_count = F.count_if(F.col("status") != OK)
        scan = scan_workbooks(inputs_df, sheets, with_rows)
        records_df, scan_metrics = materialize_with_metrics(
            scan.records, "cells", unusable=invalid_count
        )
        if scan_metrics["unusable"]:
            log.warning("%d workbooks are unusable", scan_metrics["unusable"])
        return cls(files_df, WorkbookScan(records_df))

    def ratings(self, sheets: Sequence[SheetSpec] = RATING_SHEETS) -> DataFrame:
        """Union both rating sheets, with the sheet name in ``sheet`` and the capability or behaviour in ``item``."""
        return union_by_name(
            extract_ratings(self.scan, sheet)
            .withColumnRenamed(item_column, "item")
            .withColumn("sheet", F.lit(sheet.name))
            for sheet, item_column in zip(sheets, ("capacidad", "competencia"))
        )

    def report(self) -> DataFrame:
        """Return one row per file, including nested files, with its validation ``status`` and any failure ``reason``."""
        validation_df = self.scan.verdicts().withColumnRenamed("source_file", "name")
        return self.files.join(validation_df, "name", "left").fillna(
            {"status": SKIPPED}
        )

    def unusable(self) -> DataFrame:
        """Return the input workbooks that failed validation, with their ``status`` and ``reason``."""
        return self.scan.verdicts().where(F.col("status") != OK)


def read_catalog(
    spark: SparkSession, path: str, sheet: SheetSpec = CATALOG_SHEET
) -> tuple[DataFrame, list[str]]:
    """Return the materialized rows of the catalog workbook and the headers of its undeclared columns.

    Scoring requires the catalog, so a validation failure raises an error instead of only being reported.
    """
    location = Folder(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"there is no catalog workbook {path}")
    file_df = create_literal_df(
        spark,
        [{"source_file": path, "path": location.uri}],
        {"source_file": "string", "path": "string"},
    )
    records_df, metrics = materialize_with_metrics(
        scan_workbooks(file_df, [sheet]).records,
        "catalog",
        fault=F.max("reason"),
        headers=F.to_json(F.max("extras.name")),
    )
    if metrics["fault"]:
        raise UnusableCatalog(f"{path}: {metrics['fault']}")
    return WorkbookScan(records_df).rows(sheet).drop("source_file"), json.loads(
        metrics["headers"]
    )


def restore_shared_folder(
    spark: SparkSession, data_dir: str, *archive_tables: str
) -> str:
    """Extract the shared folder's archive tables into a new scratch directory and return its path."""
    shared_dir = new_output_path(spark, "share")
    Folder(spark, f"{shared_dir}/{INPUT_FOLDER}").create()
    extract_archive(
        union_by_name(read_tables(spark, data_dir, *archive_tables)), shared_dir
    )
    return shared_dir


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rating workbooks and return the status of every file in the input folder."""
    inbox = Inbox.read(
        spark,
        f"{restore_shared_folder(spark, data_dir, 'archivos')}/{INPUT_FOLDER}",
        with_rows=False,
    )
    return inbox.report().select(
        F.concat(F.lit(f"{INPUT_FOLDER}/"), "name").alias("ruta"), "status", "n_bytes"
    )


@scoped
def workbook_read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both rating sheets of every valid workbook as typed rows, including the common free-text columns."""
    free_text_headers = ("OBSERVACION", "EVIDENCIA", "SEDE")
    sheets = [replace(sheet, optional=free_text_headers) for sheet in RATING_SHEETS]
    shared_dir = restore_shared_folder(spark, data_dir, "archivos")
    inbox = Inbox.read(spark, f"{shared_dir}/{INPUT_FOLDER}", sheets)
    inbox.unusable().write.parquet(f"{shared_dir}/unusable_workbooks")
    return inbox.ratings(sheets).select(
        "source_file",
        "sheet",
        "row_index",
        *ASSESSMENT_NAME_COLUMNS,
        "item",
        "n_nivel",
        *map(str.lower, free_text_headers),
    )


def workbook_read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog workbook, which classifies each role's capabilities as core or complementary."""
    path = (
        f"{restore_shared_folder(spark, data_dir, 'archivo_catalogo')}/{CATALOG_FILE}"
    )
    catalog_df, _ = read_catalog(
        spark, path, replace(CATALOG_SHEET, optional=("OBSERVACION",))
    )
    return catalog_df.drop("extras")
