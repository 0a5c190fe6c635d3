"""Write scored rows to three-sheet result workbooks, and read them back."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.text import parse_decimal
from skillgrade.operators.groups import aggregate
from skillgrade.operators.joins import union_by_name
from skillgrade.plans.output_names import choose_output_names
from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.workbook import (
    Sheets,
    build_behaviour_results,
    build_capability_results,
    build_overall_results,
)
from skillgrade.sources.files import list_files
from skillgrade.sources.rating_workbooks import (
    ASSESSMENT_HEADERS,
    BEHAVIOUR_SHEET,
    CAPABILITY_SHEET,
    CATALOG_SHEET,
    extract_ratings,
)
from skillgrade.sources.state import Folder
from skillgrade.sources.workbook_reader import (
    EXTRAS_TYPE,
    OK,
    SheetSpec,
    WorkbookScan,
    scan_workbooks,
    spread,
)
from skillgrade.sources.workbook_writer import (
    number_cell,
    text_cell,
    typed_cell,
    write_workbooks,
)
from skillgrade.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_output_path,
    scoped,
)
from skillgrade.sources.xlsx import MAX_ROWS

# Result sheets in workbook order, each with its required headers and any optional note column.
RESULT_SHEETS = (
    SheetSpec(
        "f_resultado_capacidad",
        CAPABILITY_SHEET.required,
        ("OBSERVACION_x",),
        keep_blank_tail=True,
    ),
    SheetSpec(
        "f_resultado_comportamiento",
        BEHAVIOUR_SHEET.required,
        ("EVIDENCIA",),
        keep_blank_tail=True,
    ),
    SheetSpec(
        "f_resultado_expertise", (*ASSESSMENT_HEADERS, "N_NIVEL"), keep_blank_tail=True
    ),
)
ROW_COUNT_COLUMNS = ("n_capability_rows", "n_behaviour_rows", "n_overall_rows")

MANIFEST_SCHEMA = {
    "source_file": "string",
    "version": "int",
    "output_name": "string",
    "path": "string",
    **dict.fromkeys(ROW_COUNT_COLUMNS, "bigint"),
}

_SHEET_NAMES = [sheet.name for sheet in RESULT_SHEETS]
_SORT_COLUMNS = ("part", "row_index", "catalog_row")
_HEADER_PART = -1
_PACKED_ROW_BYTES = 50
_EMPTY_RESULT_BYTES = 3_000


class SheetTooLong(ValueError):
    """Raised when a result would exceed the sheet row limit, before anything is written."""


class ResultExport:
    """Scores sheets and writes one result workbook per source file.

    Args:
        sheets: Ratings and catalog, each with its extra columns packed into ``extras``.
        files: One row per workbook to write, including those without ratings, with its ``source_file``
            and its extra column headers in ``capability_extras`` and ``behaviour_extras``.
        catalog_extras: The headers of the catalog's extra columns.
    """

    def __init__(self, sheets: Sheets, files: DataFrame, catalog_extras: Sequence[str]):
        self._sheets = sheets
        self.files = files
        self._catalog_extras = catalog_extras
        self._tallies = materialize(sheets.tallies(), "tallies")

    @classmethod
    def from_tables(cls, sheets: Sheets) -> "ResultExport":
        """Create an export from sheets whose extra columns are top-level columns shared by all files."""
        capabilities_df, capability_extras = pack_extras(
            sheets.capabilities, CAPABILITY_SHEET
        )
        behaviours_df, behaviour_extras = pack_extras(
            sheets.behaviours, BEHAVIOUR_SHEET
        )
        catalog_df, catalog_extras = pack_extras(sheets.catalog, CATALOG_SHEET)
        file_names_df = (
            union_by_name([capabilities_df, behaviours_df])
            .select("source_file")
            .distinct()
        )
        files = file_names_df.withColumns(
            {
                "capability_extras": _string_array_literal(capability_extras),
                "behaviour_extras": _string_array_literal(behaviour_extras),
            }
        )
        return cls(
            Sheets.of(capabilities_df, behaviours_df, catalog_df), files, catalog_extras
        )

    @classmethod
    def from_scan(
        cls, scan: WorkbookScan, catalog_df: DataFrame, catalog_extras: Sequence[str]
    ) -> "ResultExport":
        """Create an export from scanned rating workbooks, whose extra columns may vary by file."""
        sheets = Sheets.of(
            extract_ratings(scan, CAPABILITY_SHEET),
            extract_ratings(scan, BEHAVIOUR_SHEET),
            catalog_df,
        )
        files = scan.extra_headers(CAPABILITY_SHEET, "capability_extras").join(
            scan.extra_headers(BEHAVIOUR_SHEET, "behaviour_extras"), "source_file"
        )
        return cls(sheets, files, catalog_extras)

    def plan(self, output_dir: str, prefix: str | None = None) -> DataFrame:
        """Return a materialized manifest with an unused name in ``output_dir`` and sheet row counts for each result.

        The manifest follows ``MANIFEST_SCHEMA``. Row counts come from the precomputed aggregates, so an
        oversized file is rejected before its rows are shuffled.
        """
        spark = self.files.sparkSession
        count_exprs = (
            F.sum("n_capability_rows"),
            F.expr("sum(n_domain_rows + n_behaviour_ratings)"),
            F.count("*"),
        )
        row_counts_df = aggregate(
            self._tallies, ["source_file"], dict(zip(ROW_COUNT_COLUMNS, count_exprs))
        )
        manifest_df = (
            choose_output_names(self.files, list_files(spark, output_dir), prefix)
            .withColumn(
                "path",
                F.concat(F.lit(f"{Folder(spark, output_dir).uri}/"), "output_name"),
            )
            .join(row_counts_df, "source_file", "left")
            .fillna(0, ROW_COUNT_COLUMNS)
        )
        materialized_df, metrics = materialize_with_metrics(
            manifest_df,
            "manifest",
            too_long=F.min(
                F.when(F.greatest(*ROW_COUNT_COLUMNS) >= MAX_ROWS, F.col("source_file"))
            ),
            with_folder=F.min(
                F.when(F.col("source_file").contains("/"), F.col("source_file"))
            ),
        )
        if metrics["too_long"] is not None:
            raise SheetTooLong(
                f"a result sheet of {metrics['too_long']} would have more than {MAX_ROWS} rows"
            )
        if metrics["with_folder"] is not None:
            raise ValueError(
                f"source file {metrics['with_folder']!r} is a path and not a name"
            )
        return materialized_df

    def write(self, manifest_df: DataFrame, stamp: str) -> None:
        """Write one workbook per row of ``manifest_df``. Existing files are never overwritten."""
        assessment_cells = [text_cell(name) for name in ASSESSMENT_NAME_COLUMNS]
        level_cell = number_cell("n_nivel")
        capability_cells = F.concat(
            F.array(*assessment_cells, text_cell("capacidad"), level_cell),
            _extra_cells("extras_x"),
            F.array(text_cell("subcategoria_capacidad")),
            _extra_cells("extras_y"),
            F.array(number_cell("n_nivel_expertise")),
        )
        behaviour_cells = F.concat(
            F.array(*assessment_cells, text_cell("competencia"), level_cell),
            _extra_cells("extras"),
        )
        sheet_dfs = (
            build_capability_results(self._sheets, self._tallies).withColumns(
                {"cells": capability_cells, "part": F.lit(0)}
            ),
            build_behaviour_results(self._sheets, self._tallies).withColumn(
                "cells", behaviour_cells
            ),
            build_overall_results(self._tallies).withColumn(
                "cells", F.array(*assessment_cells, level_cell)
            ),
        )
        rows_df = union_by_name(
            [
                self._headers(),
                *(
                    df.withColumn("sheet_no", F.lit(sheet_no))
                    for sheet_no, df in enumerate(sheet_dfs, 1)
                ),
            ]
        )
        (n_rows,) = manifest_df.agg(
            F.sum(sum(map(F.col, ROW_COUNT_COLUMNS)) + len(RESULT_SHEETS))
        ).first()
        write_workbooks(
            rows_df, manifest_df, _SHEET_NAMES, _SORT_COLUMNS, stamp, n_rows or 0
        )

    def _headers(self) -> DataFrame:
        def suffix_duplicates(
            names: Column, other_names: Column, suffix: str
        ) -> Column:
            return F.transform(
                names,
                lambda name: F.concat(
                    name,
                    F.when(F.array_contains(other_names, name), suffix).otherwise(""),
                ),
            )

        rating_headers = F.col("capability_extras")
        catalog_headers = _string_array_literal(
            ["SUBCATEGORIA_CAPACIDAD", *self._catalog_extras]
        )
        capability_headers, behaviour_headers, overall_headers = (
            _string_array_literal(sheet.required) for sheet in RESULT_SHEETS
        )
        sheet_headers = F.array(
            F.concat(
                capability_headers,
                suffix_duplicates(rating_headers, catalog_headers, "_x"),
                suffix_duplicates(catalog_headers, rating_headers, "_y"),
                _string_array_literal(["N_NIVEL_EXPERTISE"]),
            ),
            F.concat(behaviour_headers, "behaviour_extras"),
            overall_headers,
        )
        return self.files.select(
            "source_file", F.posexplode(sheet_headers).alias("place", "titles")
        ).select(
            "source_file",
            (F.col("place") + 1).alias("sheet_no"),
            F.lit(_HEADER_PART).alias("part"),
            F.transform("titles", text_cell).alias("cells"),
        )


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _extra_cells(column: str) -> Column:
    return F.expr(f"coalesce(arrays_zip({column}.text, {column}.kind), array())")


def pack_extras(df: DataFrame, sheet: SheetSpec) -> tuple[DataFrame, list[str]]:
    """Pack undeclared columns into an ``extras`` array, and return the DataFrame and those columns' headers."""
    declared_columns = ["source_file", "row_index", *map(str.lower, sheet.required)]
    extra_fields = [field for field in df.schema if field.name not in declared_columns]
    cells_by_header = {field.name.upper(): typed_cell(field) for field in extra_fields}
    cells = [
        F.struct(F.lit(header), cell["text"], cell["kind"])
        for header, cell in cells_by_header.items()
    ]
    packed_df = df.withColumn("extras", F.array(*cells).cast(EXTRAS_TYPE)).drop(
        *(field.name for field in extra_fields)
    )
    return packed_df, [field.name.upper() for field in extra_fields]


def read_results(
    files: DataFrame, sheets: Sequence[SheetSpec] = RESULT_SHEETS
) -> DataFrame:
    """Read the data rows of the result workbooks at ``path``, mapping the main columns of all sheets to one schema.

    Each file is read once, regardless of the number of sheets. An invalid or incomplete workbook raises an error.
    """
    records_df = scan_workbooks(files, sheets).records
    error_expr = F.raise_error(
        F.format_string("the result of %s is unusable: %s", "source_file", "reason")
    )

    def get_cell_by_header(*headers: str) -> Column:
        """Return the cell for whichever of ``headers`` exists in the row's sheet."""
        cells = [
            F.when(
                F.col("sheet") == sheet.name,
                F.col("cells")[sheet.headers.index(header)],
            )
            for sheet in RESULT_SHEETS
            for header in headers
            if header in sheet.headers
        ]
        return F.coalesce(*cells)

    return records_df.where(
        F.when(F.col("status") != OK, error_expr).otherwise(F.col("row_index") >= 0)
    ).select(
        "source_file",
        F.array_position(_string_array_literal(_SHEET_NAMES), F.col("sheet"))
        .cast("int")
        .alias("sheet_no"),
        F.col("row_index").alias("position"),
        *(
            get_cell_by_header(name.upper()).alias(name)
            for name in ASSESSMENT_NAME_COLUMNS
        ),
        get_cell_by_header("CAPACIDAD", "COMPETENCIA").alias("item"),
        parse_decimal(get_cell_by_header("N_NIVEL")).alias("n_nivel"),
        get_cell_by_header("OBSERVACION_x", "EVIDENCIA").alias("note"),
    )


def repartition_manifest(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest based on workbook sizes estimated from their row counts."""
    sized_df = manifest_df.withColumn(
        "n_bytes",
        sum(map(F.col, ROW_COUNT_COLUMNS)) * _PACKED_ROW_BYTES + _EMPTY_RESULT_BYTES,
    )
    return spread(sized_df, sized_df.agg(F.sum("n_bytes")).first()[0]).drop("n_bytes")


@scoped
def export_sheets(
    sheets: Sheets, output_dir: str, prefix: str | None = None
) -> DataFrame:
    """Score sheets already loaded as DataFrames, write one result workbook per source file, and return the manifest."""
    export = ResultExport.from_tables(sheets)
    manifest_df = export.plan(output_dir, prefix)
    export.write(manifest_df, stamp=uuid4().hex)
    return manifest_df


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sheet tables as result workbooks, and return all data rows read back from the files."""
    return read_results(
        repartition_manifest(
            export_sheets(
                Sheets.open(spark, data_dir), new_output_path(spark, "results")
            )
        )
    )
