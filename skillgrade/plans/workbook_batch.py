"""Batch job that scores a folder of rating workbooks and writes a versioned result workbook for each."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.operators.joins import union_by_name
from skillgrade.plans.output_names import with_output_path
from skillgrade.plans.result_workbooks import (
    MANIFEST_SCHEMA,
    RESULT_SHEETS,
    ROW_COUNT_COLUMNS,
    ResultExport,
    read_results,
    repartition_manifest,
)
from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.session import run_concurrently
from skillgrade.sources.published import PublishedTable
from skillgrade.sources.rating_workbooks import (
    CATALOG_FILE,
    INPUT_FOLDER,
    OUTPUT_FOLDER,
    UNUSABLE_FILE_SCHEMA,
    Inbox,
    read_catalog,
    restore_shared_folder,
)
from skillgrade.sources.workbook_writer import filter_unwritten_targets
from skillgrade.sources.workspace import materialize, new_output_path, scoped

log = logging.getLogger(__name__)


class WorkbookBatch:
    """A resumable run over an input folder. State is stored in ``run_dir``, by default a new scratch folder.

    Before writing any results, the run persists a manifest that reserves a file name for each one.
    Rerunning with the same ``run_dir`` writes only the missing results, under the reserved names.
    A new ``run_dir`` starts a new run, which adds another result version for each input.
    Result names start with ``prefix``, which defaults to the most common prefix in the output folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        catalog_file: str,
        output_dir: str,
        run_dir: str | None = None,
        prefix: str | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.catalog_file = catalog_file
        self.output_dir = output_dir
        self.prefix = prefix
        self.run_dir = run_dir or new_output_path(spark, "batch")
        self.manifest = PublishedTable(
            spark, f"{self.run_dir}/manifest", MANIFEST_SCHEMA
        )
        self.unusable = PublishedTable(
            spark, f"{self.run_dir}/unusable_workbooks", UNUSABLE_FILE_SCHEMA
        )

    @classmethod
    def in_share(
        cls, spark: SparkSession, share_dir: str, run_dir: str | None = None
    ) -> "WorkbookBatch":
        """Create a run over a shared folder with the standard layout."""
        return cls(
            spark,
            f"{share_dir}/{INPUT_FOLDER}",
            f"{share_dir}/{CATALOG_FILE}",
            f"{share_dir}/{OUTPUT_FOLDER}",
            run_dir,
        )

    @scoped
    def run(self) -> DataFrame:
        """Start or resume the run, and return its manifest once every result exists."""
        if self.stamp() is None:
            export = self.begin()
            targets = self.manifest.read()
        else:
            export, targets = self._what_is_left()
        export.write(targets, self.stamp())
        return self.manifest.read()

    def stamp(self) -> str | None:
        """Return the run ID used to tag this run's output files, or None if the run has not started."""
        return self.manifest.mark()

    def begin(self) -> ResultExport:
        """Read the inputs, persist the list of unusable files and the manifest, and return the pending export."""
        inbox, export = self._read()
        manifest, _ = run_concurrently(
            self.spark,
            lambda: export.plan(self.output_dir, self.prefix),
            lambda: self.unusable.replace(inbox.unusable()),
        )
        self.manifest.replace(manifest, mark=uuid4().hex)
        log.info("the manifest of this run is in %s", self.run_dir)
        return export

    def _what_is_left(self) -> tuple[ResultExport, DataFrame]:
        log.info("resuming the run in %s", self.run_dir)
        pending = materialize(
            filter_unwritten_targets(
                repartition_manifest(self.manifest.read()), self.stamp()
            ),
            "missing",
        )
        _, export = self._read(only=pending)
        if missing_input := pending.join(
            export.files, "source_file", "left_anti"
        ).first():
            raise FileNotFoundError(
                f"{missing_input.source_file} is no longer a usable input, so the run cannot be finished"
            )
        return export, pending

    def _read(self, only: DataFrame | None = None) -> tuple[Inbox, ResultExport]:
        inbox, (catalog, catalog_extras) = run_concurrently(
            self.spark,
            lambda: Inbox.read(self.spark, self.input_dir, only=only),
            lambda: read_catalog(self.spark, self.catalog_file),
        )
        return inbox, ResultExport.from_scan(inbox.scan, catalog, catalog_extras)


def count_result_rows(files: DataFrame) -> DataFrame:
    """Read back the result files identified by ``path`` and ``output_name``, and add their per-sheet row counts."""
    rows = read_results(files.withColumn("source_file", F.col("output_name")))
    count_exprs = (
        F.count_if(F.col("sheet_no") == sheet_no).alias(name)
        for sheet_no, name in enumerate(ROW_COUNT_COLUMNS, 1)
    )
    row_counts = rows.groupBy(F.col("source_file").alias("output_name")).agg(
        *count_exprs
    )
    return (
        files.drop(*ROW_COUNT_COLUMNS)
        .join(row_counts, "output_name", "left")
        .fillna(0, ROW_COUNT_COLUMNS)
    )


def workbook_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch on the archived folder, and return the overall levels read back from the output files."""
    manifest = WorkbookBatch.in_share(
        spark, restore_shared_folder(spark, data_dir, "archivos", "archivo_catalogo")
    ).run()
    levels = read_results(repartition_manifest(manifest), RESULT_SHEETS[-1:]).join(
        with_output_path(manifest), "source_file"
    )
    return levels.select(
        "source_file",
        "output_path",
        *ASSESSMENT_NAME_COLUMNS,
        F.col("n_nivel").cast("int"),
    )


def workbook_batch_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch twice on the archived folder, and list the files written by each run."""
    share_dir = restore_shared_folder(spark, data_dir, "archivos", "archivo_catalogo")
    manifests = union_by_name(
        WorkbookBatch.in_share(spark, share_dir).run().withColumn("run", F.lit(run))
        for run in (1, 2)
    )
    output_files = with_output_path(count_result_rows(repartition_manifest(manifests)))
    return output_files.select(
        "source_file", "run", "version", "output_path", *ROW_COUNT_COLUMNS
    )
