"""Score rating workbooks as they arrive in an input directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.workbook import (
    Sheets,
    build_behaviour_results,
    build_capability_results,
    build_overall_results,
)
from skillgrade.session import run_concurrently
from skillgrade.sources.files import extract_archive
from skillgrade.sources.rating_workbooks import (
    CATALOG_FILE,
    INPUT_FOLDER,
    RATING_SHEETS,
    UNUSABLE_FILE_SCHEMA,
    Inbox,
    is_input_workbook,
    extract_ratings,
    read_catalog,
    restore_shared_folder,
)
from skillgrade.sources.state import Folder
from skillgrade.sources.tables import read_table
from skillgrade.sources.workbook_reader import EXTRAS_TYPE, UNREADABLE
from skillgrade.sources.workspace import materialize, new_output_path
from skillgrade.streaming.arrivals import read_new_file_stream
from skillgrade.streaming.feeds import BATCH_BYTES, in_waves, start_foreach_batch
from skillgrade.streaming.outputs import AppendOnlyTable

_ROW_FIELDS = {
    "source_file": "string",
    "row_index": "bigint",
    **dict.fromkeys(ASSESSMENT_NAME_COLUMNS, "string"),
}
_TABLE_SCHEMAS = {
    "f_resultado_capacidad": {
        **_ROW_FIELDS,
        "capacidad": "string",
        "n_nivel": "double",
        "extras_x": EXTRAS_TYPE,
        "catalog_row": "bigint",
        "subcategoria_capacidad": "string",
        "extras_y": EXTRAS_TYPE,
        "n_nivel_expertise": "int",
    },
    "f_resultado_comportamiento": {
        **_ROW_FIELDS,
        "part": "int",
        "competencia": "string",
        "n_nivel": "double",
        "extras": EXTRAS_TYPE,
    },
    "f_resultado_expertise": {**_ROW_FIELDS, "part": "int", "n_nivel": "int"},
    "unusable_workbooks": UNUSABLE_FILE_SCHEMA,
}


class WorkbookStream:
    """Scores each new workbook and appends its three result sheets to the ``tables`` of the same names.

    Each file name is processed once, even if the file is later overwritten. Files must be added atomically.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, catalog_file: str, path: str
    ):
        self._spark = spark
        self._input_dir = input_dir
        self._path = path
        self._catalog_file = catalog_file
        self.tables = {
            name: AppendOnlyTable(spark, f"{path}/{name}", schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }

    def start(
        self, trigger_interval: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start streaming from the input directory.

        Without ``trigger_interval``, block until all available files are processed and return the stopped query.
        """
        if not Folder(self._spark, self._input_dir).exists():
            raise FileNotFoundError(f"there is no input folder {self._input_dir}")
        files_df = read_new_file_stream(
            self._spark, self._input_dir, f"{self._path}/_pages", batch_bytes
        ).where(is_input_workbook("name"))
        # The availableNow trigger would stop after a single micro-batch with a Python data source.
        query = start_foreach_batch(
            files_df, self._score, self._path, trigger_interval or "0 seconds"
        )
        if not trigger_interval:
            try:
                query.processAllAvailable()
            finally:
                query.stop()
        return query

    def _score(self, files_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch of files against the current catalog and append it to any table missing the batch."""
        files_df = materialize(files_df, "arrivals")
        pending_tables = [
            name for name, table in self.tables.items() if not table.has(batch_id)
        ]
        if not pending_tables or files_df.isEmpty():
            return
        inbox, (catalog, _) = run_concurrently(
            self._spark,
            lambda: Inbox.of(files_df.where("n_bytes IS NOT NULL")),
            lambda: read_catalog(self._spark, self._catalog_file),
        )
        missing_files_df = files_df.where("n_bytes IS NULL").selectExpr(
            "name AS source_file",
            f"'{UNREADABLE}' AS status",
            "'the file had gone before it was read' AS reason",
        )
        sheets = Sheets.of(
            *(extract_ratings(inbox.scan, sheet) for sheet in RATING_SHEETS), catalog
        )
        counts_df = materialize(sheets.tallies(), "tallies")
        results = (
            build_capability_results(sheets, counts_df),
            build_behaviour_results(sheets, counts_df),
            build_overall_results(counts_df),
            inbox.unusable().unionByName(missing_files_df),
        )
        results_by_table = dict(zip(_TABLE_SCHEMAS, results))
        run_concurrently(
            self._spark,
            *(
                partial(self.tables[name].append, results_by_table[name], batch_id)
                for name in pending_tables
            ),
        )


def stream_workbook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived workbooks in chunks, oldest first, and return the stored overall levels."""
    shared_dir = restore_shared_folder(spark, data_dir, "archivo_catalogo")
    stream = WorkbookStream(
        spark,
        f"{shared_dir}/{INPUT_FOLDER}",
        f"{shared_dir}/{CATALOG_FILE}",
        new_output_path(spark, "inbox"),
    )
    input_files_df = read_table(spark, data_dir, "archivos").where(
        F.col("ruta").startswith(f"{INPUT_FOLDER}/")
    )
    for chunk_df in in_waves(input_files_df, F.unix_seconds("modificado_en")):
        extract_archive(chunk_df, shared_dir)
        stream.start().awaitTermination()
    return (
        stream.tables["f_resultado_expertise"]
        .read()
        .select("source_file", *ASSESSMENT_NAME_COLUMNS, "n_nivel")
    )
