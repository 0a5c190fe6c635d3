"""Generate versioned file names for result workbooks so that a rerun never overwrites an earlier result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.operators.joins import union_by_name
from skillgrade.sources.rating_workbooks import (
    INPUT_FOLDER,
    OUTPUT_FOLDER,
    is_input_workbook,
)
from skillgrade.sources.tables import read_tables

# Results are named <prefix>_<version>_<input name>.xlsx, where the input name includes its own extension.
DEFAULT_PREFIX = "Resultado"

_PREFIX_PATTERN = r"(?s)\A(.+?)_[0-9]+_.*\.xlsx\z"
_SUFFIX_PATTERN = r"(?s)\A_([1-9][0-9]{0,17})_(.*)\.xlsx\z"


def get_most_common_prefix(existing_df: DataFrame) -> str:
    """Return the most common result prefix in ``name`` (ties go to the first in sort order), or the default if none."""
    prefixes_df = existing_df.where(F.col("name").rlike(_PREFIX_PATTERN)).select(
        F.regexp_extract("name", _PREFIX_PATTERN, 1).alias("prefix")
    )
    most_common = (
        prefixes_df.groupBy("prefix").count().orderBy(F.desc("count"), "prefix").first()
    )
    return most_common.prefix if most_common else DEFAULT_PREFIX


def choose_output_names(
    inputs_df: DataFrame, existing_df: DataFrame, prefix: str | None = None
) -> DataFrame:
    """Assign each distinct ``source_file`` the lowest ``version`` whose ``output_name`` is not an existing ``name``.

    The lowest free version is either 1 or one above a used version, so only those candidates are checked, regardless
    of how many results an input has or how high their versions are. ``prefix`` defaults to ``get_most_common_prefix``.
    """
    prefix = prefix or get_most_common_prefix(existing_df)
    suffix = F.substr("name", F.lit(len(prefix) + 1))
    used_versions_df = existing_df.where(
        F.col("name").startswith(prefix) & suffix.rlike(_SUFFIX_PATTERN)
    ).select(
        F.regexp_extract(suffix, _SUFFIX_PATTERN, 2).alias("source_file"),
        F.regexp_extract(suffix, _SUFFIX_PATTERN, 1).cast("bigint").alias("taken"),
    )
    version_dfs = [
        inputs_df.selectExpr("source_file", "1L AS version", "true AS is_input"),
        used_versions_df.selectExpr(
            "source_file",
            "stack(2, taken, true, taken + 1, false) AS (version, is_taken)",
        ),
    ]
    candidates_df = (
        union_by_name(version_dfs)
        .groupBy("source_file", "version")
        .agg(
            F.bool_or("is_input").alias("is_input"),
            (F.count_if("is_taken") == 0).alias("is_free"),
        )
    )
    next_versions_df = candidates_df.groupBy("source_file").agg(
        F.bool_or("is_input").alias("is_input"),
        F.min(F.when(F.col("is_free"), F.col("version"))).alias("version"),
    )
    return next_versions_df.where("is_input").select(
        "source_file",
        F.col("version").cast("int"),
        F.concat(
            F.lit(f"{prefix}_"), "version", F.lit("_"), "source_file", F.lit(".xlsx")
        ).alias("output_name"),
    )


def with_output_path(df: DataFrame) -> DataFrame:
    """Add ``output_path``, the path of ``output_name`` relative to the shared folder."""
    return df.withColumn(
        "output_path", F.concat(F.lit(f"{OUTPUT_FOLDER}/"), "output_name")
    )


def workbook_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next result version and output path for each input, without writing anything."""
    files_df, *sheet_dfs = read_tables(
        spark, data_dir, "archivos", "hoja_capacidades", "hoja_comportamiento"
    )

    def list_file_names(folder: str) -> DataFrame:
        folder_files_df = files_df.where(F.col("ruta").startswith(f"{folder}/"))
        return folder_files_df.select(
            F.substr("ruta", F.lit(len(folder) + 2)).alias("name")
        )

    workbooks_df = (
        list_file_names(INPUT_FOLDER)
        .where(is_input_workbook("name"))
        .withColumnRenamed("name", "source_file")
    )
    inputs_df = union_by_name(
        df.select("source_file") for df in (workbooks_df, *sheet_dfs)
    )
    return with_output_path(
        choose_output_names(inputs_df, list_file_names(OUTPUT_FOLDER))
    ).drop("output_name")
