"""Generate blank rating workbooks for the next round, one per lead."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import DOMAIN_KEY
from skillgrade.functions.text import fold
from skillgrade.operators.joins import broadcast_if, fits_broadcast
from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.staging import Standing
from skillgrade.session import run_concurrently
from skillgrade.sources.rating_workbooks import (
    CATALOG_FILE,
    RATING_SHEETS,
    Inbox,
    read_catalog,
    restore_shared_folder,
)
from skillgrade.sources.tables import read_table
from skillgrade.sources.workbook_writer import text_cell, write_sheets
from skillgrade.sources.workspace import materialize, new_output_path, scoped

LEAD = "LIDER"
_SORT_COLUMNS = ("matricula", "rol", "chapter", "item")


@scoped
def write_rating_forms(
    ratings_df: DataFrame,
    catalog_df: DataFrame,
    behaviours_df: DataFrame,
    output_dir: str,
) -> None:
    """Write one input workbook per lead in the capability ratings, listing the people they rated with blank levels.

    Each person gets the capabilities that the catalog sheet lists for their role and chapter, and every member of
    the behaviour dimension except the computed one. Files are named after the lead, with a hash to avoid collisions
    between ids that differ only in case or punctuation. Existing files are never overwritten.
    """
    lead_id = F.col("matricula_calificador")
    lead_ratings_df = ratings_df.where(
        (fold("rol_calificador") == LEAD.lower())
        & (lead_id != "")
        & (F.col("matricula") != "")
    )
    file_name = F.format_string(
        "lead_%s_%s.xlsx",
        F.regexp_replace(F.substring(lead_id, 1, 40), r"\W", "-"),
        F.md5(lead_id),
    )
    people_df = (
        lead_ratings_df.withColumn("rol_calificador", F.lit(LEAD))
        .select(*ASSESSMENT_NAME_COLUMNS)
        .distinct()
    )
    people_df = materialize(people_df.withColumn("source_file", file_name), "people")

    capabilities_df = (
        catalog_df.selectExpr("rol", "chapter", "capacidad AS item").dropna().distinct()
    )
    behaviour_names = (
        behaviours_df.where(F.col("pk_comportamiento") != DOMAIN_KEY)
        .agg(F.collect_set("descripcion"))
        .scalar()
    )
    sheet_dfs = (
        people_df.join(
            broadcast_if(fits_broadcast(catalog_df), capabilities_df),
            ["rol", "chapter"],
        ),
        people_df.withColumn("items", behaviour_names).withColumn(
            "item", F.explode("items")
        ),
    )
    cells = F.array(*map(text_cell, (*ASSESSMENT_NAME_COLUMNS, "item")))
    sheets_by_name = {
        spec.name: (spec.required, df.withColumn("cells", cells))
        for spec, df in zip(RATING_SHEETS, sheet_dfs)
    }
    write_sheets(sheets_by_name, people_df, _SORT_COLUMNS, output_dir)


@scoped
def workbook_rating_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write blank forms for the leads of the latest period, and return all rows read back from the files."""
    current_ratings, (catalog_df, _) = run_concurrently(
        spark,
        lambda: Standing.open(spark, data_dir),
        lambda: read_catalog(
            spark,
            f"{restore_shared_folder(spark, data_dir, 'archivo_catalogo')}/{CATALOG_FILE}",
        ),
    )
    is_latest_period = F.col("fecha").isin(list(current_ratings.periods[-1:]))
    output_dir = new_output_path(spark, "forms")
    behaviours_df = read_table(spark, data_dir, "d_comportamiento")
    write_rating_forms(
        current_ratings.capabilities.where(is_latest_period),
        catalog_df,
        behaviours_df,
        output_dir,
    )
    rating_columns = "matricula", "rol", "rol_calificador", "chapter", "item", "n_nivel"
    return (
        Inbox.read(spark, output_dir)
        .ratings()
        .select("matricula_calificador", "sheet", "row_index", *rating_columns)
    )
