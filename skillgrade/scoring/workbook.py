"""Workbook scoring: each file is scored independently, and people are scored only against what was rated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.ladders import (
    BEHAVIOUR_COUNTERS,
    CAPABILITY_COUNTERS,
    REQUIREMENTS,
)
from skillgrade.functions.levels import DOMAIN_NAME
from skillgrade.functions.text import sheet_join_key
from skillgrade.operators.groups import SALT_COLUMN, with_positions
from skillgrade.operators.joins import (
    broadcast_if,
    fits_broadcast,
    join_null_safe,
    union_by_name,
)
from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.pooling import (
    sum_counters,
    join_salted_slices,
    pool_counters,
    pool_salted_slices,
    score_assessments,
    aggregate_evidence,
)
from skillgrade.scoring.profiles import WORKBOOK_PROFILE
from skillgrade.sources.tables import read_tables

# The two categories that count towards a domain level. Catalog sheet values must match exactly.
CORE = "PRINCIPAL"
COMPLEMENTARY = "COMPLEMENTARIA"

# Result sheets are ordered by ``part``, then ``row_index``, so rows derived from capabilities come first.
_CAPABILITY_PART, _BEHAVIOUR_PART = 0, 1
_ROWS_PER_BLOCK = 4_096


@dataclass(frozen=True)
class Sheets:
    """The rating sheets of any number of workbooks and their shared catalog sheet.

    Rating rows include ``source_file`` and ``row_index``; catalog rows include ``row_index``. Extra
    columns are passed through to the capability and behaviour results.
    """

    capabilities: DataFrame
    behaviours: DataFrame
    catalog: DataFrame
    catalog_is_small: bool

    @classmethod
    def of(
        cls, capabilities: DataFrame, behaviours: DataFrame, catalog: DataFrame
    ) -> "Sheets":
        """Check if the catalog can be broadcast and replace NaN levels with null, as Spark sorts NaN above all numbers."""
        level = F.nanvl("n_nivel", F.lit(None))
        ratings = (df.withColumn("n_nivel", level) for df in (capabilities, behaviours))
        return cls(*ratings, catalog, fits_broadcast(catalog))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Sheets":
        return cls.of(
            *read_tables(
                spark,
                data_dir,
                "hoja_capacidades",
                "hoja_comportamiento",
                "hoja_categoria",
            )
        )

    def match(self, entries: DataFrame) -> DataFrame:
        """Left-join the capability ratings to catalog-derived ``entries`` on the ``sheet_key`` column.

        The join key is concatenated without a separator, so different names can collide. Null keys match each other.
        """
        keyed_df = self.capabilities.withColumn("sheet_key", sheet_join_key())
        return join_null_safe(
            keyed_df,
            broadcast_if(self.catalog_is_small, entries),
            ["sheet_key"],
            "left",
        )

    def weights(self) -> DataFrame:
        """Count the total, core and complementary catalog rows per ``sheet_key``."""
        category = F.col("subcategoria_capacidad")
        return self.catalog.groupBy(sheet_join_key().alias("sheet_key")).agg(
            F.count("*").alias("n_matches"),
            F.count_if(category == CORE).alias("as_core"),
            F.count_if(category == COMPLEMENTARY).alias("as_complementary"),
        )

    def capability_evidence(self) -> DataFrame:
        return self.match(self.weights()).selectExpr(
            *WORKBOOK_PROFILE.assessment_key,
            "row_index AS capability_row",
            "n_nivel AS capability_level",
            "coalesce(as_core, 0) AS as_core",
            "coalesce(as_complementary, 0) AS as_complementary",
            "coalesce(n_matches, 1) AS n_result_rows",
        )

    def evidence(self) -> DataFrame:
        """One row per rating of either kind. A behaviour without a name counts as another behaviour."""
        behaviours = self.behaviours.select(
            *WORKBOOK_PROFILE.assessment_key,
            F.col("row_index").alias("behaviour_row"),
            F.col("n_nivel").alias("behaviour_level"),
            F.col("competencia").eqNullSafe(DOMAIN_NAME).alias("is_domain"),
        )
        return union_by_name([self.capability_evidence(), behaviours])

    def capability_tallies(self) -> DataFrame:
        """Return the per-assessment counters needed for domain levels, without reading the behaviour ratings."""
        evidence = self.capability_evidence()
        counts_df = aggregate_evidence(
            evidence,
            WORKBOOK_PROFILE.assessment_key,
            WORKBOOK_PROFILE,
            row_index=F.min("capability_row"),
        )
        return counts_df.withColumn("part", F.lit(_CAPABILITY_PART))

    def tallies(self) -> DataFrame:
        """Return the counters for each assessment, with the position of its first row and its result row counts."""
        first_capability_row = F.min("capability_row")
        return aggregate_evidence(
            self.evidence(),
            WORKBOOK_PROFILE.assessment_key,
            WORKBOOK_PROFILE,
            part=F.when(first_capability_row.isNotNull(), _CAPABILITY_PART).otherwise(
                _BEHAVIOUR_PART
            ),
            row_index=F.coalesce(first_capability_row, F.min("behaviour_row")),
            n_capability_rows=F.sum("n_result_rows"),
            n_behaviour_ratings=F.count("behaviour_row"),
        )


def build_capability_results(sheets: Sheets, counts_df: DataFrame) -> DataFrame:
    """Return one row per rating and matching ``catalog_row``, with the person's domain level.

    Columns present in both inputs are suffixed with ``_x`` (ratings) and ``_y`` (catalog).
    """
    rating_cols = [
        name
        for name in sheets.capabilities.columns
        if name not in ("source_file", "row_index")
    ]
    catalog_cols = [
        name
        for name in sheets.catalog.columns
        if name not in ("row_index", "rol", "chapter", "capacidad")
    ]
    catalog_aliases = {
        name: f"{name}_y" if name in rating_cols else name for name in catalog_cols
    }
    entries = sheets.catalog.select(
        sheet_join_key().alias("sheet_key"),
        F.col("row_index").alias("catalog_row"),
        *catalog_cols,
    )
    levels = pool_salted_slices(counts_df, WORKBOOK_PROFILE).select(
        *WORKBOOK_PROFILE.person_key, SALT_COLUMN, "domain_level"
    )
    return join_salted_slices(
        sheets.match(entries.withColumnsRenamed(catalog_aliases)),
        levels,
        WORKBOOK_PROFILE,
    ).select(
        "source_file",
        "row_index",
        "catalog_row",
        *(
            F.col(name).alias(f"{name}_x" if name in catalog_cols else name)
            for name in rating_cols
        ),
        *catalog_aliases.values(),
        F.col("domain_level").alias("n_nivel_expertise"),
    )


def _score_workbook_assessments(counts_df: DataFrame) -> DataFrame:
    return score_assessments(counts_df, WORKBOOK_PROFILE, keep=["part", "row_index"])


def build_behaviour_results(sheets: Sheets, counts_df: DataFrame) -> DataFrame:
    """Return all behaviour ratings plus one computed domain row per assessment that has capability ratings."""
    domain_df = (
        _score_workbook_assessments(counts_df)
        .where("domain_level IS NOT NULL")
        .select(
            *WORKBOOK_PROFILE.assessment_key,
            F.lit(DOMAIN_NAME).alias("competencia"),
            F.col("domain_level").cast("double").alias("n_nivel"),
            "part",
            "row_index",
        )
    )
    return union_by_name(
        [domain_df, sheets.behaviours.withColumn("part", F.lit(_BEHAVIOUR_PART))]
    )


def build_overall_results(counts_df: DataFrame) -> DataFrame:
    """Return one row per assessment with the person's overall level."""
    return _score_workbook_assessments(counts_df).selectExpr(
        *WORKBOOK_PROFILE.assessment_key,
        "overall_level AS n_nivel",
        "part",
        "row_index",
    )


def with_sheet_position(results: DataFrame) -> DataFrame:
    """Replace ``part`` and ``row_index`` with a consecutive, zero-based ``position`` within each file."""
    block = F.struct("part", F.expr(f"row_index div {_ROWS_PER_BLOCK}"))
    numbered_df = with_positions(results, ["source_file"], ["part", "row_index"], block)
    value_cols = [
        name
        for name in results.columns
        if name not in (*WORKBOOK_PROFILE.assessment_key, "part", "row_index")
    ]
    return numbered_df.select(
        "source_file", "position", *ASSESSMENT_NAME_COLUMNS, *value_cols
    )


def explain_people(sheets: Sheets) -> DataFrame:
    """Return one row per file and person with the domain and overall levels and all counters used to compute them."""
    scored_df = pool_counters(
        sum_counters(sheets.tallies(), WORKBOOK_PROFILE.person_key), WORKBOOK_PROFILE
    )
    return scored_df.select(
        *WORKBOOK_PROFILE.person_key,
        *REQUIREMENTS,
        *CAPABILITY_COUNTERS,
        "domain_level",
        *BEHAVIOUR_COUNTERS,
        "overall_level",
    ).fillna(0, list(REQUIREMENTS))


def workbook_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's levels per workbook with the underlying counters, which the result sheets omit."""
    return explain_people(Sheets.open(spark, data_dir))


def domain_level_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's capability ratings with their category and the person's domain level."""
    sheets = Sheets.open(spark, data_dir)
    return build_capability_results(sheets, sheets.capability_tallies())


def behaviour_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's behaviour results, with computed domain rows positioned before the behaviour ratings."""
    sheets = Sheets.open(spark, data_dir)
    return with_sheet_position(
        build_behaviour_results(sheets, sheets.capability_tallies())
    )


def overall_level_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall level of each assessment in each workbook, numbered in order of first appearance."""
    return with_sheet_position(
        build_overall_results(Sheets.open(spark, data_dir).tallies())
    )
