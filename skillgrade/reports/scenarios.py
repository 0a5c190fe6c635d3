"""What-if reports that rescore ratings under alternative thresholds, catalogs, pooling or scoring profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.ladders import (
    CAPABILITY_COUNTERS,
    REQUIREMENTS,
    build_domain_thresholds,
    highest_level_met,
)
from skillgrade.operators.groups import reuse_shuffle, with_group_totals
from skillgrade.operators.joins import join_null_safe
from skillgrade.reports.levels import get_published_levels
from skillgrade.schemas import ASSESSMENT_KEY_COLUMNS, ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.pooling import (
    sum_counters,
    pool_counters,
    score_people,
    get_domain_level_key,
)
from skillgrade.scoring.profiles import WAREHOUSE_PROFILE, WORKBOOK_PROFILE
from skillgrade.scoring.staging import Standing, open_standing
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.scoring.workbook import Sheets

_ASSESSMENT_KEY = ["fk_fecha", *ASSESSMENT_KEY_COLUMNS]


def sweep_thresholds(
    standing: Standing,
    catalog: Catalog,
    shares_pct: Sequence[int] = (25, 50, 75, 100),
    min_counts: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count assessments per period and domain level for each combination of the two threshold parameters.

    Assessments with identical requirements and counters always score the same, so each distinct case is scored once.
    """
    tallies = KeyedRatings.from_staging(standing, catalog).capability_tallies()
    pooled = pool_counters(
        sum_counters(tallies, get_domain_level_key(WAREHOUSE_PROFILE)),
        WAREHOUSE_PROFILE,
    )
    distinct_cases = pooled.groupBy(
        "fk_fecha", "domain_level", *REQUIREMENTS, *CAPABILITY_COUNTERS
    ).agg(F.sum("n_domain_rows").alias("n"))
    rescored = (
        distinct_cases.withColumn("share_pct", F.explode(F.lit(list(shares_pct))))
        .withColumn("min_count", F.explode(F.lit(list(min_counts))))
        .withColumn(
            "n_nivel",
            highest_level_met(
                build_domain_thresholds(F.expr("share_pct * 0.01"), F.col("min_count"))
            ),
        )
    )
    return rescored.groupBy("share_pct", "min_count", "fk_fecha", "n_nivel").agg(
        F.sum("n").alias("n_assessments"),
        F.expr("sum(if(domain_level < n_nivel, n, 0)) AS n_raised"),
        F.expr("sum(if(domain_level > n_nivel, n, 0)) AS n_lowered"),
    )


def score_as_of(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return each assessment's domain level under the current catalog and the catalog as of its period."""
    current_scores, as_of_scores = (
        KeyedRatings.from_staging(standing, catalog_version)
        .domain_scores()
        .selectExpr(*_ASSESSMENT_KEY, f"domain_level AS {name}")
        for name, catalog_version in (
            ("current_level", catalog),
            ("as_of_level", catalog.as_of(standing.periods)),
        )
    )
    return join_null_safe(current_scores, as_of_scores, _ASSESSMENT_KEY)


def score_per_rater(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return each assessment's pooled and single-rater domain levels, for people with multiple raters."""
    tallies = reuse_shuffle(
        KeyedRatings.from_staging(standing.identified(), catalog).capability_tallies()
    )
    person_key = ["fk_fecha", "matricula"]
    rater_key = ["matricula_calificador"]
    rater_counts = reuse_shuffle(
        sum_counters(
            tallies.drop(*REQUIREMENTS, "n_domain_rows"), person_key + rater_key
        )
    )
    agg_exprs = {f"pooled_{name}": F.sum(name) for name in CAPABILITY_COUNTERS} | {
        "n_raters": F.count("*")
    }
    with_person_totals = with_group_totals(
        rater_counts, person_key, agg_exprs, rater_key
    ).where("n_raters > 1")
    pooled_counters = {name: F.col(f"pooled_{name}") for name in CAPABILITY_COUNTERS}
    return join_null_safe(
        tallies.select(*_ASSESSMENT_KEY, *REQUIREMENTS),
        with_person_totals,
        person_key + rater_key,
    ).select(
        *_ASSESSMENT_KEY,
        "n_raters",
        highest_level_met(build_domain_thresholds(), counters=pooled_counters).alias(
            "pooled_level"
        ),
        highest_level_met(build_domain_thresholds()).alias("solo_level"),
    )


def compare_scoring_profiles(standing: Standing, catalog: Catalog) -> DataFrame:
    """Each person's levels by the warehouse rules, and by the workbook rules with a period as one file."""
    identified = standing.identified()
    sheet_exprs = (
        "fecha AS source_file",
        "0L AS row_index",
        *ASSESSMENT_NAME_COLUMNS,
        "n_nivel",
    )
    sheets = Sheets(
        identified.capabilities.selectExpr(*sheet_exprs, "capacidad"),
        identified.behaviours.selectExpr(*sheet_exprs, "comportamiento AS competencia"),
        catalog.entries.selectExpr(
            "rol",
            "chapter",
            "capacidad",
            "upper(rtrim(tipo_capacidad)) AS subcategoria_capacidad",
        ),
        catalog.is_small,
    )
    workbook_levels = score_people(sheets.evidence(), WORKBOOK_PROFILE).selectExpr(
        "source_file AS fk_fecha",
        "matricula",
        "domain_level AS workbook_domain",
        "overall_level AS workbook_overall",
    )
    return (
        get_published_levels(standing, catalog)
        .join(workbook_levels, ["fk_fecha", "matricula"])
        .selectExpr(
            "fk_fecha",
            "matricula",
            "domain_level AS warehouse_domain",
            "workbook_domain",
            "overall_level AS warehouse_overall",
            "workbook_overall",
            "domain_level <=> workbook_domain AND overall_level <=> workbook_overall AS agree",
        )
    )


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how domain levels would change under twelve combinations of looser and stricter thresholds."""
    return sweep_thresholds(*open_standing(spark, data_dir))


def catalog_as_of_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare domain levels under the point-in-time catalog and the current catalog."""
    return score_as_of(*open_standing(spark, data_dir))


def rater_pooling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much pooling multiple raters raises a domain level over each single-rater level."""
    return score_per_rater(*open_standing(spark, data_dir))


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For whom the warehouse rules and the workbook rules disagree on the same ratings."""
    return compare_scoring_profiles(*open_standing(spark, data_dir))
