"""Organisation-wide capability reports: skill gaps, team coverage risk and top experts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.functions.levels import COMPETENT, is_valid_level
from skillgrade.functions.text import fold
from skillgrade.operators.groups import repartition_by_row_count, top_per_group
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Standing, open_standing
from skillgrade.scoring.warehouse import KeyedRatings

# The normalised rater role of a person's lead.
LEAD = "lider"

CORE_SKILL_KEY = ("fk_fecha", "fk_chapter", "capacidad")


def get_core_ratings(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return valid ratings of identified people on their role's core capabilities, with normalised capability names."""
    weighted = KeyedRatings.from_staging(
        standing.identified().where(is_valid_level()), catalog
    ).capabilities
    return weighted.where("as_core > 0").withColumn("capacidad", F.col("capacidad_key"))


def best_core_levels(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return each person's highest level on each of their core capabilities, per period and chapter."""
    return (
        get_core_ratings(standing, catalog)
        .groupBy(*CORE_SKILL_KEY, "matricula")
        .agg(F.max("n_nivel").alias("n_nivel"))
    )


def rank_gaps(standing: Standing, catalog: Catalog) -> DataFrame:
    """Rank each chapter's core capabilities by the number of people below competent. Ties share a rank."""
    gaps = (
        best_core_levels(standing, catalog)
        .groupBy(*CORE_SKILL_KEY)
        .agg(
            F.count("*").alias("n_people"),
            F.count_if(F.col("n_nivel") < COMPETENT).alias("n_below"),
            F.avg("n_nivel").alias("mean_level"),
        )
    )
    return gaps.withColumn(
        "gap_rank",
        F.rank().over(
            Window.partitionBy("fk_fecha", "fk_chapter").orderBy(F.desc("n_below"))
        ),
    )


def find_low_coverage_teams(
    standing: Standing, catalog: Catalog, min_members: int = 3
) -> DataFrame:
    """Find core capabilities on which a lead rated at least ``min_members`` people, and at most one as competent."""
    team_key = ("fk_fecha", "lead_id", "capacidad")
    lead_ratings = get_core_ratings(
        standing.where(fold("rol_calificador") == LEAD), catalog
    )
    members = (
        lead_ratings.withColumnRenamed("matricula_calificador", "lead_id")
        .where("lead_id IS NOT NULL")
        .groupBy(*team_key, "matricula")
        .agg((F.max("n_nivel") >= COMPETENT).alias("is_competent"))
    )
    teams = members.groupBy(*team_key).agg(
        F.count("*").alias("n_members"),
        F.count_if("is_competent").alias("n_competent"),
        F.expr("max(if(is_competent, matricula, NULL)) AS sole_expert"),
    )
    return teams.where(
        (F.col("n_members") >= min_members) & (F.col("n_competent") <= 1)
    )


def rank_experts(ratings: DataFrame, top: int = 10) -> DataFrame:
    """Return the top people by mean rating per period and normalised capability, excluding self-ratings."""
    non_self_ratings = ratings.where(
        is_valid_level()
        & (F.col("matricula") != F.col("matricula_calificador"))
        & F.isnotnull("capacidad")
    )
    normalised = non_self_ratings.withColumn("capacidad", fold("capacidad"))
    keys = ["fecha", "capacidad", "matricula"]
    mean_levels = (
        repartition_by_row_count(normalised, keys, ratings.count())
        .groupBy(*keys)
        .agg(F.avg("n_nivel").alias("mean_level"), F.count("*").alias("n_ratings"))
    )
    order_by = [F.desc("mean_level"), F.desc("n_ratings"), "matricula"]
    experts = top_per_group(
        mean_levels, ["fecha", "capacidad"], order_by, top, "expert_rank"
    )
    return experts.select(
        "fecha", "capacidad", "expert_rank", "matricula", "mean_level", "n_ratings"
    )


def capability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chapter's core capabilities by the number of people below level 3, to help plan training."""
    return rank_gaps(*open_standing(spark, data_dir))


def team_coverage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report teams with at most one member competent in a core capability."""
    return find_low_coverage_teams(*open_standing(spark, data_dir))


def top_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten highest-rated people per capability and period, excluding self-ratings."""
    return rank_experts(Standing.open(spark, data_dir).capabilities)
