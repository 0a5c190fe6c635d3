"""Per-period level reports: person levels, distributions, bottlenecks and audit samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import COMPETENT, DOMAIN_KEY, LEVELS
from skillgrade.functions.text import fold
from skillgrade.operators.groups import reuse_shuffle, with_positions
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.pooling import (
    sum_counters,
    aggregate_per_person,
    pool_counters,
    get_domain_level_key,
)
from skillgrade.scoring.profiles import WAREHOUSE_PROFILE
from skillgrade.scoring.staging import Standing, open_standing
from skillgrade.scoring.warehouse import KeyedRatings


def get_published_levels(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return one row per period and identified person, with ``domain_level`` and ``overall_level``."""
    return KeyedRatings.from_staging(standing.identified(), catalog).people()


def summarise_people(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return the same levels as ``get_published_levels``, with assessment and rater counts for each row."""
    tallies = reuse_shuffle(
        KeyedRatings.from_staging(standing.identified(), catalog).tallies()
    )
    levels = aggregate_per_person(
        pool_counters(
            sum_counters(tallies, get_domain_level_key(WAREHOUSE_PROFILE)),
            WAREHOUSE_PROFILE,
        ),
        WAREHOUSE_PROFILE,
    )
    person_counts = tallies.groupBy(*WAREHOUSE_PROFILE.person_key).agg(
        F.count("*").alias("n_assessments"),
        F.count_distinct("matricula_calificador").alias("n_raters"),
    )
    return levels.join(person_counts, WAREHOUSE_PROFILE.person_key).select(
        "fk_fecha",
        "matricula",
        "id_carga",
        "domain_level",
        "overall_level",
        "n_assessments",
        "n_raters",
    )


def count_by_level(standing: Standing, catalog: Catalog) -> DataFrame:
    """Count distinct people per overall level at the role, chapter and period grains."""
    scores = (
        KeyedRatings.from_staging(standing.identified(), catalog)
        .scores()
        .withColumn("rol", fold("rol"))
    )
    grains = "stack(3, 'role', fk_chapter, rol, 'chapter', fk_chapter, NULL, 'period', NULL, NULL)"
    memberships = scores.selectExpr(
        f"{grains} AS (grain, fk_chapter, rol)",
        "fk_fecha",
        "matricula",
        "overall_level",
    ).distinct()
    level = F.col("overall_level")
    return memberships.groupBy("grain", "fk_fecha", "fk_chapter", "rol").agg(
        F.count("*").alias("n_people"),
        *(F.count_if(level == value).alias(f"n_level_{value}") for value in LEVELS),
        F.count_if(level.isNull()).alias("n_unscored"),
        (F.count_if(level >= COMPETENT) / F.count("*")).alias("competent_share"),
    )


def count_blockers(standing: Standing, catalog: Catalog) -> DataFrame:
    """Count people whose overall level is capped below competent by each behaviour or by the domain level.

    Below competent, the overall level is the minimum of its inputs, so blockers are those equal to it.
    """
    ratings = KeyedRatings.from_staging(standing.identified(), catalog)
    # The collected set is bounded: at most three entries per behaviour key for each person.
    low_ratings = (
        ratings.behaviours.where(F.col("n_nivel").between(0, COMPETENT - 1))
        .groupBy(*WAREHOUSE_PROFILE.person_key)
        .agg(
            F.collect_set(F.struct("fk_comportamiento", "n_nivel")).alias("weak_spots")
        )
    )
    below_competent = (
        ratings.people()
        .where(F.col("overall_level") < COMPETENT)
        .join(low_ratings, WAREHOUSE_PROFILE.person_key, "left")
    )
    blockers = F.array_union(
        F.expr(
            "coalesce(filter(weak_spots, spot -> spot.n_nivel = overall_level).fk_comportamiento, array())"
        ),
        F.expr(
            f"if(lowest_domain_level = overall_level, array({DOMAIN_KEY}L), array())"
        ),
    )
    exploded = below_competent.withColumn("blockers", blockers).withColumn(
        "fk_comportamiento", F.explode("blockers")
    )
    return exploded.groupBy("fk_fecha", "overall_level", "fk_comportamiento").agg(
        F.count("*").alias("n_blocked"),
        F.count_if(F.size("blockers") == 1).alias("n_sole"),
    )


def draw_stratified_sample(
    people: DataFrame, percent: int = 2, min_per_stratum: int = 3
) -> DataFrame:
    """Return a sample stratified by period and overall level, with weights that sum to each stratum's size.

    People are selected in the order of a hash of their period and id, so the sample is deterministic.
    """
    hashed = people.select("fk_fecha", "matricula", "overall_level").withColumn(
        "digest", F.sha2(F.concat_ws("|", "fk_fecha", "matricula"), 256)
    )
    ranked = with_positions(
        hashed, ["fk_fecha", "overall_level"], ["digest"], F.substring("digest", 1, 3)
    )
    sample_size = F.expr(
        f"least(group_size, greatest({min_per_stratum}, (group_size * {percent} + 99) div 100))"
    )
    return ranked.where(F.col("position") < sample_size).select(
        "fk_fecha",
        "matricula",
        "overall_level",
        F.col("group_size").alias("n_stratum"),
        (F.col("group_size") / sample_size).alias("weight"),
    )


def person_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one domain level and one overall level per person and period."""
    return summarise_people(*open_standing(spark, data_dir))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headcount at each overall level by period, chapter and role, with subtotals."""
    return count_by_level(*open_standing(spark, data_dir))


def overall_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many people each behaviour, or the domain level, keeps below overall level 3."""
    return count_blockers(*open_standing(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two percent of each period and overall level for manual review, at least three people if available."""
    return draw_stratified_sample(get_published_levels(*open_standing(spark, data_dir)))
