"""Per-person development reports: feedback, next-level gaps, role fit and mentor matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.ladders import (
    REQUIREMENTS,
    capability_counts,
    build_domain_thresholds,
    highest_level_met,
)
from skillgrade.functions.levels import COMPETENT, LEVELS, is_valid_level
from skillgrade.functions.text import fold
from skillgrade.operators.groups import (
    aggregate,
    repartition_by_row_count,
    top_per_group,
    with_sorted_positions,
)
from skillgrade.reports.skills import CORE_SKILL_KEY, LEAD, best_core_levels
from skillgrade.schemas import ASSESSMENT_KEY_COLUMNS
from skillgrade.scoring.catalog import ROLE_KEY, Catalog
from skillgrade.scoring.staging import Staging, Standing, open_standing
from skillgrade.scoring.warehouse import KeyedRatings

# Maps each dedicated feedback matrix column to its normalised rater role.
RATER_COLUMNS = {
    "lead_level": LEAD,
    "self_level": "autoevaluacion",
    "peer_level": "par",
}


def compare_rater_kinds(staging: Staging) -> DataFrame:
    """Return each person's mean level per item, pivoted by rater role, with the self-minus-lead gap."""
    ratings = (
        staging.identified().ratings().where(is_valid_level() & F.isnotnull("item"))
    )
    normalised = ratings.withColumns(
        {"item": fold("item"), "rater": F.coalesce(fold("rol_calificador"), F.lit(""))}
    )
    role_conditions = {
        name: F.col("rater") == role for name, role in RATER_COLUMNS.items()
    }
    role_conditions["other_level"] = ~F.col("rater").isin(*RATER_COLUMNS.values())
    mean_exprs = {
        name: F.avg(F.when(condition, F.col("n_nivel")))
        for name, condition in role_conditions.items()
    }
    keys = ["fecha", "matricula", "kind", "item"]
    repartitioned = repartition_by_row_count(
        normalised, keys, staging.ratings().count()
    )
    matrix = aggregate(repartitioned, keys, {"n_ratings": F.count("*"), **mean_exprs})
    return matrix.withColumn("self_gap", F.col("self_level") - F.col("lead_level"))


def find_level_gaps(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return one row per unmet threshold of the next domain level, for each assessment in a catalogued role."""
    target_level = F.col("domain_level") + 1

    def to_structs(thresholds: dict) -> list:
        return [
            F.struct(
                F.lit(counter).alias("counter"),
                F.col(counter).alias("n_have"),
                F.ceil(minimum).alias("n_need"),
            )
            for counter, minimum in thresholds.items()
        ]

    target_thresholds = F.coalesce(
        *(
            F.when(target_level == level, F.array(*to_structs(thresholds)))
            for level, thresholds in build_domain_thresholds().items()
        )
    )
    scores = KeyedRatings.from_staging(standing.identified(), catalog).domain_scores()
    exploded = scores.select(
        "fk_fecha",
        *ASSESSMENT_KEY_COLUMNS,
        target_level.alias("target_level"),
        F.inline(target_thresholds),
    )
    return exploded.withColumn("n_missing", F.col("n_need") - F.col("n_have")).where(
        "n_missing > 0"
    )


def rank_roles(standing: Standing, catalog: Catalog, top: int = 3) -> DataFrame:
    """Return each person's top roles, ranked by the domain level their latest capability ratings would earn.

    Level 1 requires at least one core capability, so people are joined to roles on capability and are
    never paired with a role for which they have no matching capability.
    """
    # Encode period and level as one sortable number so that Spark can use a hash aggregate.
    max_period_level = F.max(
        F.col("fecha").cast("bigint") * len(LEVELS) + F.col("n_nivel")
    )
    latest_levels = (
        standing.identified()
        .capabilities.where(is_valid_level())
        .groupBy("matricula", catalog.key("capacidad").alias("capacidad_key"))
        .agg(F.pmod(max_period_level, F.lit(len(LEVELS))).alias("capability_level"))
    )
    role_capabilities = catalog.weights.join(
        catalog.lookup(catalog.requirements), list(ROLE_KEY)
    )
    role_capabilities = role_capabilities.where(
        "n_cores > 0 AND as_core + as_complementary > 0"
    )
    # A person has at most one row per capability. Repartition before the join to avoid shuffling its larger output.
    matched = (
        latest_levels.where("capability_level >= 2")
        .repartition("matricula")
        .join(catalog.lookup(role_capabilities), "capacidad_key")
    )
    role_counts = aggregate(
        matched, ["matricula", *ROLE_KEY, *REQUIREMENTS], capability_counts()
    )
    role_fits = role_counts.withColumn(
        "fit_level", highest_level_met(build_domain_thresholds())
    ).where("fit_level > 0")
    top_roles = top_per_group(
        role_fits, ["matricula"], [F.desc("fit_level"), *ROLE_KEY], top, "fit_rank"
    )
    return top_roles.selectExpr(
        "matricula", "fit_rank", "chapter_key AS chapter", "rol_key AS rol", "fit_level"
    )


def assign_mentors(
    standing: Standing, catalog: Catalog, capacity: int = 3
) -> DataFrame:
    """Match people below competent on a core capability to mentors above competent in the same chapter.

    Learners are sorted by ascending level and mentors by descending level, and each mentor is assigned
    the next ``capacity`` learners. Joining on position avoids a cross join of learners and mentors.
    """
    is_mentor = F.col("n_nivel") > COMPETENT
    people = best_core_levels(standing, catalog).where(F.col("n_nivel") != COMPETENT)
    candidates = people.withColumns(
        {
            "is_mentor": is_mentor,
            "urgency": F.when(is_mentor, -1).otherwise(1) * F.col("n_nivel"),
        }
    )
    ranked = with_sorted_positions(
        candidates, [*CORE_SKILL_KEY, "is_mentor"], ["urgency", "matricula"]
    )
    mentors = ranked.where("is_mentor").selectExpr(
        *CORE_SKILL_KEY, "position AS desk", "matricula AS mentor"
    )
    learners = ranked.where("NOT is_mentor").withColumn(
        "desk", F.expr(f"position div {capacity}")
    )
    return learners.join(mentors, [*CORE_SKILL_KEY, "desk"], "left").selectExpr(
        *CORE_SKILL_KEY,
        "matricula",
        "n_nivel",
        "mentor IS NOT NULL AS matched",
        "mentor",
    )


def feedback_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's ratings pivoted by rater role, with the gap between self and lead ratings."""
    return compare_rater_kinds(Standing.open(spark, data_dir))


def next_level_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many more ratings, by capability type and level, each person needs for the next domain level."""
    return find_level_gaps(*open_standing(spark, data_dir))


def role_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three catalogued roles that best match each person's rated capabilities."""
    return rank_roles(*open_standing(spark, data_dir))


def mentor_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report people below competent on a core capability, each with a mentor if one has capacity."""
    return assign_mentors(*open_standing(spark, data_dir))
