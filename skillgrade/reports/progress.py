"""Reports on how people's overall levels change across the periods in ``Standing``.

Each person has one row per period here, so per-person window partitions are bounded by the number of periods.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.functions.levels import COMPETENT
from skillgrade.reports.levels import get_published_levels
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Standing, open_standing


def _build_level_history(standing: Standing, catalog: Catalog) -> DataFrame:
    return get_published_levels(standing, catalog).select(
        "matricula", standing.step_of("fk_fecha").alias("step"), "overall_level"
    )


def count_transitions(standing: Standing, catalog: Catalog) -> DataFrame:
    """Count people per state transition between consecutive periods. A state is a level, unscored or absent."""
    states = _build_level_history(standing, catalog).withColumn(
        "state", F.expr("coalesce(string(overall_level), 'unscored')")
    )
    stacked_states = states.selectExpr(
        "matricula",
        "stack(2, step, state, NULL, step - 1, NULL, state) AS (step, from_state, to_state)",
    )
    transitions = (
        stacked_states.where(F.col("step").between(0, len(standing.periods) - 2))
        .groupBy("step", "matricula")
        .agg(
            *(
                F.coalesce(F.max(name), F.lit("absent")).alias(name)
                for name in ("from_state", "to_state")
            )
        )
    )
    return (
        transitions.groupBy("step", "from_state", "to_state")
        .count()
        .select(
            standing.period_at(F.col("step")).alias("from_fecha"),
            standing.period_at(F.col("step") + 1).alias("to_fecha"),
            "from_state",
            "to_state",
            F.col("count").alias("n_people"),
            (
                F.col("count")
                / F.sum("count").over(Window.partitionBy("step", "from_state"))
            ).alias("share"),
        )
    )


def find_spells(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return each person's runs of consecutive periods at one level. ``valid_to`` is exclusive, or null if current."""
    person_window = Window.partitionBy("matricula")
    # Gaps and islands: step and row number increase together within a run, so their difference is constant.
    run_id = F.col("step") - F.row_number().over(
        Window.partitionBy("matricula", "overall_level").orderBy("step")
    )
    runs = (
        _build_level_history(standing, catalog)
        .repartition("matricula")
        .withColumn("run", run_id)
        .groupBy("matricula", "overall_level", "run")
        .agg(
            F.min("step").alias("first"),
            F.max("step").alias("last"),
            F.count("*").alias("n_periods"),
        )
    )
    return runs.select(
        "matricula",
        standing.period_at(F.col("first")).alias("valid_from"),
        standing.period_at(F.col("last") + 1).alias("valid_to"),
        "overall_level",
        F.lag("overall_level")
        .over(person_window.orderBy("first"))
        .alias("previous_level"),
        "n_periods",
    )


def estimate_time_to_level(
    standing: Standing, catalog: Catalog, target_level: int = COMPETENT
) -> DataFrame:
    """Estimate Kaplan-Meier curves of the share of people still below ``target_level``, by starting level.

    People who leave or have not yet reached the target are right-censored at their last period.
    """
    reached_at = F.min(F.when(F.col("overall_level") >= target_level, F.col("step")))
    durations = (
        _build_level_history(standing, catalog)
        .groupBy("matricula")
        .agg(
            F.min_by("overall_level", "step").alias("start_level"),
            (F.coalesce(reached_at, F.max("step")) - F.min("step")).alias("duration"),
            reached_at.isNotNull().alias("reached"),
        )
    )
    at_risk = durations.where(
        (F.col("start_level") < target_level) & (F.col("duration") > 0)
    )
    cohorts = at_risk.groupBy("start_level", "duration", "reached").count()
    risk_table = (
        cohorts.selectExpr("*", "explode(sequence(1, duration)) AS step")
        .groupBy("start_level", "step")
        .agg(
            F.sum("count").alias("n_at_risk"),
            F.expr("sum(if(reached AND step = duration, count, 0)) AS n_reached"),
        )
    )
    cumulative_window = Window.partitionBy("start_level").orderBy("step")
    return risk_table.withColumn(
        "still_below",
        F.product(1 - F.col("n_reached") / F.col("n_at_risk")).over(cumulative_window),
    )


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overall level transitions between consecutive periods, including joiners and leavers."""
    return count_transitions(*open_standing(spark, data_dir))


def level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each person's overall level history as validity intervals."""
    return find_spells(*open_standing(spark, data_dir))


def time_to_competent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many periods people take to reach overall level 3."""
    return estimate_time_to_level(*open_standing(spark, data_dir))
