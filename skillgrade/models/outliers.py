"""Detect outlier assessments for review before publication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import is_valid_level
from skillgrade.functions.text import fold
from skillgrade.operators.groups import (
    reuse_shuffle,
    with_group_totals,
    with_sorted_positions,
)
from skillgrade.schemas import ASSESSMENT_KEY_COLUMNS, ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Standing, open_standing
from skillgrade.sources.workspace import materialize, materialize_with_metrics, scoped

_GROUP_KEYS = {
    "career": ["matricula"],
    "period": ["fk_fecha", "matricula"],
    "role": ["fk_fecha", "fk_chapter", "rol_key"],
}
_MOMENTS = {"n": "1", "sum": "mean_level", "squares": "mean_level * mean_level"}

# Each baseline is a group of assessments, excluding a subgroup that contains the assessment being scored.
BASELINES = {
    "history": ("career", "period"),
    "rater": ("period", "own"),
    "role": ("role", "own"),
}

# Each baseline's variance is shrunk towards the global variance, weighted as this many additional assessments.
_PRIOR_ASSESSMENTS = 10
_MIN_VARIANCE = 0.01


@scoped
def rank_unusual(
    standing: Standing, catalog: Catalog, flag_threshold: float = 3.0
) -> DataFrame:
    """Rank assessments with valid ratings by descending outlier score within each period.

    An assessment's mean level is compared with up to three baselines: the person's assessments in other periods,
    their other assessments in the same period, and the other assessments for the role. Each deviation is scaled by
    the baseline's standard deviation, so a shared id, which mixes many people, does not dominate the ranking.
    Matching any one baseline is enough to explain an assessment, so ``score`` is the smallest absolute z-score,
    weighted up by the number of baselines and down when there are few ratings.
    """
    assessments = materialize(_mean_levels(standing, catalog), "assessments")
    with_moments = assessments.withColumn("rol_key", fold("rol"))
    for group, keys in _GROUP_KEYS.items():
        totals = {
            f"{group}_{moment}": F.expr(f"sum({term})")
            for moment, term in _MOMENTS.items()
        }
        with_moments = with_group_totals(
            reuse_shuffle(with_moments), keys, totals, ASSESSMENT_KEY_COLUMNS
        )
    with_moments = with_moments.withColumns(
        {f"own_{moment}": F.expr(term) for moment, term in _MOMENTS.items()}
    )

    baseline_stats = (
        column for baseline in BASELINES for column in _compare_to_baseline(baseline)
    )
    deviations, global_variances = materialize_with_metrics(
        with_moments.select(*assessments.columns, *baseline_stats),
        "gaps",
        **{baseline: F.avg(F.col(f"{baseline}_gap") ** 2) for baseline in BASELINES},
    )
    output_columns = (
        *assessments.columns,
        *(f"{baseline}_gap" for baseline in BASELINES),
    )
    scored = deviations.select(
        *output_columns, _score(global_variances).alias("score")
    ).withColumn("flagged", F.col("score") >= flag_threshold)
    ranked = with_sorted_positions(
        scored, ["fk_fecha"], [F.desc("score"), *ASSESSMENT_KEY_COLUMNS]
    )
    return ranked.select(*scored.columns, (F.col("position") + 1).alias("unusual_rank"))


def _mean_levels(standing: Standing, catalog: Catalog) -> DataFrame:
    ratings = (
        standing.identified()
        .ratings()
        .where(is_valid_level())
        .withColumnRenamed("fecha", "fk_fecha")
    )
    totals_by_name = ratings.groupBy("fk_fecha", *ASSESSMENT_NAME_COLUMNS).agg(
        F.count("*").alias("n"), F.sum("n_nivel").alias("total")
    )
    return (
        catalog.with_keys(totals_by_name, "chapter")
        .groupBy("fk_fecha", *ASSESSMENT_KEY_COLUMNS)
        .agg(
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("mean_level"),
        )
    )


def _compare_to_baseline(baseline: str) -> list[Column]:
    """Return the deviation from the baseline mean (null if empty), and the baseline's size and centred sum of squares."""
    group, excluded = BASELINES[baseline]
    size, total, sum_squares = (
        F.col(f"{group}_{moment}") - F.col(f"{excluded}_{moment}")
        for moment in _MOMENTS
    )
    mean = F.try_divide(total, size)
    return [
        (F.col("mean_level") - mean).alias(f"{baseline}_gap"),
        size.alias(f"{baseline}_size"),
        F.greatest(sum_squares - total * mean, F.lit(0.0)).alias(f"{baseline}_scatter"),
    ]


def _score(global_variances: dict[str, float | None]) -> Column:
    z_scores = []
    for baseline in BASELINES:
        prior = _PRIOR_ASSESSMENTS * max(
            global_variances[baseline] or 0.0, _MIN_VARIANCE
        )
        variance = (prior + F.col(f"{baseline}_scatter")) / (
            _PRIOR_ASSESSMENTS + F.col(f"{baseline}_size") - 1
        )
        z_scores.append(F.abs(f"{baseline}_gap") / F.sqrt(variance))
    n_baselines = sum(
        F.isnotnull(f"{baseline}_gap").cast("int") for baseline in BASELINES
    )
    reliability = F.col("n_ratings") / (F.col("n_ratings") + 1)
    return F.round(
        F.coalesce(F.least(*z_scores) * F.sqrt(n_baselines * reliability), F.lit(0.0)),
        6,
    )


def unusual_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assessments by their deviation from all of the history, rater and role baselines."""
    return rank_unusual(*open_standing(spark, data_dir))
