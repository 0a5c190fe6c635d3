"""Adjust skill levels for rater bias.

A rating is modelled as the global mean plus a per-period person effect plus a rater effect.
The effects are fitted by ridge regression, with ``penalty`` as the L2 regularisation strength.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import is_valid_level
from skillgrade.operators.groups import join_salted, reuse_shuffle, with_group_totals
from skillgrade.operators.joins import union_by_name
from skillgrade.operators.linear import iterate_conjugate_gradient
from skillgrade.scoring.staging import Standing
from skillgrade.sources.workspace import (
    materialize_with_metrics,
    new_output_path,
    save,
    scoped,
)

_PERSON_KEYS = ["fecha", "matricula"]
_RATER_KEY = "matricula_calificador"
_FEW_RATERS_THRESHOLD = 8
_TOLERANCE = 1e-10


@scoped
def adjust_for_raters(
    ratings: DataFrame, effects_path: str, penalty: float = 5.0, accuracy: float = 0.001
) -> DataFrame:
    """Return each person's raw and bias-adjusted mean level per period.

    ``accuracy`` bounds the relative error of every adjusted level. The rater effects are
    written to a new table at ``effects_path``.
    """
    valid_ratings = ratings.where(is_valid_level()).dropna(
        subset=[*_PERSON_KEYS, _RATER_KEY]
    )
    pair_totals = valid_ratings.groupBy(*_PERSON_KEYS, _RATER_KEY).agg(
        F.count("*").alias("n"), F.sum("n_nivel").alias("total")
    )
    person_aggs = {
        "n_raters": F.count("*"),
        "person_n": F.sum("n"),
        "person_total": F.sum("total"),
    }
    pairs, global_metrics = materialize_with_metrics(
        with_group_totals(
            reuse_shuffle(pair_totals), _PERSON_KEYS, person_aggs, [_RATER_KEY]
        ),
        "pairs",
        mean=F.expr("coalesce(try_divide(sum(total), sum(n)), 0D)"),
    )

    # The error in the rater effects bounds the error in every level, so the level nearest to zero sets the tolerance.
    tolerance = accuracy / 4
    for solution, error in iterate_conjugate_gradient(
        *_build_normal_equations(pairs, global_metrics["mean"], penalty)
    ):
        if error > tolerance:
            continue
        effects = solution.where("startswith(unknown, 'r')").selectExpr(
            f"substr(unknown, 2) AS {_RATER_KEY}", "solution AS effect"
        )
        levels, level_metrics = materialize_with_metrics(
            _estimate_levels(pairs, effects, global_metrics["mean"], penalty),
            "levels",
            smallest=F.expr("coalesce(min(abs(adjusted_level)), 0D)"),
        )
        tolerance = max(
            accuracy * (level_metrics["smallest"] - error), error / 100, _TOLERANCE
        )
        if error <= tolerance:
            break
    save(effects, effects_path)
    return levels


def _estimate_levels(
    pairs: DataFrame, effects: DataFrame, mean: float, penalty: float
) -> DataFrame:
    residual_sum = F.sum(F.col("total") - F.col("n") * (mean + F.col("effect")))
    return (
        join_salted(pairs, effects, [_RATER_KEY], _PERSON_KEYS)
        .groupBy(*_PERSON_KEYS)
        .agg(
            F.sum("n").alias("n_ratings"),
            (F.sum("total") / F.sum("n")).alias("raw_mean"),
            (mean + residual_sum / (F.sum("n") + penalty)).alias("adjusted_level"),
        )
    )


def _build_normal_equations(
    pairs: DataFrame, mean: float, penalty: float
) -> tuple[DataFrame, DataFrame]:
    """Build the matrix entries and right-hand side of a linear system whose unknowns include every rater effect.

    People with few raters are eliminated algebraically (Schur complement), which couples their raters directly and
    gives a much smaller system. People with many raters, such as shared ids, remain unknowns. Both cases are exact.
    """
    terms = pairs.withColumns(
        {
            "rater": F.concat(F.lit("r"), _RATER_KEY),
            "person": F.concat_ws("|", F.lit("p"), *_PERSON_KEYS),
            "n": F.col("n").cast("double"),
            "excess": F.col("total") - mean * F.col("n"),
            "person_excess": F.col("person_total") - mean * F.col("person_n"),
            "person_diagonal": F.col("person_n") + penalty,
        }
    )
    has_few_raters = F.col("n_raters") <= _FEW_RATERS_THRESHOLD
    eliminated = terms.where(has_few_raters)
    retained = terms.where(~has_few_raters)
    retained_people = retained.select(
        "person", "person_diagonal", "person_excess"
    ).distinct()
    raters = terms.groupBy("rater").agg((F.sum("n") + penalty).alias("diagonal"))
    rater_pairs = eliminated.join(
        eliminated.selectExpr("person", "rater AS other", "n AS other_n"), "person"
    )
    entries = [
        raters.select("rater", "rater", "diagonal"),
        rater_pairs.selectExpr("rater", "other", "-n * other_n / person_diagonal"),
        retained_people.select("person", "person", "person_diagonal"),
        retained.selectExpr("stack(2, rater, person, n, person, rater, n)"),
    ]
    rhs_correction = F.when(
        has_few_raters, F.expr("n * person_excess / person_diagonal")
    ).otherwise(0.0)
    rhs = [
        terms.select("rater", F.col("excess") - rhs_correction),
        retained_people.select("person", "person_excess"),
    ]
    return (
        union_by_name(part.toDF("unknown", "other", "value") for part in entries),
        union_by_name(part.toDF("unknown", "value") for part in rhs),
    )


def rater_bias_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean capability levels adjusted to be comparable across strict and lenient raters."""
    return adjust_for_raters(
        Standing.open(spark, data_dir).capabilities,
        new_output_path(spark, "rater-effects"),
    )
