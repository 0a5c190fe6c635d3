"""Rater leniency and inter-rater agreement on units with multiple raters.

A *unit* is one person's capability in one period. Each rater contributes one value, their highest rating.
Both reports use per-unit sums, which avoids a pairwise self-join of raters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import is_valid_level
from skillgrade.functions.text import fold
from skillgrade.operators.groups import aggregate, reuse_shuffle, with_group_totals
from skillgrade.scoring.staging import Standing

_UNIT_KEY = ("fecha", "matricula", "capacidad")
_RATER_COLUMN = "matricula_calificador"


def _values(ratings: DataFrame) -> DataFrame:
    valid_ratings = ratings.where(is_valid_level()).dropna(
        subset=["matricula", _RATER_COLUMN, "capacidad"]
    )
    return (
        valid_ratings.withColumn("capacidad", fold("capacidad"))
        .groupBy(*_UNIT_KEY, _RATER_COLUMN)
        .agg(F.max("n_nivel").alias("value"))
    )


def measure_leniency(ratings: DataFrame) -> DataFrame:
    """Compare each rater's mean with other raters' on the same units, and count units rated higher or lower."""
    agg_exprs = {"n_values": F.count("*"), "total": F.sum("value")}
    with_unit_totals = with_group_totals(
        reuse_shuffle(_values(ratings)), _UNIT_KEY, agg_exprs, [_RATER_COLUMN]
    ).where("n_values > 1")
    return with_unit_totals.groupBy(_RATER_COLUMN).agg(
        F.count("*").alias("n_units"),
        F.avg("value").alias("own_mean"),
        F.expr("avg((total - value) / (n_values - 1)) AS others_mean"),
        F.expr("count_if(value * n_values > total) AS n_above"),
        F.expr("count_if(value * n_values < total) AS n_below"),
    )


def _disagreement(n_values: Column, total: Column, sum_squares: Column) -> Column:
    """Return the sum of squared differences over all ordered pairs of values, divided by ``n_values - 1``."""
    count, total, sum_squares = (
        column.cast("decimal(18, 0)") for column in (n_values, total, sum_squares)
    )
    return 2 * (count * sum_squares - total * total).cast("double") / (n_values - 1)


def measure_agreement(ratings: DataFrame) -> DataFrame:
    """Compute interval-scale Krippendorff's alpha for each capability: 1 is full agreement and 0 is chance."""
    agg_exprs = {
        "n": F.count("*"),
        "total": F.sum("value"),
        "squares": F.expr("sum(value * value)"),
    }
    unit_stats = aggregate(_values(ratings), _UNIT_KEY, agg_exprs).where("n > 1")
    capability_stats = unit_stats.groupBy("capacidad").agg(
        F.count("*").alias("n_units"),
        F.sum("n").alias("n_values"),
        (F.sum(_disagreement(*map(F.col, agg_exprs))) / F.sum("n")).alias("observed"),
        (_disagreement(*map(F.sum, agg_exprs)) / F.sum("n")).alias("expected"),
    )
    return capability_stats.withColumn(
        "alpha", F.round(1 - F.try_divide("observed", "expected"), 9)
    )


def rater_leniency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rater's ratings with those of other raters for the same person and capability."""
    return measure_leniency(Standing.open(spark, data_dir).capabilities)


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chance-corrected inter-rater agreement for each capability."""
    return measure_agreement(Standing.open(spark, data_dir).capabilities)
