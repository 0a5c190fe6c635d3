"""Detect drift between a load's ratings and the previous period's, as a final check before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import LEVELS
from skillgrade.functions.text import fold
from skillgrade.operators.groups import aggregate
from skillgrade.scoring.staging import ACCEPTED, Staging
from skillgrade.sources.workspace import materialize

COMPARED = "compared"
NEW = "new"
VANISHED = "vanished"
NO_BASELINE = "no_baseline"


def measure_drift(staging: Staging, tolerance: float = 0.1) -> DataFrame:
    """Compare valid capability levels between each accepted load and its baseline, per normalised chapter in either.

    The baseline is the current load of the latest earlier period. A null chapter forms its own group.
    ``status`` indicates whether the chapter is in both loads, in only one, or there is no baseline. ``mean_shift``
    is the change in mean level. ``moved_share`` is the total variation distance: the share of ratings that must
    change level for the distributions to match. It also detects scale changes that preserve the mean.

    A chapter is ``flagged`` if it was added or removed, has valid levels on only one side, or drifted by more
    than ``tolerance`` plus a sampling error margin based on the sample sizes.
    """
    current_loads = staging.standing()
    verdicts = materialize(staging.verdicts(), "verdicts")
    previous_period = current_loads.period_at(
        current_loads.step_of("fk_fecha") - 1
    ).alias("fk_fecha")
    baselines = verdicts.where("standing").selectExpr(
        "fk_fecha", "id_carga AS baseline_load"
    )
    load_pairs = (
        verdicts.where(F.col("verdict") == ACCEPTED)
        .select("id_carga", previous_period)
        .join(baselines, "fk_fecha", "left")
    )
    pair_sides = load_pairs.selectExpr(
        "*", "stack(2, id_carga, true, baseline_load, false) AS (side, is_new)"
    )

    level_counts = {
        f"at_{level}": F.count_if(F.col("n_nivel") == level) for level in LEVELS
    }
    group_keys = [F.col("id_carga").alias("side"), fold("chapter").alias("chapter")]
    distributions = aggregate(staging.capabilities, group_keys, level_counts).join(
        pair_sides, "side"
    )
    histogram = F.array(*level_counts)
    side_histograms = {
        "new": F.max(F.when(F.col("is_new"), histogram)),
        "old": F.max(F.when(~F.col("is_new"), histogram)),
    }
    comparison = aggregate(
        distributions, ["id_carga", "baseline_load", "chapter"], side_histograms
    )

    n_new, n_old = (
        F.coalesce(sum(F.col(side)[level] for level in LEVELS), F.lit(0))
        for side in side_histograms
    )
    share_deltas = [
        F.try_divide(F.col("new")[level], n_new)
        - F.try_divide(F.col("old")[level], n_old)
        for level in LEVELS
    ]
    total_variation = sum(map(F.abs, share_deltas)) / 2
    status = (
        F.when(F.isnull("baseline_load"), NO_BASELINE)
        .when(F.isnull("old"), NEW)
        .when(F.isnull("new"), VANISHED)
        .otherwise(COMPARED)
    )
    sampling_error = F.sqrt(sum(F.try_divide(F.lit(1), n) for n in (n_new, n_old)))
    has_drifted = F.coalesce(
        total_variation > tolerance + sampling_error, n_new + n_old > 0
    )
    return comparison.select(
        "id_carga",
        "baseline_load",
        "chapter",
        status.alias("status"),
        n_new.alias("n_ratings"),
        n_old.alias("n_baseline"),
        sum(level * delta for level, delta in zip(LEVELS, share_deltas)).alias(
            "mean_shift"
        ),
        total_variation.alias("moved_share"),
        (status.isin(NEW, VANISHED) | ((status == COMPARED) & has_drifted)).alias(
            "flagged"
        ),
    )


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift in each load's capability levels since the previous period, per chapter."""
    return measure_drift(Staging.open(spark, data_dir))
