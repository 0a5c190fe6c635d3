"""Reconcile stored facts row by row with those derived from the staging history, and repair mismatched periods."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgrade.operators.groups import repartition_by_row_count
from skillgrade.operators.joins import union_by_name
from skillgrade.plans.loader import Loader
from skillgrade.scoring.staging import LoadValidationResult
from skillgrade.scoring.warehouse import KeyedRatings, build_domain_rows, to_result_rows
from skillgrade.session import run_concurrently
from skillgrade.sources.facts import BEHAVIOUR, CAPABILITY, LOAD, OVERALL, PeriodChange
from skillgrade.sources.workspace import materialize, save, scoped


def find_row_differences(
    stored_df: DataFrame, expected_df: DataFrame, n_expected: int | None = None
) -> DataFrame:
    """Return each distinct row whose count differs between the inputs, with ``n_surplus`` and ``n_missing`` counts.

    The comparison is null-safe and uses all columns of ``stored_df``. The partition count depends on the row count,
    so ``expected_df`` is counted first unless ``n_expected`` provides an estimate.
    """
    signed_df = stored_df.withColumn("sign", F.lit(1)).union(
        expected_df.select(*stored_df.columns, F.lit(-1))
    )
    n_rows = stored_df.count() + (
        expected_df.count() if n_expected is None else n_expected
    )
    repartitioned_df = repartition_by_row_count(signed_df, stored_df.columns, n_rows)
    diff_df = (
        repartitioned_df.groupBy(*stored_df.columns)
        .agg(F.sum("sign").alias("balance"))
        .where("balance != 0")
    )
    count_exprs = (
        "greatest(balance, 0) AS n_surplus",
        "greatest(-balance, 0) AS n_missing",
    )
    return diff_df.selectExpr(*stored_df.columns, *count_exprs)


@scoped
def reconcile_facts(loader: Loader, report_dir: str, repair: bool = True) -> DataFrame:
    """Compare the loader's fact tables with what a backfill would produce, and repair each period that differs.

    Nothing is assumed about the origin of the stored rows. Before any repair, each table's ``find_row_differences``
    output is written to ``<report_dir>/<fact>``, which must not exist. A period that differs in any table is then
    republished in all three, or withdrawn if it has no accepted load. Other periods are left untouched. If ``repair``
    is false, no period is modified.

    Returns one row per fact table and period, with the stored, expected, surplus and missing row counts, the number
    of distinct people in the unmatched rows, whether the period was repaired, and the final row count.
    """
    store = loader.store
    current_loads = [
        LoadValidationResult(*row)
        for row in loader.staging.verdicts().where("standing").collect()
    ]
    ratings = KeyedRatings.from_staging(
        loader.staging.only(load.id_carga for load in current_loads), loader.catalog
    )
    scores_df = materialize(ratings.scores(), "scores")
    expected_dfs = {
        CAPABILITY: ratings.capability_rows(),
        BEHAVIOUR: ratings.behaviour_rows().unionByName(build_domain_rows(scores_df)),
        OVERALL: to_result_rows(scores_df, "overall_level"),
    }
    n_scores = scores_df.count()
    estimated_counts = {
        CAPABILITY: sum(load.n_capability_rows for load in current_loads),
        BEHAVIOUR: sum(load.n_behaviour_rows for load in current_loads) + n_scores,
        OVERALL: n_scores,
    }

    def write_diff_report(fact: str) -> DataFrame:
        diff_df = save(
            find_row_differences(
                store.read(fact), expected_dfs[fact], estimated_counts[fact]
            ),
            f"{report_dir}/{fact}",
        )
        return diff_df.withColumn("fact", F.lit(fact))

    before_df = materialize(store.census("rows_before"), "census")
    unmatched_df = union_by_name(
        run_concurrently(
            store.spark, *(partial(write_diff_report, fact) for fact in expected_dfs)
        )
    )
    periods_to_repair = (
        {period for (period,) in unmatched_df.select("fk_fecha").distinct().collect()}
        if repair
        else set()
    )
    reloads = [
        PeriodChange(LOAD, load.fk_fecha, load.id_carga)
        for load in current_loads
        if load.fk_fecha in periods_to_repair
    ]
    loader.publish(
        reloads,
        scores_df.where(
            F.col("id_carga").isin([change.id_carga for change in reloads])
        ),
    )
    store.withdraw(
        periods_to_repair.difference(load.fk_fecha for load in current_loads)
    )

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    period = F.col("fk_fecha")
    is_repaired = F.when(period.isNull(), None in periods_to_repair).otherwise(
        period.isin(list(periods_to_repair - {None}))
    )
    return (
        union_by_name([before_df, unmatched_df, store.census("rows_after")])
        .groupBy("fact", "fk_fecha")
        .agg(
            sum_or_zero("rows_before").alias("rows_before"),
            (
                sum_or_zero("rows_before")
                - sum_or_zero("n_surplus")
                + sum_or_zero("n_missing")
            ).alias("rows_expected"),
            sum_or_zero("n_surplus").alias("n_surplus"),
            sum_or_zero("n_missing").alias("n_missing"),
            F.count_distinct("matricula").alias("n_people"),
            is_repaired.alias("repaired"),
            sum_or_zero("rows_after").alias("rows_after"),
        )
    )
