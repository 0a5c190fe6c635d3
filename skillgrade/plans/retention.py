"""Retain only the latest periods of the fact tables, and verify that older periods are purged from storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.operators.joins import union_by_name
from skillgrade.plans.loader import Loader
from skillgrade.scoring.staging import ACCEPTED
from skillgrade.sources.facts import LOAD, PeriodChange, CopiesRemain, FactStore
from skillgrade.sources.workspace import materialize, scoped


def retain_latest_periods(store: FactStore, n_periods: int) -> list[int]:
    """Withdraw all but the latest ``n_periods`` periods from the three fact tables, and return the retained periods.

    Withdrawn and superseded rows written by this run are purged from storage. A job never deletes another job's
    output, so directories left by earlier runs are reported in an ``CopiesRemain``. Remove them and rerun:
    the operation is idempotent, and succeeds once storage holds only active rows.
    """
    if n_periods < 1:
        raise ValueError("at least one period must be kept")
    periods = store.periods()
    store.withdraw(periods[:-n_periods])
    if unpurged_dirs := store.expire():
        raise CopiesRemain(unpurged_dirs)
    return periods[-n_periods:]


def count_stored_rows(store: FactStore, count_column: str) -> DataFrame:
    """Count the physically stored rows, active or not, per fact table and period, as ``count_column``."""
    stored_df = union_by_name(
        table.read_stored().withColumn("fact", F.lit(fact))
        for fact, table in store.tables.items()
    )
    return stored_df.groupBy("fact", "fk_fecha").agg(F.count("*").alias(count_column))


@scoped
def warehouse_retention(
    spark: SparkSession, data_dir: str, n_periods: int = 6
) -> DataFrame:
    """Publish each period's first load and then its latest reload, apply retention, and report stored row counts."""
    loader = Loader.open(spark, data_dir)
    accepted_df = loader.staging.verdicts().where(F.col("verdict") == ACCEPTED)
    load_ranges = (
        accepted_df.groupBy("fk_fecha")
        .agg(F.min("id_carga"), F.max("id_carga"))
        .collect()
    )
    loader.publish(
        [PeriodChange(LOAD, period, first_id) for period, first_id, _ in load_ranges]
    )
    loader.publish(
        [
            PeriodChange(LOAD, period, last_id)
            for period, first_id, last_id in load_ranges
            if last_id != first_id
        ]
    )

    published_df = materialize(
        count_stored_rows(loader.store, "rows_published"), "census"
    )
    retained_periods = retain_latest_periods(loader.store, n_periods)
    report_df = published_df.select(
        "fact",
        "fk_fecha",
        F.col("fk_fecha").isin(retained_periods).alias("kept"),
        "rows_published",
    )
    for counts_df in (
        loader.store.census("rows_in_force"),
        count_stored_rows(loader.store, "rows_stored"),
    ):
        report_df = report_df.join(counts_df, ["fact", "fk_fecha"], "left")
    return report_df.fillna(0)
