"""Erase people from the staging and fact tables without changing anyone else's level."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.text import fold
from skillgrade.operators.groups import join_salted
from skillgrade.operators.joins import fits_broadcast, join_null_safe, union_by_name
from skillgrade.plans.loader import Loader
from skillgrade.schemas import PEOPLE_COLUMNS
from skillgrade.scoring.staging import Staging, StagingStore
from skillgrade.session import run_concurrently
from skillgrade.sources.facts import CopiesRemain, FactTable
from skillgrade.sources.workspace import materialize, new_output_path, scoped

_ID_COLUMNS = ("matricula", "matricula_calificador")
_ACTIVE_SINCE = 20240630


@scoped
def erase_people(ids_df: DataFrame, tables: Iterable[FactTable]) -> None:
    """Erase the people in ``ids_df`` from stored ratings and facts, matching on normalized ``matricula``.

    Their own rows are deleted. Rows where they rated someone else are kept with the rater and comment set to null,
    and levels are not recomputed. Only partitions that reference them are rewritten, so the operation is idempotent.

    Superseded directories written by this run are deleted. Any left by earlier runs are reported in an
    ``CopiesRemain``: the erasure is complete only once they have been removed and a rerun succeeds.
    """
    target_ids_df, tables = materialize(
        ids_df.select(fold("matricula").alias("id")).dropna().distinct(), "ids"
    ), list(tables)
    can_broadcast = fits_broadcast(target_ids_df)

    def flag_target_ids(df: DataFrame) -> DataFrame:
        for column in _ID_COLUMNS:
            df = df.withColumn("id", fold(column))
            flags_df = target_ids_df.withColumn(f"{column}_listed", F.lit(True))
            if can_broadcast:
                df = df.join(F.broadcast(flags_df), "id", "left")
            else:
                df = join_salted(
                    df, flags_df, ["id"], [*PEOPLE_COLUMNS, "n_nivel"], "left"
                )
        return df

    def erase_from_table(table: FactTable) -> None:
        is_rated, is_rater = (F.isnotnull(f"{column}_listed") for column in _ID_COLUMNS)
        partitions_df = (
            flag_target_ids(table.read())
            .where(is_rated | is_rater)
            .select(table.partition_by[0])
            .distinct()
        )
        if affected_partitions := [value for (value,) in partitions_df.collect()]:
            rater_columns = [
                column
                for column in ("matricula_calificador", "comentario")
                if column in table.schema
            ]
            redactions = {
                column: F.when(~is_rater, F.col(column)) for column in rater_columns
            }
            table.replace(
                flag_target_ids(table.read(affected_partitions))
                .where(~is_rated)
                .withColumns(redactions),
                clearing=affected_partitions,
            )

    run_concurrently(
        ids_df.sparkSession, *(partial(erase_from_table, table) for table in tables)
    )
    if unpurged_dirs := [directory for table in tables for directory in table.expire()]:
        raise CopiesRemain(unpurged_dirs)


def find_inactive_people(staging: Staging, since_period: int) -> DataFrame:
    """Return the normalized ``matricula`` of everyone with no ratings given or received in or after ``since_period``."""
    activity_df = staging.ratings().select(
        "fecha", F.explode(F.array(*map(fold, _ID_COLUMNS))).alias("matricula")
    )
    recent_counts_df = activity_df.groupBy("matricula").agg(
        F.count_if(F.col("fecha") >= since_period).alias("n_recent")
    )
    return recent_counts_df.where("matricula IS NOT NULL AND n_recent = 0").select(
        "matricula"
    )


def _aggregate_by_table_and_period(
    tables: dict[str, FactTable], *aggregations: Column
) -> DataFrame:
    combined_df = union_by_name(
        table.read()
        .withColumnRenamed("fk_fecha", "fecha")
        .withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    return combined_df.groupBy("table_name", "fecha").agg(*aggregations)


def warehouse_erase_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase people inactive since mid-2024 from the staging and fact tables, and return before and after counts."""
    loader = Loader.open(spark, data_dir)
    staging_store = StagingStore(spark, new_output_path(spark, "staging"))
    run_concurrently(
        spark, loader.backfill, lambda: staging_store.replace(loader.staging)
    )
    tables = staging_store.tables | loader.store.tables
    before_df = materialize(
        _aggregate_by_table_and_period(tables, F.count("*").alias("rows_before")),
        "census",
    )
    erase_people(
        find_inactive_people(staging_store.read(), _ACTIVE_SINCE), tables.values()
    )
    after_df = _aggregate_by_table_and_period(
        tables,
        F.count("*").alias("rows_after"),
        F.count_if(F.isnull("matricula_calificador")).alias("n_no_rater"),
        F.count("comentario").alias("n_comments"),
    )
    return join_null_safe(before_df, after_df, ["table_name", "fecha"], "left").fillna(
        0, after_df.columns[2:]
    )
