"""Diff each reload of a period against the load it replaces."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.operators.groups import repartition_by_row_count
from skillgrade.operators.joins import broadcast_if, fits_broadcast
from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import ACCEPTED, Staging, open_warehouse
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.sources.workspace import materialize

_LOAD_PAIR_KEY = ("id_carga", "previous_load")


def _find_reload_pairs(staging: Staging) -> tuple[Staging, DataFrame]:
    """Return the accepted loads that replace or are replaced by another, and one row per ``side`` of each pair."""
    previous_load = F.lag("id_carga").over(
        Window.partitionBy("fk_fecha").orderBy("id_carga")
    )
    accepted_loads = staging.verdicts().where(F.col("verdict") == ACCEPTED)
    load_pairs = accepted_loads.select(
        "id_carga", previous_load.alias("previous_load")
    ).where("previous_load IS NOT NULL")
    pair_sides = load_pairs.withColumn(
        "side", F.explode(F.array(*_LOAD_PAIR_KEY))
    ).withColumn("is_new", F.expr("side = id_carga"))
    pair_sides = materialize(pair_sides, "reloads")
    can_broadcast = fits_broadcast(pair_sides)
    load_ids = broadcast_if(can_broadcast, pair_sides.selectExpr("side AS id_carga"))
    reloaded = Staging(
        *(
            df.join(load_ids, "id_carga", "left_semi")
            for df in staging.by_kind().values()
        )
    )
    return reloaded, broadcast_if(can_broadcast, pair_sides)


def _join_reload_pairs(df: DataFrame, pair_sides: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id_carga", "side").join(pair_sides, "side")


def _build_comparison_aggregates(
    level_col: str, old_count: Column, new_count: Column
) -> list[Column]:
    """Build aggregates comparing both loads, given each input row's old and new row counts at ``level_col``."""
    n_old, n_new = F.sum(old_count), F.sum(new_count)
    return [
        F.when(n_old == 0, "added")
        .when(n_new == 0, "removed")
        .otherwise("changed")
        .alias("change"),
        n_old.alias("old_rows"),
        n_new.alias("new_rows"),
        F.max(F.when(old_count > 0, F.col(level_col))).alias("old_level"),
        F.max(F.when(new_count > 0, F.col(level_col))).alias("new_level"),
    ]


def compare_ratings(staging: Staging) -> DataFrame:
    """Return one row per reload and rating whose levels differ from the prior load, counting duplicates and nulls."""
    reloaded, pair_sides = _find_reload_pairs(staging)
    rating_key = (*_LOAD_PAIR_KEY, "kind", *ASSESSMENT_NAME_COLUMNS, "item")
    paired_ratings = _join_reload_pairs(reloaded.ratings(), pair_sides)
    level_counts = (
        repartition_by_row_count(paired_ratings, rating_key, paired_ratings.count())
        .groupBy(*rating_key, "n_nivel")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
    )
    comparison = level_counts.groupBy(*rating_key).agg(
        *_build_comparison_aggregates("n_nivel", F.col("n_old"), F.col("n_new")),
        F.expr("bool_or(n_old != n_new) AS differs")
    )
    return comparison.where("differs").drop("differs")


def compare_levels(staging: Staging, catalog: Catalog) -> DataFrame:
    """Return one row per reload and person who was added, removed or assigned a different overall level."""
    reloaded, pair_sides = _find_reload_pairs(staging)
    person_levels = _join_reload_pairs(
        KeyedRatings.from_staging(reloaded.identified(), catalog).people(), pair_sides
    )
    is_new = F.col("is_new").cast("int")
    comparison = person_levels.groupBy(*_LOAD_PAIR_KEY, "fk_fecha", "matricula").agg(
        *_build_comparison_aggregates("overall_level", 1 - is_new, is_new)
    )
    return comparison.where("old_rows != new_rows OR NOT old_level <=> new_level").drop(
        "old_rows", "new_rows"
    )


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that each reload added, removed or changed."""
    return compare_ratings(Staging.open(spark, data_dir))


def reload_level_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people whose published overall level was added, removed or changed by each reload."""
    return compare_levels(*open_warehouse(spark, data_dir))
