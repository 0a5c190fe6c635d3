"""Find people whose levels depend on the case and accent sensitivity of name matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.functions.text import COLLATIONS, DEFAULT_COLLATION
from skillgrade.operators.joins import union_by_name
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.pooling import (
    sum_counters,
    pool_counters,
    get_domain_level_key,
    aggregate_evidence,
)
from skillgrade.scoring.profiles import WAREHOUSE_PROFILE
from skillgrade.scoring.staging import Standing, open_standing
from skillgrade.scoring.warehouse import KeyedRatings


def _compute_levels_for_collation(
    collation: str, current_loads: Standing, catalog: Catalog
) -> DataFrame:
    evidence = KeyedRatings.from_staging(
        current_loads.identified(), catalog.under(collation)
    ).evidence()
    null_key_count = F.count_if(F.isnull("fk_chapter") | F.isnull("fk_item"))
    counters = aggregate_evidence(
        evidence,
        WAREHOUSE_PROFILE.assessment_key,
        WAREHOUSE_PROFILE,
        n_unkeyed=null_key_count,
    )
    null_key_total = F.expr("sum(n_unkeyed + if(fk_chapter IS NULL, n_domain_rows, 0))")
    pooled = pool_counters(
        sum_counters(
            counters, get_domain_level_key(WAREHOUSE_PROFILE), n_unkeyed=null_key_total
        ),
        WAREHOUSE_PROFILE,
    )
    person_levels = pooled.groupBy(*WAREHOUSE_PROFILE.person_key).agg(
        F.max("domain_level").alias("domain_level"),
        F.max("overall_level").alias("overall_level"),
        F.sum("n_unkeyed").alias("n_unkeyed"),
    )
    return person_levels.select(F.lit(collation).alias("name_collation"), "*").drop(
        "id_carga"
    )


def compare_collations(current_loads: Standing, catalog: Catalog) -> DataFrame:
    """Compute each person's levels per period under every collation, and flag differences from the default.

    ``n_unkeyed`` counts the person's capability and behaviour fact rows with a null dimension key.
    """
    person_levels = union_by_name(
        _compute_levels_for_collation(collation, current_loads, catalog)
        for collation in COLLATIONS
    )
    levels = F.struct("domain_level", "overall_level")
    default_levels = F.max(F.when(F.col("name_collation") == DEFAULT_COLLATION, levels))
    return person_levels.withColumn(
        "differs",
        levels != default_levels.over(Window.partitionBy("fk_fecha", "matricula")),
    )


def warehouse_collation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the published levels under each collation, and flag those that change."""
    return compare_collations(*open_standing(spark, data_dir))
