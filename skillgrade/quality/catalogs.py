"""Audit how well the warehouse and workbook catalogs match the ratings scored against them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.ladders import (
    CAPABILITY_COUNTERS,
    REQUIREMENTS,
    build_domain_thresholds,
    highest_level_met,
)
from skillgrade.functions.text import fold, sheet_join_key
from skillgrade.operators.groups import aggregate
from skillgrade.operators.joins import broadcast_if
from skillgrade.scoring.catalog import ROLE_KEY, Catalog
from skillgrade.scoring.staging import Staging, open_standing
from skillgrade.scoring.workbook import Sheets

_NAME_COLUMNS = ("rol", "chapter", "capacidad")


def audit_roles(staging: Staging, catalog: Catalog) -> DataFrame:
    """Return one row per catalogued or rated chapter and role, with names normalised by the catalog's collation.

    ``floor_level`` is the domain level of a person in the role with no qualifying ratings.
    ``ceiling_level`` is the level reached when a single rater gives the top rating on every listed capability.
    """
    rating_counts = (
        staging.capabilities.groupBy("chapter", "rol", "matricula")
        .count()
        .dropna(subset=["chapter", "rol"])
    )
    usage = rating_counts.groupBy(
        catalog.key("chapter").alias("chapter_key"), catalog.key("rol").alias("rol_key")
    ).agg(
        F.sum("count").alias("n_ratings"),
        F.count_distinct("matricula").alias("n_people"),
    )
    entry_counts = (
        catalog.entries.dropna(subset=list(ROLE_KEY))
        .groupBy(*ROLE_KEY, "capacidad_key")
        .count()
    )
    catalog_stats = entry_counts.groupBy(*ROLE_KEY).agg(
        F.expr("count_if(capacidad_key IS NOT NULL AND count > 1) AS n_repeated"),
        F.expr("sum(if(capacidad_key IS NULL, count, 0)) AS n_nameless"),
    )
    roles = catalog_stats.join(catalog.requirements, list(ROLE_KEY)).join(
        usage, list(ROLE_KEY), "full"
    )

    required_counts = {weight: F.col(name) for name, weight in REQUIREMENTS.items()}
    min_counters = dict.fromkeys(CAPABILITY_COUNTERS, F.lit(0))
    max_counters = {
        name: required_counts[weight]
        for name, (_, weight) in CAPABILITY_COUNTERS.items()
    }
    return roles.select(
        F.col("chapter_key").alias("chapter"),
        F.col("rol_key").alias("rol"),
        F.when(F.isnull("n_cores"), "uncatalogued")
        .when(F.isnull("n_ratings"), "unused")
        .otherwise("used")
        .alias("status"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_ratings", "n_people", "n_repeated", "n_nameless")
        ),
        highest_level_met(build_domain_thresholds(), counters=min_counters).alias(
            "floor_level"
        ),
        highest_level_met(build_domain_thresholds(), counters=max_counters).alias(
            "ceiling_level"
        ),
    )


def _sheet_key_boundaries() -> Column:
    """Encode the boundaries of the three names in ``sheet_key``. Equal keys and boundaries imply equal names."""
    return F.shiftleft(F.length("rol").cast("bigint"), 32) + F.length("chapter")


def audit_sheet_matches(sheets: Sheets) -> DataFrame:
    """Count each workbook's capability ratings by how they match the catalog sheet, one row per workbook.

    A *collision* is a match on different names that concatenate to the same join key. A *near* miss differs
    only in case or trailing spaces. *Unearned* counts people who get level 3 with no categorised ratings.
    """
    boundaries = sheets.catalog.groupBy(sheet_join_key().alias("sheet_key")).agg(
        F.min(_sheet_key_boundaries()).alias("first_seams"),
        F.max(_sheet_key_boundaries()).alias("last_seams"),
    )
    normalised_keys = {f"{name}_key": fold(name) for name in _NAME_COLUMNS}
    near_match_lookup = (
        sheets.catalog.withColumns(normalised_keys)
        .select(*normalised_keys, F.lit(True).alias("is_near"))
        .distinct()
    )
    ratings = (
        sheets.match(sheets.weights())
        .join(broadcast_if(sheets.catalog_is_small, boundaries), "sheet_key", "left")
        .withColumns(
            {
                name: F.when(F.isnull("n_matches"), value)
                for name, value in normalised_keys.items()
            }
        )
        .join(
            broadcast_if(sheets.catalog_is_small, near_match_lookup),
            list(normalised_keys),
            "left",
        )
    )
    outcomes = {
        "n_null_key": F.isnull("sheet_key"),
        "n_collision": (F.col("first_seams") != _sheet_key_boundaries())
        | (F.col("last_seams") != _sheet_key_boundaries()),
        "n_exact": F.isnotnull("n_matches"),
        "n_near": F.col("is_near"),
        "n_unmatched": F.lit(True),
    }
    first_outcome = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(outcomes.values()))
    )
    count_exprs = {
        "n_ratings": F.count("*"),
        **{
            name: F.count_if(F.col("outcome") == index)
            for index, name in enumerate(outcomes)
        },
        "n_multiplied": F.expr("count_if(n_matches > 1)"),
        "n_unearned": F.expr(
            "int(matricula IS NOT NULL AND count_if(as_core + as_complementary > 0) = 0)"
        ),
    }
    person_counts = aggregate(
        ratings.withColumn("outcome", first_outcome),
        ["source_file", "matricula"],
        count_exprs,
    )
    return aggregate(
        person_counts, ["source_file"], {name: F.sum(name) for name in count_exprs}
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit for roles that are uncatalogued, unused, listed inconsistently or unable to reach some levels."""
    return audit_roles(*open_standing(spark, data_dir))


def sheet_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact, false and missed matches between each workbook's ratings and the catalog sheet."""
    return audit_sheet_matches(Sheets.open(spark, data_dir))
