"""Data quality checks on staged ratings: invalid rows, unmatched names, duplicates and missing ratings.

Lookups use the catalog's collation, so a name is unmatched here exactly when a load assigns it no dimension key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import is_valid_level
from skillgrade.functions.text import is_blank
from skillgrade.operators.joins import union_by_name
from skillgrade.schemas import ASSESSMENT_KEY_COLUMNS, ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.catalog import DIMENSIONS, ROLE_KEY, Catalog
from skillgrade.scoring.staging import Staging, open_standing, open_warehouse
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.sources.workspace import new_output_path, save

RATING_KEY = ("kind", "id_carga", "fecha", *ASSESSMENT_NAME_COLUMNS, "item")


def _build_name_lookup(catalog: Catalog) -> DataFrame:
    """Return one row per ``dimension`` and normalised ``name``, with its lowest ``key`` and that key's ``spelling``."""
    dimension_rows = union_by_name(
        catalog.dimension(name)
        .toDF("key", "spelling", "name")
        .withColumn("dimension", F.lit(name))
        for name in DIMENSIONS
    )
    agg_exprs = (
        F.min("key").alias("key"),
        F.min_by("spelling", "key").alias("spelling"),
    )
    return (
        dimension_rows.where("name IS NOT NULL")
        .groupBy("dimension", "name")
        .agg(*agg_exprs)
    )


def validate_ratings(staging: Staging, catalog: Catalog) -> DataFrame:
    """Return every staged rating with its failed checks in ``faults``, comma-separated and empty for valid rows."""
    name_lookup = _build_name_lookup(catalog)
    chapters = name_lookup.where("dimension = 'chapter'").selectExpr(
        "name AS known_chapter"
    )
    items = name_lookup.selectExpr("dimension", "name AS known_item")
    ratings = staging.ratings()
    chapter_matches = catalog.key("chapter") == F.col("known_chapter")
    item_matches = (F.col("kind") == F.col("dimension")) & (
        catalog.key("item") == F.col("known_item")
    )
    joined = ratings.join(catalog.lookup(chapters), chapter_matches, "left").join(
        catalog.lookup(items), item_matches, "left"
    )
    checks = {
        "no_period": F.isnull("fecha"),
        "no_person": is_blank("matricula"),
        "no_rater": is_blank("matricula_calificador"),
        "unknown_chapter": F.isnull("known_chapter"),
        "unknown_item": F.isnull("known_item"),
        "no_level": F.isnull("n_nivel"),
        "level_off_scale": ~is_valid_level(),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(failed, check_name) for check_name, failed in checks.items())
    )
    return joined.select(*ratings.columns, failed_checks.alias("faults"))


def quarantine_invalid_ratings(
    staging: Staging, catalog: Catalog, path: str
) -> DataFrame:
    """Write the ratings in one pass to the ``outcome=clean`` and ``outcome=quarantined`` partitions of a new table."""
    outcome = F.when(F.col("faults") == "", "clean").otherwise("quarantined")
    return save(
        validate_ratings(staging, catalog).withColumn("outcome", outcome),
        path,
        ["outcome"],
    )


def _split_into_segments(names: DataFrame, n_segments: int) -> DataFrame:
    """Split each row's ``length`` into segments, one row per ``piece`` with its zero-based ``start`` and ``width``."""
    return names.selectExpr(
        "*", f"explode(sequence(0, {n_segments - 1})) AS piece"
    ).selectExpr(
        "*",
        f"int(piece * length div {n_segments}) AS start",
        f"int((piece + 1) * length div {n_segments} - piece * length div {n_segments}) AS width",
    )


def suggest_names(staging: Staging, catalog: Catalog, max_edits: int = 3) -> DataFrame:
    """Return the staged names with no dimension key, each with the closest known name within ``max_edits``.

    Names are aggregated first, so each distinct spelling is processed once. If a known name is split into
    ``max_edits + 1`` segments, at least one must be unchanged, shifted by at most the number of edits before
    it. Only names that share such a segment are compared (Li et al. 2011, "Pass-Join").
    """
    pair_counts = staging.ratings().groupBy("kind", "chapter", "item").count()
    staged_names = pair_counts.selectExpr(
        "stack(2, 'chapter', chapter, kind, item) AS (dimension, raw_name)", "count"
    )
    name_counts = (
        staged_names.where("raw_name IS NOT NULL")
        .groupBy("dimension", "raw_name")
        .agg(F.sum("count").alias("n_rows"))
    )
    name_lookup = _build_name_lookup(catalog)
    normalised = name_counts.withColumn("name", catalog.key("raw_name"))
    unmatched = normalised.join(
        catalog.lookup(name_lookup), ["dimension", "name"], "left_anti"
    )

    segments = _split_into_segments(
        name_lookup.withColumn("length", F.length("name")), max_edits + 1
    ).selectExpr(
        "dimension",
        "length",
        "piece",
        "substr(name, start + 1, width) AS text",
        "name AS known_name",
        "key",
        "spelling",
    )
    candidate_lengths = F.explode(
        F.sequence(F.length("name") - max_edits, F.length("name") + max_edits)
    )
    probes = (
        _split_into_segments(
            unmatched.withColumn("length", candidate_lengths), max_edits + 1
        )
        .selectExpr("*", "explode(sequence(-piece, piece)) AS shift")
        .where(
            f"start + shift >= 0 AND abs(length(name) - length - shift) <= {max_edits} - piece"
        )
        .selectExpr("*", "substr(name, start + shift + 1, width) AS text")
    )
    candidates = probes.join(
        catalog.lookup(segments), ["dimension", "length", "piece", "text"], "left"
    )
    distances = candidates.withColumn("edits", F.levenshtein("name", "known_name"))
    suggestion = F.struct(
        "edits",
        F.col("key").alias("suggested_key"),
        F.col("spelling").alias("suggested_name"),
    )
    best_matches = distances.groupBy(*name_counts.columns).agg(
        F.min(F.when(F.col("edits") <= max_edits, suggestion)).alias("best")
    )
    return best_matches.select(
        *name_counts.columns, "best.suggested_key", "best.suggested_name", "best.edits"
    )


def find_duplicate_ratings(staging: Staging) -> DataFrame:
    """Find ratings duplicated within a load, and flag duplicates with conflicting levels."""
    n_rows = F.count("*")
    n_levels = F.count("n_nivel")
    min_level = F.min("n_nivel")
    max_level = F.max("n_nivel")
    rating_stats = (
        staging.ratings()
        .groupBy(*RATING_KEY)
        .agg(
            n_rows.alias("n_rows"),
            min_level.alias("lowest_level"),
            max_level.alias("highest_level"),
            ((n_levels > 0) & ((n_levels < n_rows) | (min_level < max_level))).alias(
                "conflicting"
            ),
        )
    )
    return rating_stats.where("n_rows > 1")


def find_unrated(staging: Staging, catalog: Catalog) -> DataFrame:
    """Return one row per assessment and unrated capability that its role requires, matched by normalised name."""
    # Collect only required capabilities, so each set's size is bounded by the role's requirement list.
    is_required = F.col("as_core") + F.col("as_complementary") > 0
    conditions = {"rated": F.isnotnull("n_nivel"), "blank": F.isnull("n_nivel")}
    ratings = KeyedRatings.from_staging(staging, catalog).capabilities
    assessments = ratings.groupBy("fk_fecha", *ASSESSMENT_KEY_COLUMNS, *ROLE_KEY).agg(
        *(
            F.collect_set(
                F.when(is_required & condition, F.col("capacidad_key"))
            ).alias(name)
            for name, condition in conditions.items()
        )
    )
    required = assessments.join(
        catalog.lookup(catalog.weights.where(is_required).dropna()), list(ROLE_KEY)
    )
    return required.where("NOT array_contains(rated, capacidad_key)").selectExpr(
        "fk_fecha",
        *ASSESSMENT_KEY_COLUMNS,
        "capacidad_key AS capacidad",
        "as_core > 0 AS is_core",
        "if(array_contains(blank, capacidad_key), 'blank', 'absent') AS reason",
    )


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid ratings to separate partitions, and return the invalid ones with their failed checks."""
    validated = quarantine_invalid_ratings(
        *open_warehouse(spark, data_dir), new_output_path(spark, "quarantine")
    )
    return validated.where("outcome = 'quarantined'").select(
        *RATING_KEY, "n_nivel", "faults"
    )


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged chapter, capability and behaviour names that have no dimension key, with suggested corrections."""
    return suggest_names(*open_warehouse(spark, data_dir))


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings duplicated within a load. Each duplicate inflates the person's counters."""
    return find_duplicate_ratings(Staging.open(spark, data_dir))


def missing_required_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required capabilities left unrated in the current loads. These count against the person."""
    return find_unrated(*open_standing(spark, data_dir))
