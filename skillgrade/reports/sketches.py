"""Approximate reports that use fixed-size sketches to avoid shuffling every id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import is_valid_level
from skillgrade.functions.text import fold
from skillgrade.scoring.staging import Staging, Standing
from skillgrade.sources.tables import read_table
from skillgrade.sources.workspace import new_output_path, save

_ID_COLUMNS = {"people": "matricula", "raters": "matricula_calificador"}

# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# With this many counters, the frequency error is less than 0.05 percent of the total row count.
_TRACKED_IDS = 5_000
_MERGE_BUCKETS = 256


def summarise_coverage(ratings: DataFrame) -> DataFrame:
    """Return the rating count and HyperLogLog sketches of person and rater ids per period and normalised chapter."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    sketches = (
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS
        ).alias(name)
        for name, column in _ID_COLUMNS.items()
    )
    return ratings.groupBy("fecha", fold("chapter").alias("chapter")).agg(
        F.count("*").alias("n_ratings"), *sketches
    )


def combine_coverage(summaries: DataFrame) -> DataFrame:
    """Merge any union of summaries to estimate distinct people and raters over a cube of period and chapter."""
    grain = F.get(
        F.lit(["period_chapter", "period", "chapter", "all"]),
        F.grouping_id().cast("int"),
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in _ID_COLUMNS
    )
    combined = summaries.cube("fecha", "chapter").agg(
        grain.alias("grain"), F.sum("n_ratings").alias("n_ratings"), *estimates
    )
    return combined.select("grain", "fecha", "chapter", "n_ratings", *_ID_COLUMNS)


def estimate_score_percentiles(
    ratings: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate percentiles of people's mean capability rating per period and normalised chapter."""
    valid_ratings = ratings.where(is_valid_level() & F.isnotnull("matricula"))
    scores = valid_ratings.groupBy(
        "fecha", fold("chapter").alias("chapter"), "matricula"
    ).agg(F.avg("n_nivel").alias("score"))
    estimates = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return scores.groupBy("fecha", "chapter").agg(
        F.count("*").alias("n_people"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitters(staging: Staging, min_share: float = 0.01) -> DataFrame:
    """Find every person or rater id that appears in at least ``min_share`` of all ratings, in one pass.

    The threshold is 25 percent below ``min_share`` so that underestimates cause no false negatives.
    Frequent-item sketches are merged per bucket first so that no single task has to merge them all.
    """
    threshold = 0.75 * min_share
    max_items_tracked = max(_TRACKED_IDS, int(50 / min_share))
    id_columns = _ID_COLUMNS.values()
    bucket_sketches = (
        staging.ratings()
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            F.count("*").alias("n_total"),
            *(
                F.expr(
                    f"approx_top_k_accumulate({name}, {max_items_tracked}) AS {name}"
                )
                for name in id_columns
            ),
        )
    )
    top_k_exprs = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {int(1 / threshold) + 2}) AS {name}"
        )
        for name in id_columns
    )
    merged = bucket_sketches.groupBy(F.lit("all")).agg(
        F.sum("n_total").alias("n_total"), *top_k_exprs
    )
    counts = merged.unpivot("n_total", list(id_columns), "id_column", "ids").selectExpr(
        "id_column", "inline(ids) AS (id_value, n_rows)", "n_total"
    )
    return counts.where(
        F.isnotnull("id_value") & (F.col("n_rows") >= threshold * F.col("n_total"))
    )


def approx_people_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save mergeable sketches and use them to estimate distinct people and raters at four grains."""
    summaries = summarise_coverage(read_table(spark, data_dir, "resultado_capacidad"))
    return combine_coverage(
        save(summaries, new_output_path(spark, "coverage-summaries"))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feedback benchmarks: the 10th, 50th and 90th percentiles of mean ratings per period and chapter."""
    return estimate_score_percentiles(Standing.open(spark, data_dir).capabilities)


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shared or system ids that account for an outsized share of ratings and so distort pooled levels."""
    return find_heavy_hitters(Staging.open(spark, data_dir))
