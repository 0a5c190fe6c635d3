"""Detect suspicious rater patterns: straight-lining, copy-pasted comments and reciprocal ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import is_valid_level
from skillgrade.functions.text import is_blank
from skillgrade.operators.groups import top_per_group
from skillgrade.schemas import ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.staging import Staging, Standing


def find_careless_raters(
    ratings: DataFrame, min_flat_ratings: int = 5, min_comment_count: int = 10
) -> DataFrame:
    """Find raters who, within a period, use one comment at least ``min_comment_count`` times or give flat assessments.

    An assessment is flat if it has at least ``min_flat_ratings`` non-null levels, all equal. A single flat
    assessment can be legitimate, so at least two, and at least half of the rater's assessments, must be flat.
    """
    rater_key = ["fecha", "matricula_calificador"]
    ratings = ratings.where("matricula_calificador IS NOT NULL")
    is_flat = (F.count("n_nivel") >= min_flat_ratings) & (
        F.min("n_nivel") == F.max("n_nivel")
    )
    assessments = ratings.groupBy("fecha", *ASSESSMENT_NAME_COLUMNS).agg(
        is_flat.alias("is_flat")
    )
    assessment_counts = assessments.groupBy(*rater_key).agg(
        F.count("*").alias("n_assessments"), F.count_if("is_flat").alias("n_flat")
    )

    comments = ratings.where(~is_blank("comentario")).withColumn(
        "top_comment", F.lower(F.trim("comentario"))
    )
    comment_counts = comments.groupBy(*rater_key, "top_comment").agg(
        F.count("*").alias("top_comment_rows")
    )
    top_comments = top_per_group(
        comment_counts,
        rater_key,
        [F.desc("top_comment_rows"), "top_comment"],
        1,
        "place",
    ).drop("place")

    rater_stats = assessment_counts.join(top_comments, rater_key, "left").fillna(
        0, ["top_comment_rows"]
    )
    return rater_stats.where(
        f"top_comment_rows >= {min_comment_count} OR (n_flat >= 2 AND 2 * n_flat >= n_assessments)"
    )


def find_reciprocal_pairs(staging: Staging, high_threshold: float = 4) -> DataFrame:
    """Find pairs who rated each other in one period, setting ``mutual_high`` if both means reach ``high_threshold``.

    Sorting the two IDs gives both directions the same grouping key, which avoids a self-join.
    """
    id_columns = ("matricula", "matricula_calificador")
    ratee, rater = map(F.col, id_columns)
    agg_exprs = []
    for direction, condition in (("a_to_b", rater < ratee), ("b_to_a", rater > ratee)):
        level = F.when(condition, F.col("n_nivel"))
        agg_exprs += [
            F.count(level).alias(f"n_{direction}"),
            F.avg(level).alias(f"mean_{direction}"),
        ]
    ratings = staging.ratings().where(is_valid_level() & (ratee != rater))
    pairs = ratings.groupBy(
        "fecha",
        F.least(*id_columns).alias("id_a"),
        F.greatest(*id_columns).alias("id_b"),
    ).agg(*agg_exprs)
    reciprocal_pairs = pairs.where("n_a_to_b > 0 AND n_b_to_a > 0")
    return reciprocal_pairs.withColumn(
        "mutual_high", F.least("mean_a_to_b", "mean_b_to_a") >= high_threshold
    )


def careless_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raters in the current loads who give every item the same level or repeatedly paste one comment."""
    return find_careless_raters(Standing.open(spark, data_dir).capabilities)


def reciprocal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of people in the current loads who rated each other, flagging mutually high ratings."""
    return find_reciprocal_pairs(Standing.open(spark, data_dir))
