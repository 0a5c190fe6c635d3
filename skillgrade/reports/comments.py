"""Find the words in rater comments that are associated with low ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import COMPETENT, is_valid_level
from skillgrade.functions.text import fold
from skillgrade.functions.words import words
from skillgrade.operators.groups import top_per_group
from skillgrade.scoring.staging import Standing


def rank_low_mark_words(
    ratings: DataFrame, top_n: int = 10, min_word_length: int = 4, min_low: int = 5
) -> DataFrame:
    """Rank each chapter's words by the share of comments containing them whose rating is below competent."""
    tokenised = ratings.where(
        is_valid_level() & F.isnotnull("chapter") & F.isnotnull("comentario")
    ).select(
        fold("chapter").alias("chapter"),
        (F.col("n_nivel") < COMPETENT).alias("is_low"),
        F.array_distinct(words("comentario", min_word_length)).alias("words"),
    )
    # Use explode_outer: with explode, Spark would tokenise every comment a second time to filter out empty arrays.
    occurrences = tokenised.select(
        "chapter", "is_low", F.explode_outer("words").alias("word")
    )
    word_counts = occurrences.groupBy("chapter", "word").agg(
        F.count("word").alias("n_comments"), F.count_if("is_low").alias("n_low")
    )
    frequent_words = word_counts.where(
        (F.col("n_comments") > 0) & (F.col("n_low") >= min_low)
    )
    low_shares = frequent_words.withColumn(
        "low_share", F.col("n_low") / F.col("n_comments")
    )
    ranked = top_per_group(
        low_shares,
        ["chapter"],
        [F.desc("low_share"), F.desc("n_low"), "word"],
        top_n,
        "word_rank",
    )
    return ranked.select(
        "chapter", "word_rank", "word", "n_comments", "n_low", "low_share"
    )


def comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten comment words most associated with low ratings in each chapter."""
    return rank_low_mark_words(Standing.open(spark, data_dir).capabilities)
