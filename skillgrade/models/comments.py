"""Predict rating levels from comment text to flag ratings that contradict their comment."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import LEVELS, clamp_to_scale, is_valid_level
from skillgrade.functions.text import is_blank
from skillgrade.functions.words import words
from skillgrade.scoring.staging import Standing
from skillgrade.sources.workspace import materialize_with_metrics, scoped

_NUM_HASH_FEATURES = 1 << 17


def _with_features(comments: DataFrame) -> DataFrame:
    """Add hashed binary unigram and bigram features for each comment."""
    tokenized = comments.withColumn("words", words("comentario"))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )


@scoped
def check_comments(standing: Standing, tolerance: float = 2.0) -> DataFrame:
    """Return the latest period's commented ratings with the level ``predicted`` from the comment alone.

    A naive Bayes model is trained on the earlier periods in one pass, and the prediction is the expected level
    under its class probabilities. ``contradicts`` is true if rating and prediction differ by at least ``tolerance``.
    """
    commented = standing.capabilities.where(
        is_valid_level() & ~is_blank("comentario")
    ).select(
        "fecha",
        "matricula",
        "matricula_calificador",
        "capacidad",
        "comentario",
        "n_nivel",
    )
    is_latest_period = F.col("fecha").isin(list(standing.periods[-1:]))
    train_df, label_counts = materialize_with_metrics(
        commented.where(~is_latest_period).groupBy("comentario", "n_nivel").count(),
        "wordings",
        **{f"n_{level}": F.count_if(F.col("n_nivel") == level) for level in LEVELS},
    )
    levels = [level for level in LEVELS if label_counts[f"n_{level}"]]
    if levels:
        model = NaiveBayes(labelCol="n_nivel", weightCol="count", smoothing=0.1).fit(
            _with_features(train_df)
        )
        classified = model.transform(_with_features(commented.where(is_latest_period)))
        latest = classified.withColumn("chances", vector_to_array("probability"))
        expected_level = sum(
            level * F.col("chances")[i] for i, level in enumerate(levels)
        )
    else:
        latest = commented.where(F.lit(False))
        expected_level = F.lit(0.0)
    predictions = latest.select(
        *commented.columns, clamp_to_scale(expected_level).alias("predicted")
    )
    return predictions.withColumn(
        "contradicts", F.abs(F.col("predicted") - F.col("n_nivel")) >= tolerance
    )


def comment_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a level from each comment in the latest period and flag ratings that contradict it."""
    return check_comments(Standing.open(spark, data_dir))
