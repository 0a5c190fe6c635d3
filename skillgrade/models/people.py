"""Models over people's rating profiles: level increase prediction and profile clustering."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.functions.levels import LEVELS, is_valid_level
from skillgrade.operators.groups import aggregate
from skillgrade.operators.joins import union_by_name
from skillgrade.reports.levels import get_published_levels
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Standing, open_standing
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.sources.workspace import materialize_with_metrics, scoped

_PERSON_KEYS = ["fk_fecha", "matricula"]
_WEIGHT_COLUMNS = {
    "core": "as_core",
    "complementary": "as_complementary",
    "behaviour": "as_behaviour",
}
MEAN_COLUMNS = tuple(f"{kind}_mean" for kind in _WEIGHT_COLUMNS)
_LOWEST_COLUMNS = tuple(f"{kind}_lowest" for kind in _WEIGHT_COLUMNS)


def build_rating_profiles(standing: Standing, catalog: Catalog) -> DataFrame:
    """Compute the mean and minimum valid core, complementary and behaviour rating per period and person."""
    valid = standing.identified().where(is_valid_level())
    behaviours = valid.behaviours.selectExpr(
        "fecha AS fk_fecha", "matricula", "n_nivel", "1L AS as_behaviour"
    )
    aggregations = {}
    for kind, weight in _WEIGHT_COLUMNS.items():
        aggregations[f"{kind}_mean"] = F.expr(
            f"try_divide(sum({weight} * n_nivel), sum({weight}))"
        )
        aggregations[f"{kind}_lowest"] = F.expr(f"min(if({weight} > 0, n_nivel, NULL))")
    ratings = union_by_name(
        [KeyedRatings.from_staging(valid, catalog).capabilities, behaviours]
    )
    return aggregate(ratings, _PERSON_KEYS, aggregations)


def _level_gap_features() -> Column:
    """Build features from each ability indicator minus the person's level, using only current and earlier periods."""
    level = F.col("overall_level")
    history_window = Window.partitionBy("matricula").orderBy("step")
    indicators = [
        *map(F.col, ("domain_level", *MEAN_COLUMNS, *_LOWEST_COLUMNS)),
        F.least("core_mean", "behaviour_mean"),
        *(
            F.avg(name).over(history_window)
            for name in ("overall_level", "core_mean", "behaviour_mean")
        ),
    ]
    flags = [
        *(level == value for value in LEVELS[1:-1]),
        F.isnull("core_mean"),
        F.isnull("behaviour_mean"),
    ]
    return F.array(
        *(F.coalesce(indicator - level, F.lit(0.0)) for indicator in indicators),
        *(flag.cast("double") for flag in flags),
    )


def _build_level_transitions(standing: Standing, catalog: Catalog) -> DataFrame:
    """Return features (``signs``) and labels (``rose``) for people below the top level who are scored next period."""
    people = get_published_levels(standing, catalog).join(
        build_rating_profiles(standing, catalog), _PERSON_KEYS, "left"
    )
    person_window = Window.partitionBy("matricula").orderBy("step")
    next_level = F.when(
        F.lead("step").over(person_window) == F.col("step") + 1,
        F.lead("overall_level").over(person_window),
    )
    return (
        people.withColumn("step", standing.step_of("fk_fecha"))
        .withColumns(
            {
                "rose": next_level > F.col("overall_level"),
                "signs": _level_gap_features(),
            }
        )
        .where(F.isnotnull("rose") & (F.col("overall_level") < LEVELS[-1]))
        .select(*_PERSON_KEYS, "overall_level", "rose", "step", "signs")
    )


@scoped
def forecast_rises(standing: Standing, catalog: Catalog) -> DataFrame:
    """Predict the probability of an overall level increase in the latest period, using only earlier data.

    A logistic regression is trained on all earlier transitions, so the result is empty with fewer than three periods.
    ``rose`` holds the actual outcome.
    """
    forecast_step = len(standing.periods) - 2
    is_train = F.col("step") < forecast_step
    transitions, train_counts = materialize_with_metrics(
        _build_level_transitions(standing, catalog).where(F.lit(forecast_step > 0)),
        "moves",
        moves=F.count_if(is_train),
        rises=F.count_if(is_train & F.col("rose")),
    )
    if 0 < train_counts["rises"] < train_counts["moves"]:
        columns = {
            "features": array_to_vector("signs"),
            "label": F.col("rose").cast("double"),
        }
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(
            transitions.where(is_train).withColumns(columns)
        )
        # model.transform would serialise the session, which Spark 4.1 cannot do once it has observed metrics.
        terms = (
            F.col("signs")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        # With fewer than two classes in the training data, fall back to the Laplace-smoothed base rate.
        probability = F.lit((train_counts["rises"] + 1) / (train_counts["moves"] + 2))
    return transitions.where(~is_train).select(
        *_PERSON_KEYS, "overall_level", "rose", probability.alias("probability")
    )


@scoped
def cluster_profiles(
    standing: Standing, catalog: Catalog, k: int = 6, seed: int = 7
) -> DataFrame:
    """Run k-means on the profiles that have all three means. Clusters are numbered by ascending centroid sum."""
    profiles = (
        build_rating_profiles(standing, catalog)
        .select(*_PERSON_KEYS, *MEAN_COLUMNS)
        .dropna()
    )
    points, metrics = materialize_with_metrics(profiles, "profiles", n=F.count("*"))
    if not metrics["n"]:
        return points.withColumn("cluster", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.array(*MEAN_COLUMNS)))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.01, solver="row").fit(vectors)
    centroid_sums = [float(centroid.sum()) for centroid in model.clusterCenters()]
    sorted_clusters = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    cluster_ranks = [
        sorted_clusters.index(cluster) for cluster in range(len(centroid_sums))
    ]
    return model.transform(vectors).select(
        *points.columns, F.get(F.lit(cluster_ranks), "prediction").alias("cluster")
    )


def predict_level_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability and actual outcome of an overall level increase in the latest period."""
    return forecast_rises(*open_standing(spark, data_dir))


def skill_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people into six development profiles by mean core, complementary and behaviour rating."""
    return cluster_profiles(*open_standing(spark, data_dir))
