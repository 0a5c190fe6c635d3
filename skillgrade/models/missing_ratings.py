"""Impute a person's level for unrated capabilities.

A *cell* is one (period, person, capability) combination, and ``actual`` is its mean level.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.functions.levels import LEVELS, clamp_to_scale, is_valid_level
from skillgrade.quality.ratings import find_unrated
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Standing, open_standing
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_output_path,
    save,
    scoped,
)

_PERSON_KEYS = ["fk_fecha", "matricula"]
CELL_KEYS = (*_PERSON_KEYS, "fk_capacidad")

# Prior strengths: the number of cells at which an effect's sample mean gets half the weight.
_CAPABILITY_PRIOR = 20.0
_PERSON_PRIOR = 1.0
_PERIOD_PRIOR = 2.0


@dataclass(frozen=True)
class LevelModel:
    """Additive model: level = global mean + capability ease + the person's ability in the period.

    A person's per-period ability is shrunk towards their ability over all periods, which is in turn shrunk
    towards zero. Fewer cells mean stronger shrinkage. Ease is fitted on the residuals after subtracting
    ability, so that a capability required only of seniors does not appear easy.
    """

    mean: float
    abilities: DataFrame
    ease: DataFrame

    @classmethod
    def fit(cls, cells: DataFrame, mean: float) -> "LevelModel":
        by_period = cells.groupBy(*_PERSON_KEYS).agg(
            F.count("*").alias("n"), F.sum(F.col("actual") - mean).alias("excess")
        )
        person_window = Window.partitionBy("matricula")
        overall_ability = F.sum("excess").over(person_window) / (
            F.sum("n").over(person_window) + _PERSON_PRIOR
        )
        ability = (F.col("excess") + _PERIOD_PRIOR * overall_ability) / (
            F.col("n") + _PERIOD_PRIOR
        )
        abilities = materialize(
            by_period.select("fk_fecha", "matricula", ability.alias("ability")),
            "abilities",
        )

        ease = F.sum(F.col("actual") - mean - F.col("ability")) / (
            F.count("*") + _CAPABILITY_PRIOR
        )
        by_capability = (
            cells.join(abilities, _PERSON_KEYS)
            .groupBy("fk_capacidad")
            .agg(ease.alias("ease"))
        )
        return cls(mean, abilities, materialize(by_capability, "ease"))

    def predict(self, cells: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Unseen people and capabilities get an effect of zero."""
        with_effects = cells.join(self.abilities, _PERSON_KEYS, "left").join(
            self.ease, "fk_capacidad", "left"
        )
        estimate = (
            self.mean
            + F.coalesce("ability", F.lit(0.0))
            + F.coalesce("ease", F.lit(0.0))
        )
        return with_effects.select(
            *cells.columns, clamp_to_scale(estimate).alias("predicted")
        )


def is_held_out() -> Column:
    """Select a deterministic 20% holdout of cells, identical in every period to prevent leakage across periods."""
    return (
        F.col("fk_capacidad") % 5 + F.ascii(F.right("matricula", F.lit(1)))
    ) % 5 == 0


@scoped
def estimate_unrated(
    standing: Standing, catalog: Catalog, estimates_path: str
) -> DataFrame:
    """Write estimates for required cells that have no level, and return the model's holdout predictions."""
    ratings = KeyedRatings.from_staging(
        standing.where(is_valid_level() & (F.col("matricula") != "")), catalog
    ).capabilities
    cell_means = (
        ratings.where("fk_capacidad IS NOT NULL")
        .groupBy(*CELL_KEYS)
        .agg(F.avg("n_nivel").alias("actual"))
    )
    training_mean = F.coalesce(
        F.avg(F.when(~is_held_out(), F.col("actual"))), F.lit(LEVELS[-1] / 2)
    )
    cells, metrics = materialize_with_metrics(cell_means, "cells", mean=training_mean)
    model = LevelModel.fit(cells.where(~is_held_out()), metrics["mean"])

    required = (
        catalog.with_keys(find_unrated(standing.identified(), catalog), "capacidad")
        .select(*CELL_KEYS)
        .distinct()
    )
    save(
        model.predict(required.join(cells, list(CELL_KEYS), "left_anti")),
        estimates_path,
    )
    return model.predict(cells.where(is_held_out()))


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing required ratings and return holdout predictions for evaluation."""
    return estimate_unrated(
        *open_standing(spark, data_dir), new_output_path(spark, "estimates")
    )
