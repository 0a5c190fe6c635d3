"""Scoring by the warehouse rules: people are measured against what the catalog requires of their role."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.ladders import (
    BEHAVIOUR_COUNTERS,
    CAPABILITY_COUNTERS,
    REQUIREMENTS,
    behaviour_counts,
    capability_counts,
)
from skillgrade.functions.levels import DOMAIN_KEY, rating_label, result_label
from skillgrade.operators.groups import (
    reuse_shuffle,
    with_group_totals,
    with_totals_in_one_pass,
)
from skillgrade.operators.joins import union_by_name
from skillgrade.schemas import (
    BEHAVIOUR_FACT_SCHEMA,
    CAPABILITY_FACT_SCHEMA,
    OVERALL_FACT_SCHEMA,
)
from skillgrade.scoring.catalog import WEIGHTS, Catalog
from skillgrade.scoring.pooling import (
    score_assessments,
    score_people,
    aggregate_evidence,
)
from skillgrade.scoring.profiles import WAREHOUSE_PROFILE
from skillgrade.scoring.staging import LoadIds, Staging, open_warehouse


@dataclass(frozen=True)
class KeyedRatings:
    """Ratings prepared for scoring. Each load and period is scored independently.

    Both DataFrames include dimension keys. Capability ratings also include normalised names, weights and
    role requirements.
    """

    capabilities: DataFrame
    behaviours: DataFrame

    @classmethod
    def from_staging(cls, staging: Staging, catalog: Catalog) -> "KeyedRatings":
        capabilities, behaviours = (
            df.withColumnRenamed("fecha", "fk_fecha")
            for df in staging.by_kind().values()
        )
        return cls(
            catalog.resolve(capabilities),
            catalog.with_keys(behaviours, "chapter", "comportamiento"),
        )

    @classmethod
    def from_facts(
        cls, capabilities: DataFrame, behaviours: DataFrame, catalog: Catalog
    ) -> "KeyedRatings":
        """Rebuild ratings from the stored fact tables. Each stored period has one load, so the load id is left null."""
        null_load_id = F.lit(None).cast("bigint")
        enriched_df = catalog.with_names(
            capabilities, "chapter", "capacidad"
        ).withColumn("rol_key", catalog.key("rol"))
        return cls(
            *(
                df.withColumn("id_carga", null_load_id)
                for df in (catalog.with_standards(enriched_df), behaviours)
            )
        )

    def capability_rows(self) -> DataFrame:
        """Return the capability fact rows with their load id."""
        return self.capabilities.withColumn("nivel", rating_label("n_nivel")).select(
            "id_carga", *CAPABILITY_FACT_SCHEMA
        )

    def behaviour_rows(self) -> DataFrame:
        """Return the behaviour fact rows submitted by raters, with their load id."""
        return self.behaviours.withColumn("nivel", rating_label("n_nivel")).select(
            "id_carga", *BEHAVIOUR_FACT_SCHEMA
        )

    def capability_evidence(self) -> DataFrame:
        return self.capabilities.selectExpr(
            *WAREHOUSE_PROFILE.assessment_key,
            "fk_capacidad AS fk_item",
            "n_nivel AS capability_level",
            *REQUIREMENTS,
            *WEIGHTS,
        )

    def evidence(self) -> DataFrame:
        """Return one row per capability or behaviour rating, in the schema that ``scoring.pooling`` expects."""
        behaviours = _as_evidence(self.behaviours).selectExpr(
            *WAREHOUSE_PROFILE.assessment_key,
            "fk_comportamiento AS fk_item",
            "behaviour_level",
            "is_domain",
        )
        return union_by_name([self.capability_evidence(), behaviours])

    def capability_tallies(self) -> DataFrame:
        """Return capability counters and requirements per assessment, before per-person aggregation."""
        return aggregate_evidence(
            self.capability_evidence(),
            WAREHOUSE_PROFILE.assessment_key,
            WAREHOUSE_PROFILE,
        )

    def tallies(self) -> DataFrame:
        """Return capability and behaviour counters per assessment, before per-person aggregation."""
        return aggregate_evidence(
            self.evidence(), WAREHOUSE_PROFILE.assessment_key, WAREHOUSE_PROFILE
        )

    def domain_scores(self) -> DataFrame:
        """Return one row per assessment that has capability ratings, with the person's counters and ``domain_level``."""
        return score_assessments(self.capability_tallies(), WAREHOUSE_PROFILE)

    def scores(self) -> DataFrame:
        """Return one row per assessment with ``domain_level`` (null without capability ratings) and ``overall_level``."""
        scored_df = score_assessments(self.tallies(), WAREHOUSE_PROFILE)
        return scored_df.selectExpr(
            *WAREHOUSE_PROFILE.assessment_key, "domain_level", "overall_level"
        )

    def people(self) -> DataFrame:
        """Return one row per load, period and person with their levels. Rater columns are not read."""
        return score_people(self.evidence(), WAREHOUSE_PROFILE)


def _as_evidence(behaviours: DataFrame) -> DataFrame:
    """Add ``behaviour_level`` and ``is_domain``. A null key gives a null ``is_domain``: neither domain nor non-domain."""
    return behaviours.selectExpr(
        "*",
        "n_nivel AS behaviour_level",
        f"fk_comportamiento = {DOMAIN_KEY} AS is_domain",
    )


def to_result_rows(scores: DataFrame, level_col: str) -> DataFrame:
    """Project scored assessments to the overall fact schema, deriving the level and its label from ``level_col``."""
    return scores.withColumns(
        {"n_nivel": F.col(level_col), "nivel": result_label(level_col)}
    ).select("id_carga", *OVERALL_FACT_SCHEMA)


def build_domain_rows(scores: DataFrame) -> DataFrame:
    """Build the computed behaviour fact rows: one domain level per assessment that has capability ratings."""
    domain_df = to_result_rows(scores.where("domain_level IS NOT NULL"), "domain_level")
    return domain_df.withColumn(
        "fk_comportamiento", F.lit(DOMAIN_KEY).cast("bigint")
    ).select("id_carga", *BEHAVIOUR_FACT_SCHEMA)


def explain_capabilities(ratings: KeyedRatings, catalog: Catalog) -> DataFrame:
    """Return one row per rating and matching catalog entry, with the role requirements and the person's counters."""
    detail_exprs = (
        "fk_capacidad",
        "tipo_capacidad",
        "n_nivel AS capability_level",
        *REQUIREMENTS,
        *WEIGHTS,
    )
    evidence = catalog.with_categories(ratings.capabilities).selectExpr(
        *WAREHOUSE_PROFILE.assessment_key, *detail_exprs
    )
    totals_df = with_totals_in_one_pass(
        evidence, WAREHOUSE_PROFILE.person_key, capability_counts()
    )
    return catalog.with_names(
        totals_df.withColumnRenamed("capability_level", "n_nivel"), "capacidad"
    ).select(
        *WAREHOUSE_PROFILE.assessment_key,
        "capacidad",
        "tipo_capacidad",
        "n_nivel",
        *REQUIREMENTS,
        *CAPABILITY_COUNTERS,
    )


def explain_behaviours(ratings: KeyedRatings) -> DataFrame:
    """Return each behaviour fact row with the person's counters."""
    fact_df = ratings.behaviour_rows().unionByName(
        reuse_shuffle(build_domain_rows(ratings.domain_scores()))
    )
    totals_df = with_group_totals(
        _as_evidence(fact_df),
        WAREHOUSE_PROFILE.person_key,
        behaviour_counts(),
        WAREHOUSE_PROFILE.assessment,
    )
    return totals_df.select(
        *WAREHOUSE_PROFILE.assessment_key,
        "fk_comportamiento",
        "n_nivel",
        *BEHAVIOUR_COUNTERS,
    )


def _read_keyed_ratings(
    spark: SparkSession, data_dir: str, loads: LoadIds
) -> KeyedRatings:
    return KeyedRatings.from_staging(*open_warehouse(spark, data_dir, loads))


def capability_fact(
    spark: SparkSession, data_dir: str, loads: LoadIds = None
) -> DataFrame:
    """Return every staged capability rating with its dimension keys and level label."""
    return _read_keyed_ratings(spark, data_dir, loads).capability_rows()


def capability_counters(
    spark: SparkSession, data_dir: str, loads: LoadIds = None
) -> DataFrame:
    """Return the capability ratings with the counters used to compute each domain level."""
    staging, catalog = open_warehouse(spark, data_dir, loads)
    return explain_capabilities(KeyedRatings.from_staging(staging, catalog), catalog)


def domain_level_warehouse(
    spark: SparkSession, data_dir: str, loads: LoadIds = None
) -> DataFrame:
    """Return the domain level of each assessment in the staged loads."""
    return to_result_rows(
        _read_keyed_ratings(spark, data_dir, loads).domain_scores(), "domain_level"
    )


def behaviour_fact(
    spark: SparkSession, data_dir: str, loads: LoadIds = None
) -> DataFrame:
    """Return staged behaviour ratings with dimension keys and labels, plus one computed domain row per assessment."""
    ratings = _read_keyed_ratings(spark, data_dir, loads)
    return ratings.behaviour_rows().unionByName(
        build_domain_rows(ratings.domain_scores())
    )


def behaviour_counters(
    spark: SparkSession, data_dir: str, loads: LoadIds = None
) -> DataFrame:
    """Return the behaviour fact rows with the counters used to compute each overall level."""
    return explain_behaviours(_read_keyed_ratings(spark, data_dir, loads))


def overall_level_warehouse(
    spark: SparkSession, data_dir: str, loads: LoadIds = None
) -> DataFrame:
    """Return the overall level of each assessment in the staged loads."""
    return to_result_rows(
        _read_keyed_ratings(spark, data_dir, loads).scores(), "overall_level"
    )
