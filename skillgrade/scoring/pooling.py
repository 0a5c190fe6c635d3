"""Scoring pipeline shared by both profiles, in batch and streaming.

*Evidence* has one row per rating. Capability ratings have ``capability_level``, the weights
``as_core`` and ``as_complementary`` and, where the catalog defines them, the role's requirements.
Behaviour ratings have ``behaviour_level`` and ``is_domain``.

Evidence is pre-aggregated into *partial counts*. These are additive, so ratings are reduced before the
first shuffle, and each person's window partition has a bounded number of rows: one per salt value and
distinct pair of requirements in the catalog.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgrade.functions.ladders import (
    BEHAVIOUR_COUNTERS,
    CAPABILITY_COUNTERS,
    REQUIREMENTS,
    behaviour_counts,
    capability_counts,
    build_domain_thresholds,
    highest_level_met,
    build_overall_thresholds,
)
from skillgrade.operators.groups import (
    SALT_COLUMN,
    aggregate,
    with_salt,
    reuse_aggregate_shuffle,
    join_lookup,
)
from skillgrade.operators.joins import join_null_safe
from skillgrade.scoring.profiles import Profile


def aggregate_evidence(
    evidence: DataFrame, keys: Sequence[str], profile: Profile, **extra_aggs: Column
) -> DataFrame:
    """Aggregate evidence into counters by ``keys``. ``n_domain_rows`` is 1 for groups with capability ratings, else 0."""
    agg_exprs = capability_counts() | {
        "n_domain_rows": F.expr("max(if(as_core IS NULL, 0L, 1L))")
    }
    for name, weight in REQUIREMENTS.items():
        if name not in keys:
            agg_exprs[name] = (
                F.max(name) if profile.catalog_requirements else F.sum(weight)
            )
    if "behaviour_level" in evidence.columns:
        agg_exprs |= behaviour_counts()
    return aggregate(evidence, keys, agg_exprs | extra_aggs)


def sum_counters(
    counts_df: DataFrame, keys: Sequence[str], **overrides: Column
) -> DataFrame:
    """Sum partial counts by ``keys``. ``overrides`` maps column names to custom aggregate expressions."""
    counters = (
        *CAPABILITY_COUNTERS,
        *REQUIREMENTS,
        *BEHAVIOUR_COUNTERS,
        "n_domain_rows",
    )
    value_cols = set(counts_df.columns) - set(keys)
    return aggregate(
        counts_df,
        keys,
        {name: F.sum(name) for name in counters if name in value_cols} | overrides,
    )


def get_domain_level_key(profile: Profile) -> list[str]:
    """Return the columns that determine a domain level: the person key and any catalog requirements."""
    return [
        *profile.person_key,
        *(REQUIREMENTS if profile.catalog_requirements else ()),
    ]


def pool_counters(counts_df: DataFrame, profile: Profile) -> DataFrame:
    """Sum each person's few partial counts and add ``domain_level``, plus ``overall_level`` if behaviours are included.

    Each counter is replaced by the person's total. ``domain_level`` is null on rows without capability
    ratings. A person with two roles has one set of counters, but may have two domain levels.
    """
    person_window = Window.partitionBy(*profile.person_key)

    def apply_missing_id_rule(level: Column) -> Column:
        return (
            level
            if profile.scores_missing_id
            else F.when(F.isnull("matricula"), 0).otherwise(level)
        )

    sum_cols = [
        *CAPABILITY_COUNTERS,
        *(() if profile.catalog_requirements else REQUIREMENTS),
    ]
    scored_df = counts_df.withColumns(
        {name: F.sum(name).over(person_window) for name in sum_cols}
    ).withColumn(
        "domain_level",
        F.when(
            F.col("n_domain_rows") > 0,
            apply_missing_id_rule(highest_level_met(build_domain_thresholds())),
        ),
    )
    if "n_total" not in counts_df.columns:
        return scored_df

    # Count each assessment's domain level as one additional behaviour rating.
    behaviour_df = scored_df.withColumns(
        {"behaviour_level": F.col("domain_level"), "is_domain": F.lit(True)}
    )
    totals = {
        name: F.expr(f"sum({name} + if({condition}, n_domain_rows, 0))").over(
            person_window
        )
        for name, condition in BEHAVIOUR_COUNTERS.items()
    }
    min_count = F.col("n_total") if profile.quorum is None else F.lit(profile.quorum)
    overall_level = apply_missing_id_rule(
        highest_level_met(build_overall_thresholds(min_count), profile.fallback)
    )
    return (
        behaviour_df.withColumns(totals)
        .withColumn("overall_level", overall_level)
        .drop("behaviour_level", "is_domain")
    )


def pool_salted_slices(counts_df: DataFrame, profile: Profile) -> DataFrame:
    """Compute per-person totals and levels from assessment counts, repeated for each of the person's salt buckets."""
    return pool_counters(
        sum_counters(
            with_salt(counts_df, profile.assessment),
            [*get_domain_level_key(profile), SALT_COLUMN],
        ),
        profile,
    )


def join_salted_slices(
    df: DataFrame, salted_scores: DataFrame, profile: Profile
) -> DataFrame:
    """Join scores to assessment rows on a salted key, to avoid shuffling all of a person's rows to one partition."""
    join_keys = [*get_domain_level_key(profile), SALT_COLUMN]
    return join_null_safe(
        with_salt(df, profile.assessment),
        salted_scores.drop("n_domain_rows"),
        join_keys,
    ).drop(SALT_COLUMN)


def score_assessments(
    counts_df: DataFrame, profile: Profile, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per assessment with the person's totals and levels, passing through the ``keep`` columns.

    An assessment without capability ratings has a null domain level, even if others in its salt bucket have one.
    Filters on the result's scope or person columns are pushed down to the ratings scan.
    """
    counts_df = reuse_aggregate_shuffle(counts_df, profile.assessment_key)
    assessment_cols = dict.fromkeys(
        [
            *profile.assessment_key,
            *get_domain_level_key(profile),
            "n_domain_rows",
            *keep,
        ]
    )
    assessments = with_salt(counts_df.selectExpr(*assessment_cols), profile.assessment)
    salted_scores = pool_salted_slices(counts_df, profile)
    scored_df = join_lookup(
        assessments,
        salted_scores.drop("n_domain_rows"),
        [*get_domain_level_key(profile), SALT_COLUMN],
    )
    return scored_df.withColumn(
        "domain_level", F.expr("if(n_domain_rows > 0, domain_level, NULL)")
    )


def score_people(evidence: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per person with their highest and lowest domain levels across roles and their overall level."""
    if profile.quorum is None:
        # When all rows must meet a level, duplicate domain rows do not affect the result.
        counts_df = aggregate_evidence(evidence, get_domain_level_key(profile), profile)
    else:
        counts_df = sum_counters(
            aggregate_evidence(evidence, profile.assessment_key, profile),
            get_domain_level_key(profile),
        )
    return aggregate_per_person(pool_counters(counts_df, profile), profile)


def aggregate_per_person(scored_df: DataFrame, profile: Profile) -> DataFrame:
    """Aggregate the output of ``pool_counters`` to one row per person. It is already partitioned by the person key."""
    return scored_df.groupBy(*profile.person_key).agg(
        F.max("domain_level").alias("domain_level"),
        F.min("domain_level").alias("lowest_domain_level"),
        F.max("overall_level").alias("overall_level"),
    )
