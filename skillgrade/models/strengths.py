"""Similarity search and association rule mining over people's mastered capabilities."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import COMPETENT, LEVELS
from skillgrade.functions.text import fold
from skillgrade.operators.joins import broadcast_if, fits_broadcast
from skillgrade.operators.neighbours import find_nearest_neighbours
from skillgrade.scoring.staging import Standing
from skillgrade.session import run_concurrently
from skillgrade.sources.workspace import materialize, scoped


def _get_mastered_capabilities(
    ratings: DataFrame, keys: Sequence[str], min_level: int
) -> DataFrame:
    """Materialize the distinct ``keys`` and normalised capability ``name`` of ratings at or above ``min_level``."""
    high_ratings = ratings.where(
        F.col("n_nivel").between(min_level, LEVELS[-1])
    ).dropna(subset=["matricula", "capacidad"])
    return materialize(
        high_ratings.select(*keys, fold("capacidad").alias("name")).distinct(),
        "mastered",
    )


def _assign_item_ids(mastered: DataFrame) -> DataFrame:
    """Count the ``holders`` of each ``name`` and assign ``item`` ids in ascending order of frequency."""
    frequencies = mastered.groupBy("name").agg(F.count("*").alias("holders"))
    return materialize(
        frequencies.orderBy("holders", "name").withColumn(
            "item", F.monotonically_increasing_id()
        ),
        "names",
    )


def _build_itemsets(
    mastered: DataFrame, vocabulary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect the sorted ``items`` per key. Each itemset has at most one entry per name, regardless of rating count."""
    return (
        mastered.join(vocabulary, "name")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )


@scoped
def find_stand_ins(
    ratings: DataFrame,
    top: int = 5,
    threshold: float = 0.5,
    min_strengths: int = 3,
    **search_options: int | None,
) -> DataFrame:
    """Find each person's nearest neighbours by strengths, defined as capabilities ever rated 4 or 5.

    ``search_options`` are passed to ``find_nearest_neighbours``. With ``crowd=None`` the search is exact.
    """
    mastered = _get_mastered_capabilities(ratings, ["matricula"], COMPETENT + 1)
    people = _build_itemsets(mastered, _assign_item_ids(mastered), ["matricula"]).where(
        F.size("items") >= min_strengths
    )
    neighbours = find_nearest_neighbours(
        materialize(people.toDF("member", "items"), "strengths"),
        top,
        threshold,
        **search_options,
    )
    return neighbours.toDF("matricula", "similar_id", "similar_rank", "similarity")


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode each distinct basket into one row per item ``a``, with the basket's ``weight`` and its ``later`` items.

    Rows are repartitioned by item and suffix, so a large basket's pairs and triples are generated across many tasks.
    """
    weighted = baskets.groupBy("items").agg(F.count("*").alias("weight"))
    exploded = materialize(weighted, "baskets").selectExpr(
        "*", "posexplode(items) AS (place, a)"
    )
    suffixes = exploded.selectExpr(
        "weight", "a", "slice(items, place + 2, size(items)) AS later"
    )
    return suffixes.repartition(
        int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "later"
    )


@scoped
def _find_frequent_itemsets(
    baskets: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the item pairs ``a, b`` and triples ``a, b, c`` that occur in at least ``min_support`` baskets.

    As in Apriori, an item is extended only with items it forms a frequent pair with. Pairs and triples are
    aggregated map-side, so only the counts are shuffled.
    """

    def count_frequent(df: DataFrame, *item_columns: str) -> DataFrame:
        return (
            df.groupBy(*item_columns)
            .agg(F.sum("weight").alias("n_baskets"))
            .where(F.col("n_baskets") >= min_support)
        )

    exploded = explode_baskets(baskets)
    pairs = materialize(
        count_frequent(exploded.withColumn("b", F.explode("later")), "a", "b"), "pairs"
    )
    extensions = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    candidates = exploded.join(broadcast_if(fits_broadcast(pairs), extensions), "a")
    candidates = candidates.selectExpr(
        "weight", "a", "array_intersect(later, partners) AS later"
    )
    prefix_pairs = candidates.selectExpr("*", "posexplode(later) AS (place, b)")
    return pairs, count_frequent(
        prefix_pairs.selectExpr(
            "*", "explode(slice(later, place + 2, size(later))) AS c"
        ),
        "a",
        "b",
        "c",
    )


def mine_rules(
    ratings: DataFrame,
    min_confidence: float = 0.6,
    min_baskets: int = 10,
    min_share: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Mine association rules from one or two mastered capabilities to another, with one basket per person and period."""
    basket_keys = ["fecha", "matricula"]
    mastered = _get_mastered_capabilities(ratings, basket_keys, COMPETENT)
    vocabulary, total_baskets = run_concurrently(
        ratings.sparkSession,
        lambda: _assign_item_ids(mastered),
        mastered.select(*basket_keys).distinct().count,
    )
    min_support = max(min_baskets, math.ceil(total_baskets * min_share))
    vocabulary = vocabulary.where(F.col("holders") >= min_support)
    pairs, triples = _find_frequent_itemsets(
        _build_itemsets(mastered, vocabulary, basket_keys), min_support
    )

    # A rule with a single antecedent stores it in both ``one`` and ``another``.
    rules = pairs.selectExpr(
        "stack(2, a, a, b, b, b, a) AS (one, another, outcome)", "n_baskets"
    ).union(triples.selectExpr("stack(3, a, b, c, a, c, b, b, c, a)", "n_baskets"))
    antecedents = (
        vocabulary.select("item", "item", "holders")
        .union(pairs)
        .toDF("one", "another", "n_given")
    )
    rules = rules.join(antecedents, ["one", "another"]).withColumn(
        "confidence", F.col("n_baskets") / F.col("n_given")
    )
    for column in ("one", "another", "outcome"):
        rules = rules.join(
            vocabulary.toDF(f"{column}_name", f"{column}_holders", column), column
        )
    return rules.where(F.col("confidence") >= min_confidence).selectExpr(
        "least(one_name, another_name) AS given_a",
        "if(one = another, NULL, greatest(one_name, another_name)) AS given_b",
        "outcome_name AS then_c",
        "n_baskets",
        "confidence",
        f"confidence * {total_baskets} / outcome_holders AS lift",
    )


def approx_similar_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five colleagues with similar strengths for each person, as potential substitutes."""
    return find_stand_ins(Standing.open(spark, data_dir).capabilities)


@scoped
def capability_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for capabilities often mastered together, to recommend what to learn next."""
    return mine_rules(Standing.open(spark, data_dir).capabilities)
