"""Reports on the rating graph. Each period forms a separate graph, and all periods are processed together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import COMPETENT
from skillgrade.functions.text import fold
from skillgrade.operators.chains import roll_up_chains
from skillgrade.operators.components import connected_components
from skillgrade.operators.groups import reuse_shuffle, top_per_group, with_group_totals
from skillgrade.reports.levels import get_published_levels
from skillgrade.reports.skills import LEAD
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Standing, open_standing

_ID_COLUMNS = ("matricula", "matricula_calificador")


def _build_node_id(person_col: Column | str) -> Column:
    return F.concat("fecha", F.lit("|"), person_col)


def _extract_period(node_col: str) -> Column:
    return F.substring_index(node_col, "|", 1).cast("int")


def _extract_person_id(node_col: str) -> Column:
    return F.substr(node_col, F.instr(node_col, "|") + 1)


def find_rating_components(standing: Standing) -> DataFrame:
    """Return each id's connected component in the rating graph, labelled by the component's smallest id."""
    id_pairs = (
        standing.ratings()
        .select("fecha", *_ID_COLUMNS)
        .dropna("all", subset=list(_ID_COLUMNS))
        .distinct()
    )
    # If one id is null, give the other a self-loop so that it still belongs to a component.
    edges = id_pairs.select(
        _build_node_id(F.coalesce(*reversed(_ID_COLUMNS))).alias("a"),
        _build_node_id(F.coalesce(*_ID_COLUMNS)).alias("b"),
    )
    agg_exprs = {"smallest": F.min("node"), "group_size": F.count("*")}
    components = with_group_totals(
        reuse_shuffle(connected_components(edges)),
        ["component"],
        agg_exprs,
        ["node"],
        smallest=F.min,
    )
    return components.select(
        _extract_period("node").alias("fecha"),
        _extract_person_id("node").alias("member_id"),
        _extract_person_id("smallest").alias("group_id"),
        "group_size",
    )


def roll_up_to_leads(standing: Standing, catalog: Catalog) -> DataFrame:
    """Count each lead's direct and indirect reports, and how many of them are competent.

    A person's lead is whoever gave them the most capability ratings as a lead in that period.
    """
    lead_ratings = standing.capabilities.where(
        (fold("rol_calificador") == LEAD)
        & (F.col(_ID_COLUMNS[0]) != F.col(_ID_COLUMNS[1]))
    )
    rating_counts = lead_ratings.groupBy("fecha", *_ID_COLUMNS).count()
    leads = top_per_group(
        rating_counts,
        ["fecha", "matricula"],
        [F.desc("count"), "matricula_calificador"],
        1,
        "place",
    )
    levels = get_published_levels(standing, catalog).withColumnRenamed(
        "fk_fecha", "fecha"
    )
    edges = leads.join(levels, ["fecha", "matricula"], "left").select(
        _build_node_id("matricula").alias("node"),
        _build_node_id("matricula_calificador").alias("parent"),
        (F.col("overall_level") >= COMPETENT).cast("bigint").alias("weight"),
    )
    return roll_up_chains(edges).select(
        _extract_period("node").alias("fecha"),
        _extract_person_id("node").alias("lead_id"),
        "n_direct",
        "n_total",
        "max_depth",
        F.col("total_weight").alias("n_competent"),
    )


def calibration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the groups of people connected through raters in each period, within which ratings are comparable."""
    return find_rating_components(Standing.open(spark, data_dir))


def lead_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the reporting hierarchy from lead ratings and roll up headcounts and levels to every lead."""
    return roll_up_to_leads(*open_standing(spark, data_dir))
