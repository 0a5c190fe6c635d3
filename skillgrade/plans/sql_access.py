"""Report on the stored fact tables with Spark SQL."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skillgrade.functions.levels import COMPETENT
from skillgrade.plans.loader import Loader, restore_before_last_load
from skillgrade.scoring.catalog import Catalog

_SUMMARY_SQL = """
SELECT fk_fecha, fk_chapter,
       sum(n_capability_rows) AS n_capability_rows, sum(n_behaviour_rows) AS n_behaviour_rows,
       sum(n_overall_rows) AS n_overall_rows, max(capability_mean) AS capability_mean,
       count(matricula) AS n_people, count(matricula) FILTER (WHERE level >= {competent}) AS n_competent
FROM (
    SELECT fk_fecha, fk_chapter, count(*) AS n_capability_rows, 0 AS n_behaviour_rows, 0 AS n_overall_rows,
           avg(n_nivel) FILTER (WHERE n_nivel BETWEEN 0 AND 5) AS capability_mean, NULL AS matricula, NULL AS level
    FROM {prefix}_capacidad GROUP BY fk_fecha, fk_chapter
    UNION ALL
    SELECT fk_fecha, fk_chapter, 0, count(*), 0, NULL, NULL, NULL
    FROM {prefix}_comportamiento GROUP BY fk_fecha, fk_chapter
    UNION ALL
    SELECT fk_fecha, fk_chapter, 0, 0, count(*), NULL, matricula, max(n_nivel)
    FROM {prefix}_expertise GROUP BY fk_fecha, fk_chapter, matricula
)
GROUP BY fk_fecha, fk_chapter
"""


def summarise_facts(spark: SparkSession, prefix: str, catalog: Catalog) -> DataFrame:
    """Return row counts, mean capability level and competent headcount per period and chapter.

    Queries the fact tables exposed to SQL under ``prefix``.
    """
    summary_df = spark.sql(_SUMMARY_SQL.format(prefix=prefix, competent=COMPETENT))
    return catalog.with_names(summary_df, "chapter").select(
        "fk_fecha", "fk_chapter", "chapter", *summary_df.columns[2:]
    )


def warehouse_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the fact tables to SQL, run a reload, a withdrawal and a purge, and summarise the resulting data."""
    loader = Loader.open(spark, data_dir)
    prefix = f"facts_{uuid4().hex}"
    last_load_id = restore_before_last_load(loader)
    loader.store.serve_as(prefix)
    loader.load(last_load_id)
    loader.withdraw(min(loader.periods(), default=None))
    loader.store.expire()
    return summarise_facts(spark, prefix, loader.catalog)
