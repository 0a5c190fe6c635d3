"""Merge a revision of the manually maintained catalog into the versioned catalog and rescore stored facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.text import COLLATIONS, DEFAULT_COLLATION, fold
from skillgrade.operators.joins import join_null_safe, union_by_name
from skillgrade.plans.loader import Loader
from skillgrade.schemas import INPUT_SCHEMAS, ASSESSMENT_KEY_COLUMNS
from skillgrade.scoring.catalog import COMPLEMENTARY, CORE, Catalog
from skillgrade.session import run_concurrently
from skillgrade.sources.facts import OVERALL
from skillgrade.sources.published import PublishedTable
from skillgrade.sources.tables import read_table
from skillgrade.sources.workspace import new_output_path

MERGED_SCHEMA = {**INPUT_SCHEMAS["f_capacidad_categoria"], "action": "string"}
REJECTED_SCHEMA = {
    "row_index": "bigint",
    **dict.fromkeys(
        ("rol", "chapter", "capacidad", "subcategoria_capacidad", "reason"), "string"
    ),
}

# Default end date for the versions closed by the bundled catalog queries.
DEFAULT_END_DATE = 20241231

_ENTRY_KEY = ["fk_chapter", "rol_key", "fk_capacidad"]


def resolve_catalog_revision(revision: DataFrame, catalog: Catalog) -> DataFrame:
    """Add dimension keys and the warehouse ``category`` to catalog sheet rows, or a rejection ``reason``.

    Names are matched using the catalog's collation. Categories also ignore case, since sheets write them in uppercase.
    """
    for name in ("chapter", "capacidad"):
        lowest_keys = (
            catalog.dimension(name)
            .groupBy(f"{name}_key")
            .agg(F.min(f"fk_{name}").alias(f"fk_{name}"))
        )
        keyed = revision.withColumn(f"{name}_key", catalog.key(name))
        revision = keyed.join(catalog.lookup(lowest_keys), f"{name}_key", "left")
    category_key = catalog.key(fold("subcategoria_capacidad"))
    category = F.when(category_key == CORE.lower(), CORE).when(
        category_key == COMPLEMENTARY.lower(), COMPLEMENTARY
    )
    reason = (
        F.when(F.isnull("fk_chapter"), "unknown_chapter")
        .when(F.isnull("fk_capacidad"), "unknown_capability")
        .when(F.isnull("rol"), "no_role")
        .when(category.isNull(), "unknown_category")
    )
    return revision.withColumns(
        {"rol_key": catalog.key("rol"), "category": category, "reason": reason}
    )


def merge_catalog_revision(
    resolved: DataFrame,
    versions: DataFrame,
    end_date: int,
    collation: str = DEFAULT_COLLATION,
) -> DataFrame:
    """Merge a revision into the versioned catalog (SCD Type 2), recording the ``action`` taken on each row.

    The revision's last row for each entry takes precedence. Current rows that match it are kept, and all
    other current rows are closed on ``end_date``. No row is deleted, and repeating the merge changes no catalog value.
    """
    collation_key = COLLATIONS[collation]
    last_values = [
        F.max_by(name, "row_index").alias(name) for name in ("rol", "category")
    ]
    source = (
        resolved.where("reason IS NULL")
        .groupBy(*_ENTRY_KEY)
        .agg(*last_values)
        .withColumn("category_key", collation_key("category"))
    )
    merge_keys = [*_ENTRY_KEY, "category_key"]
    target = versions.withColumns(
        {
            "rol_key": collation_key("rol"),
            "category_key": collation_key("subcategoria_capacidad"),
        }
    )

    is_matched = F.isnotnull("category")
    existing = target.join(source.drop("rol"), merge_keys, "left").withColumns(
        {
            "action": F.when(F.isnotnull("fk_fecha_fin"), "history")
            .when(is_matched, "kept")
            .otherwise("closed"),
            "fk_fecha_fin": F.coalesce("fk_fecha_fin", F.when(~is_matched, end_date)),
        }
    )
    added = source.join(
        target.where("fk_fecha_fin IS NULL"), merge_keys, "left_anti"
    ).withColumns(
        {"subcategoria_capacidad": F.col("category"), "action": F.lit("added")}
    )
    return union_by_name([existing, added]).select(*MERGED_SCHEMA)


def _catalog_table(spark: SparkSession, catalog_dir: str) -> PublishedTable:
    return PublishedTable(spark, f"{catalog_dir}/f_capacidad_categoria", MERGED_SCHEMA)


def read_catalog_versions(catalog: Catalog, catalog_dir: str) -> DataFrame:
    """Read the versions last merged into ``catalog_dir``, falling back to ``catalog`` before the first merge."""
    table = _catalog_table(catalog.versions.sparkSession, catalog_dir)
    return catalog.versions if table.mark() is None else table.read().drop("action")


def update_catalog(
    revision: DataFrame, catalog: Catalog, catalog_dir: str, end_date: int
) -> DataFrame:
    """Merge a revision into the catalog stored in ``catalog_dir`` and return the updated table.

    Rejected rows are written to ``rejected_rows`` in the same directory.
    """
    spark = revision.sparkSession
    table = _catalog_table(spark, catalog_dir)
    versions = read_catalog_versions(catalog, catalog_dir)
    rejected_table = PublishedTable(
        spark, f"{catalog_dir}/rejected_rows", REJECTED_SCHEMA
    )
    resolved = resolve_catalog_revision(revision, catalog)
    run_concurrently(
        spark,
        lambda: table.replace(
            merge_catalog_revision(resolved, versions, end_date, catalog.collation),
            mark=end_date,
        ),
        lambda: rejected_table.replace(resolved.where("reason IS NOT NULL")),
    )
    return table.read()


def rescore_and_compare(loader: Loader) -> DataFrame:
    """Rescore every stored period with the loader's catalog and return the overall fact table with ``old_level``."""
    join_keys = ["fk_fecha", *ASSESSMENT_KEY_COLUMNS]
    old_levels = loader.store.read(OVERALL).selectExpr(
        *join_keys, "n_nivel AS old_level"
    )
    loader.rescore()
    return join_null_safe(old_levels, loader.store.read(OVERALL), join_keys)


def catalog_version_merge(
    spark: SparkSession, data_dir: str, end_date: int = DEFAULT_END_DATE
) -> DataFrame:
    """Merge ``hoja_categoria`` into a stored copy of the versioned catalog, and return that copy."""
    revision = read_table(spark, data_dir, "hoja_categoria")
    return update_catalog(
        revision,
        Catalog.open(spark, data_dir),
        new_output_path(spark, "catalog"),
        end_date,
    )


def warehouse_rescore(
    spark: SparkSession, data_dir: str, end_date: int = DEFAULT_END_DATE
) -> DataFrame:
    """Return each stored overall level before and after ``hoja_categoria`` is merged into the catalog."""
    loader = Loader.open(spark, data_dir)
    revision = read_table(spark, data_dir, "hoja_categoria")
    merged, _ = run_concurrently(
        spark,
        lambda: update_catalog(
            revision, loader.catalog, new_output_path(spark, "catalog"), end_date
        ),
        loader.backfill,
    )
    updated_catalog = loader.catalog.with_versions(merged.drop("action"))
    return rescore_and_compare(Loader(loader.staging, updated_catalog, loader.store))
