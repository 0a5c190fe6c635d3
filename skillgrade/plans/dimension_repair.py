"""Resolve every staged name to a dimension key by correcting misspellings and inserting the rest as new members."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.levels import DOMAIN_KEY
from skillgrade.operators.groups import with_sorted_positions
from skillgrade.operators.joins import broadcast_if, fits_broadcast, union_by_name
from skillgrade.plans.loader import Loader
from skillgrade.quality.ratings import suggest_names
from skillgrade.scoring.catalog import DIMENSIONS, Catalog
from skillgrade.scoring.staging import Staging
from skillgrade.session import run_concurrently
from skillgrade.sources.facts import BEHAVIOUR, CAPABILITY, OVERALL, FactStore
from skillgrade.sources.workspace import materialize, new_output_path, save, scoped

_FACT_BY_DIMENSION = dict(zip(DIMENSIONS, (OVERALL, CAPABILITY, BEHAVIOUR)))


@scoped
def repair_names(
    staging: Staging, catalog: Catalog, output_dir: str
) -> tuple[Staging, Catalog]:
    """Write a new data directory with corrected staging tables, extended dimensions and the unchanged catalog.

    An unmatched name is replaced with the spelling from ``suggest_names``. If there is no suggestion, it is normalized
    by the catalog's collation and added to the dimension, so equivalent names become one member. New surrogate keys
    are assigned in name order, starting above the highest key in use.
    """
    unmatched = materialize(suggest_names(staging, catalog), "unmatched")
    is_small = fits_broadcast(unmatched)
    new_members = _build_new_members(unmatched, catalog)

    def write_corrected_ratings(kind: str, ratings: DataFrame) -> DataFrame:
        for name in ("chapter", kind):
            corrections = unmatched.where(F.col("dimension") == name).selectExpr(
                f"raw_name AS {name}", "suggested_name"
            )
            joined = ratings.join(broadcast_if(is_small, corrections), name, "left")
            ratings = joined.withColumn(
                name, F.coalesce("suggested_name", name)
            ).select(*ratings.columns)
        return save(ratings, f"{output_dir}/resultado_{kind}.parquet", ["id_carga"])

    def write_extended_dimension(name: str) -> DataFrame:
        new_rows = new_members.where(F.col("dimension") == name).selectExpr(
            f"member_key AS pk_{name}", "descripcion"
        )
        return save(
            catalog.dimensions[name].unionByName(new_rows),
            f"{output_dir}/d_{name}.parquet",
        )

    capabilities, behaviours, *catalog_tables = run_concurrently(
        unmatched.sparkSession,
        *(
            partial(write_corrected_ratings, kind, ratings)
            for kind, ratings in staging.by_kind().items()
        ),
        partial(save, catalog.versions, f"{output_dir}/f_capacidad_categoria.parquet"),
        *(partial(write_extended_dimension, name) for name in DIMENSIONS),
    )
    return Staging(capabilities, behaviours), Catalog.of(*catalog_tables).under(
        catalog.collation
    )


def _members(catalog: Catalog) -> DataFrame:
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS dimension", f"pk_{name} AS member_key", "descripcion"
        )
        for name, df in catalog.dimensions.items()
    )


def _build_new_members(unmatched: DataFrame, catalog: Catalog) -> DataFrame:
    """Assign surrogate keys to unmatched names that have no suggested spelling.

    The catalog's foreign keys count as used: one may be orphaned, and a new member must not inherit that catalog row.
    """
    foreign_keys = "stack(2, 'chapter', fk_chapter, 'capacidad', fk_capacidad) AS (dimension, member_key)"
    used_keys = union_by_name(
        [_members(catalog), catalog.versions.selectExpr(foreign_keys)]
    )
    max_keys = used_keys.groupBy("dimension").agg(F.max("member_key").alias("highest"))
    names = unmatched.where("suggested_name IS NULL").select(
        "dimension", catalog.key("raw_name").alias("descripcion")
    )
    numbered = with_sorted_positions(names.distinct(), ["dimension"], ["descripcion"])
    numbered = numbered.join(max_keys, "dimension", "left")
    surrogate_key = f"greatest(highest, {DOMAIN_KEY}) + 1 + position AS member_key"
    return materialize(
        numbered.selectExpr("dimension", surrogate_key, "descripcion"), "members"
    )


def _read_key_references(store: FactStore) -> DataFrame:
    return union_by_name(
        store.read(fact).selectExpr(
            f"'{name}' AS dimension", f"fk_{name} AS member_key", "n_nivel"
        )
        for name, fact in _FACT_BY_DIMENSION.items()
    )


def warehouse_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unmatched names, republish the facts, and count each member's fact rows before and after."""
    loader = Loader.open(spark, data_dir)
    keys = ["dimension", "member_key"]
    _, (staging, catalog) = run_concurrently(
        spark,
        loader.backfill,
        lambda: repair_names(
            loader.staging, loader.catalog, new_output_path(spark, "repaired")
        ),
    )
    before = (
        _read_key_references(loader.store)
        .groupBy(*keys)
        .agg(F.count("*").alias("rows_before"))
    )
    Loader(staging, catalog, loader.store).backfill()
    after = (
        _read_key_references(loader.store)
        .groupBy(*keys)
        .agg(F.count("*").alias("rows_after"), F.avg("n_nivel").alias("mean_after"))
    )
    existing = _members(loader.catalog).select(*keys, F.lit(False).alias("added"))
    report = (
        _members(catalog)
        .join(existing, keys, "left")
        .join(before, keys, "left")
        .join(after, keys, "left")
    )
    return report.fillna({"added": True, "rows_before": 0, "rows_after": 0})
