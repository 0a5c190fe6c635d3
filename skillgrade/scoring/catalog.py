"""Warehouse dimension tables and the versioned catalog of capability requirements per chapter and role."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.functions.ladders import REQUIREMENTS
from skillgrade.functions.text import COLLATIONS, DEFAULT_COLLATION
from skillgrade.operators.groups import aggregate
from skillgrade.operators.joins import (
    broadcast_if,
    fits_broadcast,
    join_null_safe,
    union_by_name,
)
from skillgrade.sources.tables import read_tables

# The two categories that count towards a domain level, as spelled in the warehouse catalog.
CORE = "Principal"
COMPLEMENTARY = "Complementaria"

DIMENSIONS = ("chapter", "capacidad", "comportamiento")
ROLE_KEY = ("chapter_key", "rol_key")
ENTRY_KEY = (*ROLE_KEY, "capacidad_key")
WEIGHTS = tuple(REQUIREMENTS.values())


@dataclass(frozen=True)
class Catalog:
    """Lookups between names, dimension keys and categories. ``*_key`` columns hold names normalised by the collation.

    Attributes:
        versions: Rows of ``f_capacidad_categoria``. Rows with a null end date are current.
        dimensions: The ``d_<name>`` tables, keyed by name.
        is_small: Whether the tables are small enough to broadcast, based on their measured size.
        scope: Additional columns of ``versions`` used as join keys between ratings and catalog entries.
        collation: The name comparison rule, one of ``COLLATIONS``. Names are normalised by default.
    """

    versions: DataFrame
    dimensions: Mapping[str, DataFrame]
    is_small: bool
    scope: tuple[str, ...] = ()
    collation: str = DEFAULT_COLLATION

    @classmethod
    def of(
        cls,
        versions: DataFrame,
        chapters: DataFrame,
        capabilities: DataFrame,
        behaviours: DataFrame,
    ) -> "Catalog":
        """Build a catalog from four DataFrames, checking once whether they are small enough to broadcast."""
        dimensions = dict(zip(DIMENSIONS, (chapters, capabilities, behaviours)))
        return cls(versions, dimensions, fits_broadcast(versions, *dimensions.values()))

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Catalog":
        return cls.of(
            *read_tables(
                spark,
                data_dir,
                "f_capacidad_categoria",
                *(f"d_{name}" for name in DIMENSIONS),
            )
        )

    def with_versions(self, versions: DataFrame) -> "Catalog":
        """Return a catalog with the given versions and the same dimensions and collation."""
        return Catalog.of(versions, *self.dimensions.values()).under(self.collation)

    def under(self, collation: str) -> "Catalog":
        """Return a copy that uses ``collation`` to compare names, roles and categories."""
        if collation not in COLLATIONS:
            raise ValueError(f"the collation must be one of {', '.join(COLLATIONS)}")
        return replace(self, collation=collation)

    def key(self, column: Column | str) -> Column:
        """Normalise a name column for comparison using the catalog's collation."""
        return COLLATIONS[self.collation](column)

    def lookup(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the catalog is small. Its size must be bounded by that of the catalog and dimensions."""
        return broadcast_if(self.is_small, df)

    def dimension(self, name: str) -> DataFrame:
        """Return a dimension's key as ``fk_<name>``, description as ``<name>`` and normalised name as ``<name>_key``."""
        return self.dimensions[name].select(
            F.col(f"pk_{name}").alias(f"fk_{name}"),
            F.col("descripcion").alias(name),
            self.key("descripcion").alias(f"{name}_key"),
        )

    def with_keys(self, df: DataFrame, *dimension_names: str) -> DataFrame:
        """Look up dimension keys by name. Unmatched names get a null key; names with several keys get one row per key."""
        for name in dimension_names:
            lookup_df = self.lookup(self.dimension(name).drop(name))
            df = df.withColumn(f"{name}_key", self.key(name)).join(
                lookup_df, f"{name}_key", "left"
            )
        return df

    def with_names(self, df: DataFrame, *dimension_names: str) -> DataFrame:
        """Look up dimension names by key. Unmatched keys get a null name."""
        for name in dimension_names:
            df = df.join(self.lookup(self.dimension(name)), f"fk_{name}", "left")
        return df

    @cached_property
    def fingerprint(self) -> str:
        """A checksum of the collation, dimensions and current rows, independent of row order and expired versions."""
        tables = {
            "versions": self.versions.where("fk_fecha_fin IS NULL"),
            **self.dimensions,
        }
        row_hashes = union_by_name(
            table.select(
                F.xxhash64(
                    F.lit(name), F.to_json(F.struct(*sorted(table.columns)))
                ).alias("digest")
            )
            for name, table in tables.items()
        )
        return f"{self.collation}:{row_hashes.selectExpr('sum(CAST(digest AS decimal(38)))').first()[0]}"

    @cached_property
    def entries(self) -> DataFrame:
        """The current catalog rows with dimension names. Duplicates are preserved and each one is counted."""
        current_df = self.with_names(
            self.versions.where("fk_fecha_fin IS NULL"), "chapter", "capacidad"
        )
        category = self.key("subcategoria_capacidad")
        flags = {
            "as_core": category.eqNullSafe(self.key(F.lit(CORE))).cast("bigint"),
            "as_complementary": category.eqNullSafe(
                self.key(F.lit(COMPLEMENTARY))
            ).cast("bigint"),
        }
        name_cols = {
            "rol_key": self.key("rol"),
            "tipo_capacidad": F.col("subcategoria_capacidad"),
        }
        return current_df.withColumns(name_cols | flags)

    @cached_property
    def weights(self) -> DataFrame:
        """The number of ``as_core`` and ``as_complementary`` entries per role and capability."""
        return aggregate(
            self.entries,
            [*self.scope, *ENTRY_KEY],
            {weight: F.sum(weight) for weight in WEIGHTS},
        )

    @cached_property
    def requirements(self) -> DataFrame:
        """The number of core and complementary entries per role."""
        totals = {name: F.sum(weight) for name, weight in REQUIREMENTS.items()}
        return aggregate(self.entries, [*self.scope, *ROLE_KEY], totals)

    def with_standards(self, ratings: DataFrame) -> DataFrame:
        """Join weights and role requirements to ratings on the normalised chapter, role and capability names.

        Weights default to 0 if the role does not list the capability. Requirements stay null for a
        role missing from the catalog, so it meets no level threshold.
        """
        weighted_df = ratings.join(
            self.lookup(self.weights), [*self.scope, *ENTRY_KEY], "left"
        ).fillna(0, WEIGHTS)
        return weighted_df.join(
            self.lookup(self.requirements), [*self.scope, *ROLE_KEY], "left"
        )

    def resolve(self, ratings: DataFrame) -> DataFrame:
        """Add dimension keys, normalised names, weights and requirements to staged capability ratings.

        Weights and requirements are unique per join key, so Spark eliminates these joins when their columns are unused.
        """
        keyed_df = self.with_keys(ratings, "chapter", "capacidad")
        return self.with_standards(keyed_df.withColumn("rol_key", self.key("rol")))

    def with_categories(self, ratings: DataFrame) -> DataFrame:
        """Return one row per resolved rating and matching entry, with its ``tipo_capacidad`` and weights of 0 or 1."""
        join_keys = [*self.scope, *ENTRY_KEY]
        entries = self.lookup(
            self.entries.select(*join_keys, "tipo_capacidad", *WEIGHTS)
        )
        return (
            ratings.drop(*WEIGHTS).join(entries, join_keys, "left").fillna(0, WEIGHTS)
        )

    def as_of(self, periods: Sequence[int]) -> "Catalog":
        """Return a point-in-time catalog with the versions that were valid in each of ``periods``.

        A version is valid from the day after the entry's previous version ended through its own end date.
        """
        entry_keys = ["fk_chapter", "rol_key", "fk_capacidad"]
        versions = self.versions.withColumn("rol_key", self.key("rol"))
        previous_end = F.lag("fk_fecha_fin").over(
            Window.partitionBy(*entry_keys).orderBy(F.asc_nulls_last("fk_fecha_fin"))
        )
        validity_ranges = (
            versions.select(*entry_keys, "fk_fecha_fin")
            .distinct()
            .withColumn("previous_end", previous_end)
        )
        valid_periods = validity_ranges.withColumn(
            "fk_fecha", F.explode(F.lit(list(periods)).cast("array<int>"))
        ).where(
            "coalesce(fk_fecha > previous_end, true) AND coalesce(fk_fecha <= fk_fecha_fin, true)"
        )
        period_versions = join_null_safe(
            versions, valid_periods, [*entry_keys, "fk_fecha_fin"]
        ).drop("rol_key", "previous_end")
        effective_versions = period_versions.withColumn(
            "fk_fecha_fin", F.lit(None).cast("int")
        )
        return replace(self.with_versions(effective_versions), scope=("fk_fecha",))


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows with a null end date, with chapter and capability names in place of keys."""
    return Catalog.open(spark, data_dir).entries.select(
        "chapter", "rol", "capacidad", "tipo_capacidad"
    )


def role_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of core and complementary capabilities per normalised chapter and role name."""
    return Catalog.open(spark, data_dir).requirements.withColumnsRenamed(
        {"chapter_key": "chapter", "rol_key": "rol"}
    )
