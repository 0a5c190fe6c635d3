"""Compute provisional levels incrementally while a rating campaign is in progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillgrade.functions.ladders import (
    REQUIREMENTS,
    behaviour_counts,
    capability_counts,
)
from skillgrade.functions.levels import result_label
from skillgrade.operators.groups import aggregate, join_salted
from skillgrade.operators.joins import union_by_name
from skillgrade.schemas import INPUT_SCHEMAS, OVERALL_FACT_SCHEMA, Schema
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.pooling import pool_counters, get_domain_level_key
from skillgrade.scoring.profiles import WAREHOUSE_PROFILE
from skillgrade.scoring.staging import Staging, open_warehouse
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.sources.state import VersionedJsonStore
from skillgrade.sources.tables import create_literal_df, read_table
from skillgrade.sources.workspace import materialize, new_output_path
from skillgrade.streaming.feeds import (
    BATCH_BYTES,
    load_arrival_order,
    read_feed,
    replay,
    start_foreach_batch,
)
from skillgrade.streaming.outputs import AppendOnlyTable

CAPABILITIES = "resultado_capacidad"
BEHAVIOURS = "resultado_comportamiento"


class CatalogChanged(ValueError):
    """Raised when a stream's state was built with a different catalog. The state is left unchanged."""


def _schema(*columns: str) -> Schema:
    return {name: OVERALL_FACT_SCHEMA.get(name, "bigint") for name in columns}


class LiveLevels:
    """Maintains each assessment's domain level, or its overall level if ``with_behaviours`` is set.

    The state store holds each person's counters and the small set of distinct requirements for their roles. Each
    micro-batch writes ``levels`` for the affected people, along with the affected ``assessments``. The tables are
    separate to avoid write amplification: a new rating for a person with a million assessments updates all of
    them by writing only two rows.

    The counters depend on the catalog, so restarting with a different catalog or collation raises
    ``CatalogChanged``. In that case, use a new ``path`` to reprocess the landing directory from the beginning.
    """

    def __init__(
        self, spark: SparkSession, path: str, catalog: Catalog, with_behaviours: bool
    ):
        self._spark = spark
        self._path = path
        self._catalog = catalog
        self._with_behaviours = with_behaviours
        self._counters = capability_counts() | (
            behaviour_counts() if with_behaviours else {}
        )
        # A person has one overall level, but a domain level for each pair of requirements.
        self._level_key = (
            WAREHOUSE_PROFILE.person_key
            if with_behaviours
            else get_domain_level_key(WAREHOUSE_PROFILE)
        )
        self.levels = AppendOnlyTable(
            spark, f"{path}/levels", _schema(*self._level_key, "n_nivel", "nivel")
        )
        self.assessments = AppendOnlyTable(
            spark,
            f"{path}/assessments",
            _schema(*WAREHOUSE_PROFILE.assessment_key, *REQUIREMENTS),
        )

    def read(self) -> DataFrame:
        """Return one row per assessment with its level as of the latest micro-batch."""
        assessments_df = self.assessments.latest(WAREHOUSE_PROFILE.assessment_key)
        levels_df = self.levels.latest(self._level_key)
        return join_salted(
            assessments_df, levels_df, self._level_key, WAREHOUSE_PROFILE.assessment
        ).select("id_carga", *OVERALL_FACT_SCHEMA)

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start streaming from the staging table directories under ``landing_dir``."""
        self._keep_to_one_catalog()
        evidence_df = self._evidence(landing_dir, batch_bytes)
        distinct_requirements = F.collect_set(
            F.when(F.isnotnull("as_core"), F.struct(*REQUIREMENTS))
        )
        people_df = aggregate(
            evidence_df,
            WAREHOUSE_PROFILE.person_key,
            self._counters | {"standards": distinct_requirements},
        )
        assessments_df = aggregate(
            evidence_df,
            WAREHOUSE_PROFILE.assessment_key,
            {name: F.max(name) for name in REQUIREMENTS},
        )
        return start_foreach_batch(
            union_by_name([people_df, assessments_df]),
            self._store,
            self._path,
            trigger_interval,
        )

    def _keep_to_one_catalog(self) -> None:
        metadata_store = VersionedJsonStore(self._spark, f"{self._path}/_catalog")
        current_metadata = {"fingerprint": self._catalog.fingerprint}
        if not (stored_metadata := metadata_store.read()):
            metadata_store.update(current_metadata)
        elif stored_metadata != current_metadata:
            raise CatalogChanged(
                f"{self._path} was begun under another catalog or collation; use a new folder"
            )

    def _evidence(self, landing_dir: str, batch_bytes: int) -> DataFrame:
        capabilities_df = read_feed(self._spark, landing_dir, CAPABILITIES, batch_bytes)
        if self._with_behaviours:
            staging = Staging(
                capabilities_df,
                read_feed(self._spark, landing_dir, BEHAVIOURS, batch_bytes),
            )
            return KeyedRatings.from_staging(staging, self._catalog).evidence()
        staging = Staging(
            capabilities_df,
            create_literal_df(self._spark, [], INPUT_SCHEMAS[BEHAVIOURS]),
        )
        return KeyedRatings.from_staging(staging, self._catalog).capability_evidence()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's state updates. Levels are written first so that every stored assessment has one."""
        updates_df = materialize(updates_df, "changes")
        self.levels.append(
            self._scored(updates_df.where("standards IS NOT NULL")), batch_id
        )
        self.assessments.append(updates_df.where("standards IS NULL"), batch_id)

    def _scored(self, people_df: DataFrame) -> DataFrame:
        """Apply the batch scoring logic, expanding each person to one counter row plus one row per requirement pair."""
        counters_df = people_df.selectExpr(
            *WAREHOUSE_PROFILE.person_key, *self._counters, "0L AS n_domain_rows"
        )
        requirements_df = people_df.selectExpr(
            *WAREHOUSE_PROFILE.person_key, "inline(standards)", "1L AS n_domain_rows"
        )
        pooled_df = pool_counters(
            union_by_name([counters_df, requirements_df]).fillna(
                0, list(self._counters)
            ),
            WAREHOUSE_PROFILE,
        )
        level_column, n_domain_rows = (
            ("overall_level", 0) if self._with_behaviours else ("domain_level", 1)
        )
        levels_df = pooled_df.where(F.col("n_domain_rows") == n_domain_rows)
        return levels_df.withColumns(
            {"n_nivel": F.col(level_column), "nivel": result_label(level_column)}
        )


def stream_domain_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the capability ratings as a stream, with restarts, and return the stored domain levels."""
    levels = LiveLevels(
        spark,
        new_output_path(spark, "live-levels"),
        Catalog.open(spark, data_dir),
        with_behaviours=False,
    )
    replay(
        {CAPABILITIES: read_table(spark, data_dir, CAPABILITIES)},
        load_arrival_order(),
        levels.start,
    )
    return levels.read()


def stream_overall_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both rating types as separate streams, with restarts, and return the stored overall levels."""
    staging, catalog = open_warehouse(spark, data_dir)
    levels = LiveLevels(
        spark, new_output_path(spark, "live-levels"), catalog, with_behaviours=True
    )
    replay(
        {CAPABILITIES: staging.capabilities, BEHAVIOURS: staging.behaviours},
        load_arrival_order(),
        levels.start,
    )
    return levels.read()
