"""Track rating campaign progress per load and chapter."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillgrade.functions.text import fold
from skillgrade.operators.groups import aggregate
from skillgrade.operators.joins import union_by_name
from skillgrade.schemas import PEOPLE_COLUMNS
from skillgrade.scoring.staging import KINDS, Staging
from skillgrade.session import register_module_by_value
from skillgrade.sources.workspace import materialize, new_output_path
from skillgrade.streaming.feeds import (
    BATCH_BYTES,
    load_arrival_order,
    read_feed,
    replay,
    start_foreach_batch,
)
from skillgrade.streaming.levels import BEHAVIOURS, CAPABILITIES
from skillgrade.streaming.outputs import AppendOnlyTable

register_module_by_value(__name__)

_GROUP_FIELDS = {"id_carga": "bigint", "fecha": "int", "chapter": "string"}
_COUNT_COLUMNS = (
    "n_paired",
    "n_capability_only",
    "n_behaviour_only",
    "n_rows",
    "n_blank",
)
_EITHER = "either"


def count_progress(staging: Staging) -> DataFrame:
    """Count complete and partial assessments, ratings and blank ratings per load, period and normalised chapter.

    An assessment moves from partial to complete when its second rating type arrives. To avoid retractions, the
    counts are derived from events that occur only once per assessment: its first rating of each type, and its
    first rating of either type.
    """
    ratings_df = staging.ratings().withColumn("chapter", fold("chapter"))
    keys_df = ratings_df.select(*_GROUP_FIELDS, *PEOPLE_COLUMNS, "kind")
    # Streaming dropDuplicates has no map-side aggregation, so deduplicate locally to reduce the shuffle.
    keys_df = keys_df.mapInArrow(_deduplicate_within_batches, keys_df.schema)
    first_seen_df = (
        keys_df.withColumn("first_of", F.explode(F.array("kind", F.lit(_EITHER))))
        .drop("kind")
        .dropDuplicates()
    )
    events_df = union_by_name(
        [
            first_seen_df.drop(*PEOPLE_COLUMNS),
            ratings_df.select(*_GROUP_FIELDS, F.isnull("n_nivel").alias("is_blank")),
        ]
    )

    n_with_capabilities, n_with_behaviours, n_started = (
        F.count_if(F.col("first_of") == kind) for kind in (*KINDS, _EITHER)
    )
    counts = (
        n_with_capabilities + n_with_behaviours - n_started,
        n_started - n_with_behaviours,
        n_started - n_with_capabilities,
        F.count("is_blank"),
        F.count_if("is_blank"),
    )
    return aggregate(events_df, list(_GROUP_FIELDS), dict(zip(_COUNT_COLUMNS, counts)))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.cast(batch.schema).to_batches()


class CampaignProgress:
    """Maintains a table of ``count_progress`` results.

    The state store tracks the assessments seen so far, and each micro-batch writes the updated counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.counts = AppendOnlyTable(
            spark,
            f"{path}/progress",
            _GROUP_FIELDS | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        )

    def read(self) -> DataFrame:
        """Return the counts as of the latest micro-batch."""
        return self.counts.latest(list(_GROUP_FIELDS))

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start streaming from the staging table directories under ``landing_dir``."""
        streams = (
            read_feed(self._spark, landing_dir, table_name, batch_bytes)
            for table_name in (CAPABILITIES, BEHAVIOURS)
        )
        return start_foreach_batch(
            count_progress(Staging(*streams)), self._store, self._path, trigger_interval
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self.counts.append(materialize(updates_df, "changes"), batch_id)


def stream_campaign_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both rating types as streams, with restarts, and return the stored progress counts."""
    staging = Staging.open(spark, data_dir)
    progress = CampaignProgress(spark, new_output_path(spark, "progress"))
    replay(
        {CAPABILITIES: staging.capabilities, BEHAVIOURS: staging.behaviours},
        load_arrival_order(),
        progress.start,
    )
    return progress.read()
