"""Publish warehouse loads from a stream of load requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillgrade.plans.dispatch import OUTCOME_SCHEMA, process_requests
from skillgrade.plans.loader import Loader
from skillgrade.schemas import OVERALL_FACT_SCHEMA
from skillgrade.sources.facts import OVERALL
from skillgrade.sources.tables import create_literal_df, read_table
from skillgrade.streaming.feeds import (
    BATCH_BYTES,
    read_feed,
    replay,
    start_foreach_batch,
)
from skillgrade.streaming.outputs import AppendOnlyTable

REQUESTS_TABLE = "solicitud_carga"


class RequestStream:
    """Processes a stream of load requests and records their outcomes alongside the fact tables.

    The store's journal tracks the request applied to each period, so an out-of-order or duplicate request never
    overwrites a newer one, and a partially written micro-batch is completed on replay.
    ``loader_factory`` is called for every micro-batch to pick up newly staged loads.
    """

    def __init__(self, loader_factory: Callable[[], Loader]):
        self._open_loader = loader_factory
        self._store = loader_factory().store
        self._path = f"{self._store.path}/requests"
        self.outcomes = AppendOnlyTable(
            self._store.spark, f"{self._path}/outcomes", OUTCOME_SCHEMA
        )

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> StreamingQuery:
        """Start streaming from the requests directory under ``landing_dir``."""
        requests_df = read_feed(
            self._store.spark, landing_dir, REQUESTS_TABLE, batch_bytes
        )
        return start_foreach_batch(
            requests_df, self.apply, self._path, trigger_interval
        )

    def apply(self, requests_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of requests, unless its outcomes are already recorded."""
        if not self.outcomes.has(batch_id):
            self.outcomes.append(
                process_requests(self._open_loader(), requests_df), batch_id
            )

    def overall_by_request(self) -> DataFrame:
        """Return the overall fact table with the highest request ID applied to each period."""
        changes = [change._asdict() for change in self._store.changes().values()]
        requests_df = create_literal_df(
            self._store.spark, changes, {"fk_fecha": "int", "id_solicitud": "bigint"}
        )
        return (
            self._store.read(OVERALL)
            .join(requests_df, "fk_fecha")
            .select(*OVERALL_FACT_SCHEMA, "id_solicitud")
        )


def stream_warehouse_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the load requests as a stream, with restarts, and return the overall fact table."""
    loader = Loader.open(spark, data_dir)
    stream = RequestStream(lambda: loader)
    replay(
        {REQUESTS_TABLE: read_table(spark, data_dir, REQUESTS_TABLE)},
        F.unix_seconds("solicitado_en"),
        stream.start,
    )
    return stream.overall_by_request()
