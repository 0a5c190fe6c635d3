"""Dispatch requests to the loader, individually or as a batch from a request log."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.functions.text import fold
from skillgrade.plans.loader import Loader, LoadRefused
from skillgrade.schemas import ASSESSMENT_KEY_COLUMNS, ASSESSMENT_NAME_COLUMNS
from skillgrade.scoring.staging import ACCEPTED
from skillgrade.sources.facts import LOAD, OVERALL, PeriodChange
from skillgrade.sources.tables import read_table
from skillgrade.sources.workspace import materialize

log = logging.getLogger(__name__)

# The action that triggers scoring. Requests with any other action are handled by other loaders.
SCORING_ACTION = "EXPERTISE"

IGNORED = "ignored"
EMPTY = "empty"
REFUSED = "refused"
LOADED = "loaded"
OUTCOME_SCHEMA = {
    "id_solicitud": "bigint",
    "id_carga": "bigint",
    "outcome": "string",
    "fk_fecha": "int",
    "verdict": "string",
}


def dispatch_request(loader: Loader, action: str | None, load_id: int | None) -> str:
    """Process one request and return its outcome. A load that fails validation is logged and changes nothing."""
    if action is None or action.rstrip(" ").lower() != SCORING_ACTION.lower():
        return IGNORED
    try:
        return LOADED if loader.load(load_id) else EMPTY
    except LoadRefused as error:
        log.warning("%s", error)
        return REFUSED


def process_requests(loader: Loader, requests: DataFrame) -> DataFrame:
    """Process ``solicitud_carga`` rows as if in ``id_solicitud`` order and return their outcomes (``OUTCOME_SCHEMA``).

    A load overwrites its whole period, so only the latest accepted request for each period is executed.
    That request is also skipped if the store already reflects it or a later one, so late and
    duplicate requests are safe.
    """
    is_scoring = fold("accion_carga").eqNullSafe(SCORING_ACTION.lower())
    requested = (
        requests.where(is_scoring)
        .groupBy("id_carga")
        .agg(F.max("id_solicitud").alias("last_request"))
    )
    verdicts = materialize(
        loader.staging.where(_build_load_range_filter(requested))
        .verdicts()
        .join(requested, "id_carga"),
        "verdicts",
    )

    accepted = verdicts.where(F.col("verdict") == ACCEPTED)
    latest_per_period = accepted.groupBy("fk_fecha").agg(
        F.max_by("id_carga", "last_request"), F.max("last_request")
    )
    changes = (PeriodChange(LOAD, *row) for row in latest_per_period.collect())
    stored = loader.store.changes()
    loader.publish(
        [
            change
            for change in changes
            if _is_newer_request(change, stored.get(change.fk_fecha))
        ]
    )

    outcome = (
        F.when(~is_scoring, IGNORED)
        .when(F.isnull("verdict"), EMPTY)
        .when(F.col("verdict") != ACCEPTED, REFUSED)
        .otherwise(LOADED)
    )
    details = {
        name: F.when(is_scoring, F.col(name)) for name in ("fk_fecha", "verdict")
    }
    return (
        requests.join(verdicts, "id_carga", "left")
        .withColumns({"outcome": outcome, **details})
        .select(*OUTCOME_SCHEMA)
    )


def _build_load_range_filter(loads: DataFrame) -> Column:
    """Build a range filter covering these load ids. Literal bounds let the scan skip the files of other loads."""
    return F.col("id_carga").between(
        *loads.agg(F.min("id_carga"), F.max("id_carga")).first()
    )


def _is_newer_request(incoming: PeriodChange, stored: PeriodChange | None) -> bool:
    if stored is None or stored.id_solicitud is None:
        return True
    if incoming.id_solicitud == stored.id_solicitud:
        return stored.action == LOAD and not stored.finished
    return incoming.id_solicitud > stored.id_solicitud


def _count_overall_rows_per_load(loader: Loader, loads: DataFrame) -> DataFrame:
    """Count each load's overall fact rows without scoring it, since there is one row per distinct assessment key."""
    ratings = (
        loader.staging.where(_build_load_range_filter(loads))
        .ratings()
        .withColumnRenamed("fecha", "fk_fecha")
    )
    assessments = ratings.select(
        "id_carga", "fk_fecha", *ASSESSMENT_NAME_COLUMNS
    ).distinct()
    keyed = (
        loader.catalog.with_keys(assessments, "chapter")
        .select("id_carga", "fk_fecha", *ASSESSMENT_KEY_COLUMNS)
        .distinct()
    )
    return keyed.groupBy("id_carga", "fk_fecha").agg(F.count("*").alias("rows_written"))


def process_requests_with_row_counts(loader: Loader, requests: DataFrame) -> DataFrame:
    """Process a log of new requests and report the overall fact rows each deleted and wrote, as if run in order."""
    initial_counts = (
        loader.store.read(OVERALL)
        .groupBy("fk_fecha")
        .agg(F.count("*").alias("rows_before"))
    )
    outcomes = process_requests(loader, requests)
    load_sizes = _count_overall_rows_per_load(
        loader, outcomes.where(F.col("outcome") == LOADED)
    )

    period_window = Window.partitionBy("fk_fecha").orderBy("id_solicitud")
    row_counts = (
        outcomes.join(load_sizes, ["id_carga", "fk_fecha"])
        .join(initial_counts, "fk_fecha", "left")
        .select(
            "id_solicitud",
            F.coalesce(F.lag("rows_written").over(period_window), "rows_before").alias(
                "rows_deleted"
            ),
            "rows_written",
            F.isnull(F.lead("id_solicitud").over(period_window)).alias("in_force"),
        )
    )
    defaults = {"rows_deleted": 0, "rows_written": 0, "in_force": False}
    return (
        outcomes.drop("verdict")
        .join(row_counts, "id_solicitud", "left")
        .fillna(defaults)
    )


def warehouse_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log into empty fact tables and return the outcome of each request."""
    return process_requests_with_row_counts(
        Loader.open(spark, data_dir), read_table(spark, data_dir, "solicitud_carga")
    )
