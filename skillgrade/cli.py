"""Score skills assessments: publish warehouse loads, process rating workbooks and run reports."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from skillgrade.functions.text import COLLATIONS, DEFAULT_COLLATION
from skillgrade.plans.catalog_update import read_catalog_versions, update_catalog
from skillgrade.plans.consolidation import consolidate_workbooks
from skillgrade.plans.current_levels import CurrentLevels
from skillgrade.plans.dimension_repair import repair_names
from skillgrade.plans.dispatch import dispatch_request
from skillgrade.plans.erasure import erase_people
from skillgrade.plans.loader import Loader, LoadRefused
from skillgrade.plans.reconcile import reconcile_facts
from skillgrade.plans.result_workbooks import SheetTooLong
from skillgrade.plans.retention import retain_latest_periods
from skillgrade.plans.workbook_batch import WorkbookBatch
from skillgrade.plans.workbook_staging import stage_workbooks
from skillgrade.queries import QUERIES, TOPICS
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Staging, StagingStore
from skillgrade.session import build_session
from skillgrade.sources.catalog_tables import UnsuitableTable
from skillgrade.sources.facts import CopiesRemain, FactStore
from skillgrade.sources.rating_workbooks import Inbox, UnusableCatalog, read_catalog
from skillgrade.sources.state import Folder
from skillgrade.sources.tables import MissingColumns, MissingTable
from skillgrade.sources.workspace import scratch
from skillgrade.streaming.feeds import BATCH_BYTES
from skillgrade.streaming.inbox import WorkbookStream
from skillgrade.streaming.levels import CatalogChanged, LiveLevels
from skillgrade.streaming.loads import RequestStream
from skillgrade.streaming.progress import CampaignProgress

log = logging.getLogger("skillgrade")

Arguments = argparse.Namespace

REFUSED, COPIES_REMAIN = 1, 3
_INPUT_ERRORS = (
    LoadRefused,
    MissingTable,
    MissingColumns,
    UnsuitableTable,
    UnusableCatalog,
    CatalogChanged,
    SheetTooLong,
    FileNotFoundError,
)

_OPTIONS = {
    "data": (
        str,
        "folder with the input tables, each as <name>.parquet; or db:<database>",
    ),
    "staging": (
        str,
        "folder or db:<database> with the two staging tables, if they are not with the other data",
    ),
    "staging-store": (str, "folder of the staging tables that store-loads maintains"),
    "catalog-store": (
        str,
        "folder of the versioned catalog that merge-catalog maintains",
    ),
    "facts": (str, "folder of the three fact tables, or db:<database>"),
    "collation": (
        str,
        "whether case (cs, ci) and accents (as, ai) tell names apart; by default only accents do",
    ),
    "keep": (int, "how many of the latest periods stay"),
    "load-id": (int, "id of a staged load"),
    "action": (str, "the action that the request names"),
    "period": (int, "a period as yyyymmdd"),
    "end-date": (int, "last day of the catalog versions that are closed, as yyyymmdd"),
    "inputs": (str, "folder of rating workbooks"),
    "catalog-file": (str, "the catalog workbook"),
    "output": (str, "where the results go"),
    "run-dir": (
        str,
        "folder for the run's manifest; give the same one again to resume",
    ),
    "landing": (str, "folder with one subfolder of arriving Parquet files per table"),
    "every": (
        str,
        "keep running at this interval, such as '1 minute'; by default stop when caught up",
    ),
    "batch-bytes": (int, "most bytes of input that one batch of a stream takes"),
    "prefix": (
        str,
        "what result names start with; by default as most results in the output folder do",
    ),
    "tables": (str, "what the three view names start with, such as skills.f_resultado"),
    "ids": (str, "Parquet table with the people to erase in column matricula"),
}


def _catalog(spark: SparkSession, args: Arguments) -> Catalog:
    catalog = Catalog.open(spark, args.data).under(args.collation)
    return (
        catalog.with_versions(read_catalog_versions(catalog, args.catalog_store))
        if args.catalog_store
        else catalog
    )


def _open_staging(spark: SparkSession, args: Arguments) -> Staging:
    if args.staging_store:
        return StagingStore(spark, args.staging_store).read()
    return Staging.open(spark, args.staging or args.data)


def _create_loader(spark: SparkSession, args: Arguments) -> Loader:
    return Loader(
        _open_staging(spark, args),
        _catalog(spark, args),
        FactStore.open(spark, args.facts),
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Score one staged load and replace its period in the facts."""
    _create_loader(spark, args).load(args.load_id)


def request(spark: SparkSession, args: Arguments) -> None:
    """Serve one load request and print its outcome."""
    print(dispatch_request(_create_loader(spark, args), args.action, args.load_id))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Publish every period from the staging history, and print the published and the refused loads."""
    loader = _create_loader(spark, args)
    for published in loader.backfill():
        print(published.id_carga, "published")
    for refused in loader.store.refusals.read().orderBy("id_carga").toLocalIterator():
        print(*refused)


def withdraw(spark: SparkSession, args: Arguments) -> None:
    """Take one period out of the facts."""
    _create_loader(spark, args).withdraw(args.period)


def rescore(spark: SparkSession, args: Arguments) -> None:
    """Score the stored periods, or one of them, again under the current catalog and the collation of their load."""
    _create_loader(spark, args).rescore(None if args.period is None else [args.period])


def resume(spark: SparkSession, args: Arguments) -> None:
    """Finish the changes to the facts that stopped halfway."""
    for change in _create_loader(spark, args).resume():
        print("finished", change.action, "of", change.fk_fecha)


def serve(spark: SparkSession, args: Arguments) -> None:
    """Register the facts as views for ordinary SQL. Later commands keep them current."""
    FactStore(spark, args.facts).serve_as(args.tables)


def superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the folders of the facts that no longer count, for a retention job to remove."""
    for table in FactStore.open(spark, args.facts).tables.values():
        for folder in table.superseded():
            print(folder)


def retain(spark: SparkSession, args: Arguments) -> None:
    """Withdraw all but the latest periods. Print the folders that still hold old rows, and fail while there are any."""
    retain_latest_periods(FactStore.open(spark, args.facts), args.keep)


def store_loads(spark: SparkSession, args: Arguments) -> None:
    """Add staged loads to a staging store, from which people can later be erased."""
    StagingStore(spark, args.staging_store).replace(Staging.open(spark, args.staging))


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase people from facts and staging store. Print the folders with old copies, and fail while there are any."""
    staged = (
        StagingStore(spark, args.staging_store).tables if args.staging_store else {}
    )
    tables = staged | FactStore.open(spark, args.facts).tables
    for table in tables.values():
        if not Folder(spark, table.uri).exists():
            raise FileNotFoundError(f"there is no table at {table.uri}")
    erase_people(spark.read.parquet(args.ids), tables.values())


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Write out where the facts differ from what the staging history gives, and repair those periods."""
    summary = reconcile_facts(
        _create_loader(spark, args), args.output, repair=not args.dry_run
    )
    for row in (
        summary.where("n_surplus + n_missing > 0")
        .orderBy("fk_fecha", "fact")
        .toLocalIterator()
    ):
        print(
            row.fk_fecha,
            row.fact,
            f"{row.n_surplus} surplus and {row.n_missing} missing rows",
        )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Write a new data folder in which every staged name has a dimension key."""
    repair_names(_open_staging(spark, args), _catalog(spark, args), args.output)


def merge_catalog(spark: SparkSession, args: Arguments) -> None:
    """Merge the catalog workbook into the versioned catalog."""
    edition, _ = read_catalog(spark, args.catalog_file)
    catalog = Catalog.open(spark, args.data).under(args.collation)
    update_catalog(edition, catalog, args.catalog_store, args.end_date).groupBy(
        "action"
    ).count().show()


def current_levels(spark: SparkSession, args: Arguments) -> None:
    """Bring the table of each person's latest level up to date."""
    CurrentLevels(spark, args.output).update(
        _open_staging(spark, args), _catalog(spark, args)
    )


def workbooks(spark: SparkSession, args: Arguments) -> None:
    """Score a folder of rating workbooks and write a numbered result for each."""
    batch = WorkbookBatch(
        spark, args.inputs, args.catalog_file, args.output, args.run_dir, args.prefix
    )
    print(
        f"{batch.run().count()} results and {batch.unusable.read().count()} unusable workbooks; see {batch.run_dir}"
    )


def stage(spark: SparkSession, args: Arguments) -> None:
    """Turn a folder of rating workbooks into new staging tables."""
    stage_workbooks(Inbox.read(spark, args.inputs), args.output)


def consolidate(spark: SparkSession, args: Arguments) -> None:
    """Write one level per person and period from a folder of rating workbooks, and the workbooks that disagree."""
    catalog, _ = read_catalog(spark, args.catalog_file)
    levels = consolidate_workbooks(Inbox.read(spark, args.inputs), catalog, args.output)
    print(
        f"{levels.count()} levels, {levels.where('conflicting').count()} of them from workbooks that disagree"
    )


def watch_requests(spark: SparkSession, args: Arguments) -> None:
    """Publish loads as their requests arrive."""
    RequestStream(lambda: _create_loader(spark, args)).start(
        args.landing, args.every, args.batch_bytes
    ).awaitTermination()


def watch_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Score rating workbooks as they arrive, into three tables."""
    stream = WorkbookStream(spark, args.inputs, args.catalog_file, args.output)
    stream.start(args.every, args.batch_bytes).awaitTermination()


def watch_levels(spark: SparkSession, args: Arguments) -> None:
    """Keep provisional overall levels current as ratings arrive."""
    levels = LiveLevels(spark, args.output, _catalog(spark, args), with_behaviours=True)
    levels.start(args.landing, args.every, args.batch_bytes).awaitTermination()


def watch_progress(spark: SparkSession, args: Arguments) -> None:
    """Keep counts of finished and half-done assessments current as ratings arrive."""
    CampaignProgress(spark, args.output).start(
        args.landing, args.every, args.batch_bytes
    ).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a query, and write it as a new Parquet table or show its first rows."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skillgrade", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, required: Sequence[str], optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        for name in (*required, *optional):
            kind, meaning = _OPTIONS[name]
            choices = list(COLLATIONS) if name == "collation" else None
            command.add_argument(
                f"--{name}",
                type=kind,
                choices=choices,
                required=name in required,
                help=meaning,
            )
        command.set_defaults(
            run=run, batch_bytes=BATCH_BYTES, collation=DEFAULT_COLLATION
        )
        return command

    warehouse = ["data", "facts"]
    pace = ["every", "batch-bytes"]
    sources = ["staging", "staging-store", "catalog-store", "collation"]
    add(load, [*warehouse, "load-id"], sources)
    add(request, [*warehouse, "action", "load-id"], sources)
    add(backfill, warehouse, sources)
    add(withdraw, [*warehouse, "period"], sources)
    add(rescore, warehouse, [*sources, "period"])
    add(resume, warehouse, sources)
    add(serve, ["facts", "tables"])
    add(superseded, ["facts"])
    add(retain, ["facts", "keep"])
    add(store_loads, ["staging", "staging-store"])
    add(erase, ["facts", "ids"], ["staging-store"])
    add(reconcile, [*warehouse, "output"], sources).add_argument(
        "--dry-run", action="store_true", help="only report"
    )
    add(repair, ["data", "output"], sources)
    add(
        merge_catalog,
        ["data", "catalog-file", "catalog-store", "end-date"],
        ["collation"],
    )
    add(current_levels, ["data", "output"], sources)
    add(workbooks, ["inputs", "catalog-file", "output"], ["run-dir", "prefix"])
    add(stage, ["inputs", "output"])
    add(consolidate, ["inputs", "catalog-file", "output"])
    add(watch_requests, [*warehouse, "landing"], [*sources, *pace])
    add(watch_workbooks, ["inputs", "catalog-file", "output"], pace)
    add(
        watch_levels,
        ["data", "landing", "output"],
        ["catalog-store", "collation", *pace],
    )
    add(watch_progress, ["landing", "output"], pace)
    add(query, ["data"], ["output"]).add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    commands.add_parser("queries", help="List the queries.").set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the input was refused, and 3 if the printed folders must be removed."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for topic, queries in TOPICS.items():
            print(
                topic,
                *(
                    f"  {query.__name__:28}{query.__doc__.splitlines()[0]}"
                    for query in queries
                ),
                sep="\n",
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch():
            args.run(SparkSession.getActiveSession() or build_session(), args)
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return REFUSED
    except CopiesRemain as error:
        log.error("%s", error)
        print(*error.folders, sep="\n")
        return COPIES_REMAIN
    return 0
