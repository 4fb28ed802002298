"""The command line: the nightly run, alert dispatch, offboarding, streams and named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from nightmart.alerts.decisions import OUTCOMES
from nightmart.alerts.dispatch import AlertDispatcher
from nightmart.catalog import discover_queries
from nightmart.plans.nightly import STEPS, NightlyJob
from nightmart.plans.offboarding import offboard
from nightmart.quality.reports import ReportHistory
from nightmart.run import DEFAULT_RUN, Run
from nightmart.session import build_session
from nightmart.sources.inputs import InputTables
from nightmart.sources.namespaces import NamespaceCatalog
from nightmart.sources.warehouse import Warehouse
from nightmart.streaming.events import (
    DailyWebStream,
    EventDedupStream,
    VisitSessionizationStream,
)
from nightmart.streaming.feeds import (
    AdUpsertStream,
    FeedIngestStream,
    FeedProgressStream,
    ReconciliationStream,
)
from nightmart.streaming.incidents import IncidentStream

STREAMING_JOBS = {
    job.name: job
    for job in (
        DailyWebStream,
        EventDedupStream,
        VisitSessionizationStream,
        FeedIngestStream,
        AdUpsertStream,
        ReconciliationStream,
        FeedProgressStream,
        IncidentStream,
    )
}

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if an error or a critical check failed the run."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    return args.action(spark, args)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> int:
    run = Run(args.run_date, args.attempt, args.history_days)
    inputs = InputTables(spark, args.data, args.draft)
    warehouse = Warehouse(spark, args.warehouse)
    clients = None
    if args.failed_only:
        clients = ReportHistory(warehouse).failed_clients(run)
    elif args.client:
        clients = spark.range(1).select(explode(lit(args.client)).alias("client_id"))
    if clients is not None and ReportHistory(warehouse).has(run):
        raise SystemExit(
            "a run of some clients needs a new --attempt, to keep the others' reports"
        )
    job = NightlyJob(
        inputs,
        warehouse,
        run,
        carry_forward=args.carry_forward,
        clients=clients,
        strict=not args.lenient,
    )
    outcome = job.execute(args.step)
    if outcome.error is None and args.step in ("all", "transform"):
        NamespaceCatalog(warehouse).publish(
            inputs["deployments"], inputs["source_tables"]
        )
    for prefix in args.register or []:
        _log.info(
            "In the catalog: %s",
            ", ".join(NamespaceCatalog(warehouse).register(prefix)),
        )
    if outcome.succeeded:
        return 0
    if outcome.failed is not None:
        for client_id, error_message in outcome.failed.toLocalIterator():
            _log.error(
                "%s failed: %s",
                client_id,
                error_message or "A critical check did not pass.",
            )
    return 1


def _handle_alerts(spark: SparkSession, args: argparse.Namespace) -> int:
    inputs = InputTables(spark, args.data, args.draft)
    warehouse = Warehouse(spark, args.warehouse)
    dispatcher = AlertDispatcher(warehouse)
    if args.import_issues:
        dispatcher.import_issues(inputs["alert_issues"])
    elif not dispatcher.issues.exists():
        try:
            dispatcher.import_issues(inputs["alert_issues"])
        except (Py4JJavaError, PySparkException) as error:
            _log.warning("Starting without the tracker's issues: %s", error)
    if args.run_date:
        dispatcher.dispatch_run(inputs, Run(args.run_date, args.attempt), args.outcome)
    else:
        dispatcher.dispatch(inputs["deployments"], inputs["run_reports"])
    _log.info("The outbox holds %d message(s)", dispatcher.outbox.read().count())
    return 0


def _handle_offboard(spark: SparkSession, args: argparse.Namespace) -> int:
    offboard(
        Warehouse(spark, args.warehouse), InputTables(spark, args.data)["deployments"]
    )
    return 0


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse)
    if STREAMING_JOBS[args.job] is not ReconciliationStream:
        job = STREAMING_JOBS[args.job](warehouse)
    elif args.data:
        job = ReconciliationStream(
            warehouse, InputTables(spark, args.data)["deployments"]
        )
    else:
        raise SystemExit(
            "the reconciliation stream needs --data for the clients' thresholds"
        )
    job.start(args.inbox, args.every, args.max_files).awaitTermination()
    return 0


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> int:
    query = discover_queries()[args.name]
    accepts_run = "run" in inspect.signature(query).parameters
    result = query(
        spark, args.data, **({"run": Run(args.run_date)} if accepts_run else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")
    path_help = {
        "data": "folder of the input tables",
        "warehouse": "root folder of the stored tables",
        "inbox": "folder with one subfolder of arriving Parquet files per feed",
    }

    def add_command(
        name: str, summary: str, *required_paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for option in required_paths:
            subparser.add_argument(f"--{option}", required=True, help=path_help[option])
        return subparser

    run_parser = add_command(
        "run", "run the nightly job, or one step of it", "data", "warehouse"
    )
    run_parser.add_argument("--run-date", type=date.fromisoformat, required=True)
    run_parser.add_argument("--step", choices=STEPS, default="all")
    run_parser.add_argument(
        "--attempt", type=int, default=1, help="a new one keeps the earlier reports"
    )
    run_parser.add_argument(
        "--history-days", type=int, default=DEFAULT_RUN.history_days
    )
    run_parser.add_argument(
        "--carry-forward",
        action="store_true",
        help="load pulls into the warehouse's own raw tables, not into those of the inputs",
    )
    client_group = run_parser.add_mutually_exclusive_group()
    client_group.add_argument(
        "--client", action="append", help="work on this client only; may repeat"
    )
    client_group.add_argument(
        "--failed-only",
        action="store_true",
        help="work on the clients that have failed tonight",
    )
    run_parser.add_argument(
        "--lenient", action="store_true", help="list bad settings but refuse nobody"
    )
    run_parser.add_argument(
        "--register",
        action="append",
        metavar="PREFIX",
        help="put a client's PREFIX_raw and PREFIX_marts into the catalog; may repeat",
    )
    run_parser.set_defaults(action=_handle_run)

    alerts_parser = add_command(
        "alerts", "open, update or close each client's issue", "data", "warehouse"
    )
    alerts_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="act on this run's reports, not on the latest runs in the run_reports table",
    )
    alerts_parser.add_argument("--attempt", type=int, default=1)
    alerts_parser.add_argument(
        "--outcome", choices=OUTCOMES, help="how that run ended for all clients"
    )
    alerts_parser.add_argument(
        "--import-issues",
        action="store_true",
        help="start again from the alert_issues table",
    )
    alerts_parser.set_defaults(action=_handle_alerts)
    for subparser in (run_parser, alerts_parser):
        subparser.add_argument(
            "--draft", action="store_true", help="use the draft_ settings tables"
        )

    offboard_parser = add_command(
        "offboard", "archive the clients without a deployment", "data", "warehouse"
    )
    offboard_parser.set_defaults(action=_handle_offboard)

    stream_parser = add_command("stream", "run a streaming job", "inbox", "warehouse")
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument("--data", help=path_help["data"])
    stream_parser.add_argument(
        "--every", help="poll at this interval, such as '5 minutes', not just once"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )
    stream_parser.set_defaults(action=_handle_stream)

    query_parser = add_command("query", "run a named query", "data")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=DEFAULT_RUN.run_date
    )
    query_parser.add_argument(
        "--output", help="write all rows to this new folder, not a few to the screen"
    )
    query_parser.set_defaults(action=_handle_query)
    return parser
