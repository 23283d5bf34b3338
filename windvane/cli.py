"""The command line: ``python -m windvane --help``."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windvane.functions.clock import now
from windvane.loading.incremental import load_stations
from windvane.loading.replays import replay_responses
from windvane.operators.worklist import build_single_request
from windvane.plans.catalogue import JOBS
from windvane.schemas import DATE_COL, RESPONSES_SCHEMA
from windvane.session import build_session
from windvane.sources.exports import publish_metrics
from windvane.sources.http import HttpTransport
from windvane.sources.landing import LandingFolder
from windvane.sources.service import DEFAULT_USER_AGENT, RecordedTransport, Service
from windvane.sources.snapshot import Snapshot
from windvane.sources.store import Store
from windvane.streaming.ingest import IngestStream
from windvane.streaming.polling import POLL_INTERVAL, Poller


def _build_service(spark: SparkSession, args: argparse.Namespace) -> Service:
    if args.url:
        return Service(HttpTransport(args.url, args.connections), args.user_agent)
    return Service(
        RecordedTransport(*Snapshot(spark, args.recorded).responses()), args.user_agent
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load what is new for some stations, once."""
    store = Store(spark, args.store)
    run_id = args.run_id or f"load-{now():%Y%m%dT%H%M%S}"
    service = _build_service(spark, args)
    load_stations(
        store, run_id, service, args.stations, args.default_stations, args.as_of
    )
    return store.run(run_id).read("report").drop("response_id")


def _poll(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep loading some stations at an interval."""
    request = build_single_request(spark, now(), args.stations, args.default_stations)
    poller = Poller(Store(spark, args.store), _build_service(spark, args), request)
    poller.poll(args.every).awaitTermination()
    return poller.result()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the responses that another poller lands in a folder as JSON lines."""
    stream = IngestStream(Store(spark, args.store), _build_service(spark, args))
    limit = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    responses = LandingFolder(spark, args.landing, RESPONSES_SCHEMA).follow(**limit)
    stream.start(responses, args.every).awaitTermination()
    return stream.result()


def _replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fill gaps from the responses that an earlier run set aside."""
    store = Store(spark, args.store)
    run_id = args.run_id or f"replay-{now():%Y%m%dT%H%M%S}"
    return replay_responses(
        store, run_id, store.run(args.earlier_run).read(args.part), args.as_of
    )


def _metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish both metrics of a store as JSON lines."""
    return publish_metrics(Store(spark, args.store).readings(), args.as_of, args.folder)


def _retire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Move the readings that neither metric needs to the store's history."""
    store = Store(spark, args.store)
    store.retire(args.as_of)
    return store.history().groupBy(DATE_COL).count()


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL on weather.stations and weather.weather_observations."""
    Store(spark, args.store, namespace="weather").register()
    return spark.sql(args.query)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made job on a snapshot folder."""
    return JOBS[args.name](spark, args.snapshot)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="windvane")
    commands = parser.add_subparsers(required=True)

    def command(action) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.set_defaults(action=action)
        return sub

    actions = (_load, _poll, _ingest, _replay, _metrics, _retire, _sql, _job)
    load, poll, ingest, replay, metrics, retire, sql, job = map(command, actions)
    for sub in (load, poll, ingest, replay, metrics, retire, sql):
        sub.add_argument("store", help="the store's root folder")
    for sub in (load, poll, ingest):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--url", help="the service's base URL")
        source.add_argument(
            "--recorded", help="a snapshot that stands in for the service"
        )
        sub.add_argument("--user-agent", default=DEFAULT_USER_AGENT)
        sub.add_argument("--connections", type=int, default=HttpTransport.connections)
    for sub in (load, poll):
        sub.add_argument("--stations", nargs="+", help="the ids to load")
        sub.add_argument(
            "--default-stations", help="else: a bare id, JSON string or JSON array"
        )
    for sub in (load, replay, metrics, retire):
        sub.add_argument("--as-of", type=datetime.fromisoformat, default=now())
    for sub in (poll, ingest):
        sub.add_argument("--every", default=POLL_INTERVAL)
        sub.add_argument("--once", dest="every", action="store_const", const=None)
    for sub in (load, replay):
        sub.add_argument("--run-id", help="give the id of a stopped run to finish it")
    replay.add_argument(
        "earlier_run", help="the id of the run that set the responses aside"
    )
    replay.add_argument(
        "--part", choices=("quarantine", "overtaken"), default="quarantine"
    )
    ingest.add_argument("landing", help="the folder to follow")
    ingest.add_argument(
        "--batch-bytes", type=int, help="take a backlog in parts, oldest first"
    )
    metrics.add_argument("folder", help="where to create a folder for each metric")
    sql.add_argument("query")
    job.add_argument("name", choices=JOBS, metavar="name", help=", ".join(JOBS))
    job.add_argument("snapshot", help="the folder with the input tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result unless it is to be written."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "stations" in args and not (args.stations or args.default_stations):
        parser.error("give --stations or --default-stations")
    result = args.action(build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
