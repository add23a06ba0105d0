"""Command-line interface for loading, refreshing and querying a warehouse."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from airledger.plans.backfill import backfill
from airledger.plans.load import (
    open_mirror,
    open_warehouse,
    own_responses,
    build_remote_service,
    run_load,
)
from airledger.plans.maintenance import rebuild_mirror
from airledger.plans.renumbering import renumber
from airledger.registry import all_queries
from airledger.schemas import READINGS
from airledger.session import build_session
from airledger.settings import LoadSettings, Secrets
from airledger.sinks.warehouse import Warehouse
from airledger.sources.gazetteer import read_gazetteer
from airledger.streaming.polling import LivePollSource, Poller
from airledger.streaming.readings import RefreshReadings
from airledger.workspace import releasing_stages


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    jobs = {
        "load": _load,
        "refresh": _refresh,
        "poll": _poll,
        "backfill": _backfill,
        "renumber": _renumber,
        "compact": _compact,
        "mirror": _mirror,
        "sql": _sql,
    }
    handlers = jobs | {"query": _query, "list": _list}
    commands = {
        name: subparsers.add_parser(name, help=handler.__doc__)
        for name, handler in handlers.items()
    }
    for name, handler in handlers.items():
        commands[name].set_defaults(run=handler)
    for name in jobs:
        commands[name].add_argument("settings", help="TOML file of load settings")
    commands["refresh"].add_argument(
        "--once", action="store_true", help="take what has landed and stop"
    )
    commands["compact"].add_argument(
        "--buckets", type=int, help="also rewrite each month in this many partitions"
    )
    commands["sql"].add_argument("statement")
    commands["query"].add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those in the list"
    )
    commands["query"].add_argument(
        "data_dir", help="a warehouse, or any folder of <table>.parquet"
    )
    for name in ("backfill", "renumber", "sql", "query"):
        commands[name].add_argument(
            "--output",
            help="new folder for the result as Parquet, instead of a preview",
        )
    return parser


def _load(options: argparse.Namespace) -> None:
    """Run a batch load to populate or refresh the warehouse."""
    settings = LoadSettings.from_file(options.settings)
    with releasing_stages(spark := build_session()):
        run_load(spark, settings, Secrets.from_environment())


def _refresh(options: argparse.Namespace) -> None:
    """Continuously upsert responses as they arrive."""
    settings = LoadSettings.from_file(options.settings)
    interval = None if options.once else settings.refresh_seconds
    warehouse = open_warehouse(build_session(), settings)
    mirror = open_mirror(warehouse.spark, settings, Secrets.from_environment())
    select_responses = partial(own_responses, warehouse, settings)
    job = RefreshReadings(
        warehouse, select_responses, settings.job_name, settings.as_logged(), mirror
    )
    job.start(settings.required("responses"), interval).awaitTermination()


def _poll(options: argparse.Namespace) -> None:
    """Continuously poll the readings service for new data."""
    settings = LoadSettings.from_file(options.settings)
    secrets = Secrets.from_environment()
    warehouse = open_warehouse(build_session(), settings)
    poller = Poller(
        warehouse,
        LivePollSource(build_remote_service(settings, secrets), warehouse.rejects),
        settings.province_ids,
        settings.refresh_seconds,
        settings.look_back_seconds,
        job_name=settings.job_name,
        mirror=open_mirror(warehouse.spark, settings, secrets),
    )
    poller.start(since=int(time.time())).awaitTermination()


def _backfill(options: argparse.Namespace) -> None:
    """Backfill missing hours in the configured date range from the readings service."""
    settings = LoadSettings.from_file(options.settings)
    secrets = Secrets.from_environment()
    with releasing_stages(spark := build_session()):
        warehouse = open_warehouse(spark, settings)
        mirror = open_mirror(spark, settings, secrets)
        _output_result(
            backfill(
                warehouse, build_remote_service(settings, secrets), settings, mirror
            ),
            options.output,
        )


def _renumber(options: argparse.Namespace) -> None:
    """Migrate the warehouse and its mirror to the province ids in the configured gazetteer."""
    settings = LoadSettings.from_file(options.settings)
    with releasing_stages(spark := build_session()):
        gazetteer = read_gazetteer(spark, settings.required("gazetteer"))
        report = renumber(
            open_warehouse(spark, settings), gazetteer, settings.provinces_at_centroid
        )
        if mirror := open_mirror(spark, settings, Secrets.from_environment()):
            rebuild_mirror(mirror, settings.warehouse)
        _output_result(report, options.output)


def _compact(options: argparse.Namespace) -> None:
    """Compact pending changes into the readings table to speed up reads."""
    readings = open_warehouse(
        build_session(), LoadSettings.from_file(options.settings)
    ).table(READINGS)
    if options.buckets:
        readings.reorganise(options.buckets)
    else:
        readings.fold()


def _mirror(options: argparse.Namespace) -> None:
    """Overwrite the mirror database's tables with the warehouse tables."""
    settings = LoadSettings.from_file(options.settings)
    settings.required("mirror_url")
    rebuild_mirror(
        open_mirror(build_session(), settings, Secrets.from_environment()),
        settings.warehouse,
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse's tables and views."""
    settings = LoadSettings.from_file(options.settings)
    warehouse = Warehouse.open(build_session(), settings.warehouse, settings.database)
    _output_result(warehouse.sql(options.statement), options.output)


def _query(options: argparse.Namespace) -> None:
    """Run a query by name."""
    with releasing_stages(spark := build_session()):
        _output_result(
            all_queries()[options.name](spark, options.data_dir), options.output
        )


def _list(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _output_result(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
