"""Command-line entry point for schedulers. Exits with a non-zero status on any failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from fleetmart import schemas
from fleetmart.functions.dates import resolve_batch_date
from fleetmart.loading import (
    backfill,
    corrections,
    customers,
    daily,
    dimensions,
    facts,
    named,
)
from fleetmart.loading.deliveries import FileDeliveries, read_or_fail
from fleetmart.plans import all_jobs
from fleetmart.session import build_session
from fleetmart.sources.catalog import Namespace, register_views
from fleetmart.sources.connection import Connection, Tables
from fleetmart.sources.files import Files
from fleetmart.sources.landing import Landing
from fleetmart.sources.scratch import scratch_scope
from fleetmart.sources.warehouse import Warehouse
from fleetmart.streaming import customers as customer_streams
from fleetmart.streaming import rentals as rental_streams
from fleetmart.streaming.inbox import read_inbox
from fleetmart.streaming.sinks import AVAILABLE_NOW_TRIGGER

# Stream name -> (start function, input feeds).
STREAMS = {
    "facts": (rental_streams.start_fact_load, ["rental_feed"]),
    "latest-rentals": (rental_streams.start_latest_rentals, ["rental_feed"]),
    "location-revenue": (rental_streams.start_location_revenue, ["rental_feed"]),
    "feed-health": (rental_streams.start_feed_health, ["rental_feed"]),
    "customer-history": (customer_streams.start_customer_history, ["customer_feed"]),
    "await-customer": (
        customer_streams.start_awaiting_customers,
        ["rental_feed", "customer_feed"],
    ),
}

_LANDING_HELP = (
    "path with {date} for yyyymmdd; end it with / if it names a folder of files"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetmart").setLevel(logging.INFO)
    options.command(options)


def _init(options: argparse.Namespace) -> None:
    """Initialize a warehouse folder from location and car CSV files."""
    spark = build_session()
    seed_dfs = [
        spark.read.csv(
            path, schemas.to_ddl(columns), header=True, escape='"', mode="FAILFAST"
        )
        for path, columns in [
            (options.locations, schemas.LOCATION_LIST),
            (options.cars, schemas.CAR_LIST),
        ]
    ]
    with scratch_scope(spark):
        initial_dims = dimensions.build_initial_dimensions(
            *seed_dfs, options.first_day, options.last_day
        )
        dimensions.set_up_folder(_build_warehouse(options), initial_dims)


def _daily(options: argparse.Namespace) -> None:
    """Load a day's customer and rental files into a warehouse folder, or into named tables."""
    warehouse = _build_warehouse(options)
    feed_source = _build_feed_source(warehouse, options)
    days = daily.requested_days(feed_source, options.date, options.since)
    if not (options.namespace or options.connection):
        daily.load_days(
            warehouse, feed_source, days, options.history, options.keep_rejected
        )
    elif options.keep_rejected:
        raise SystemExit(
            "--keep-rejected works only on the tables of a warehouse folder"
        )
    else:
        named.load_days(
            warehouse.spark, _tables(options), feed_source, days, options.history
        )


def _backfill(options: argparse.Namespace) -> None:
    """Backfill a missed day into a warehouse folder that already contains later days."""
    warehouse = _build_warehouse(options)
    backfill.backfill_day(
        warehouse, _build_feed_source(warehouse, options), options.date
    )


def _replay(options: argparse.Namespace) -> None:
    """Replay quarantined rentals, loading those whose dimension lookups now succeed."""
    warehouse = _build_warehouse(options)
    with scratch_scope(warehouse.spark):
        recovered_df = corrections.replay_quarantine(warehouse).filter("stage IS NULL")
        print(f"{recovered_df.count()} rentals recovered")


def _facts(options: argparse.Namespace) -> None:
    """Append a day's rental files to a fact table in any Spark data source."""
    spark = build_session()
    tables = _tables(options)
    day = resolve_batch_date(options.date)
    with scratch_scope(spark):
        rentals = read_or_fail(Landing(spark, options.rentals), [day])
        facts.load_facts(
            spark, rentals, f"{day:%Y%m%d}", tables, tables, options.store_batch_date
        )


def _stream(options: argparse.Namespace) -> None:
    """Stream Parquet feed files from an inbox folder into a warehouse table."""
    warehouse = _build_warehouse(options)
    start_query, feeds = STREAMS[options.name]
    streams = [read_inbox(warehouse.spark, options.inbox, feed) for feed in feeds]
    trigger = (
        {"processingTime": options.every} if options.every else AVAILABLE_NOW_TRIGGER
    )
    start_query(*streams, warehouse, trigger).awaitTermination()


def _run(options: argparse.Namespace) -> None:
    """Run a registered job against a warehouse folder."""
    job = all_jobs()[options.job]
    if options.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} takes no --target; use --output to keep its result"
        )
    job_kwargs = dict(_parse_job_argument(job, setting) for setting in options.set)
    if options.target:
        job_kwargs["target"] = options.target
    spark = build_session()
    with scratch_scope(spark):
        _write_or_show(job(spark, options.warehouse, **job_kwargs), options)


def _sql(options: argparse.Namespace) -> None:
    """Run Spark SQL against the five star schema tables."""
    spark = build_session()
    register_views(spark, options.warehouse)
    _write_or_show(spark.sql(options.statement), options)


def _unused(options: argparse.Namespace) -> None:
    """List folders not referenced by any table's latest version. Nothing is deleted."""
    warehouse = _build_warehouse(options)
    for name in Files(warehouse.spark).names(options.warehouse):
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _describe(options: argparse.Namespace) -> None:
    """Print a job's description and available settings."""
    job = all_jobs()[options.job]
    print(inspect.getdoc(job))
    for name, default in _job_defaults(job).items():
        print(f"  --set {name}=...  (default: {default})")


def _list(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in all_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _job_defaults(job: Callable) -> dict[str, object]:
    _, _, *optional_params = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in optional_params}


def _parse_job_argument(job: Callable, setting: str) -> tuple[str, object]:
    """Parse a ``name=value`` setting, inferring the value's type from the parameter's default."""
    name, _, raw_value = setting.partition("=")
    defaults = _job_defaults(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no setting {name!r}; it has {list(defaults)}"
        )
    parse_value = {date: date.fromisoformat, int: int}.get(type(defaults[name]), str)
    return name, parse_value(raw_value)


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.warehouse)


def _build_feed_source(
    warehouse: Warehouse, options: argparse.Namespace
) -> FileDeliveries:
    zones = (
        Landing(warehouse.spark, path) for path in (options.customers, options.rentals)
    )
    return FileDeliveries(*zones, warehouse.table("corrupt_files"))


def _tables(options: argparse.Namespace) -> Tables:
    if options.namespace:
        return Namespace(options.namespace)
    return Connection(**json.loads(Path(options.connection).read_text()))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetmart")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder of tables"
            )
        return subparser

    init_cmd = add_command("init", _init)
    for option, columns in [
        ("--locations", schemas.LOCATION_LIST),
        ("--cars", schemas.CAR_LIST),
    ]:
        init_cmd.add_argument(
            option, required=True, help=f"CSV with the header {','.join(columns)}"
        )
    init_cmd.add_argument(
        "--first-day", type=date.fromisoformat, default=dimensions.DEFAULT_FIRST_DAY
    )
    init_cmd.add_argument(
        "--last-day", type=date.fromisoformat, default=dimensions.DEFAULT_LAST_DAY
    )

    daily_cmd = add_command("daily", _daily)
    backfill_cmd = add_command("backfill", _backfill)
    backfill_cmd.add_argument("--date", required=True, help="yyyymmdd")
    for feed_cmd in (daily_cmd, backfill_cmd):
        feed_cmd.add_argument("--customers", required=True, help=_LANDING_HELP)
        feed_cmd.add_argument("--rentals", required=True, help=_LANDING_HELP)
    daily_cmd.add_argument(
        "--since", help="yyyymmdd; also load all deliveries from this day on"
    )
    daily_cmd.add_argument(
        "--merge-then-insert",
        dest="history",
        action="store_const",
        const=customers.MERGE_THEN_INSERT,
        default=customers.CUSTOMER_HISTORY,
        help="insert every delivered customer row, changed or not",
    )
    daily_cmd.add_argument(
        "--keep-rejected", action="store_true", help="store dropped rentals"
    )
    add_command("replay", _replay)

    facts_cmd = add_command("facts", _facts, needs_warehouse=False)
    facts_cmd.add_argument("--rentals", required=True, help=_LANDING_HELP)
    facts_cmd.add_argument(
        "--store-batch-date", action="store_true", help="add it as a 14th column"
    )

    for load_cmd in (daily_cmd, facts_cmd):
        load_cmd.add_argument(
            "--date", help="yyyymmdd; NA or nothing means today in UTC"
        )
        target_group = load_cmd.add_mutually_exclusive_group(
            required=load_cmd is facts_cmd
        )
        target_group.add_argument(
            "--namespace", help="the catalog namespace that holds the star"
        )
        target_group.add_argument(
            "--connection", help="JSON file with a format and its options"
        )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--inbox", required=True, help="holds rental_feed/ and customer_feed/"
    )
    stream_cmd.add_argument(
        "--every", help='keep running, such as "5 minutes"; else stop when done'
    )

    run_cmd = add_command("run", _run)
    run_cmd.add_argument("job", choices=all_jobs(), metavar="job")
    run_cmd.add_argument(
        "--target", help="where the job writes its tables; else it is a trial run"
    )
    run_cmd.add_argument(
        "--set", action="append", default=[], help="such as cutoff=2025-01-01"
    )

    sql_cmd = add_command("sql", _sql)
    sql_cmd.add_argument("statement")

    for query_cmd in (run_cmd, sql_cmd):
        query_cmd.add_argument(
            "--output", help="a new Parquet folder for the whole result"
        )
        query_cmd.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )

    add_command("unused", _unused)
    describe_cmd = add_command("describe", _describe, needs_warehouse=False)
    describe_cmd.add_argument("job", choices=all_jobs(), metavar="job")
    add_command("list", _list, needs_warehouse=False)
    return parser
