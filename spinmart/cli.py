"""Command-line interface. Run ``python -m spinmart COMMAND`` or pass ``spinmart/__main__.py`` to spark-submit."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from spinmart.maintenance.accounts import erase_closed_accounts
from spinmart.maintenance.archive import archive_facts, retention_report
from spinmart.maintenance.withdrawal import roll_back_delivery
from spinmart.plans import etl
from spinmart.plans.folder_sync import sync_catalogue
from spinmart.plans.incremental import extend_star
from spinmart.plans.inserts import RejectedRowError
from spinmart.plans.strict import load_daily
from spinmart.quality.deliveries import load_errors
from spinmart.registry import discover_queries
from spinmart.reports.daily import build_daily_report
from spinmart.schemas import ALL_TABLES, STAGING_EVENTS
from spinmart.session import build_session
from spinmart.sources.delivery import Delivery, read_catalogue_source, read_log_source
from spinmart.sources.files import Framing, HiddenFilesError, stream_records
from spinmart.sources.json_records import JsonSource, PathMapping
from spinmart.sources.warehouse import Warehouse
from spinmart.streaming import loads, runner

_log = logging.getLogger("spinmart")

_MAX_DISPLAY_ROWS = 100


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(), args.database, args.location)


def _build_delivery(args: Namespace, *, numbered: bool = False) -> Delivery:
    log_source = read_log_source(
        _get_spark_session(), args.log, args.mapping, numbered=numbered
    )
    return Delivery(
        log_source,
        read_catalogue_source(
            _get_spark_session(), args.catalogue, Framing(args.catalogue_framing)
        ),
    )


def _reset(args: Namespace) -> None:
    """Drop and recreate all seven tables."""
    etl.reset_schema(_build_warehouse(args))


def _etl(args: Namespace) -> None:
    """Load a delivery and append all staging data to the star schema."""
    etl.run_etl(
        _build_warehouse(args),
        _build_delivery(args),
        run_id=args.run_id,
        strict=args.strict,
        stop_after=args.stop_after,
    )


def _extend(args: Namespace) -> None:
    """Load a delivery incrementally, appending only new rows to the star schema."""
    extend_star(
        _build_warehouse(args),
        _build_delivery(args),
        run_id=args.run_id,
        strict=args.strict,
    )


def _load(args: Namespace) -> None:
    """Load a delivery into staging."""
    etl.load_staging(
        _build_warehouse(args),
        _build_delivery(args),
        run_id=args.run_id,
        strict=args.strict,
    )


def _load_daily(args: Namespace) -> None:
    """Load each day's files into staging as an all-or-nothing batch."""
    report = load_daily(
        _build_warehouse(args), _build_delivery(args), run_id=args.run_id
    )
    report.orderBy("delivery_day", "table_name").show(_MAX_DISPLAY_ROWS)


def _star(args: Namespace) -> None:
    """Append all staging data to the star schema."""
    etl.build_star(_build_warehouse(args), run_id=args.run_id, strict=args.strict)


def _counts(args: Namespace) -> None:
    """Show row, distinct key and rejected row counts for each table."""
    warehouse = _build_warehouse(args)
    if tables := [table for table in ALL_TABLES if warehouse.exists(table.name)]:
        etl.count_table_rows(warehouse, tables).orderBy("table_name").show()


def _errors(args: Namespace) -> None:
    """Write the records a load would reject, with their line numbers, to load_errors."""
    _build_warehouse(args).replace(
        "load_errors", load_errors(_build_delivery(args, numbered=True))
    ).show(_MAX_DISPLAY_ROWS, truncate=80)


def _erase(args: Namespace) -> None:
    """Delete users with closed accounts from every table with a user_id column."""
    erase_closed_accounts(_build_warehouse(args)).orderBy("table_name").show(
        truncate=False
    )


def _sync(args: Namespace) -> None:
    """Load a folder's catalogue files, skipping those ingested by previous runs."""
    ledger = sync_catalogue(_build_warehouse(args), args.folder)
    ledger.groupBy("run_no", "status").count().orderBy(
        "run_no", "status", ascending=False
    ).show(_MAX_DISPLAY_ROWS)


def _withdraw(args: Namespace) -> None:
    """Roll back one day's delivery from all seven tables."""
    roll_back_delivery(_build_warehouse(args), args.day).orderBy("table_name").show()


def _archive(args: Namespace) -> None:
    """Move fact rows older than a cutoff to an archive database."""
    warehouse = _build_warehouse(args)
    archive = Warehouse(_get_spark_session(), args.archive, args.archive_location)
    archive_facts(warehouse, archive, args.cutoff)
    retention_report(warehouse, archive).orderBy("play_month").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _day(args: Namespace) -> None:
    """Show the most played artists for a given day."""
    build_daily_report(_build_warehouse(args), args.day).orderBy(
        "n_plays", ascending=False
    ).show(_MAX_DISPLAY_ROWS)


def _follow(args: Namespace) -> None:
    """Stream log files into landed_events as they arrive."""
    spark = _get_spark_session()
    mapping = PathMapping.from_file(spark, STAGING_EVENTS, args.mapping)
    writer = loads.load_events(
        JsonSource(stream_records(spark, args.log, Framing.LINES), mapping),
        _build_warehouse(args),
    )
    runner.start(
        spark,
        writer.trigger(availableNow=True) if args.once else writer,
        args.checkpoint,
    ).awaitTermination()


def _list(_: Namespace) -> None:
    """List the available queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _query(args: Namespace) -> None:
    """Run a query on a dataset folder."""
    result = discover_queries()[args.name](_get_spark_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> ArgumentParser:
    database_opts, log_opts, catalogue_opts, run_opts, strict_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    database_opts.add_argument(
        "--database", required=True, help="the database that holds the tables"
    )
    database_opts.add_argument("--location", help="its folder, if not Spark's default")
    log_opts.add_argument(
        "--log", required=True, help="path prefix of the JSON-lines request log"
    )
    log_opts.add_argument(
        "--mapping", required=True, help="JSON file with the log's 18 paths"
    )
    catalogue_opts.add_argument(
        "--catalogue", required=True, help="path prefix of the JSON song catalogue"
    )
    catalogue_opts.add_argument(
        "--catalogue-framing",
        choices=[framing.value for framing in Framing],
        default="whole-file",
    )
    run_opts.add_argument(
        "--run-id", help="names the run; give a stopped run's id to resume it"
    )
    strict_opts.add_argument(
        "--strict",
        action="store_true",
        help="fail at a bad row rather than quarantine it",
    )

    parser = ArgumentParser(
        prog="spinmart", description="A listening-data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("reset", _reset, database_opts)
    etl_parser = add_command(
        "etl", _etl, database_opts, log_opts, catalogue_opts, run_opts, strict_opts
    )
    etl_parser.add_argument(
        "--stop-after", choices=[table.name for table in ALL_TABLES]
    )
    add_command(
        "extend",
        _extend,
        database_opts,
        log_opts,
        catalogue_opts,
        run_opts,
        strict_opts,
    )
    add_command(
        "load", _load, database_opts, log_opts, catalogue_opts, run_opts, strict_opts
    )
    add_command(
        "load-daily", _load_daily, database_opts, log_opts, catalogue_opts, run_opts
    )
    add_command("star", _star, database_opts, run_opts, strict_opts)
    add_command("counts", _counts, database_opts)
    add_command("errors", _errors, database_opts, log_opts, catalogue_opts)
    add_command("erase", _erase, database_opts)
    add_command("sync", _sync, database_opts).add_argument(
        "--folder", required=True, help="the folder of one-object files"
    )
    for name, action in (("withdraw", _withdraw), ("day", _day)):
        add_command(name, action, database_opts).add_argument(
            "--day", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
        )
    archive_parser = add_command("archive", _archive, database_opts)
    archive_parser.add_argument(
        "--archive", required=True, help="the database that takes the old facts"
    )
    archive_parser.add_argument(
        "--archive-location", help="its folder, if not Spark's default"
    )
    archive_parser.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="the first moment that stays",
    )
    follow_parser = add_command("follow", _follow, database_opts, log_opts)
    follow_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    follow_parser.add_argument(
        "--once", action="store_true", help="stop when the files now present are loaded"
    )
    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("folder", metavar="FOLDER")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.action(args)
    except (RejectedRowError, FileNotFoundError, HiddenFilesError) as error:
        _log.error("%s", error)
        return 1
    return 0
