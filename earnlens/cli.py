"""The command line: one subcommand per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from earnlens.errors import EarnlensError
from earnlens.jobs import (
    catch_up,
    migrate,
    refile,
    refresh,
    repair,
    seed,
    triage,
    updates,
)
from earnlens.plans.catalog import NAMED_QUERIES, run_query
from earnlens.session import build_session
from earnlens.settings import Run
from earnlens.sources import exports
from earnlens.sources.landing import Landing, read_seed_folder
from earnlens.sources.layout import Filing, Grain
from earnlens.sources.reports import Reports
from earnlens.sources.sql_names import publish_views
from earnlens.sources.valuation_table import ValuationTable, read_valuations
from earnlens.streaming import bars, jumps, monitors, upserts

log = logging.getLogger(__name__)

_STREAMS = (
    "refresh",
    "staged",
    "bars",
    "valuations",
    "health",
    "status",
    "alerts",
    "jumps",
)

_OPTIONS = {
    "--inputs": {"required": True, "help": "the landing folder"},
    "--table": {"required": True, "help": "the folder of the valuation table"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run (default: now)",
    },
    "--years": {"type": int, "default": Run.years, "help": "years of history to build"},
    "--tickers": {"nargs": "+", "help": "the tickers to cover (default: all)"},
    "--seed-folder": {"help": "read seed files named <ticker>.csv from here"},
    "--history": {"help": "use the history that roll-seed exported to here"},
    "--preserve-known": {
        "action": "store_true",
        "help": "let no missing ratio erase a known one",
    },
    "--expire": {
        "action": "store_true",
        "help": "delete cells that this job wrote and replaced",
    },
    "--grain": {
        "type": Grain,
        "choices": [Grain.YEAR, Grain.MONTH],
        "help": "the periods of a new table (default: month for a stream, else year)",
    },
    "--buckets": {
        "type": int,
        "default": Filing().buckets,
        "help": "into how many cells a new table cuts each period, by ticker",
    },
}
_RUN_OPTIONS = ("--inputs", "--run-time", "--years", "--seed-folder", "--history")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if it refuses to go on, for a scheduler to alert on."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("earnlens").setLevel(logging.INFO)
    try:
        args.command(spark or build_session(), args)
    except EarnlensError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earnlens", description=__doc__)
    parser.set_defaults(years=Run.years, tickers=None, seed_folder=None, history=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    setup = add(_setup, "--table", "--run-time", "--grain", "--buckets")
    setup.add_argument(
        "--name", default="valuations", help="the table's name in the catalog"
    )
    setup.add_argument("--load", nargs="+", default=[], help="Parquet rows to move in")
    add(_refresh, "--table", *_RUN_OPTIONS, "--tickers", "--preserve-known")
    add(_backfill, "--table", *_RUN_OPTIONS, "--tickers", "--preserve-known")
    missed = add(_catch_up, "--table", *_RUN_OPTIONS, "--preserve-known", "--expire")
    missed.add_argument(
        "--since", required=True, type=date.fromisoformat, help="first month due"
    )
    add(_upsert, "--table", "--inputs", "--run-time", "--preserve-known")
    add(_insert, "--table", "--inputs", "--run-time")
    add(_repair, "--table", *_RUN_OPTIONS, "--tickers")
    add(_revisions, "--table", "--inputs", "--run-time", "--output")
    add(_apply_eps, "--table", "--inputs")
    add(_roll_seed, "--output", *_RUN_OPTIONS, "--tickers")
    add(_export, "--table", "--output")
    add(_triage, "--inputs", "--output")
    add(_superseded, "--table")
    recut = add(_refile, "--table")
    recut.add_argument("--grain", **_OPTIONS["--grain"] | {"help": "default: as it is"})
    recut.add_argument(
        "--buckets", type=_positive, help="default: what the fullest period needs"
    )
    recut.add_argument(
        "--name", help="the table's name in the catalog, to renew its views"
    )

    stream = add(_stream, "--inputs", "--run-time", "--grain", "--buckets", "--expire")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--table", required=True, help="the folder of the table to keep current"
    )
    stream.add_argument(
        "--valuations", help="for alerts: the valuation table to judge quotes by"
    )
    stream.add_argument(
        "--interval", help='keep running at this interval, such as "5 minutes"'
    )

    query = add(_query, *_RUN_OPTIONS, "--tickers")
    query.add_argument("name", choices=sorted(NAMED_QUERIES), metavar="name")
    query.add_argument(
        "--valuations", help="read this table in place of stored_valuations"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in NAMED_QUERIES.items()
    )

    sql = add(_sql, "--table")
    sql.add_argument("statement")
    read = add(_read, "--table", "--tickers")
    for bound in ("first", "last"):
        read.add_argument(
            f"--{bound}", type=date.fromisoformat, help=f"the {bound} day to read"
        )
    newest = add(_newest, "--table", "--tickers")
    newest.add_argument(
        "count", type=_positive, help="rows of each named ticker, or else in all"
    )
    for asking in (query, sql, read, newest):
        asking.add_argument(
            "--rows", type=int, default=24, help="how many rows to show"
        )
        asking.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
    return parser


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the valuation table and its views, and move existing rows in."""
    existing = (spark.read.parquet(path) for path in args.load)
    filing = Filing(args.grain or Grain.YEAR, args.buckets)
    migrate.migrate(
        spark, args.name, args.table, existing, _run_from_args(args).time, filing
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build valuations from provider bars, history and live quotes, and upsert them."""
    table = ValuationTable(spark, args.table)
    refresh.refresh(
        _landing_from_args(spark, args),
        table,
        _run_from_args(args),
        args.preserve_known,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Like refresh, with prices rolled up from the trade archive."""
    table = ValuationTable(spark, args.table)
    refresh.backfill(
        _landing_from_args(spark, args),
        table,
        _run_from_args(args),
        args.preserve_known,
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Work off the monthly runs that are due and not yet finished."""
    table = ValuationTable(spark, args.table, expire=args.expire)
    catch_up.catch_up(
        _landing_from_args(spark, args),
        table,
        args.since,
        _run_from_args(args),
        args.preserve_known,
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the batches that other loaders have staged."""
    staged = _landing_from_args(spark, args).read_as_sent("staged_rows")
    table = ValuationTable(spark, args.table)
    updates.upsert_valuations(
        staged, table, args.preserve_known, _run_from_args(args).time
    )


def _insert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the staged batches that replace no row."""
    staged = _landing_from_args(spark, args).read_as_sent("staged_rows")
    updates.insert_valuations(
        staged, ValuationTable(spark, args.table), _run_from_args(args).time
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the rows of older loads up to today's rules, keeping their originals."""
    table = ValuationTable.existing(spark, args.table)
    repair.repair_legacy_rows(
        _landing_from_args(spark, args), table, _run_from_args(args)
    )


def _revisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Before an upsert, keep every version of the rows that its batches will overwrite."""
    staged = _landing_from_args(spark, args).read_as_sent("staged_rows")
    stored = read_valuations(spark, args.table)
    updates.record_revisions(staged, stored, args.output, _run_from_args(args).time)


def _apply_eps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace implied by published EPS."""
    published = _landing_from_args(spark, args).read("published_eps")
    updates.apply_published_eps(published, ValuationTable.existing(spark, args.table))


def _roll_seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export history extended by the last quotes of finished months."""
    log.info(
        "wrote %s",
        seed.roll_quotes_into_seed(
            _landing_from_args(spark, args), args.output, _run_from_args(args)
        ),
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the valuation table as JSON batches."""
    rows = read_valuations(spark, args.table)
    log.info("wrote %s", exports.export_json_batches(rows, args.output))


def _triage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set aside the quote responses that cannot be used."""
    triage.triage(
        _landing_from_args(spark, args).read("quote_responses"),
        Reports(spark, args.output),
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what the table no longer needs, for deletion while no job uses it."""
    for path in ValuationTable.existing(spark, args.table).superseded():
        print(path)


def _refile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut a table that has grown into smaller cells, so that updates and reads touch less of it."""
    refile.refile(
        ValuationTable.existing(spark, args.table), args.grain, args.buckets, args.name
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a stream."""
    landing = _landing_from_args(spark, args)
    path = args.table
    interval = args.interval
    filing = Filing(args.grain or Grain.MONTH, args.buckets)
    match args.name:
        case "refresh":
            table = ValuationTable(spark, path, filing, args.expire)
            query = upserts.refresh_stream(
                landing, table, args.run_time and _run_from_args(args), interval
            )
        case "staged":
            table = ValuationTable(spark, path, filing, args.expire)
            query = upserts.stream_staged_upserts(landing, table, interval)
        case "bars":
            query = bars.stream_monthly_bars(landing, path, interval, filing)
        case "valuations":
            query = bars.stream_live_valuations(landing, path, interval, filing)
        case "health":
            query = monitors.stream_feed_health(landing, path, interval)
        case "status":
            query = monitors.stream_feed_status(landing, path, interval)
        case "alerts":
            stored = landing.read("stored_valuations")
            query = monitors.stream_valuation_alerts(landing, stored, path, interval)
        case "jumps":
            query = jumps.stream_ratio_jumps(landing, path, interval)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query, and show its newest rows or write all of them."""
    result = run_query(
        spark, args.name, _landing_from_args(spark, args), _run_from_args(args)
    )
    if "date" in result.columns and not args.output:
        result = result.orderBy(result.date.desc())
    _output_result(result, args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over `valuations` and its views, such as `valuations_yoy`, without a catalog."""
    publish_views(
        ValuationTable.existing(spark, args.table), "valuations", temporary=True
    )
    _output_result(spark.sql(args.statement), args)


def _read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read some tickers or a range of days, without opening the rest of the table."""
    rows = read_valuations(spark, args.table, args.tickers, args.first, args.last)
    _output_result(
        rows if args.output else rows.orderBy(rows.date.desc(), "ticker"), args
    )


def _newest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the newest rows of some tickers or of the table, without opening older periods."""
    rows = ValuationTable.existing(spark, args.table).read_newest(
        args.count, args.tickers
    )
    _output_result(
        rows if args.output else rows.orderBy(rows.date.desc(), "ticker"), args
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run_from_args(args: argparse.Namespace) -> Run:
    return Run(
        args.run_time or Run.now().time,
        args.years,
        args.tickers and tuple(args.tickers),
    )


def _landing_from_args(spark: SparkSession, args: argparse.Namespace) -> Landing:
    supplied = {}
    if args.seed_folder:
        supplied["ratio_files"] = read_seed_folder(spark, args.seed_folder)
    if args.history:
        supplied["ratio_history"] = exports.read_seed_csv(spark, args.history)
    if getattr(args, "valuations", None):
        supplied["stored_valuations"] = read_valuations(spark, args.valuations)
    return Landing(spark, args.inputs, supplied)
