"""Command-line interface for running jobs manually or from a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from yieldmart.catalog import QUERIES
from yieldmart.plans import (
    archive,
    daily,
    importing,
    maintenance,
    publish,
    rollback,
    setup,
)
from yieldmart.session import build_session
from yieldmart.settings import DEFAULTS, Settings
from yieldmart.sources.landing import stream_landing_zone
from yieldmart.sources.warehouse import Warehouse
from yieldmart.streaming import responses
from yieldmart.tables import CORE_TABLES, STAGING_TABLES

Command = Callable[[Warehouse, argparse.Namespace], None]

MAINTENANCE_JOBS = {
    "revise-history": maintenance.apply_history_revisions,
    "repair-yields": maintenance.repair_yields,
    "expire-tokens": maintenance.expire_reward_tokens,
    "drop-old-ratings": maintenance.drop_superseded_ratings,
    "compact-files": maintenance.compact_files,
}
STREAMING_JOBS = {
    "pool-snapshots": responses.track_pool_snapshots,
    "token-market": responses.track_token_market,
    "feed-health": responses.track_feed_health,
    "kept-series": responses.match_kept_series,
}


def _init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create the warehouse, and fill its empty tables from exports."""
    setup.set_up(warehouse)
    if args.exports:
        exports = Warehouse(warehouse.spark, args.exports)
        core_dfs = {
            table: exports.read(table) for table in CORE_TABLES if exports.exists(table)
        }
        importing.import_core(warehouse, core_dfs, strict=not args.lenient)
        empty_tables = [
            table for table in STAGING_TABLES if not warehouse.folder_count(table)
        ]
        setup.copy_tables(exports, warehouse, filter(exports.exists, empty_tables))


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load one day's responses, rate the tokens and refresh the marts."""
    settings = Settings(
        symbols=tuple(args.symbols),
        min_tvl_usd=args.min_tvl,
        strict=args.strict,
        revisit_old_snapshots=not args.latest_only,
        rating_levels=args.levels,
    )
    run_options = (settings, args.until, args.resume, args.force)
    daily.run_day(
        warehouse.spark, warehouse.location, args.day, args.landing, *run_options
    )


def _recover(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Merge the batches left in staging and refresh the main mart."""
    daily.recover_backlog(warehouse)


def _roll_back(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Undo the runs after a good day, so that their days can be loaded again."""
    rollback.roll_back(warehouse.spark, warehouse.location, args.good_day)


def _maintain(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Correct or shrink the core tables."""
    MAINTENANCE_JOBS[args.job](warehouse)


def _archive(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Move superseded snapshots, with their history and ratings, to the archive."""
    archive.archive_snapshots(warehouse, args.retention_days)


def _publish(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Replace both marts in the database named by spark.yieldmart.jdbc.url."""
    publish.publish_marts(warehouse, publish.get_configured_database(warehouse.spark))


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep a live table up to date from the landing zone."""
    landing_stream = stream_landing_zone(warehouse.spark, args.landing)
    STREAMING_JOBS[args.job](landing_stream, warehouse, args.every).awaitTermination()


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a report, or a job as a dry run. The warehouse is not changed."""
    result_df = QUERIES[args.name](warehouse.spark, warehouse.location)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _list_unused_folders(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the folders that no table uses any more."""
    for table in warehouse.stored_tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yieldmart")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_cmd(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("warehouse", help="location of the warehouse")
        subparser.set_defaults(command=command)
        return subparser

    init = add_cmd("init", _init)
    init.add_argument("--exports", help="folder of <table>.parquet files")
    init.add_argument(
        "--lenient", action="store_true", help="quarantine bad rows, don't refuse"
    )

    run = add_cmd("run", _run)
    run.add_argument("day", type=date.fromisoformat, help="fetch day, as YYYY-MM-DD")
    run.add_argument(
        "--landing", help="landing zone (default: the table feed_responses)"
    )
    run.add_argument(
        "--symbols", nargs="+", default=DEFAULTS.symbols, help="stablecoins to track"
    )
    run.add_argument(
        "--min-tvl", type=float, default=DEFAULTS.min_tvl_usd, help="in dollars"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on input that is quarantined"
    )
    run.add_argument(
        "--latest-only", action="store_true", help="leave earlier snapshots alone"
    )
    run.add_argument(
        "--until", choices=daily.STEPS, default=daily.STEPS[-1], help="last step"
    )
    run.add_argument(
        "--start-over", dest="resume", action="store_false", help="don't resume"
    )
    run.add_argument(
        "--force", action="store_true", help="run an old day or one without pools"
    )
    run.add_argument(
        "--levels", type=int, default=DEFAULTS.rating_levels, help="of each rating"
    )

    add_cmd("recover", _recover)
    add_cmd("roll-back", _roll_back).add_argument("good_day", type=date.fromisoformat)
    add_cmd("maintain", _maintain).add_argument("job", choices=MAINTENANCE_JOBS)
    add_cmd("archive", _archive).add_argument(
        "retention_days", type=int, help="days that stay live"
    )
    add_cmd("publish", _publish)

    stream = add_cmd("stream", _stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--landing", required=True, help="landing zone")
    stream.add_argument(
        "--every", help="such as '1 minute' (default: stop once caught up)"
    )

    query = add_cmd("query", _query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {q.__doc__.splitlines()[0]}" for name, q in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="new folder for the whole result (default: show its start)"
    )

    add_cmd("unused", _list_unused_folders)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("yieldmart").setLevel(logging.INFO)
    args.command(Warehouse(build_session(), args.warehouse), args)
