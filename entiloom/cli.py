"""Run feeds, maintain a workspace and report on it from the command line."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from entiloom.feeds import sample_data
from entiloom.feeds.customer_mapping import map_customers
from entiloom.feeds.customers import (
    FEED_NAME,
    CustomerTables,
    customer_feed,
    file_feed,
    order_aware_feed,
    warehouse_feed,
)
from entiloom.feeds.feed import Feed, MergeRules
from entiloom.feeds.orders import order_feed
from entiloom.feeds.tables import CONNECTOR_FIELDS, ORDERS
from entiloom.jobs import retention, run_records
from entiloom.jobs.dead_letters import reprocess, restage_rejected
from entiloom.jobs.drain import drain
from entiloom.jobs.promote import promote
from entiloom.jobs.run import run_feed
from entiloom.jobs.staging import staging_rows
from entiloom.reports import changes, entities, identities, runs, staging
from entiloom.session import build_session
from entiloom.store.snapshot import Snapshot
from entiloom.store.tables import (
    CHANGE_LOG,
    CONTEXT_FIELDS,
    DEAD_LETTERS,
    ENTITIES,
    INCREMENTAL,
    INITIAL,
    RUNS,
    WORKSPACE_TABLES,
)
from entiloom.store.workspace import Workspace
from entiloom.streaming import sync, views

FEEDS: dict[str, Callable[[SparkSession, str], Feed]] = {
    "customers": lambda spark, folder: customer_feed(
        CustomerTables.load(spark, folder)
    ),
    "customers-and-orders": lambda spark, folder: order_aware_feed(
        CustomerTables.load(spark, folder)
    ),
    "warehouse": lambda spark, folder: warehouse_feed(
        CustomerTables.load_warehouse(spark, folder)
    ),
    "files": file_feed,
    "orders": lambda spark, folder: order_feed(ORDERS.load(spark, folder)),
}

STREAM_TABLES = (sync.APPLIED_OFFSETS, sync.STREAMED_OUTCOMES, *views.VIEWS)
TABLES = WORKSPACE_TABLES | {table.name: table for table in STREAM_TABLES}

REPORTS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "watermarks": lambda snapshot: runs.latest_watermarks(snapshot.read(RUNS)),
    "runs": lambda snapshot: runs.recent_runs(snapshot.read(RUNS)),
    "health": lambda snapshot: runs.daily_health(snapshot.read(RUNS)),
    "backlog": lambda snapshot: staging.backlog(staging_rows(snapshot)),
    "rejects": lambda snapshot: staging.recent_rejects(staging_rows(snapshot)),
    "dead-letters": lambda snapshot: staging.dead_letter_backlog(
        snapshot.read(DEAD_LETTERS), staging_rows(snapshot)
    ),
    "inventory": lambda snapshot: entities.summarize_dimension_coverage(
        snapshot.read(ENTITIES)
    ),
    "changes": lambda snapshot: changes.recent_changes(snapshot.read(CHANGE_LOG)),
    "markers": lambda snapshot: changes.load_markers(snapshot.read(CHANGE_LOG)),
    "near-duplicates": lambda snapshot: identities.find_near_duplicates(
        snapshot.read(ENTITIES)
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command and print its result."""
    args = _build_parser().parse_args(argv)
    result = _run_command(spark or build_session(), args)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(result)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> object:
    if args.command == "generate":
        tables = sample_data.generate_tables(spark, args.scale, datetime.now(UTC))
        return sample_data.export_tables(tables, args.folder)
    workspace = Workspace(spark, args.workspace)
    match args.command:
        case "run":
            feed = replace(
                FEEDS[args.feed](spark, args.source),
                rules=_build_merge_rules(spark, args),
            )
            return run_feed(
                workspace, feed, args.mode, since=args.since, batch_id=args.batch_id
            )
        case "promote":
            return promote(workspace, batch_id=args.batch_id)
        case "drain":
            return drain(
                workspace, batch_id=args.batch_id, rules=_build_merge_rules(spark, args)
            )
        case "reprocess":
            attempts = reprocess(
                workspace,
                args.feed_name,
                map_customers,
                CONNECTOR_FIELDS,
                include_superseded=args.superseded,
            )
            return attempts.groupBy("status", "batch_id", "reason").count()
        case "restage":
            attempts = restage_rejected(
                workspace,
                None,
                _load_context_schema(spark, args),
                include_superseded=args.superseded,
            )
            return attempts.groupBy("status", "batch_id", "reason").count()
        case "cleanup":
            return retention.clean_up(workspace, args.days, apply=args.apply)
        case "purge":
            return retention.purge_abandoned(workspace, args.days)
        case "reap":
            return run_records.reap_stuck_runs(workspace)
        case "seed":
            return run_records.seed_watermarks(
                workspace, args.watermark, *args.new_feeds
            )
        case "compact":
            return retention.compact(workspace, TABLES[args.table])
        case "unused":
            return "\n".join(workspace.unused_folders())
        case "report":
            return REPORTS[args.name](workspace.snapshot())


def _load_context_schema(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return CONTEXT_FIELDS.scan(spark, [args.schema]) if args.schema else None


def _build_merge_rules(spark: SparkSession, args: argparse.Namespace) -> MergeRules:
    return MergeRules(args.effective_only, _load_context_schema(spark, args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="entiloom", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.add_argument(
            "workspace", help="the folder that holds the store and its tables"
        )
        return command_parser

    generate_parser = subparsers.add_parser(
        "generate", help="write invented source tables into a folder"
    )
    generate_parser.add_argument("folder")
    generate_parser.add_argument(
        "--scale", type=float, default=0.01, help="1 gives 100,000 customers"
    )

    run_parser = add_command("run", "run a feed once")
    run_parser.add_argument("feed", choices=FEEDS)
    run_parser.add_argument("source", help="the folder of exported tables or files")
    run_parser.add_argument("--mode", choices=[INITIAL, INCREMENTAL], required=True)
    run_parser.add_argument(
        "--since", help="replay from this watermark instead of the stored one"
    )
    run_parser.add_argument("--batch-id", help="take up this batch where it stopped")

    add_command("promote", "insert the pending initial rows").add_argument("--batch-id")
    drain_parser = add_command("drain", "merge the pending incremental rows")
    scope_group = drain_parser.add_mutually_exclusive_group(required=True)
    scope_group.add_argument(
        "--batch-id", help="the batch to merge, as reprocess and restage print it"
    )
    scope_group.add_argument(
        "--all",
        action="store_true",
        help="merge all batches, the leftovers of failed runs too",
    )
    for merge_parser in (run_parser, drain_parser):
        merge_parser.add_argument(
            "--effective-only",
            action="store_true",
            help="log only rows that alter something",
        )
    restage_parser = add_command(
        "restage", "stage again the refused rows that would pass now"
    )
    for schema_parser in (run_parser, drain_parser, restage_parser):
        schema_parser.add_argument(
            "--schema", help="a Parquet table of context fields that rows must fit"
        )
    reprocess_parser = add_command(
        "reprocess", "map a customer feed's open dead letters again"
    )
    reprocess_parser.add_argument("--feed-name", default=FEED_NAME)
    for retry_parser in (restage_parser, reprocess_parser):
        retry_parser.add_argument(
            "--superseded",
            action="store_true",
            help="also stage rows that newer data has overtaken",
        )

    cleanup_parser = add_command("cleanup", "count the expired staging rows")
    cleanup_parser.add_argument("--apply", action="store_true", help="delete them too")
    for retention_parser in (
        cleanup_parser,
        add_command("purge", "delete old pending rows that no running run owns"),
    ):
        retention_parser.add_argument(
            "--days", type=int, default=retention.RETENTION_DAYS
        )

    add_command("reap", "mark runs as failed that have been running for over an hour")
    seed_parser = add_command("seed", "give a watermark to the feeds that lack one")
    seed_parser.add_argument("watermark")
    seed_parser.add_argument("new_feeds", nargs="*", help="feeds that have no runs yet")
    add_command("compact", "rewrite a table as few, well-sized files").add_argument(
        "table", choices=TABLES
    )
    add_command("unused", "list the data folders that no table uses any more")
    add_command("report", "show a report").add_argument("name", choices=REPORTS)
    return parser
