"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from crisol import queries
from crisol.operators.conform import SchemaMismatch
from crisol.plans import daily, exchange, landing, master, snapshots, upkeep, warehouse
from crisol.plans.environment import ConfigurationError, Environment, load_environment
from crisol.plans.lists import show_conformed_lines
from crisol.session import build_session
from crisol.sources.documents import DocumentStore
from crisol.sources.drop_folder import DropFolder
from crisol.sources.product_table import ProductTable
from crisol.sources.versioned import VersionConflict, VersionedTable
from crisol.specs import SAP, SOURCES
from crisol.streaming.ingest import ingest_folder
from crisol.streaming.sinks import process_available_data

Command = Callable[[SparkSession, Environment, Namespace], None]

# Errors an operator can fix are reported in one line; all others propagate with a traceback.
_EXPECTED_ERRORS = (
    ConfigurationError,
    SchemaMismatch,
    VersionConflict,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crisol").setLevel(logging.INFO)
    try:
        if args.command == "query":
            _run_query(build_session(), args)
        else:
            environment = load_environment(args.config, args.env)
            args.run(build_session(), environment, args)
    except _EXPECTED_ERRORS as error:
        print(f"crisol {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_daily(spark: SparkSession, environment: Environment, args: Namespace) -> None:
    """Load one day's files into the golden records and, if configured, the warehouse."""
    daily.run_daily(spark, environment, args.source, args.date)


def _run_patch(spark: SparkSession, environment: Environment, args: Namespace) -> None:
    """Apply one day's files as field-level updates using the environment's patch rules."""
    daily.run_patch(spark, environment, args.source, args.date)


def _run_backfill(
    spark: SparkSession, environment: Environment, args: Namespace
) -> None:
    """Backfill files in a date range that are missing from the golden records or warehouse."""
    daily.run_backfill(spark, environment, args.first, args.last, args.source)


def _run_snapshots(
    spark: SparkSession, environment: Environment, args: Namespace
) -> None:
    """Apply the files in a date range and publish one snapshot per date."""
    daily.run_snapshots(spark, environment, args.first, args.last)


def _run_retract(
    spark: SparkSession, environment: Environment, args: Namespace
) -> None:
    """Retract a previously applied file and repair the golden records."""
    daily.run_retraction(spark, environment, args.source, args.date)


def _run_handoff(
    spark: SparkSession, environment: Environment, args: Namespace
) -> None:
    """Write one day's raw files as gzip CSV for an external warehouse loader."""
    files = daily.expected_files(args.source, args.date, args.date)
    for spec, extract_df in daily.read_files(spark, environment, files).items():
        warehouse.hand_off(extract_df, spec, f"{args.folder}/{spec.name}")


def _run_load_folder(
    spark: SparkSession, environment: Environment, args: Namespace
) -> None:
    """Load CSV files from a drop folder, skipping files with missing columns."""
    sinks = daily.open_sinks(spark, environment)
    folder = DropFolder(spark, args.folder, environment.sources, args.spreadsheets)
    landing.load_folder(sinks, folder, partial(daily.read_files, spark, environment))
    if args.new_fields:
        landing.adopt_new_fields(sinks.collection, folder)


def _run_watch_folder(
    spark: SparkSession, environment: Environment, args: Namespace
) -> None:
    """Watch a drop folder and append each new file to its source's raw table exactly once."""
    if environment.raw is None:
        raise ConfigurationError(f"the environment {args.env!r} has no setting 'raw'")
    raw_table = VersionedTable(spark, environment.raw)
    folder = DropFolder(spark, args.folder, environment.sources, args.spreadsheets)
    writer = ingest_folder(folder, raw_table, f"{raw_table.root}/_checkpoint")
    if args.once:
        process_available_data(writer)
    else:
        writer.trigger(processingTime="1 minute").start().awaitTermination()


def _run_consolidate(
    spark: SparkSession, environment: Environment, _args: Namespace
) -> None:
    """Merge golden records that share a product code."""
    upkeep.consolidate(ProductTable(spark, environment.collection))


def _run_repair(
    spark: SparkSession, environment: Environment, _args: Namespace
) -> None:
    """Recompute the derived fields of all golden records."""
    upkeep.repair_derived_fields(ProductTable(spark, environment.collection))


def _run_purge(spark: SparkSession, environment: Environment, args: Namespace) -> None:
    """Archive golden records flagged for deletion by the ERP files in a date range."""
    files = daily.expected_files(SAP.name, args.first, args.last)
    extracts = daily.read_files(spark, environment, files)
    if extracts:
        upkeep.purge(ProductTable(spark, environment.collection), extracts[SAP])


def _run_import(spark: SparkSession, environment: Environment, args: Namespace) -> None:
    """Initialize the collection with records from another store."""
    store = ProductTable(spark, environment.collection)
    exchange.import_collection(store, args.format, dict(args.option))


def _run_export(spark: SparkSession, environment: Environment, args: Namespace) -> None:
    """Append the golden records, or the change set since a version, to another store."""
    store = ProductTable(spark, environment.collection)
    version = snapshots.version_as_of(store, args.as_of) if args.as_of else None
    records_df = master.read_stored_records(store, version)
    export_df = exchange.to_documents(records_df)
    if args.since is not None:
        baseline_df = master.read_stored_records(store, store.version(args.since))
        export_df = exchange.compute_change_set(
            exchange.to_documents(baseline_df), records_df
        )
    export_df.write.save(format=args.format, mode="append", **dict(args.option))


def _run_sync(spark: SparkSession, environment: Environment, args: Namespace) -> None:
    """Insert, replace and delete documents in a folder to match the golden records."""
    records_df = ProductTable(spark, environment.collection).read()
    exchange.sync(records_df, DocumentStore(spark, args.folder)).groupBy(
        "action"
    ).count().show()


def _run_preview(
    spark: SparkSession, environment: Environment, args: Namespace
) -> None:
    """Preview the first lines of one day's files as conformed records."""
    files = daily.expected_files(args.source, args.date, args.date)
    show_conformed_lines(daily.read_files(spark, environment, files))


def _run_compact(
    spark: SparkSession, environment: Environment, _args: Namespace
) -> None:
    """Compact the small files left by loads in the golden record and warehouse tables."""
    sinks = daily.open_sinks(spark, environment)
    for table in (sinks.collection, *sinks.warehouse.values()):
        table.compact()


def _run_status(
    spark: SparkSession, environment: Environment, _args: Namespace
) -> None:
    """Show the collection's latest version and the most recently applied files."""
    store = ProductTable(spark, environment.collection)
    print(f"{store.root} is at version {store.current.number}")
    master.read_stored_ledger(store).orderBy("run_no", ascending=False).show()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report or dry run on a folder of Parquet tables without modifying them."""
    result_df = queries.get_jobs_by_name()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is not a date of the form yyyyMMdd"
        ) from None


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="crisol", description="Product master data on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    source_names = [spec.name for spec in SOURCES]

    env_opts, source_opts, date_opts, range_opts, store_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    env_opts.add_argument(
        "--config", default="crisol.toml", help="default: %(default)s"
    )
    env_opts.add_argument(
        "--env", required=True, help="a table of the configuration file"
    )
    source_opts.add_argument("--source", choices=[*source_names, "all"], default="all")
    date_opts.add_argument(
        "--date",
        type=_parse_date,
        default=date.today(),
        help="yyyyMMdd; default: today",
    )
    range_opts.add_argument("--first", type=_parse_date, required=True, help="yyyyMMdd")
    range_opts.add_argument(
        "--last", type=_parse_date, default=date.today(), help="default: today"
    )
    store_opts.add_argument(
        "--format", default="json", help="a Spark data source; default: json"
    )
    store_opts.add_argument(
        "--option", type=_parse_option, action="append", required=True, help="key=value"
    )

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[env_opts, *parents],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _run_daily, source_opts, date_opts)
    add_command("patch", _run_patch, source_opts, date_opts)
    add_command("backfill", _run_backfill, source_opts, range_opts)
    add_command("snapshots", _run_snapshots, range_opts)
    retract_parser = add_command("retract", _run_retract)
    retract_parser.add_argument("--source", choices=source_names, required=True)
    retract_parser.add_argument(
        "--date", type=_parse_date, required=True, help="yyyyMMdd"
    )
    add_command("hand-off", _run_handoff, source_opts, date_opts).add_argument("folder")
    load_parser = add_command("load-folder", _run_load_folder)
    load_parser.add_argument("folder")
    load_parser.add_argument(
        "--new-fields", action="store_true", help="adopt unknown columns"
    )
    watch_parser = add_command("watch-folder", _run_watch_folder)
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--once", action="store_true", help="stop when it has caught up"
    )
    for subparser in (load_parser, watch_parser):
        subparser.add_argument(
            "--spreadsheets", action="store_true", help="allow BOM and CRLF"
        )
    add_command("preview", _run_preview, source_opts, date_opts)
    add_command("compact", _run_compact)
    add_command("consolidate", _run_consolidate)
    add_command("repair", _run_repair)
    add_command("purge", _run_purge, range_opts)
    add_command("import", _run_import, store_opts)
    export_parser = add_command("export", _run_export, store_opts)
    export_parser.add_argument(
        "--as-of", type=_parse_date, help="take the snapshot of this date"
    )
    export_parser.add_argument(
        "--since", type=int, help="the version that the other store has"
    )
    add_command("sync", _run_sync).add_argument("folder")
    add_command("status", _run_status)

    query_parser = subparsers.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    query_parser.add_argument(
        "name", choices=sorted(queries.get_jobs_by_name()), metavar="name"
    )
    query_parser.add_argument("tables", help="the folder that holds <table>.parquet")
    query_parser.add_argument(
        "--output", help="a new folder for the result; default: show a few rows"
    )
    return parser
