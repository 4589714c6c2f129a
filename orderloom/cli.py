"""Command-line interface. See ``python -m orderloom --help``."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import maintenance
from orderloom.jobs.erasure import erase_inactive
from orderloom.jobs.feed import apply_changes
from orderloom.jobs.lines import read_line_files
from orderloom.jobs.orders import has_decimals, load_orders
from orderloom.jobs.report_pack import build_report_overview, write_report_pack
from orderloom.jobs.requests import Delete, Query, Update, run_requests
from orderloom.jobs.warehouse import run_warehouse
from orderloom.operators.statistics import profile_table
from orderloom.plans.catalog import get_all_queries
from orderloom.rules import ORDER_MONTH
from orderloom.schemas import EXPORT_RECORDS, ORDER_CHANGES, ORDER_LINES
from orderloom.session import build_session
from orderloom.sources.csv_files import csv_export_delimited, read_export
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming import changes, exports
from orderloom.streaming.runner import stream_files, stream_paths

UPDATES = {
    "note-deliveries": maintenance.note_deliveries,
    "prune": maintenance.prune_orders,
}

MERGES = {
    "sync": maintenance.synchronise,
    "refunds": maintenance.mark_refunds,
    "delivered": maintenance.upsert_delivered,
    "export": maintenance.upsert_export,
    "changes": apply_changes,
}

STREAMS = {
    "lines": (exports.LineIngestionJob, EXPORT_RECORDS),
    "rollup": (exports.OrderRollupJob, ORDER_LINES),
    "upserts": (changes.OrderUpsertJob, ORDER_CHANGES),
    "revenue": (changes.CityRevenueJob, ORDER_CHANGES),
    "hourly": (changes.HourlyChangesJob, ORDER_CHANGES),
    "history": (changes.StatusHistoryJob, ORDER_CHANGES),
    "stalled": (changes.StalledOrdersJob, ORDER_CHANGES),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or save it as Parquet."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and (args.job == "upserts") != bool(
        args.initial_orders
    ):
        parser.error("--initial-orders goes with the upserts job, which needs it")
    if args.command == "update" and {bool(args.where), bool(args.set)} != {
        not args.rule
    }:
        parser.error("give either a rule, or --where and --set")
    if getattr(args, "csv", False) and getattr(args, "rule", "export") != "export":
        parser.error("only an export can be merged from CSV")
    if getattr(args, "csv", False) and getattr(args, "job", "lines") != "lines":
        parser.error("only the lines job reads CSV")
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    result = args.run(build_session(args.master), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=40)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return get_all_queries()[args.name](spark, args.data_dir)


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a new order table from an export."""
    return load_orders(
        _read_raw_lines(spark, args), args.output, partition_by=ORDER_MONTH
    ).history()


def _write_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the ten standard reports from an export."""
    return build_report_overview(
        write_report_pack(_read_raw_lines(spark, args), args.output)
    )


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the whole warehouse build from an export."""
    return run_warehouse(_read_raw_lines(spark, args), args.output, args.stop_after)


def _list_versions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the versions of a stored table."""
    return VersionedTable(spark, args.table).history()


def _read_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a stored table: its newest version, a numbered one, or as of a time."""
    table = VersionedTable(spark, args.table)
    return table.read_as_of(args.as_of) if args.as_of else table.read(args.version)


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update the rows of a stored table that meet a condition, or apply a standard rule."""
    if not args.rule:
        return run_requests(spark, args.table, [Update(args.where, args.set)])
    table = VersionedTable(spark, args.table)
    table.apply(UPDATES[args.rule])
    return table.history()


def _delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete the rows of a stored table that meet a condition."""
    return run_requests(spark, args.table, [Delete(args.where)])


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query a stored table: its newest version is the view orders, and --view opens others."""
    views = {"orders": None} | {name: int(version) for name, version in args.view}
    return run_requests(spark, args.table, [Query(args.statement, views, args.export)])


def _summarise_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise every column of a stored table."""
    return profile_table(_read_table(spark, args))


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a version of a stored table as CSV files with a header, into a new folder."""
    df = _read_table(spark, args)
    csv_export_delimited(df, args.folder, args.sep)
    return read_export(spark, args.folder, df.schema, sep=args.sep)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge an extract, a further export or a feed of changes into a stored order table."""
    table = VersionedTable(spark, args.table)
    if args.csv:
        quarantine_path = f"{table.path}/quarantine"
        source = read_line_files(
            spark, args.source, quarantine_path, has_decimals(table.read())
        )
    else:
        source = spark.read.parquet(args.source)
    table.apply(lambda orders: MERGES[args.rule](orders, source))
    return table.history()


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Make an earlier version of a stored table the newest again."""
    table = VersionedTable(spark, args.table)
    table.restore(args.version)
    return table.history()


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase inactive customers' personal data from stored tables. This cannot be undone."""
    tables = [VersionedTable(spark, path) for path in args.tables]
    for path in erase_inactive(tables, args.inactive_since):
        print(f"delete to complete the erasure: {path}")
    return tables[0].history()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files that have arrived in a folder since its last run."""
    make_job, schema = STREAMS[args.job]
    if args.initial_orders:
        make_job = partial(make_job, initial_orders=args.initial_orders)
    if args.csv:
        job = exports.FileIngestionJob(spark, args.output)
        files = stream_paths(spark, args.inbox)
    else:
        job = make_job(spark, args.output)
        files = stream_files(spark, args.inbox, schema)
    if not args.every:
        return job.catch_up(files)
    job.start(files, processingTime=args.every).awaitTermination()
    return job.read()


def _read_raw_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_line_files(
            spark, args.lines, f"{args.output}/quarantine", args.decimals
        )
    return spark.read.parquet(args.lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not the configured one"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result here as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_ingest_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("lines", help="the order-line export, as Parquet")
        subparser.add_argument("output", help="the folder to write to")
        subparser.add_argument(
            "--csv", action="store_true", help="the export is CSV with a header"
        )
        subparser.add_argument(
            "--decimals", action="store_true", help="its amounts have decimals"
        )
        return subparser

    def add_table_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("table", help="the table's path")
        return subparser

    def add_version_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_table_command(name, handler)
        time_travel_group = subparser.add_mutually_exclusive_group()
        time_travel_group.add_argument("--version", type=int)
        time_travel_group.add_argument("--as-of", metavar="TIME")
        return subparser

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="the folder that holds the input tables")

    add_ingest_command("load", _load_orders)
    add_ingest_command("reports", _write_reports)
    add_ingest_command("warehouse", _build_warehouse).add_argument(
        "--stop-after", metavar="STAGE"
    )

    add_table_command("history", _list_versions)
    add_version_command("read", _read_table)
    add_version_command("summary", _summarise_table).set_defaults(rows=100)
    export = add_version_command("export", _export)
    export.add_argument("folder")
    export.add_argument("--sep", default=",", help="the character between fields")
    sql = add_table_command("sql", _run_sql)
    sql.add_argument("statement", help="a SELECT in Spark's SQL")
    sql.add_argument(
        "--view", nargs=2, action="append", default=[], metavar=("NAME", "VERSION")
    )
    sql.add_argument("--export", metavar="FOLDER", help="write the answer here as CSV")

    update = add_table_command("update", _update)
    update.add_argument("rule", nargs="?", choices=UPDATES)
    update.add_argument("--where", metavar="CONDITION")
    update.add_argument("--set", action="append", metavar="'COLUMN = EXPRESSION'")
    add_table_command("delete", _delete).add_argument(
        "--where", metavar="CONDITION", required=True
    )
    merge = add_table_command("merge", _merge)
    merge.add_argument("rule", choices=MERGES)
    merge.add_argument("source", help="the rows to merge, as Parquet")
    merge.add_argument(
        "--csv", action="store_true", help="the export is CSV with a header"
    )
    add_table_command("restore", _restore).add_argument("version", type=int)

    erase = add_command("erase", _erase)
    erase.add_argument(
        "tables", nargs="+", help="the order table and any history of it"
    )
    erase.add_argument("--inactive-since", metavar="TIME", required=True)

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream.add_argument("output", help="the folder for the job's tables and checkpoint")
    stream.add_argument("--csv", action="store_true", help="the files are CSV exports")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream.add_argument(
        "--initial-orders", metavar="PATH", help="what the upserts start from"
    )
    return parser
