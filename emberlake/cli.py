"""Command-line interface that exposes each job as a non-interactive command for schedulers."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from emberlake import queries, schemas
from emberlake.plans import audit, inferred, refresh, report, staging, star, upserts
from emberlake.runtime.scratch import materialize
from emberlake.runtime.session import build_session
from emberlake.sources import extracts
from emberlake.sources.database import Database
from emberlake.sources.warehouse import Warehouse
from emberlake.streaming import activity, csv_ingest, monitoring, runner, tables

WAREHOUSE_VARIABLE = "EMBERLAKE_WAREHOUSE"
DATABASE_VARIABLE = "EMBERLAKE_DATABASE_URI"

# Job name -> (landing directory reader, job function).
STREAM_JOBS = {
    "csv-ingest": (csv_ingest.read_exports, csv_ingest.ingest_exports),
    "staging": (runner.read_feed, tables.stage_first_versions),
    "facts": (runner.read_feed, tables.upsert_facts),
    "trend": (runner.read_feed, tables.maintain_trend),
    "battalion-windows": (runner.read_feed, activity.count_battalion_windows),
    "episodes": (runner.read_feed, activity.gather_episodes),
    "quality": (runner.read_feed, monitoring.monitor_quality),
    "lateness": (runner.read_feed, monitoring.route_by_lateness),
}

Arguments = argparse.Namespace


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _build_source(args: Arguments) -> extracts.Source:
    header_mapping = {**schemas.HEADER_FIELDS, **dict(args.header)}
    return extracts.Source(
        args.input,
        args.format,
        header_mapping,
        time_formats=args.time_format,
        detail_headers=args.keep,
    )


def _run_reset(spark: SparkSession, args: Arguments) -> None:
    """Drop the nine warehouse tables and recreate them empty."""
    refresh.reset_warehouse(_build_warehouse(spark, args))


def _run_audit(spark: SparkSession, args: Arguments) -> None:
    """Write audit tables of what a load of an extract would fill in or drop."""
    audit.audit_extract(_build_source(args), _build_warehouse(spark, args)).orderBy(
        "table_name"
    ).show(truncate=False)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Replace the staging table from an extract."""
    print(
        f"{staging.load_staging(_build_source(args), _build_warehouse(spark, args), args.limit)} rows read"
    )


def _run_star(spark: SparkSession, args: Arguments) -> None:
    """Replace the dimensions and facts from the stored staging table."""
    warehouse = _build_warehouse(spark, args)
    details_df = (
        warehouse.read(schemas.DETAILS_TABLE)
        if warehouse.exists(schemas.DETAILS_TABLE)
        else None
    )
    star.load_star(
        warehouse.read(schemas.STAGING_TABLE, schemas.STAGING), warehouse, details_df
    )


def _run_infer(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files of any layout, with every column's type inferred from all its cells."""
    inferred.load_inferred(args.input, _build_warehouse(spark, args))


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the whole warehouse from an extract."""
    retry_policy = refresh.RetryPolicy(args.retries, args.retry_delay)
    counts_df = refresh.full_refresh(
        _build_source(args),
        _build_warehouse(spark, args),
        not args.staging_only,
        args.limit,
        retry_policy,
    )
    counts_df.orderBy("table_name").show(truncate=False)


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of deliveries into staging, the dimensions and the facts."""
    upserts.apply_feed(spark.read.parquet(args.input), _build_warehouse(spark, args))


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Export the validation report and its chart data, and print the summary."""
    output = report.ExportFolder(args.output, args.format)
    if args.from_database:
        database = Database(spark, args.database)
        table_names = (schemas.STAGING_TABLE, schemas.FACT_TABLE)
        report.export_report(
            *(materialize(database.read(table), table) for table in table_names), output
        )
    else:
        report.write_warehouse_report(_build_warehouse(spark, args), output)
    output.read(spark, "summary").show(truncate=False)


def _run_publish(spark: SparkSession, args: Arguments) -> None:
    """Copy warehouse tables to a SQL database, replacing them there."""
    database = Database(spark, args.database, connections=args.connections)
    warehouse = _build_warehouse(spark, args)
    for table in args.tables:
        database.replace(table, warehouse.read(table))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job on a landing folder."""
    read_stream, job = STREAM_JOBS[args.job]
    runner.start(
        job, read_stream(spark, args.landing), _build_warehouse(spark, args), args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a dataset or on a warehouse."""
    result_df = queries.discover_queries()[args.name](spark, args.dataset)
    if args.output:
        report.ExportFolder(args.output).write(args.name, result_df)
    else:
        result_df.show(truncate=40)


def _parse_header_mapping(text: str) -> tuple[str, str]:
    source_header, _, standard_header = text.rpartition("=")
    if not source_header or standard_header not in schemas.HEADER_FIELDS:
        raise argparse.ArgumentTypeError(
            f"expected FOUND=STANDARD with a standard header, not {text!r}"
        )
    return source_header, schemas.HEADER_FIELDS[standard_header]


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    warehouse_parser, extract_parser, limit_parser, database_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    default_dir = os.environ.get(WAREHOUSE_VARIABLE)
    warehouse_parser.add_argument(
        "--warehouse",
        default=default_dir,
        required=not default_dir,
        help=f"its folder (default: ${WAREHOUSE_VARIABLE})",
    )
    warehouse_parser.add_argument(
        "--namespace", help="keep the tables in this subfolder and catalog database"
    )
    extract_parser.add_argument("input", help="a file or a folder")
    extract_parser.add_argument("--format", choices=extracts.FORMATS, default="csv")
    limit_parser.add_argument(
        "--limit",
        type=int,
        nargs="?",
        const=staging.TRIAL_ROWS,
        help="stage only the first rows (%(const)s if bare)",
    )
    extract_parser.add_argument(
        "--header",
        type=_parse_header_mapping,
        action="append",
        default=[],
        metavar="FOUND=STANDARD",
        help="read a renamed column as the standard one",
    )
    repeatable = {"action": "append", "default": []}
    extract_parser.add_argument(
        "--time-format",
        **repeatable,
        metavar="PATTERN",
        help='also read times like "d/M/yyyy"',
    )
    extract_parser.add_argument(
        "--keep",
        **repeatable,
        metavar="HEADER",
        help='also store a column such as "Call Type"',
    )
    database_parser.add_argument(
        "--database",
        default=os.environ.get(DATABASE_VARIABLE),
        help=f"a JDBC URI (default: ${DATABASE_VARIABLE})",
    )
    return warehouse_parser, extract_parser, limit_parser, database_parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="emberlake", description="Load, check and analyse fire-incident records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse_parser, extract_parser, limit_parser, database_parser = (
        _build_parent_parsers()
    )

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("reset", _run_reset, warehouse_parser)
    add_command("audit", _run_audit, extract_parser, warehouse_parser)
    add_command("load", _run_load, extract_parser, limit_parser, warehouse_parser)
    add_command("star", _run_star, warehouse_parser)
    add_command("infer", _run_infer, warehouse_parser).add_argument(
        "input", help="a CSV file or a folder of them"
    )

    cmd_parser = add_command(
        "refresh", _run_refresh, extract_parser, limit_parser, warehouse_parser
    )
    cmd_parser.add_argument(
        "--staging-only", action="store_true", help="leave dimensions and facts empty"
    )
    cmd_parser.add_argument(
        "--retries", type=int, default=0, help="repeat a failed attempt this often"
    )
    cmd_parser.add_argument(
        "--retry-delay",
        type=float,
        default=refresh.RetryPolicy().delay_seconds,
        metavar="SECONDS",
    )

    add_command("merge", _run_merge, warehouse_parser).add_argument(
        "input", help="the deliveries"
    )

    cmd_parser = add_command("report", _run_report, warehouse_parser, database_parser)
    cmd_parser.add_argument("output", help="the folder to export to")
    cmd_parser.add_argument("--format", choices=report.FORMATS, default="parquet")
    cmd_parser.add_argument(
        "--from-database",
        action="store_true",
        help="report on the published tables instead",
    )

    cmd_parser = add_command("publish", _run_publish, warehouse_parser, database_parser)
    cmd_parser.add_argument(
        "tables", nargs="*", default=[schemas.STAGING_TABLE, schemas.FACT_TABLE]
    )
    cmd_parser.add_argument("--connections", type=int, default=Database.connections)

    cmd_parser = add_command("stream", _stream, warehouse_parser)
    cmd_parser.add_argument("job", choices=STREAM_JOBS)
    cmd_parser.add_argument("landing", help="the folder that files arrive in")
    cmd_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep polling, e.g. "1 minute", instead of stopping',
    )

    cmd_parser = add_command("query", _run_query)
    cmd_parser.add_argument(
        "name",
        choices=queries.discover_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    cmd_parser.add_argument("dataset", help="a dataset or warehouse folder")
    cmd_parser.add_argument(
        "--output",
        help="export the whole result to this folder instead of printing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits the process with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("emberlake").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
