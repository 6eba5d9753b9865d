"""Command-line interface. Exits with status 1 when a quality gate or control total check fails."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.errors import TillbookError
from tillbook.operators import profiling, records, rule_learning
from tillbook.operators.rules import rules_from_toml, sales_rules
from tillbook.plans.erase import erase_inactive_customers
from tillbook.plans.ingest import ingest_records
from tillbook.plans.load import check_constraints, check_foreign_keys, load
from tillbook.plans.pipeline import STAGES, Pipeline
from tillbook.plans.profile import profile_feed
from tillbook.plans.report import read_sql_folder, run_sql_reports
from tillbook.plans.validate import quarantine, validate
from tillbook.primitives.files import FileSystemClient
from tillbook.queries.directory import all_queries
from tillbook.session import build_session
from tillbook.settings import DEFAULTS, Settings
from tillbook.sources.csv_files import save_report, write_csv
from tillbook.sources.csv_records import read_csv_records
from tillbook.sources.tables import (
    FEED_FORMATS,
    read_any_table,
    read_feed,
    read_table,
    read_warehouse_tables,
    write_table,
    open_warehouse,
)
from tillbook.streaming.csv_folder import CsvFileIngestion
from tillbook.streaming.customers import OrderSessions, QuickReversalAlerts
from tillbook.streaming.deliveries import (
    DailyClose,
    DeliveryCleaning,
    DeliveryValidation,
    InvoiceHeaders,
)
from tillbook.streaming.job import read_folder_stream
from tillbook.streaming.loading import WarehouseLoad
from tillbook.streaming.revenue import MonthlyNetRevenue, TopProducts

MAX_DISPLAY_ROWS = 50

# Job name -> (job class, schema of each Parquet input folder). A schema of None means raw CSV text.
STREAM_JOBS = {
    "csv-files": (CsvFileIngestion, [None]),
    "clean": (DeliveryCleaning, [schemas.DELIVERED_LINES]),
    "gate": (DeliveryValidation, [schemas.DELIVERED_LINES]),
    "load": (WarehouseLoad, [schemas.DELIVERED_LINES]),
    "headers": (InvoiceHeaders, [schemas.DELIVERED_LINES]),
    "daily-close": (DailyClose, [schemas.DELIVERED_LINES]),
    "monthly-net": (MonthlyNetRevenue, [schemas.CLEANED_LINES, schemas.CLEANED_LINES]),
    "reversals": (QuickReversalAlerts, [schemas.CLEANED_LINES, schemas.CLEANED_LINES]),
    "top-products": (TopProducts, [schemas.INVOICE_ITEMS, schemas.CANCELLATION_ITEMS]),
    "sessions": (OrderSessions, [schemas.INVOICES]),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"tillbook {args.command}"),
            args,
            settings,
        )
    except TillbookError as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _profile(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Profile a raw feed, or any other table."""
    if args.any_table:
        profile_df = profiling.build_table_profile(
            read_any_table(spark, args.feed, args.format)
        )
        _show(args.feed, save_report(profile_df, f"{args.output}/table_profile.csv"))
    else:
        _show(
            args.feed,
            profile_feed(
                read_feed(spark, args.feed, args.format, settings),
                args.output,
                settings,
            ),
        )


def _ingest(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Ingest CSV files into a raw table, quarantining malformed records."""
    records_df = read_csv_records(spark, args.files, multi_line=args.multi_line)
    ingested = ingest_records(
        records_df, f"{args.output}/records", settings.null_tokens
    )
    _show(args.files, records.summarize_files(ingested.read_all()).orderBy("file_name"))


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Clean a raw feed, validate it, load it and save the reports."""
    pipeline = Pipeline(
        spark,
        args.feed,
        args.output,
        settings,
        args.format,
        merge=args.merge,
        sql_folder=args.sql,
    )
    run = pipeline.resume() if args.resume else pipeline.run(args.stage or STAGES)
    if args.export_csv:
        pipeline.stage_files.export_csv(args.export_csv)
    for result in filter(
        None, (run.reconciliation, run.quality, run.load and run.load.totals)
    ):
        _show(result.subject, result.findings)
    for name, report_df in (run.reports or {}).items():
        _show(name, report_df)
    run.enforce()


def _load(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Validate and load staging files that were cleaned externally."""
    paths = args.sales, args.cancellations
    staged_dfs = [
        read_any_table(spark, path, args.format, schemas.CLEANED_LINES)
        for path in paths
    ]
    target = open_warehouse(spark, args.output), f"{args.output}/reports"
    load_result = load(
        *staged_dfs,
        *target,
        rules=sales_rules(settings),
        merge=args.merge,
        settings=settings,
    )
    for check_result in load_result.gates:
        check_result.enforce()


def _erase(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Erase the IDs of customers with no transactions since a cutoff date."""
    warehouse = open_warehouse(spark, args.output)
    _show(
        "erasure",
        erase_inactive_customers(
            warehouse, args.cut_off, f"{args.output}/reports"
        ).findings,
    )
    for folder in warehouse.superseded_folders():
        print(f"superseded, and yours to remove: {folder}")


def _check(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Validate a table against data quality rules, defaulting to the rules for cleaned sales."""
    rules = rules_from_toml(args.rules) if args.rules else sales_rules(settings)
    df = read_any_table(
        spark, args.table, args.format, None if args.rules else schemas.CLEANED_LINES
    )
    result = validate(df, rules, args.output)
    _show(result.subject, result.findings)
    if args.quarantine:
        quarantine(df, rules, f"{args.output}/rows")
    else:
        result.enforce()


def _suggest(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Infer rules from a trusted table and write them to a new rule file for `check`."""
    lists_dir = FileSystemClient(spark).qualified(args.lists or f"{args.rules}.lists")
    proposals = rule_learning.propose_rules(
        read_any_table(spark, args.table, args.format), lists_dir
    )
    with open(args.rules, "x", encoding="utf-8") as file:
        file.write(rule_learning.proposals_to_toml(proposals))
    for proposal in proposals:
        print(f"{proposal.name}: {proposal.definition}")


def _verify(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Check referential integrity and the key and sign constraints of the warehouse tables."""
    tables = read_warehouse_tables(spark, args.data_dir)
    results = [
        check(tables, args.output) for check in (check_foreign_keys, check_constraints)
    ]
    for result in results:
        _show(result.subject, result.findings)
    for result in results:
        result.enforce()


def _sql(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a folder of numbered Spark SQL files against the warehouse tables."""
    tables = read_warehouse_tables(spark, args.data_dir)
    statements = read_sql_folder(spark, args.sql_folder)
    for name, report_df in run_sql_reports(
        spark, tables, statements, args.output
    ).items():
        _show(name, report_df)


def _query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a built-in query and show or save its result."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.csv:
        write_csv(result_df, f"{args.csv}/{args.name}")
    elif args.parquet:
        write_table(result_df, f"{args.parquet}/{args.name}")
    else:
        _show(args.name, result_df)


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Start or resume a streaming job that processes new files in its input folders."""
    job_class, input_schemas = STREAM_JOBS[args.job]
    if len(args.inbox) != len(input_schemas):
        raise TillbookError(f"{args.job} watches {len(input_schemas)} folder(s)")
    if job_class is not TopProducts:
        job = job_class(spark, args.output, settings)
    elif args.products:
        job = TopProducts(
            spark, args.output, read_table(spark, args.products, "products")
        )
    else:
        raise TillbookError(f"{args.job} needs --products")
    streams = [
        read_folder_stream(
            spark,
            folder,
            schema,
            bounded=args.one_file_each or not job.needs_whole_deliveries,
        )
        for folder, schema in zip(args.inbox, input_schemas, strict=True)
    ]
    job.start(*streams, every=args.every).awaitTermination()
    _show(args.job, job.result())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="From raw invoice lines to tables and reports."
    )
    parser.set_defaults(settings=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("queries", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, configurable: bool = True, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional, help_text in positionals.items():
            subparser.add_argument(positional, help=help_text)
        if configurable:
            subparser.add_argument(
                "--settings",
                metavar="TOML",
                help="overrides of limits, patterns and code lists",
            )
        if positionals.keys() & {"feed", "table", "sales"}:
            subparser.add_argument(
                "--format",
                choices=FEED_FORMATS,
                help="by default csv for *.csv, else parquet",
            )
        return subparser

    feed_help = "the raw feed, Parquet or headed CSV"
    data_dir_help = "the output of `run`, or a folder of <table>.parquet"
    output_help = "folder for the tables and reports"

    subparser = add_command(
        "profile", _profile, feed=feed_help, output="folder for the profile"
    )
    subparser.add_argument(
        "--any-table",
        action="store_true",
        help="take the columns and types from the data",
    )

    subparser = add_command(
        "ingest",
        _ingest,
        files="a CSV file or a folder of them",
        output="folder for records/",
    )
    subparser.add_argument(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )

    subparser = add_command("run", _run, feed=feed_help, output=output_help)
    stage_group = subparser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage",
        choices=STAGES,
        action="append",
        help="run only this stage; may be repeated",
    )
    stage_group.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped run finished",
    )
    subparser.add_argument(
        "--merge",
        action="store_true",
        help="merge into the live tables instead of replacing them",
    )
    subparser.add_argument(
        "--sql",
        metavar="FOLDER",
        help="numbered SQL files to run along with the standard reports",
    )
    subparser.add_argument(
        "--export-csv", metavar="FOLDER", help="also hand the stage files over as CSV"
    )

    subparser = add_command(
        "load",
        _load,
        sales="staged sales",
        cancellations="staged cancellations",
        output=output_help,
    )
    subparser.add_argument(
        "--merge",
        action="store_true",
        help="merge into the live tables instead of replacing them",
    )

    subparser = add_command(
        "check",
        _check,
        table="Parquet or headed CSV",
        output="folder for the quality report",
    )
    subparser.add_argument("--rules", metavar="TOML", help="rules of your own")
    subparser.add_argument(
        "--quarantine",
        action="store_true",
        help="split off failing rows, under rows/, and go on",
    )

    subparser = add_command(
        "suggest",
        _suggest,
        configurable=False,
        table="Parquet or headed CSV",
        rules="a new TOML file",
    )
    subparser.add_argument(
        "--lists",
        metavar="FOLDER",
        help="new folder for long lists; by default RULES.lists",
    )

    add_command(
        "erase",
        _erase,
        configurable=False,
        output="the output of `run`",
        cut_off="such as 2011-06-01",
    )

    add_command(
        "verify",
        _verify,
        configurable=False,
        data_dir=data_dir_help,
        output="folder for the findings",
    )

    add_command(
        "sql",
        _sql,
        configurable=False,
        data_dir=data_dir_help,
        sql_folder="01_name.sql, ...",
        output="for the results",
    )

    subparser = add_command("query", _query, configurable=False)
    subparser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `tillbook queries`"
    )
    subparser.add_argument("data_dir", help=data_dir_help)
    output_group = subparser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="save the result as CSV files in FOLDER/<name>"
    )
    output_group.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="save the result as a new Parquet table FOLDER/<name>",
    )

    subparser = add_command("stream", _stream)
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument("output", help="folder for the job's checkpoint and tables")
    subparser.add_argument(
        "inbox",
        nargs="+",
        help="folder to watch; for two, sales and then cancellations",
    )
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else catch up and stop",
    )
    subparser.add_argument(
        "--one-file-each",
        action="store_true",
        help="no delivery spans files, so backlogs can be cut",
    )
    subparser.add_argument(
        "--products",
        metavar="DATA_DIR",
        help="where top-products finds the product table",
    )
    return parser
