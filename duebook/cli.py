"""Command-line interface: ``python -m duebook <command>``, or ``spark-submit duebook/__main__.py <command>``."""

import argparse
import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from duebook.jobs import (
    accounting,
    exports,
    feed_audit,
    loads,
    maintenance,
    reports,
    running_scores,
)
from duebook.jobs.deliveries import WHOLE_BOOK
from duebook.layouts import LOANS, SPENDING
from duebook.operators import quality
from duebook.operators.rules import AS_CODED, DOCUMENTED
from duebook.plans.catalog import QUERIES
from duebook.session import build_session
from duebook.sources import avro, text
from duebook.sources.book import Book
from duebook.sources.versions import VersionedFolder
from duebook.streaming import customers, ingest, payments

RULES = {"as-coded": AS_CODED, "documented": DOCUMENTED}

LOADS = {
    "installments-csv": loads.load_installments_csv,
    "account-months-csv": loads.load_account_months_csv,
    "installments-avro": loads.load_installments_avro,
    "account-months-avro": loads.load_account_months_avro,
    "csv-by-header": loads.load_csv_by_header,
    "any-avro": loads.load_avro_any_schema,
    "customers": loads.load_customers_text,
    "calendar": loads.load_calendar_text,
}

EXPORT_LAYOUTS = {"installments": LOANS, "account_months": SPENDING}

# Streaming jobs over a loan book: name -> (job class, streaming input tables, static input tables).
BOOK_STREAMS = {
    "scorecard": (customers.LiveScorecard, ["installments"], ["account_months"]),
    "skipper-alerts": (customers.SkipperAlerts, ["installments"], []),
    "latest-balance": (customers.LatestBalance, ["account_months"], []),
    "dedup": (ingest.InstallmentDedup, ["installments"], []),
    "monthly-collections": (payments.MonthlyCollections, ["installments"], []),
    "funded-shortfalls": (
        payments.FundedShortfalls,
        ["installments", "account_months"],
        [],
    ),
}

ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name from the list command",
    },
    "feed": {"choices": LOADS},
    "table": {"choices": EXPORT_LAYOUTS},
    "job": {"choices": BOOK_STREAMS},
    "--book": {"required": True, "help": "folder with the book's Parquet tables"},
    "--loans": {"required": True, "help": "installment file, folder or pattern"},
    "--spend": {"required": True, "help": "monthly spend file, folder or pattern"},
    "--source": {"required": True, "help": "input file, folder or pattern"},
    "--output": {"required": True, "help": "folder for the job's results"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result here as Parquet instead of showing its first rows",
    },
    "--format": {"choices": exports.FORMATS, "default": "csv"},
    "--rules": {"choices": RULES, "default": "as-coded"},
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "--years": {"required": True, "type": int, "help": "whole years in the calendar"},
    "--end-year": {
        "type": int,
        "help": "the calendar's last year; last year by default",
    },
    "--delivery": {
        "help": "a name for this delivery, under which it is applied only once"
    },
    "--months": {
        "nargs": "+",
        "type": datetime.date.fromisoformat,
        "help": "redo only these months (YYYY-MM-DD)",
    },
    "--month-end": {
        "type": datetime.date.fromisoformat,
        "help": "the last day of the month (YYYY-MM-DD)",
    },
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a loan book."""
    result = QUERIES[args.query](spark, args.book)
    if args.save is None:
        result.show(truncate=60)
        return
    with VersionedFolder(spark, args.save).new_version() as folder:
        result.write.parquet(folder)
    print(folder)


def _write_penalty_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report of penalty points and their causes from the two feeds."""
    job = (
        reports.avro_penalty_report if args.format == "avro" else reports.penalty_report
    )
    job(spark, args.loans, args.spend, args.output, RULES[args.rules])


def _write_scorecard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the ranked scorecard from the two CSV feeds, and show the top rows."""
    reports.write_ranked_scorecard(
        spark, args.loans, args.spend, args.output, RULES[args.rules]
    ).show()


def _write_reject_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the lines of the two CSV feeds that cannot be loaded."""
    feed_audit.reject_report(spark, args.loans, args.spend, args.output)


def _inspect_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inspect files before loading: show a CSV profile and first rows, or Avro file counts by schema and error."""
    if args.format == "avro":
        grouped_files = avro.describe_folder(spark, args.source).groupBy(
            "problem", "record_name", "fields"
        )
        grouped_files.agg(
            F.count("*").alias("files"), F.min("file_name").alias("example")
        ).show(truncate=False, vertical=True)
    else:
        df = text.read_csv_inferred(spark, args.source)
        quality.profile(df, args.source).show(len(df.columns))
        df.show()


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed's files into a typed table."""
    LOADS[args.feed](spark, args.source, args.output, args.strict)


def _export_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table in its feed's layout; CSV overwrites the previous export and Avro appends to it."""
    export_args = (
        Book(spark, args.book).table(args.table),
        EXPORT_LAYOUTS[args.table],
        args.output,
    )
    if args.format == "avro":
        exports.export_avro(*export_args, args.delivery)
    else:
        exports.export_csv(*export_args)


def _export_dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the customer list and a month calendar as headerless text."""
    exports.export_dimensions(
        Book(spark, args.book).table("borrowers"),
        args.output,
        args.years,
        args.end_year,
    )


def _export_schedule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the installment schedule derived from the loan contracts."""
    book = Book(spark, args.book)
    exports.export_schedule(
        book.table("loan_contracts"), book.calendar(), args.output, args.format
    )


def _export_panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one row per registered customer and calendar month."""
    book = Book(spark, args.book)
    exports.export_panel(
        book.table("borrowers"),
        book.calendar(),
        book.current_statements(),
        args.output,
        args.format,
    )


def _merge_corrections(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the corrections feed into the stored installment table."""
    book = Book(spark, args.book)
    changes = book.table("installment_corrections")
    maintenance.merge_corrections(
        book.table("installments"), changes, args.output, args.delivery
    )


def _upsert_statements(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert account rows into the stored table of current statements."""
    account_months = Book(spark, args.book).table("account_months")
    maintenance.upsert_statements(
        account_months, args.output, args.delivery or WHOLE_BOOK
    )


def _refresh_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored scores and their change log."""
    book = Book(spark, args.book)
    tables = book.table("installments"), book.table("account_months")
    running_scores.refresh_scores(
        *tables, args.output, RULES[args.rules], args.delivery or WHOLE_BOOK
    )


def _backfill_score_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the month-end scorecards."""
    book = Book(spark, args.book)
    inputs = book.installments(), book.statements()
    maintenance.backfill_score_history(
        *inputs, args.output, args.months, RULES[args.rules]
    )


def _close_months(spark: SparkSession, args: argparse.Namespace) -> None:
    """Post journal entries for all open months through the given month."""
    book = Book(spark, args.book)
    tables = book.table("installments"), book.table("installment_corrections")
    accounting.close_months(*tables, args.output, args.month_end)


def _write_provisions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the loss provisions for a reporting date."""
    accounting.write_loss_provisions(
        Book(spark, args.book), args.output, args.month_end
    )


def _publish_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the reporting warehouse."""
    accounting.publish_warehouse(Book(spark, args.book), args.output)


def _ingest_installments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest installment CSV files exactly once as they land in a folder."""
    lines = ingest.read_landing_stream(spark, args.source)
    ingest.CsvIngest(spark, args.output).start(
        lines, interval=args.interval
    ).awaitTermination()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a loan book's tables."""
    book = Book(spark, args.book)
    job_class, streaming_tables, static_tables = BOOK_STREAMS[args.job]
    inputs = [*map(book.stream, streaming_tables), *map(book.table, static_tables)]
    job_class(spark, args.output).start(
        *inputs, interval=args.interval
    ).awaitTermination()


# Command name -> (handler, argument spec). A trailing "!" makes an otherwise optional argument required.
COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "query": (_run_query, "query --book --save"),
    "penalty-report": (
        _write_penalty_report,
        "--loans --spend --output --format --rules",
    ),
    "scorecard": (_write_scorecard, "--loans --spend --output --rules"),
    "reject-report": (_write_reject_report, "--loans --spend --output"),
    "inspect": (_inspect_files, "--source --format"),
    "load": (_load_feed, "feed --source --output --strict"),
    "export": (_export_table, "table --book --output --format --delivery"),
    "export-dimensions": (_export_dimensions, "--book --output --years --end-year"),
    "schedule": (_export_schedule, "--book --output --format"),
    "panel": (_export_panel, "--book --output --format"),
    "merge-corrections": (_merge_corrections, "--book --output --delivery!"),
    "upsert-statements": (_upsert_statements, "--book --output --delivery"),
    "refresh-scores": (_refresh_scores, "--book --output --rules --delivery"),
    "score-history": (_backfill_score_history, "--book --output --months --rules"),
    "close": (_close_months, "--book --output --month-end!"),
    "provisions": (_write_provisions, "--book --output --month-end!"),
    "warehouse": (_publish_warehouse, "--book --output"),
    "ingest": (_ingest_installments, "--source --output --interval"),
    "stream": (_run_stream, "job --book --output --interval"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Loan repayment scoring and portfolio analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, arg_spec) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arg_spec.split():
            flag = argument.removesuffix("!")
            subparser.add_argument(
                flag,
                **ARGUMENTS[flag],
                **({"required": True} if flag != argument else {}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    spark = build_session(f"duebook {args.command}")
    handler, _ = COMMANDS[args.command]
    handler(spark, args)
    if "output" in args:
        versions = VersionedFolder(spark, args.output).committed()
        print(versions[-1].path if versions else args.output)
