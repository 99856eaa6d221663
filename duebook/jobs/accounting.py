"""Finance jobs: month-end close, loss provisioning, and publishing the reporting warehouse."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.domain import BALANCE, SPEND
from duebook.functions.dates import month_start
from duebook.operators import journal, provisions, warehouse
from duebook.operators.cleaning import PAYMENT_COLUMNS
from duebook.operators.relational import sums
from duebook.operators.warehouse import Warehouse
from duebook.session import run_concurrently
from duebook.sources.book import Book
from duebook.sources.tables import LogTable
from duebook.sources.versions import VersionedFolder
from duebook.workspace import materialize, write_and_read_back


def close_months(
    installments: DataFrame,
    corrections: DataFrame,
    output: str,
    end_month: datetime.date | None = None,
) -> DataFrame:
    """Close all open months through ``end_month`` (default: the latest month received) and return the journal.

    Each run appends its months in one atomic commit, labelled with the last month. An interrupted run therefore
    posts nothing, reruns are idempotent, and closed months are never rewritten.
    """
    spark = installments.sparkSession
    journal_table = LogTable(spark, output, journal.SCHEMA)
    commits = VersionedFolder(spark, output).committed()
    last_closed = datetime.date.fromisoformat(commits[-1].label) if commits else None
    received_month = month_start(F.col("received_at").cast("date")).alias("month")
    receipt_stats = None
    if end_month is None:
        receipt_stats = journal.collect_receipt_stats(installments, corrections)
        end_month = receipt_stats.last_month
    if end_month and (last_closed is None or last_closed < end_month.replace(day=1)):
        label = end_month.replace(day=1).isoformat()
        as_of_inputs = (
            df.filter(received_month <= F.lit(label).cast("date"))
            for df in (installments, corrections)
        )
        journal_table.append(
            journal.entries(
                *as_of_inputs, journal_table.read(), last_closed, receipt_stats
            ),
            label,
        )
    return journal_table.read()


def write_loss_provisions(
    book: Book, output: str, month_end: datetime.date
) -> DataFrame:
    """Write the ``provisions`` per loan, their ``totals`` per state, and the ``unusable`` loans with reject reasons.

    Each reporting date has its own versioned folder, so a rerun overwrites only that date.
    """
    if (month_end + datetime.timedelta(days=1)).day != 1:
        raise ValueError(
            f"The reporting date must be the last day of a month, not {month_end}"
        )
    loans = provisions.compute_loan_positions(
        book.table("loan_contracts"), book.current_installments(), month_end
    )
    loans = materialize(loans, "loan-positions")
    with VersionedFolder(
        book.spark, f"{output}/reporting_date={month_end}"
    ).new_version() as folder:
        loan_provisions = write_and_read_back(
            provisions.provisions(loans), f"{folder}/provisions"
        )
        totals = loan_provisions.groupBy("state").agg(
            F.count("*").alias("loans"), *sums("exposure", "provision")
        )
        run_concurrently(
            book.spark,
            lambda: totals.write.parquet(f"{folder}/totals"),
            lambda: loans.select("loan_id", "reason")
            .dropna()
            .write.parquet(f"{folder}/unusable"),
        )
    return loan_provisions


def publish_warehouse(book: Book, output: str) -> Warehouse:
    """Write all four tables as one version, committing only if every key matches exactly one dimension row."""
    spark = book.spark
    contracts = book.table("loan_contracts")
    payments = book.current_installments().select(
        "record_id", "loan_id", "customer_id", "due_month", *PAYMENT_COLUMNS
    )
    statements = book.current_statements().select(
        "statement_id",
        "customer_id",
        "month",
        "spend_rate",
        "available_money_rate",
        SPEND,
        BALANCE,
    )
    with VersionedFolder(spark, output).new_version() as folder:
        facts = run_concurrently(
            spark,
            lambda: write_and_read_back(payments, f"{folder}/installments"),
            lambda: write_and_read_back(statements, f"{folder}/statements"),
        )
        customers = warehouse.build_customer_dimension(
            book.table("borrowers"), contracts, *facts
        )
        dimensions = run_concurrently(
            spark,
            lambda: write_and_read_back(customers, f"{folder}/customers"),
            lambda: write_and_read_back(
                warehouse.loan_dimension(contracts, facts[0]), f"{folder}/loans"
            ),
        )
        tables = Warehouse(*dimensions, *facts)
        if violation := tables.broken_keys().first():
            raise ValueError(
                f"The warehouse is inconsistent and was not published: {violation.asDict()}"
            )
    return tables


def read_warehouse(spark: SparkSession, output: str) -> Warehouse:
    """Read the four tables of the latest published version."""
    folder = VersionedFolder(spark, output).current()
    return Warehouse(
        **{
            name: spark.read.parquet(f"{folder}/{name}")
            for name in Warehouse.__annotations__
        }
    )
