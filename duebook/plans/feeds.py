"""Validate archived feed files and export the loan book. Outputs go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import year_start_timestamp
from duebook.jobs import exports, feed_audit
from duebook.layouts import LOANS, SPENDING, Layout
from duebook.operators import feeds
from duebook.sources import avro
from duebook.sources.book import Book
from duebook.workspace import scratch_folder


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected lines of both CSV feeds, with their location and rejection reason."""
    book = Book(spark, data_dir)
    return feed_audit.report_rejected_lines(
        book.table("loan_csv_lines"),
        book.table("spend_csv_lines"),
        scratch_folder(spark, "reject-report"),
    ).rejected_lines


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's column names and inferred types, to detect schema drift between deliveries."""

    def infer_feed_schema(table: str, layout: Layout) -> DataFrame:
        return feeds.infer_columns(Book(spark, data_dir).table(table)).select(
            F.lit(layout.feed).alias("feed"), "*"
        )

    return infer_feed_schema("loan_csv_lines", LOANS).union(
        infer_feed_schema("spend_csv_lines", SPENDING)
    )


def avro_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each Avro file's embedded schema and record count, and whether it is readable."""
    return avro.schema_inventory(Book(spark, data_dir).table("avro_files"))


def export_installments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the installments as unquoted CSV, and return the data lines of the written files."""
    installments = Book(spark, data_dir).table("installments")
    return exports.export_csv(
        installments, LOANS, scratch_folder(spark, "loans-csv")
    ).accepted


def export_account_months_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account months as unquoted CSV, and return the data lines of the written files."""
    account_months = Book(spark, data_dir).table("account_months")
    return exports.export_csv(
        account_months, SPENDING, scratch_folder(spark, "spend-csv")
    ).accepted


def _export_avro_in_two_runs(
    rows: DataFrame, layout: Layout, second_run_from: int
) -> DataFrame:
    output_dir = scratch_folder(rows.sparkSession, f"{layout.feed}-avro")
    is_backlog = F.col("received_at") < year_start_timestamp(second_run_from)
    exports.export_avro(rows.filter(is_backlog), layout, output_dir, "backlog")
    return exports.export_avro(
        rows.filter(~is_backlog), layout, output_dir, "recent"
    ).accepted


def export_installments_avro(
    spark: SparkSession, data_dir: str, second_run_from: int = 2024
) -> DataFrame:
    """Export installments received before the cutoff year as Avro, append the rest, and read all rows back."""
    return _export_avro_in_two_runs(
        Book(spark, data_dir).table("installments"), LOANS, second_run_from
    )


def export_account_months_avro(
    spark: SparkSession, data_dir: str, second_run_from: int = 2024
) -> DataFrame:
    """Export account months received before the cutoff year as Avro, append the rest, and read all rows back."""
    return _export_avro_in_two_runs(
        Book(spark, data_dir).table("account_months"), SPENDING, second_run_from
    )


def export_dimension_text(
    spark: SparkSession, data_dir: str, years: int = 10, end_year: int = 2025
) -> DataFrame:
    """Export the customer and month dimensions as text, and return the lines of both."""
    borrowers = Book(spark, data_dir).table("borrowers")
    return exports.export_dimensions(
        borrowers, scratch_folder(spark, "dimensions"), years, end_year
    ).accepted


def installment_schedule(
    spark: SparkSession, data_dir: str, file_format: str = "avro"
) -> DataFrame:
    """Write and return one row per contractual installment within the calendar range."""
    book = Book(spark, data_dir)
    output_dir = scratch_folder(spark, "schedule")
    return exports.export_schedule(
        book.table("loan_contracts"), book.calendar(), output_dir, file_format
    ).accepted


def customer_month_panel(
    spark: SparkSession, data_dir: str, file_format: str = "avro"
) -> DataFrame:
    """Write and return one row per registered customer and calendar month, with that month's statement, if any."""
    book = Book(spark, data_dir)
    return exports.export_panel(
        book.table("borrowers"),
        book.calendar(),
        book.current_statements(),
        scratch_folder(spark, "panel"),
        file_format,
    )
