"""Month-end close, loss provision and reporting warehouse queries. Outputs go to the shared scratch directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import accounting
from duebook.sources.book import Book
from duebook.workspace import scratch_folder


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every month with received records and return the journal of added, restated and removed installments."""
    book = Book(spark, data_dir)
    tables = book.table("installments"), book.table("installment_corrections")
    return accounting.close_months(*tables, scratch_folder(spark, "journal"))


def loan_loss_provision(
    spark: SparkSession,
    data_dir: str,
    month_end: datetime.date = datetime.date(2024, 6, 30),
) -> DataFrame:
    """Calculate the loss provision for each open loan from its exposure and the past year's default rates."""
    return accounting.write_loss_provisions(
        Book(spark, data_dir), scratch_folder(spark, "provisions"), month_end
    )


def publish_loan_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension and fact tables as one warehouse and return its customer summary."""
    return accounting.publish_warehouse(
        Book(spark, data_dir), scratch_folder(spark, "warehouse")
    ).customer_summary()
