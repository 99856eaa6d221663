"""Installment-level queries, including joins to monthly account statements."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import payments
from duebook.sources.book import Book


def installment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw installment record with parsed dates and missed, underpaid and late flags."""
    return payments.flag_installments(Book(spark, data_dir).table("installments"))


def payment_tolerance(
    spark: SparkSession, data_dir: str, percent: int = 10
) -> DataFrame:
    """Classify each payment against a tolerance band around the amount due."""
    return payments.classify_payments_by_tolerance(
        Book(spark, data_dir).table("installments"), percent
    )


def funded_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return underpayments made while the customer had funds, which count toward the ``not_full_paid`` rule."""
    book = Book(spark, data_dir)
    return payments.funded_shortfalls(book.installments(), book.statements())


def join_account_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join underpayments to the spend and balance of their due month, where a statement exists."""
    book = Book(spark, data_dir)
    return payments.join_account_month(book.installments(), book.statements())


def cogroup_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect underpayments and balances into separate lists per customer and month."""
    book = Book(spark, data_dir)
    return payments.cogroup_customer_month(book.installments(), book.statements())


def missing_account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find installments that the ``not_full_paid`` rule cannot evaluate because their due month has no balance."""
    book = Book(spark, data_dir)
    return payments.find_missing_account_months(
        book.installments(), book.table("account_months")
    )


def balance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each installment record to the latest balance as of its due month, including the age of that balance."""
    book = Book(spark, data_dir)
    return payments.join_balance_as_of(book.table("installments"), book.statements())
