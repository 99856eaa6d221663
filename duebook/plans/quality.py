"""Data quality: table profiling and validation against the lender's business rules."""

from pyspark.sql import DataFrame, SparkSession

from duebook.layouts import LOANS
from duebook.operators import identity, quality, schedule
from duebook.operators.cleaning import widen_amounts
from duebook.operators.ranking import head_and_tail
from duebook.sources.book import Book


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored data type and non-null count of each column in the two main tables."""
    book = Book(spark, data_dir)
    installments_profile, accounts_profile = (
        quality.profile(spark.read.parquet(book.path(table)), table)
        for table in ("installments", "account_months")
    )
    return installments_profile.union(accounts_profile)


def installment_head_tail(
    spark: SparkSession, data_dir: str, count: int = 2
) -> DataFrame:
    """Return the first and last ``count`` installment records by ``record_id``."""
    records = (
        Book(spark, data_dir).table("installments").select("record_id", *LOANS.names)
    )
    return head_and_tail(widen_amounts(records), "record_id", count)


def validate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans that violate term, category, amount or day constraints, or whose month count differs from the term."""
    return quality.validate_loans(Book(spark, data_dir).table("installments"))


def duplicate_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan-months, which inflate scores, and classify them as redelivered, resent or restated."""
    return quality.find_duplicate_installments(
        Book(spark, data_dir).table("installments")
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag by due month, to help determine when a month's scores are final."""
    return quality.summarize_late_arrivals(Book(spark, data_dir).table("installments"))


def schedule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered installments against contract schedules and return all discrepancies."""
    book = Book(spark, data_dir)
    return schedule.reconcile(
        book.table("loan_contracts"), book.calendar(), book.table("installments")
    )


def validate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that are malformed, fail the checksum, are unregistered or are registered under multiple names."""
    book = Book(spark, data_dir)
    return identity.validate_ids(
        book.table("borrowers"),
        book.table("installments"),
        book.table("account_months"),
    )


def repair_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match mistyped IDs to registered borrowers so that a customer's points are not split across IDs."""
    book = Book(spark, data_dir)
    return identity.repair_ids(book.table("installments"), book.table("borrowers"))


def customer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose name differs between records, with the most frequent spelling."""
    book = Book(spark, data_dir)
    return identity.find_name_conflicts(
        book.table("borrowers"),
        book.table("installments"),
        book.table("account_months"),
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customer IDs linked by shared loans, whose scores should be reviewed together."""
    book = Book(spark, data_dir)
    return identity.find_linked_groups(
        book.table("installments"), book.table("loan_contracts")
    )
