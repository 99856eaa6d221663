"""Replay the loan book through the incremental batch and streaming jobs that maintain stored tables.

Each plan starts from an empty scratch directory in the shared workspace and returns the job's final stored output.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import maintenance, running_scores
from duebook.sources.book import Book
from duebook.streaming.customers import LatestBalance, LiveScorecard, SkipperAlerts
from duebook.streaming.ingest import InstallmentDedup
from duebook.streaming.payments import FundedShortfalls, MonthlyCollections
from duebook.workspace import scratch_folder


def merge_installment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections feed into the installment records and tag each with its origin."""
    book = Book(spark, data_dir)
    tables = book.table("installments"), book.table("installment_corrections")
    return maintenance.merge_corrections(
        *tables, scratch_folder(spark, "installments"), delivery="all"
    )


def upsert_account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each yearly batch and return one statement per customer and month."""
    account_months = Book(spark, data_dir).table("account_months")
    return maintenance.upsert_statements(
        account_months, scratch_folder(spark, "statements")
    )


def incremental_score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each yearly batch to the stored scores and return the score change log."""
    book = Book(spark, data_dir)
    return running_scores.refresh_scores(
        book.table("installments"),
        book.table("account_months"),
        scratch_folder(spark, "scores"),
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's scorecard snapshot for every month with an installment, stored by month."""
    book = Book(spark, data_dir)
    return maintenance.backfill_score_history(
        book.installments(), book.statements(), scratch_folder(spark, "score-history")
    )


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the scorecard incrementally from the installment stream."""
    book = Book(spark, data_dir)
    job = LiveScorecard(spark, scratch_folder(spark, "live-scorecard"))
    return job.catch_up(book.stream("installments"), book.table("account_months"))


def stream_dedup_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the installment stream, returning each complete record exactly once despite redeliveries."""
    job = InstallmentDedup(spark, scratch_folder(spark, "installment-dedup"))
    return job.catch_up(Book(spark, data_dir).stream("installments"))


def stream_monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain collection totals per due month and category, handling late-arriving and restated records."""
    job = MonthlyCollections(spark, scratch_folder(spark, "monthly-collections"))
    return job.catch_up(Book(spark, data_dir).stream("installments"))


def stream_skipper_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a watchlist of customers with three or more missed payments."""
    job = SkipperAlerts(spark, scratch_folder(spark, "skipper-alerts"))
    return job.catch_up(Book(spark, data_dir).stream("installments"))


def stream_funded_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match short payments to statements received within 90 days using a stream-stream join."""
    book = Book(spark, data_dir)
    job = FundedShortfalls(
        spark, scratch_folder(spark, "funded-shortfalls"), max_days_apart=90
    )
    return job.catch_up(book.stream("installments"), book.stream("account_months"))


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's latest known balance and tier from the statement stream."""
    job = LatestBalance(spark, scratch_folder(spark, "latest-balance"))
    return job.catch_up(Book(spark, data_dir).stream("account_months"))
