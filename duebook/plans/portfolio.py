"""Loan portfolio analytics: collections, arrears and delinquency trends."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.jobs import maintenance
from duebook.operators import arrears, portfolio, sketches
from duebook.sources.book import Book
from duebook.workspace import scratch_folder


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate collections and missed, late and short payments by category and month, with subtotals."""
    return portfolio.rollup_collections(Book(spark, data_dir).current_installments())


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of payment delay (negative if early) by category and year."""
    return portfolio.delay_percentiles(Book(spark, data_dir).current_installments())


def monthly_debt_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's monthly installments with that month's balance and spend."""
    book = Book(spark, data_dir)
    return portfolio.debt_burden(book.current_installments(), book.current_statements())


def repayment_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repayment metrics by the spend and balance tiers of the due month."""
    book = Book(spark, data_dir)
    return portfolio.repayment_by_tier(
        book.current_installments(), book.current_statements()
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample, with weights, of up to 25 loans per category and missed-payment flag."""
    return portfolio.audit_sample(
        Book(spark, data_dir).current_installments(), per_stratum=25
    )


def arrears_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's cumulative amounts due and paid by month."""
    return arrears.build_ledger(Book(spark, data_dir).current_installments())


def installment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each installment's settlement date, allocating payments to the oldest debt first (FIFO)."""
    return arrears.compute_fifo_settlement(Book(spark, data_dir).current_installments())


def arrears_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = datetime.date(2024, 6, 30),
) -> DataFrame:
    """Compute each loan's overdue amount and days past due as of a reporting date."""
    return arrears.compute_aging(Book(spark, data_dir).current_installments(), as_of)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between delinquency states."""
    return arrears.compute_roll_rates(Book(spark, data_dir).current_installments())


def default_probability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate default probability (three installments behind) within 1 to 50 months, by current delinquency state."""
    return arrears.compute_default_curve(
        Book(spark, data_dir).current_installments(), horizon=50
    )


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skipper loan counts (3+ missed payments) and collection rates by quarterly cohort and months on book."""
    return arrears.compute_vintage_curves(Book(spark, data_dir).current_installments())


def missed_payment_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive missed payments per loan and flag whether payments resumed."""
    return arrears.find_missed_payment_streaks(
        Book(spark, data_dir).current_installments()
    )


def approx_late_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct late payers per month and trailing year from stored mergeable sketches."""
    installments = Book(spark, data_dir).installments()
    return maintenance.summarize_late_payers(
        installments, scratch_folder(spark, "late-payers"), delivery="all"
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with an estimated 0.5% or more of all installment rows."""
    return sketches.heavy_hitters(
        Book(spark, data_dir).table("installments"), "customer_id", share=0.005
    )
