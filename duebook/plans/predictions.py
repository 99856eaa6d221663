"""Models built on loan book history: risk prediction, balance forecasting, segmentation and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.models import anomalies, forecast, risk, segments
from duebook.sources.book import Book


def missed_payment_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the predicted missed-payment probability and actual outcome of installments due on or after the cutoff."""
    book = Book(spark, data_dir)
    return risk.predict_missed_payments(
        book.current_installments(), book.current_statements(), cutoff
    )


def loan_underpayment_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict underpayment probability from the first six installments of loans starting on or after the cutoff."""
    book = Book(spark, data_dir)
    return risk.predict_underpaid_loans(
        book.current_installments(), book.current_statements(), cutoff
    )


def balance_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return one-month-ahead balance forecasts and actual balances for months on or after the cutoff."""
    return forecast.forecast_balances(
        Book(spark, data_dir).current_statements(), cutoff
    )


def repayment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by their shares of missed, late, short and excess payments."""
    return segments.segment_customers(
        segments.repayment_shares(Book(spark, data_dir).current_installments())
    )


def repayment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer-months with anomalous payments, spend or balances, with a reason for each."""
    book = Book(spark, data_dir)
    return anomalies.rank_anomalies(
        book.current_installments(), book.current_statements()
    )
