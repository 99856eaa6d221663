"""Queries over customer account history: tiers, statement gaps and spend."""

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import accounts, cleaning, sketches
from duebook.sources.book import Book


def amount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive tiers from each statement's amounts and compare them with its reported tiers."""
    return accounts.derive_amount_tiers(Book(spark, data_dir).table("account_months"))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month transitions between spend tiers and between balance tiers."""
    return accounts.tier_transitions(
        cleaning.get_current_tiers(Book(spark, data_dir).statements())
    )


def tier_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the tier distribution over the next five years using the observed transition probabilities."""
    return accounts.tier_mix_projection(
        cleaning.get_current_tiers(Book(spark, data_dir).statements()), horizon=60
    )


def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's tier history, with one row per run of consecutive months with unchanged tiers."""
    return accounts.build_tier_history(Book(spark, data_dir).current_statements())


def account_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of months missing from each customer's statements."""
    return accounts.find_month_gaps(Book(spark, data_dir).statements())


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which card spend exceeded three times the customer's mean over the previous 12 months."""
    return accounts.find_spend_spikes(Book(spark, data_dir).current_statements())


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly balance and spend quantiles, to check whether the tier thresholds still fit the data."""
    return sketches.monthly_quantiles(Book(spark, data_dir).statements())
