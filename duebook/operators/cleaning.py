"""Transformations that parse, filter and deduplicate raw rows for analysis.

Each can be used on its own or chained with ``DataFrame.transform``::

    delivered.transform(complete_installments).transform(current_installments)
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.domain import BALANCE, DUE, PAID, RATES, SPEND, TIERS
from duebook.functions.dates import month_start, parse_day_first, parse_month
from duebook.operators.relational import get_latest_records, matching, with_columns_once

# Columns required to score an installment.
PAYMENT_COLUMNS = (DUE, "due_date", "payment_date", PAID)


def widen_amounts(rows: DataFrame) -> DataFrame:
    """Cast amount columns to bigint so that subtracting or multiplying two amounts cannot overflow."""
    amount_cols = [name for name in (DUE, PAID, SPEND, BALANCE) if name in rows.columns]
    return rows.withColumns({name: F.col(name).cast("long") for name in amount_cols})


def with_due_month(installments: DataFrame) -> DataFrame:
    """Add ``due_month`` to installments whose ``due_date`` is already a date."""
    return installments.withColumn("due_month", month_start("due_date"))


def parse_installments(delivered: DataFrame) -> DataFrame:
    """Parse the date columns that are present (null if invalid) and add ``due_month``, keeping all rows."""
    dates = {
        name: parse_day_first(name)
        for name in ("due_date", "payment_date")
        if name in delivered.columns
    }
    return with_due_month(with_columns_once(widen_amounts(delivered), **dates))


def parse_dated_installments(delivered: DataFrame) -> DataFrame:
    """Parse installments and keep those with a valid due date."""
    return parse_installments(delivered).filter(F.col("due_date").isNotNull())


def complete_installments(delivered: DataFrame) -> DataFrame:
    """Parse installments and keep those with both amounts and both dates, as the penalty rules require."""
    with_amounts = delivered.filter(F.col(DUE).isNotNull() & F.col(PAID).isNotNull())
    return parse_dated_installments(with_amounts).filter(
        F.col("payment_date").isNotNull()
    )


def current_installments(
    installments: DataFrame, only: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest record per loan and due month, dropping duplicate and superseded records.

    Pass ``only`` to limit the additional columns returned and reduce the shuffle size.
    """
    return get_latest_records(installments, ["loan_id", "due_month"], "record_id", only)


def registered_only(rows: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Keep rows whose customer id has an exact match in ``borrowers``."""
    return matching(rows, borrowers, ["customer_id"])


def parse_statements(delivered: DataFrame) -> DataFrame:
    """Parse each statement's ``month`` to the first day of the month (null if invalid), keeping all rows."""
    return with_columns_once(widen_amounts(delivered), month=parse_month("month"))


def dated_statements(delivered: DataFrame) -> DataFrame:
    """Parse statements and keep those with a valid month."""
    return parse_statements(delivered).filter(F.col("month").isNotNull())


def current_statements(
    statements: DataFrame, only: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest statement per customer and month, preserving nulls.

    Pass ``only`` to limit the additional columns returned.
    """
    return get_latest_records(
        statements, ["customer_id", "month"], "statement_id", only
    )


def get_current_tiers(statements: DataFrame) -> DataFrame:
    """Return ``current_statements`` with any tier not in ``TIERS`` set to null.

    Tiers are encoded as integers during aggregation so that Spark can use a hash aggregate instead of sorting.
    """
    tiers = F.lit(list(TIERS))
    encoded = statements.withColumns(
        {rate: F.array_position(tiers, F.col(rate)).cast("int") for rate in RATES}
    )
    return current_statements(encoded).withColumns(
        {rate: F.get(tiers, F.col(rate) - 1) for rate in RATES}
    )
