"""Loan loss provisions: outstanding exposure times the past year's default rate for the same delinquency state."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.domain import DUE, PAID
from duebook.functions.arithmetic import zero_if_null
from duebook.functions.dates import calendar_months_between, parse_month
from duebook.operators.cleaning import widen_amounts

# A loan with this many installments in arrears is in default.
DEFAULT_STATE = 3


def compute_loan_positions(
    contracts: DataFrame, installments: DataFrame, month_end: datetime.date
) -> DataFrame:
    """Compute each loan's ``state``, ``exposure`` and ``is_open`` from current installments.

    ``now`` holds the position at ``month_end`` and ``before`` the position one year earlier.
    A loan without a valid contract has a rejection ``reason`` instead.
    """
    as_of_date = F.lit(month_end.isoformat()).cast("date")
    dates = {"now": as_of_date, "before": F.last_day(F.add_months(as_of_date, -12))}
    paid_totals = (
        F.sum(F.when(F.col("payment_date") <= date, F.col(PAID))).alias(name)
        for name, date in dates.items()
    )
    terms = widen_amounts(contracts).select(
        "loan_id",
        parse_month("start_month").alias("start"),
        "nr_of_months",
        DUE,
        F.lit(True).alias("contracted"),
    )
    loans = terms.join(
        installments.groupBy("loan_id").agg(*paid_totals), "loan_id", "full"
    )
    reason = (
        F.when(F.col("contracted").isNull(), "no_contract")
        .when(F.col("start").isNull(), "start_month")
        .when(zero_if_null("nr_of_months") <= 0, "term")
        .when(zero_if_null(DUE) <= 0, "due_amount")
    )
    positions = (
        F.when(reason.isNull(), _position_as_of(date, zero_if_null(name))).alias(name)
        for name, date in dates.items()
    )
    return loans.select("loan_id", reason.alias("reason"), *positions)


def provisions(positions: DataFrame) -> DataFrame:
    """Compute ``default_rate`` and ``provision`` for the open loans from ``compute_loan_positions``.

    Both are null for a non-defaulted loan if no open loan was in the same state one year earlier.
    """
    defaulted = (F.col("now.state") == DEFAULT_STATE).cast("double")
    rates = (
        positions.filter("before.is_open")
        .groupBy("before.state")
        .agg(F.avg(defaulted).alias("observed"))
    )
    open_loans = positions.filter("now.is_open").select(
        "loan_id", "now.state", "now.exposure"
    )
    rate = F.when(F.col("state") == DEFAULT_STATE, 1.0).otherwise(F.col("observed"))
    return open_loans.join(F.broadcast(rates), "state", "left").select(
        "loan_id",
        "state",
        "exposure",
        rate.alias("default_rate"),
        (F.col("exposure") * rate).alias("provision"),
    )


def _position_as_of(as_of_date: Column, total_paid: Column) -> Column:
    months = F.least(
        calendar_months_between(as_of_date, "start") + 1, F.col("nr_of_months")
    )
    months_in_arrears = F.call_function(
        "div", months * F.col(DUE) - total_paid, F.col(DUE)
    )
    state = F.greatest(F.least(months_in_arrears, F.lit(DEFAULT_STATE)), F.lit(0)).cast(
        "int"
    )
    exposure = F.col("nr_of_months") * F.col(DUE) - total_paid
    return F.struct(
        state.alias("state"),
        exposure.alias("exposure"),
        ((months > 0) & (exposure > 0)).alias("is_open"),
    )
