"""Detection of anomalous customer months that the penalty rules miss.

The rules only check whether a payment was zero, late or short. They accept a hundredfold overpayment, treat a
reversal like any underpayment and a year's delay like a day's, and ignore changing due amounts, card spend
and balance size. This module learns a baseline range for each of these signals from the loan book and scores
each month by how far it falls outside those ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, DUE, PAID, SPEND
from duebook.functions.arrays import explode_records
from duebook.functions.loans import is_missed, payment_delay_days
from duebook.operators import months
from duebook.operators.ranking import with_rank
from duebook.workspace import materialize

# Payment signals are compared across the whole book; account signals within peer groups with similar amounts.
PAYMENT_SIGNALS = ("percent_paid_over_due", "days_after_due", "percent_change_in_due")
ACCOUNT_SIGNALS = {"card_spend": SPEND, "balance": BALANCE}

# Deviations below these thresholds are ignored, even if the signal has zero variance.
TOLERANCES = {
    "percent_paid_over_due": 10,
    "days_after_due": 7,
    "percent_change_in_due": 25,
    "card_spend": 100,
    "balance": 100,
}

_PEER_GROUP = ["signal", "peers"]


def _percent_over(amount: Column, base: Column, condition: Column) -> Column:
    return 100 * F.try_divide(
        F.sum(F.when(condition, amount - base)), F.sum(F.when(condition, base))
    )


def _compute_monthly_signals(
    installments: DataFrame, statements: DataFrame
) -> DataFrame:
    """Compute signals per customer and month, plus the customer's typical order of magnitude for account signals."""
    previous_due = F.col("last_due")
    signals = (
        _percent_over(F.col(PAID), F.col(DUE), ~is_missed()),
        F.avg(F.when(~is_missed(), payment_delay_days())),
        _percent_over(F.col(DUE), previous_due, previous_due.isNotNull()),
    )
    payments = (
        installments.withColumn(
            "last_due", F.lag(DUE).over(months.ordered_window("loan_id", "due_month"))
        )
        .groupBy("customer_id", F.col("due_month").alias("month"))
        .agg(*(signal.alias(name) for name, signal in zip(PAYMENT_SIGNALS, signals)))
    )
    amounts = (
        F.col(column).cast("double").alias(name)
        for name, column in ACCOUNT_SIGNALS.items()
    )
    magnitudes = {
        f"usual_{name}": F.floor(
            F.avg(F.asinh(name)).over(Window.partitionBy("customer_id"))
        )
        for name in ACCOUNT_SIGNALS
    }
    accounts = statements.select("customer_id", "month", *amounts)
    return payments.join(accounts, ["customer_id", "month"], "full").withColumns(
        magnitudes
    )


def _compute_baseline_ranges(observations: DataFrame, tail: float) -> DataFrame:
    """Estimate the median and the ``tail`` and ``1 - tail`` quantiles per signal and peer group.

    Quantiles come from a histogram with bins two percent wide, which is deterministic and covers all 64-bit
    amounts in a few thousand bins. Peer groups are orders of magnitude, so there are fewer than a hundred.
    """
    histogram = observations.groupBy(
        *_PEER_GROUP, F.floor(F.asinh("value") * 50).alias("bin")
    ).agg(
        F.count("*").alias("months"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    peer_window = Window.partitionBy(*_PEER_GROUP)
    cumulative_share = F.sum("months").over(peer_window.orderBy("bin")) / F.sum(
        "months"
    ).over(peer_window)

    def quantile(probability: float, bound_col: str) -> Column:
        return F.min(F.when(F.col("share_so_far") >= probability, F.col(bound_col)))

    return (
        histogram.withColumn("share_so_far", cumulative_share)
        .groupBy(*_PEER_GROUP)
        .agg(
            quantile(tail, "lowest").alias("usual_low"),
            quantile(0.5, "lowest").alias("median"),
            quantile(1 - tail, "highest").alias("usual_high"),
        )
    )


def rank_anomalies(
    installments: DataFrame, statements: DataFrame, tail: float = 0.01
) -> DataFrame:
    """Return the customer months with a signal far outside its baseline range, highest anomaly score first.

    A signal's deviation is its distance beyond the range, in units of the distance from the median to that
    bound plus the signal's tolerance. ``anomaly_score`` sums ``log2(1 + deviation)`` over deviations of at
    least 1. The last four columns describe the month's largest deviation.
    """
    signals = explode_records(
        {
            "signal": name,
            "peers": F.col(f"usual_{name}") if name in ACCOUNT_SIGNALS else 0,
            "value": F.col(name),
            "tolerance": tolerance,
        }
        for name, tolerance in TOLERANCES.items()
    )
    customer_months = materialize(
        _compute_monthly_signals(installments, statements), "customer-months"
    )
    observations = customer_months.select("customer_id", "month", signals).dropna(
        subset="value"
    )
    value, low, median, high, tolerance = map(
        F.col, ("value", "usual_low", "median", "usual_high", "tolerance")
    )
    deviation = F.greatest(
        (value - high) / (high - median + tolerance),
        (low - value) / (median - low + tolerance),
    )
    detail_cols = ("signal", "value", "usual_low", "usual_high")
    anomalies = (
        observations.join(
            F.broadcast(_compute_baseline_ranges(observations, tail)), _PEER_GROUP
        )
        .filter(deviation >= 1)
        .groupBy("customer_id", "month")
        .agg(
            F.round(F.sum(F.log2(1 + deviation)), 2).alias("anomaly_score"),
            F.max(F.struct(deviation, *detail_cols)).alias("largest"),
        )
    )
    ranked = with_rank(
        materialize(anomalies, "anomalies"), "anomaly_score", "anomaly_rank"
    )
    sort_cols = ("anomaly_rank", "customer_id", "month")
    return ranked.select(
        *sort_cols, "anomaly_score", *(f"largest.{name}" for name in detail_cols)
    ).orderBy(*sort_cols)
