"""Risk models for missed installments and underpaid loans.

Inputs are current installments and current statements. Features use only historical data, and each model is
scored on a later period than it was trained on.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, DUE, PAID, SPEND, TIER_BANDS
from duebook.functions.arithmetic import clamp, zero_if_null
from duebook.functions.loans import is_late, is_missed, is_underpaid
from duebook.models.fitting import build_feature_table, fit_logistic_regression
from duebook.operators import months
from duebook.operators.relational import lookup_join
from duebook.operators.scoring import CUSTOMER_MONTH


def _account_signals(statements: DataFrame, months_later: int) -> DataFrame:
    """Flag low balance and high spend, keyed by customer and due month (statement month plus ``months_later``)."""
    return statements.select(
        "customer_id",
        F.add_months("month", months_later).alias("due_month"),
        (F.col(BALANCE) <= TIER_BANDS["Low"][1]).alias("low_balance"),
        (F.col(SPEND) >= TIER_BANDS["High"][0]).alias("high_spend"),
    )


def _share(condition: Column) -> Column:
    return F.avg(condition.cast("int"))


def predict_missed_payments(
    installments: DataFrame, statements: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Predict the probability of a zero payment for each installment due on or after ``cutoff``.

    The model is trained on earlier installments. Features come from the loan's payment history and the customer's
    statement for the previous month.
    """
    window = months.ordered_window("loan_id", "due_month")
    prior_window = months.prior_months_window("loan_id", "due_month")
    recent_window = window.rowsBetween(-6, -1)
    n_prior = F.count("*").over(prior_window)
    n_missed = zero_if_null(F.count_if(is_missed()).over(prior_window))
    has_large_shortfall = ~is_missed() & (F.col(PAID) * 10 < F.col(DUE) * 9)
    features = {
        "miss_log_odds": F.log((n_missed + 0.2) / (n_prior - n_missed + 5)),
        "miss_share": _share(is_missed()).over(prior_window),
        "recent_miss_share": _share(is_missed()).over(recent_window),
        **{
            f"missed_{lag}_back": F.lag(is_missed(), lag).over(window)
            for lag in (1, 2, 3)
        },
        "late_share": _share(is_late()).over(prior_window),
        "last_late": F.lag(is_late()).over(window),
        "exact_share": _share(F.col(PAID) == F.col(DUE)).over(prior_window),
        "well_short_share": _share(has_large_shortfall).over(prior_window),
        "last_well_short": F.lag(has_large_shortfall).over(window),
        "log_age": F.log1p(n_prior),
        "low_balance": F.col("low_balance"),
        "high_spend": F.col("high_spend"),
    }
    joined = lookup_join(
        installments, _account_signals(statements, months_later=1), CUSTOMER_MONTH
    )
    feature_df = build_feature_table(
        joined,
        ["loan_id", "due_month", "due_date", is_missed().cast("int").alias("missed")],
        features,
    )
    is_train = F.col("due_date") < cutoff
    probability = fit_logistic_regression(
        feature_df.filter(is_train), "missed", list(features)
    )
    return feature_df.filter(~is_train).select(
        "loan_id", "due_month", "missed", probability.alias("probability")
    )


def predict_underpaid_loans(
    installments: DataFrame,
    statements: DataFrame,
    cutoff: datetime.date,
    n_observed: int = 6,
) -> DataFrame:
    """Predict the probability that each loan starting on or after ``cutoff`` ends up underpaid.

    Features come from the first ``n_observed`` installments, and only loans with more than that are included.
    Loans that started before ``cutoff`` form the training set.
    """
    shortfall = F.sum(F.col(DUE) - F.col(PAID))
    first_installments = installments.withColumns(
        {
            "number": F.row_number().over(
                months.ordered_window("loan_id", "due_month")
            ),
            "length": F.count("*").over(Window.partitionBy("loan_id")),
            "underpaid": (shortfall.over(Window.partitionBy("loan_id")) > 0).cast(
                "int"
            ),
        }
    ).filter((F.col("number") <= n_observed) & (F.col("length") > n_observed))
    features = {
        "gap": F.asinh(
            clamp(
                F.try_divide(shortfall, F.abs(F.avg(DUE)) + 1), -n_observed, n_observed
            )
            * 10
        ),
        "is_behind": shortfall > 0,
        "miss_share": _share(is_missed()),
        "short_share": _share(is_underpaid()),
        "exact_share": _share(F.col(PAID) == F.col(DUE)),
        "late_share": _share(is_late()),
        "log_term": F.log(clamp(F.max("nr_of_months"), n_observed, 120)),
        "low_balance_share": _share(F.col("low_balance")),
        "high_spend_share": _share(F.col("high_spend")),
    }
    loans = (
        lookup_join(
            first_installments,
            _account_signals(statements, months_later=0),
            CUSTOMER_MONTH,
        )
        .groupBy("loan_id", "underpaid")
        .agg(
            F.min("due_month").alias("first_month"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    feature_df = build_feature_table(
        loans,
        ["loan_id", "underpaid", "first_month"],
        {name: F.col(name) for name in features},
    )
    is_train = F.col("first_month") < cutoff
    probability = fit_logistic_regression(
        feature_df.filter(is_train), "underpaid", list(features), penalty=1e-2
    )
    return feature_df.filter(~is_train).select(
        "loan_id", "underpaid", probability.alias("probability")
    )
