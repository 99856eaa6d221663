"""One-month-ahead account balance forecasting."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.domain import BALANCE, TIER_BANDS
from duebook.functions.dates import calendar_months_between
from duebook.models.fitting import build_feature_table, fit_linear_regression
from duebook.operators import months

_USUAL_RANGE = (TIER_BANDS["Low"][0], TIER_BANDS["High"][1])


def forecast_balances(statements: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Forecast the balance of each current statement from ``cutoff`` onwards that has a prior-month balance.

    Balances mostly stay in their tier but vary within it, so the model learns, per tier, how far to shrink the
    previous balance towards the customer's historical mean. Balances outside all tiers are one-off errors:
    they still get a forecast, but are excluded from the training labels and the historical means.
    """
    window = months.ordered_window("customer_id", "month")
    prior_window = months.prior_months_window("customer_id", "month")
    actual = F.col("actual")
    previous = F.col("previous")
    bands = {"level": _USUAL_RANGE} | {
        f"{tier}_level": band for tier, band in TIER_BANDS.items()
    }
    means = {
        name: F.avg(F.when(actual.between(*band), actual)).over(prior_window)
        for name, band in bands.items()
    }
    history = (
        statements.select("customer_id", "month", F.col(BALANCE).alias("actual"))
        .dropna(subset="actual")
        .withColumns(means)
        .withColumns(
            {
                "previous": F.lag(actual).over(window),
                "previous_month": F.lag("month").over(window),
            }
        )
        .filter(calendar_months_between("month", "previous_month") == 1)
    )
    features = {
        "level": F.col("level"),
        "level_after_fault": F.when(~previous.between(*_USUAL_RANGE), F.col("level")),
    }
    for tier, band in TIER_BANDS.items():
        was_in_tier = previous.between(*band)
        features[f"was_{tier}"] = was_in_tier
        features[f"{tier}_previous"] = F.when(was_in_tier, previous)
        features[f"{tier}_level"] = F.when(was_in_tier, F.col(f"{tier}_level"))
    output_cols = ["customer_id", "month", "actual", "previous"]
    feature_df = build_feature_table(history, output_cols, features)
    is_train = F.col("month") < cutoff
    forecast = fit_linear_regression(
        feature_df.filter(is_train & actual.between(*_USUAL_RANGE)),
        "actual",
        list(features),
        previous,
    )
    return feature_df.filter(~is_train).select(*output_cols, forecast.alias("forecast"))
