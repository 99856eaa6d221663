"""Score history, backtesting and sensitivity analysis for choosing rules and cut-offs.

All window functions here run over monthly facts or a histogram of total scores, never over individual installments.
"""

import datetime
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE
from duebook.functions.arithmetic import sum_columns, zero_if_null
from duebook.functions.arrays import explode_records
from duebook.functions.loans import is_late
from duebook.operators.calendar import filter_to_calendar
from duebook.operators.relational import sums
from duebook.operators.rules import AS_CODED, DOCUMENTED, Rules
from duebook.operators.scoring import (
    COUNTERS,
    is_funded,
    build_monthly_facts,
    points_from_counters,
    total_points,
)


def score_history(
    installments: DataFrame, statements: DataFrame, rules: Rules = AS_CODED
) -> DataFrame:
    """Compute each customer's cumulative scorecard as of every month in which they had an installment due."""
    rules.require_additive()
    window = (
        Window.partitionBy("customer_id")
        .orderBy("due_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = build_monthly_facts(installments, statements, rules).select(
        "customer_id",
        F.col("due_month").alias("as_of_month"),
        *(F.sum(name).over(window).alias(name) for name in COUNTERS),
    )
    return points_from_counters(running_totals, ["customer_id", "as_of_month"], rules)


def trailing_scores(
    installments: DataFrame,
    statements: DataFrame,
    calendar: DataFrame,
    months: int = 12,
    rules: Rules = AS_CODED,
) -> DataFrame:
    """Compute rolling scores for each calendar month from the installments due in the last ``months`` months."""
    rules.require_additive()
    # Each month belongs to several periods. Repartition by customer first to avoid shuffling the exploded rows.
    facts = build_monthly_facts(installments, statements, rules).repartition(
        "customer_id"
    )
    exploded = facts.withColumn(
        "age", F.explode(F.lit(list(range(months))))
    ).withColumn("as_of_month", F.add_months("due_month", "age"))
    period_totals = exploded.groupBy("customer_id", "as_of_month").agg(*sums(*COUNTERS))
    return filter_to_calendar(period_totals, calendar, "as_of_month").select(
        "customer_id",
        "as_of_month",
        "installment_count",
        total_points(rules).alias("sum_points"),
    )


def _count_at_or_above(count_col: str) -> Column:
    return F.sum(count_col).over(Window.orderBy(F.desc("sum_points")))


def _share_at_or_above(count_col: str) -> Column:
    return F.try_divide(
        _count_at_or_above(count_col), F.sum(count_col).over(Window.partitionBy())
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    """Count the customers at each total score and how many a cut-off at that score would flag for review."""
    histogram = scores.groupBy("sum_points").agg(F.count("*").alias("customers"))
    return histogram.withColumns(
        {
            "customers_at_or_above": _count_at_or_above("customers"),
            "share_at_or_above": _share_at_or_above("customers"),
        }
    )


def backtest(
    installments: DataFrame, statements: DataFrame, year: int, rules: Rules = AS_CODED
) -> DataFrame:
    """Count the customers who missed a payment due in ``year``, grouped by their score before that year.

    Only customers with installments both before and during the year are included.
    """
    rules.require_additive()
    start = datetime.date(year, 1, 1)
    end = datetime.date(year, 12, 31)
    facts = build_monthly_facts(
        installments.filter(F.col("due_date") <= end),
        statements.filter(F.col("month") < start),
        rules,
    )
    is_before_year = F.col("due_month") < start
    customers = facts.groupBy("customer_id").agg(
        *(F.sum(F.when(is_before_year, F.col(name))).alias(name) for name in COUNTERS),
        F.sum(F.when(~is_before_year, F.col("missed"))).alias("later_misses"),
    )
    histogram = (
        customers.dropna(subset=["installment_count", "later_misses"])
        .groupBy(total_points(rules).alias("sum_points"))
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("later_misses") > 0).alias("bad_customers"),
        )
    )
    return histogram.withColumns(
        {
            "bad_rate": F.col("bad_customers") / F.col("customers"),
            "captured_share": _share_at_or_above("bad_customers"),
        }
    )


def compare_presets(installments: DataFrame, statements: DataFrame) -> DataFrame:
    """Find customers whose points on any rule differ between ``DOCUMENTED`` and ``AS_CODED``, in a single pass."""
    funding_threshold = F.min(DOCUMENTED.funding_needed()).alias("documented_need")
    counters = (
        build_monthly_facts(installments, statements, AS_CODED, [funding_threshold])
        .withColumn(
            "documented_funded", is_funded(F.col("documented_need"), F.col(BALANCE))
        )
        .groupBy("customer_id")
        .agg(*sums(*COUNTERS, "documented_funded"))
    )
    coded = AS_CODED.points()
    documented = DOCUMENTED.points(funded="documented_funded")
    debtor_change = documented["debtors"] - coded["debtors"]
    shortfall_change = documented["not_full_paid"] - coded["not_full_paid"]
    return counters.filter((debtor_change != 0) | (shortfall_change != 0)).select(
        "customer_id",
        coded["debtors"].alias("debtors_coded"),
        documented["debtors"].alias("debtors_documented"),
        coded["not_full_paid"].alias("not_full_paid_coded"),
        documented["not_full_paid"].alias("not_full_paid_documented"),
        (debtor_change + shortfall_change).alias("points_change"),
    )


def compute_threshold_sensitivity(
    installments: DataFrame,
    statements: DataFrame,
    grace_days: Sequence[int] = (0, 3, 7),
    allowed_misses: Sequence[int] = (1, 2, 3),
    months_per_point: Sequence[int] = (2, 3, 4),
    rules: Rules = AS_CODED,
) -> DataFrame:
    """Compute flagged customer counts and total points for every combination of thresholds in a single pass."""
    rules.require_additive()
    late_cols = {days: f"late_after_{days}" for days in grace_days}
    late_counts = [
        F.count_if(is_late(days)).alias(name) for days, name in late_cols.items()
    ]
    facts = build_monthly_facts(installments, statements, rules, late_counts)
    counters = facts.groupBy("customer_id").agg(*sums(*COUNTERS, *late_cols.values()))

    def build_metrics(days: int, misses: int, months: int) -> dict[str, Column | int]:
        variant = replace(rules, allowed_misses=misses, shortfalls_per_point=months)
        points = sum_columns(variant.points(late=late_cols[days]).values())
        return {
            "grace_days": days,
            "allowed_misses": misses,
            "months_per_point": months,
            "flagged_customers": F.count_if(points > 0),
            "total_points": zero_if_null(F.sum(points)),
        }

    grid = product(grace_days, allowed_misses, months_per_point)
    return counters.agg(
        explode_records(build_metrics(*thresholds) for thresholds in grid)
    )
