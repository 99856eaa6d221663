"""Evaluate each penalty rule separately, returning its points and supporting metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.arithmetic import integer_divide, sum_columns
from duebook.functions.loans import is_missed
from duebook.operators.rules import AS_CODED, Rules
from duebook.operators.scoring import count_funded_pairs, payment_counters


def customer_totals(installments: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Aggregate installment, missed and late counts, and amounts due, paid and outstanding, per customer."""
    totals = installments.groupBy("customer_id").agg(*payment_counters(rules))
    return totals.withColumn("outstanding", F.col("total_due") - F.col("total_paid"))


def debtor_points(installments: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Return each customer's debtor rule points and amounts due, paid and outstanding across all loans."""
    return customer_totals(installments, rules).select(
        "customer_id",
        "total_due",
        "total_paid",
        "outstanding",
        rules.points()["debtors"].alias("points"),
    )


def skipper_points(installments: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Return the missed payment count and skipper rule points for customers who missed at least one payment."""
    return customer_totals(installments.filter(is_missed()), rules).select(
        "customer_id",
        F.col("missed").alias("missed_payments"),
        rules.points()["skippers"].alias("points"),
    )


def late_payment_points(installments: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Assign one point per late payment. Customers with no late payments score 0."""
    return customer_totals(installments, rules).select(
        "customer_id",
        "installment_count",
        rules.points()["late_payments"].alias("points"),
    )


def not_full_paid_points(
    installments: DataFrame, statements: DataFrame, rules: Rules = AS_CODED
) -> DataFrame:
    """Count and score funded shortfalls, both by month and by (underpayment, statement) pair."""
    return count_funded_pairs(installments, statements, rules).withColumns(
        {
            "points_by_month": integer_divide(
                "funded_months", rules.shortfalls_per_point
            ),
            "points_by_pair": integer_divide(
                "funded_pairs", rules.shortfalls_per_point
            ),
        }
    )


def merge_rule_scores(**rule_scores: DataFrame) -> DataFrame:
    """Merge ``(customer_id, points)`` DataFrames, such as the output of other teams' rules, into one scorecard.

    Each DataFrame becomes a column named after its keyword, with 0 for missing customers. Aggregating their
    union takes one shuffle, whereas chained outer joins would take one per DataFrame.
    """
    renamed_dfs = [
        scores.select("customer_id", F.col("points").alias(name))
        for name, scores in rule_scores.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), renamed_dfs
    )
    merged = (
        unioned.groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in rule_scores))
        .fillna(0)
    )
    return merged.withColumn("sum_points", sum_columns(map(F.col, rule_scores)))
