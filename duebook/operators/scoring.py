"""Calculate penalty points per customer.

All scorecard rules are computed from a single scan of each input. Rows are pre-aggregated map-side into counters
per customer and month, so even a customer with a third of all rows does not skew the first or any later shuffle.
Inputs must be complete installments and statements with a valid month (see ``cleaning``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, DUE, PAID
from duebook.functions.arithmetic import sum_columns, zero_if_null
from duebook.functions.loans import is_late, is_missed, is_underpaid
from duebook.operators.relational import lookup_join, sums
from duebook.operators.rules import AS_CODED, Rules

CUSTOMER_MONTH = ("customer_id", "due_month")

# Installment aggregates required by the built-in rules. Each is additive across months.
COUNTERS = ("installment_count", "total_due", "total_paid", "missed", "late", "funded")


def payment_counters(rules: Rules = AS_CODED) -> list[Column]:
    """Return aggregate expressions for the installment counters that do not depend on a balance."""
    return [
        F.count(DUE).alias("installment_count"),
        F.sum(DUE).alias("total_due"),
        F.sum(PAID).alias("total_paid"),
        F.count_if(is_missed()).alias("missed"),
        F.count_if(is_late(rules.grace_days)).alias("late"),
    ]


def select_known_balances(statements: DataFrame, *extra_cols: str) -> DataFrame:
    """Select non-null statement balances, with the same join keys as installments."""
    with_balance = statements.filter(F.col(BALANCE).isNotNull())
    return with_balance.select(
        "customer_id", F.col("month").alias("due_month"), BALANCE, *extra_cols
    )


def max_monthly_balances(statements: DataFrame) -> DataFrame:
    """Return the maximum balance per customer and month."""
    return (
        select_known_balances(statements)
        .groupBy(*CUSTOMER_MONTH)
        .agg(F.max(BALANCE).alias(BALANCE))
    )


def is_funded(funding_needed: Column, balance: Column) -> Column:
    """Return 1 if a month's balance exceeds the minimum funding needed among its underpayments, else 0."""
    return F.when(funding_needed < balance, 1).otherwise(0)


def aggregate_monthly_activity(
    installments: DataFrame,
    statements: DataFrame,
    rules: Rules = AS_CODED,
    extra_aggs: Sequence[Column] = (),
    scenario: Sequence[str] = (),
    statements_are_current: bool = False,
) -> DataFrame:
    """Aggregate payment counters, minimum funding needed and maximum balance per customer and month.

    Months with only a statement are included. Aggregating the union of both inputs avoids the sorts a join
    would need. ``extra_aggs`` are additional aggregates over installment columns, which are null in the
    unioned statement rows. ``scenario`` lists additional grouping columns present in both inputs.

    If ``statements_are_current`` is set, statements must be unique per customer and month and already partitioned
    by those keys. A union would reshuffle them, so they are joined instead, which excludes statement-only months.
    """
    keys = [*CUSTOMER_MONTH, *scenario]
    balances = select_known_balances(statements, *scenario)
    payment_aggs = [
        *payment_counters(rules),
        F.min(rules.funding_needed()).alias("funding_needed"),
    ]
    if statements_are_current:
        # Force a sort-merge join: statements grow with the loan book, so never broadcast or build a hash table on them.
        return (
            installments.groupBy(*keys)
            .agg(*payment_aggs, *extra_aggs)
            .join(balances.hint("merge"), keys, "left")
        )
    unioned = installments.unionByName(balances, allowMissingColumns=True)
    return unioned.groupBy(*keys).agg(
        *payment_aggs, F.max(BALANCE).alias(BALANCE), *extra_aggs
    )


def build_monthly_facts(
    installments: DataFrame,
    statements: DataFrame,
    rules: Rules = AS_CODED,
    extra_aggs: Sequence[Column] = (),
    scenario: Sequence[str] = (),
    statements_are_current: bool = False,
) -> DataFrame:
    """Return ``COUNTERS`` and the maximum balance for each customer and ``due_month`` with installments."""
    activity = aggregate_monthly_activity(
        installments, statements, rules, extra_aggs, scenario, statements_are_current
    )
    months = activity.filter(F.col("installment_count") > 0)
    return months.withColumn(
        "funded", is_funded(F.col("funding_needed"), F.col(BALANCE))
    )


def customer_counters(
    installments: DataFrame,
    statements: DataFrame,
    rules: Rules = AS_CODED,
    statements_are_current: bool = False,
) -> DataFrame:
    """Aggregate ``COUNTERS`` and custom rule measures over each customer's full history."""
    rules.require_free_names(
        [*installments.columns, *COUNTERS, "funding_needed", BALANCE]
    )
    row_points = {rule.name: rule.earned() for rule in rules.row_rules}
    measures = [
        value.alias(name)
        for rule in rules.history_rules
        for name, value in rule.measures.items()
    ]
    scored = installments.withColumns(row_points)
    by_month = rules.count_shortfalls_by == "month"
    if by_month or measures:
        if statements_are_current and not measures:
            # Only underpayments need to join to a balance, so group each customer's other payments under a null month.
            scored = scored.withColumn(
                "due_month", F.when(is_underpaid(), F.col("due_month"))
            )
        months = build_monthly_facts(
            scored,
            statements,
            rules,
            sums(*row_points),
            statements_are_current=statements_are_current,
        )
        counters = months.groupBy("customer_id").agg(
            *sums(*COUNTERS, *row_points), *measures
        )
    else:
        counters = scored.groupBy("customer_id").agg(
            *payment_counters(rules), *sums(*row_points)
        )
    if by_month:
        return counters
    pairs = count_funded_pairs(installments, statements, rules).select(
        "customer_id", "funded_pairs"
    )
    return counters.join(pairs, "customer_id", "left").withColumn(
        "funded", zero_if_null("funded_pairs")
    )


def count_funded_pairs(
    installments: DataFrame, statements: DataFrame, rules: Rules = AS_CODED
) -> DataFrame:
    """Count each customer's funded (underpayment, same-month statement) pairs and the months they occur in.

    The pairs are never materialized: both inputs are aggregated into a histogram of amounts, and a running
    sum in descending order gives the number of balances above each amount.
    """
    required_amounts = installments.filter(is_underpaid()).select(
        *CUSTOMER_MONTH,
        rules.funding_needed().alias("amount"),
        F.lit(True).alias("is_payment")
    )
    balances = select_known_balances(statements).select(
        *CUSTOMER_MONTH, BALANCE, F.lit(False)
    )
    histogram = (
        required_amounts.union(balances)
        .groupBy(*CUSTOMER_MONTH, "amount")
        .agg(
            F.count_if("is_payment").alias("payments"),
            F.count_if(~F.col("is_payment")).alias("balances"),
        )
    )
    amount_desc_window = Window.partitionBy(*CUSTOMER_MONTH).orderBy(F.desc("amount"))
    balances_above = F.sum("balances").over(
        amount_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        histogram.withColumn("pairs", F.col("payments") * balances_above)
        .filter(F.col("pairs") > 0)
        .groupBy(*CUSTOMER_MONTH)
        .agg(*sums("pairs"))
        .groupBy("customer_id")
        .agg(F.count("*").alias("funded_months"), F.sum("pairs").alias("funded_pairs"))
    )


def funded_installments(
    installments: DataFrame, statements: DataFrame, rules: Rules = AS_CODED
) -> DataFrame:
    """Return underpayments that the month's maximum balance could have funded, along with that balance."""
    underpaid = lookup_join(
        installments.filter(is_underpaid()),
        max_monthly_balances(statements),
        CUSTOMER_MONTH,
        "inner",
    )
    return underpaid.filter(rules.funding_needed() < F.col(BALANCE))


def total_points(rules: Rules = AS_CODED) -> Column:
    """Return an expression over ``COUNTERS`` that sums the points of the four built-in rules."""
    return sum_columns(rules.points().values())


def points_from_counters(
    counters: DataFrame, keys: Sequence[str], rules: Rules = AS_CODED
) -> DataFrame:
    """Select the keys, custom rule measures, one points column per rule, and ``sum_points``."""
    points = rules.points()
    points |= {rule.name: F.col(rule.name) for rule in rules.row_rules}
    points |= {
        rule.name: zero_if_null(rule.points).cast("long")
        for rule in rules.history_rules
    }
    measures = [name for rule in rules.history_rules for name in rule.measures]
    rule_cols = [column.alias(name) for name, column in points.items()]
    return counters.select(
        *keys, *measures, *rule_cols, sum_columns(points.values()).alias("sum_points")
    )


def scorecard(
    installments: DataFrame,
    statements: DataFrame,
    rules: Rules = AS_CODED,
    statements_are_current: bool = False,
) -> DataFrame:
    """Calculate per-rule and total points for every customer with installments, across all their loans.

    Set ``statements_are_current`` only if the statements come from ``cleaning.current_statements``. This avoids
    reshuffling them, but a null customer ID then matches no balance.
    """
    counters = customer_counters(
        installments, statements, rules, statements_are_current
    )
    return points_from_counters(counters, ["customer_id"], rules)


def scorecard_from_activity(activity: DataFrame, rules: Rules = AS_CODED) -> DataFrame:
    """Build the scorecard from ``aggregate_monthly_activity`` output, allowing multiple rows per customer and month."""
    rules.require_additive()
    funded = is_funded(F.min("funding_needed"), F.max(BALANCE)).alias("funded")
    months = activity.groupBy(*CUSTOMER_MONTH).agg(
        *sums(*(name for name in COUNTERS if name != "funded")), funded
    )
    counters = (
        months.filter(F.col("installment_count") > 0)
        .groupBy("customer_id")
        .agg(*sums(*COUNTERS))
    )
    return points_from_counters(counters, ["customer_id"], rules)


def loan_scorecard(
    installments: DataFrame, statements: DataFrame, rules: Rules = AS_CODED
) -> DataFrame:
    """Calculate points per customer and loan, so that a customer's loans cannot offset each other."""
    rules.require_additive()
    loan_keys = ["customer_id", "loan_id"]
    funded_months = (
        funded_installments(installments, statements, rules)
        .select(*loan_keys, "due_month")
        .distinct()
    )
    counters = (
        installments.groupBy(*loan_keys)
        .agg(*payment_counters(rules))
        .join(funded_months.groupBy(*loan_keys).count(), loan_keys, "left")
        .withColumn("funded", zero_if_null("count"))
    )
    return points_from_counters(counters, loan_keys, rules)


def sort_by_points(scores: DataFrame) -> DataFrame:
    """Sort by total points descending. Breaking ties by customer ID also prevents skew on common totals."""
    return scores.orderBy(F.desc("sum_points"), "customer_id")
