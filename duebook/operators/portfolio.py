"""Portfolio-level aggregations over current installments and statements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, PAID, RATES, REPORTING_CATEGORIES, SPEND, TIERS
from duebook.functions.loans import (
    is_missed,
    is_underpaid,
    enum_or_default,
    payment_delay_days,
    reporting_category,
)
from duebook.operators.relational import sums
from duebook.operators.scoring import CUSTOMER_MONTH, payment_counters


def _with_previous_months(monthly_counters: DataFrame) -> DataFrame:
    """Add each customer's previous due month, overall and within the same category, using a single sort."""
    preceding = (
        Window.partitionBy("customer_id")
        .orderBy("due_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    conditions = (F.col("category") == category for category in REPORTING_CATEGORIES)
    by_category = (
        F.when(cond, F.max(F.when(cond, F.col("due_month"))).over(preceding))
        for cond in conditions
    )
    return monthly_counters.withColumns(
        {
            "previous_overall": F.max("due_month").over(preceding),
            "previous_in_category": F.coalesce(*by_category),
        }
    )


def rollup_collections(installments: DataFrame) -> DataFrame:
    """Roll up collections by category and by due month, year and all time, with exact distinct customer counts.

    A customer is counted only in their first month of each period, identified from their previous due month.
    This makes customer counts additive, so subtotals can be computed from one row per category and month.
    Grouping sets with a distinct count would shuffle every customer month once per level.
    """
    metrics = ("total_due", "total_paid", "missed", "late", "short_paid")
    monthly_counters = installments.groupBy(
        "customer_id", reporting_category().alias("category"), "due_month"
    ).agg(*payment_counters(), F.count_if(is_underpaid()).alias("short_paid"))
    category_levels = [
        (F.col("category"), F.col("previous_in_category")),
        (F.lit("All"), F.col("previous_overall")),
    ]
    period_levels = [
        (F.date_format("due_month", "yyyy-MM"), F.col("due_month")),
        (F.date_format("due_month", "yyyy"), F.trunc("due_month", "year")),
        (F.lit("All"), F.lit(None)),
    ]
    rollup_levels = (
        F.struct(
            category.alias("category"),
            period.alias("due_period"),
            F.count_if(previous_month.isNull() | (previous_month < period_start)).alias(
                "customers"
            ),
        )
        for category, previous_month in category_levels
        for period, period_start in period_levels
    )
    monthly_totals = (
        _with_previous_months(monthly_counters)
        .groupBy("category", "due_month")
        .agg(
            F.array(*rollup_levels).alias("levels"),
            *sums("installment_count", *metrics),
        )
    )
    return (
        monthly_totals.select(F.inline("levels"), "installment_count", *metrics)
        .groupBy("category", "due_period")
        .agg(*sums("installment_count", "customers", *metrics))
        .withColumn("collection_rate", F.try_divide("total_paid", "total_due"))
    )


def delay_percentiles(
    installments: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of days from due date to payment, by category and due year.

    Percentiles are derived from a histogram of whole days, so no task has to hold all of a group's payments.
    """
    group_keys = ["category", "due_year"]
    histogram = (
        installments.filter(F.col(PAID) > 0)
        .select(reporting_category(), F.year("due_date"), payment_delay_days())
        .toDF(*group_keys, "delay")
        .groupBy(*group_keys, "delay")
        .count()
    )
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(
                Window.partitionBy(*group_keys).orderBy("delay")
            ),
            "payments": F.sum("count").over(Window.partitionBy(*group_keys)),
        }
    )
    percentiles = (
        F.min(
            F.when(
                F.col("at_or_below") * 100 >= F.col("payments") * percent,
                F.col("delay"),
            )
        ).alias(f"p{percent}")
        for percent in percents
    )
    return cumulative.groupBy(*group_keys, "payments").agg(
        *percentiles, F.max("delay").alias("max_delay")
    )


def _join_monthly_statements(
    installments: DataFrame, statements: DataFrame
) -> DataFrame:
    """Aggregate by customer and due month, then left join statements. Both sides are unique on the join keys."""
    counters = installments.groupBy(*CUSTOMER_MONTH).agg(
        *payment_counters(), F.count_if(is_underpaid()).alias("short")
    )
    return counters.join(
        statements.withColumnRenamed("month", "due_month"), list(CUSTOMER_MONTH), "left"
    )


def debt_burden(installments: DataFrame, statements: DataFrame) -> DataFrame:
    """Compare each customer's monthly amount due across all loans with that month's balance and spend."""
    balance = F.col(BALANCE)
    total_due = F.col("total_due")
    return _join_monthly_statements(installments, statements).select(
        *CUSTOMER_MONTH,
        F.col("installment_count").alias("loans"),
        "total_due",
        "total_paid",
        SPEND,
        BALANCE,
        F.when(balance > 0, total_due / balance).alias("burden"),
        (balance > total_due).alias("affordable"),
    )


def repayment_by_tier(installments: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute the shares of missed, late and underpaid installments by spend tier and balance tier."""
    total_count = F.sum("installment_count")
    shares = (
        (F.sum(metric) / total_count).alias(f"{metric}_share")
        for metric in ("missed", "late", "short")
    )
    return (
        _join_monthly_statements(installments, statements)
        .groupBy(
            *(enum_or_default(rate, TIERS, "Unknown").alias(rate) for rate in RATES)
        )
        .agg(total_count.alias("installment_count"), *shares)
    )


def audit_sample(
    installments: DataFrame, per_stratum: int = 25, seed: str = "audit:"
) -> DataFrame:
    """Return a sample of loans with sampling weights, stratified by category and whether any payment was missed.

    Loans are selected in ``SHA-256(seed + loan_id)`` order, so an auditor can reproduce the sample with any tool.
    Spark applies the limit within each task before the shuffle, which avoids sorting an entire stratum.
    """
    stratum_keys = ["category", "has_missed"]
    loans = (
        installments.groupBy("loan_id")
        .agg(
            F.max_by("loan_category", "record_id").alias("loan_category"),
            F.bool_or(is_missed()).alias("has_missed"),
        )
        .select("loan_id", reporting_category().alias("category"), "has_missed")
    )
    window = Window.partitionBy(*stratum_keys).orderBy(
        F.sha2(F.concat(F.lit(seed), "loan_id"), 256)
    )
    sample = loans.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= per_stratum
    )
    sizes = loans.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_loans"))
    weight = F.col("stratum_loans") / F.least("stratum_loans", F.lit(per_stratum))
    return sample.join(F.broadcast(sizes), stratum_keys).select(
        *loans.columns, "stratum_loans", weight.alias("weight")
    )
