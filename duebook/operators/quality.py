"""Data quality checks on raw tables, before any cleaning."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.domain import DUE, LoanLimits
from duebook.functions.arrays import explode_records
from duebook.operators.cleaning import (
    PAYMENT_COLUMNS,
    parse_dated_installments,
    parse_installments,
)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Compute the table's row count and each column's position, type and non-null count in a single scan."""
    return df.agg(profile_rows(table_name, df.dtypes, F.count("*"), F.count))


def profile_rows(
    table_name: str,
    dtypes: Sequence[tuple[str, str]],
    row_count: Column,
    count_non_null: Callable[[str], Column],
) -> Column:
    """Build a generator expression that emits one profile row per column from the given counts."""
    return explode_records(
        {
            "table_name": table_name,
            "column_name": name,
            "column_no": position,
            "data_type": data_type.removesuffix("_ntz"),
            "row_count": row_count,
            "non_null": count_non_null(name),
        }
        for position, (name, data_type) in enumerate(dtypes, start=1)
    )


def validate_loans(
    raw_installments: DataFrame, limits: LoanLimits = LoanLimits()
) -> DataFrame:
    """Return one row per loan and violated limit, with the number of invalid rows. Nulls count as violations."""
    category = F.col("loan_category")
    cap = F.coalesce(
        *(
            F.when(category == name, max_due)
            for name, max_due in limits.category_caps.items()
        )
    )

    def count_violations(constraint: Column) -> Column:
        return F.count("*") - F.count_if(constraint)

    def count_all_if(violated: Column) -> Column:
        return F.when(violated, F.count("*"))

    checks = {
        "term": count_violations(F.col("nr_of_months").between(*limits.term)),
        "category": count_violations(cap.isNotNull()),
        "due_amount": count_violations(
            F.col(DUE).between(limits.minimum_due, F.coalesce(cap, DUE))
        ),
        "due_day": count_violations(F.day("due_date").between(*limits.due_day)),
        "payment_day": count_violations(
            F.day("payment_date").between(*limits.payment_day)
        ),
        "length": count_all_if(F.count_distinct("due_month") != F.max("nr_of_months")),
        "due_varies": count_all_if(F.min(DUE) != F.max(DUE)),
    }
    loans = (
        parse_installments(raw_installments)
        .groupBy("loan_id")
        .agg(*(n.alias(name) for name, n in checks.items()))
    )
    violations = explode_records(
        {"violation": name, "bad_rows": F.col(name)} for name in checks
    )
    return loans.select("loan_id", violations).filter(F.col("bad_rows") > 0)


def find_duplicate_installments(raw_installments: DataFrame) -> DataFrame:
    """Find and classify duplicates by loan and due month.

    Duplicates are ``redelivered`` (same record ID), ``resent`` (different IDs, same values) or ``restated``
    (different IDs and values).
    """
    payload = F.struct("customer_id", *PAYMENT_COLUMNS)
    id_count = F.count_distinct("record_id")
    kind = (
        F.when(id_count == 1, "redelivered")
        .when(F.min(payload) == F.max(payload), "resent")
        .otherwise("restated")
    )
    return (
        parse_dated_installments(raw_installments)
        .groupBy("loan_id", "due_month")
        .agg(
            F.count("*").alias("row_count"),
            id_count.alias("records"),
            F.max("record_id").alias("latest_record_id"),
            kind.alias("kind"),
        )
        .filter(F.col("row_count") > 1)
    )


def summarize_late_arrivals(
    raw_installments: DataFrame, allowed_days: int = 30
) -> DataFrame:
    """Summarize the lag from due date to receipt and count late-arriving records for each due month."""
    lag_days = F.datediff(F.col("received_at").cast("date"), "due_date")
    is_late_arrival = lag_days > allowed_days
    records = parse_dated_installments(
        raw_installments.select(
            "record_id", "customer_id", "due_date", "received_at"
        ).distinct()
    )
    return records.groupBy("due_month").agg(
        F.count("*").alias("records"),
        F.count_if(is_late_arrival).alias("late_records"),
        F.count_distinct(F.when(is_late_arrival, F.col("customer_id"))).alias(
            "late_customers"
        ),
        F.avg(lag_days).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )
