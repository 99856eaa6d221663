"""Expected installment schedules derived from loan contracts, limited to the reporting calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.domain import DUE
from duebook.functions.dates import day_in_month, calendar_months_between, parse_month
from duebook.operators.calendar import filter_to_calendar
from duebook.operators.cleaning import (
    current_installments,
    parse_dated_installments,
    widen_amounts,
)
from duebook.operators.relational import with_columns_once


def contract_reject_reason() -> Column:
    """Return the reason a schedule cannot be built from a contract, or null if the contract is valid."""

    def reject_unless(constraint: Column, reason: str) -> Column:
        return F.when(~constraint.eqNullSafe(True), reason)

    return F.coalesce(
        reject_unless(parse_month("start_month").isNotNull(), "start_month"),
        reject_unless(F.col("nr_of_months") >= 1, "term"),
        reject_unless(F.col("due_day").between(1, 31), "due_day"),
        reject_unless(F.col(DUE).isNotNull(), "due_amount"),
    )


def expand_contract_months(contracts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each contract into one row per calendar month of its term, with ``due_month`` and ``installment_no``.

    Terms are clipped to the calendar range before exploding, so an unrealistically long term adds no extra cost.
    """
    first_month, last_month = (
        calendar.agg(agg_func("month")).scalar() for agg_func in (F.min, F.max)
    )
    clipped = (
        with_columns_once(
            widen_amounts(contracts), start_month=parse_month("start_month")
        )
        .filter(
            F.col("start_month").isNotNull()
            & (F.col("nr_of_months") >= 1)
            & last_month.isNotNull()
        )
        .withColumn(
            "first_offset",
            F.greatest(F.lit(0), calendar_months_between(first_month, "start_month")),
        )
        .withColumn(
            "last_offset",
            F.least(
                F.col("nr_of_months") - 1,
                calendar_months_between(last_month, "start_month"),
            ),
        )
    )
    offsets = F.when(
        F.col("first_offset") <= F.col("last_offset"),
        F.sequence("first_offset", "last_offset"),
    )
    contract_months = clipped.select(
        *contracts.columns, F.explode(offsets).alias("offset")
    ).select(
        *contracts.columns,
        F.add_months("start_month", "offset").alias("due_month"),
        (F.col("offset") + 1).alias("installment_no"),
    )
    return filter_to_calendar(contract_months, calendar, "due_month")


def build_installment_schedule(contracts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per installment due under each valid contract."""
    # Each contract explodes into dozens of rows, so repartition first, while there is less data to shuffle.
    valid_contracts = contracts.filter(contract_reject_reason().isNull()).repartition(
        "loan_id"
    )
    return expand_contract_months(valid_contracts, calendar).select(
        "loan_id",
        "installment_no",
        "customer_id",
        "loan_category",
        "nr_of_months",
        day_in_month("due_month", F.col("due_day")).alias("due_date"),
        DUE,
    )


def reconcile(
    contracts: DataFrame, calendar: DataFrame, raw_installments: DataFrame
) -> DataFrame:
    """Find loan months that are missing, have no contract, fall outside their term or have a mismatched amount."""
    join_keys = ["loan_id", "due_month"]
    expected = expand_contract_months(contracts, calendar).select(
        *join_keys, "installment_no", F.col(DUE).alias("expected_amount")
    )
    records = parse_dated_installments(
        raw_installments.select("record_id", "loan_id", "due_date", DUE)
    )
    actual = current_installments(
        filter_to_calendar(records, calendar, "due_month")
    ).select(*join_keys, "record_id", F.col(DUE).alias("delivered_amount"))
    issue = (
        F.when(F.col("record_id").isNull(), "missing")
        .when(F.col("installment_no").isNull(), "unexpected")
        .when(~F.col("expected_amount").eqNullSafe(F.col("delivered_amount")), "amount")
    )
    issues = (
        expected.join(actual, join_keys, "full")
        .withColumn("issue", issue)
        .dropna(subset="issue")
    )
    known_loans = contracts.select("loan_id", F.lit(True).alias("has_contract"))
    return issues.join(known_loans, "loan_id", "left").select(
        *join_keys,
        F.when(F.col("has_contract"), F.col("issue"))
        .otherwise("no_contract")
        .alias("issue"),
        "expected_amount",
        "delivered_amount",
    )
