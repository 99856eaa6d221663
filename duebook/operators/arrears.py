"""Running balances and delinquency metrics per loan.

The input is deduplicated installments, one per loan and month, so each window partition is bounded by the
number of calendar months, regardless of duplicate deliveries.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import DUE, PAID
from duebook.functions.arithmetic import clamp, integer_divide, zero_if_null
from duebook.functions.arrays import explode_records
from duebook.functions.dates import calendar_months_between
from duebook.functions.loans import is_missed, reporting_category
from duebook.operators import markov, months

# A loan that is this many installments behind is in default.
DEFAULT_STATE = 3

# Aging bands mapped to their maximum days past due (inclusive).
AGE_BANDS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BAND = "91+"


def _over_loan_to_date(agg_expr: Column) -> Column:
    return agg_expr.over(months.cumulative_window("loan_id", "due_month"))


def _over_whole_loan(agg_expr: Column) -> Column:
    window = months.ordered_window("loan_id", "due_month")
    return agg_expr.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _clamp_negative_amounts(installments: DataFrame) -> DataFrame:
    return installments.withColumns(
        {name: F.greatest(name, F.lit(0)) for name in (DUE, PAID)}
    )


def build_ledger(installments: DataFrame) -> DataFrame:
    """Return cumulative amounts due and paid per loan and month. Arrears are negative when in credit."""
    totals = installments.select(
        "loan_id",
        "due_month",
        _over_loan_to_date(F.row_number()).alias("installment_no"),
        _over_loan_to_date(F.sum(DUE)).alias("due_to_date"),
        _over_loan_to_date(F.sum(PAID)).alias("paid_to_date"),
    )
    return totals.withColumn("arrears", F.col("due_to_date") - F.col("paid_to_date"))


def compute_fifo_settlement(installments: DataFrame) -> DataFrame:
    """Compute each installment's settlement date, allocating payments to the loan's oldest debt first.

    Debts and payments are sorted together by running total. A debt is settled by the earliest payment whose
    running total is at least its own, so one descending window finds it without joining debts to payments.
    """
    running_totals = _clamp_negative_amounts(installments).withColumns(
        {
            "owed": _over_loan_to_date(F.sum(DUE)),
            "total_paid": _over_whole_loan(F.sum(PAID)),
            "received": F.sum(PAID).over(
                Window.partitionBy("loan_id").orderBy("payment_date")
            ),
        }
    )
    debt_and_payment = explode_records(
        [
            {"level": F.col("owed"), "paid_on": F.lit(None).cast("date")},
            {"level": F.col("received"), "paid_on": F.col("payment_date")},
        ]
    )
    settlement_window = Window.partitionBy("loan_id").orderBy(F.desc("level"))
    debts = (
        running_totals.select(
            "loan_id", "due_date", DUE, "total_paid", debt_and_payment
        )
        .withColumn("settled_on", F.min("paid_on").over(settlement_window))
        .filter(F.col("paid_on").isNull() & (F.col(DUE) > 0))
    )
    delay_days = F.datediff("settled_on", "due_date")
    return debts.select(
        "loan_id",
        "due_date",
        "settled_on",
        F.when(delay_days < 0, 0).otherwise(delay_days).alias("days_late"),
        clamp(F.col("level") - F.col("total_paid"), 0, F.col(DUE)).alias("unpaid"),
    )


def compute_aging(installments: DataFrame, as_of: datetime.date) -> DataFrame:
    """Return the overdue amount, days past due and aging band of each loan with an installment due by ``as_of``."""
    paid_as_of = F.sum(F.when(F.col("payment_date") <= as_of, F.col(PAID)).otherwise(0))
    outstanding = F.col("uncovered")
    oldest_unpaid_date = F.min(F.when(outstanding > 0, F.col("due_date")))
    loans = (
        _clamp_negative_amounts(installments)
        .withColumn(
            "uncovered", _over_loan_to_date(F.sum(DUE)) - _over_whole_loan(paid_as_of)
        )
        .filter(F.col("due_date") <= as_of)
        .groupBy("loan_id")
        .agg(
            F.greatest(F.max(outstanding), F.lit(0)).alias("overdue_amount"),
            zero_if_null(F.datediff(F.lit(as_of), oldest_unpaid_date)).alias(
                "days_past_due"
            ),
        )
    )
    bands = (
        F.when(F.col("days_past_due") <= max_days, band)
        for band, max_days in AGE_BANDS.items()
    )
    return loans.withColumn("age_band", F.coalesce(*bands, F.lit(OLDEST_BAND)))


def _compute_state_transitions(installments: DataFrame) -> DataFrame:
    """Add the delinquency state (whole installments behind) for the current and the following month."""
    installments_behind = clamp(integer_divide("arrears", F.col(DUE)), 0, DEFAULT_STATE)
    return (
        installments.withColumn(
            "arrears", _over_loan_to_date(F.sum(F.col(DUE) - F.col(PAID)))
        )
        .withColumn(
            "from_state",
            F.when(F.col(DUE) > 0, installments_behind).otherwise(0).cast("int"),
        )
        .withColumn(
            "to_state", months.next_month_value("from_state", "loan_id", "due_month")
        )
    )


def compute_roll_rates(installments: DataFrame) -> DataFrame:
    """Compute monthly transition rates between delinquency states (0 to 3 installments behind) per category."""
    transitions = _compute_state_transitions(installments).withColumn(
        "category", reporting_category()
    )
    return markov.transition_shares(transitions, ["category"], "from_state", "to_state")


def compute_default_curve(installments: DataFrame, horizon: int = 50) -> DataFrame:
    """Compute the probability of default within 1 to ``horizon`` months, assuming the observed roll rates hold."""
    states = range(DEFAULT_STATE + 1)
    pre_default_transitions = _compute_state_transitions(installments).filter(
        F.col("from_state") < DEFAULT_STATE
    )
    matrix_df = pre_default_transitions.agg(
        markov.transition_matrix("from_state", "to_state", states).alias("matrix")
    )
    initial_distributions = explode_records(
        {"from_state": start, "shares": [float(state == start) for state in states]}
        for start in states[:-1]
    )
    projected_shares = markov.project_state_shares(
        F.col("shares"), F.col("matrix"), len(states), horizon
    )
    return (
        matrix_df.select("matrix", initial_distributions)
        .select(
            "from_state", F.posexplode(projected_shares).alias("months_ahead", "shares")
        )
        .filter(F.col("months_ahead") > 0)
        .select(
            "from_state",
            "months_ahead",
            F.col("shares")[DEFAULT_STATE].alias("probability"),
        )
    )


def compute_vintage_curves(
    installments: DataFrame, allowed_misses: int = 2
) -> DataFrame:
    """Return loan counts and the cumulative collection rate by quarterly cohort and months on book.

    ``skipper_loans`` counts loans with more than ``allowed_misses`` missed payments to date.
    """
    running_totals = installments.select(
        "due_month",
        _over_loan_to_date(F.min("due_month")).alias("first_month"),
        _over_loan_to_date(F.count_if(is_missed())).alias("missed"),
        _over_loan_to_date(F.sum(DUE)).alias("due_to_date"),
        _over_loan_to_date(F.sum(PAID)).alias("paid_to_date"),
    )
    return running_totals.groupBy(
        F.trunc("first_month", "quarter").alias("cohort"),
        calendar_months_between("due_month", "first_month").alias("months_on_book"),
    ).agg(
        F.count("*").alias("loans"),
        F.count_if(F.col("missed") > allowed_misses).alias("skipper_loans"),
        F.try_divide(F.sum("paid_to_date"), F.sum("due_to_date")).alias(
            "collection_rate"
        ),
    )


def find_missed_payment_streaks(installments: DataFrame) -> DataFrame:
    """Find each loan's streaks of consecutive zero-payment months, and whether payments resumed afterwards."""
    last_paid_month = _over_whole_loan(
        F.max(F.when(F.col(PAID) > 0, F.col("due_month")))
    )
    # Gaps and islands: within a streak, the month and miss count both increase by one, so their difference is constant.
    streak_key = F.add_months(
        "due_month", -_over_loan_to_date(F.count_if(is_missed())).cast("int")
    )
    return (
        installments.withColumns({"last_paid": last_paid_month, "run": streak_key})
        .filter(is_missed())
        .groupBy("loan_id", "run")
        .agg(
            F.min("due_month").alias("first_month"),
            F.max("due_month").alias("last_month"),
            F.count("*").cast("int").alias("months_missed"),
            F.sum(DUE).alias("amount_missed"),
            (F.count_if(F.col("last_paid") > F.col("due_month")) > 0).alias("resumed"),
        )
        .drop("run")
    )
