"""Two optional rules built on the public rule API. Add them with ``Rules.plus``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.domain import DUE, PAID
from duebook.functions.arithmetic import points_if
from duebook.functions.dates import month_index
from duebook.functions.loans import is_late
from duebook.operators.rules import HistoryRule


def late_and_well_short(grace_days: int, min_percent: int) -> Column:
    """Return whether a payment was made after the grace period and is below ``min_percent`` of the amount due."""
    return is_late(grace_days) & (F.col(PAID) * 100 < F.col(DUE) * min_percent)


def longest_month_run(condition: Column) -> Column:
    """Aggregate monthly facts to the length of the longest run of consecutive months that meet ``condition``.

    One integer is collected per month, so the array size is bounded by the number of calendar months.
    """

    def make_state(month: Column, run_length: Column, max_length: Column) -> Column:
        return F.struct(
            month.alias("month"), run_length.alias("run"), max_length.alias("longest")
        )

    def update_state(acc: Column, month: Column) -> Column:
        run_length = F.when(month == acc["month"] + 1, acc["run"] + 1).otherwise(1)
        return make_state(month, run_length, F.greatest(acc["longest"], run_length))

    months = F.sort_array(F.collect_list(F.when(condition, month_index("due_month"))))
    return F.aggregate(months, make_state(F.lit(0), F.lit(0), F.lit(0)), update_state)[
        "longest"
    ].cast("long")


def chronic_shortfall_rule(name: str, months: int = 6, points: int = 2) -> HistoryRule:
    """Build a rule that adds ``points`` for underpaying the total due on all loans in ``months`` consecutive months."""
    return HistoryRule(
        name,
        measures={
            "longest_run": longest_month_run(F.col("total_paid") < F.col("total_due"))
        },
        points=points_if(F.col("longest_run") >= months, points),
    )
