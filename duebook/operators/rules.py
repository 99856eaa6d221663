"""The four built-in penalty rules, their configuration, and the two types of custom rule."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.domain import DUE, PAID
from duebook.functions.arithmetic import points_if, integer_divide
from duebook.functions.loans import is_underpaid

# Maps each built-in rule's scorecard column to its cause label, in report order.
CAUSES = {
    "debtors": "debtor",
    "skippers": "skipper",
    "late_payments": "late payment",
    "not_full_paid": "not full paid",
}


@dataclass(frozen=True)
class RowRule:
    """A custom rule that assigns points to every installment matching ``condition(**parameters)``.

    The condition can be any boolean expression over a typed installment, including a pandas UDF.
    """

    name: str
    condition: Callable[..., Column]
    parameters: Mapping[str, Any] = field(default_factory=dict)
    points: int = 1

    def earned(self) -> Column:
        """Return the points expression for a single installment."""
        return points_if(self.condition(**self.parameters), self.points)


@dataclass(frozen=True)
class HistoryRule:
    """A custom rule that assigns points based on a customer's full history.

    ``measures`` are named aggregates over the customer's rows from ``scoring.build_monthly_facts`` and appear on
    the scorecard. ``points`` is an expression that references those measures by name.
    """

    name: str
    measures: Mapping[str, Column]
    points: Column


@dataclass(frozen=True)
class Rules:
    """Configuration for assigning penalty points to customers.

    Attributes:
        debtor_is: Whether the debtor rule applies when total payments are above or below the total due.
        debtor_points: Points assigned by the debtor rule.
        allowed_misses: Number of missed (zero) payments allowed before the skipper rule applies.
        skipper_points: Points assigned by the skipper rule, regardless of how many payments were missed.
        grace_days: Days after the due date in which a payment is still on time. Each late payment adds one point.
        balance_must_exceed: An underpayment is funded if the month's balance is above this amount.
        count_shortfalls_by: Count funded shortfalls once per month, or per installment and statement pair.
        shortfalls_per_point: Number of funded shortfalls per penalty point.
        custom: Additional rules, scored alongside the built-in ones.
    """

    debtor_is: Literal["overpayer", "underpayer"] = "overpayer"
    debtor_points: int = 3
    allowed_misses: int = 2
    skipper_points: int = 1
    grace_days: int = 0
    balance_must_exceed: Literal["payment", "due"] = "payment"
    count_shortfalls_by: Literal["month", "pair"] = "month"
    shortfalls_per_point: int = 3
    custom: tuple[RowRule | HistoryRule, ...] = ()

    def __post_init__(self) -> None:
        choices = {
            "debtor_is": ("overpayer", "underpayer"),
            "balance_must_exceed": ("payment", "due"),
            "count_shortfalls_by": ("month", "pair"),
        }
        for setting, allowed in choices.items():
            if getattr(self, setting) not in allowed:
                raise ValueError(
                    f"{setting} must be one of {allowed}, not {getattr(self, setting)!r}"
                )
        if self.shortfalls_per_point < 1:
            raise ValueError("shortfalls_per_point must be at least 1")

    def plus(self, *rules: RowRule | HistoryRule) -> "Rules":
        """Return a copy with the given custom rules appended."""
        return replace(self, custom=(*self.custom, *rules))

    @property
    def row_rules(self) -> list[RowRule]:
        return [rule for rule in self.custom if isinstance(rule, RowRule)]

    @property
    def history_rules(self) -> list[HistoryRule]:
        return [rule for rule in self.custom if isinstance(rule, HistoryRule)]

    def require_additive(self) -> None:
        """Raise ``ValueError`` if the rules cannot be scored by summing the built-in monthly counters."""
        if self.custom or self.count_shortfalls_by != "month":
            raise ValueError(
                "Only the built-in rules, with shortfalls counted by month, can be used here"
            )

    def require_free_names(self, existing_names: Iterable[str]) -> None:
        """Raise ``ValueError`` if custom rule or measure names collide with existing columns or each other."""
        names = [rule.name for rule in self.custom] + [
            name for rule in self.history_rules for name in rule.measures
        ]
        reserved = {*CAUSES, "sum_points", *existing_names}
        for name in names:
            if name in reserved or names.count(name) > 1:
                raise ValueError(f"The name {name!r} is already in use")

    def funding_needed(self) -> Column:
        """Return the amount a balance must exceed for an underpayment to count as funded, or null if not underpaid."""
        return F.when(
            is_underpaid(),
            F.col(PAID if self.balance_must_exceed == "payment" else DUE),
        )

    def points(self, late: str = "late", funded: str = "funded") -> dict[str, Column]:
        """Return each built-in rule's points as an expression over ``scoring.COUNTERS``.

        ``late`` and ``funded`` override the counter column names, for scoring several variants side by side.
        """
        outstanding = F.col("total_due") - F.col("total_paid")
        is_debtor = (
            outstanding < 0 if self.debtor_is == "overpayer" else outstanding > 0
        )
        return {
            "debtors": points_if(is_debtor, self.debtor_points),
            "skippers": points_if(
                F.col("missed") > self.allowed_misses, self.skipper_points
            ),
            "late_payments": F.col(late),
            "not_full_paid": integer_divide(funded, self.shortfalls_per_point),
        }


# The rules used in the lender's published reports. Note that they penalise overpayment.
AS_CODED = Rules()

# The rules as documented in the lending policy.
DOCUMENTED = Rules(debtor_is="underpayer", balance_must_exceed="due")
