"""Flag and category expressions for typed installments and statements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.domain import CATEGORIES, DUE, OTHER_CATEGORY, PAID, TIER_BANDS


def is_missed() -> Column:
    """Check whether the payment is zero. A negative payment is a reversal, not a missed payment."""
    return F.col(PAID) == 0


def is_underpaid() -> Column:
    """Check whether the payment is less than the amount due, including zero and negative payments."""
    return F.col(PAID) < F.col(DUE)


def payment_delay_days() -> Column:
    """Return the number of days from the due date to the payment date; negative if paid early."""
    return F.datediff("payment_date", "due_date")


def is_late(grace_days: int = 0) -> Column:
    """Check whether the payment date is more than ``grace_days`` after the due date, regardless of amount."""
    return payment_delay_days() > grace_days


def enum_or_default(
    column: str, allowed_values: Sequence[str], default: str | None = None
) -> Column:
    """Return the column's value if it exactly matches one of ``allowed_values``, otherwise ``default``."""
    return F.when(F.col(column).isin(*allowed_values), F.col(column)).otherwise(default)


def reporting_category() -> Column:
    """Return the loan category, mapping unknown and null values to ``Other``."""
    return enum_or_default("loan_category", CATEGORIES, OTHER_CATEGORY)


def amount_tier(
    amount_col: str, bands: Mapping[str, tuple[int, int]] = TIER_BANDS
) -> Column:
    """Return the tier whose band contains the amount, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.col(amount_col).between(*band), tier)
            for tier, band in bands.items()
        )
    )
