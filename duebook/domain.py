"""The lender's product limits and account tiers. All ranges are inclusive; amounts are in whole dollars."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maximum monthly installment for each loan category.
CATEGORY_CAPS = {"Personal": 200, "Auto": 300, "Student": 400}
CATEGORIES = tuple(CATEGORY_CAPS)

# Reports group unknown and null categories under a fallback category.
OTHER_CATEGORY = "Other"
REPORTING_CATEGORIES = (*CATEGORIES, OTHER_CATEGORY)

# Amount range for each tier of monthly card spend and account balance.
TIER_BANDS = {"Low": (10, 500), "Medium": (501, 2000), "High": (2001, 10000)}
TIERS = tuple(TIER_BANDS)

DUE = "due_amount_in_usd"
PAID = "payment_amount_in_usd"
SPEND = "spend_money_in_usd"
BALANCE = "available_money_in_usd"
RATES = ("spend_rate", "available_money_rate")


@dataclass(frozen=True)
class LoanLimits:
    """Validation limits for a loan's terms and installments."""

    term: tuple[int, int] = (6, 50)
    due_day: tuple[int, int] = (22, 26)
    payment_day: tuple[int, int] = (1, 28)
    minimum_due: int = 100
    category_caps: Mapping[str, int] = field(default_factory=CATEGORY_CAPS.copy)
