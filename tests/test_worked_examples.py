"""Test queries on small synthetic loan books against results calculated by hand, independently of the SQL."""

from datetime import date

import pytest

from duebook.plans.catalog import QUERIES
from tests.books import contract, installment, statement, valid_id, write_book
from tests.comparison import rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows(
        QUERIES[query](spark, write_book(tmp_path, **tables))
    )


def make_loan_installments(
    customer_id: str, *payments: int, year: int = 2021
) -> list[dict]:
    """Build monthly installments of 100 starting in January, due on the 22nd and paid on the 10th."""
    return [
        installment(customer_id, month, paid, year=year)
        for month, paid in enumerate(payments, 1)
    ]


def test_rollup_counts_distinct_customers_per_period_and_category(run):
    installments = [
        installment("C1", 1),
        installment("C1", 1, loan_id="second-car"),
        installment("C1", 3),
        installment("C1", 3, loan_id="studies", loan_category="Student"),
        installment("C1", 1, year=2022, loan_id="studies", loan_category="Student"),
        installment("C1", 3, year=2022),
        installment("C2", 3),
        installment("C3", 3, year=2022, loan_category=None),
    ]
    assert [row[:4] for row in run("portfolio_rollup", installments=installments)] == [
        ("All", "2021", 5, 2),
        ("All", "2021-01", 2, 1),
        ("All", "2021-03", 3, 2),
        ("All", "2022", 3, 2),
        ("All", "2022-01", 1, 1),
        ("All", "2022-03", 2, 2),
        ("All", "All", 8, 3),
        ("Auto", "2021", 4, 2),
        ("Auto", "2021-01", 2, 1),
        ("Auto", "2021-03", 2, 2),
        ("Auto", "2022", 1, 1),
        ("Auto", "2022-03", 1, 1),
        ("Auto", "All", 5, 2),
        ("Other", "2022", 1, 1),
        ("Other", "2022-03", 1, 1),
        ("Other", "All", 1, 1),
        ("Student", "2021", 1, 1),
        ("Student", "2021-03", 1, 1),
        ("Student", "2022", 1, 1),
        ("Student", "2022-01", 1, 1),
        ("Student", "All", 2, 1),
    ]


def test_payments_settle_oldest_installment_first(run):
    assert run(
        "installment_settlement",
        installments=make_loan_installments("C1", 130, -20, 120, 0),
    ) == [
        ("loan-C1", date(2021, 1, 22), date(2021, 1, 10), 0, 0),
        ("loan-C1", date(2021, 2, 22), date(2021, 3, 10), 16, 0),
        ("loan-C1", date(2021, 3, 22), None, None, 50),
        ("loan-C1", date(2021, 4, 22), None, None, 100),
    ]


def test_arrears_are_aged_from_oldest_outstanding_installment(run):
    payments = {"C1": [100] * 6, "C2": [100] * 4 + [0, 50, 900], "C3": [99, 0]}
    installments = [
        row
        for customer_id, paid in payments.items()
        for row in make_loan_installments(customer_id, *paid, year=2024)
    ]
    assert run("arrears_aging", installments=installments) == [
        ("loan-C1", 0, 0, "current"),
        ("loan-C2", 150, 39, "31-60"),
        ("loan-C3", 101, 160, "91+"),
    ]


def test_roll_rates_count_consecutive_months_only(run):
    # The delinquency states are 0, 0, 1, 2, 0, then 1 after a missing month.
    installments = [
        *make_loan_installments("C1", 100, 100, 0, 0, 300),
        installment(month=7, paid=0),
    ]
    assert run("delinquency_roll_rates", installments=installments) == [
        ("Auto", 0, 0, 1, 0.5),
        ("Auto", 0, 1, 1, 0.5),
        ("Auto", 1, 2, 1, 1.0),
        ("Auto", 2, 0, 1, 1.0),
    ]


def test_default_is_an_absorbing_state(run):
    # The delinquency states are 0, 0, 1, 2, 3, 0: half of loans in state 0 roll to 1, then advance one state a month.
    curve = run(
        "default_probability_curve",
        installments=make_loan_installments("C1", 100, 100, 0, 0, 0, 400),
    )
    assert [prob for _, horizon, prob in curve if horizon <= 4] == [0, 0, 0.5, 0.75] + [
        0,
        1,
        1,
        1,
    ] + [1, 1, 1, 1]


def test_tier_mix_projection_uses_observed_transition_probabilities(run):
    tiers = ["Low", "Low", "High", "Low"]
    statements = [
        statement(month=month, spend_rate=tier, available_money_rate=None)
        for month, tier in enumerate(tiers, 1)
    ]
    projection = run("tier_mix_projection", account_months=statements)
    assert len(projection) == 61 * 3
    assert [row[1:] for row in projection[:9] if row[3]] == [
        (0, "Low", 1.0),
        (1, "High", 0.5),
        (1, "Low", 0.5),
        (2, "High", 0.25),
        (2, "Low", 0.75),
    ]


def test_reconciliation_classifies_discrepancies_within_calendar_range(run):
    installments = [
        installment(),
        installment(month=2, due_amount_in_usd=90),
        installment(month=4),
        installment(month=5),
    ]
    assert run(
        "schedule_reconciliation",
        loan_contracts=[contract(term=3)],
        installments=[*installments, installment("C2")],
        calendar_months=[{"month": f"01-0{month}-2021"} for month in (1, 2, 3, 4)],
    ) == [
        ("loan-C1", date(2021, 2, 1), "amount", 100, 90),
        ("loan-C1", date(2021, 3, 1), "missing", 100, None),
        ("loan-C1", date(2021, 4, 1), "unexpected", None, 100),
        ("loan-C2", date(2021, 1, 1), "no_contract", None, 100),
    ]


def test_validation_counts_invalid_rows_per_rule(run):
    invalid_installments = [
        installment("C2", 1, due_amount_in_usd=301, nr_of_months=5),
        installment("C2", 3, day=29, loan_category="Boat", due_amount_in_usd=999),
        installment("C2", 4, day=30, due_date="21-04-2021"),
    ]
    actual = run(
        "validate_loans",
        installments=[*make_loan_installments("C1", *[100] * 6), *invalid_installments],
    )
    expected = {
        "category": 1,
        "due_amount": 1,
        "due_day": 1,
        "due_varies": 3,
        "length": 3,
        "payment_day": 2,
        "term": 1,
    }
    assert actual == [("loan-C2", *violation) for violation in expected.items()]


def test_repairs_customer_id_mistyped_only_in_statements(run):
    customer_id = valid_id(123456789)
    assert run(
        "repaired_scorecard",
        installments=make_loan_installments(customer_id, 50, 50, 50),
        account_months=[statement(customer_id + " ", month) for month in (1, 2, 3)],
        borrowers=[{"customer_id": customer_id}],
    ) == [(customer_id, 0, 0, 0, 1, 1)]
