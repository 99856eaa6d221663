"""Tests for the cleaning steps and the scorecard that chains them. All rows, valid or malformed, are synthetic."""

import pytest

from duebook.domain import BALANCE
from duebook.operators import cleaning, scoring
from duebook.operators.extra_rules import chronic_shortfall_rule
from duebook.operators.rules import AS_CODED, DOCUMENTED
from duebook.plans import scores
from duebook.sources.book import Book
from tests.books import installment, statement, write_book
from tests.comparison import rows


def test_column_pruning_selects_same_records(spark, awkward_book):
    book = Book(spark, awkward_book)
    installments_df = cleaning.current_installments(
        book.installments(), only=["first_name", *cleaning.PAYMENT_COLUMNS]
    )
    assert rows(installments_df) == rows(
        book.current_installments(), *installments_df.columns
    )
    statements_df = cleaning.current_statements(book.statements(), only=[BALANCE])
    assert rows(statements_df) == rows(
        book.current_statements(), "customer_id", "month", BALANCE
    )


@pytest.mark.parametrize("history_rule", [False, True])
def test_join_and_union_give_same_scores_for_current_statements(
    spark, awkward_book, history_rule
):
    rules = (
        AS_CODED.plus(chronic_shortfall_rule("chronic", months=2, points=2))
        if history_rule
        else DOCUMENTED
    )
    book = Book(spark, awkward_book)
    inputs = book.current_installments(), book.current_statements(), rules
    assert rows(scoring.scorecard(*inputs, statements_are_current=True)) == rows(
        scoring.scorecard(*inputs)
    )


def test_cleaned_scorecard_handles_null_keys_duplicates_and_restatements(
    spark, tmp_path
):
    missed_installments = [
        installment(customer, month, paid=0)
        for customer in ("A", "B", "gone", None)
        for month in (1, 2, 3)
    ]
    installments = [
        *missed_installments * 2,
        installment("A", paid=900, day=25, loan_id="second loan"),
        installment("A", month=4, day=25, record_id=None),
        installment("B", day=25, loan_id=None),
        installment("C", day=25, loan_id=None),
        installment("C", month=2, day=25, paid=None),
    ]
    statements = [
        statement(customer, month)
        for customer in ("A", "B", "D", None)
        for month in (1, 2, 3)
    ]
    tables = {
        "installments": installments,
        "account_months": [
            *statements * 2,
            statement("B", 3, balance=None),
            statement("A") | {"month": None},
        ],
        "borrowers": [
            {"customer_id": customer} for customer in ("A", "A", "B", "C", "D", None)
        ],
    }
    assert rows(scores.cleaned_scorecard(spark, write_book(tmp_path, **tables))) == [
        ("A", 3, 1, 1, 1, 6),
        ("B", 0, 1, 0, 0, 1),
        ("C", 0, 0, 1, 0, 1),
    ]
