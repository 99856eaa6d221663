from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from duebook.operators import report, score_analysis, scoring
from duebook.operators.rules import (
    AS_CODED,
    CAUSES,
    DOCUMENTED,
    HistoryRule,
    RowRule,
    Rules,
)
from duebook.plans import scores
from duebook.sources.book import Book
from tests.books import installment, statement, write_book
from tests.comparison import rows

# Each customer maps to: payments as month:amount@day (100 is due on the 22nd), statement balances for every month,
# expected points for the four rules under AS_CODED and DOCUMENTED, and the fourth rule's points when counted by pair.
CASES = {
    "exact on the due date": ("1:100@22", [1000], "0000", "0000", 0),
    "overpaid": ("1:101", [1000], "3000", "0000", 0),
    "underpaid": ("1:99", [1000], "0000", "3000", 0),
    "nets to zero": ("1:90 2:110", [1000], "0000", "0000", 0),
    "two misses": ("1:0 2:0", [1000], "0000", "3000", 0),
    "three misses with a gap": ("1:0 2:100 3:0 4:0", [1000], "0101", "3101", 1),
    "six misses": ("1:0 2:0 3:0 4:0 5:0 6:0", [1000], "0102", "3102", 2),
    "reversals": ("1:-5 2:-5 3:-5", [0], "0001", "3000", 1),
    "late twice": ("1:100@23 2:100@28 3:100@3", [1000], "0020", "0020", 0),
    "late and missed": ("1:0@25", [1000], "0010", "3010", 0),
    "five short": ("1:90 2:90 3:90 4:90 5:90", [1000], "0001", "3001", 1),
    "balance equals payment": ("1:90 2:90 3:90", [90], "0000", "3000", 0),
    "balance equals due": ("1:90 2:90 3:90", [100], "0001", "3000", 1),
    "no account": ("1:90 2:90 3:90", [], "0000", "3000", 0),
    "null balance": ("1:90 2:90 3:90", [None], "0000", "3000", 0),
    "repeated installments": ("1:90 1:90 1:90", [1000], "0000", "3000", 1),
    "repeated statements": ("1:90@23 2:90", [500, 1000], "0010", "3010", 1),
    "conflicting statements": ("1:90 2:90 3:90", [10, 1000], "0001", "3001", 1),
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    installments = []
    statements = [statement("account only")]
    for customer, (payments, balances, *_) in CASES.items():
        for payment in payments.split():
            installments.append(
                installment(customer, *map(int, payment.replace("@", ":").split(":")))
            )
        statements += [
            statement(customer, month, balance)
            for month in range(1, 7)
            for balance in balances
        ]
    book_dir = write_book(
        tmp_path_factory.mktemp("cases"),
        installments=installments,
        account_months=statements,
    )
    book = Book(spark, book_dir)
    return book.installments(), book.statements()


def points_by_customer(inputs, rules) -> dict[str, str]:
    scorecard_rows = rows(scoring.scorecard(*inputs, rules), "customer_id", *CAUSES)
    return {customer: "".join(map(str, points)) for customer, *points in scorecard_rows}


def test_rules_as_coded(inputs):
    assert points_by_customer(inputs, AS_CODED) == {
        customer: case[2] for customer, case in CASES.items()
    }


def test_rules_as_documented(inputs):
    assert points_by_customer(inputs, DOCUMENTED) == {
        customer: case[3] for customer, case in CASES.items()
    }


def test_shortfalls_counted_by_pair(inputs):
    actual = points_by_customer(inputs, replace(AS_CODED, count_shortfalls_by="pair"))
    assert actual == {
        customer: f"{case[2][:3]}{case[4]}" for customer, case in CASES.items()
    }


def test_weights_and_thresholds_are_configurable(inputs):
    rules = Rules(
        debtor_points=5,
        allowed_misses=1,
        skipper_points=7,
        grace_days=1,
        shortfalls_per_point=2,
    )
    actual = points_by_customer(inputs, rules)
    assert (actual["overpaid"], actual["two misses"], actual["late twice"]) == (
        "5000",
        "0701",
        "0010",
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"debtor_is": "both"},
        {"shortfalls_per_point": 0},
        {"count_shortfalls_by": "day"},
    ],
)
def test_invalid_rule_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        Rules(**setting)


@pytest.mark.parametrize("name", ["debtors", "missed", "sum_points", "due_date"])
def test_custom_rule_name_collision_is_rejected(inputs, name):
    with pytest.raises(ValueError, match="name"):
        scoring.scorecard(*inputs, AS_CODED.plus(RowRule(name, lambda: F.lit(True))))


def test_custom_rules_add_points_without_affecting_builtin_rules(inputs):
    @F.pandas_udf("boolean")
    def ends_in_nine(amounts: pd.Series) -> pd.Series:
        return amounts % 10 == 9

    rules = AS_CODED.plus(
        RowRule(
            "odd_amount",
            lambda column: ends_in_nine(column),
            {"column": "payment_amount_in_usd"},
            points=4,
        ),
        HistoryRule(
            "long_history", {"months": F.count("*")}, F.when(F.col("months") > 5, 2)
        ),
    )
    assert points_by_customer(inputs, rules) == points_by_customer(inputs, AS_CODED)
    lines = dict(
        rows(
            report.penalty_report(scoring.scorecard(*inputs, rules), rules),
            "customer_id",
            "report_line",
        )
    )
    assert lines["underpaid"] == "underpaid, odd_amount-4 , 4"
    assert (
        lines["six misses"]
        == "six misses, skipper-1 not full paid-2 long_history-2 , 5"
    )
    assert "nets to zero" not in lines


def test_score_history_rejects_unsupported_rules(inputs):
    with pytest.raises(ValueError, match="built-in"):
        score_analysis.score_history(
            *inputs, replace(AS_CODED, count_shortfalls_by="pair")
        )


def test_report_includes_ledger_adjustments(spark, inputs):
    adjustments = spark.createDataFrame(
        [
            ("late twice", "late payment", -1),
            ("late twice", "bounced cheque", 5),
            ("overpaid", "debtor", -3),
        ],
        "customer_id string, cause string, points bigint",
    )
    summary = report.summarize_causes(
        report.build_points_ledger(*inputs).union(adjustments)
    )
    lines = dict(rows(summary, "customer_id", "report_line"))
    assert lines["late twice"] == "late twice, late payment-1 bounced cheque-5 , 6"
    assert "overpaid" not in lines


@pytest.mark.parametrize(
    "query",
    [scores.scorecard, scores.scorecard_documented, scores.top_penalised_customers],
)
def test_results_are_sorted_by_total_points_descending(spark, sample_book, query):
    sort_keys = [
        (-row.sum_points, row.customer_id)
        for row in query(spark, sample_book).collect()
    ]
    assert sort_keys == sorted(sort_keys)
