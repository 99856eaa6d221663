"""Tests that models are accurate on held-out periods and do not leak future data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, PAID
from duebook.models import forecast, risk, segments
from duebook.plans import predictions
from duebook.plans.book_sql import WITH_BOOK
from duebook.sources.book import Book
from tests.books import installment, statement, write_book
from tests.comparison import connect, rows

INSTALLMENT_OUTCOMES = f"""{WITH_BOOK}
SELECT loan_id, due_month, (paid = 0)::INT AS missed, due_on < DATE '2024-07-01' AS is_past,
       coalesce(avg((paid = 0)::INT) OVER (
           PARTITION BY loan_id ORDER BY due_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS baseline
FROM kept"""

LOAN_OUTCOMES = f"""{WITH_BOOK}
SELECT loan_id, (sum(paid) < sum(due))::INT AS underpaid, year(min(due_month)) < 2023 AS is_past,
       list_sum(list(due - paid ORDER BY due_month)[:6])::BIGINT AS baseline
FROM kept GROUP BY loan_id HAVING count(*) > 6"""

BALANCE_STEPS = f"""{WITH_BOOK}
SELECT customer_id, s.month, s.balance, p.balance FROM kept_statements s JOIN kept_statements p USING (customer_id)
WHERE date_diff('month', p.month, s.month) = 1 AND year(s.month) >= 2025 AND s.balance + p.balance IS NOT NULL
ORDER BY ALL"""

REPAYMENT_SHARES = f"""{WITH_BOOK}
SELECT customer_id, avg((paid = 0)::INT), avg((paid_on > due_on)::INT), avg((paid < due)::INT), avg((paid > due)::INT)
FROM kept GROUP BY customer_id HAVING count(*) >= 6 ORDER BY customer_id"""


@pytest.fixture(params=["sample_book", "large_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "query, sql, label",
    [
        (predictions.missed_payment_model, INSTALLMENT_OUTCOMES, "missed"),
        (predictions.loan_underpayment_model, LOAN_OUTCOMES, "underpaid"),
    ],
    ids=["missed", "underpaid"],
)
def test_risk_models_meet_baseline_auc_and_brier_score(spark, book, query, sql, label):
    labels_pdf = connect(book).sql(sql).to_arrow_table().to_pandas()
    predictions_pdf = query(spark, book).toArrow().to_pandas()
    holdout_pdf = predictions_pdf.merge(labels_pdf[~labels_pdf.is_past], validate="1:1")
    assert len(holdout_pdf) == len(predictions_pdf) == (~labels_pdf.is_past).sum()
    assert holdout_pdf.probability.between(0, 1).all()
    y_true = holdout_pdf[label]
    assert (
        area_under_curve(y_true, holdout_pdf.probability)
        >= area_under_curve(y_true, holdout_pdf.baseline) - 0.02
    )
    assert ((holdout_pdf.probability - y_true) ** 2).mean() < (
        (labels_pdf[labels_pdf.is_past][label].mean() - y_true) ** 2
    ).mean()


def test_forecast_rmse_beats_previous_balance_baseline(spark, book):
    result_df = predictions.balance_forecast(spark, book)
    assert (
        rows(result_df.drop("forecast")) == connect(book).sql(BALANCE_STEPS).fetchall()
    )
    forecasts_pdf = result_df.toArrow().to_pandas()
    inliers_pdf = forecasts_pdf[
        forecasts_pdf.actual.between(10, 10000)
        & forecasts_pdf.previous.between(10, 10000)
    ]
    rmse = [
        np.sqrt(((inliers_pdf[column] - inliers_pdf.actual) ** 2).mean())
        for column in ("forecast", "previous")
    ]
    assert rmse[0] <= 0.97 * rmse[1]


@pytest.mark.parametrize(
    "query",
    [
        predictions.missed_payment_model,
        predictions.loan_underpayment_model,
        predictions.balance_forecast,
    ],
)
def test_predictions_are_finite_for_extreme_values(spark, awkward_book, query):
    estimates = [row[-1] for row in rows(query(spark, awkward_book))]
    assert estimates and np.isfinite(estimates).all()


@pytest.mark.parametrize(
    "history, expected", [([], 1 / 2), ([100, 100], 1 / 4), ([0], 2 / 3)]
)
def test_probability_falls_back_to_smoothed_base_rate_without_both_classes(
    spark, tmp_path, history, expected
):
    records = [
        installment(month=month, paid=paid) for month, paid in enumerate(history, 1)
    ] + [installment(year=2025)]
    result_df = predictions.missed_payment_model(
        spark, write_book(tmp_path, installments=records)
    )
    assert rows(result_df, "probability") == [(pytest.approx(expected),)]


def zero_amount_where(table, amount_col: str, condition):
    return table.withColumn(
        amount_col, F.col(amount_col) * F.when(condition, 0).otherwise(1)
    )


def assert_same_estimates(original, perturbed):
    original, perturbed = (
        {row[0]: row[-1] for row in rows(df)} for df in (original, perturbed)
    )
    assert original
    assert perturbed == pytest.approx(original, rel=1e-4)


def test_monthly_predictions_do_not_leak_current_or_future_months(spark, sample_book):
    book = Book(spark, sample_book)
    cutoff = date(2024, 1, 1)
    due_month = F.col("due_month")
    month = F.col("month")
    original = book.current_installments(), book.current_statements()
    perturbed = zero_amount_where(
        original[0], PAID, due_month >= cutoff
    ), zero_amount_where(original[1], BALANCE, month >= cutoff)
    assert_same_estimates(
        *(
            risk.predict_missed_payments(*inputs, cutoff).where(due_month == cutoff)
            for inputs in (original, perturbed)
        )
    )
    assert_same_estimates(
        *(
            forecast.forecast_balances(inputs[1], cutoff).where(month == cutoff)
            for inputs in (original, perturbed)
        )
    )


def test_loan_predictions_do_not_leak_seventh_or_later_installments(spark, sample_book):
    book = Book(spark, sample_book)
    cutoff = date(2023, 1, 1)
    loan_window = Window.partitionBy("loan_id").orderBy("due_month")
    is_future_installment = (F.min("due_month").over(loan_window) >= cutoff) & (
        F.row_number().over(loan_window) > 6
    )
    variants = book.current_installments(), zero_amount_where(
        book.current_installments(), PAID, is_future_installment
    )
    assert_same_estimates(
        *(
            risk.predict_underpaid_loans(df, book.current_statements(), cutoff)
            for df in variants
        )
    )


def test_segments_converge_with_inertia_no_worse_than_rule_based_groups(spark, book):
    customers_pdf = (
        predictions.repayment_segments(spark, book)
        .orderBy("customer_id")
        .toArrow()
        .to_pandas()
    )
    expected_pdf = connect(book).sql(REPAYMENT_SHARES).df()
    features = customers_pdf[list(segments.SHARES)]
    assert list(customers_pdf.customer_id) == list(expected_pdf.customer_id)
    assert np.allclose(features, expected_pdf.iloc[:, 1:])

    def compute_inertia(groups) -> float:
        return (
            ((features - features.groupby(groups).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(customers_pdf.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == customers_pdf.segment).mean() >= 0.98
    baseline_groups = [
        features[name] > features[name].mean() for name in ("late_share", "short_share")
    ]
    assert compute_inertia(customers_pdf.segment) <= compute_inertia(baseline_groups)


@pytest.mark.parametrize("distinct_points, used", [(1, 1), (2, 2), (40, 4)])
def test_empty_initial_clusters_are_reseeded_where_possible(
    spark, distinct_points, used
):
    shares = {name: F.lit(0.0) for name in segments.SHARES} | {
        "over_share": F.col("id") % distinct_points / 40
    }
    result_df = segments.segment_customers(spark.range(80).withColumns(shares))
    assert result_df.select("segment").distinct().count() == used


def test_injected_outliers_rank_as_top_anomalies(spark, tmp_path):
    customer_months = [
        (f"C{customer}", month) for customer in range(150) for month in range(1, 13)
    ]
    installments = {
        key: installment(*key, paid=95 + n % 11, day=5 + n % 20)
        for n, key in enumerate(customer_months)
    }
    statements = {
        key: statement(*key, balance=900 + 10 * (n % 13))
        for n, key in enumerate(customer_months)
    }
    installments["C1", 3]["payment_amount_in_usd"] = 10_000
    installments["C2", 4]["payment_date"] = "10-11-2021"
    installments["C3", 12] |= {"due_amount_in_usd": 900, "payment_amount_in_usd": 900}
    installments["C4", 6]["payment_amount_in_usd"] = 0
    statements["C5", 7]["available_money_in_usd"] = 3000
    statements["C1", 3]["spend_money_in_usd"] = 150
    book_dir = write_book(
        tmp_path, installments=installments.values(), account_months=statements.values()
    )
    anomalies = predictions.repayment_anomalies(spark, book_dir).collect()
    assert (
        anomalies[0].anomaly_rank,
        anomalies[0].customer_id,
        anomalies[0].month.month,
    ) == (1, "C1", 3)
    assert {
        (row.customer_id, row.month.month, row.signal) for row in anomalies[1:]
    } == {
        ("C2", 4, "days_after_due"),
        ("C3", 12, "percent_change_in_due"),
        ("C5", 7, "balance"),
    }


def test_segmentation_raises_if_not_converged(spark, sample_book):
    shares_df = segments.repayment_shares(
        Book(spark, sample_book).current_installments()
    )
    with pytest.raises(RuntimeError, match="not settled"):
        segments.segment_customers(shares_df, tolerance=0, max_passes=1)
