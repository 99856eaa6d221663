from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from duebook.jobs.maintenance import summarize_late_payers
from duebook.operators.sketches import heavy_hitters
from duebook.plans.accounts import approx_balance_quantiles
from duebook.plans.book_sql import WITH_BOOK
from duebook.plans.portfolio import approx_late_payers
from duebook.sources.book import Book
from tests.comparison import connect, rows

LATE_PAYERS = f"""{WITH_BOOK},
late AS (SELECT DISTINCT category, due_month, customer_id FROM complete WHERE paid_on > due_on)
SELECT category, m.due_month, count(DISTINCT customer_id) FILTER (l.due_month = m.due_month),
       count(DISTINCT customer_id)
FROM (SELECT DISTINCT category, due_month FROM late) m JOIN late l USING (category)
WHERE date_diff('month', l.due_month, m.due_month) BETWEEN 0 AND 11 GROUP BY ALL ORDER BY ALL"""

SORTED_AMOUNTS = f"""{WITH_BOOK}
SELECT measure, month, list(amount ORDER BY amount)
FROM statements UNPIVOT (amount FOR measure IN (available_money_in_usd, spend_money_in_usd))
GROUP BY ALL ORDER BY measure, month"""


@pytest.fixture(params=["large_book", "awkward_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_to_exact_counts(estimates, book_dir):
    for estimated, exact in zip(
        rows(estimates), connect(book_dir).sql(LATE_PAYERS).fetchall(), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_late_payer_estimates(spark, book):
    assert_close_to_exact_counts(approx_late_payers(spark, book), book)


def test_sketches_merge_across_overlapping_batches(spark, large_book, tmp_path):
    installments = Book(spark, large_book).installments()
    payment_day = F.day("payment_date")
    summarize_late_payers(
        installments.filter(payment_day <= 26), str(tmp_path), "early"
    )
    estimates = summarize_late_payers(
        installments.filter(payment_day >= 25), str(tmp_path), "late"
    )
    assert_close_to_exact_counts(estimates, large_book)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, book):
    exact = connect(book).sql(SORTED_AMOUNTS).fetchall()
    for estimated, (measure, month, amounts) in zip(
        rows(approx_balance_quantiles(spark, book)), exact, strict=True
    ):
        assert estimated[:3] == (measure, month, len(amounts))
        assert list(estimated[3:]) == sorted(estimated[3:])
        for value, quantile in zip(estimated[3:], (0.1, 0.5, 0.9, 0.99)):
            assert value in amounts
            assert bisect_left(amounts, value) <= (quantile + 0.005) * len(amounts) + 1
            assert bisect_right(amounts, value) >= (quantile - 0.005) * len(amounts) - 1


def test_heavy_hitters_finds_key_at_exact_threshold_among_rare_keys(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 200 == 0, "just enough")
        .when(row_id % 201 == 1, "too few")
        .otherwise(row_id.cast("string"))
    )
    keys = spark.range(0, 100_000, numPartitions=7).select(key.alias("key"))
    assert rows(heavy_hitters(keys, "key", share=0.005)) == [
        ("just enough", 500, 100_000)
    ]
