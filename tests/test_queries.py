"""Compare every query that has an exact result with its reference SQL on realistic, edge-case and empty loan books."""

import importlib
from functools import partial

import pytest

from duebook.plans.catalog import QUERIES
from duebook.session import run_concurrently
from tests.comparison import assert_matches_sql

# These queries have no SQL equivalent; they are covered by the sketch, model and Avro tests.
WITHOUT_SQL = [
    "approx_balance_quantiles",
    "approx_late_payers",
    "avro_schema_inventory",
    "balance_forecast",
    "loan_underpayment_model",
    "missed_payment_model",
    "repayment_anomalies",
    "repayment_segments",
]


def get_reference_sql(query_name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITHOUT_SQL])
def test_query_matches_reference_sql(
    spark, sample_book, awkward_book, empty_book, name
):
    def compare_with_sql(book_dir: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, book_dir), get_reference_sql(name), book_dir
        )

    book_dirs = (sample_book, awkward_book, empty_book)
    sample_count, edge_case_count, _ = run_concurrently(
        spark, *(partial(compare_with_sql, path) for path in book_dirs)
    )
    assert sample_count > 0
    assert edge_case_count > 0


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_book(
    spark, empty_book, name
):
    assert QUERIES[name](spark, empty_book).collect() == []
