"""Tests for month-end close, provisions and the warehouse, using synthetic loan books with hand-computed results."""

from datetime import date, datetime

import pytest

from duebook.jobs import accounting
from duebook.operators import warehouse
from duebook.plans import accounting_sql
from duebook.sources.book import Book
from duebook.sources.versions import VersionedFolder
from tests.books import contract, installment, statement, write_book
from tests.comparison import assert_matches_sql, rows
from tests.stops import stopped_at_commit


def close(spark, book_dir, output_dir, through=None):
    book = Book(spark, book_dir)
    tables = book.table("installments"), book.table("installment_corrections")
    return accounting.close_months(*tables, str(output_dir), through)


def test_journal_records_restatements_deletes_and_backdated_rows(spark, tmp_path):
    original = installment(paid=40)
    restated = installment(paid=70, received_at=datetime(2021, 2, 1))
    deletes = [
        record
        | {
            "correction_id": month,
            "change_type": "delete",
            "received_at": datetime(2021, month, 9),
        }
        for record, month in ((restated, 4), (original, 5))
    ]
    tables = {
        "installments": [original, original, restated],
        "installment_corrections": deletes,
    }
    close(
        spark,
        write_book(tmp_path / "early", **tables),
        tmp_path / "out",
        date(2021, 2, 28),
    )
    tables["installments"].append(installment(month=2))
    journal = rows(
        close(spark, write_book(tmp_path / "later", **tables), tmp_path / "out")
    )
    assert [
        (close_month.month, due_month.month, *rest)
        for close_month, _, due_month, *rest in journal
    ] == [
        (1, 1, "added", 100, 40),
        (2, 1, "restated", 0, 30),
        (3, 2, "added", 100, 100),
        (4, 1, "restated", 0, -30),
        (5, 1, "removed", -100, -40),
    ]


@pytest.mark.parametrize("copies", [1, 500])
def test_journal_handles_null_keys_and_duplicate_ids_with_conflicting_values(
    spark, tmp_path, copies
):
    original = installment("A", paid=40)
    edge_cases = [
        *[original] * copies,
        original | {"payment_amount_in_usd": 60},
        original | {"payment_amount_in_usd": 50, "received_at": datetime(2021, 2, 1)},
        original | {"loan_id": "loan-B", "received_at": datetime(2021, 3, 1)},
        *[installment(paid=10, loan_id=None) for _ in range(copies)],
        installment(paid=30, loan_id=None, received_at=datetime(2021, 2, 1)),
        installment("no id", record_id=None),
        installment("no receipt", received_at=None),
        installment("no date", due_date=None),
    ]
    book_dir = write_book(
        tmp_path / "book",
        installments=edge_cases + [installment(f"C{n}", month=6) for n in range(200)],
    )
    journal = rows(
        close(spark, book_dir, tmp_path / "out").filter("month(due_month) = 1")
    )
    assert [
        (close_month.month, loan_id, *rest)
        for close_month, loan_id, _, *rest in journal
    ] == [
        (1, None, "added", 100, 10),
        (1, "loan-A", "added", 100, 60),
        (1, "loan-no id", "added", 0, 0),
        (2, None, "restated", 0, 20),
        (3, "loan-A", "removed", -100, -60),
        (3, "loan-B", "added", 100, 40),
    ]


def test_incremental_close_posts_each_month_once_after_failed_commit(
    spark, awkward_book, tmp_path
):
    close(spark, awkward_book, tmp_path, date(2022, 12, 31))
    with stopped_at_commit(1):
        close(spark, awkward_book, tmp_path, date(2023, 9, 30))
    for through in (date(2023, 9, 30), date(2023, 1, 31), None, None):
        journal_df = close(spark, awkward_book, tmp_path, through)
    assert_matches_sql(journal_df, accounting_sql.MONTH_END_CLOSE, awkward_book)


def test_provisions_use_prior_year_defaults_and_overwrite_only_their_partition(
    spark, tmp_path
):
    contracts = [
        contract("C1", term=20),
        contract("C2", term=20),
        contract("C3", "01-01-2022"),
        contract("C4", term=0),
    ]
    payments = [
        installment("C1"),
        installment("C2"),
        installment("C2", month=2, paid=1200),
        installment("C5"),
    ]
    book = Book(
        spark,
        write_book(tmp_path / "book", loan_contracts=contracts, installments=payments),
    )
    for month_end in (date(2021, 1, 31), date(2022, 1, 31)):
        result_df = accounting.write_loss_provisions(book, str(tmp_path), month_end)
    assert rows(result_df) == [
        ("loan-C1", 3, 1900, 1.0, 1900.0),
        ("loan-C2", 0, 700, 0.5, 350.0),
        ("loan-C3", 1, 600, None, None),
    ]
    prior_year_dir = VersionedFolder(
        spark, tmp_path / "reporting_date=2021-01-31"
    ).current()
    assert rows(spark.read.parquet(f"{prior_year_dir}/totals")) == [(0, 2, 3800, None)]
    assert rows(spark.read.parquet(f"{prior_year_dir}/unusable")) == [
        ("loan-C4", "term"),
        ("loan-C5", "no_contract"),
    ]
    with pytest.raises(ValueError, match="last day"):
        accounting.write_loss_provisions(book, str(tmp_path), date(2022, 1, 30))


def test_warehouse_integrity_failure_preserves_published_tables(
    spark, awkward_book, tmp_path, monkeypatch
):
    tables = {
        "installments": [
            installment("C1"),
            installment("C2", month=2, paid=5, loan_id="loan-C1"),
            installment("C2"),
        ],
        "account_months": [statement("C3"), statement("C3")],
        "loan_contracts": [contract("C1")],
        "borrowers": [{"customer_id": "C1"}],
    }
    output_dir = str(tmp_path / "out")
    accounting.publish_warehouse(
        Book(spark, write_book(tmp_path / "book", **tables)), output_dir
    )
    original_loan_dimension = warehouse.loan_dimension
    monkeypatch.setattr(
        warehouse,
        "loan_dimension",
        lambda *inputs: original_loan_dimension(*inputs).filter("loan_id != 'loan-9'"),
    )
    with pytest.raises(ValueError, match="loan-9"):
        accounting.publish_warehouse(Book(spark, awkward_book), output_dir)
    assert rows(accounting.read_warehouse(spark, output_dir).customer_summary()) == [
        ("C1", True, 0, 0, 1, 100, 100, 0),
        ("C2", False, 2, 1, 2, 200, 105, 0),
        ("C3", False, 0, 0, 0, 0, 0, 1),
    ]
