from datetime import date

import pytest
from pyspark.sql import functions as F

from duebook.jobs import maintenance, running_scores
from duebook.operators.rules import AS_CODED, DOCUMENTED
from duebook.plans import scores_sql, updates_sql
from duebook.sources.book import Book
from duebook.sources.tables import KeyedTable, LogTable, MonthlyLog
from duebook.sources.versions import VersionedFolder
from tests.books import installment, statement, write_book
from tests.comparison import assert_matches_sql, rows
from tests.stops import stopped_at_commit

KEY_VALUE_SCHEMA = "key int, value int"


def pairs(spark, **values):
    return spark.createDataFrame(
        [(int(key[1:]), value) for key, value in values.items()], KEY_VALUE_SCHEMA
    )


def test_uncommitted_write_leaves_no_current_version(spark, tmp_path):
    with stopped_at_commit(1):
        LogTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(pairs(spark, k1=1), "a")
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, str(tmp_path)).current()


def test_output_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        VersionedFolder(spark, str(tmp_path / "odd [name]"))


@pytest.mark.parametrize("label", ["a", "2024-06-30T12:00/east = *.1"])
def test_append_is_idempotent_per_label(spark, tmp_path, label):
    log = LogTable(spark, str(tmp_path / "with space"), KEY_VALUE_SCHEMA)
    log.append(pairs(spark, k1=1), label)
    assert rows(log.append(pairs(spark, k2=2), label)) == rows(log.read()) == [(1, 1)]


def test_compaction_preserves_upsert_results(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    expected = {}
    for step in range(6):
        previous_rows = sorted(expected.items())
        updates = {step: step, step // 2: step}
        expected |= updates
        table.upsert(
            spark.createDataFrame(list(updates.items()), KEY_VALUE_SCHEMA),
            f"step-{step}",
        )
        assert rows(table.read()) == sorted(expected.items())
        assert rows(table.read(before=f"step-{step}")) == previous_rows
    assert rows(table.read(like=pairs(spark, k2=0, k9=0))) == [(2, 5)]
    assert (
        sum(
            version.is_full
            for version in VersionedFolder(spark, str(tmp_path)).committed()
        )
        == 2
    )


def test_small_late_batch_prunes_reads_by_month_and_bucket(spark, tmp_path):
    month = F.make_date(F.lit(2021), F.col("id") % 12 + 1, F.lit(1))
    history = spark.range(240).select(F.col("id").alias("key"), month.alias("month"))
    late_batch = history.filter("key = 14")
    schema = "key bigint, month date"
    log = MonthlyLog(
        spark, str(tmp_path / "log"), schema, ["key", "month"], "month", max_changes=1
    )
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"], buckets=8)
    for label, predicate in {
        "first": "key < 120",
        "second": "key >= 120",
        "late": "key = 14",
    }.items():
        log.append(history.filter(predicate), label)
    table.upsert(history, "first")
    for matched in (log.earlier_rows("late", late_batch), table.read(like=late_batch)):
        assert rows(matched) == [(14, date(2021, 3, 1))]
        assert len(matched.inputFiles()) == 1
    assert (
        log.read().count(),
        len(log.read().inputFiles()),
        len(table.read().inputFiles()),
    ) == (241, 13, 8)


def test_reader_sees_later_commits_from_another_writer(spark, tmp_path):
    reader, writer = (
        LogTable(spark, str(tmp_path), KEY_VALUE_SCHEMA) for _ in range(2)
    )
    writer.append(pairs(spark, k1=1), "a")
    with stopped_at_commit(1):
        writer.append(pairs(spark, k2=2), "b")
    assert not reader.has("b")
    writer.append(pairs(spark, k3=3), "b")
    assert rows(reader.read()) == [(1, 1), (3, 3)]


def test_input_batches_are_scanned_once_and_may_share_a_year(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def ingest_batch(label, month, years):
        tables = {
            "installments": [
                installment(month=month, day=25, year=year) for year in years
            ],
            "account_months": [statement(month=month, year=year) for year in years],
        }
        book = Book(spark, write_book(tmp_path / label, **tables))
        payments, accounts = (
            df.mapInArrow(count_scanned_rows, df.schema)
            for df in map(book.table, tables)
        )
        score_changes = running_scores.refresh_scores(
            payments, accounts, str(tmp_path / "scores"), delivery=label
        )
        return score_changes, maintenance.upsert_statements(
            accounts, str(tmp_path / "statements"), label
        )

    ingest_batch("backlog", 1, [2021, 2022])
    assert rows_scanned.value == 3 * 2
    score_changes, statements = ingest_batch("february", 2, [2022])
    assert rows(score_changes) == [
        (2021, "C1", None, 1),
        (2022, "C1", 1, 2),
        (2022, "C1", 2, 3),
    ]
    assert statements.count() == 3


def test_correction_merges_are_idempotent_and_order_independent(
    spark, awkward_book, tmp_path
):
    book = Book(spark, awkward_book)
    corrections = book.table("installment_corrections")
    is_newer = F.col("correction_id") >= 60
    table = maintenance.InstallmentTable(spark, str(tmp_path))
    table.add(
        book.table("installments").filter(F.col("payment_amount_in_usd") > 0), "first"
    )
    original_rows = rows(table.read())
    with stopped_at_commit(2):
        table.merge(corrections.filter(is_newer), "newer")
    assert rows(table.read()) == original_rows
    table.merge(corrections.filter(is_newer), "newer")
    table.add(book.table("installments"), "second")
    table.merge(corrections.filter(~is_newer), "older")
    assert {row.change_type for row in table.quarantine.read().collect()} == {
        "DELETE",
        None,
    }
    table.merge(corrections, "all again")
    assert_matches_sql(
        table.read(), updates_sql.MERGE_INSTALLMENT_CORRECTIONS, awkward_book
    )


def test_statement_upserts_resume_after_failure(spark, awkward_book, tmp_path):
    book = Book(spark, awkward_book)
    raw_statements = book.table("account_months")
    with stopped_at_commit(5):
        maintenance.upsert_statements(raw_statements, str(tmp_path))
    result = maintenance.upsert_statements(raw_statements, str(tmp_path))
    assert_matches_sql(result, updates_sql.UPSERT_ACCOUNT_MONTHS, awkward_book)
    quarantined = maintenance.StatementTable(spark, str(tmp_path)).quarantine.read()
    assert quarantined.count() == raw_statements.count() - book.statements().count()


def test_statement_upserts_are_order_independent(spark, awkward_book, tmp_path):
    table = maintenance.StatementTable(spark, str(tmp_path))
    raw_statements = Book(spark, awkward_book).table("account_months")
    for batch_id, remainder in enumerate([2, 1, 0, 1]):
        table.upsert(
            raw_statements.filter(F.col("statement_id") % 3 == remainder), str(batch_id)
        )
    assert_matches_sql(table.read(), updates_sql.UPSERT_ACCOUNT_MONTHS, awkward_book)


def test_score_refresh_resumes_after_failure_at_each_step(
    spark, awkward_book, tmp_path
):
    book = Book(spark, awkward_book)
    args = book.table("installments"), book.table("account_months"), str(tmp_path)
    for commit_number in (6, 2, 2, 2):
        with stopped_at_commit(commit_number):
            running_scores.refresh_scores(*args)
    assert_matches_sql(
        running_scores.refresh_scores(*args),
        updates_sql.INCREMENTAL_SCORE_REFRESH,
        awkward_book,
    )
    stored_scorecard = running_scores.RunningScores(spark, str(tmp_path)).scorecard()
    assert_matches_sql(stored_scorecard, scores_sql.SCORECARD, awkward_book)


def test_score_refresh_rejects_new_rows_in_processed_year_and_changed_rules(
    spark, tmp_path
):
    def refresh(row_count, rules=AS_CODED):
        book = Book(
            spark,
            write_book(tmp_path / "book", installments=[installment()] * row_count),
        )
        tables = book.table("installments"), book.table("account_months")
        return running_scores.refresh_scores(*tables, str(tmp_path / "out"), rules)

    assert rows(refresh(1)) == rows(refresh(1)) == [(2021, "C1", None, 0)]
    with pytest.raises(ValueError, match="now has 2"):
        refresh(2)
    with pytest.raises(ValueError, match="other rules"):
        refresh(1, DOCUMENTED)


def test_history_backfill_overwrites_only_requested_months(spark, tmp_path):
    def backfill(book_name, installments, months=None):
        book = Book(spark, write_book(tmp_path / book_name, installments=installments))
        inputs = book.installments(), book.statements()
        history = maintenance.backfill_score_history(
            *inputs, str(tmp_path / "out"), months
        )
        return [
            (month.month, points)
            for month, points in rows(history, "as_of_month", "sum_points")
        ]

    assert backfill("first", [installment(month=month) for month in (1, 2, 3, 4)]) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    late_payments = [installment(month=month, day=25) for month in (1, 2, 4)]
    assert backfill("second", late_payments, [date(2021, 2, 15), date(2021, 3, 1)]) == [
        (1, 0),
        (2, 2),
        (4, 0),
    ]
    assert backfill("third", late_payments[:1]) == [(1, 1)]
