"""Tests for the streaming jobs, covering out-of-order batches, crashes and restarts."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from duebook.layouts import LOANS
from duebook.plans import updates_sql
from duebook.sources.book import Book
from duebook.streaming.customers import LatestBalance, LiveScorecard, SkipperAlerts
from duebook.streaming.ingest import CsvIngest, InstallmentDedup, read_landing_stream
from duebook.streaming.payments import FundedShortfalls, MonthlyCollections
from tests.books import awkward_tables, csv_line, installment, statement, write_table
from tests.comparison import assert_matches_sql, rows
from tests.stops import stopped_at_commit


class StreamHarness:
    """Run a streaming job against source directories that receive one file per table for each input batch."""

    def __init__(self, spark, tmp_path, job, tables, static_inputs=()):
        self.book = Book(spark, str(tmp_path / "feed"))
        self.tmp_path = tmp_path
        self.job = job
        self.tables = tables
        self.static = static_inputs
        self.deliveries = 0

    def deliver(self, **records_by_table):
        self.deliveries += 1
        for table in self.tables:
            staging_path = self.tmp_path / "feed" / f"{table}.parquet" / ".upload"
            write_table(staging_path, table, records_by_table.get(table, []))
            staging_path.rename(staging_path.with_name(f"{self.deliveries}.parquet"))

    def restart(self):
        return self.job(self.book.spark, str(self.tmp_path / "job"))

    def catch_up(self):
        return self.restart().catch_up(
            *map(self.book.stream, self.tables), *self.static
        )


def delete_last_commit(job_dir):
    """Simulate a crash after a batch's output is written but before Spark commits the batch to the checkpoint."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize(
    "job, tables, last_commit, sql",
    [
        (LiveScorecard, ["installments"], 3, "STREAM_SCORECARD"),
        (InstallmentDedup, ["installments"], None, "STREAM_DEDUP_INSTALLMENTS"),
        (MonthlyCollections, ["installments"], 2, "STREAM_MONTHLY_COLLECTIONS"),
        (SkipperAlerts, ["installments"], 3, "STREAM_SKIPPER_ALERTS"),
        (
            FundedShortfalls,
            ["installments", "account_months"],
            2,
            "STREAM_FUNDED_SHORTFALLS",
        ),
        (LatestBalance, ["account_months"], 1, "STREAM_LATEST_BALANCE"),
    ],
)
def test_stream_matches_sql_after_failure_and_replay(
    spark, awkward_book, tmp_path, job, tables, last_commit, sql
):
    static_inputs = (
        [Book(spark, awkward_book).table("account_months")]
        if job is LiveScorecard
        else []
    )
    harness = StreamHarness(spark, tmp_path, job, tables, static_inputs)
    records_by_table = awkward_tables()
    for batch_index in range(3):
        harness.deliver(
            **{table: records_by_table[table][batch_index::3] for table in tables}
        )
        if batch_index == 1 and last_commit:
            with stopped_at_commit(last_commit):
                harness.catch_up()
        result = harness.catch_up()
        if batch_index == 1:
            delete_last_commit(tmp_path / "job")
    assert assert_matches_sql(result, getattr(updates_sql, sql), awkward_book) > 0


def test_alert_fires_once_on_third_distinct_missed_payment(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, SkipperAlerts, ["installments"])
    missed_payments = [installment(month=month, paid=0) for month in (5, 6, 7, 1)]
    for batch in (
        missed_payments[:2],
        missed_payments[:2],
        missed_payments[2:3],
        missed_payments[3:],
    ):
        harness.deliver(installments=batch)
        watch_list = harness.catch_up()
    assert rows(harness.restart().alerts()) == [(2, "C1", 3)]
    assert [
        (count, third_miss.month, last_miss.month)
        for _, count, third_miss, last_miss in rows(watch_list)
    ] == [(4, 6, 7)]


def test_restatement_removes_empty_category_from_totals(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MonthlyCollections, ["installments"])
    oldest = installment(paid=1)
    older = installment(paid=0)
    latest = installment(paid=70, loan_category="Student")
    for record in (older, latest, oldest):
        harness.deliver(installments=[record])
        totals = harness.catch_up()
    assert rows(totals, "category", "installment_count", "total_paid", "missed") == [
        ("Student", 1, 70, 0)
    ]


def test_stream_join_matches_up_to_ninety_days_inclusive(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, FundedShortfalls, ["installments", "account_months"]
    )
    paid_at = datetime(2021, 6, 1)
    max_gap = timedelta(days=90)
    gaps = [
        sign * (max_gap + timedelta(microseconds=extra_micros))
        for extra_micros in (0, 1)
        for sign in (-1, 1)
    ]
    statements = [statement(received_at=paid_at + gap) for gap in gaps]
    harness.deliver(
        installments=[installment(paid=5, received_at=paid_at)],
        account_months=statements,
    )
    assert rows(harness.catch_up(), "statement_id") == [
        (record["statement_id"],) for record in statements[:2]
    ]


def test_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = CsvIngest(spark, str(tmp_path / "job"))
    assert rows(job.catch_up(read_landing_stream(spark, str(landing_dir)))) == []
    valid_line = csv_line(installment(paid=90), LOANS)
    # The malformed lines are synthetic test data.
    for name, lines in {
        "a.csv": [valid_line, "", valid_line, "broken"],
        "b.csv": [valid_line + "x"],
        "c.csv": [],
    }.items():
        (landing_dir / name).write_text("\n".join([LOANS.header, *lines]))
        totals = job.catch_up(read_landing_stream(spark, str(landing_dir)))
        delete_last_commit(tmp_path / "job")
    assert rows(totals) == [("a.csv", 2, 1, 200, 180), ("b.csv", 0, 1, 0, 0)]
    assert Counter(row.reason for row in job.stored().quarantined.collect()) == {
        "field_count": 1,
        "number": 1,
    }


def test_ingest_treats_only_first_line_as_header_and_rejects_control_characters(
    spark, tmp_path
):
    (tmp_path / "landing").mkdir()
    # The padding and EOF marker are synthetic test data.
    (tmp_path / "landing" / "a.csv").write_text(
        f"\n{csv_line(installment(), LOANS)}\n\0\0\n \n\x1a"
    )
    totals = CsvIngest(spark, str(tmp_path / "job")).catch_up(
        read_landing_stream(spark, str(tmp_path / "landing"))
    )
    assert rows(totals) == [("a.csv", 1, 2, 100, 100)]


def test_job_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LatestBalance, ["account_months"])
    harness.deliver(account_months=[statement()])
    harness.catch_up()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_job_processes_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, InstallmentDedup, ["installments"])
    record, job = installment(), harness.restart()
    harness.deliver(installments=[record])
    query = job.start(harness.book.stream("installments"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.deliver(
            installments=[record, installment(month=2), installment(due_date="soon")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 2
    assert rows(job.stored().quarantined, "raw_due_date", "reason") == [
        ("soon", "no valid due_date")
    ]
