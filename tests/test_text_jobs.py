"""Tests for the jobs that read and write text files. All input lines, valid or malformed, are synthetic."""

import bz2
import codecs
import gzip
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duebook.jobs import exports, feed_audit, reports
from duebook.layouts import LOANS, SPENDING
from duebook.operators.rules import DOCUMENTED
from duebook.plans import feeds, feeds_sql
from duebook.sources import text
from duebook.sources.book import Book
from duebook.sources.versions import VersionedFolder
from tests.books import installment, statement, write_book
from tests.comparison import assert_matches_sql, rows

LOAN_LINES = [
    LOANS.header,
    "000000006X, Ada, Stone,L1,Auto,6,200,24-01-2021,3-01-2021,00",
    "000000006X, Ada, Stone,L1,Auto,6,200,24-02-2021,27-02-2021,0\r",
    " \t",
    "000000006X, Ada, Stone,L1,Auto,n/a,200,24-03-2021,25-3-2021,0",
    '0000000019,,"Reed, Jr.",L2,Boat,6,100,22-01-2021,22-01-2021,+101',
    LOANS.header,
    "0000000019, Bo, Reed,L2,Auto,6,100,31-02-2021,22-02-2021,100",
    ", Bo, Reed,L2,Auto,6,100,22-03-2021,22-03-2021,100",
    '0000000019, Bo,"Reed,L2,Auto,6,100,22-04-2021,22-04-2021,100',
]
SPEND_LINES = [
    SPENDING.header.replace(", ", " ,\t") + "\r",
    *(
        f"000000006X, Ada, Stone,Low,Medium,20,900,01-0{month}-2021"
        for month in (1, 1, 2, 2, 3, 3)
    ),
    "000000006X, Ada, Stone,Low,Medium,20,12.5,01-04-2021",
]


def write_file(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path.parent)


def current(spark, output_dir) -> Path:
    return Path(VersionedFolder(spark, output_dir).current())


def read_shards(directory: Path, pattern: str = "*.csv") -> list[list[str]]:
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(directory.glob(pattern))
    ]


@pytest.fixture
def loans(tmp_path) -> str:
    write_file(tmp_path / "loans" / "header only.csv", [LOANS.header])
    return write_file(tmp_path / "loans" / "q1 100%+.csv", LOAN_LINES)


@pytest.fixture
def spend(tmp_path) -> str:
    return write_file(tmp_path / "spend" / "q1.csv", SPEND_LINES)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_penalty_report_layout(spark, loans, spend, output):
    expected_line = "000000006X, skipper-1 late payment-2 not full paid-1 , 4"
    assert rows(reports.penalty_report(spark, loans, spend, output)) == [
        ("000000006X", 4, expected_line)
    ]
    assert read_shards(current(spark, output) / "report") == [
        ["customer_id, cause-points, total points", expected_line]
    ]
    quarantined = spark.read.parquet(
        str(current(spark, output) / "loans" / "outcome=quarantined")
    )
    assert rows(quarantined, "raw_line") == sorted((line,) for line in LOAN_LINES[5:9])


def test_failed_report_preserves_output_and_rerun_replaces_it(
    spark, loans, spend, output, monkeypatch
):
    reports.penalty_report(spark, loans, spend, output)
    original_report = read_shards(current(spark, output) / "report")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(text, "write_lines", None)
        reports.penalty_report(spark, loans, spend, output, DOCUMENTED)
    assert read_shards(current(spark, output) / "report") == original_report
    reports.penalty_report(spark, loans, spend, output, DOCUMENTED)
    [[_, line]] = read_shards(current(spark, output) / "report")
    assert line == "000000006X, debtor-3 skipper-1 late payment-2 not full paid-1 , 7"


def test_ranked_scorecard_parses_quoted_fields_and_counts_pairs(
    spark, loans, spend, output
):
    scorecard_rows = [
        tuple(row)
        for row in reports.write_ranked_scorecard(spark, loans, spend, output).collect()
    ]
    assert scorecard_rows == [
        ("000000006X", 0, 1, 2, 2, 5, 1),
        ("0000000019", 3, 0, 0, 0, 3, 2),
    ]
    profile = rows(spark.read.parquet(str(current(spark, output) / "profile")))
    assert len(profile) == 18
    assert ("loans", "nr_of_months", 6, "int", 8, 5) in profile
    assert ("spend", "available_money_in_usd", 7, "bigint", 7, 6) in profile


def test_profile_reports_missing_amount(spark, spend, output, tmp_path):
    loans_dir = write_file(
        tmp_path / "gap" / "a.csv",
        [*LOAN_LINES[:3], LOAN_LINES[1].replace(",200,", ",,")],
    )
    reports.write_ranked_scorecard(spark, loans_dir, spend, output)
    profile = rows(spark.read.parquet(str(current(spark, output) / "profile")))
    assert ("loans", "due_amount_in_usd", 7, "bigint", 3, 2) in profile


@pytest.mark.parametrize("drifted_lines, usual_lines", [(50, 1), (1, 50)])
def test_header_drift_is_reported_regardless_of_file_size(
    spark, spend, output, tmp_path, drifted_lines, usual_lines
):
    write_file(
        tmp_path / "in" / "drifted.csv",
        [SPENDING.header, *[LOAN_LINES[2]] * drifted_lines],
    )
    loans_dir = write_file(
        tmp_path / "in" / "usual.csv", [LOANS.header, *[LOAN_LINES[2]] * usual_lines]
    )
    assert rows(
        reports.write_ranked_scorecard(spark, loans_dir, spend, output), "late_payments"
    ) == [(51,)]
    headers = spark.read.parquet(str(current(spark, output) / "headers"))
    assert rows(headers, "file_name", "drifted") == [
        ("drifted.csv", True),
        ("q1.csv", False),
        ("usual.csv", False),
    ]


def count_rows_read(spark, action) -> int:
    """Run an action and return the total number of input records read by its Spark jobs."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForTag(job_tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def test_headers_from_many_partitions_join_to_lines_without_shuffle(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.autoBroadcastJoinThreshold": "12k",
        }
    )
    for i in range(24):
        input_dir = write_file(
            tmp_path / f"{i}.csv", [LOANS.header, *[LOAN_LINES[1]] * 100]
        )
    lines = text.read_lines_with_headers(spark, input_dir, above=F.col("header"))
    assert (
        "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    )


def collect_lines_with_headers(spark, input_dir) -> list[tuple]:
    """Return (file name, line, header flag, file header) for each line, with the line and header as raw bytes."""
    lines = text.read_lines_with_headers(
        spark, str(input_dir), above=F.col("header").cast("binary")
    )
    return rows(lines.withColumn("raw_line", F.col("raw_line").cast("binary")))


def test_header_is_detected_regardless_of_split_boundaries(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )
    header = b" id,\xff\r"
    prefixes = [b"\n" * n for n in (0, 1, 7, 8, 9, 16, 17)] + [
        codecs.BOM_UTF8,
        codecs.BOM_UTF8 + b" \v\f\r\n",
    ]
    files = {
        f"{i} 100%+é.csv": prefix + header + b"\n1\n\n1\n" + header
        for i, prefix in enumerate(prefixes)
    }
    edge_case_files = {
        "empty": b"",
        "blank": b" \n\t\n",
        "mark": codecs.BOM_UTF8,
        "control": b"\n\x1c",
    }
    for name, content in (files | edge_case_files).items():
        (tmp_path / name).write_bytes(content)
    file_lines = [(header, True), (b"1", False), (b"1", False), (header, False)]
    expected = [(name, *line, header) for name in files for line in file_lines] + [
        ("control", b"\x1c", True, b"\x1c")
    ]
    assert collect_lines_with_headers(spark, tmp_path) == sorted(expected)


@pytest.mark.parametrize(
    "name, codec", [("b.gz", gzip), ("b.GZIP", gzip), ("b.bz2", bz2)]
)
def test_header_is_detected_in_compressed_file(spark, tmp_path, name, codec):
    (tmp_path / "a").write_bytes(b"id\n")
    (tmp_path / name).write_bytes(codec.compress(b"\nmonth\n1\n"))
    expected = [
        ("a", b"id", True, b"id"),
        (name, b"1", False, b"month"),
        (name, b"month", True, b"month"),
    ]
    assert collect_lines_with_headers(spark, tmp_path) == expected


def test_header_is_detected_on_hadoop_only_filesystem(spark, configure, tmp_path):
    configure({"fs.viewfs.mounttable.feeds.link./in": tmp_path.as_uri()})
    (tmp_path / "a").write_bytes(b"id\n1\n")
    assert collect_lines_with_headers(spark, "viewfs://feeds/in") == [
        ("a", b"1", False, b"id"),
        ("a", b"id", True, b"id"),
    ]


def test_empty_directory_returns_no_lines(spark, tmp_path):
    assert collect_lines_with_headers(spark, tmp_path) == []


def test_reject_report_lists_line_numbers_reasons_and_counts(
    spark, loans, spend, output
):
    report = feed_audit.reject_report(spark, loans, spend, output)
    assert rows(report.rejected_lines, "feed", "line_no", "reason") == [
        ("loans", 5, "number"),
        ("loans", 7, "number"),
        ("loans", 8, "date"),
        ("loans", 9, "id"),
        ("loans", 10, "field_count"),
        ("spend", 8, "number"),
    ]
    assert rows(report.line_counts) == [
        ("loans", "header only.csv", 0, 0, 0),
        ("loans", "q1 100%+.csv", 3, 1, 5),
        ("spend", "q1.csv", 6, 0, 1),
    ]


def test_lines_and_line_numbers_are_preserved_across_file_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in "ab":
        input_dir = write_file(
            tmp_path / f"{name}.csv", [f"{name} {line_no}" for line_no in range(1, 400)]
        )
    expected = [
        (f"{name}.csv", line_no, f"{name} {line_no}")
        for name in "ab"
        for line_no in range(1, 400)
    ]
    assert rows(text.read_numbered_lines(spark, input_dir)) == expected
    assert rows(text.read_data_lines(spark.read, input_dir)) == sorted(
        (name, line) for name, n, line in expected if n > 1
    )


def test_csv_schema_inference_keeps_ids_as_strings(spark, tmp_path):
    input_dir = write_file(
        tmp_path / "a.csv", ["customer_id , amount\t, rate", "007, 12, 1.5"]
    )
    df = text.read_csv_inferred(spark, input_dir)
    assert df.dtypes == [
        ("customer_id", "string"),
        ("amount", "int"),
        ("rate", "double"),
    ]
    assert rows(df) == [("007", 12, 1.5)]


def test_csv_export_writes_header_to_every_shard_and_loses_no_rows(
    spark, awkward_book, output
):
    installments = Book(spark, awkward_book).table("installments")
    export = exports.export_csv(installments.repartition(3), LOANS, output)
    shards = read_shards(current(spark, output) / "files")
    assert [lines[0] for lines in shards] == [LOANS.header] * 3
    assert sorted((line,) for lines in shards for line in lines[1:]) == rows(
        export.accepted
    )
    assert export.accepted.count() + export.quarantined.count() == installments.count()


def test_penalty_report_reads_exported_csv(spark, tmp_path, output):
    tables = {
        "installments": [
            installment("#1", month, paid=90, day=23) for month in (1, 2, 3)
        ],
        "account_months": [statement("#1", month) for month in (1, 2, 3)],
    }
    book = Book(spark, write_book(tmp_path / "book", **tables))
    for table, layout in zip(tables, (LOANS, SPENDING)):
        exports.export_csv(book.table(table), layout, str(tmp_path / table))
    reports.penalty_report(
        spark,
        *(str(current(spark, tmp_path / table) / "files") for table in tables),
        output,
    )
    assert read_shards(current(spark, output) / "report")[0][1:] == [
        "#1, late payment-3 not full paid-1 , 4"
    ]


def test_calendar_dimension_requires_at_least_one_year(spark, empty_book, output):
    with pytest.raises(ValueError, match="at least one year"):
        exports.export_dimensions(
            Book(spark, empty_book).table("borrowers"), output, years=0
        )


@pytest.mark.parametrize(
    "query", [feeds.installment_schedule, feeds.customer_month_panel]
)
def test_schedule_and_panel_round_trip_through_csv_and_reject_unsupported_formats(
    spark, awkward_book, query
):
    assert_matches_sql(
        query(spark, awkward_book, "csv"),
        getattr(feeds_sql, query.__name__.upper()),
        awkward_book,
    )
    with pytest.raises(ValueError, match="format"):
        query(spark, awkward_book, "json")
