"""Tests for the jobs that read and write Avro. The corrupt files are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duebook.jobs import exports, reports
from duebook.layouts import LOANS, SPENDING
from duebook.plans.feeds import avro_schema_inventory
from duebook.sources.book import Book
from duebook.sources.versions import VersionedFolder
from tests.avro_files import decode, encode
from tests.books import installment, statement, write_book
from tests.comparison import sort_records, rows
from tests.stops import stopped_at_commit

LOAN_SCHEMA = json.loads(LOANS.avro_schema)
CUSTOMER_SCHEMA = json.loads(SPENDING.avro_schema)
MISSED_INSTALLMENTS = [installment(month=month, paid=0) for month in (1, 2, 3)]


def loan_schema_with_fields(fields) -> dict:
    return LOAN_SCHEMA | {"fields": fields}


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    output_dir.mkdir()
    for name, content in files.items():
        (output_dir / name).write_bytes(content)
    return str(output_dir)


@pytest.fixture
def loans(tmp_path) -> str:
    *legacy_fields, payment_field = LOAN_SCHEMA["fields"]
    return write_files(
        tmp_path / "loans in",
        {
            "plain.avro": encode(LOAN_SCHEMA, MISSED_INSTALLMENTS),
            "reordered.avro": encode(
                loan_schema_with_fields(LOAN_SCHEMA["fields"][::-1]),
                [installment("C2", day=23)],
                "deflate",
            ),
            "optional.avro": encode(
                loan_schema_with_fields(
                    [*legacy_fields, payment_field | {"type": ["null", "int"]}]
                ),
                [installment("C3")],
            ),
            "older.avro": encode(
                loan_schema_with_fields(legacy_fields), [installment("C4", day=23)]
            ),
            "mistyped.avro": encode(
                loan_schema_with_fields(
                    [*legacy_fields, payment_field | {"type": "string"}]
                ),
                [installment(paid="7")],
            ),
            "no records.avro": encode(LOAN_SCHEMA, []),
            "cut 50%.avro": encode(LOAN_SCHEMA, MISSED_INSTALLMENTS)[:-30],
            "empty é.avro": b"",
            "text.avro": b"upload failed",
            "zipped.avro": encode(LOAN_SCHEMA, MISSED_INSTALLMENTS, "zip"),
        },
    )


@pytest.fixture
def spend(tmp_path) -> str:
    records = [
        statement() | {"month": month}
        for month in ("01-01-2021", "15-2-2021", "1-03-2021", "2021-04")
    ]
    return write_files(
        tmp_path / "spend",
        {"a.avro": encode(CUSTOMER_SCHEMA, records), "b.avro": b"Obj\x01"},
    )


def test_schema_inventory_matches_full_decode(spark, large_book):
    expected = []
    for file in pq.read_table(f"{large_book}/avro_files.parquet").to_pylist():
        metadata = (False, None, None, None)
        if decoded := decode(file["file_bytes"]):
            schema, records = decoded
            field_types = {field["name"]: field["type"] for field in schema["fields"]}
            fields = ",".join(
                f"{name}:{field_type if isinstance(field_type, str) else 'enum'}"
                for name, field_type in field_types.items()
            )
            metadata = (True, schema["name"], fields, len(records))
        expected.append((file["file_name"], file["feed"], *metadata))
    assert rows(avro_schema_inventory(spark, large_book)) == sort_records(expected)


def test_report_rejects_files_without_payment_amounts(spark, loans, spend, tmp_path):
    report_df = reports.avro_penalty_report(spark, loans, spend, str(tmp_path / "out"))
    assert rows(report_df, "report_line") == [
        ("C1, skipper-1 not full paid-1 , 2",),
        ("C2, late payment-1 , 1",),
    ]
    rejected_df = spark.read.parquet(
        f"{VersionedFolder(spark, tmp_path / 'out').current()}/refused_files"
    )
    assert ("loans", "older.avro", "schema lacks payment_amount_in_usd") in rows(
        rejected_df, "feed", "file_name", "reason"
    )
    assert rejected_df.count() == 7


def test_export_appends_files_with_embedded_schema(spark, tmp_path):
    valid_records = [installment(first_name=" Zoë"), installment(due_date="soon")]
    invalid_records = [installment(loan_category="auto"), installment(paid=None)]
    installments_df = Book(
        spark,
        write_book(tmp_path / "book", installments=valid_records + invalid_records),
    ).table("installments")

    def read_exported_files() -> dict[str, bytes]:
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / "out").glob("*/files/*.avro")
        }

    exports.export_avro(installments_df, LOANS, str(tmp_path / "out"))
    first_run_files = read_exported_files()
    export = exports.export_avro(installments_df, LOANS, str(tmp_path / "out"))
    assert first_run_files.items() < read_exported_files().items()
    expected = [
        {name: record[name] for name in LOANS.names} for record in valid_records
    ]
    assert [decode(content) for content in read_exported_files().values()] == [
        (LOAN_SCHEMA, expected)
    ] * 2
    reasons = [("null in payment_amount_in_usd",)] * 2 + [
        ("unknown symbol in loan_category",)
    ] * 2
    assert rows(export.quarantined, "reason") == reasons


def test_export_retry_is_idempotent_after_failed_commit(spark, tmp_path):
    book = Book(
        spark,
        write_book(
            tmp_path / "book", installments=[installment(), installment(paid=None)]
        ),
    )
    export_args = book.table("installments"), LOANS, str(tmp_path / "out"), "june"
    with stopped_at_commit(1):
        exports.export_avro(*export_args)
    for _ in range(2):
        export = exports.export_avro(*export_args)
    assert (export.accepted.count(), export.quarantined.count()) == (1, 1)
