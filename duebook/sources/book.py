"""Schemas and readers for a loan book: a folder with one ``<table>.parquet`` file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.operators import cleaning
from duebook.operators.calendar import get_reporting_months

_CUSTOMER_FIELDS = "customer_id string, first_name string, last_name string"
_PAYMENT_FIELDS = "due_amount_in_usd int, due_date string, payment_date string, payment_amount_in_usd int"
_ARCHIVED_LINE_FIELDS = (
    "line_id bigint, file_name string, line_no bigint, raw_line string"
)

SCHEMAS = {
    "installments": (
        f"record_id bigint, {_CUSTOMER_FIELDS}, loan_id string, loan_category string, nr_of_months int, {_PAYMENT_FIELDS}, "
        "received_at timestamp_ntz"
    ),
    "account_months": (
        f"statement_id bigint, {_CUSTOMER_FIELDS}, spend_rate string, available_money_rate string, "
        "spend_money_in_usd int, available_money_in_usd int, month string, received_at timestamp_ntz"
    ),
    "installment_corrections": (
        "correction_id bigint, record_id bigint, change_type string, customer_id string, loan_id string, "
        f"{_PAYMENT_FIELDS}, note string, received_at timestamp_ntz"
    ),
    "loan_contracts": (
        f"loan_id string, {_CUSTOMER_FIELDS}, loan_category string, start_month string, nr_of_months int, "
        "due_amount_in_usd int, due_day int"
    ),
    "borrowers": _CUSTOMER_FIELDS,
    "calendar_months": "month string",
    "loan_csv_lines": _ARCHIVED_LINE_FIELDS,
    "spend_csv_lines": _ARCHIVED_LINE_FIELDS,
    "customer_txt_lines": _ARCHIVED_LINE_FIELDS,
    "calendar_txt_lines": _ARCHIVED_LINE_FIELDS,
    "avro_files": "file_name string, feed string, file_bytes binary",
}


@dataclass(frozen=True)
class Book:
    """Provides a loan book's raw tables and the cleaned views that most queries build on."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        """Read a raw table. Dates are strings, and rows may be duplicated, superseded or incomplete."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, max_bytes_per_trigger: int = 256 * 2**30) -> DataFrame:
        """Stream a table's existing and new files in micro-batches of about ``max_bytes_per_trigger``."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", max_bytes_per_trigger
        )
        # The file stream source requires a folder or a glob. Using a glob also supports single-file tables.
        return reader.parquet(self.path("{" + table + "}"))

    def installments(self) -> DataFrame:
        """Return typed installments that have both amounts and both dates, including duplicates."""
        return cleaning.complete_installments(self.table("installments"))

    def current_installments(self) -> DataFrame:
        """Return the latest complete record for each loan and due month."""
        return cleaning.current_installments(self.installments())

    def statements(self) -> DataFrame:
        """Return typed account statements that have a valid month, including duplicates."""
        return cleaning.dated_statements(self.table("account_months"))

    def current_statements(self) -> DataFrame:
        """Return the latest statement for each customer and month."""
        return cleaning.current_statements(self.statements())

    def calendar(self) -> DataFrame:
        """Return the distinct months of the reporting calendar."""
        return get_reporting_months(self.table("calendar_months"))
