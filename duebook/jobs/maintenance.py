"""Incremental table maintenance for corrections, restatements and late-arriving rows."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import parse_month
from duebook.jobs.deliveries import WHOLE_BOOK, iter_pending_years
from duebook.operators import cleaning, corrections, score_analysis, sketches
from duebook.operators.rules import AS_CODED, CAUSES, Rules
from duebook.session import run_concurrently
from duebook.sources.book import SCHEMAS
from duebook.sources.tables import KeyedTable, LogTable, MonthlyTable


class InstallmentTable:
    """One row per installment record, with the corrections merged in so far.

    Each record stores the id of the last correction applied, and deleted records are kept as tombstones,
    so records and corrections may arrive out of order or more than once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "record_id bigint, customer_id string, loan_id string, due_amount_in_usd bigint, due_date string, "
            "payment_date string, payment_amount_in_usd bigint, origin string, correction_id bigint, deleted boolean"
        )
        self._records = KeyedTable(spark, f"{path}/records", schema, ["record_id"])
        self.quarantine = LogTable(
            spark, f"{path}/quarantine", SCHEMAS["installment_corrections"]
        )

    def add(self, incoming: DataFrame, delivery: str) -> None:
        """Insert new records. A record whose correction arrived first is marked as updated."""
        existing = self._records.read(like=incoming)
        defaults = {
            "origin": F.lit("original"),
            "correction_id": F.lit(None).cast("long"),
            "deleted": F.lit(False),
        }
        inserts = (
            corrections.deduplicate_records(incoming)
            .join(existing, "record_id", "left_anti")
            .withColumns(defaults)
        )
        already_corrected = existing.filter(F.col("origin") == "inserted").withColumn(
            "origin", F.lit("updated")
        )
        self._records.upsert(
            inserts.unionByName(already_corrected), f"records-{delivery}"
        )

    def merge(self, changes: DataFrame, delivery: str) -> None:
        """Apply a delivery of corrections atomically. Corrections with an unknown change type are quarantined."""
        label = f"corrections-{delivery}"
        self.quarantine.append(changes.filter(~corrections.is_known_change()), label)
        latest_changes = corrections.get_latest_corrections(changes)
        existing = self._records.read(like=changes).select(
            "record_id", "origin", F.col("correction_id").alias("applied_id")
        )
        pending_changes = latest_changes.join(existing, "record_id", "left").filter(
            F.col("applied_id").isNull()
            | (F.col("correction_id") > F.col("applied_id"))
        )
        origin = F.when(
            F.col("origin").isin("original", "updated"), "updated"
        ).otherwise("inserted")
        self._records.upsert(pending_changes.withColumn("origin", origin), label)

    def read(self) -> DataFrame:
        """Return the non-deleted records, each with its ``origin``: original, updated or inserted."""
        return (
            self._records.read()
            .filter(~F.col("deleted"))
            .select(*corrections.RECORD_COLUMNS, "origin")
        )


class StatementTable:
    """The latest statement per customer and month. A late-arriving older statement never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "customer_id string, month date, statement_id bigint, spend_rate string, available_money_rate string, "
            "spend_money_in_usd bigint, available_money_in_usd bigint"
        )
        self._statements = KeyedTable(
            spark,
            f"{path}/statements",
            schema,
            ["customer_id", "month"],
            "statement_id",
        )
        self.quarantine = LogTable(
            spark, f"{path}/quarantine", SCHEMAS["account_months"]
        )

    def upsert(self, incoming: DataFrame, delivery: str) -> None:
        """Upsert a delivery unless it is already committed. Rows without a valid month are quarantined."""
        label = f"delivery-{delivery}"
        run_concurrently(
            incoming.sparkSession,
            lambda: self._statements.upsert(
                cleaning.current_statements(cleaning.dated_statements(incoming)), label
            ),
            lambda: self.quarantine.append(
                incoming.filter(parse_month("month").isNull()), label
            ),
        )

    def read(self) -> DataFrame:
        return self._statements.read()


def merge_corrections(
    installments: DataFrame, changes: DataFrame, output: str, delivery: str
) -> DataFrame:
    """Insert new records, merge a delivery of corrections, and return the table."""
    table = InstallmentTable(installments.sparkSession, output)
    table.add(installments, delivery)
    table.merge(changes, delivery)
    return table.read()


def upsert_statements(
    account_months: DataFrame, output: str, delivery: str = WHOLE_BOOK
) -> DataFrame:
    """Upsert a named delivery of account rows by year received, resuming from the first unprocessed year."""
    table = StatementTable(account_months.sparkSession, output)
    # Customer names are kept only on quarantined rows.
    name_cols = {
        name: F.when(parse_month("month").isNull(), F.col(name))
        for name in ("first_name", "last_name")
    }
    for year, (batch,) in iter_pending_years(
        output, delivery, account_months.withColumns(name_cols)
    ):
        table.upsert(batch, f"{delivery}-{year}")
    return table.read()


def backfill_score_history(
    installments: DataFrame,
    statements: DataFrame,
    output: str,
    months: Sequence[datetime.date] | None = None,
    rules: Rules = AS_CODED,
) -> DataFrame:
    """Write the month-end scorecards partitioned by month, overwriting all partitions or only the given months."""
    points_ddl = ", ".join(f"{name} bigint" for name in (*CAUSES, "sum_points"))
    table = MonthlyTable(
        installments.sparkSession,
        output,
        f"customer_id string, as_of_month date, {points_ddl}",
        "as_of_month",
    )
    if months:
        months = [month.replace(day=1) for month in months]
        installments = installments.filter(F.col("due_month") <= max(months))
    table.replace_months(
        score_analysis.score_history(installments, statements, rules), months
    )
    return table.read()


def summarize_late_payers(
    installments: DataFrame, output: str, delivery: str
) -> DataFrame:
    """Append a delivery's late-payer sketches and return estimates across all deliveries so far."""
    sketch_table = LogTable(
        installments.sparkSession,
        output,
        "category string, due_month date, sketch binary",
    )
    sketch_table.append(
        sketches.late_payer_sketches(installments), f"delivery-{delivery}"
    )
    return sketches.late_payer_estimates(sketch_table.read())
