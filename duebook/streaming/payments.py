"""Stateful streaming jobs that retain every record, because late data can arrive for any month.

A state store would grow as large as the loan book, with large customers' months skewed into single
partitions. State is kept in Parquet logs instead. Each micro-batch reads only the months and keys it affects,
using batch joins whose skewed partitions adaptive query execution can split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.domain import BALANCE, DUE, PAID
from duebook.functions.arrays import explode_records
from duebook.functions.loans import is_late, is_missed, is_underpaid, reporting_category
from duebook.operators import cleaning
from duebook.operators.relational import sums
from duebook.operators.scoring import CUSTOMER_MONTH
from duebook.sources.tables import KeyedTable, LogTable, MonthlyLog
from duebook.streaming.job import StreamJob


class MonthlyCollections(StreamJob):
    """Aggregates collections by due month and category. A restated record replaces its previous version."""

    _LOAN_MONTH = ["loan_id", "due_month"]
    _TOTALS = ("installment_count", "total_due", "total_paid", "missed", "late")

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        record_ddl = f"record_id bigint, category string, {DUE} bigint, {PAID} bigint, is_late boolean"
        totals_ddl = ", ".join(f"{name} bigint" for name in self._TOTALS)
        self._records = MonthlyLog(
            spark,
            f"{base_dir}/records",
            f"loan_id string, due_month date, {record_ddl}",
            self._LOAN_MONTH,
            "due_month",
        )
        self._totals = KeyedTable(
            spark,
            f"{base_dir}/totals",
            f"due_month date, category string, {totals_ddl}",
            ["due_month", "category"],
        )

    def writer(self, installments: DataFrame) -> DataStreamWriter:
        derived_cols = {"category": reporting_category(), "is_late": is_late()}
        records = (
            cleaning.complete_installments(installments)
            .withColumns(derived_cols)
            .select(*self._records.columns)
        )
        return records.writeStream.foreachBatch(self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        incoming_df = self._records.append(
            cleaning.current_installments(batch_df), batch_label
        )
        history_df = self._records.earlier_rows(batch_label, incoming_df)
        deltas_df = self._changes(
            incoming_df, cleaning.current_installments(history_df)
        )
        grouped = (
            self._totals.read(before=batch_label)
            .unionByName(deltas_df)
            .groupBy(*self._totals.keys)
        )
        self._totals.upsert(grouped.agg(*sums(*self._TOTALS)), batch_label)

    def _changes(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return signed deltas that add each new or newer record and retract any version it supersedes."""
        new_df = incoming_df.select(*self._LOAN_MONTH, F.struct("*").alias("new"))
        old_df = existing_df.select(*self._LOAN_MONTH, F.struct("*").alias("old"))
        supersedes = F.col("old").isNull() | (
            F.col("new.record_id") > F.col("old.record_id")
        )
        changelog_df = (
            new_df.join(old_df, self._LOAN_MONTH, "left")
            .filter(supersedes)
            .select(
                explode_records(
                    [
                        {"record": F.col("new"), "sign": 1},
                        {"record": F.col("old"), "sign": -1},
                    ]
                )
            )
            .dropna(subset="record")
            .select("sign", "record.*")
        )
        sign = F.col("sign").cast("long")
        return changelog_df.select(
            "due_month",
            "category",
            sign.alias("installment_count"),
            (sign * F.col(DUE)).alias("total_due"),
            (sign * F.col(PAID)).alias("total_paid"),
            (sign * is_missed().cast("int")).alias("missed"),
            (sign * F.col("is_late").cast("int")).alias("late"),
        )

    def result(self) -> DataFrame:
        return self._totals.read().filter(F.col("installment_count") > 0)


class FundedShortfalls(StreamJob):
    """Joins underpayments to statements whose balance exceeds the amount paid, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, base_dir: str, max_days_apart: int = 90
    ) -> None:
        super().__init__(spark, base_dir)
        self._max_days_apart = max_days_apart
        match_ddl = (
            "record_id bigint, statement_id bigint, customer_id string, due_month date, "
            f"{DUE} bigint, {PAID} bigint, {BALANCE} bigint"
        )
        self._arrivals = MonthlyLog(
            spark,
            f"{base_dir}/arrivals",
            f"{match_ddl}, received_at timestamp_ntz",
            CUSTOMER_MONTH,
            "due_month",
        )
        self._matches = LogTable(spark, f"{base_dir}/matches", match_ddl)

    def writer(
        self, installments: DataFrame, account_months: DataFrame
    ) -> DataStreamWriter:
        payments = cleaning.complete_installments(installments.filter(is_underpaid()))
        statements = cleaning.dated_statements(
            account_months.filter(F.col(BALANCE).isNotNull())
        )
        events = payments.unionByName(
            statements.withColumnRenamed("month", "due_month"), allowMissingColumns=True
        )
        return events.select(*self._arrivals.columns).writeStream.foreachBatch(
            self._match
        )

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        incoming_df = self._arrivals.append(batch_df, batch_label)
        history_df = self._arrivals.earlier_rows(batch_label, incoming_df)
        events = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
            history_df.withColumn("is_new", F.lit(False))
        )

        def deduplicate_side(side: str, id_col: str, *amounts: str) -> DataFrame:
            grouped = events.filter(F.col(id_col).isNotNull()).groupBy(
                id_col, *CUSTOMER_MONTH, *amounts, "received_at"
            )
            return grouped.agg(
                F.bool_and("is_new").alias(f"new_{side}")
            ).withColumnRenamed("received_at", f"{side}_at")

        joined_df = deduplicate_side("payment", "record_id", DUE, PAID).join(
            deduplicate_side("statement", "statement_id", BALANCE), list(CUSTOMER_MONTH)
        )
        in_range = F.abs(
            F.col("payment_at") - F.col("statement_at")
        ) <= F.make_dt_interval(F.lit(self._max_days_apart))
        is_new = F.col("new_payment") | F.col("new_statement")
        self._matches.append(
            joined_df.filter(is_new & in_range & (F.col(PAID) < F.col(BALANCE))),
            batch_label,
        )

    def result(self) -> DataFrame:
        return self._matches.read()
