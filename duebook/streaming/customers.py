"""Streaming jobs that maintain one row per customer. Each micro-batch writes only the affected customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from duebook.domain import BALANCE
from duebook.functions.loans import is_missed
from duebook.jobs.running_scores import RunningScores
from duebook.operators import cleaning
from duebook.operators.relational import sums
from duebook.operators.rules import AS_CODED, Rules
from duebook.sources.tables import KeyedTable, LogTable
from duebook.streaming.job import StreamJob, deduplicate_stream, replay_state


class LiveScorecard(StreamJob):
    """Incrementally updates the scorecard from a stream of installments and a static table of account months."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = AS_CODED,
        buckets: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self._scores = RunningScores(
            spark, folder, rules, months_per_part=1, buckets=buckets
        )

    def writer(
        self, installments: DataFrame, account_months: DataFrame
    ) -> DataStreamWriter:
        statements = cleaning.dated_statements(account_months)

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Load balances with the first batch only. Later batches read them from the stored monthly data.
            batch_statements = statements if batch_id == 0 else statements.limit(0)
            self._scores.apply(
                batch_id, cleaning.complete_installments(batch_df), batch_statements
            )

        return installments.select(
            "customer_id", *cleaning.PAYMENT_COLUMNS
        ).writeStream.foreachBatch(score_batch)

    def result(self) -> DataFrame:
        return self._scores.scorecard()


class SkipperAlerts(StreamJob):
    """Alerts once when a customer's third missed payment arrives, and keeps these customers on a watch list."""

    ALERT_AT = 3

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16) -> None:
        super().__init__(spark, folder)
        date_fields = "first_dates array<date>, last_miss_date date"
        summary_schema = f"customer_id string, missed_payments bigint, new_misses bigint, {date_fields}"
        alert_schema = "batch_id bigint, customer_id string, missed_payments bigint"
        self._arrivals = LogTable(spark, f"{folder}/arrivals", summary_schema)
        self._misses = KeyedTable(
            spark, f"{folder}/misses", summary_schema, ["customer_id"], buckets=buckets
        )
        self._alerts = LogTable(spark, f"{folder}/alerts", alert_schema)

    def writer(self, installments: DataFrame) -> DataStreamWriter:
        missed_payments = cleaning.complete_installments(
            installments.filter(is_missed())
        )
        deduplicated_df = deduplicate_stream(
            missed_payments.select("record_id", "customer_id", "due_date"), "record_id"
        )
        return deduplicated_df.writeStream.foreachBatch(self._count)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self._arrivals.has(label):
            replay_state(batch_df)
        incoming_df = self._arrivals.append(self._summarize_days(batch_df), label)
        existing_df = self._misses.read(before=label, like=incoming_df).withColumn(
            "new_misses", F.lit(0)
        )
        updated_df = self._misses.upsert(
            self._merge(incoming_df.unionByName(existing_df)), label
        )
        total = F.col("missed_payments")
        new_alerts = updated_df.filter(
            (total >= self.ALERT_AT) & (total - F.col("new_misses") < self.ALERT_AT)
        )
        self._alerts.append(
            new_alerts.withColumn("batch_id", F.lit(batch_id).cast("long")), label
        )

    def _summarize_days(self, missed_payments: DataFrame) -> DataFrame:
        """Pre-aggregate a batch by customer and due date to bound the size of the arrays ``_merge`` collects."""
        count = F.col("count")
        daily_counts = missed_payments.groupBy("customer_id", "due_date").count()
        return daily_counts.select(
            "customer_id",
            count.alias("missed_payments"),
            count.alias("new_misses"),
            F.array_repeat(
                "due_date", F.least(count, F.lit(self.ALERT_AT)).cast("int")
            ).alias("first_dates"),
            F.col("due_date").alias("last_miss_date"),
        )

    def _merge(self, summaries: DataFrame) -> DataFrame:
        sorted_dates = F.sort_array(F.flatten(F.collect_list("first_dates")))
        return summaries.groupBy("customer_id").agg(
            *sums("missed_payments", "new_misses"),
            F.slice(sorted_dates, 1, self.ALERT_AT).alias("first_dates"),
            F.max("last_miss_date").alias("last_miss_date"),
        )

    def alerts(self) -> DataFrame:
        """Return one alert per customer, from the batch that contained their third missed payment."""
        return self._alerts.read()

    def result(self) -> DataFrame:
        third_miss_date = F.get("first_dates", self.ALERT_AT - 1).alias(
            "third_miss_date"
        )
        watch_list = self._misses.read().filter(
            F.col("missed_payments") >= self.ALERT_AT
        )
        return watch_list.select(
            "customer_id", "missed_payments", third_miss_date, "last_miss_date"
        )


class LatestBalance(StreamJob):
    """Maintains each customer's balance and tier from the latest statement of their most recent month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"customer_id string, month date, statement_id bigint, available_money_rate string, {BALANCE} bigint"
        self._balances = KeyedTable(
            spark, f"{folder}/balances", schema, ["customer_id"]
        )

    def writer(self, account_months: DataFrame) -> DataStreamWriter:
        statements = cleaning.dated_statements(
            account_months.filter(F.col(BALANCE).isNotNull())
        )
        latest = F.max(
            F.struct("month", "statement_id", "available_money_rate", BALANCE)
        )
        balance_updates = (
            statements.groupBy("customer_id")
            .agg(latest.alias("newest"))
            .select("customer_id", "newest.*")
        )
        return balance_updates.writeStream.outputMode("update").foreachBatch(
            self._store
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self._balances.has(label):
            replay_state(batch_df)
        else:
            self._balances.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self._balances.read()
