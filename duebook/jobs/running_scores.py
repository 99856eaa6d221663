"""Incremental scoring: update scores for each delivery without reprocessing the full history."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.domain import BALANCE
from duebook.functions.arithmetic import zero_if_null
from duebook.jobs.deliveries import WHOLE_BOOK, iter_pending_years
from duebook.operators import cleaning, scoring
from duebook.operators.rules import AS_CODED, Rules
from duebook.operators.scoring import COUNTERS, CUSTOMER_MONTH
from duebook.session import run_concurrently
from duebook.sources.tables import KeyedTable, LogTable, MonthlyLog
from duebook.sources.versions import VersionedFolder


def _bigint_schema(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _pin_settings(folder: VersionedFolder, *settings: object) -> None:
    """Persist the settings on first use and reject later changes, which would invalidate the stored counters."""
    label = "_".join(map(str, settings))
    versions = folder.committed()
    if not versions:
        with folder.new_version(label=label):
            return
    if versions[0].label != label:
        raise ValueError(
            f"These scores began under other rules or partitions ({versions[0].label}); use a new folder"
        )


class RunningScores:
    """An incrementally updated scorecard and its change log.

    Three rules only need a delivery's counters added to the customer's totals. The fourth also depends on
    whether a month was already funded, because its underpayment and its balance may arrive years apart, so
    each delivery's activity is stored per customer and month. The default partitioning suits large
    deliveries; small batches scan less data with monthly partitions and customer ``buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = AS_CODED,
        months_per_part: int = 12,
        buckets: int | None = None,
    ) -> None:
        rules.require_additive()
        _pin_settings(
            VersionedFolder(spark, f"{path}/rules"),
            *astuple(rules),
            months_per_part,
            buckets,
        )
        self._rules = rules
        metrics_ddl = _bigint_schema(
            *(name for name in COUNTERS if name != "funded"), "funding_needed", BALANCE
        )
        totals_ddl = _bigint_schema("previous_points", "sum_points")
        activity_schema = f"customer_id string, due_month date, {metrics_ddl}"
        scores_schema = f"customer_id string, {_bigint_schema(*COUNTERS)}, {totals_ddl}"
        self._activity = MonthlyLog(
            spark,
            f"{path}/activity",
            activity_schema,
            CUSTOMER_MONTH,
            "due_month",
            months_per_part,
        )
        self._scores = KeyedTable(
            spark, f"{path}/scores", scores_schema, ["customer_id"], buckets=buckets
        )
        self._changes = LogTable(
            spark, f"{path}/changes", f"delivery int, customer_id string, {totals_ddl}"
        )

    def apply(
        self,
        delivery: int,
        installments: DataFrame,
        statements: DataFrame,
        series: str = "delivery",
    ) -> None:
        """Apply complete installments and dated statements exactly once per delivery number within a ``series``."""
        label = f"{series}-{delivery}"
        if self._changes.has(label):
            return
        activity = self._activity.append(
            scoring.aggregate_monthly_activity(installments, statements, self._rules),
            label,
        )
        increments, previous_scores = run_concurrently(
            activity.sparkSession,
            lambda: self._increments(activity, label),
            lambda: self._scores.read(before=label, like=activity),
        )
        rescored = self._scores.upsert(
            self._rescore(increments, previous_scores), label
        )
        changed = rescored.filter(
            ~F.col("sum_points").eqNullSafe(F.col("previous_points"))
        )
        self._changes.append(changed.withColumn("delivery", F.lit(delivery)), label)

    def scorecard(self) -> DataFrame:
        """Return the scorecard for all deliveries applied so far."""
        return scoring.points_from_counters(
            self._scores.read(), ["customer_id"], self._rules
        )

    def changes(self) -> DataFrame:
        """Return the newly scored customers and those whose total changed, for each ``delivery``."""
        return self._changes.read()

    def _increments(self, activity: DataFrame, label: str) -> DataFrame:
        """Compute the increments to ``COUNTERS`` for each customer-month in a delivery."""
        prior_activity = (
            self._activity.earlier_rows(label, activity)
            .groupBy(*CUSTOMER_MONTH)
            .agg(
                F.min("funding_needed").alias("earlier_need"),
                F.max(BALANCE).alias("earlier_balance"),
            )
        )
        funded_before = scoring.is_funded(
            F.col("earlier_need"), F.col("earlier_balance")
        )
        funded_after = scoring.is_funded(
            F.least("earlier_need", "funding_needed"),
            F.greatest("earlier_balance", BALANCE),
        )
        deltas = activity.join(prior_activity, list(CUSTOMER_MONTH), "left").withColumn(
            "funded", funded_after - funded_before
        )
        return deltas.filter(F.col("installment_count") + F.col("funded") > 0).select(
            "customer_id", *COUNTERS
        )

    def _rescore(self, increments: DataFrame, previous_scores: DataFrame) -> DataFrame:
        counters = (
            increments.unionByName(previous_scores, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                *(zero_if_null(F.sum(name)).alias(name) for name in COUNTERS),
                F.max("sum_points").alias("previous_points"),
                F.bool_or(F.col("sum_points").isNull()).alias("touched"),
            )
        )
        return counters.filter("touched").withColumn(
            "sum_points", scoring.total_points(self._rules)
        )


def refresh_scores(
    installments: DataFrame,
    account_months: DataFrame,
    output: str,
    rules: Rules = AS_CODED,
    delivery: str = WHOLE_BOOK,
) -> DataFrame:
    """Apply a named delivery one receipt year at a time, skipping completed years, and return the change log."""
    scores = RunningScores(installments.sparkSession, output, rules)
    inputs = (
        installments.select("customer_id", *cleaning.PAYMENT_COLUMNS, "received_at"),
        account_months.select("customer_id", BALANCE, "month", "received_at"),
    )
    for year, (payments, accounts) in iter_pending_years(output, delivery, *inputs):
        scores.apply(
            year,
            cleaning.complete_installments(payments),
            cleaning.dated_statements(accounts),
            delivery,
        )
    return scores.changes().withColumnRenamed("delivery", "delivery_year")
