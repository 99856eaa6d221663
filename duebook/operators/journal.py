"""Journal entries that record the changes to installments at each monthly close.

Any number of months is closed in one pass. A record's changes become *validity spans*: ranges of close months in
which it applies to a loan's due month. Both steps (per record, then per loan month) aggregate by month, so group
sizes are bounded by the calendar regardless of duplicate deliveries. Each step shuffles the data once.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import DUE, PAID
from duebook.functions.arithmetic import zero_if_null
from duebook.functions.dates import month_start, parse_month
from duebook.operators import skew
from duebook.operators.cleaning import PAYMENT_COLUMNS, complete_installments
from duebook.operators.corrections import is_known_change
from duebook.operators.relational import with_columns_once

SCHEMA = "close_month date, loan_id string, due_month date, entry string, due_change bigint, paid_change bigint"
_RECORD_KEY = ("record_id",)
_LOAN_MONTH = ("loan_id", "due_month")


@dataclass(frozen=True)
class ReceiptStats:
    """The latest month in which a row was received, and the partitions skewed by hot record and loan-month keys."""

    last_month: datetime.date | None
    crowded_by_record: list[int]
    crowded_by_loan_month: list[int]


def collect_receipt_stats(
    installments: DataFrame, corrections: DataFrame
) -> ReceiptStats:
    """Compute the statistics needed to plan a close, in one scan that collects two counts per shuffle partition."""
    spark = installments.sparkSession
    received_month = month_start(F.col("received_at").cast("date")).alias("month")
    columns = (
        "record_id",
        "loan_id",
        parse_month("due_date").alias("due_month"),
        received_month,
    )
    partitions = F.array(
        skew.shuffle_partition_id(spark, _RECORD_KEY),
        skew.shuffle_partition_id(spark, _LOAN_MONTH),
    )
    counts = (
        installments.select(*columns)
        .union(corrections.select(*columns))
        .select("month", F.posexplode(partitions).alias("step", "partition"))
        .groupBy("step", "partition")
        .agg(F.count("*").alias("size"), F.max("month").alias("month"))
        .collect()
    )
    partition_sizes = (
        {row.partition: row.size for row in counts if row.step == step}
        for step in range(2)
    )
    last_month = max((row.month for row in counts if row.month), default=None)
    return ReceiptStats(
        last_month,
        *(
            skew.find_skewed_partitions(spark, step_sizes)
            for step_sizes in partition_sizes
        ),
    )


def entries(
    installments: DataFrame,
    corrections: DataFrame,
    posted_entries: DataFrame,
    last_closed_month: datetime.date | None,
    stats: ReceiptStats | None = None,
) -> DataFrame:
    """Build journal entries for each close after ``last_closed_month``, up to which ``posted_entries`` is final.

    The first open month starts from the posted balances, so a late-arriving row with a receipt time in a closed
    month is posted to the first open month instead of being lost. ``stats`` is computed if not provided; it affects
    only the query plan, never the result.
    """
    first_open_month = F.add_months(
        F.lit(last_closed_month and last_closed_month.isoformat()).cast("date"), 1
    )
    spans = _build_validity_spans(
        installments,
        corrections,
        first_open_month,
        stats or collect_receipt_stats(installments, corrections),
    )
    if last_closed_month:
        spans = spans.unionByName(_balances(posted_entries, first_open_month))
    grouped = _collect_spans_per_loan_month(spans)
    closes = grouped.withColumn(
        "close_month",
        F.explode(F.array_compact(F.array_union("spans.since", "spans.until"))),
    )
    close_month = F.col("close_month")
    snapshots = with_columns_once(
        closes,
        old=_record_as_of(F.add_months(close_month, -1)),
        new=_record_as_of(close_month),
    )
    due_change, paid_change = (
        zero_if_null(f"new.{name}") - zero_if_null(f"old.{name}")
        for name in (DUE, PAID)
    )
    entry_type = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "added")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "removed")
        .when((due_change != 0) | (paid_change != 0), "restated")
    )
    changes = snapshots.filter(
        entry_type.isNotNull()
        & (first_open_month.isNull() | (close_month >= first_open_month))
    )
    return changes.select(
        close_month,
        *_LOAN_MONTH,
        entry_type.alias("entry"),
        due_change.alias("due_change"),
        paid_change.alias("paid_change"),
    )


def _build_validity_spans(
    installments: DataFrame,
    corrections: DataFrame,
    first_open_month: Column,
    stats: ReceiptStats,
) -> DataFrame:
    """Return the latest record per loan month and validity span ``[since, until)``."""
    payload = F.struct("loan_id", *PAYMENT_COLUMNS)
    valid_from = F.greatest(
        month_start(F.col("received_at").cast("date")), first_open_month
    ).alias("since")

    def select_states(
        df: DataFrame, correction_id: Column, record: Column
    ) -> DataFrame:
        state = F.struct(correction_id.alias("id"), record.alias("record"))
        return df.select("record_id", valid_from, state.alias("state"))

    # A null id sorts first, so any correction takes precedence over the original installment.
    originals = select_states(installments, F.lit(None).cast("long"), payload)
    changes = select_states(
        corrections.filter(is_known_change()),
        F.col("correction_id"),
        F.when(F.col("change_type") == "upsert", payload),
    )
    monthly = skew.aggregate_with_skew_handling(
        originals.union(changes),
        _RECORD_KEY,
        _latest_state_per_month,
        stats.crowded_by_record,
    )
    window = Window.partitionBy("record_id").orderBy("since")
    versions = monthly.withColumns(
        {"state": F.max("state").over(window), "until": F.lead("since").over(window)}
    )
    records = complete_installments(
        versions.select("record_id", "since", "until", "state.record.*")
    )
    spans = records.select(*_LOAN_MONTH, "since", "until", "record_id", DUE, PAID)
    return skew.aggregate_with_skew_handling(
        spans, _LOAN_MONTH, _latest_record_per_span, stats.crowded_by_loan_month
    )


def _latest_state_per_month(states: DataFrame) -> DataFrame:
    return states.groupBy("record_id", "since").agg(F.max("state").alias("state"))


def _latest_record_per_span(spans: DataFrame) -> DataFrame:
    keys = (*_LOAN_MONTH, "since", "until")
    latest_record = F.max_by(F.struct("record_id", DUE, PAID), "record_id")
    return (
        spans.groupBy(*keys)
        .agg(latest_record.alias("newest"))
        .select(*keys, "newest.*")
    )


def _collect_spans_per_loan_month(spans: DataFrame) -> DataFrame:
    """Return one row per loan month, with its validity spans collected into a ``spans`` array.

    A window can reuse the input's sort order, whereas a grouped ``collect_list`` would add two more sorts.
    """
    window = Window.partitionBy(*_LOAN_MONTH).orderBy("since", "until")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_array = F.collect_list(
        F.struct("record_id", DUE, PAID, "since", "until")
    ).over(unbounded_window)
    ranked = spans.select(
        *_LOAN_MONTH,
        span_array.alias("spans"),
        F.row_number().over(window).alias("place"),
    )
    return ranked.filter(F.col("place") == 1).drop("place")


def _balances(posted_entries: DataFrame, first_open_month: Column) -> DataFrame:
    """Return the posted balances as validity spans that cover the last closed month."""
    is_active = F.count_if(F.col("entry") == "added") > F.count_if(
        F.col("entry") == "removed"
    )
    totals = posted_entries.groupBy(*_LOAN_MONTH).agg(
        F.sum("due_change").alias(DUE),
        F.sum("paid_change").alias(PAID),
        is_active.alias("held"),
    )
    span = {
        "record_id": F.lit(0).cast("long"),
        "since": F.add_months(first_open_month, -1),
        "until": first_open_month,
    }
    return totals.filter("held").drop("held").withColumns(span)


def _record_as_of(close_month: Column) -> Column:
    def covers_month(span: Column) -> Column:
        return (span["since"] <= close_month) & (
            span["until"].isNull() | (close_month < span["until"])
        )

    return F.array_max(F.filter("spans", covers_month))
