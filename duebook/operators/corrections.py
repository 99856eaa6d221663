"""Apply the corrections feed (upserts and deletes) to installment records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators import scoring
from duebook.operators.cleaning import (
    PAYMENT_COLUMNS,
    complete_installments,
    widen_amounts,
)
from duebook.operators.relational import get_latest_records, sums
from duebook.operators.rules import AS_CODED, Rules
from duebook.operators.scoring import COUNTERS

RECORD_COLUMNS = ("record_id", "customer_id", "loan_id", *PAYMENT_COLUMNS)


def is_known_change() -> Column:
    """Return whether ``change_type`` is exactly ``upsert`` or ``delete``; never null."""
    return F.coalesce(F.col("change_type").isin("upsert", "delete"), F.lit(False))


def deduplicate_records(raw_installments: DataFrame) -> DataFrame:
    """Select the correctable installment columns and deduplicate on ``record_id``."""
    return widen_amounts(raw_installments.select(*RECORD_COLUMNS)).dropDuplicates(
        ["record_id"]
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest upsert or delete per record by ``correction_id``, regardless of arrival order."""
    changes = corrections.filter(is_known_change()).select(
        *RECORD_COLUMNS,
        "correction_id",
        (F.col("change_type") == "delete").alias("deleted")
    )
    return get_latest_records(widen_amounts(changes), ["record_id"], "correction_id")


def compute_score_changes(
    raw_installments: DataFrame,
    corrections: DataFrame,
    statements: DataFrame,
    rules: Rules = AS_CODED,
) -> DataFrame:
    """Return customers whose total points change after corrections. A customer with no records scores 0.

    Each record is tagged with its scenarios (before, after or both), so that both are scored in one pass.
    """
    rules.require_additive()
    before = F.lit([False])
    after = F.lit([True])
    both = F.lit([False, True])
    latest_corrections = get_latest_corrections(corrections)
    originals = (
        deduplicate_records(raw_installments)
        .join(
            latest_corrections.select("record_id", "correction_id"), "record_id", "left"
        )
        .select(
            *RECORD_COLUMNS,
            F.when(F.col("correction_id").isNull(), both)
            .otherwise(before)
            .alias("sides")
        )
    )
    upserts = latest_corrections.filter(~F.col("deleted")).select(
        *RECORD_COLUMNS, after.alias("sides")
    )
    records = complete_installments(originals.union(upserts)).withColumn(
        "corrected", F.explode("sides")
    )
    balances = statements.withColumn("corrected", F.explode(both))
    points = scoring.total_points(rules)
    return (
        scoring.build_monthly_facts(records, balances, rules, scenario=["corrected"])
        .groupBy("customer_id", "corrected")
        .agg(*sums(*COUNTERS))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(F.col("corrected"), 0).otherwise(points)).alias(
                "points_before"
            ),
            F.sum(F.when(F.col("corrected"), points).otherwise(0)).alias(
                "points_after"
            ),
        )
        .filter(F.col("points_before") != F.col("points_after"))
    )
