"""Customer segmentation by repayment behaviour.

Uses k-means, initialized from the four rule-based groups a credit analyst would define: above or below average
on late payments, and above or below average on underpayments. Unlike random initialization, this is
deterministic and can only improve on the rule-based groups.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from duebook.domain import DUE, PAID
from duebook.functions.arithmetic import sum_columns
from duebook.functions.loans import is_late, is_missed, is_underpaid
from duebook.workspace import materialize

SHARES = ("missed_share", "late_share", "short_share", "over_share")
SEGMENTS = 4


def repayment_shares(installments: DataFrame, min_installments: int = 6) -> DataFrame:
    """Compute the fractions of each customer's installments that were missed, late, underpaid and overpaid."""
    conditions = (is_missed(), is_late(), is_underpaid(), F.col(PAID) > F.col(DUE))
    shares = (
        F.avg(condition.cast("int")).alias(name)
        for name, condition in zip(SHARES, conditions)
    )
    customers = installments.groupBy("customer_id").agg(
        *shares, F.count("*").alias("installments")
    )
    return customers.filter(F.col("installments") >= min_installments).drop(
        "installments"
    )


def segment_customers(
    shares: DataFrame, tolerance: float = 0.005, max_passes: int = 100
) -> DataFrame:
    """Add ``segment`` by running k-means until at most a ``tolerance`` fraction of customers would be reassigned.

    Each pass is one aggregation over the customers that returns at most sixteen rows. Raises ``RuntimeError`` if
    the segments have not converged after ``max_passes``.
    """
    customers = materialize(shares, "repayment-shares")
    mean_late, mean_short = customers.agg(
        F.avg("late_share"), F.avg("short_share")
    ).first()
    if mean_late is None:
        return customers.withColumn("segment", F.lit(0))
    segment = (F.col("late_share") > mean_late).cast("int") * 2 + (
        F.col("short_share") > mean_short
    ).cast("int")
    assignments = _aggregate_reassignments(customers, segment, segment)
    for _ in range(max_passes):
        new_segment = _nearest_centroid(_update_centroids(customers, assignments))
        assignments = _aggregate_reassignments(customers, segment, new_segment)
        if _has_converged(assignments, tolerance):
            return customers.withColumn("segment", segment)
        segment = new_segment
    raise RuntimeError(f"The segments have not settled after {max_passes} passes")


def _aggregate_reassignments(
    customers: DataFrame, old_segment: Column, new_segment: Column
) -> list[Row]:
    """Collect the customer count and summed shares for each (old segment, new segment) pair."""
    grouped = customers.groupBy(old_segment.alias("old"), new_segment.alias("new"))
    return grouped.agg(
        F.count("*").alias("customers"), F.array(*map(F.sum, SHARES)).alias("totals")
    ).collect()


def _has_converged(assignments: list[Row], tolerance: float) -> bool:
    """Return whether the reassigned fraction is within ``tolerance`` and no customer moves to an empty segment."""
    n_reassigned = sum(row.customers for row in assignments if row.old != row.new)
    non_empty = {row.old for row in assignments}
    return n_reassigned <= tolerance * sum(
        row.customers for row in assignments
    ) and all(row.new in non_empty for row in assignments)


def _update_centroids(
    customers: DataFrame, assignments: list[Row]
) -> list[list[float]]:
    """Recompute the centroids, reinitializing empty segments at the customer farthest from its nearest centroid."""
    centroids = {}
    for segment in {row.new for row in assignments}:
        segment_rows = sorted(row for row in assignments if row.new == segment)
        count = sum(row.customers for row in segment_rows)
        centroids[segment] = [
            sum(totals) / count for totals in zip(*(row.totals for row in segment_rows))
        ]
    for segment in sorted(set(range(SEGMENTS)) - set(centroids)):
        min_squared_distance = F.array_min(_squared_distances(list(centroids.values())))
        centroids[segment] = customers.agg(
            F.max(F.array(min_squared_distance, *SHARES))
        ).first()[0][1:]
    return [centroids[segment] for segment in range(SEGMENTS)]


def _squared_distances(centroids: list[list[float]]) -> Column:
    return F.array(
        *(
            sum_columns(
                (F.col(name) - coord) ** 2 for name, coord in zip(SHARES, centroid)
            )
            for centroid in centroids
        )
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
