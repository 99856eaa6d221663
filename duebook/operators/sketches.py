"""Approximate aggregations that use fixed-size sketches to avoid shuffling every customer or value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.domain import BALANCE, SPEND
from duebook.functions.arrays import explode_records
from duebook.functions.dates import month_index
from duebook.functions.loans import is_late, reporting_category


def late_payer_sketches(installments: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of late payers per category and due month.

    The standard error is about ``1.04 / sqrt(2 ** precision)``. The default gives 0.8% with a 16 KB sketch.
    """
    return (
        installments.filter(is_late())
        .groupBy(reporting_category().alias("category"), "due_month")
        .agg(F.hll_sketch_agg("customer_id", precision).alias("sketch"))
    )


def late_payer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct late payers per category by month and trailing year. Accepts sketches from multiple loads."""
    merged = sketches.groupBy("category", "due_month").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    trailing_year_window = (
        Window.partitionBy("category")
        .orderBy(month_index("due_month"))
        .rangeBetween(-11, 0)
    )
    return merged.select(
        "category",
        "due_month",
        F.hll_sketch_estimate("sketch").alias("month_customers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_year_window)
        ).alias("year_customers"),
    )


def monthly_quantiles(
    statements: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate monthly balance and spend quantiles, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    measures = explode_records(
        {
            "measure": name,
            "value_count": F.count(name),
            "quantiles": F.percentile_approx(name, probabilities, accuracy),
        }
        for name in (BALANCE, SPEND)
    )
    quantiles = (
        F.col("quantiles")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    months = statements.groupBy("month").agg(measures).filter(F.col("value_count") > 0)
    return months.select("measure", "month", "value_count", *quantiles)


def heavy_hitters(
    df: DataFrame, key: str, share: float = 0.005, num_buckets: int = 64
) -> DataFrame:
    """Find the keys that account for at least ``share`` of all rows.

    Input partitions are grouped into ``num_buckets`` buckets so that no single task merges all their frequent-items
    sketches. A global heavy hitter is also a heavy hitter in at least one bucket, so it is among that bucket's top
    ``2 / share`` candidates. A second scan counts only the candidates, so shuffle and broadcast sizes do not grow
    with key cardinality.
    """
    top_k = math.ceil(2 / share)
    top_keys = F.expr(f"approx_top_k(`{key}`, {top_k}, {8 * top_k})")["item"]
    by_bucket = df.select(
        key, (F.spark_partition_id() % num_buckets).alias("lane")
    ).groupBy("lane")
    candidates = (
        by_bucket.agg(top_keys.alias("leaders"))
        .select(F.explode("leaders").alias("candidate"))
        .distinct()
    )
    joined = df.join(F.broadcast(candidates), F.col(key) == F.col("candidate"), "left")
    return (
        joined.groupBy("candidate")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy()))
        .filter(
            F.col("candidate").isNotNull()
            & (F.col("count") / F.col("total_rows") >= share)
        )
        .toDF(key, "estimated_rows", "total_rows")
    )
