"""Reuse one shuffle for several operations on the same keys, without sending all rows of a hot key to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A partition is skewed if its row count exceeds this multiple of the mean partition size.
_SKEW_FACTOR = 2


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_partition_id(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Return the partition ID that a shuffle on ``keys`` assigns to each row."""
    return F.pmod(F.hash(*keys), _num_shuffle_partitions(spark))


def find_skewed_partitions(
    spark: SparkSession, row_counts: Mapping[int, int]
) -> list[int]:
    """Return the sorted IDs of skewed partitions, given the row count of each partition."""
    threshold = _SKEW_FACTOR * sum(row_counts.values()) / _num_shuffle_partitions(spark)
    return sorted(
        partition_id
        for partition_id, row_count in row_counts.items()
        if row_count > threshold
    )


def aggregate_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    skewed_partitions: Sequence[int],
) -> DataFrame:
    """Return ``aggregate_fn(df)`` partitioned by ``keys``, so later windows or aggregates on them need no shuffle.

    ``aggregate_fn`` must group by ``keys`` plus additional columns and be safe to reapply to its own output. Rows
    that hash to ``skewed_partitions`` are pre-aggregated with it, which reduces hot keys map-side. ``df`` is scanned
    twice only if there are skewed partitions.
    """
    if skewed_partitions:
        is_skewed = shuffle_partition_id(df.sparkSession, keys).isin(*skewed_partitions)
        df = df.filter(~is_skewed).unionByName(aggregate_fn(df.filter(is_skewed)))
    return aggregate_fn(df.repartition(*keys))
