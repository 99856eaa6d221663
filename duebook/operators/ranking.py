"""Ranking and preview operators that avoid shuffling an entire table into a single partition."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows in the given order, with a 1-based row number in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_rank(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a rank column equal to 1 plus the number of rows with a higher ``score_col``.

    Only the score histogram is sorted in a single task, so ``score_col`` must have low cardinality: whole points,
    or a rounded number within a fixed range.
    """
    preceding = Window.orderBy(F.desc(score_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding), F.lit(0)) + 1
    ranks = df.groupBy(score_col).count().select(score_col, rank.alias(rank_col))
    return df.join(ranks, score_col, "left").select(*df.columns, rank_col)


def head_and_tail(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the rows with the ``count`` lowest and highest keys.

    Rows that share a key are assumed to be identical and are deduplicated.
    """

    def select_head_tail_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = []
        for batch in batches:
            sorted_keys = pa.concat_arrays([*candidates, batch[key]]).unique().sort()
            candidates = [sorted_keys[:count], sorted_keys[-count:]]
        yield from (pa.record_batch({key: values}) for values in candidates)

    keys = (
        df.select(key)
        .mapInArrow(select_head_tail_keys, df.select(key).schema)
        .distinct()
    )
    head = top_rows(keys, count, key).withColumn("side", F.lit("head"))
    tail = top_rows(keys.orderBy(F.desc(key)).limit(count), count, key).withColumn(
        "side", F.lit("tail")
    )
    return (
        df.join(F.broadcast(head.union(tail)), key)
        .select("side", "place", *df.columns)
        .distinct()
    )
