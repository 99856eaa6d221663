"""Relational helpers that keep query plans efficient and partitions balanced under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in later filters or joins.

    Predicate pushdown copies a projected expression into every pushed filter, so a date would be parsed
    once for the filter and again for the result. A single-row generator blocks that pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(computed))).select(
        *dict.fromkeys([*rows.columns, *columns])
    )


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window: a hot key is reduced to one row per task before the shuffle,
    and unused columns are pruned. The trade-off is that each column is shuffled with its own copy of
    ``order_col``. Pass the required non-key columns as ``only`` to have them share a single copy.
    """
    if only:
        return (
            rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*only), order_col).alias("newest"))
            .select(*keys, "newest.*")
        )
    latest_values = [
        F.max_by(name, order_col).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table aggregated on the join keys.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle.
    An aggregate on the join keys would be fused into the join's stage and silently prevent the split, so
    its partitioning is hidden from the planner here.
    """
    return rows.join(
        with_columns_once(lookup, **{key: F.col(key) for key in keys}), list(keys), how
    )


def matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other`` (left semi join). Either side may be skewed."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]
