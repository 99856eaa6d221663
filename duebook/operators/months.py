"""Monthly window helpers. Inputs have one row per key and month, so the calendar bounds each window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.functions.dates import month_index, calendar_months_between


def ordered_window(key_col: str, month_col: str) -> WindowSpec:
    """Return a window partitioned by ``key_col`` and ordered by ``month_col`` ascending."""
    return Window.partitionBy(key_col).orderBy(month_col)


def cumulative_window(key_col: str, month_col: str) -> WindowSpec:
    """Return a window over each key's rows up to and including the current month."""
    return ordered_window(key_col, month_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def prior_months_window(key_col: str, month_col: str) -> WindowSpec:
    """Return a window over each key's rows before the current month."""
    return ordered_window(key_col, month_col).rowsBetween(Window.unboundedPreceding, -1)


def trailing_window(key_col: str, month_col: str, num_months: int) -> WindowSpec:
    """Return a window over each key's rows in the ``num_months`` calendar months before the current month."""
    return (
        Window.partitionBy(key_col)
        .orderBy(month_index(month_col))
        .rangeBetween(-num_months, -1)
    )


def next_month_value(value: Column | str, key_col: str, month_col: str) -> Column:
    """Return the value in the following calendar month, or null if that month has no row."""
    window = ordered_window(key_col, month_col)
    return F.when(
        calendar_months_between(F.lead(month_col).over(window), month_col) == 1,
        F.lead(value).over(window),
    )


def with_run_start(
    df: DataFrame, key_col: str, month_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Add ``run_start``, the first month of each run of consecutive months with unchanged ``tracked_cols``.

    Comparisons are null-safe, and a missing month ends a run.
    """
    window = ordered_window(key_col, month_col)
    continues_run = calendar_months_between(
        month_col, F.lag(month_col).over(window)
    ).eqNullSafe(1)
    for name in tracked_cols:
        continues_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    run_starts = df.withColumn("run_start", F.when(~continues_run, F.col(month_col)))
    return run_starts.withColumn(
        "run_start", F.max("run_start").over(cumulative_window(key_col, month_col))
    )
