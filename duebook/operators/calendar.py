"""The reporting calendar. Four-digit years limit it to under 120,000 months, small enough to broadcast."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import parse_month


def build_month_calendar(
    spark: SparkSession, years: int, end_year: int | None = None
) -> DataFrame:
    """Return one row per month for ``years`` full years ending in December of ``end_year`` (default: last year)."""
    if years < 1:
        raise ValueError(f"A calendar needs at least one year, not {years}")
    final_year = datetime.date.today().year - 1 if end_year is None else end_year
    first_month = datetime.date(final_year - years + 1, 1, 1)
    offsets = spark.range(0, years * 12, numPartitions=1)
    return offsets.select(
        F.add_months(F.lit(first_month), F.col("id").cast("int")).alias("month")
    )


def get_reporting_months(raw_calendar: DataFrame) -> DataFrame:
    """Return the distinct valid months in a raw calendar."""
    return raw_calendar.select(parse_month("month").alias("month")).dropna().distinct()


def filter_to_calendar(df: DataFrame, calendar: DataFrame, month_col: str) -> DataFrame:
    """Keep rows whose ``month_col`` value is in the calendar."""
    months = F.broadcast(calendar.select(F.col("month").alias(month_col)))
    return df.join(months, month_col, "left_semi").select(*df.columns)
