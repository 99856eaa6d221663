"""Day-first date parsing and calendar month arithmetic."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
DAY_FIRST_FORMAT = "dd-MM-yyyy"


def parse_day_first(text: Column | str) -> Column:
    """Parse a ``d-M-yyyy`` string with optional zero padding; return null for other formats or invalid dates.

    Reordering the parts and casting is faster than a datetime pattern, and it depends on neither the
    session's time zone nor its parser policy.
    """
    day = F.substring_index(text, "-", 1)
    month = F.substring_index(F.substring_index(text, "-", 2), "-", -1)
    year = F.substring_index(text, "-", -1)
    return F.when(
        F.rlike(text, F.lit(DAY_FIRST_PATTERN)),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month, which is how all outputs represent a month."""
    return F.trunc(date, "month")


def parse_month(text: Column | str) -> Column:
    """Parse a day-first date string and truncate it to the month."""
    return month_start(parse_day_first(text))


def month_index(date: Column | str) -> Column:
    """Return a sequential month index, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def day_in_month(month: Column | str, day: Column) -> Column:
    """Return the date of ``day`` in ``month``, capped at the last day of the month."""
    return F.least(F.date_add(month_start(month), day - 1), F.last_day(month))


def customer_month_key(customer_id: Column | str, date: Column | str) -> Column:
    """Build the ``id/MMyyyy`` label. It is for display only; joins use the two typed columns."""
    return F.concat(customer_id, F.lit("/"), F.date_format(date, "MMyyyy"))


def is_date_in(column: str, dates: Iterable[datetime.date]) -> Column:
    """Check whether a date is in ``dates``. They are passed as strings, since PySpark rejects years before 1000."""
    return F.col(column).isin([F.lit(date.isoformat()).cast("date") for date in dates])


def year_start_timestamp(year: int) -> Column:
    """Return midnight on January 1 as a ``timestamp_ntz``, for comparison with ``received_at``."""
    return F.make_date(F.lit(year), F.lit(1), F.lit(1)).cast("timestamp_ntz")
