"""Date expressions for the metric windows.

Every boundary is a column expression of the as-of date, so one plan serves
RFQs with different as-of dates. Calendar arithmetic uses ``add_months``,
which clamps to the end of a shorter month (31 March minus one month is the
last day of February, 29 February minus twelve months is 28 February).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FAR_FUTURE = "9999-12-31"


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def week_ago(as_of: Column) -> Column:
    return F.date_sub(as_of, 7)


def month_ago(as_of: Column) -> Column:
    return F.add_months(as_of, -1)


def year_ago(as_of: Column) -> Column:
    return F.add_months(as_of, -12)


def days_365_ago(as_of: Column) -> Column:
    return F.date_sub(as_of, 365)


def month_start(as_of: Column) -> Column:
    return F.trunc(as_of, "month")


def year_start(as_of: Column) -> Column:
    return F.trunc(as_of, "year")


def far_future() -> Column:
    return F.lit(FAR_FUTURE).cast("date")


def lookback_columns(as_of: Column) -> list[Column]:
    """All window boundaries of one as-of date, as named columns."""
    return [
        week_ago(as_of).alias("weekAgo"),
        month_ago(as_of).alias("monthAgo"),
        year_ago(as_of).alias("yearAgo"),
        days_365_ago(as_of).alias("days365Ago"),
        month_start(as_of).alias("monthStart"),
        year_start(as_of).alias("yearStart"),
    ]
