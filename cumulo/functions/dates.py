"""Date expressions over release-date strings and event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release date is YYYY, YYYY-MM or YYYY-MM-DD in ASCII digits.
RELEASE_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?\z"
YEAR_PATTERN = r"^[0-9]{4}\z"


def release_year_text(release_date: Column) -> Column:
    """First four characters of the release date, as text."""
    return F.substring(release_date, 1, 4)


def release_year(release_date: Column) -> Column:
    """Release year as an int; NULL when the first four characters are not all digits or are 0000."""
    text = release_year_text(release_date)
    return F.when(text.rlike(YEAR_PATTERN) & (text != "0000"), text.cast("int"))


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def release_date_well_formed(release_date: Column) -> Column:
    """True for YYYY, YYYY-MM or YYYY-MM-DD with a real month and a day that exists."""
    shape = F.coalesce(release_date.rlike(RELEASE_DATE_PATTERN), F.lit(False))
    year = F.substring(release_date, 1, 4).cast("int")
    month = F.substring(release_date, 6, 2).cast("int")
    day = F.substring(release_date, 9, 2).cast("int")
    length = F.length(release_date)
    month_ok = (length < 7) | month.between(1, 12)
    day_ok = (length < 10) | day.between(1, _days_in_month(year, month))
    return F.when(shape, month_ok & day_ok).otherwise(F.lit(False))


def event_day(ts: Column) -> Column:
    return F.to_date(ts)


def day_range_filter(ts: Column, first_day: str, last_day: str) -> Column:
    """``first_day <= date(ts) <= last_day`` written on the raw timestamp so it reaches the scan."""
    return (ts >= F.lit(first_day).cast("timestamp_ntz")) & (
        ts < F.date_add(F.lit(last_day).cast("date"), 1).cast("timestamp_ntz"))
