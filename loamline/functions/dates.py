"""Column expressions for parsing and formatting the dates entered by field crews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def parse_date(text: Column) -> Column:
    """Parse a month/day/year string such as ``7/9/2024`` to a midnight timestamp, or null."""
    month, day, year = (
        F.regexp_extract(text, _MONTH_DAY_YEAR_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)


def format_date(timestamp: Column) -> Column:
    """Format the timestamp's date as a month/day/year string that ``parse_date`` accepts."""
    return F.date_format(timestamp.cast("date"), "M/d/yyyy")


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the date of a timezone-naive timestamp."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))
