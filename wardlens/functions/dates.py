"""Date parsing and conversion for hospital records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches month/day/year with a four-digit year, allowing leading whitespace and trailing text.
# The date is optional so that the pattern consumes the whole string even if it is unparseable.
_DATE_PATTERN = r"(?s)^(?:\s*(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})(?!\d))?.*"


def parse_date(text: Column) -> Column:
    """The date in text such as ``1/5/2022`` or ``01/05/2022 10:30``; null if there is none.

    Going through the ISO form keeps the result independent of the session's parser policy.
    """
    return F.regexp_replace(text, _DATE_PATTERN, "$3-$1-$2").try_cast("date")


def start_of_day(day: Column) -> Column:
    """Convert a date to a midnight timestamp without a time zone."""
    return day.cast("timestamp_ntz")
