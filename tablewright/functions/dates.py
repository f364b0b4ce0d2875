"""Date parsing and interval expressions."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.text import full_match

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = _DAY = "[0-9]{1,2}"
_DASH_DATE_PATTERN = f"{_YEAR}-{_MONTH}-{_DAY}"
_SLASH_DATE_PATTERN = f"({_MONTH})/({_DAY})/({_YEAR})"


def normalize_date(text: ColumnOrName) -> Column:
    """Parse ``M/D/YYYY`` or ``YYYY-M-D`` text as a date; return null for other formats and invalid dates.

    The format is validated first because a plain cast also accepts a bare year, whitespace and a time of day.
    """
    slash_date = F.when(
        full_match(text, _SLASH_DATE_PATTERN),
        F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2"),
    )
    dash_date = F.when(full_match(text, _DASH_DATE_PATTERN), as_column(text))
    return (
        F.when(as_column(text).contains("/"), slash_date)
        .otherwise(dash_date)
        .try_cast("date")
    )


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval, for comparison with the difference of two timestamps."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))
