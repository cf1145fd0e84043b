"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIMESTAMP = rf"{_ISO_DATE}[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"

# (regex, Spark datetime pattern) pairs for dates with a month name.
_TEXT_DATE_FORMATS = (
    (rf"[A-Za-z]{{3}} \d\d?, {_YEAR}", "MMM d, yyyy"),
    (rf"[A-Za-z]+ \d\d?, {_YEAR}", "MMMM d, yyyy"),
    (rf"\d\d? [A-Za-z]+ {_YEAR}", "d MMMM yyyy"),
)


def date_prefix(text: Column) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, ignoring the rest; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE}"), F.substring(text, 1, 10).try_cast("date")
    )


def parse_timestamp_utc(text: Column) -> Column:
    """Parse common web date formats into a timestamp; null for other input, such as `now`.

    Accepts ISO 8601 with or without time and offset, `March 5, 2025`, `Mar 5, 2025` and
    `5 March 2025`. The time defaults to midnight and the offset to UTC.
    """

    def fully_matches(regex: str) -> Column:
        return text.rlike(rf"\A{regex}\z")

    # Spark only parses an offset if the time includes seconds.
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    parsed = (
        F.when(
            fully_matches(_ISO_TIMESTAMP + _ISO_ZONE),
            with_seconds.try_cast("timestamp"),
        )
        .when(
            fully_matches(_ISO_TIMESTAMP),
            F.concat(with_seconds, F.lit("Z")).try_cast("timestamp"),
        )
        .when(
            fully_matches(_ISO_DATE),
            F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp"),
        )
    )
    utc_text = F.concat(text, F.lit(" Z"))
    for regex, fmt in _TEXT_DATE_FORMATS:
        parsed = parsed.when(
            fully_matches(regex), F.try_to_timestamp(utc_text, F.lit(f"{fmt} X"))
        )
    return parsed


def floor_divide(value: Column, divisor: int) -> Column:
    """Compute `value // divisor` for bigints, without rounding errors at multiples of `divisor`."""
    return F.rint((value - F.pmod(value, divisor)) / divisor).cast("bigint")


def period_number(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(timestamp), period_seconds * MICROS_PER_SECOND)


def utc_date(timestamp: Column) -> Column:
    """Return the calendar date of the timestamp in UTC."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def format_date(day: Column) -> Column:
    """Format the date as a yyyy-MM-dd string."""
    return day.cast("string")


def weekday_name(day: Column) -> Column:
    """Return the full English name of the date's weekday."""
    return F.lit(list(WEEKDAYS))[F.weekday(day)]


def in_year(day: Column, year: int) -> Column:
    """Check whether the date is in `year`, using a range to allow Parquet predicate pushdown."""
    return day.between(date(year, 1, 1), date(year, 12, 31))


def before_year(day: Column, year: int) -> Column:
    """Check whether the date is before `year`, using a range to allow predicate pushdown."""
    return day < date(year, 1, 1)
