"""Date, time and timestamp expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The feed's timestamp format, e.g. "Wed Jan 02 00:05:09 +0000 2013".
_CREATED_AT_PATTERN = (
    r"\A[A-Z][a-z]{2} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4}\z"
)


def parse_created_at(text: Column) -> Column:
    """Parse a feed timestamp as UTC, ignoring its weekday and offset.

    Returns null for other formats and for invalid dates or times.
    """
    utc_text = F.concat(F.substring(text, 5, 16), F.substring(text, -4, 4), F.lit(" Z"))
    parsed = F.try_to_timestamp(utc_text, F.lit("MMM dd HH:mm:ss yyyy X"))
    return F.when(text.rlike(_CREATED_AT_PATTERN), parsed)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def day_number(day: Column) -> Column:
    """Convert a ``yyyyMMdd`` string to days since the Unix epoch."""
    return F.unix_date(
        F.make_date(day.substr(1, 4), day.substr(5, 2), day.substr(7, 2))
    )


def day_from_number(epoch_days: Column) -> Column:
    """Convert days since the Unix epoch to a ``yyyyMMdd`` string."""
    return F.replace(
        F.date_from_unix_date(epoch_days.cast("int")).cast("string"), F.lit("-")
    )


def day_of(timestamp: Column) -> Column:
    """Return a timestamp's date as ``yyyyMMdd``."""
    return day_from_number(floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY))


def weekday(day: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(F.date_from_unix_date(day_number(day)))


def week_of(day: Column) -> Column:
    """Return the Monday of the week containing ``day``, as ``yyyyMMdd``."""
    return day_from_number(day_number(day) - weekday(day))


def truncate_to_period(timestamp: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its hour, day or other fixed-length period."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(period_seconds)))


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add seconds to a timestamp. Unlike a day interval, this ignores daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def to_hhmmss(timestamp: Column) -> Column:
    """Return a timestamp's time of day as an HHmmss integer."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    hours = F.floor(seconds / SECONDS_PER_HOUR)
    minutes = F.floor(seconds / 60) % 60
    return (hours * 10_000 + minutes * 100 + seconds % 60).cast("int")


def format_hhmmss(hhmmss: Column) -> Column:
    """Zero-pad an HHmmss integer to six digits. Negative or longer values are formatted as is."""
    text = hhmmss.cast("string")
    return F.when(hhmmss.between(0, 99_999), F.lpad(text, 6, "0")).otherwise(text)


def seconds_of_day(hhmmss: Column) -> Column:
    """Convert an HHmmss integer to seconds since midnight, or null if the time is invalid."""
    hours = F.floor(hhmmss / 10_000)
    minutes = F.floor(hhmmss / 100) % 100
    seconds = hhmmss % 100
    is_valid = (hhmmss >= 0) & (hours < 24) & (minutes < 60) & (seconds < 60)
    return F.when(is_valid, hours * SECONDS_PER_HOUR + minutes * 60 + seconds)


def moment(day: Column, hhmmss: Column) -> Column:
    """Convert a day and an HHmmss integer to epoch seconds, or null if the time is invalid."""
    return day_number(day).cast("long") * SECONDS_PER_DAY + seconds_of_day(hhmmss)
