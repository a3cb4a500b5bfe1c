"""Clock and date helpers for the daily series' ``yyyy-MM-ddTHH:mm`` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local date-time layout of sunrise and sunset in the daily series.
CLOCK_PATTERN = "yyyy-MM-dd'T'HH:mm"
# The trailing HH:mm of a clock string, hours 00-23 and minutes 00-59.
VALID_CLOCK_TAIL = r"([01][0-9]|2[0-3]):[0-5][0-9]$"
_ANY_CLOCK_TAIL = r"([0-9]{2}):([0-9]{2})$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def local_datetime(col, pattern: str = CLOCK_PATTERN) -> Column:
    """Parse a local date-time string; unreadable text gives null."""
    return F.try_to_timestamp(_c(col), F.lit(pattern)).cast("timestamp_ntz")


def clock_minutes(col) -> Column:
    """Minutes since midnight from the trailing ``HH:mm``; null if there is none.

    One pattern match checks the tail; hours and minutes are then cut at fixed
    positions from the end, which costs far less per element than extracting
    each with a pattern.
    """
    s = _c(col)
    h = F.substring(s, -5, 2)
    m = F.substring(s, -2, 2)
    return F.when(s.rlike(_ANY_CLOCK_TAIL), h.cast("int") * 60 + m.cast("int"))


def one_digit_hour_minutes(col) -> Column:
    """Minutes read the way the original loader read sunrise.

    It took only the character fourth from the end as the hour, so 10:15 reads
    as 0:15. Kept to reproduce the published daylight figures beside the
    correct ones.
    """
    s = _c(col)
    h = F.substring(s, -4, 1)
    m = F.substring(s, -2, 2)
    return h.try_cast("int") * 60 + m.try_cast("int")


def two_digit_hour_minutes(col) -> Column:
    """Minutes from characters fifth and fourth from the end, and the last two."""
    s = _c(col)
    h = F.substring(s, -5, 2)
    m = F.substring(s, -2, 2)
    return h.try_cast("int") * 60 + m.try_cast("int")
