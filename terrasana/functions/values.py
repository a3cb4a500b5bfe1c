"""Scalar value helpers: text to numbers, rounding, unit conversion, points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written out in text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number written out in text.
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col) -> Column:
    """Trimmed text read as a double; null, empty or non-numeric text gives null.

    Words such as ``NaN`` or ``Infinity`` are not numbers here.
    """
    s = F.trim(_c(col))
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def parse_whole(col) -> Column:
    """Trimmed text read as a whole number (bigint); anything else gives null."""
    s = F.trim(_c(col))
    return F.when(s.rlike(WHOLE_TEXT), s.try_cast("bigint"))


def point_lat(geolocation) -> Column:
    """Latitude of a ``[lon, lat]`` point; null when fewer than two numbers."""
    coords = _c(geolocation).getField("coordinates")
    return F.when(F.size(coords) >= 2, F.get(coords, 1))


def point_lon(geolocation) -> Column:
    """Longitude of a ``[lon, lat]`` point; null when fewer than two numbers."""
    coords = _c(geolocation).getField("coordinates")
    return F.when(F.size(coords) >= 2, F.get(coords, 0))


def round_half_even(col, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even.

    The value is first taken to 10 decimals, so one within 5e-11 of a tie
    rounds as the tie. A mean's last binary digit depends on the order in which
    partial sums are merged, which changes with the partitioning; without this
    step a tie such as 8.935 could round either way from one run to the next.
    Values a decimal cannot hold (NaN, infinities, beyond 1e28) are rounded
    as doubles.
    """
    c = _c(col)
    return F.coalesce(F.bround(c.try_cast("decimal(38,10)"), digits).cast("double"), F.bround(c, digits))


def kelvin_to_fahrenheit(col) -> Column:
    """Kelvin to Fahrenheit, in the order k * 1.8 - 459.67."""
    return _c(col) * F.lit(1.8) - F.lit(459.67)


def text_decimals(col, digits: int = 3) -> Column:
    """A number as text with exactly ``digits`` digits after the point.

    The value is rounded by ``round_half_even`` first, so a computed value
    that lies a few ulps off a decimal tie (0.18749999999999997 for 0.1875)
    prints as the tie rounds, not as the noise falls.
    """
    c = _c(col)
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f", round_half_even(c, digits)))


def is_json(col) -> Column:
    """Whether text is one complete JSON value with nothing but white space around it; null counts as none.

    Spark's parser ignores what follows a value. Inside an object or a list such text is an error, and no text is
    well-formed in both unless it is a single value.
    """
    text = _c(col)
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    in_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return in_object.isNotNull() & in_list.isNotNull()
