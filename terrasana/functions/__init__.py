"""Column expressions: parsing, rounding, units, clocks and array reductions.

All helpers build JVM-side Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from terrasana.functions.values import (
    is_json,
    kelvin_to_fahrenheit,
    parse_decimal,
    parse_whole,
    point_lat,
    point_lon,
    round_half_even,
    text_decimals,
)
