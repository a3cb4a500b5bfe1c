"""Reductions over array payloads, evaluated inside each row.

The daily series and climate responses arrive as arrays inside one row per
response. Reducing them with higher-order functions keeps the work map-side:
no explode, no shuffle of day rows, and only one small row per response goes on
to the next stage.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def sum_count(values) -> Column:
    """struct(s, n): sum and count of the non-null elements, left to right."""
    init = F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("bigint").alias("n"))

    def step(acc, x):
        return F.when(x.isNull(), acc).otherwise(
            F.struct((acc["s"] + x).alias("s"), (acc["n"] + 1).alias("n"))
        )

    return F.aggregate(_c(values), init, step)


def mean_of(values) -> Column:
    """Mean of the non-null elements; null when there are none."""
    sc = sum_count(values)
    return F.try_divide(sc["s"], sc["n"].cast("double"))


def head(values, length) -> Column:
    """The first ``length`` elements (fewer when the array is shorter)."""
    return F.slice(_c(values), 1, _c(length))
