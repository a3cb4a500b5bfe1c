"""Min-max scaling of columns across all rows of a (small, grouped) result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_max_scale(df: DataFrame, cols: Sequence[str], scale: float = 1.0,
                  suffix: str = "") -> DataFrame:
    """Replace (or add, with ``suffix``) ``(x - min) / (max - min) * scale``.

    min and max are taken over the non-null values of each column. They are
    computed as scalar subqueries: Spark runs one global aggregate (with
    partial aggregation in every task) and substitutes the two numbers into
    the projection, so no data moves to a single task and no join is needed.
    A column whose min equals max scales to null.
    """
    stats = df.select(*[F.min(c).alias(f"min_{c}") for c in cols],
                      *[F.max(c).alias(f"max_{c}") for c in cols])
    out = df
    for c in cols:
        lo = stats.select(f"min_{c}").scalar()
        hi = stats.select(f"max_{c}").scalar()
        scaled = F.try_divide(F.col(c) - lo, hi - lo) * F.lit(float(scale))
        scaled = F.when(hi != lo, scaled)
        out = out.withColumn(f"{c}{suffix}", scaled)
    return out
