"""Top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``, numbered from 1.

    ``row_number() <= k`` over a partitioned window is planned with a
    ``WindowGroupLimit`` on both sides of the shuffle: every map task keeps
    only its own first k rows per group, so a group holding a third of the
    input sends k rows per task, not its whole share, to the final window.
    ``order`` must make rows unique for the result to be deterministic.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))
