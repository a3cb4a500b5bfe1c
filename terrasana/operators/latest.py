"""Pick one row per key by an ordering, as an aggregation.

``max_by``/``min_by`` are aggregate functions with a map-side partial step, so
a key holding a third of all rows is reduced inside every map task before the
shuffle; a window with ``row_number`` would send all of that key's rows to one
task instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]):
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str] | None = None,
                   first_of: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the values of the row that is greatest on ``order``.

    ``order`` columns are compared left to right (e.g. fetched_at, then
    fetch_id). Rows where an order column is null still count; ties on the
    whole order are broken arbitrarily, so callers pass a unique last column.
    ``first_of`` columns are additionally reported as their minimum over the
    key, under ``first_<name>``.
    """
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    ordered = list(dict.fromkeys(list(order) + list(values)))
    picked = F.max_by(F.struct(*[F.col(c) for c in ordered]), _order_struct(order))
    aggs = [picked.alias("_picked")] + [F.min(c).alias(f"first_{c}") for c in first_of]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_picked")[c].alias(c) for c in values],
                      *[f"first_{c}" for c in first_of])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     values: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the values of the row that is least on ``order``."""
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    ordered = list(dict.fromkeys(list(order) + list(values)))
    picked = F.min_by(F.struct(*[F.col(c) for c in ordered]), _order_struct(order))
    out = df.groupBy(*keys).agg(picked.alias("_picked"))
    return out.select(*keys, *[F.col("_picked")[c].alias(c) for c in values])
