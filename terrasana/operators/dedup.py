"""Greedy deduplication on two keys at once, computed in parallel rounds.

The sequential rule walks rows in order and accepts a row when no earlier
accepted row shares its first key or its second key; rejected rows block
nothing. Deduplicating on one key and then on the other gives a different
(smaller) answer. The same result comes from rounds over the undecided rows:

* a row that is the first one left on both its keys is accepted, as every
  earlier row on them was rejected;
* a row with exactly one earlier row left on its keys is accepted if and only
  if that one is rejected. Such rows form chains. Each points to the row that
  decides it, and the pointers are doubled until they reach a row that starts a
  chain, so a chain of n rows takes about log2(n) steps instead of n rounds;
* a row that shares a key with a row accepted in the round is rejected.

Each round decides at least the first row left, so the loop ends.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasana.operators.topk import top_k_per_group


def _first_two(left: DataFrame, key: str) -> DataFrame:
    """The first and the second row of each key; equal if it has one row. Only two rows per key and task are shuffled."""
    return top_k_per_group(left.select(key, "at"), [key], [F.col("at")], 2).groupBy(key).agg(
        F.min("at").alias(f"{key}_first"), F.max("at").alias(f"{key}_second"))


def _follow_chains(links: DataFrame) -> DataFrame:
    """Let every row point to the start of its chain; ``odd`` says whether an odd number of steps leads there."""
    while True:
        ahead = links.select(F.col("at").alias("to"), F.col("to").alias("next"), F.col("odd").alias("next_odd"))
        moved = links.join(ahead, "to").select(
            "at", F.col("next").alias("to"), (F.col("odd") != F.col("next_odd")).alias("odd"), "free",
            (F.col("next") != F.col("to")).alias("moved")).checkpoint(eager=True)
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def greedy_two_key_dedup(df: DataFrame, order: str, key_a: Sequence[str], key_b: Sequence[str],
                         out_col: str = "accepted") -> DataFrame:
    """``df`` with ``out_col``: whether the sequential two-key rule accepts the row.

    ``order`` must be unique and not null. Null key values compare equal to each other.
    """
    left = df.select(F.col(order).alias("at"), F.struct(*key_a).alias("a"), F.struct(*key_b).alias("b")).checkpoint(eager=True)
    accepted = []
    while not left.isEmpty():
        placed = left.join(_first_two(left, "a"), "a").join(_first_two(left, "b"), "b")
        # The one earlier row on a key: none for its first row, unknown if there are more.
        free_a, free_b = F.col("at") == F.col("a_first"), F.col("at") == F.col("b_first")
        one_a, one_b = ~free_a & (F.col("at") == F.col("a_second")), ~free_b & (F.col("at") == F.col("b_second"))
        decided_by = (F.when(one_a & (free_b | (one_b & (F.col("a_first") == F.col("b_first")))), F.col("a_first"))
                      .when(one_b & free_a, F.col("b_first")))
        links = placed.select("at", F.coalesce(decided_by, "at").alias("to"), decided_by.isNotNull().alias("odd"),
                              (free_a & free_b).alias("free"))
        links = _follow_chains(links.checkpoint(eager=True))
        # Chains that start with an accepted row are decided; the others wait for their first row.
        starts = links.where("free").select(F.col("at").alias("to"))
        decided = links.join(starts, "to").select("at", (~F.col("odd")).alias("_accepted")).checkpoint(eager=True)
        winners = decided.where("_accepted").select("at")
        accepted.append(winners)
        taken = left.join(winners, "at")
        left = (left.join(decided, "at", "left_anti").join(taken.select("a"), "a", "left_anti")
                .join(taken.select("b"), "b", "left_anti").checkpoint(eager=True))
    if not accepted:
        return df.withColumn(out_col, F.lit(False))
    flags = reduce(DataFrame.unionByName, accepted).select(F.col("at").alias(order), F.lit(True).alias("_accepted"))
    return df.join(flags, order, "left").withColumn(out_col, F.coalesce("_accepted", F.lit(False))).drop("_accepted")
