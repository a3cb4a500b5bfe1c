"""Semi joins against a key list whose true size Spark knows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def keep_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` appear in ``keys_df``, a table that was written and read back.

    Spark then plans with the size of its files instead of an estimate from its inputs: it filters ``df`` in its
    scan tasks if the list is small and shuffles both if it isn't.
    """
    return df.join(keys_df.select(*keys), list(keys), "left_semi")
