"""Calculations along one global order, such as positions, carried values and running means, without sorting in one task.

Rows are sorted into range partitions and stored with their partition and their place in it. A partition needs only
a little from those before it: how many rows they have, their last value or the running sums of the group that goes
on. These few numbers, one row per partition, are added up on the driver and handed back to the partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrasana.session import work_dir


def sort_globally(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` stored in ``order``; ``_part`` is a row's range partition and ``_row`` its place there, from 0.

    Rows that are equal in ``order`` stay as they are read, unless ``df`` comes out of a shuffle.
    """
    df = df.withColumn("_read", F.monotonically_increasing_id())
    by = [*order, F.col("_read")]
    ranges = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the lower bits count within the partition
    path = work_dir(df.sparkSession, "in-order")
    ranges.sortWithinPartitions(*by).select(
        *[F.col(f"`{c}`") for c in df.columns if c != "_read"], F.spark_partition_id().alias("_part"), place.alias("_row")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_parts(rows: DataFrame, values: list[tuple], schema: str) -> DataFrame:
    """``rows`` with the values that the driver worked out for their partition."""
    return rows.join(rows.sparkSession.createDataFrame(values, f"_part int, {schema}"), "_part", "left")


def number_rows(df: DataFrame, order: Sequence[Column], id_col: str = "id", start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` in ``order``, without gaps. ``start`` may be a scalar subquery."""
    rows = sort_globally(df, order, partitions)
    offsets, before = [], 0
    for part in sorted(rows.groupBy("_part").count().collect()):
        offsets.append((part["_part"], before))
        before += part["count"]
    start = start if isinstance(start, Column) else F.lit(start)
    numbered = _with_parts(rows, offsets, "_before long")
    return numbered.withColumn(id_col, (start + F.col("_before") + F.col("_row")).cast("bigint")).drop("_part", "_row", "_before")


def total_before(df: DataFrame, order: Sequence[Column], column: str, out_col: str = "before",
                 partitions: int | None = None) -> DataFrame:
    """Add the sum of ``column`` over all earlier rows; nulls count as 0."""
    rows = sort_globally(df, order, partitions)
    totals, before = [], 0
    for part, total in sorted(rows.groupBy("_part").agg(F.coalesce(F.sum(column), F.lit(0)).cast("long")).collect()):
        totals.append((part, before))
        before += total
    earlier = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    summed = F.col("_before") + F.coalesce(F.sum(column).over(earlier), F.lit(0))
    return _with_parts(rows, totals, "_before long").withColumn(out_col, summed).drop("_part", "_row", "_before")


def fill_forward(df: DataFrame, order: Sequence[Column], columns: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Where the first of ``columns`` is null, take all of them from the nearest earlier row that has it.

    Rows before the first value stay as they are.
    """
    rows = sort_globally(df, order, partitions)
    value = F.when(F.col(columns[0]).isNotNull(), F.struct(*columns))
    last = rows.groupBy("_part").agg(F.max_by(value, F.when(value.isNotNull(), F.col("_row"))).alias("last"))
    carried, latest = [], None
    for part in sorted(last.collect(), key=lambda r: r["_part"]):
        carried.append((part["_part"], latest))
        latest = part["last"] or latest
    kind = rows.select(F.struct(*columns)).schema[0].dataType.simpleString()
    so_far = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    filled = _with_parts(rows, carried, f"_carried {kind}").withColumn(
        "_filled", F.coalesce(F.last(value, ignorenulls=True).over(so_far), F.col("_carried")))
    return filled.select(*[F.when(F.col("_filled").isNull(), F.col(f"`{c}`")).otherwise(F.col("_filled")[c]).alias(c)
                           if c in columns else F.col(f"`{c}`") for c in df.columns])


def running_mean(df: DataFrame, group: Sequence[str], order: Sequence[Column], column: str, out_col: str = "running_mean",
                 partitions: int | None = None) -> DataFrame:
    """Add the mean of ``column`` over a row and all earlier ones of its ``group``; nulls don't count.

    A group may have any number of rows and go on over many partitions. ``group`` columns must not be null.
    With ``partitions`` given, a task's memory depends on the rows of one partition and not on adaptive execution.
    """
    group = list(group)
    rows = sort_globally(df, [*[F.col(g) for g in group], *order], partitions)
    sums = rows.groupBy("_part", *group).agg(F.coalesce(F.sum(column), F.lit(0)).cast("double").alias("s"), F.count(column).alias("n"),
                                             F.max("_row").alias("end"))
    ends = sums.groupBy("_part").agg(F.max_by(F.struct(*group, "s", "n"), "end").alias("last"), F.count("*").alias("groups"))
    carried, open_group, s, n, parts = [], None, 0.0, 0, 0
    for part in sorted(ends.collect(), key=lambda r: r["_part"]):
        parts += 1
        if open_group is not None:
            carried.append((part["_part"], open_group, s, n))
        last = tuple(part["last"][g] for g in group)
        goes_on = last == open_group and part["groups"] == 1
        s, n = (s if goes_on else 0.0) + part["last"]["s"], (n if goes_on else 0) + part["last"]["n"]
        open_group = last
    kind = rows.select(F.struct(*group)).schema[0].dataType.simpleString()
    so_far = Window.partitionBy("_part", *group).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    # As many tasks as there are partitions: fewer would each sort a share that grows with the table. The carried
    # values come after the sort, so that it moves narrow rows.
    within = rows.repartition(max(1, parts), "_part", *group).withColumns(
        {"_sum": F.sum(column).over(so_far), "_count": F.count(column).over(so_far)})
    met = _with_parts(within, carried, f"_open {kind}, _s double, _n long")
    same = F.coalesce(F.col("_open") == F.struct(*group), F.lit(False))
    total = F.coalesce(F.col("_sum"), F.lit(0)) + F.when(same, F.col("_s")).otherwise(0.0)
    count = F.col("_count") + F.when(same, F.col("_n")).otherwise(0)
    return met.withColumn(out_col, F.try_divide(total, count)).drop(
        "_part", "_row", "_sum", "_count", "_open", "_s", "_n")
