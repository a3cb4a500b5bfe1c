"""The nearest of many points on a sphere, found through cells of growing size."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasana.session import work_dir

EARTH_KM = 6371.0
CELL_SIDES = [0.0025 * 4 ** k for k in range(6)]  # of a sphere of radius 1; the last is wider than the sphere


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The distance of two points along the surface."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def in_cells(points: DataFrame, side: float, around: bool) -> DataFrame:
    """``points`` with the cube that each lies in, or with that and its 26 neighbours."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    for name, value in axes.items():
        cell = F.floor(value / side)
        points = points.withColumn(name, F.explode(F.array(cell - 1, cell, cell + 1)) if around else cell)
    return points


def nearest(points: DataFrame, donors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each of ``points`` the nearest of ``donors``: the point's keys, ``donor`` (its keys) and ``distance_km``.

    Both have ``keys``, lat and lon. Of equally near donors the one with the smallest keys is taken. A donor closer
    than a cell's side lies in the point's cell or beside it, so such a point is settled; the others look again
    among larger cells. Points or donors without coordinates take no part; without donors there are no rows.
    """
    spark, located = points.sparkSession, "lat IS NOT NULL AND lon IS NOT NULL"
    left = points.where(located).select(*keys, "lat", "lon")
    donors = donors.where(located).select(F.struct(*keys).alias("donor"), "lat", "lon")
    found = None
    for side in CELL_SIDES:
        near = in_cells(donors, side, around=False).withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
        distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
        best = (in_cells(left, side, around=True).join(near, ["_x", "_y", "_z"])
                .groupBy(*keys).agg(F.min(F.struct(distance.alias("distance_km"), "donor")).alias("best")))
        # The surface distance of two points whose straight distance is one side, less a little for rounding.
        sure = 2 * EARTH_KM * math.asin(min(1.0, side / 2)) * (1 - 1e-9) if side < 2 else math.inf
        path = work_dir(spark, "nearest")
        best.select(*keys, "best.donor", "best.distance_km").where(F.col("distance_km") <= sure).write.parquet(path)
        settled = spark.read.parquet(path)
        found = settled if found is None else found.union(settled)
        left_path = work_dir(spark, "not-settled")
        same = reduce(and_, [left[k].eqNullSafe(settled[k]) for k in keys])
        left.join(settled, same, "left_anti").write.parquet(left_path)
        left = spark.read.parquet(left_path)
        if left.isEmpty():
            break
    return found
