"""Values for places that have none of their own, taken from other places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.operators.nearest import nearest
from terrasana.plans.daily import series_means
from terrasana.plans.places import PLACE_KEY, latest_place_records, type_place_records
from terrasana.schemas import SUN_MEASURES
from terrasana.sources.raw import RawTables


def depression_estimates(records: DataFrame) -> DataFrame:
    """Every place with its depression, and an estimate from the other places of its state.

    The estimate is the mean of the state's other places, or of all other places if the state has no other value.
    Sums are decimals, so taking a place's own value out of them leaves no trace of it.
    """
    exact = F.expr("try_cast(depression AS decimal(20, 10))")
    places = latest_place_records(type_place_records(records)).select(*PLACE_KEY, "depression", exact.alias("own"))
    sums = [F.coalesce(F.sum("own"), F.lit(0)).alias("total"), F.count("own").alias("n")]
    states = places.groupBy("stateabbr").agg(*sums).withColumnRenamed("stateabbr", "_state")
    overall = places.agg(F.struct(*sums)).scalar()

    def without_own(total, n):
        others = n - F.when(F.col("own").isNull(), 0).otherwise(1)
        return F.when(others > 0, ((total - F.coalesce("own", F.lit(0))) / others).cast("double"))

    joined = places.join(states, F.col("stateabbr").eqNullSafe(F.col("_state"))).withColumn("_all", overall)
    return joined.select(*PLACE_KEY, "depression", F.coalesce(
        without_own(F.col("total"), F.col("n")), without_own(F.col("_all.total"), F.col("_all.n"))).alias("estimate"))


def nearest_weather(records: DataFrame, means: DataFrame) -> DataFrame:
    """Every place that has no row in ``means``, with the winter means of the nearest place that has one."""
    places = latest_place_records(type_place_records(records)).select(*PLACE_KEY, "lat", "lon")
    with_means = means.select(*PLACE_KEY)
    found = nearest(places.join(with_means, PLACE_KEY, "left_anti"), places.join(with_means, PLACE_KEY, "left_semi"),
                    PLACE_KEY)
    found = found.select(*PLACE_KEY, F.col("donor.stateabbr").alias("from_state"),
                         F.col("donor.placename").alias("from_place"), "distance_km")
    donors = means.select(F.col("stateabbr").alias("from_state"), F.col("placename").alias("from_place"), *SUN_MEASURES)
    return found.join(donors, ["from_state", "from_place"]).select(
        *PLACE_KEY, "from_state", "from_place", "distance_km", *SUN_MEASURES)


# Jobs of (spark, tables_dir).

def depression_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depression_estimates(RawTables(spark, tables_dir).place_records)


def nearest_weather_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return nearest_weather(raw.place_records, series_means(raw.daily_series, None).checkpoint())
