"""Streaming jobs: latest places, daily-series means, elevation dedup, hourly arrivals.

Every job runs a streaming query from a raw table into a versioned table under
``state_dir``: the query's checkpoint is ``state_dir/_checkpoint/<table>`` and
the table is ``state_dir/<table>``. Running a job again with the same
``state_dir`` resumes from the checkpoint. The per-key choices are streaming
aggregations (``max_by`` over an order), which do not depend on arrival order,
so late and retried rows are handled by the same rule as in the batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.plans.daily import RESPONSE_ORDER, with_series_means
from terrasana.plans.places import PLACE_KEY, type_place_records
from terrasana.schemas import HEALTH_MEASURES, SUN_MEASURES
from terrasana.session import work_dir
from terrasana.sources.store import TableStore
from terrasana.streaming.sinks import UpdateSink
from terrasana.streaming.sources import raw_stream

PLACE_VALUES = ["record_seq", "placefips", "population", "lat", "lon", *HEALTH_MEASURES]


def _run(updates: DataFrame, state_dir: str, table: str, keys, keep: str | None = None) -> DataFrame:
    """Take all available rows of ``updates`` (an update-mode stream that begins with ``keys``) into ``table``."""
    sink = UpdateSink(TableStore(updates.sparkSession, state_dir), table, keys, updates.schema, keep)
    (updates.writeStream.outputMode("update")
     .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint/{table}")
     .foreachBatch(sink).trigger(availableNow=True).start().awaitTermination())
    return sink.merge()


def latest_places_updates(records: DataFrame) -> DataFrame:
    """Per place, the typed values of the record with the greatest record_seq so far."""
    typed = type_place_records(records)
    picked = F.max_by(F.struct(*PLACE_VALUES), F.col("record_seq"))
    return (typed.groupBy(*PLACE_KEY).agg(picked.alias("r"))
            .select(*PLACE_KEY, *[F.col("r")[c].alias(c) for c in PLACE_VALUES]))


def sun_means_updates(responses: DataFrame) -> DataFrame:
    """Per place, the means of its latest usable daily series so far.

    Means are computed on each response row as it arrives (a projection, no
    state); the state keeps only the chosen response's means per place. A
    place whose latest usable series has no days is flagged for removal.
    """
    usable = (F.col("http_status") == 200) & F.col("daily").isNotNull()
    stats = with_series_means(responses.select(*PLACE_KEY, *RESPONSE_ORDER, "http_status", "daily"), 2)
    order = F.when(usable, F.struct(*[F.col(c) for c in RESPONSE_ORDER]))
    picked = F.max_by(F.struct("fetch_id", "days", *SUN_MEASURES), order)
    return (stats.groupBy(*PLACE_KEY).agg(picked.alias("r"))
            .select(*PLACE_KEY, F.col("r")["fetch_id"].alias("fetch_id"),
                    *[F.col("r")[c].alias(c) for c in SUN_MEASURES],
                    F.coalesce(F.col("r")["days"] > 0, F.lit(False)).alias("_keep")))


def elevation_updates(responses: DataFrame) -> DataFrame:
    """Per place: distinct deliveries so far and the latest usable elevation.

    Repeated deliveries are dropped by ``fetch_id`` with streaming
    deduplication, whose state is kept in the checkpoint across restarts.
    """
    distinct = responses.dropDuplicates(["fetch_id"])
    elevation = F.get(F.col("response")["elevation"], 0)
    usable = (F.col("http_status") == 200) & (F.coalesce(F.size(F.col("response")["elevation"]), F.lit(0)) > 0)
    order = F.when(usable, F.struct(*[F.col(c) for c in RESPONSE_ORDER]))
    picked = F.max_by(F.struct(F.col("fetch_id"), elevation.alias("elevation")), order)
    return (distinct.groupBy(*PLACE_KEY).agg(picked.alias("r"), F.count(F.lit(1)).alias("deliver_count"))
            .select(*PLACE_KEY, F.col("r")["fetch_id"].alias("fetch_id"),
                    F.col("r")["elevation"].alias("elevation"), "deliver_count",
                    F.col("r").isNotNull().alias("_keep")))


def arrivals_updates(climate: DataFrame, daily: DataFrame, elevation: DataFrame) -> DataFrame:
    """Per (service, hour of receipt): responses, failures and distinct places so far.

    No watermark is set: a late row still lands in its own hour. Distinct
    places are counted by a second, deduplicating branch that contributes 1 the
    first time a place shows up in an hour, so no group ever holds a set of
    places in memory.
    """
    def tagged(df, service):
        return df.select(F.lit(service).alias("service"),
                         F.window("fetched_at", "1 hour").start.alias("hour_start"),
                         *PLACE_KEY, F.lit(1).alias("r"),
                         (F.col("http_status") != 200).cast("int").alias("f"), F.lit(0).alias("p"))

    rows = (tagged(climate, "climate").unionByName(tagged(daily, "daily"))
            .unionByName(tagged(elevation.dropDuplicates(["fetch_id"]), "elevation")))
    first_in_hour = (rows.dropDuplicates(["service", "hour_start", *PLACE_KEY])
                     .withColumns({"r": F.lit(0), "f": F.lit(0), "p": F.lit(1)}))
    return (rows.unionByName(first_in_hour).groupBy("service", "hour_start")
            .agg(F.sum("r").alias("responses"), F.sum("f").alias("failed"),
                 F.sum("p").alias("places")))


def run_latest_places(spark: SparkSession, tables_dir: str, state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(latest_places_updates(raw_stream(spark, tables_dir, "place_records", max_files_per_trigger)),
                state_dir, "latest_places", PLACE_KEY)


def run_sun_means(spark: SparkSession, tables_dir: str, state_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(sun_means_updates(raw_stream(spark, tables_dir, "daily_series", max_files_per_trigger)),
                state_dir, "sun_means", PLACE_KEY, keep="_keep")


def run_elevation_dedup(spark: SparkSession, tables_dir: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Writes each distinct response once and keeps the latest usable elevation per place."""
    stream = raw_stream(spark, tables_dir, "elevation_responses", max_files_per_trigger)
    distinct = (stream.dropDuplicates(["fetch_id"]).writeStream.outputMode("append")
                .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint/elevation_distinct")
                .trigger(availableNow=True).format("parquet")
                .start(f"{state_dir.rstrip('/')}/elevation_distinct"))
    try:
        return _run(elevation_updates(stream), state_dir, "latest_elevation", PLACE_KEY, keep="_keep")
    finally:
        distinct.awaitTermination()


def run_arrivals_hourly(spark: SparkSession, tables_dir: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    streams = [raw_stream(spark, tables_dir, n, max_files_per_trigger)
               for n in ("climate_normals", "daily_series", "elevation_responses")]
    return _run(arrivals_updates(*streams), state_dir, "arrivals_hourly", ["service", "hour_start"])


# Jobs of (spark, tables_dir): one complete run into a new state folder.

def latest_places_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_latest_places(spark, tables_dir, work_dir(spark, "latest-places-stream"))


def sun_means_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_sun_means(spark, tables_dir, work_dir(spark, "sun-means-stream"))


def elevation_stream_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_elevation_dedup(spark, tables_dir, work_dir(spark, "elevation-stream"))


def response_arrivals_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_arrivals_hourly(spark, tables_dir, work_dir(spark, "arrivals-stream"))
