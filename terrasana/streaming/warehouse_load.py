"""Keep the five warehouse tables current while raw rows arrive as streams.

Each raw row is reduced as it arrives to the few values that the warehouse needs from it. Of these, the load
keeps one summary per place: its latest record and its latest usable climate, daily and elevation values. Every
summary column is a maximum or minimum, so rows may come late, repeatedly and in any order. A micro-batch is
handled in three steps:

1. its rows are merged into the summaries of the states that it touches, and these states' summaries are written
   as one new folder; the table ``summary_versions`` then says which folder holds each state's summaries;
2. the touched states' cities are chosen again from their summaries alone, so a place that left its state's top
   three disappears together with its child rows; other states' summaries aren't read;
3. the five tables are committed parents first, each as a new version (all or nothing per table) in which the
   touched states' rows are replaced. A city keeps its id for as long as it is loaded.

The stream's checkpoint records consumed files, so a restart resumes with the next micro-batch. Once all five
tables are committed, the micro-batch is noted in the table ``finished``; only a micro-batch noted there is
skipped when it is replayed. Replaying any step gives the same rows again, so a stop loses and doubles nothing.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasana import schemas
from terrasana.operators.ordered import number_rows
from terrasana.plans.climate import WINTER_COLUMNS, usable_climate, with_winter_stats
from terrasana.plans.daily import usable_daily, with_series_means
from terrasana.plans.places import PLACE_KEY, apply_name_overrides, rank_places, type_place_records
from terrasana.plans.warehouse import (
    CITY_ORDER,
    TABLES,
    city_climate,
    city_keys,
    load_state,
    next_id,
    of_cities,
    usable_elevations,
    weather_candidates,
)
from terrasana.schemas import HEALTH_MEASURES, SUN_MEASURES
from terrasana.session import work_dir
from terrasana.sources.raw import read_raw
from terrasana.sources.store import TableStore
from terrasana.streaming.sources import raw_stream

STREAMED = ["place_records", "climate_normals", "daily_series", "elevation_responses"]
VERSIONS, FINISHED = "summary_versions", "finished"
VERSION = T.StructType([T.StructField("stateabbr", T.StringType()), T.StructField("batch", T.LongType())])
CHILD_VALUES = {"health": HEALTH_MEASURES, "elevation": ["elevation"], "sun": SUN_MEASURES}


def summary_rows(streams: dict[str, DataFrame]) -> DataFrame:
    """Every raw row as the summary of its place that it would give alone; unusable responses give nothing."""
    typed = type_place_records(streams["place_records"])
    record = F.struct("record_seq", "population", "lat", "lon", *HEALTH_MEASURES)
    counted = F.col("population").isNotNull()
    order = ["fetched_at", "fetch_id"]
    climate = with_winter_stats(usable_climate(streams["climate_normals"]))
    daily = with_series_means(usable_daily(streams["daily_series"]))
    elevation = usable_elevations(streams["elevation_responses"])
    parts = [
        typed.select(*PLACE_KEY, F.col("record_seq").alias("first_seen"), F.when(counted, record).alias("record"),
                     F.when(counted, F.col("record_seq")).alias("first_record_seq")),
        climate.select(*PLACE_KEY, F.struct(*order, "winter_records", "bad_winter_record", *WINTER_COLUMNS).alias("climate")),
        daily.select(*PLACE_KEY, F.struct(*order, "days", *SUN_MEASURES).alias("daily")),
        elevation.select(*PLACE_KEY, F.struct(*order, F.get(F.col("response")["elevation"], 0).alias("elevation")).alias("elevation")),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def merge_summaries(rows: DataFrame) -> DataFrame:
    """One summary per place: of each kind of value the one that is last in its order, which is how each begins."""
    return rows.groupBy(*PLACE_KEY).agg(
        F.min("first_seen").alias("first_seen"), F.min("first_record_seq").alias("first_record_seq"),
        *[F.max(c).alias(c) for c in ("record", "climate", "daily", "elevation")])


class WarehouseBatchSink:
    """``foreachBatch`` sink: merge a micro-batch's summaries, then replace the touched states' rows in the tables."""

    def __init__(self, spark: SparkSession, state_dir: str, overrides: DataFrame):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.store = TableStore(spark, f"{self.root}/tables", {**schemas.WAREHOUSE, VERSIONS: VERSION})
        self.overrides = overrides

    def summaries(self, versions: list[T.Row], schema: T.StructType) -> DataFrame:
        """The current summaries of the states in ``versions``, each with the micro-batch that wrote them."""
        if not versions:
            return self.spark.createDataFrame([], schema)
        held = {}
        for v in versions:
            held.setdefault(v.batch, []).append(v.stateabbr)
        wanted = reduce(or_, [(F.col("batch") == b) & F.col("stateabbr").isin(states) for b, states in held.items()])
        return (self.spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
                .option("basePath", f"{self.root}/summaries")
                .parquet(*[f"{self.root}/summaries/batch={b}" for b in held]).where(wanted).select(*schema.names))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.store.has_commit(FINISHED, label):
            return
        if not self.store.has_commit(VERSIONS, label):
            self.merge(batch, batch_id, label)
        touched = self.store.read(VERSIONS).where(F.col("batch") == batch_id).collect()  # one row per state code
        if touched:
            self.load(self.summaries(touched, batch.schema), [v.stateabbr for v in touched], label)
        self.store.commit(FINISHED, self.spark.createDataFrame([(batch_id,)], "batch_id long"), label)

    def merge(self, batch: DataFrame, batch_id: int, label: str) -> None:
        """Write the summaries of all states that the micro-batch touches, with its rows merged in."""
        path = f"{self.root}/arrived/batch={batch_id}"
        merge_summaries(batch).select(*batch.columns).write.mode("overwrite").parquet(path)
        arrived = self.spark.read.schema(batch.schema).parquet(path)
        states = [r.stateabbr for r in arrived.select("stateabbr").distinct().collect()]
        versions = self.store.read_or_empty(VERSIONS)
        current = self.summaries(versions.where(F.col("stateabbr").isin(states)).collect(), batch.schema)
        (merge_summaries(current.unionByName(arrived)).write.mode("overwrite").partitionBy("stateabbr")
         .parquet(f"{self.root}/summaries/batch={batch_id}"))
        now = self.spark.createDataFrame([(s, batch_id) for s in states], VERSION)
        self.store.commit(VERSIONS, versions.where(~F.col("stateabbr").isin(states)).union(now).coalesce(1), label)

    def load(self, places: DataFrame, states: list[str], label: str) -> None:
        """Replace the rows of ``states`` in all five tables by those that their places' summaries give."""
        codes = places.where("first_seen IS NOT NULL").groupBy(F.col("stateabbr").alias("state_abbr")).agg(
            F.min("first_seen").alias("ord"))
        state = self.store.commit("state", load_state(codes, self.store.read("state")), label)
        chosen = rank_places(places.where("record IS NOT NULL").select(
            *PLACE_KEY, "record.*", "first_record_seq", "climate", "daily", "elevation"))
        chosen = apply_name_overrides(chosen, self.overrides).checkpoint(eager=True)

        winter = chosen.where("climate.winter_records > 0 AND NOT climate.bad_winter_record")
        rows = weather_candidates(city_climate(winter.select(*PLACE_KEY, "city_name", "rank", "climate.*")), state)
        cities = self.store.read("weather", schemas.CITIES)
        if cities is None:
            cities = self.spark.createDataFrame([], schemas.CITIES)
        staying = rows.join(cities.select("id", *PLACE_KEY), PLACE_KEY)
        fresh = number_rows(rows.join(cities, PLACE_KEY, "left_anti"), [F.col(c) for c in CITY_ORDER], "id", next_id(cities, "id", 1))
        kept = cities.where(~F.col("stateabbr").isin(states))
        self.store.commit("weather", reduce(DataFrame.unionByName, [
            kept, *[df.select(*schemas.CITIES.names) for df in (staying, fresh)]]), label)

        keys = city_keys(self.store.read("weather", schemas.CITIES))
        redone = state.where(F.col("state_abbr").isin(states)).select(F.col("id").alias("state_id"))
        sources = {"health": chosen.select(*PLACE_KEY, *HEALTH_MEASURES),
                   "elevation": chosen.where("elevation IS NOT NULL").select(*PLACE_KEY, "elevation.elevation"),
                   "sun": chosen.where("daily.days > 0").select(*PLACE_KEY, "daily.*")}
        for name, values in CHILD_VALUES.items():
            others = self.store.read_or_empty(name).join(redone, "state_id", "left_anti")
            self.store.commit(name, others.unionByName(of_cities(sources[name], keys, values)), label)


def run_incremental_load(spark: SparkSession, tables_dir: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> dict:
    """Consume every available raw file into the warehouse under ``state_dir``.

    Returns the committed tables by name. Calling it again with the same
    ``state_dir`` resumes after the last consumed files.
    """
    streams = {n: raw_stream(spark, tables_dir, n, max_files_per_trigger) for n in STREAMED}
    sink = WarehouseBatchSink(spark, state_dir, read_raw(spark, tables_dir, "name_overrides"))
    q = (summary_rows(streams).writeStream
         .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint/warehouse")
         .foreachBatch(sink).trigger(availableNow=True).start())
    q.awaitTermination()
    return {name: sink.store.read_or_empty(name) for name in TABLES}


def table_sizes(tables: dict) -> DataFrame:
    """One row per table: its final number of rows."""
    parts = [tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for n in TABLES]
    return reduce(DataFrame.unionByName, parts)


def incremental_warehouse_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_sizes(run_incremental_load(spark, tables_dir, work_dir(spark, "incremental-warehouse")))
