"""Climate normals jobs: month rows, winter means, quarantine and state months.

A climate response holds one record per month with the median and mean of
temperature (Kelvin), pressure, humidity and cloud cover. Winter is November
to March. Per place the usable response is the one with http_status 200 and a
result, received last (greatest fetched_at, then fetch_id). Winter statistics
are computed inside each response row with array functions, before the
per-place pick, so only one small row per response is shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.functions import kelvin_to_fahrenheit
from terrasana.operators.bounded import keep_keys
from terrasana.operators.latest import latest_per_key
from terrasana.plans.places import (
    PLACE_KEY,
    SELECTED_PLACES_CTE,
    apply_name_overrides,
    select_largest_places,
    stored_largest_places,
)
from terrasana.sources.outputs import output_path, write_records, write_table
from terrasana.sources.raw import RawTables

# Months that make up the winter season.
WINTER_MONTHS = [11, 12, 1, 2, 3]
CLIMATE_FIELDS = ["temp", "pressure", "humidity", "clouds"]
RESPONSE_ORDER = ["fetched_at", "fetch_id"]
WINTER_COLUMNS = [f"{f}_medium" for f in CLIMATE_FIELDS]


def _is_winter(month: Column) -> Column:
    return F.coalesce(month.isin(WINTER_MONTHS), F.lit(False))


def _lacks_median(r: Column) -> Column:
    cond = F.lit(False)
    for f in CLIMATE_FIELDS:
        cond = cond | r[f]["median"].isNull()
    return cond


def usable_climate(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("http_status") == 200) & F.col("result").isNotNull())


def with_winter_stats(responses: DataFrame) -> DataFrame:
    """Add winter record count, a bad-record flag and the four winter means."""
    winter = F.filter("result", lambda r: _is_winter(r["month"]))
    init = F.struct(*[F.lit(0.0).alias(f) for f in CLIMATE_FIELDS])

    def step(acc, r):
        return F.struct(*[(acc[f] + r[f]["median"]).alias(f) for f in CLIMATE_FIELDS])

    sums = F.aggregate(winter, init, step)
    n = F.size(winter)
    return (responses
            .withColumn("winter_records", n)
            .withColumn("bad_winter_record", F.exists(winter, _lacks_median))
            .withColumn("_sums", sums)
            .select("*", *[F.try_divide(F.col("_sums")[f], n.cast("double")).alias(f"{f}_medium")
                           for f in CLIMATE_FIELDS])
            .drop("_sums"))


def winter_reject_reason(responses: DataFrame) -> Column:
    """Why a response cannot give a winter mean; null when it can."""
    return (F.when((F.col("http_status") != 200) | F.col("result").isNull(), "failed")
             .when(F.size("result") == 0, "empty")
             .when(~F.exists("result", lambda r: _is_winter(r["month"])), "no_winter")
             .when(F.exists(F.filter("result", lambda r: _is_winter(r["month"])), _lacks_median),
                   "bad_record"))


def winter_means(responses: DataFrame, overrides: DataFrame,
                 places: DataFrame | None = None) -> DataFrame:
    """Winter means of the monthly medians per place, unrounded.

    With ``places``, a stored table, only those places (exact stateabbr, placename)
    are considered. A place whose
    last usable response has no winter record, or a winter record missing a
    median, gets no row.
    """
    usable = usable_climate(responses)
    if places is not None:
        usable = keep_keys(usable, places, PLACE_KEY)
    stats = with_winter_stats(usable.select(*PLACE_KEY, *RESPONSE_ORDER, "result")).drop("result")
    latest = latest_per_key(stats, PLACE_KEY, RESPONSE_ORDER,
                            ["fetch_id", "winter_records", "bad_winter_record", *WINTER_COLUMNS])
    kept = latest.where((F.col("winter_records") > 0) & ~F.col("bad_winter_record"))
    return (apply_name_overrides(kept, overrides)
            .select(*PLACE_KEY, "city_name", *WINTER_COLUMNS))


def climate_rejections(responses: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Last usable responses of places that cannot give a winter mean, with the reason."""
    usable = usable_climate(responses)
    if places is not None:
        usable = keep_keys(usable, places, PLACE_KEY)
    with_reason = usable.withColumn("reason", winter_reject_reason(usable)).select(
        *PLACE_KEY, *RESPONSE_ORDER, "reason")
    latest = latest_per_key(with_reason, PLACE_KEY, RESPONSE_ORDER, ["fetch_id", "reason"])
    return latest.where(F.col("reason").isNotNull())


def quarantine(responses: DataFrame) -> DataFrame:
    """Every response (retries included) that cannot give a winter mean, with the reason."""
    return (responses.withColumn("reason", winter_reject_reason(responses))
            .where(F.col("reason").isNotNull())
            .select("fetch_id", *PLACE_KEY, "reason"))


def month_rows(responses: DataFrame) -> DataFrame:
    """One row per month record of every usable response, temperatures in Fahrenheit."""
    r = F.col("r")
    return (usable_climate(responses)
            .select("fetch_id", *PLACE_KEY, F.posexplode("result").alias("pos", "r"))
            .select("fetch_id", F.col("pos").cast("int"), *PLACE_KEY,
                    r["month"].alias("month"),
                    kelvin_to_fahrenheit(r["temp"]["median"]).alias("temp_median_f"),
                    kelvin_to_fahrenheit(r["temp"]["mean"]).alias("temp_mean_f"),
                    r["pressure"]["median"].alias("pressure_median"),
                    r["humidity"]["median"].alias("humidity_median"),
                    r["clouds"]["median"].alias("clouds_median"),
                    F.coalesce(_is_winter(r["month"]), F.lit(False)).alias("in_winter")))


def state_months(responses: DataFrame) -> DataFrame:
    """Per state and month: places with a record and the mean medians over records.

    Records are first summed per place and month, then per state and month;
    the response pick already partitions rows by place, so the first level
    needs no further shuffle.
    """
    medians = {m: F.col("result")[m]["median"].alias(m) for m in ("temp", "pressure", "humidity", "clouds")}
    used = F.arrays_zip(F.col("result")["month"].alias("month"), *medians.values())
    latest = latest_per_key(usable_climate(responses).select(*PLACE_KEY, *RESPONSE_ORDER, used.alias("months")),
                            PLACE_KEY, RESPONSE_ORDER, ["months"])
    r = F.col("r")
    recs = latest.select(*PLACE_KEY, F.explode("months").alias("r")).where(r["month"].isNotNull())
    measures = {"temp_f": kelvin_to_fahrenheit(r["temp"]), **{m: r[m] for m in ("pressure", "humidity", "clouds")}}
    per_place = recs.groupBy(*PLACE_KEY, r["month"].alias("month")).agg(
        *[F.sum(v).alias(f"s_{k}") for k, v in measures.items()],
        *[F.count(v).alias(f"n_{k}") for k, v in measures.items()])
    per_state = per_place.groupBy("stateabbr", "month").agg(
        F.count(F.lit(1)).alias("places"),
        *[F.try_divide(F.sum(f"s_{k}"), F.sum(f"n_{k}").cast("double")).alias(k) for k in measures])
    return per_state.select("stateabbr", "month", "places", *measures)


def prefix_winter_means(responses: DataFrame, overrides: DataFrame, places: DataFrame) -> DataFrame:
    """Winter means by the original order-dependent walk over the stored records.

    A series whose first record is out of season (or that is empty) is dropped;
    the walk stops at the first winter record missing a median or at a record
    without a month, keeping the means of the winter records before it.
    """
    usable = keep_keys(usable_climate(responses), places, PLACE_KEY)
    latest = latest_per_key(usable.select(*PLACE_KEY, *RESPONSE_ORDER, "result"),
                            PLACE_KEY, RESPONSE_ORDER, ["result"])
    init = F.struct(F.lit(False).alias("stopped"), F.lit(0).alias("n"),
                    *[F.lit(0.0).alias(f) for f in CLIMATE_FIELDS])

    def step(acc, r):
        stop = r["month"].isNull() | (_is_winter(r["month"]) & _lacks_median(r))
        add = _is_winter(r["month"])
        added = F.struct(F.lit(False).alias("stopped"), (acc["n"] + 1).alias("n"),
                         *[(acc[f] + r[f]["median"]).alias(f) for f in CLIMATE_FIELDS])
        stopped = acc.withField("stopped", F.lit(True))
        return (F.when(acc["stopped"], acc)
                 .when(stop, stopped)
                 .when(add, added)
                 .otherwise(acc))

    walk = F.aggregate("result", init, step)
    first_month = F.get(F.col("result"), 0)["month"]
    out = (latest.where(F.coalesce(_is_winter(first_month), F.lit(False)))
           .withColumn("_w", walk)
           .where(F.col("_w")["n"] > 0)
           .select(*PLACE_KEY, *[(F.col("_w")[f] / F.col("_w")["n"]).alias(f"{f}_medium")
                                 for f in CLIMATE_FIELDS]))
    return apply_name_overrides(out, overrides).select(*PLACE_KEY, "city_name", *WINTER_COLUMNS)


# Jobs of (spark, tables_dir).

def climate_month_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_rows(RawTables(spark, tables_dir).climate_normals)


def winter_climate_means_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Writes the winter climate document and the rejected responses with reasons."""
    raw = RawTables(spark, tables_dir)
    places = write_table(select_largest_places(raw.place_records),
                         output_path(spark, "selected_places", out_dir))
    write_table(climate_rejections(raw.climate_normals, places),
                output_path(spark, "winter_climate_rejected", out_dir))
    return write_records(winter_means(raw.climate_normals, raw.name_overrides, places),
                         output_path(spark, "winter_climate", out_dir))


def winter_climate_all_places_job(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return write_table(winter_means(raw.climate_normals, raw.name_overrides),
                       output_path(spark, "winter_climate_all_places", out_dir))


def climate_payload_quarantine_job(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    return write_table(quarantine(RawTables(spark, tables_dir).climate_normals),
                       output_path(spark, "climate_quarantine", out_dir))


def state_monthly_climate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_months(RawTables(spark, tables_dir).climate_normals)


def winter_mean_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    places = stored_largest_places(raw.place_records)
    return prefix_winter_means(raw.climate_normals, raw.name_overrides, places)


# Reference SQL (DuckDB, raw tables as views) stating what the month-row and
# state-month jobs return; tests compare the jobs with it.

MONTH_ROWS_SQL = """
WITH usable AS (
  SELECT fetch_id, stateabbr, placename, result FROM climate_normals
  WHERE http_status = 200 AND result IS NOT NULL
),
recs AS (
  SELECT fetch_id, stateabbr, placename, p AS pos, result[p + 1] AS r
  FROM usable, LATERAL (SELECT unnest(range(len(result))) AS p)
)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, stateabbr, placename, r.month AS month,
       r.temp.median * 1.8 - 459.67 AS temp_median_f, r.temp.mean * 1.8 - 459.67 AS temp_mean_f,
       r.pressure.median AS pressure_median, r.humidity.median AS humidity_median,
       r.clouds.median AS clouds_median, coalesce(r.month IN (11, 12, 1, 2, 3), false) AS in_winter
FROM recs"""

STATE_MONTHS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT stateabbr, placename, result,
           row_number() OVER (PARTITION BY stateabbr, placename ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM climate_normals WHERE http_status = 200 AND result IS NOT NULL)
  WHERE rn = 1
),
recs AS (SELECT stateabbr, placename, unnest(result) AS r FROM latest)
SELECT stateabbr, r.month AS month, count(DISTINCT placename) AS places,
       avg(r.temp.median * 1.8 - 459.67) AS temp_f, avg(r.pressure.median) AS pressure,
       avg(r.humidity.median) AS humidity, avg(r.clouds.median) AS clouds
FROM recs WHERE r.month IS NOT NULL
GROUP BY stateabbr, r.month"""

# Winter means of the selected places, ending in ``winter_means``.
WINTER_MEANS_CTE = SELECTED_PLACES_CTE + """,
last_climate AS (
  SELECT * FROM (
    SELECT c.stateabbr, c.placename, c.result,
           row_number() OVER (PARTITION BY c.stateabbr, c.placename
                              ORDER BY c.fetched_at DESC, c.fetch_id DESC) AS rn
    FROM climate_normals c
    WHERE c.http_status = 200 AND c.result IS NOT NULL
      AND EXISTS (SELECT 1 FROM selected s WHERE s.stateabbr = c.stateabbr AND s.placename = c.placename))
  WHERE rn = 1
),
winter_records AS (
  SELECT stateabbr, placename, unnest(list_filter(result, lambda r: r.month IN (11, 12, 1, 2, 3))) AS r
  FROM last_climate
),
winter_stats AS (
  SELECT stateabbr, placename,
         bool_or(r.temp.median IS NULL OR r.pressure.median IS NULL
                 OR r.humidity.median IS NULL OR r.clouds.median IS NULL) AS bad,
         avg(r.temp.median) AS temp_medium, avg(r.pressure.median) AS pressure_medium,
         avg(r.humidity.median) AS humidity_medium, avg(r.clouds.median) AS clouds_medium
  FROM winter_records GROUP BY stateabbr, placename
),
winter_means AS (
  SELECT w.stateabbr, w.placename, coalesce(o.new_name, w.placename) AS city_name,
         temp_medium, pressure_medium, humidity_medium, clouds_medium
  FROM winter_stats w
  LEFT JOIN (SELECT DISTINCT stateabbr, placename, new_name FROM name_overrides) o
    ON o.stateabbr = w.stateabbr AND o.placename = w.placename
  WHERE NOT w.bad
)"""

WINTER_MEANS_SQL = "WITH " + WINTER_MEANS_CTE + """
SELECT * FROM winter_means"""

# Winter means of every place with a usable response, not only the selected.
WINTER_MEANS_ALL_PLACES_SQL = """
WITH last_climate AS (
  SELECT * FROM (
    SELECT stateabbr, placename, result,
           row_number() OVER (PARTITION BY stateabbr, placename ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM climate_normals WHERE http_status = 200 AND result IS NOT NULL)
  WHERE rn = 1
),
winter_records AS (
  SELECT stateabbr, placename, unnest(list_filter(result, lambda r: r.month IN (11, 12, 1, 2, 3))) AS r
  FROM last_climate
),
winter_stats AS (
  SELECT stateabbr, placename,
         bool_or(r.temp.median IS NULL OR r.pressure.median IS NULL
                 OR r.humidity.median IS NULL OR r.clouds.median IS NULL) AS bad,
         avg(r.temp.median) AS temp_medium, avg(r.pressure.median) AS pressure_medium,
         avg(r.humidity.median) AS humidity_medium, avg(r.clouds.median) AS clouds_medium
  FROM winter_records GROUP BY stateabbr, placename
)
SELECT w.stateabbr, w.placename, coalesce(o.new_name, w.placename) AS city_name,
       temp_medium, pressure_medium, humidity_medium, clouds_medium
FROM winter_stats w
LEFT JOIN (SELECT DISTINCT stateabbr, placename, new_name FROM name_overrides) o
  ON o.stateabbr = w.stateabbr AND o.placename = w.placename
WHERE NOT w.bad"""

# Every rejected climate response with the first reason that applies.
QUARANTINE_SQL = """
WITH flagged AS (
  SELECT fetch_id, stateabbr, placename,
    CASE
      WHEN http_status <> 200 OR result IS NULL THEN 'failed'
      WHEN len(result) = 0 THEN 'empty'
      WHEN NOT coalesce(list_bool_or(list_transform(result, lambda r: coalesce(r.month IN (11, 12, 1, 2, 3), false))), false)
        THEN 'no_winter'
      WHEN list_bool_or(list_transform(list_filter(result, lambda r: r.month IN (11, 12, 1, 2, 3)),
             lambda r: r.temp.median IS NULL OR r.pressure.median IS NULL
                       OR r.humidity.median IS NULL OR r.clouds.median IS NULL))
        THEN 'bad_record'
    END AS reason
  FROM climate_normals
)
SELECT * FROM flagged WHERE reason IS NOT NULL"""
