"""Daily series jobs: day rows, per-place means, daylight, quarantine and states.

A daily-series response is one row holding parallel arrays, element i of each
belonging to day ``time[i]``; ``time`` decides how many days there are. Per
place the usable response is the one with http_status 200 and a series,
received last (greatest fetched_at, then fetch_id). Means are computed inside
each response row with array functions, so the day values are never exploded
or shuffled for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.functions import round_half_even
from terrasana.functions.clock import (
    VALID_CLOCK_TAIL,
    clock_minutes,
    one_digit_hour_minutes,
    two_digit_hour_minutes,
)
from terrasana.functions.series import head, mean_of
from terrasana.operators.bounded import keep_keys
from terrasana.operators.latest import latest_per_key
from terrasana.operators.ordered import running_mean
from terrasana.plans.places import (
    PLACE_KEY,
    SELECTED_PLACES_CTE,
    apply_name_overrides,
    latest_place_records,
    stored_largest_places,
    type_place_records,
)
from terrasana.schemas import DAILY_NUMERIC, SUN_MEASURES
from terrasana.sources.outputs import output_path, write_records, write_table
from terrasana.sources.raw import RawTables

RESPONSE_ORDER = ["fetched_at", "fetch_id"]

# Daily variables and the names of their means in the sun table.
MEAN_NAMES = {
    "temperature_2m_mean": "temp",
    "apparent_temperature_mean": "app_temp",
    "shortwave_radiation_sum": "rad",
    "precipitation_sum": "prec",
    "rain_sum": "rain",
    "snowfall_sum": "snow",
    "precipitation_hours": "prec_hours",
}

# Day rows that one task sorts.
DAYS_PER_TASK = 250_000

_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})$"
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _d(field: str) -> Column:
    return F.col("daily")[field]


def days(col: Column | None = None) -> Column:
    """Number of days of a series: the length of ``time``."""
    return F.size(_d("time"))


def usable_daily(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("http_status") == 200) & F.col("daily").isNotNull())


def parse_local_datetime(s: Column) -> Column:
    """``yyyy-MM-ddTHH:mm`` as a timestamp without time zone; null if unreadable.

    One pattern match checks the layout; the fields are then cut at fixed
    positions, which is far cheaper than extracting each with a pattern.
    """
    def part(start, length):
        return F.substring(s, start, length).cast("int")
    return F.when(s.rlike(_DATETIME),
                  F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                           part(15, 2), F.lit(0)))


def parse_date(s: Column) -> Column:
    return F.try_to_date(s, "yyyy-MM-dd")


def daylight_minutes(sunrise: Column, sunset: Column) -> Column:
    """Sunset minus sunrise in whole minutes, from the full date-times."""
    return F.timestamp_diff("MINUTE", sunrise, sunset)


def with_series_means(responses: DataFrame, digits: int | None = 2) -> DataFrame:
    """Add the seven variable means and the mean daylight minutes of each response.

    Day i exists for i below the length of ``time``; a shorter array or a null
    element gives no value that day. Daylight is sunset minus sunrise from the
    whole ``HH:mm`` of each clock. Means are rounded to ``digits`` (ties to
    even) unless ``digits`` is None.
    """
    n = days()
    means = {MEAN_NAMES[v]: mean_of(head(_d(v), n)) for v in DAILY_NUMERIC}
    light = F.zip_with(head(_d("sunrise"), n), head(_d("sunset"), n),
                       lambda a, b: clock_minutes(b) - clock_minutes(a))
    means["sunlight_hours"] = mean_of(light.cast("array<double>"))
    if digits is not None:
        means = {k: round_half_even(v, digits) for k, v in means.items()}
    return responses.withColumn("days", n).withColumns(means)


def series_means(responses: DataFrame, overrides: DataFrame,
                 places: DataFrame | None = None, digits: int | None = 2,
                 keep_fetch_id: bool = False) -> DataFrame:
    """Per place, the means of its last usable daily series.

    With ``places``, a stored table, only those places count. A series without
    days gives no row.
    """
    usable = usable_daily(responses)
    if places is not None:
        usable = keep_keys(usable, places, PLACE_KEY)
    stats = with_series_means(usable.select(*PLACE_KEY, *RESPONSE_ORDER, "daily"), digits).drop("daily")
    latest = latest_per_key(stats, PLACE_KEY, RESPONSE_ORDER, ["fetch_id", "days", *SUN_MEASURES])
    kept = latest.where(F.col("days") > 0)
    extra = ["fetch_id"] if keep_fetch_id else []
    if overrides is None:
        return kept.select(*PLACE_KEY, *extra, *SUN_MEASURES)
    return apply_name_overrides(kept, overrides).select(*PLACE_KEY, "city_name", *extra, *SUN_MEASURES)


def day_rows(responses: DataFrame, variables: Sequence[str] = DAILY_NUMERIC) -> DataFrame:
    """One row per day of every usable response (retries included), with the numeric ``variables``."""
    exploded = usable_daily(responses).select(
        "fetch_id", *PLACE_KEY, "daily", F.posexplode(_d("time")).alias("i", "t"))
    sunrise = parse_local_datetime(F.get(_d("sunrise"), F.col("i")))
    sunset = parse_local_datetime(F.get(_d("sunset"), F.col("i")))
    return (exploded.select(
        "fetch_id", *PLACE_KEY, parse_date(F.col("t")).alias("day"),
        *[F.get(_d(v), F.col("i")).alias(v) for v in variables],
        sunrise.alias("sunrise"), sunset.alias("sunset"))
        .withColumn("daylight_minutes", daylight_minutes(F.col("sunrise"), F.col("sunset"))))


def state_days(responses: DataFrame) -> DataFrame:
    """Per state and day: places with a row, mean daylight and mean temperature."""
    used = F.struct(*[_d(f).alias(f) for f in ("time", "sunrise", "sunset", "temperature_2m_mean")])
    latest = latest_per_key(usable_daily(responses).select(*PLACE_KEY, *RESPONSE_ORDER, used.alias("daily")),
                            PLACE_KEY, RESPONSE_ORDER, ["fetch_id", "daily"])
    rows = day_rows(latest.withColumn("http_status", F.lit(200)), ["temperature_2m_mean"])
    per_place = rows.groupBy(*PLACE_KEY, "day").agg(
        F.sum("daylight_minutes").alias("s_light"), F.count("daylight_minutes").alias("n_light"),
        F.sum("temperature_2m_mean").alias("s_temp"), F.count("temperature_2m_mean").alias("n_temp"))
    out = per_place.groupBy("stateabbr", "day").agg(
        F.count(F.lit(1)).alias("places"),
        F.try_divide(F.sum("s_light").cast("double"), F.sum("n_light").cast("double")).alias("daylight_minutes"),
        F.try_divide(F.sum("s_temp"), F.sum("n_temp").cast("double")).alias("temperature"))
    return out.where(F.col("day").isNotNull())


def quarantine(responses: DataFrame) -> DataFrame:
    """Every failed, empty or malformed response (retries included), with the reason."""
    n = F.coalesce(F.size(_d("time")), F.lit(0))
    others = [*DAILY_NUMERIC, "sunrise", "sunset"]
    misaligned = F.lit(False)
    for v in others:
        misaligned = misaligned | _d(v).isNull() | (F.size(_d(v)) != n)
    null_value = F.exists(_d("time"), lambda x: x.isNull())
    for v in others:
        null_value = null_value | F.exists(_d(v), lambda x: x.isNull())
    bad_clock = (F.exists(_d("sunrise"), lambda s: ~s.rlike(VALID_CLOCK_TAIL))
                 | F.exists(_d("sunset"), lambda s: ~s.rlike(VALID_CLOCK_TAIL)))
    reason = (F.when((F.col("http_status") != 200) | F.col("daily").isNull(), "failed")
               .when(n == 0, "empty")
               .when(misaligned, "misaligned")
               .when(null_value, "null_value")
               .when(bad_clock, "bad_clock"))
    return (responses.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("fetch_id", *PLACE_KEY, "reason"))


def reference_daylight(responses: DataFrame, places: DataFrame) -> DataFrame:
    """Mean daylight by the original one-hour-digit sunrise reading, beside the correct one."""
    usable = keep_keys(usable_daily(responses), places, PLACE_KEY)
    n = days()
    ref = F.zip_with(head(_d("sunrise"), n), head(_d("sunset"), n),
                     lambda a, b: two_digit_hour_minutes(b) - one_digit_hour_minutes(a))
    stats = with_series_means(usable.select(*PLACE_KEY, *RESPONSE_ORDER, "daily"), 2).withColumn(
        "sunlight_reference", round_half_even(mean_of(ref.cast("array<double>")), 2))
    latest = latest_per_key(stats.drop("daily"), PLACE_KEY, RESPONSE_ORDER,
                            ["days", "sunlight_reference", "sunlight_hours"])
    return (latest.where(F.col("days") > 0)
            .select(*PLACE_KEY, "sunlight_reference", "sunlight_hours",
                    (F.col("sunlight_reference") - F.col("sunlight_hours")).alias("difference")))


def temperature_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state, n and approximate 10th, 50th and 90th percentiles of daily mean temperature."""
    temperatures = head(_d("temperature_2m_mean"), days()).alias("temperatures")
    latest = latest_per_key(usable_daily(responses).select(*PLACE_KEY, *RESPONSE_ORDER, temperatures),
                            PLACE_KEY, RESPONSE_ORDER, ["temperatures"])
    vals = (latest.select("stateabbr", F.explode("temperatures").alias("v"))
            .where(F.col("v").isNotNull()))
    q = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    return (vals.groupBy("stateabbr").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("stateabbr", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def sun_depression_all_places(responses: DataFrame, records: DataFrame,
                              overrides: DataFrame) -> DataFrame:
    """Per state: daylight, radiation and depression over every place having both.

    Each place's series means (from its last usable daily series) meet its
    latest extract record on the exact place key; both sides hold one row per
    place, so the join is a plain shuffle join without hot keys.
    """
    means = series_means(responses, overrides)
    health = (latest_place_records(type_place_records(records))
              .where(F.col("depression").isNotNull())
              .select(*PLACE_KEY, "depression"))
    return (means.join(health, PLACE_KEY)
            .groupBy("stateabbr")
            .agg(F.count(F.lit(1)).alias("places"),
                 round_half_even(F.avg("sunlight_hours"), 2).alias("sunlight_hours"),
                 round_half_even(F.avg("rad"), 2).alias("radiation"),
                 round_half_even(F.avg("depression"), 2).alias("depression")))


def longest_freezes(responses: DataFrame, records: DataFrame, freezing: float = 32.0) -> DataFrame:
    """Per place: its freezing days, the longest spell of them and depression.

    The dates are reduced inside each response row before the last response of a
    place is picked. Less its position in the ascending list of freezing dates, a
    date is the same for all dates of one spell.
    """
    cold = F.filter(F.arrays_zip(_d("time").alias("time"), _d("temperature_2m_mean").alias("value")),
                    lambda day: day["value"] < freezing)
    dates = F.array_sort(F.array_distinct(F.array_compact(F.transform(cold, lambda day: parse_date(day["time"])))))
    rows = usable_daily(responses).select(*PLACE_KEY, *RESPONSE_ORDER, F.size(_d("time")).alias("days"),
                                          dates.alias("dates"))
    latest = latest_per_key(rows, PLACE_KEY, RESPONSE_ORDER, ["days", "dates"]).where("days > 0")
    spells = latest.withColumn("spells", F.expr("transform(dates, (day, i) -> date_sub(day, i))")).select(
        *PLACE_KEY, F.coalesce(F.size("dates"), F.lit(0)).alias("freezing_days"), F.expr("""
            array_max(transform(array_distinct(spells), spell -> struct(
                size(filter(spells, other -> other = spell)) AS length,
                -unix_date(get(dates, int(array_position(spells, spell)) - 1)) AS earlier)))""").alias("longest"))
    health = latest_place_records(type_place_records(records)).select(*PLACE_KEY, "depression")
    return spells.join(health, PLACE_KEY, "left").select(
        *PLACE_KEY, "freezing_days", F.coalesce("longest.length", F.lit(0)).alias("longest_spell"),
        F.date_from_unix_date(-F.col("longest.earlier")).alias("spell_start"), "depression")


# Jobs of (spark, tables_dir).


def temperature_to_date(responses: DataFrame) -> DataFrame:
    """Per place and day of its last usable series: the day's mean temperature and the mean from the first day to it."""
    usable = usable_daily(responses)
    # Two plain arrays take a quarter of the memory of structs with the dates as text.
    latest = latest_per_key(usable.select(*PLACE_KEY, *RESPONSE_ORDER, F.transform(_d("time"), parse_date).alias("day"),
                                          head(_d("temperature_2m_mean"), days()).alias("temperature")),
                            PLACE_KEY, RESPONSE_ORDER, ["day", "temperature"])
    rows = latest.select(*PLACE_KEY, F.inline(F.arrays_zip("day", "temperature")))
    most_days = usable.agg(F.sum(F.greatest(days(), F.lit(0)).cast("long"))).first()[0] or 0
    return running_mean(rows, PLACE_KEY, [F.col("day")], "temperature", "temperature_to_date",
                        partitions=max(1, -(-most_days // DAYS_PER_TASK)))


def temperature_to_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_to_date(RawTables(spark, tables_dir).daily_series)


def longest_freezes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return longest_freezes(raw.daily_series, raw.place_records)

def daily_observations_job(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    return write_table(day_rows(RawTables(spark, tables_dir).daily_series),
                       output_path(spark, "daily_observations", out_dir))


def daily_sun_means_job(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    places = stored_largest_places(raw.place_records)
    return write_records(series_means(raw.daily_series, raw.name_overrides, places),
                         output_path(spark, "daily_sun_means", out_dir))


def daily_sun_means_all_places_job(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return write_table(series_means(raw.daily_series, raw.name_overrides),
                       output_path(spark, "daily_sun_means_all_places", out_dir))


def daily_series_quarantine_job(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    return write_table(quarantine(RawTables(spark, tables_dir).daily_series),
                       output_path(spark, "daily_quarantine", out_dir))


def state_daily_daylight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_days(RawTables(spark, tables_dir).daily_series)


def daylight_reference_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return reference_daylight(raw.daily_series, stored_largest_places(raw.place_records))


def approx_state_temperature_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_quantiles(RawTables(spark, tables_dir).daily_series)


def sun_depression_all_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return sun_depression_all_places(raw.daily_series, raw.place_records, raw.name_overrides)


# Reference SQL (DuckDB, raw tables as views) stating what the day-row and
# state-day jobs return; tests compare the jobs with it.

_DAY_ROWS_CTE = """
usable AS (
  SELECT fetch_id, stateabbr, placename, fetched_at, daily FROM daily_series
  WHERE http_status = 200 AND daily IS NOT NULL
),
days AS (
  SELECT fetch_id, stateabbr, placename, fetched_at, daily, i
  FROM usable, LATERAL (SELECT unnest(range(len(daily.time))) AS i)
),
day_rows AS (
  SELECT fetch_id, stateabbr, placename, fetched_at,
         try_strptime(daily.time[i + 1], '%Y-%m-%d')::DATE AS day,
         daily.temperature_2m_mean[i + 1] AS temperature_2m_mean,
         daily.apparent_temperature_mean[i + 1] AS apparent_temperature_mean,
         daily.shortwave_radiation_sum[i + 1] AS shortwave_radiation_sum,
         daily.precipitation_sum[i + 1] AS precipitation_sum,
         daily.rain_sum[i + 1] AS rain_sum,
         daily.snowfall_sum[i + 1] AS snowfall_sum,
         daily.precipitation_hours[i + 1] AS precipitation_hours,
         try_strptime(daily.sunrise[i + 1], '%Y-%m-%dT%H:%M') AS sunrise,
         try_strptime(daily.sunset[i + 1], '%Y-%m-%dT%H:%M') AS sunset
  FROM days
)"""

DAY_ROWS_SQL = "WITH " + _DAY_ROWS_CTE + """
SELECT fetch_id, stateabbr, placename, day, temperature_2m_mean, apparent_temperature_mean,
       shortwave_radiation_sum, precipitation_sum, rain_sum, snowfall_sum, precipitation_hours,
       sunrise, sunset, date_diff('minute', sunrise, sunset) AS daylight_minutes
FROM day_rows"""

STATE_DAYS_SQL = "WITH " + _DAY_ROWS_CTE + """,
last_response AS (
  SELECT stateabbr, placename, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
  FROM usable GROUP BY stateabbr, placename
),
picked AS (
  SELECT d.*, date_diff('minute', d.sunrise, d.sunset) AS daylight_minutes
  FROM day_rows d JOIN last_response l USING (stateabbr, placename, fetch_id)
)
SELECT stateabbr, day, count(DISTINCT placename) AS places,
       avg(daylight_minutes) AS daylight_minutes, avg(temperature_2m_mean) AS temperature
FROM picked WHERE day IS NOT NULL
GROUP BY stateabbr, day"""

# Means of the last usable series per place, as CTEs ending in ``place_means``;
# ``{scope}`` limits the responses (to the selected places, or to none). Means
# are rounded through a 10-decimal value, so one within 1e-9 of a tie goes to
# even, as bround does with the decimal form of a double.
PLACE_MEANS_CTE = """
last_series AS (
  SELECT * FROM (
    SELECT d.stateabbr, d.placename, d.daily,
           row_number() OVER (PARTITION BY d.stateabbr, d.placename ORDER BY d.fetched_at DESC, d.fetch_id DESC) AS rn
    FROM daily_series d WHERE d.http_status = 200 AND d.daily IS NOT NULL {scope})
  WHERE rn = 1
),
series_days AS (
  SELECT stateabbr, placename, daily, i
  FROM last_series, LATERAL (SELECT unnest(range(coalesce(len(daily.time), 0))) AS i)
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_matches(daily.sunrise[i + 1], '[0-9]{{2}}:[0-9]{{2}}$')
         THEN CAST(substr(daily.sunrise[i + 1], -5, 2) AS INTEGER) * 60 + CAST(right(daily.sunrise[i + 1], 2) AS INTEGER)
    END AS rise,
    CASE WHEN regexp_matches(daily.sunset[i + 1], '[0-9]{{2}}:[0-9]{{2}}$')
         THEN CAST(substr(daily.sunset[i + 1], -5, 2) AS INTEGER) * 60 + CAST(right(daily.sunset[i + 1], 2) AS INTEGER)
    END AS fall
  FROM series_days
),
means AS (
  SELECT stateabbr, placename,
         avg(daily.temperature_2m_mean[i + 1]) AS temp, avg(daily.apparent_temperature_mean[i + 1]) AS app_temp,
         avg(daily.shortwave_radiation_sum[i + 1]) AS rad, avg(daily.precipitation_sum[i + 1]) AS prec,
         avg(daily.rain_sum[i + 1]) AS rain, avg(daily.snowfall_sum[i + 1]) AS snow,
         avg(daily.precipitation_hours[i + 1]) AS prec_hours, avg(fall - rise) AS sunlight_hours
  FROM clocked GROUP BY stateabbr, placename
),
place_means AS (
  SELECT m.stateabbr, m.placename, coalesce(o.new_name, m.placename) AS city_name,
         round_even(CAST(temp AS DECIMAL(38, 10)), 2)::DOUBLE AS temp,
         round_even(CAST(app_temp AS DECIMAL(38, 10)), 2)::DOUBLE AS app_temp,
         round_even(CAST(rad AS DECIMAL(38, 10)), 2)::DOUBLE AS rad,
         round_even(CAST(prec AS DECIMAL(38, 10)), 2)::DOUBLE AS prec,
         round_even(CAST(rain AS DECIMAL(38, 10)), 2)::DOUBLE AS rain,
         round_even(CAST(snow AS DECIMAL(38, 10)), 2)::DOUBLE AS snow,
         round_even(CAST(prec_hours AS DECIMAL(38, 10)), 2)::DOUBLE AS prec_hours,
         round_even(CAST(sunlight_hours AS DECIMAL(38, 10)), 2)::DOUBLE AS sunlight_hours
  FROM means m
  LEFT JOIN (SELECT DISTINCT stateabbr, placename, new_name FROM name_overrides) o
    ON o.stateabbr = m.stateabbr AND o.placename = m.placename
)"""

SELECTED_SCOPE = ("AND EXISTS (SELECT 1 FROM selected s "
                   "WHERE s.stateabbr = d.stateabbr AND s.placename = d.placename)")

SUN_MEANS_SQL = ("WITH " + SELECTED_PLACES_CTE + "," + PLACE_MEANS_CTE.format(scope=SELECTED_SCOPE)
                 + "\nSELECT * FROM place_means")

SUN_MEANS_ALL_PLACES_SQL = "WITH " + PLACE_MEANS_CTE.format(scope="") + "\nSELECT * FROM place_means"

SUN_DEPRESSION_ALL_PLACES_SQL = ("WITH " + SELECTED_PLACES_CTE + "," + PLACE_MEANS_CTE.format(scope="") + """
SELECT m.stateabbr, count(*) AS places,
       round_even(CAST(avg(m.sunlight_hours) AS DECIMAL(38, 10)), 2)::DOUBLE AS sunlight_hours,
       round_even(CAST(avg(m.rad) AS DECIMAL(38, 10)), 2)::DOUBLE AS radiation,
       round_even(CAST(avg(l.depression) AS DECIMAL(38, 10)), 2)::DOUBLE AS depression
FROM place_means m JOIN latest l ON l.stateabbr = m.stateabbr AND l.placename = m.placename
WHERE l.depression IS NOT NULL
GROUP BY m.stateabbr""")

# Every rejected daily-series response with the first reason that applies.
QUARANTINE_SQL = """
WITH flagged AS (
  SELECT fetch_id, stateabbr, placename,
    CASE
      WHEN http_status <> 200 OR daily IS NULL THEN 'failed'
      WHEN coalesce(len(daily.time), 0) = 0 THEN 'empty'
      WHEN EXISTS (SELECT 1 FROM (SELECT unnest([daily.sunrise, daily.sunset]) AS a) WHERE a IS NULL OR len(a) <> len(daily.time))
        OR EXISTS (SELECT 1 FROM (SELECT unnest([daily.temperature_2m_mean, daily.apparent_temperature_mean,
                     daily.shortwave_radiation_sum, daily.precipitation_sum, daily.rain_sum,
                     daily.snowfall_sum, daily.precipitation_hours]) AS a) WHERE a IS NULL OR len(a) <> len(daily.time))
        THEN 'misaligned'
      WHEN list_bool_or(list_transform(daily.time, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.sunrise, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.sunset, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.temperature_2m_mean, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.apparent_temperature_mean, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.shortwave_radiation_sum, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.precipitation_sum, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.rain_sum, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.snowfall_sum, lambda x: x IS NULL))
        OR list_bool_or(list_transform(daily.precipitation_hours, lambda x: x IS NULL))
        THEN 'null_value'
      WHEN list_bool_or(list_transform(list_concat(daily.sunrise, daily.sunset),
             lambda x: NOT regexp_matches(x, '([01][0-9]|2[0-3]):[0-5][0-9]$')))
        THEN 'bad_clock'
    END AS reason
  FROM daily_series
)
SELECT * FROM flagged WHERE reason IS NOT NULL"""
