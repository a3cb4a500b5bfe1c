"""Data-quality reports over the responses: failures per service, coverage per state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.operators.bounded import keep_keys
from terrasana.plans.climate import WINTER_MEANS_CTE, winter_means
from terrasana.plans.daily import PLACE_MEANS_CTE, SELECTED_SCOPE, series_means
from terrasana.plans.places import PLACE_KEY, stored_largest_places
from terrasana.plans.warehouse import usable_elevations
from terrasana.sources.raw import RawTables


def service_responses(climate: DataFrame, daily: DataFrame, elevation: DataFrame) -> DataFrame:
    """(service, http_status, place) of every response; repeated elevation deliveries once."""
    cols = ["http_status", *PLACE_KEY]
    return (climate.select(F.lit("climate").alias("service"), *cols)
            .unionByName(daily.select(F.lit("daily").alias("service"), *cols))
            .unionByName(elevation.dropDuplicates(["fetch_id"])
                         .select(F.lit("elevation").alias("service"), *cols)))


def failure_report(responses: DataFrame) -> DataFrame:
    """Per service and status: responses, places, and places never answered with 200."""
    per_place = responses.groupBy("service", "http_status", *PLACE_KEY).agg(
        F.count(F.lit(1)).alias("_n"))
    ok = (per_place.where(F.col("http_status") == 200)
          .select("service", *PLACE_KEY).withColumn("_ok", F.lit(True)))
    flagged = per_place.join(ok, ["service", *PLACE_KEY], "left")
    never_ok = (F.col("http_status") != 200) & F.col("_ok").isNull()
    return flagged.groupBy("service", "http_status").agg(
        F.sum("_n").alias("responses"),
        F.count(F.lit(1)).alias("places"),
        F.count_if(never_ok).alias("places_never_ok"))


def coverage(raw: RawTables) -> DataFrame:
    """Per state: selected places and how many have climate, daily and elevation data."""
    selected = stored_largest_places(raw.place_records).select(*PLACE_KEY)
    climate = winter_means(raw.climate_normals, raw.name_overrides, selected).select(
        *PLACE_KEY, F.lit(True).alias("_c"))
    daily = series_means(raw.daily_series, None, selected).select(*PLACE_KEY, F.lit(True).alias("_d"))
    elev = (keep_keys(usable_elevations(raw.elevation_responses), selected, PLACE_KEY)
            .select(*PLACE_KEY).distinct().withColumn("_e", F.lit(True)))
    j = (selected.join(climate, PLACE_KEY, "left").join(daily, PLACE_KEY, "left")
         .join(elev, PLACE_KEY, "left"))
    c, d, e = (F.col(x).isNotNull() for x in ("_c", "_d", "_e"))
    return j.groupBy("stateabbr").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count_if(c).alias("with_climate"),
        F.count_if(d).alias("with_daily"),
        F.count_if(e).alias("with_elevation"),
        F.count_if(c & d & e).alias("complete"))


def fetch_failure_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return failure_report(service_responses(raw.climate_normals, raw.daily_series,
                                            raw.elevation_responses))


def enrichment_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage(RawTables(spark, tables_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# failure report; the tests compare the job with it.
FETCH_FAILURES_SQL = """
WITH responses AS (
  SELECT 'climate' AS service, stateabbr, placename, http_status FROM climate_normals
  UNION ALL
  SELECT 'daily', stateabbr, placename, http_status FROM daily_series
  UNION ALL
  SELECT 'elevation', stateabbr, placename, http_status
  FROM (SELECT DISTINCT ON (fetch_id) * FROM elevation_responses)
),
ok AS (SELECT DISTINCT service, stateabbr, placename FROM responses WHERE http_status = 200)
SELECT r.service, r.http_status, count(*) AS responses,
       count(DISTINCT (r.stateabbr, r.placename)) AS places,
       CASE WHEN r.http_status = 200 THEN 0
            ELSE count(DISTINCT CASE WHEN ok.service IS NULL THEN (r.stateabbr, r.placename) END) END
         AS places_never_ok
FROM responses r
LEFT JOIN ok ON ok.service = r.service AND ok.stateabbr = r.stateabbr AND ok.placename = r.placename
GROUP BY r.service, r.http_status"""

# Coverage of the selected places by usable climate, daily and elevation data.
COVERAGE_SQL = "WITH " + WINTER_MEANS_CTE + "," + PLACE_MEANS_CTE.format(scope=SELECTED_SCOPE) + """,
elev AS (
  SELECT DISTINCT stateabbr, placename FROM elevation_responses
  WHERE http_status = 200 AND len(response.elevation) >= 1
)
SELECT s.stateabbr, count(*) AS selected, count(w.placename) AS with_climate,
       count(p.placename) AS with_daily, count(e.placename) AS with_elevation,
       count(*) FILTER (WHERE w.placename IS NOT NULL AND p.placename IS NOT NULL
                        AND e.placename IS NOT NULL) AS complete
FROM selected s
LEFT JOIN winter_means w ON w.stateabbr = s.stateabbr AND w.placename = s.placename
LEFT JOIN place_means p ON p.stateabbr = s.stateabbr AND p.placename = s.placename
LEFT JOIN elev e ON e.stateabbr = s.stateabbr AND e.placename = s.placename
GROUP BY s.stateabbr"""
