"""Requests to the four services, and a run that asks them all and keeps a ledger.

There is one request per selected place and point service, and one per page of each extract of the health service.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasana.plans.places import select_largest_places
from terrasana.plans.refresh import recorded_answers, recorded_pages
from terrasana.session import work_dir
from terrasana.sources.fetch import FetchResult, fetch_responses
from terrasana.sources.ledger import RequestLedger
from terrasana.sources.outputs import write_table
from terrasana.sources.raw import RawTables

# Fixed parameters of the daily-series request.
DAILY_START = "2020-11-01"
DAILY_END = "2021-03-31"
DAILY_VARIABLES = ("temperature_2m_mean,apparent_temperature_mean,sunrise,sunset,"
                   "shortwave_radiation_sum,precipitation_sum,rain_sum,snowfall_sum,"
                   "precipitation_hours")
DAILY_TIMEZONE = "America/Los_Angeles"
DAILY_UNITS = {"temperature_unit": "fahrenheit", "precipitation_unit": "inch"}


def coordinate_text(c: Column) -> Column:
    """A double as the shortest decimal text that reads back as the same double.

    Spark writes doubles with their shortest round-trip digits; values below
    1e-3 come out in E notation, so those are written out through a decimal.
    """
    plain = c.cast("string")
    tiny = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,30)").cast("string"), "0+$", ""),
                            r"\.$", "")
    return F.when(plain.contains("E"), tiny).otherwise(plain)


def build_requests(selected: DataFrame) -> DataFrame:
    """Three rows per selected place with both coordinates: climate, elevation, daily."""
    pts = selected.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "stateabbr", "placename", coordinate_text(F.col("lat")).alias("la"),
        coordinate_text(F.col("lon")).alias("lo"))
    lit = F.lit
    climate = F.create_map(lit("lat"), F.col("la"), lit("lon"), F.col("lo"))
    elevation = F.create_map(lit("latitude"), F.col("la"), lit("longitude"), F.col("lo"))
    daily = F.create_map(
        lit("latitude"), F.col("la"), lit("longitude"), F.col("lo"),
        lit("start_date"), lit(DAILY_START), lit("end_date"), lit(DAILY_END),
        lit("daily"), lit(DAILY_VARIABLES), lit("timezone"), lit(DAILY_TIMEZONE),
        *[x for k, v in DAILY_UNITS.items() for x in (lit(k), lit(v))])
    services = F.array(
        F.struct(lit("climate").alias("service"), climate.alias("params")),
        F.struct(lit("elevation").alias("service"), elevation.alias("params")),
        F.struct(lit("daily").alias("service"), daily.alias("params")))
    return pts.select("stateabbr", "placename", F.inline(services)).select(
        "service", "stateabbr", "placename", "params")


def extract_requests(pages: DataFrame) -> DataFrame:
    """A request per page of each extract, which asks for places above the extract's population threshold."""
    above = F.concat(F.lit("totalpopulation > "), F.col("scope"))
    return (pages.select(F.col("extract_threshold").cast("string").alias("scope"), F.col("page_no").cast("string").alias("item"))
            .distinct().select(F.lit("health").alias("service"), "scope", "item", F.create_map(F.lit("$where"), above).alias("params")))


def recordings(pages: DataFrame, answers: DataFrame, attempts: int) -> DataFrame:
    """What each of the first ``attempts`` attempts at a request gets from the recorded answers.

    A request is told by its service and ``address``: the page, or the point as written in its parameters. Its
    attempts get its recordings in the order in which they were received, and the last one again after that.
    """
    recorded = [F.col("response_id"), F.col("received_at"), F.col("http_status").alias("recorded_status"), F.col("body").alias("recorded_body")]
    rows = pages.select(F.lit("health").alias("service"), F.concat_ws(" ", "extract_threshold", "page_no").alias("address"), *recorded)
    point = F.concat_ws(" ", coordinate_text(F.col("latitude")), coordinate_text(F.col("longitude")))
    rows = rows.unionByName(answers.select("service", point.alias("address"), *recorded))
    received = Window.partitionBy("service", "address").orderBy("received_at", "response_id")
    first = rows.withColumn("number", F.row_number().over(received)).where(F.col("number") <= attempts)
    first = first.withColumn("last", F.lead("number").over(received).isNull())
    got_by = F.when(F.col("last"), F.sequence("number", F.lit(attempts))).otherwise(F.array("number"))
    return first.select("service", "address", "response_id", "recorded_status", "recorded_body", F.explode(got_by).alias("attempt"))


def replay(service: str, params: dict, status: int | None, body: str | None) -> FetchResult:
    """Answer a request with what was recorded for it."""
    return (None, None, "nothing recorded") if pd.isna(status) else (int(status), body, None)


def fetch_all(requests: DataFrame, recorded: DataFrame, ledger: RequestLedger, partitions: int) -> DataFrame:
    """Ask the recorded services for all ``requests`` through the ledger; returns how each request stands."""
    params = F.col("params")
    point = F.concat_ws(" ", F.coalesce(params["lat"], params["latitude"]), F.coalesce(params["lon"], params["longitude"]))
    address = F.when(F.col("service") == "health", F.concat_ws(" ", "scope", "item")).otherwise(point)

    def ask(due: DataFrame) -> DataFrame:
        met = due.withColumn("address", address).join(recorded, ["service", "address", "attempt"], "left")
        return fetch_responses(met, replay, partitions, also=["recorded_status", "recorded_body"])

    return ledger.run(requests, ask)


def resumable_fetch_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ask for all pages and all points of the largest places; ``state_dir`` keeps the ledger for later runs."""
    state_dir = state_dir or work_dir(spark, "fetch")
    ledger = RequestLedger(spark, f"{state_dir.rstrip('/')}/ledger", ["service", "scope", "item"])
    pages = recorded_pages(spark, tables_dir)
    points = build_requests(select_largest_places(RawTables(spark, tables_dir).place_records))
    points = points.withColumnsRenamed({"stateabbr": "scope", "placename": "item"})
    requests = write_table(extract_requests(pages).unionByName(points), work_dir(spark, "requests"))
    recorded = write_table(recordings(pages, recorded_answers(spark, tables_dir), ledger.attempts), work_dir(spark, "recordings"))
    return fetch_all(requests, recorded, ledger, partitions=4 * spark.sparkContext.defaultParallelism).withColumn(
        "attempts", F.col("attempts").cast("int"))


def fetch_request_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_requests(select_largest_places(RawTables(spark, tables_dir).place_records))
