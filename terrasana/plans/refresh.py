"""From the services' answers to the warehouse: parse saved answers into the raw tables and load from them.

The health service answers in pages, the climate, daily and elevation services answer for one
point each. Answers are kept as they came, failed ones too. An answer counts if its status is 200
and its body is one complete JSON value with the expected data; any other gives a row with an
``error``, and only its own data is lost. A run over saved answers asks no service again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasana import schemas
from terrasana.functions import is_json
from terrasana.plans.places import PLACE_KEY, select_largest_places
from terrasana.plans.reports import city_profiles
from terrasana.plans.warehouse import commit_warehouse
from terrasana.session import work_dir
from terrasana.sources.extract import ask_extracts, save_pages
from terrasana.sources.raw import RawTables, table_path
from terrasana.sources.store import TableStore

PAGES = "response_id long, extract_threshold int, page_no long, received_at timestamp_ntz, http_status int, body string"
ANSWERS = ("response_id long, service string, latitude double, longitude double, received_at timestamp_ntz, "
           "http_status int, body string")
PAGE_PLACES = [f for f in schemas.PLACE_RECORDS.fields
               if f.name not in ("record_seq", "extract_threshold", "extracted_at")]

# For each point service: its raw table, the names of the point's columns there, the column of its data, and its JSON.
SERVICES = {
    "climate": (schemas.CLIMATE_NORMALS, ("lat", "lon"), "result", "result"),
    "daily": (schemas.DAILY_SERIES, ("latitude", "longitude"), "daily", "daily"),
    "elevation": (schemas.ELEVATION_RESPONSES, ("latitude", "longitude"), "response", "elevation"),
}


def complete_json(body: Column, kind: T.DataType, opening: str) -> Column:
    """The value of a body that is one complete JSON value and begins with ``opening``, else null."""
    whole = F.concat(F.lit('{"value":'), body, F.lit("}"))
    outer = T.StructType([T.StructField("value", kind)])
    return F.when(F.ltrim(body).startswith(opening) & is_json(body), F.from_json(whole, outer)["value"])


def parse_pages(pages: DataFrame, last_by: Sequence[str] = ("response_id",)) -> DataFrame:
    """The place records of all pages, in the order of pages and places.

    Of several answers for one page, the last one that can be read counts; ``last_by`` says in which order.
    """
    places = complete_json(F.col("body"), T.ArrayType(T.StructType(PAGE_PLACES)), "[")
    read = pages.where("http_status = 200").withColumn("places", places).where("places IS NOT NULL")
    last = read.groupBy("extract_threshold", "page_no").agg(
        F.max_by(F.struct("received_at", "places"), F.struct(*last_by)).alias("page"))
    rows = last.select("extract_threshold", "page_no", F.col("page.received_at").alias("extracted_at"),
                       F.posexplode("page.places").alias("place_no", "place"))
    rows = rows.where("place.stateabbr IS NOT NULL AND place.placename IS NOT NULL")
    return rows.select((F.shiftleft("page_no", 20) + F.col("place_no")).alias("record_seq"), "extract_threshold",
                       "extracted_at", "place.*").select(schemas.PLACE_RECORDS.names)


def answers_for(places: DataFrame, recorded: DataFrame) -> DataFrame:
    """Each recorded answer for the point of each place, as it came; one row without answer where there is none."""
    services = F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service")
    points = places.where("lat IS NOT NULL AND lon IS NOT NULL").select(
        *PLACE_KEY, F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), services)
    return points.join(recorded, ["service", "latitude", "longitude"], "left")


def parse_answers(answers: DataFrame, service: str) -> DataFrame:
    """The answers of one point service as rows of its raw table, failures with their error."""
    schema, point, column, field = SERVICES[service]
    kind = schema[column].dataType
    inner = kind if service == "elevation" else T.StructType([T.StructField(field, kind)])
    value = complete_json(F.col("body"), inner, "{")
    rows = answers.where(F.col("service") == service).withColumn("_value", F.when(F.col("http_status") == 200, value))
    data = F.when(F.col("_value")[field].isNotNull(), F.col("_value") if service == "elevation" else F.col("_value")[field])
    error = (F.when(F.col("response_id").isNull(), "no answer")
             .when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.concat(F.lit("status "), F.coalesce(F.col("http_status").cast("string"), F.lit("missing"))))
             .when(F.col("_value").isNull(), "no complete JSON object")
             .when(data.isNull(), f"no {field} in the answer"))
    rows = rows.select(F.col("response_id").alias("fetch_id"), *PLACE_KEY, F.col("latitude").alias(point[0]),
                       F.col("longitude").alias(point[1]), F.col("received_at").alias("fetched_at"), "http_status",
                       error.alias("error"), data.alias(column), F.lit(None).cast("string").alias("timezone"))
    return rows.select(schema.names)


def refresh(pages: DataFrame, recorded: DataFrame, overrides: DataFrame, store: TableStore) -> DataFrame:
    """Save the answers of all four services in ``store``, load its five tables from them and return the city profiles.

    ``pages`` and ``recorded`` give the services' answers. Answers that the store has already are used instead, so a
    second run asks for nothing and leaves the same tables.
    """
    spark = store.spark

    def saved(name: str, answers: DataFrame) -> DataFrame:
        held = store.read(name)
        return store.commit(name, answers, "answers") if held is None else held

    records = parse_pages(saved("health_answers", pages))
    points = saved("point_answers", answers_for(select_largest_places(records), recorded))
    raw = RawTables.from_frames(spark, {
        "place_records": records, "name_overrides": overrides, "climate_normals": parse_answers(points, "climate"),
        "daily_series": parse_answers(points, "daily"), "elevation_responses": parse_answers(points, "elevation")})
    return city_profiles(commit_warehouse(raw, store))


# Jobs of (spark, tables_dir).

def recorded_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(ANSWERS).parquet(table_path(tables_dir, "recorded_responses"))


def recorded_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(table_path(tables_dir, "recorded_pages"))


def _fetched(spark: SparkSession, tables_dir: str, service: str) -> DataFrame:
    """Saves the answers for the largest places and returns those of one service in the form of its raw table."""
    places = select_largest_places(RawTables(spark, tables_dir).place_records)
    recorded = recorded_answers(spark, tables_dir).where(F.col("service") == service)
    answers = answers_for(places, recorded).where(F.col("service") == service)
    return parse_answers(TableStore(spark, work_dir(spark, f"{service}-answers")).commit(service, answers), service)


def health_extract_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the answered pages of the health extract and returns their place records."""
    store = TableStore(spark, work_dir(spark, "health-answers"))
    return parse_pages(store.commit("health_answers", recorded_pages(spark, tables_dir)))


def places_above(pages: DataFrame, population: int) -> DataFrame:
    """Places with more inhabitants than ``population``, asked of the smallest extract that has them all."""
    spark, path = pages.sparkSession, work_dir(pages.sparkSession, "saved-pages")
    save_pages(pages, path)
    threshold = pages.where(F.col("extract_threshold") <= population).agg(F.max("extract_threshold")).first()[0]
    wanted = (F.col("population") > population) & (F.col("extract_threshold") == (threshold or 0))
    return ask_extracts(spark, path, wanted)


def places_above_job(spark: SparkSession, tables_dir: str, population: int = 25_000) -> DataFrame:
    return places_above(recorded_pages(spark, tables_dir), population)


def climate_normals_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fetched(spark, tables_dir, "climate")


def daily_series_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fetched(spark, tables_dir, "daily")


def elevation_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fetched(spark, tables_dir, "elevation")


def refresh_from_services_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The whole way from recorded answers to city profiles; ``state_dir`` keeps answers and tables for later runs."""
    store = TableStore(spark, state_dir or work_dir(spark, "refresh"), schemas.WAREHOUSE)
    return refresh(recorded_pages(spark, tables_dir), recorded_answers(spark, tables_dir), RawTables(spark, tables_dir).name_overrides, store)
