"""Place extract jobs: typed records, largest places, health measures, names.

The health extract is the union of six population-threshold extracts, so one
place appears once per threshold below its population, pages can repeat, and a
place can be revised between extracts. Every job keys places on the exact pair
(stateabbr, placename) and, where one record per place is needed, uses the
record with the greatest ``record_seq``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.functions import parse_decimal, parse_whole, point_lat, point_lon
from terrasana.operators.latest import latest_per_key
from terrasana.operators.topk import top_k_per_group
from terrasana.schemas import HEALTH_MEASURES
from terrasana.session import work_dir
from terrasana.sources.outputs import (
    explode_keyed_documents,
    keyed_documents,
    output_path,
    write_keyed_documents,
    write_records,
    write_table,
)
from terrasana.sources.raw import RawTables

PLACE_KEY = ["stateabbr", "placename"]

# Raw measure fields of the extract and the names they are stored under.
MEASURE_FIELDS = {
    "depression": "depression_crudeprev",
    "mh_not_good": "mhlth_crudeprev",
    "sleep_less_7": "sleep_crudeprev",
    "no_leis_phy_act": "lpa_crudeprev",
}

LARGEST_PER_STATE = 3


def type_place_records(records: DataFrame) -> DataFrame:
    """Flat, typed rows: population, point and the four measures parsed."""
    return records.select(
        "record_seq", "extract_threshold", "stateabbr", "placename", "placefips",
        parse_whole("totalpopulation").alias("population"),
        point_lat("geolocation").alias("lat"),
        point_lon("geolocation").alias("lon"),
        *[parse_decimal(MEASURE_FIELDS[m]).alias(m) for m in HEALTH_MEASURES],
    )


def latest_place_records(typed: DataFrame, require_population: bool = False) -> DataFrame:
    """One row per place, the record with the greatest record_seq.

    Also reports ``first_record_seq``, the place's earliest record, which
    settles ties in source order. With ``require_population`` records without
    a whole-number population are ignored first.
    """
    rows = typed.where(F.col("population").isNotNull()) if require_population else typed
    values = ["record_seq", "extract_threshold", "placefips", "population", "lat", "lon",
              *HEALTH_MEASURES]
    return latest_per_key(rows, PLACE_KEY, ["record_seq"], values, first_of=["record_seq"])


def select_largest_places(records: DataFrame, k: int = LARGEST_PER_STATE) -> DataFrame:
    """The ``k`` most populous places of each state with their latest record."""
    return rank_places(latest_place_records(type_place_records(records), require_population=True), k)


def rank_places(latest: DataFrame, k: int = LARGEST_PER_STATE) -> DataFrame:
    """The ``k`` most populous of places that have one row each, ranked within their state.

    Ties on population go to the greater latitude, then longitude (nulls last),
    then to the place that appeared first in the extract.
    """
    order = [F.col("population").desc(), F.col("lat").desc_nulls_last(),
             F.col("lon").desc_nulls_last(), F.col("first_record_seq").asc()]
    return top_k_per_group(latest, ["stateabbr"], order, k, "rank")


def stored_largest_places(records: DataFrame) -> DataFrame:
    """The largest places written once and read back, for jobs that use them more than once."""
    return write_table(select_largest_places(records), work_dir(records.sparkSession, "selected-places"))


def apply_name_overrides(places: DataFrame, overrides: DataFrame,
                         out_col: str = "city_name") -> DataFrame:
    """Add ``out_col``: the override's new_name for the exact place, else placename.

    The override table is a fixed list of renames; identical copies of a row
    are collapsed before the join so a place never matches twice.
    """
    o = overrides.select(*PLACE_KEY, "new_name").dropDuplicates(PLACE_KEY)
    return (places.join(o, PLACE_KEY, "left")
                  .withColumn(out_col, F.coalesce("new_name", "placename"))
                  .drop("new_name"))


def clean_health_measures(selected: DataFrame, overrides: DataFrame) -> DataFrame:
    """The four parsed measures of each selected place, with its display name."""
    return (apply_name_overrides(selected, overrides)
            .select(*PLACE_KEY, "city_name", *HEALTH_MEASURES))


def display_names(records: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every distinct place with its display name and whether a rename applied."""
    places = records.select(*PLACE_KEY).distinct()
    o = overrides.select(*PLACE_KEY, "new_name").dropDuplicates(PLACE_KEY)
    return (places.join(o, PLACE_KEY, "left")
                  .select(*PLACE_KEY,
                          F.coalesce("new_name", "placename").alias("display_name"),
                          F.col("new_name").isNotNull().alias("renamed")))


def state_health_means(records: DataFrame) -> DataFrame:
    """Per state: places, and the plain mean of each measure over all its places."""
    latest = latest_place_records(type_place_records(records))
    return latest.groupBy("stateabbr").agg(
        F.count(F.lit(1)).alias("places"),
        *[F.avg(m).alias(m) for m in HEALTH_MEASURES])


def measure_completeness(records: DataFrame) -> DataFrame:
    """Per state: places, places missing each measure, and complete places."""
    latest = latest_place_records(type_place_records(records))
    complete = F.lit(True)
    for m in HEALTH_MEASURES:
        complete = complete & F.col(m).isNotNull()
    return latest.groupBy("stateabbr").agg(
        F.count(F.lit(1)).alias("places"),
        *[F.count_if(F.col(m).isNull()).alias(f"missing_{m}") for m in HEALTH_MEASURES],
        F.count_if(complete).alias("complete_places"))


def population_revisions(records: DataFrame) -> DataFrame:
    """Places whose records disagree on population, with the latest one."""
    typed = records.select(*PLACE_KEY, "record_seq",
                           parse_whole("totalpopulation").alias("population"))
    with_pop = F.when(F.col("population").isNotNull(), F.col("record_seq"))
    latest_pop = F.max_by("population", with_pop)
    out = typed.groupBy(*PLACE_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("population").alias("distinct_populations"),
        F.min("population").alias("min_population"),
        F.max("population").alias("max_population"),
        latest_pop.alias("latest_population"))
    return out.where(F.col("distinct_populations") >= 2)


def shared_place_names(records: DataFrame, overrides: DataFrame) -> DataFrame:
    """Names used in two or more states, and how many of their places are renamed."""
    pairs = records.select(*PLACE_KEY).distinct()
    o = overrides.select(*PLACE_KEY).distinct().withColumn("_o", F.lit(1))
    pairs = pairs.join(o, PLACE_KEY, "left")
    out = pairs.groupBy("placename").agg(
        F.count(F.lit(1)).alias("state_count"),
        F.sort_array(F.collect_list("stateabbr")).alias("states"),
        F.count("_o").alias("overridden"))
    return out.where(F.col("state_count") >= 2)


def threshold_membership(records: DataFrame) -> DataFrame:
    """Per extract threshold: records, places, places missed and places returned stale.

    A place is missed when its latest population exceeds the threshold but the
    extract did not return it, and stale when the extract returned it although
    its latest population does not exceed the threshold.
    """
    typed = records.select(*PLACE_KEY, "record_seq", "extract_threshold",
                           parse_whole("totalpopulation").alias("population"))
    # One row per place; the few thresholds are one value, so places are counted without a join.
    places = typed.groupBy(*PLACE_KEY).agg(
        F.max_by("population", F.when(F.col("population").isNotNull(), F.col("record_seq")))
         .alias("population"),
        F.collect_set("extract_threshold").alias("returned"))
    thresholds = typed.select(F.collect_set("extract_threshold")).scalar()
    flags = places.select("population", "returned", F.explode(thresholds).alias("extract_threshold")).select(
        "extract_threshold", F.expr("array_contains(returned, extract_threshold)").alias("returned"),
        F.coalesce(F.col("population") > F.col("extract_threshold"), F.lit(False)).alias("expected"))
    per = flags.groupBy("extract_threshold").agg(
        F.count_if("returned").alias("places"),
        F.count_if(F.col("expected") & ~F.col("returned")).alias("missed"),
        F.count_if(F.col("returned") & ~F.col("expected")).alias("stale"))
    counted = typed.groupBy("extract_threshold").agg(F.count(F.lit(1)).alias("records"))
    return counted.join(per, "extract_threshold", "left").select(
        "extract_threshold", "records",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("places", "missed", "stale")])


def approx_distinct_places(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state, a HyperLogLog++ estimate of distinct place codes."""
    return records.groupBy("stateabbr").agg(
        F.approx_count_distinct("placefips", rsd).cast("double").alias("approx_places"))


def approx_depression_median(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state, an approximate median of place depression over all places."""
    latest = latest_place_records(type_place_records(records)).where(F.col("depression").isNotNull())
    return latest.groupBy("stateabbr").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("depression", 0.5, accuracy).alias("median_depression"))


# Jobs of (spark, tables_dir).

def place_records_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_place_records(RawTables(spark, tables_dir).place_records)


def selected_points(selected: DataFrame) -> DataFrame:
    """One keyed document per state: placename -> [lat, lon], in rank order."""
    return keyed_documents(selected, "stateabbr", "placename", "rank", ["lat", "lon"])


def read_points(docs: DataFrame) -> DataFrame:
    """The (stateabbr, placename, rank, lat, lon) rows of selected-point documents."""
    return explode_keyed_documents(docs, "stateabbr", "placename", "rank", ["lat", "lon"])


def largest_places_job(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Selects the largest places, stores them and writes one points document per state."""
    sel = select_largest_places(RawTables(spark, tables_dir).place_records)
    stored = write_table(sel.select(*PLACE_KEY, "population", "lat", "lon", F.col("rank").cast("int")),
                         output_path(spark, "largest_places", out_dir))
    write_keyed_documents(selected_points(stored), "stateabbr",
                          output_path(spark, "selected_points", out_dir))
    return stored


def keyed_points_job(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """The selected points as one JSON line per state, as written and read back."""
    sel = select_largest_places(RawTables(spark, tables_dir).place_records)
    return write_keyed_documents(selected_points(sel), "stateabbr",
                                 output_path(spark, "selected_points", out_dir))


def health_measures_job(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    cleaned = clean_health_measures(select_largest_places(raw.place_records), raw.name_overrides)
    return write_records(cleaned, output_path(spark, "health_measures", out_dir))


def renamed_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return display_names(raw.place_records, raw.name_overrides)


def state_health_all_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_health_means(RawTables(spark, tables_dir).place_records)


def health_measure_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_completeness(RawTables(spark, tables_dir).place_records)


def population_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_revisions(RawTables(spark, tables_dir).place_records)


def shared_place_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return shared_place_names(raw.place_records, raw.name_overrides)


def threshold_membership_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threshold_membership(RawTables(spark, tables_dir).place_records)


def approx_distinct_places_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_places(RawTables(spark, tables_dir).place_records)


def approx_depression_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_depression_median(RawTables(spark, tables_dir).place_records)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the place jobs return; the tests compare the jobs with it.

_TYPED_RECORDS_CTE = r"""
typed AS (
  SELECT record_seq, extract_threshold, stateabbr, placename, placefips,
    CASE WHEN regexp_full_match(trim(totalpopulation), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(totalpopulation) AS BIGINT) END AS population,
    CASE WHEN len(geolocation.coordinates) >= 2 THEN geolocation.coordinates[2] END AS lat,
    CASE WHEN len(geolocation.coordinates) >= 2 THEN geolocation.coordinates[1] END AS lon,
    CASE WHEN regexp_full_match(trim(depression_crudeprev), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(depression_crudeprev) AS DOUBLE) END AS depression,
    CASE WHEN regexp_full_match(trim(mhlth_crudeprev), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(mhlth_crudeprev) AS DOUBLE) END AS mh_not_good,
    CASE WHEN regexp_full_match(trim(sleep_crudeprev), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(sleep_crudeprev) AS DOUBLE) END AS sleep_less_7,
    CASE WHEN regexp_full_match(trim(lpa_crudeprev), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(lpa_crudeprev) AS DOUBLE) END AS no_leis_phy_act
  FROM place_records
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stateabbr, placename ORDER BY record_seq DESC) AS rn
    FROM typed) WHERE rn = 1
)"""

TYPED_RECORDS_SQL = "WITH " + _TYPED_RECORDS_CTE + """
SELECT record_seq, extract_threshold, stateabbr, placename, placefips, population, lat, lon,
       depression, mh_not_good, sleep_less_7, no_leis_phy_act
FROM typed"""

LARGEST_PLACES_SQL = "WITH " + _TYPED_RECORDS_CTE + """,
with_pop AS (
  SELECT *, min(record_seq) OVER (PARTITION BY stateabbr, placename) AS first_seq,
         row_number() OVER (PARTITION BY stateabbr, placename ORDER BY record_seq DESC) AS prn
  FROM typed WHERE population IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stateabbr
           ORDER BY population DESC, lat DESC NULLS LAST, lon DESC NULLS LAST, first_seq) AS rank
  FROM with_pop WHERE prn = 1
)
SELECT stateabbr, placename, population, lat, lon, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3"""

HEALTH_MEASURES_SQL = "WITH " + _TYPED_RECORDS_CTE + """,
with_pop AS (
  SELECT *, min(record_seq) OVER (PARTITION BY stateabbr, placename) AS first_seq,
         row_number() OVER (PARTITION BY stateabbr, placename ORDER BY record_seq DESC) AS prn
  FROM typed WHERE population IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stateabbr
           ORDER BY population DESC, lat DESC NULLS LAST, lon DESC NULLS LAST, first_seq) AS rank
  FROM with_pop WHERE prn = 1
)
SELECT r.stateabbr, r.placename, coalesce(o.new_name, r.placename) AS city_name,
       r.depression, r.mh_not_good, r.sleep_less_7, r.no_leis_phy_act
FROM ranked r
LEFT JOIN (SELECT DISTINCT stateabbr, placename, new_name FROM name_overrides) o
  ON o.stateabbr = r.stateabbr AND o.placename = r.placename
WHERE r.rank <= 3"""

STATE_HEALTH_MEANS_SQL = "WITH " + _TYPED_RECORDS_CTE + """
SELECT stateabbr, count(*) AS places, avg(depression) AS depression, avg(mh_not_good) AS mh_not_good,
       avg(sleep_less_7) AS sleep_less_7, avg(no_leis_phy_act) AS no_leis_phy_act
FROM latest GROUP BY stateabbr"""

MEASURE_COMPLETENESS_SQL = "WITH " + _TYPED_RECORDS_CTE + """
SELECT stateabbr, count(*) AS places,
       count(*) FILTER (WHERE depression IS NULL) AS missing_depression,
       count(*) FILTER (WHERE mh_not_good IS NULL) AS missing_mh_not_good,
       count(*) FILTER (WHERE sleep_less_7 IS NULL) AS missing_sleep_less_7,
       count(*) FILTER (WHERE no_leis_phy_act IS NULL) AS missing_no_leis_phy_act,
       count(*) FILTER (WHERE depression IS NOT NULL AND mh_not_good IS NOT NULL
                        AND sleep_less_7 IS NOT NULL AND no_leis_phy_act IS NOT NULL) AS complete_places
FROM latest GROUP BY stateabbr"""

POPULATION_REVISIONS_SQL = "WITH " + _TYPED_RECORDS_CTE + """,
groups AS (
  SELECT stateabbr, placename, count(*) AS records, count(DISTINCT population) AS distinct_populations,
         min(population) AS min_population, max(population) AS max_population,
         arg_max(population, record_seq) FILTER (WHERE population IS NOT NULL) AS latest_population
  FROM typed GROUP BY stateabbr, placename
)
SELECT * FROM groups WHERE distinct_populations >= 2"""

DISPLAY_NAMES_SQL = """
SELECT p.stateabbr, p.placename, coalesce(o.new_name, p.placename) AS display_name,
       o.new_name IS NOT NULL AS renamed
FROM (SELECT DISTINCT stateabbr, placename FROM place_records) p
LEFT JOIN (SELECT DISTINCT stateabbr, placename, new_name FROM name_overrides) o
  ON o.stateabbr = p.stateabbr AND o.placename = p.placename"""

SHARED_PLACE_NAMES_SQL = """
WITH pairs AS (SELECT DISTINCT stateabbr, placename FROM place_records)
SELECT p.placename, count(*) AS state_count, list_sort(list(p.stateabbr)) AS states,
       count(o.placename) AS overridden
FROM pairs p
LEFT JOIN (SELECT DISTINCT stateabbr, placename FROM name_overrides) o
  ON o.stateabbr = p.stateabbr AND o.placename = p.placename
GROUP BY p.placename HAVING count(*) >= 2"""

# The selected places (three most populous per state) as CTEs ending in
# ``selected``, for the reference SQL of jobs built on the selection.
SELECTED_PLACES_CTE = _TYPED_RECORDS_CTE + """,
with_pop AS (
  SELECT *, min(record_seq) OVER (PARTITION BY stateabbr, placename) AS first_seq,
         row_number() OVER (PARTITION BY stateabbr, placename ORDER BY record_seq DESC) AS prn
  FROM typed WHERE population IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stateabbr
           ORDER BY population DESC, lat DESC NULLS LAST, lon DESC NULLS LAST, first_seq) AS rank
  FROM with_pop WHERE prn = 1
),
selected AS (SELECT * FROM ranked WHERE rank <= 3)"""

# Per extract threshold: records, places, places missed and places returned
# stale, against each place's latest readable population.
THRESHOLD_MEMBERSHIP_SQL = "WITH " + _TYPED_RECORDS_CTE + """,
latest_population AS (
  SELECT stateabbr, placename,
         arg_max(population, record_seq) FILTER (WHERE population IS NOT NULL) AS population
  FROM typed GROUP BY stateabbr, placename
),
returned AS (SELECT DISTINCT extract_threshold, stateabbr, placename FROM typed),
thresholds AS (
  SELECT extract_threshold, count(*) AS records, count(DISTINCT (stateabbr, placename)) AS places
  FROM typed GROUP BY extract_threshold
)
SELECT t.extract_threshold, t.records, t.places,
  (SELECT count(*) FROM latest_population l
   WHERE l.population > t.extract_threshold
     AND NOT EXISTS (SELECT 1 FROM returned r WHERE r.extract_threshold = t.extract_threshold
                     AND r.stateabbr = l.stateabbr AND r.placename = l.placename)) AS missed,
  (SELECT count(*) FROM returned r JOIN latest_population l USING (stateabbr, placename)
   WHERE r.extract_threshold = t.extract_threshold
     AND NOT coalesce(l.population > t.extract_threshold, false)) AS stale
FROM thresholds t"""
