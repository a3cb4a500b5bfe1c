"""Checks on how places are matched: by name alone, and between two deliveries of the extract."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.operators.latest import earliest_per_key, latest_per_key
from terrasana.plans.places import PLACE_KEY, SELECTED_PLACES_CTE, display_names, latest_place_records, type_place_records
from terrasana.plans.refresh import parse_pages, recorded_pages
from terrasana.plans.warehouse import latest_elevations
from terrasana.schemas import HEALTH_MEASURES
from terrasana.sources.raw import RawTables


def name_matches(records: DataFrame, responses: DataFrame, overrides: DataFrame) -> DataFrame:
    """What each place gets if values are loaded by display name alone, beside its own; only names of several places.

    Places come in the order in which their states and then they themselves first appear. A load by name keeps the
    first elevation and overwrites depression, so all places of a name end with the first one's elevation, of those
    that have one, and with the last one's depression, even if that is missing.
    """
    places = latest_per_key(type_place_records(records), PLACE_KEY, ["record_seq"], ["depression"], first_of=["record_seq"])
    states = records.groupBy("stateabbr").agg(F.min("record_seq").alias("state_seq"))
    order = ["state_seq", "stateabbr", "first_record_seq"]
    named = (places.join(states, "stateabbr").join(display_names(records, overrides), PLACE_KEY)
             .join(latest_elevations(responses), PLACE_KEY, "left").select(*PLACE_KEY, "display_name", "state_seq", "first_record_seq", "elevation", "depression"))
    first = earliest_per_key(named.where("elevation IS NOT NULL"), ["display_name"], order, ["elevation", "stateabbr"])
    last = latest_per_key(named, ["display_name"], order, ["depression", "stateabbr"])
    shared = named.groupBy("display_name").count().where("count > 1").select("display_name")
    return (named.join(shared, "display_name")
            .join(first.select("display_name", F.col("elevation").alias("loaded_elevation"), F.col("stateabbr").alias("elevation_from")),
                  "display_name", "left")
            .join(last.select("display_name", F.col("depression").alias("loaded_depression"), F.col("stateabbr").alias("depression_from")),
                  "display_name")
            .select(*PLACE_KEY, "display_name", "elevation", "loaded_elevation", "elevation_from", "depression",
                    "loaded_depression", "depression_from"))


def extract_changes(records: DataFrame, answers: DataFrame) -> DataFrame:
    """Places that the records of a new delivery (``answers``) add, leave out or change, and the fields that differ.

    A place's last record counts in ``records``, and in ``answers`` its record from the extract with the greatest
    threshold. Places without a difference have no row.
    """
    fields = sorted(["population", "lat", "lon", *HEALTH_MEASURES])
    old = latest_place_records(type_place_records(records)).select(*PLACE_KEY, F.struct(*fields).alias("old"))
    new = latest_per_key(type_place_records(answers), PLACE_KEY, ["extract_threshold", "record_seq"], fields).select(
        *PLACE_KEY, F.struct(*fields).alias("new"))
    differs = {f: ~F.col("old")[f].eqNullSafe(F.col("new")[f]) for f in fields}
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "not_returned")
              .when(reduce(or_, differs.values()), "changed"))
    changed = F.array_compact(F.array(*[F.when(d, F.lit(f)) for f, d in differs.items()]))
    return (old.join(new, PLACE_KEY, "full").withColumn("change", change).where("change IS NOT NULL")
            .select(*PLACE_KEY, "change", F.when(F.col("change") == "changed", changed).alias("changed_fields"),
                    *[F.col(f"{side}.{f}").alias(f"{side}_{f}") for f in ("population", "depression") for side in ("old", "new")]))


def name_match_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return name_matches(raw.place_records, raw.elevation_responses, raw.name_overrides)


def extract_refresh_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the last readable answers of the health service with the loaded extract."""
    answers = parse_pages(recorded_pages(spark, tables_dir), last_by=["received_at", "response_id"])
    return extract_changes(RawTables(spark, tables_dir).place_records, answers)


# Reference SQL (DuckDB, raw tables as views); a test compares the audit with it.
NAME_MATCHES_SQL = "WITH " + SELECTED_PLACES_CTE + """,
elevations AS (
  SELECT stateabbr, placename, arg_max(response.elevation[1], (fetched_at, fetch_id)) AS elevation
  FROM elevation_responses WHERE http_status = 200 AND len(response.elevation) >= 1 GROUP BY ALL
),
places AS (
  SELECT l.stateabbr, l.placename, coalesce(o.new_name, l.placename) AS display_name, e.elevation, l.depression,
         row_number() OVER (ORDER BY s.seq, l.stateabbr, p.seq) AS place_no
  FROM latest l
  JOIN (SELECT stateabbr, min(record_seq) AS seq FROM place_records GROUP BY ALL) s USING (stateabbr)
  JOIN (SELECT stateabbr, placename, min(record_seq) AS seq FROM place_records GROUP BY ALL) p USING (stateabbr, placename)
  LEFT JOIN (SELECT DISTINCT * FROM name_overrides) o USING (stateabbr, placename)
  LEFT JOIN elevations e USING (stateabbr, placename)
)
SELECT stateabbr, placename, display_name, elevation,
  first_value(elevation IGNORE NULLS) OVER whole AS loaded_elevation,
  first_value(CASE WHEN elevation IS NOT NULL THEN stateabbr END IGNORE NULLS) OVER whole AS elevation_from,
  depression, last_value(depression) OVER whole AS loaded_depression, last_value(stateabbr) OVER whole AS depression_from
FROM places
WINDOW whole AS (PARTITION BY display_name ORDER BY place_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY count(*) OVER (PARTITION BY display_name) > 1"""
