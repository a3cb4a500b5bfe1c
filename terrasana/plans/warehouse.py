"""The five warehouse tables: state, weather, health, elevation and sun.

Loads follow the original loader's rules, expressed as set operations:

* state: a dimension of state codes; unseen codes are appended with the next
  ids, in order of each code's first record.
* weather: the city table, one row per selected place with a usable winter
  climate, converted to Fahrenheit and rounded; keyed on (state_id,
  city_name), ids in state then rank order; present keys are skipped. Its files
  also hold the exact place of each city, as two places of a state can share a
  display name.
* health and sun: upserts keyed on the weather row's id (replace the row with
  the same id, keep the rest, never delete), found through the exact place.
* elevation: inserted once per city id from the place's latest usable
  elevation response.

Each load is a pure function of (source rows, current table) returning the new
table. ``warehouse_build`` commits the tables in parent-before-child order
through a versioned store, so a table is replaced whole or not at all and a
rerun changes nothing.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrasana import schemas
from terrasana.functions import kelvin_to_fahrenheit, round_half_even
from terrasana.operators.bounded import keep_keys
from terrasana.operators.latest import latest_per_key
from terrasana.operators.ordered import number_rows
from terrasana.plans.climate import WINTER_MEANS_CTE, winter_means
from terrasana.plans.daily import PLACE_MEANS_CTE, SELECTED_SCOPE, series_means
from terrasana.plans.places import (
    PLACE_KEY,
    clean_health_measures,
    stored_largest_places,
)
from terrasana.schemas import HEALTH_MEASURES, SUN_MEASURES
from terrasana.session import work_dir
from terrasana.sources.raw import RawTables
from terrasana.sources.store import TableStore

TABLES = ["state", "weather", "health", "elevation", "sun"]
CITY_ORDER = ["state_id", "rank", "placename"]  # of the cities' ids
WEATHER_VALUES = ["temp", "pressure", "humidity", "clouds"]


class WarehouseSources:
    """Source rows of every table, derived lazily from the raw inputs."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def selected(self) -> DataFrame:
        return stored_largest_places(self.raw.place_records)

    def state_codes(self) -> DataFrame:
        """Distinct state codes with the record_seq of their first record."""
        return (self.raw.place_records.groupBy(F.col("stateabbr").alias("state_abbr"))
                .agg(F.min("record_seq").alias("ord")))

    def weather_rows(self) -> DataFrame:
        """Winter climate rows of selected places in Fahrenheit, rounded, with rank."""
        winter = winter_means(self.raw.climate_normals, self.raw.name_overrides, self.selected)
        return city_climate(winter.join(self.selected.select(*PLACE_KEY, "rank"), PLACE_KEY, "inner"))

    def health_rows(self) -> DataFrame:
        return clean_health_measures(self.selected, self.raw.name_overrides)

    def sun_rows(self) -> DataFrame:
        return series_means(self.raw.daily_series, self.raw.name_overrides, self.selected)

    def elevation_rows(self) -> DataFrame:
        """Latest usable elevation of each selected place."""
        return latest_elevations(self.raw.elevation_responses, self.selected)


def city_climate(winter: DataFrame) -> DataFrame:
    """The rows of the weather table, before they get ids, from named and ranked winter means."""
    return winter.select(*PLACE_KEY, "city_name", "rank",
                         round_half_even(kelvin_to_fahrenheit("temp_medium"), 2).alias("temp"),
                         round_half_even("pressure_medium", 2).alias("pressure"),
                         round_half_even("humidity_medium", 2).alias("humidity"),
                         round_half_even("clouds_medium", 2).alias("clouds"))


def usable_elevations(responses: DataFrame) -> DataFrame:
    arr = F.col("response")["elevation"]
    return responses.where((F.col("http_status") == 200) & (F.size(arr) >= 1))


def latest_elevations(responses: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Per place, or per one of the stored ``places``, element 0 of its last usable elevation response.

    Repeated deliveries of one fetch_id are identical, so they cannot change
    which response is last.
    """
    usable = usable_elevations(responses)
    if places is not None:
        usable = keep_keys(usable, places, PLACE_KEY)
    rows = usable.select(*PLACE_KEY, "fetched_at", "fetch_id",
                         F.get(F.col("response")["elevation"], 0).alias("elevation"))
    return latest_per_key(rows, PLACE_KEY, ["fetched_at", "fetch_id"], ["fetch_id", "elevation"])


def next_id(target: DataFrame | None, id_col: str, first: int):
    """The first free id: one past the table's highest, or ``first`` when empty."""
    if target is None:
        return F.lit(first).cast("bigint")
    top = target.select(F.max(id_col)).scalar()
    return F.coalesce(top + 1, F.lit(first)).cast("bigint")


def load_state(codes: DataFrame, target: DataFrame | None = None,
               limit: int | None = None) -> DataFrame:
    """Append unseen state codes with the next ids in order of first appearance.

    ``codes`` has (state_abbr, ord). States form a small dimension, so the
    numbering window runs over at most one row per state code.
    """
    new = codes if target is None else codes.join(target.select("state_abbr"), "state_abbr", "left_anti")
    if limit is not None:
        new = new.orderBy("ord", "state_abbr").limit(limit)
    start = next_id(target, "id", 0)
    w = Window.orderBy("ord", "state_abbr")
    added = new.select((start + F.row_number().over(w) - 1).cast("bigint").alias("id"), "state_abbr")
    return added if target is None else target.unionByName(added)


def weather_candidates(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Weather rows with their state_id; rows of states not yet loaded wait."""
    st = state.select(F.col("id").alias("state_id"), F.col("state_abbr").alias("stateabbr"))
    return rows.join(st, "stateabbr", "inner")


def load_weather(candidates: DataFrame, target: DataFrame | None = None,
                 limit: int | None = None, loaded_by: Sequence[str] = ("state_id", "city_name")) -> DataFrame:
    """Append cities that aren't loaded, ids after the highest.

    A city counts as loaded if the table has its ``loaded_by`` columns. Places of one load that share a display
    name are all kept.
    """
    new = candidates
    if target is not None:
        new = new.join(target.select(*loaded_by), list(loaded_by), "left_anti")
    if limit is not None:
        new = new.orderBy("state_id", "rank", "placename").limit(limit)
    start = next_id(target, "id", 1)
    added = number_rows(new, [F.col(c) for c in CITY_ORDER], "id", start)
    added = added.select(*schemas.CITIES.names)
    return added if target is None else target.unionByName(added)


def city_keys(weather: DataFrame) -> DataFrame:
    """The id, state and name of every loaded city with its exact place."""
    return weather.select(F.col("id").alias("city_id"), "state_id", "city_name", *PLACE_KEY)


def upsert(source: DataFrame, target: DataFrame | None, key: str = "city_id") -> DataFrame:
    """Replace target rows that share ``key`` with a source row; keep the rest."""
    if target is None:
        return source
    return target.join(source.select(key), key, "left_anti").unionByName(source)


def of_cities(rows: DataFrame, keys: DataFrame, values: Sequence[str]) -> DataFrame:
    """``values`` of the places in ``rows`` that are loaded cities, under the city's id and name."""
    return rows.select(*PLACE_KEY, *values).join(keys, PLACE_KEY).select("city_id", "city_name", "state_id", *values)


def load_elevation(source: DataFrame, target: DataFrame | None = None,
                   limit: int | None = None) -> DataFrame:
    """Insert cities not yet loaded; a loaded city_id is never loaded again."""
    new = source if target is None else source.join(target.select("city_id"), "city_id", "left_anti")
    if limit is not None:
        new = new.orderBy("city_id").limit(limit)
    return new if target is None else target.unionByName(new)


class Warehouse:
    """The five tables loaded into empty targets, built lazily on first use.

    Every other table refers to the selected places, the state table and the
    weather table, so each is stored once in the session's checkpoint folder:
    later plans start from those files instead of repeating the selection, and
    a lost executor does not force it to be recomputed.
    """

    def __init__(self, raw: RawTables, checkpoint: bool = True):
        self.src = WarehouseSources(raw)
        self._checkpoint = checkpoint
        self._tables = {}

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self._checkpoint else df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = getattr(self, f"_build_{name}")()
        return self._tables[name]

    def _build_state(self):
        return self._keep(load_state(self.src.state_codes()))

    def _build_weather(self):
        return load_weather(weather_candidates(self.src.weather_rows(), self["state"]))

    def keys(self):
        if "_keys" not in self._tables:
            self._tables["_keys"] = city_keys(self["weather"])
        return self._tables["_keys"]

    def _build_health(self):
        return upsert(of_cities(self.src.health_rows(), self.keys(), HEALTH_MEASURES), None)

    def _build_elevation(self):
        return load_elevation(of_cities(self.src.elevation_rows(), self.keys(), ["elevation"]))

    def _build_sun(self):
        return upsert(of_cities(self.src.sun_rows(), self.keys(), SUN_MEASURES), None)


def build_tables(raw: RawTables) -> Warehouse:
    """All five tables loaded into empty targets, indexable by table name."""
    return Warehouse(raw)


def load_report(tables: dict) -> DataFrame:
    """One row per table: row count and highest id (0 when empty)."""
    parts = []
    for name in TABLES:
        id_col = schemas.WAREHOUSE_ID[name]
        parts.append(tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("max_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def commit_warehouse(raw: RawTables, store: TableStore, label: str = "build",
                     names: list[str] | None = None) -> dict:
    """Load the tables into the store, parents first, each committed whole.

    Children are computed from the committed parents read back, which also
    cuts the plan's lineage at every table. Loading into a store that already
    holds the tables skips loaded keys and upserts the rest, so a rerun on the
    same inputs writes identical tables. ``names`` limits the load to those
    tables and the parents they need.
    """
    wanted = set(names or TABLES)
    src = WarehouseSources(raw)
    out = {"state": store.commit("state", load_state(src.state_codes(), store.read("state")), label)}
    if wanted == {"state"}:
        return out
    out["weather"] = store.commit("weather", load_weather(
        weather_candidates(src.weather_rows(), out["state"]), store.read("weather", schemas.CITIES)), label)
    keys = city_keys(store.read("weather", schemas.CITIES))
    children = {
        "health": lambda: upsert(of_cities(src.health_rows(), keys, HEALTH_MEASURES), store.read("health")),
        "elevation": lambda: load_elevation(of_cities(src.elevation_rows(), keys, ["elevation"]),
                                            store.read("elevation")),
        "sun": lambda: upsert(of_cities(src.sun_rows(), keys, SUN_MEASURES), store.read("sun")),
    }
    # The three child tables depend only on the committed parents, so their
    # jobs are submitted together and share the executors; each table still
    # commits whole, and a failure in any of them fails the load.
    todo = [name for name in children if name in wanted]
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        futures = {name: pool.submit(lambda n: store.commit(n, children[n](), label), name)
                   for name in todo}
    for name, future in futures.items():
        out[name] = future.result()
    return out


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, work_dir(spark, label), schemas.WAREHOUSE)


# Jobs of (spark, tables_dir). Each table job commits the table (and the
# parents it needs) into a new store and returns the committed table.

def _committed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    store = new_store(spark, f"warehouse-{name}")
    return commit_warehouse(RawTables(spark, tables_dir), store, names=[name])[name]


def state_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _committed(spark, tables_dir, "state")


def weather_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _committed(spark, tables_dir, "weather")


def health_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _committed(spark, tables_dir, "health")


def elevation_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _committed(spark, tables_dir, "elevation")


def sun_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _committed(spark, tables_dir, "sun")


def warehouse_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five tables to a new store and report their sizes."""
    store = new_store(spark, "warehouse")
    return load_report(commit_warehouse(RawTables(spark, tables_dir), store))


# Reference SQL (DuckDB, raw tables as views) for the state and weather tables
# loaded into empty targets; tests compare the table jobs with it.

_STATE_IDS_CTE = """
state_ids AS (
  SELECT stateabbr, row_number() OVER (ORDER BY min(record_seq), stateabbr) - 1 AS state_id
  FROM place_records GROUP BY stateabbr
)"""

STATE_TABLE_SQL = "WITH " + _STATE_IDS_CTE + """
SELECT CAST(state_id AS BIGINT) AS id, stateabbr AS state_abbr FROM state_ids"""

WEATHER_TABLE_SQL = "WITH " + WINTER_MEANS_CTE + "," + _STATE_IDS_CTE + """,
rows AS (
  SELECT w.*, s.rank, i.state_id
  FROM winter_means w
  JOIN selected s ON s.stateabbr = w.stateabbr AND s.placename = w.placename
  JOIN state_ids i ON i.stateabbr = w.stateabbr
)
SELECT CAST(row_number() OVER (ORDER BY state_id, rank, placename) AS BIGINT) AS id, city_name,
       CAST(state_id AS BIGINT) AS state_id,
       round_even(CAST(temp_medium * 1.8 - 459.67 AS DECIMAL(38, 10)), 2)::DOUBLE AS temp,
       round_even(CAST(pressure_medium AS DECIMAL(38, 10)), 2)::DOUBLE AS pressure,
       round_even(CAST(humidity_medium AS DECIMAL(38, 10)), 2)::DOUBLE AS humidity,
       round_even(CAST(clouds_medium AS DECIMAL(38, 10)), 2)::DOUBLE AS clouds
FROM rows"""

# All five tables loaded into empty targets, as CTEs ending in state_table,
# weather_table, health_table, sun_table and elevation_table; the report SQL
# builds on them.
WAREHOUSE_CTE = (WINTER_MEANS_CTE + "," + PLACE_MEANS_CTE.format(scope=SELECTED_SCOPE) + ","
                 + _STATE_IDS_CTE + """,
state_table AS (SELECT CAST(state_id AS BIGINT) AS id, stateabbr AS state_abbr FROM state_ids),
city_rows AS (
  SELECT CAST(row_number() OVER (ORDER BY i.state_id, s.rank, w.placename) AS BIGINT) AS id,
         w.stateabbr, w.placename, w.city_name,
         CAST(i.state_id AS BIGINT) AS state_id,
         round_even(CAST(w.temp_medium * 1.8 - 459.67 AS DECIMAL(38, 10)), 2)::DOUBLE AS temp,
         round_even(CAST(w.pressure_medium AS DECIMAL(38, 10)), 2)::DOUBLE AS pressure,
         round_even(CAST(w.humidity_medium AS DECIMAL(38, 10)), 2)::DOUBLE AS humidity,
         round_even(CAST(w.clouds_medium AS DECIMAL(38, 10)), 2)::DOUBLE AS clouds
  FROM winter_means w
  JOIN selected s ON s.stateabbr = w.stateabbr AND s.placename = w.placename
  JOIN state_ids i ON i.stateabbr = w.stateabbr
),
weather_table AS (SELECT id, city_name, state_id, temp, pressure, humidity, clouds FROM city_rows),
loaded_cities AS (
  SELECT t.id AS city_id, t.state_id, t.city_name, t.stateabbr, t.placename FROM city_rows t
),
health_table AS (
  SELECT k.city_id, k.city_name, k.state_id, s.depression, s.mh_not_good, s.sleep_less_7, s.no_leis_phy_act
  FROM selected s JOIN loaded_cities k ON k.stateabbr = s.stateabbr AND k.placename = s.placename
),
sun_table AS (
  SELECT k.city_id, k.city_name, k.state_id, m.temp, m.app_temp, m.rad, m.prec, m.rain, m.snow,
         m.prec_hours, m.sunlight_hours
  FROM place_means m JOIN loaded_cities k ON k.stateabbr = m.stateabbr AND k.placename = m.placename
),
last_elevation AS (
  SELECT * FROM (
    SELECT e.stateabbr, e.placename, e.response.elevation[1] AS elevation,
           row_number() OVER (PARTITION BY e.stateabbr, e.placename ORDER BY e.fetched_at DESC, e.fetch_id DESC) AS rn
    FROM elevation_responses e
    WHERE e.http_status = 200 AND len(e.response.elevation) >= 1
      AND EXISTS (SELECT 1 FROM selected s WHERE s.stateabbr = e.stateabbr AND s.placename = e.placename))
  WHERE rn = 1
),
elevation_table AS (
  SELECT k.city_id, k.city_name, k.state_id, e.elevation
  FROM last_elevation e JOIN loaded_cities k ON k.stateabbr = e.stateabbr AND k.placename = e.placename
)""")

HEALTH_TABLE_SQL = "WITH " + WAREHOUSE_CTE + "\nSELECT * FROM health_table"
SUN_TABLE_SQL = "WITH " + WAREHOUSE_CTE + "\nSELECT * FROM sun_table"
ELEVATION_TABLE_SQL = "WITH " + WAREHOUSE_CTE + "\nSELECT * FROM elevation_table"
