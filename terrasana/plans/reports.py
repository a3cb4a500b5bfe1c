"""Reports on the warehouse tables: state overview, rankings, fits and charts.

Every report reads the five tables of a warehouse (a dict of DataFrames) and
returns one DataFrame. State-level results hold one row per state, so the few
global steps over them (scaling extrema, ranking, carrying values forward)
work on small inputs, though none needs them in one task; city-level joins are equi-joins on the city id.
"""

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.functions import round_half_even, text_decimals
from terrasana.operators.fit import ols, pearson, simple_fit
from terrasana.operators.ordered import fill_forward, number_rows
from terrasana.operators.scaling import min_max_scale
from terrasana.plans.warehouse import WAREHOUSE_CTE, build_tables, commit_warehouse, new_store
from terrasana.schemas import HEALTH_MEASURES
from terrasana.session import work_dir
from terrasana.sources.outputs import output_path, write_lines, write_records, write_table
from terrasana.sources.raw import RawTables

# Overview columns, in order, and the health measure each is the mean of.
OVERVIEW_COLUMNS = {
    "depression_avg": "depression",
    "mental_health_not_good_avg": "mh_not_good",
    "sleep_less_than_7_avg": "sleep_less_7",
    "no_leisure_physical_activity_avg": "no_leis_phy_act",
}

# Radar axes in drawing order.
RADAR_AXES = ["mh_not_good", "depression", "no_leis_phy_act", "sleep_less_7"]
RADAR_SHRINK = 4 / 5

# Fixed viewports of the scatter charts: (low, high) of x; y is depression.
DEPRESSION_VIEW = (12.0, 30.0)
X_VIEWS = {
    "sunlight": (580.0, 680.0),
    "radiation": (0.0, 20.0),
    "temperature": (20.0, 90.0),
    "elevation": (-100.0, 2000.0),
}

REGRESSION_TERMS = ["temp", "sunlight_hours", "rad", "snow", "elevation"]
CORRELATION_PREDICTORS = ["temp", "sunlight_hours", "rad", "snow", "elevation"]


def _states(tables) -> DataFrame:
    return tables["state"].select(F.col("id").alias("state_id"), F.col("state_abbr").alias("state"))


def _state_means(tables) -> DataFrame:
    """Rounded means of complete health rows per state, for every state."""
    h = tables["health"]
    complete = F.lit(True)
    for m in HEALTH_MEASURES:
        complete = complete & F.col(m).isNotNull()
    means = h.where(complete).groupBy("state_id").agg(
        *[round_half_even(F.avg(m), 2).alias(c) for c, m in OVERVIEW_COLUMNS.items()])
    return _states(tables).join(means, "state_id", "left")


def _scaled_overview(means: DataFrame) -> DataFrame:
    cols = list(OVERVIEW_COLUMNS)
    scaled = min_max_scale(means, cols, 10.0)
    return scaled.select("state", "state_id", *[round_half_even(c, 2).alias(c) for c in cols])


def state_overview(tables) -> DataFrame:
    """Four health means per state over its complete cities, rounded, scaled to 0-10."""
    return _scaled_overview(_state_means(tables))


def state_overview_carried(tables) -> DataFrame:
    """The overview where a state without rows repeats the previous state's means."""
    filled = fill_forward(_state_means(tables), [F.col("state_id")], list(OVERVIEW_COLUMNS))
    return _scaled_overview(filled)


def heatmap_cells(overview: DataFrame) -> DataFrame:
    """One labelled cell per (state, measure) of the overview."""
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"),
                               F.lit(i).alias("col_order"))
                      for i, c in enumerate(OVERVIEW_COLUMNS)])
    return overview.select("state", F.col("state_id").alias("row_order"),
                           F.inline(cells)).select(
        "state", "measure", "value", "row_order", "col_order")


def _sun_health(tables) -> DataFrame:
    s = tables["sun"].select("city_id", "state_id", "city_name", "sunlight_hours", "rad")
    h = tables["health"].select("city_id", "depression")
    return (s.join(h, "city_id", "inner").join(_states(tables), "state_id", "inner")
            .where(F.col("depression").isNotNull()))


def sun_by_state(tables) -> DataFrame:
    """Per state: mean daylight minutes, radiation and depression of its cities."""
    return _sun_health(tables).groupBy("state", "state_id").agg(
        round_half_even(F.avg("sunlight_hours"), 2).alias("sunlight_hours"),
        round_half_even(F.avg("rad"), 2).alias("radiation"),
        round_half_even(F.avg("depression"), 2).alias("depression"))


def sun_by_city(tables) -> DataFrame:
    return _sun_health(tables).select(
        "state", "city_name",
        round_half_even("sunlight_hours", 2).alias("sunlight_hours"),
        round_half_even("depression", 2).alias("depression"),
        round_half_even("rad", 2).alias("radiation"))


def temperature_by_city(tables) -> DataFrame:
    w = tables["weather"].select(F.col("id").alias("city_id"), "state_id", "city_name", "temp")
    h = tables["health"].select("city_id", "depression")
    j = (w.join(h, "city_id", "inner").join(_states(tables), "state_id", "inner")
         .where(F.col("depression").isNotNull()))
    return j.select("state", "city_name", round_half_even("temp", 2).alias("temperature"),
                    round_half_even("depression", 2).alias("depression"))


def elevation_by_city(tables) -> DataFrame:
    e = tables["elevation"].select("city_id", "state_id", "city_name", "elevation")
    h = tables["health"].select("city_id", "depression")
    j = (e.join(h, "city_id", "inner").join(_states(tables), "state_id", "inner")
         .where(F.col("depression").isNotNull()))
    return j.select("state", "city_name", round_half_even("elevation", 2).alias("elevation"),
                    round_half_even("depression", 2).alias("depression"))


def trend_lines(by_state: DataFrame) -> DataFrame:
    """Least-squares lines of depression on daylight and on radiation, per state point."""
    points = by_state.select("state", F.inline(F.array(
        F.struct(F.lit("sunlight_hours").alias("predictor"), F.col("sunlight_hours").alias("x"),
                 F.col("depression").alias("y")),
        F.struct(F.lit("radiation").alias("predictor"), F.col("radiation").alias("x"),
                 F.col("depression").alias("y")))))
    lines = simple_fit(points, "x", "y", ["predictor"])
    # One row per predictor, and the predictors are the two named above: a
    # two-row side by construction, whatever the data size.
    return (points.join(F.broadcast(lines), "predictor", "left")
            .select("predictor", "state", "x", "y", "slope", "intercept",
                    (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted")))


def depression_ranking(by_state: DataFrame) -> DataFrame:
    """States by depression, highest first; equal values go to the smaller state_id."""
    ranked = number_rows(by_state, [F.col("depression").desc_nulls_last(), F.col("state_id")], "position")
    return ranked.select("state", "depression", F.col("position").cast("int"))


def _raw_scaled(tables, missing: float | None = None) -> DataFrame:
    """Per state: raw and 0-1 scaled health means; missing values are left out or count as ``missing``."""
    h = tables["health"].join(_states(tables), "state_id", "inner")
    value = (lambda m: F.col(m)) if missing is None else (lambda m: F.coalesce(m, F.lit(missing)))
    means = h.groupBy("state").agg(*[F.avg(value(m)).alias(f"{m}_raw") for m in RADAR_AXES])
    return min_max_scale(means, [f"{m}_raw" for m in RADAR_AXES], 1.0, "_s")


def radar_profile(tables) -> DataFrame:
    """Per state and radar axis: angle, raw mean, 0-1 scaled mean and radius."""
    sc = _raw_scaled(tables)
    n = len(RADAR_AXES)
    axes = F.array(*[F.struct(F.lit(a).alias("axis"), F.lit(i).alias("axis_index"),
                              F.col(f"{a}_raw").alias("raw_mean"),
                              F.col(f"{a}_raw_s").alias("scaled"))
                     for i, a in enumerate(RADAR_AXES)])
    return sc.select("state", F.inline(axes)).select(
        "state", "axis", "axis_index",
        (F.lit(2 * math.pi) * F.col("axis_index") / n).alias("angle_rad"),
        (F.lit(360.0 / n) * F.col("axis_index")).alias("angle_deg"),
        "raw_mean", "scaled",
        (F.col("scaled") * F.lit(RADAR_SHRINK)).alias("radius"))


def raw_and_scaled(tables) -> DataFrame:
    """Per state: raw and 0-1 scaled health means side by side, and as 3-decimal text."""
    sc = _raw_scaled(tables)
    cols = ["state"]
    for m in RADAR_AXES:
        cols += [F.col(f"{m}_raw").alias(f"{m}_raw"), F.col(f"{m}_raw_s").alias(f"{m}_scaled"),
                 text_decimals(F.col(f"{m}_raw_s"), 3).alias(f"{m}_text")]
    return sc.select(*cols)


def zero_filled_means(tables) -> DataFrame:
    """Per state: raw and 0-1 scaled health means in which a missing measure counts as 0."""
    sc = _raw_scaled(tables, missing=0.0)
    return sc.select("state", *[c for m in RADAR_AXES for c in (
        F.col(f"{m}_raw"), F.col(f"{m}_raw_s").alias(f"{m}_scaled"))])


def fixed_width_lines(report: DataFrame) -> DataFrame:
    """The raw-and-scaled report as text lines (one ``value`` column), each field as wide as its longest value."""
    fields = {"state": F.coalesce("state", F.lit(""))}
    for m in RADAR_AXES:
        fields[f"{m}_raw"] = F.coalesce(text_decimals(F.col(f"{m}_raw"), 3), F.lit("NaN"))
        fields[f"{m}_text"] = F.coalesce(F.col(f"{m}_text"), F.lit("NaN"))
    text = report.select(*[value.alias(name) for name, value in fields.items()])
    widest = text.agg(*[F.max(F.length(name)).alias(name) for name in fields]).first()
    parts = [F.rpad("state", max(6, (widest["state"] or 0) + 1), " ")]
    parts += [F.lpad(name, max(12, (widest[name] or 0) + 1), " ") for name in fields if name != "state"]
    return text.select(F.concat(*parts).alias("value"))


def scatter_points(tables) -> DataFrame:
    """Every chart point with its coordinates and whether it lies in the chart's view."""
    st = sun_by_state(tables)
    sc = sun_by_city(tables)
    tc = temperature_by_city(tables)
    ec = elevation_by_city(tables)
    city = F.concat_ws("/", F.col("state"), F.col("city_name"))
    charts = [
        (st, "state_sunlight", F.col("state"), "sunlight_hours", "sunlight"),
        (st, "state_radiation", F.col("state"), "radiation", "radiation"),
        (sc, "city_sunlight", city, "sunlight_hours", "sunlight"),
        (sc, "city_radiation", city, "radiation", "radiation"),
        (tc, "city_temperature", city, "temperature", "temperature"),
        (ec, "city_elevation", city, "elevation", "elevation"),
    ]
    out = None
    ylo, yhi = DEPRESSION_VIEW
    for df, chart, point, x, view in charts:
        lo, hi = X_VIEWS[view]
        inside = (F.col(x).between(lo, hi) & F.col("depression").between(ylo, yhi))
        part = df.select(F.lit(chart).alias("chart"), point.alias("point"),
                         F.col(x).alias("x"), F.col("depression").alias("y"),
                         F.coalesce(inside, F.lit(False)).alias("in_view"))
        out = part if out is None else out.unionByName(part)
    return out


def city_profiles(tables) -> DataFrame:
    """One wide row per weather city with its health, elevation and daily means."""
    w = tables["weather"].select(F.col("id").alias("city_id"), "state_id", "city_name",
                                 "temp", "pressure", "humidity", "clouds")
    h = tables["health"].select("city_id", *HEALTH_MEASURES)
    e = tables["elevation"].select("city_id", "elevation")
    s = tables["sun"].select("city_id", "sunlight_hours", "rad", "snow", "prec")
    return (w.join(_states(tables), "state_id", "left")
            .join(h, "city_id", "left").join(e, "city_id", "left").join(s, "city_id", "left")
            .select("city_id", "state", "city_name", "temp", "pressure", "humidity", "clouds",
                    *HEALTH_MEASURES, "elevation", "sunlight_hours", "rad", "snow", "prec"))


def climate_correlations(profiles: DataFrame) -> DataFrame:
    """Pearson correlation of depression with each predictor across cities."""
    long = profiles.select("depression", F.inline(F.array(
        *[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("value"))
          for p in CORRELATION_PREDICTORS])))
    return pearson(long, "value", "depression", ["predictor"]).select("predictor", "n", "r")


def climate_regression(profiles: DataFrame) -> DataFrame:
    return ols(profiles, "depression", REGRESSION_TERMS)


def shared_climate_tuples(tables) -> DataFrame:
    """Groups of loaded cities with the same rounded winter climate."""
    w = tables["weather"].join(_states(tables), "state_id", "inner")
    return (w.groupBy("temp", "pressure", "humidity", "clouds").agg(
        F.count(F.lit(1)).alias("city_count"),
        F.sort_array(F.collect_list(F.concat_ws("/", "state", "city_name"))).alias("cities"))
        .where(F.col("city_count") >= 2))


# The reports of the suite, each a function of the warehouse tables.
SUITE = {
    "state_health_overview": state_overview,
    "overview_heatmap_cells": lambda t: heatmap_cells(state_overview(t)),
    "sun_depression_by_state": sun_by_state,
    "depression_trend_lines": lambda t: trend_lines(sun_by_state(t)),
    "depression_state_ranking": lambda t: depression_ranking(sun_by_state(t)),
    "radar_profile": radar_profile,
    "raw_and_scaled_report": raw_and_scaled,
    "sun_depression_by_city": sun_by_city,
    "temperature_depression_by_city": temperature_by_city,
    "elevation_depression_by_city": elevation_by_city,
    "scatter_viewport": scatter_points,
}

# Reports written at the same time by the suite.
SUITE_WRITERS = 4


def run_suite(tables, suite_dir: str) -> DataFrame:
    """Write every report under ``suite_dir/<name>``, then the manifest.

    The manifest (report, row_count) is written last, only after every report
    was written; a suite folder without it is incomplete and must not be read.
    Any failing report fails the whole suite before the manifest exists.
    """
    def write_one(name):
        written = write_table(SUITE[name](tables), f"{suite_dir}/{name}")
        return written.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"))

    # The reports are independent jobs over small warehouse tables; submitting
    # them from a few driver threads lets their stages share the executors
    # instead of running one short job after another.
    with ThreadPoolExecutor(max_workers=SUITE_WRITERS) as pool:
        futures = [pool.submit(write_one, name) for name in SUITE]
    counts = [f.result() for f in futures]
    manifest = counts[0]
    for c in counts[1:]:
        manifest = manifest.unionByName(c)
    # The counts read the written reports, so the manifest reflects what is stored.
    return write_table(manifest.coalesce(1), f"{suite_dir}/_manifest")


# Jobs of (spark, tables_dir): the warehouse is derived lazily from the raw tables.

def _tables(spark, tables_dir):
    return build_tables(RawTables(spark, tables_dir))


def state_health_overview_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Writes the overview as one JSON record per state."""
    return write_records(state_overview(_tables(spark, tables_dir)),
                         output_path(spark, "state_health_overview", out_dir))


def overview_carry_forward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_overview_carried(_tables(spark, tables_dir))


def overview_heatmap_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heatmap_cells(state_overview(_tables(spark, tables_dir)))


def sun_depression_by_state_job(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Writes the result as one JSON record per state."""
    return write_records(sun_by_state(_tables(spark, tables_dir)),
                         output_path(spark, "sun_depression_by_state", out_dir))


def depression_trend_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trend_lines(sun_by_state(_tables(spark, tables_dir)))


def depression_state_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return depression_ranking(sun_by_state(_tables(spark, tables_dir)))


def radar_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return radar_profile(_tables(spark, tables_dir))


def zero_filled_state_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_filled_means(_tables(spark, tables_dir))


def raw_and_scaled_report_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Stores the report and writes it as fixed-width text lines."""
    report = write_table(raw_and_scaled(_tables(spark, tables_dir)),
                         output_path(spark, "raw_and_scaled_report", out_dir))
    write_lines(fixed_width_lines(report.orderBy("state")), "value",
                output_path(spark, "raw_and_scaled_report_text", out_dir))
    return report


def sun_depression_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sun_by_city(_tables(spark, tables_dir))


def temperature_depression_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_by_city(_tables(spark, tables_dir))


def elevation_depression_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elevation_by_city(_tables(spark, tables_dir))


def scatter_viewport_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scatter_points(_tables(spark, tables_dir))


def city_profile_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_profiles(_tables(spark, tables_dir))


def depression_climate_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate_correlations(city_profiles(_tables(spark, tables_dir)))


def depression_climate_regression_job(spark: SparkSession, tables_dir: str,
                                      out_dir: str | None = None) -> DataFrame:
    """Fits the regression and saves the coefficients as a table."""
    return write_table(climate_regression(city_profiles(_tables(spark, tables_dir))),
                       output_path(spark, "depression_climate_regression", out_dir))


def shared_climate_tuples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_climate_tuples(_tables(spark, tables_dir))


def report_suite_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse into a store, then write every report of the suite."""
    store = new_store(spark, "suite-warehouse")
    tables = commit_warehouse(RawTables(spark, tables_dir), store)
    suite_dir = out_dir.rstrip("/") if out_dir else work_dir(spark, "report-suite")
    return run_suite(tables, suite_dir)


# Reference SQL (DuckDB, raw tables as views) stating what the reports return,
# built on the warehouse tables of WAREHOUSE_CTE; tests compare the reports
# with it. Rounding goes through a 10-decimal value, as round_half_even does.

def _r2(expr: str) -> str:
    return f"round_even(CAST({expr} AS DECIMAL(38, 10)), 2)::DOUBLE"


def _scaled(col: str, factor: str) -> str:
    lo, hi = f"min({col}) OVER ()", f"max({col}) OVER ()"
    return f"CASE WHEN {hi} <> {lo} THEN ({col} - {lo}) / ({hi} - {lo}) * {factor} END"


_OVERVIEW_MEANS_CTE = WAREHOUSE_CTE + """,
overview_means AS (
  SELECT st.state_abbr AS state, st.id AS state_id, m.depression_avg, m.mental_health_not_good_avg,
         m.sleep_less_than_7_avg, m.no_leisure_physical_activity_avg
  FROM state_table st LEFT JOIN (
    SELECT state_id, """ + ", ".join(f"{_r2(f'avg({m})')} AS {c}" for c, m in OVERVIEW_COLUMNS.items()) + """
    FROM health_table
    WHERE depression IS NOT NULL AND mh_not_good IS NOT NULL
      AND sleep_less_7 IS NOT NULL AND no_leis_phy_act IS NOT NULL
    GROUP BY state_id) m ON m.state_id = st.id
)"""

_SCALED_OVERVIEW = ("SELECT state, state_id, "
                    + ", ".join(f"{_r2(_scaled(c, '10'))} AS {c}" for c in OVERVIEW_COLUMNS))

OVERVIEW_SQL = "WITH " + _OVERVIEW_MEANS_CTE + "\n" + _SCALED_OVERVIEW + "\nFROM overview_means"

OVERVIEW_CARRIED_SQL = "WITH " + _OVERVIEW_MEANS_CTE + """,
sourced AS (
  SELECT *, last_value(CASE WHEN depression_avg IS NOT NULL THEN state_id END IGNORE NULLS)
              OVER (ORDER BY state_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS src
  FROM overview_means
),
carried AS (
  SELECT s.state, s.state_id, """ + ", ".join(f"v.{c}" for c in OVERVIEW_COLUMNS) + """
  FROM sourced s LEFT JOIN overview_means v ON v.state_id = s.src
)
""" + _SCALED_OVERVIEW + "\nFROM carried"

HEATMAP_CELLS_SQL = ("WITH " + _OVERVIEW_MEANS_CTE + ",\noverview AS (" + _SCALED_OVERVIEW
                     + " FROM overview_means)\n") + \
    "\nUNION ALL\n".join(
        f"SELECT state, '{c}' AS measure, {c} AS value, state_id AS row_order, CAST({i} AS INTEGER) AS col_order "
        f"FROM overview" for i, c in enumerate(OVERVIEW_COLUMNS))

_SUN_HEALTH_CTE = WAREHOUSE_CTE + """,
sun_health AS (
  SELECT st.state_abbr AS state, st.id AS state_id, su.city_name, su.sunlight_hours, su.rad, h.depression
  FROM sun_table su JOIN health_table h ON h.city_id = su.city_id JOIN state_table st ON st.id = su.state_id
  WHERE h.depression IS NOT NULL
),
by_state AS (
  SELECT state, state_id, """ + _r2("avg(sunlight_hours)") + " AS sunlight_hours, " + \
    _r2("avg(rad)") + " AS radiation, " + _r2("avg(depression)") + """ AS depression
  FROM sun_health GROUP BY state, state_id
)"""

SUN_BY_STATE_SQL = "WITH " + _SUN_HEALTH_CTE + "\nSELECT * FROM by_state"

RANKING_SQL = "WITH " + _SUN_HEALTH_CTE + """
SELECT state, depression, CAST(row_number() OVER (ORDER BY depression DESC NULLS LAST, state_id) AS INTEGER) AS position
FROM by_state"""

TREND_LINES_SQL = "WITH " + _SUN_HEALTH_CTE + """,
points AS (
  SELECT 'sunlight_hours' AS predictor, state, sunlight_hours AS x, depression AS y FROM by_state
  UNION ALL
  SELECT 'radiation', state, radiation, depression FROM by_state
),
lines AS (
  SELECT predictor,
         CASE WHEN count(DISTINCT x) FILTER (WHERE y IS NOT NULL) >= 2 THEN regr_slope(y, x) END AS slope,
         CASE WHEN count(DISTINCT x) FILTER (WHERE y IS NOT NULL) >= 2 THEN regr_intercept(y, x) END AS intercept
  FROM points GROUP BY predictor
)
SELECT p.predictor, p.state, p.x, p.y, l.slope, l.intercept, l.slope * p.x + l.intercept AS fitted
FROM points p LEFT JOIN lines l USING (predictor)"""

SUN_BY_CITY_SQL = "WITH " + _SUN_HEALTH_CTE + """
SELECT state, city_name, """ + _r2("sunlight_hours") + " AS sunlight_hours, " + _r2("depression") + \
    " AS depression, " + _r2("rad") + " AS radiation FROM sun_health"

TEMPERATURE_BY_CITY_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT st.state_abbr AS state, w.city_name, """ + _r2("w.temp") + " AS temperature, " + \
    _r2("h.depression") + """ AS depression
FROM weather_table w JOIN health_table h ON h.city_id = w.id JOIN state_table st ON st.id = w.state_id
WHERE h.depression IS NOT NULL"""

ELEVATION_BY_CITY_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT st.state_abbr AS state, e.city_name, """ + _r2("e.elevation") + " AS elevation, " + \
    _r2("h.depression") + """ AS depression
FROM elevation_table e JOIN health_table h ON h.city_id = e.city_id JOIN state_table st ON st.id = e.state_id
WHERE h.depression IS NOT NULL"""

_RAW_SCALED_CTE = WAREHOUSE_CTE + """,
raw_means AS (
  SELECT st.state_abbr AS state, """ + ", ".join(f"avg(h.{m}) AS {m}_raw" for m in RADAR_AXES) + """
  FROM health_table h JOIN state_table st ON st.id = h.state_id GROUP BY st.state_abbr
),
raw_scaled AS (
  SELECT *, """ + ", ".join(f"{_scaled(f'{m}_raw', '1.0')} AS {m}_scaled" for m in RADAR_AXES) + """
  FROM raw_means
)"""

RADAR_SQL = "WITH " + _RAW_SCALED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT state, '{m}' AS axis, CAST({i} AS INTEGER) AS axis_index, 2 * pi() * {i} / 4 AS angle_rad, "
    f"CAST(90.0 * {i} AS DOUBLE) AS angle_deg, {m}_raw AS raw_mean, {m}_scaled AS scaled, {m}_scaled * 4 / 5 AS radius "
    f"FROM raw_scaled" for i, m in enumerate(RADAR_AXES))

RAW_AND_SCALED_SQL = "WITH " + _RAW_SCALED_CTE + "\nSELECT state, " + ", ".join(
    f"{m}_raw, {m}_scaled, printf('%.3f', round_even(CAST({m}_scaled AS DECIMAL(38, 10)), 3)::DOUBLE) AS {m}_text"
    for m in RADAR_AXES) + "\nFROM raw_scaled"

CITY_PROFILE_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT w.id AS city_id, st.state_abbr AS state, w.city_name, w.temp, w.pressure, w.humidity, w.clouds,
       h.depression, h.mh_not_good, h.sleep_less_7, h.no_leis_phy_act, e.elevation,
       su.sunlight_hours, su.rad, su.snow, su.prec
FROM weather_table w
LEFT JOIN state_table st ON st.id = w.state_id
LEFT JOIN health_table h ON h.city_id = w.id
LEFT JOIN elevation_table e ON e.city_id = w.id
LEFT JOIN sun_table su ON su.city_id = w.id"""

CORRELATION_SQL = "WITH profiles AS (" + CITY_PROFILE_SQL + "\n)\n" + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS predictor, count(*) FILTER (WHERE depression IS NOT NULL AND {p} IS NOT NULL) AS n, "
    f"CASE WHEN count(*) FILTER (WHERE depression IS NOT NULL AND {p} IS NOT NULL) >= 2 "
    f"AND var_pop({p}) FILTER (WHERE depression IS NOT NULL) > 0 "
    f"AND var_pop(depression) FILTER (WHERE {p} IS NOT NULL) > 0 "
    f"THEN corr(depression, {p}) END AS r FROM profiles" for p in CORRELATION_PREDICTORS)

SHARED_CLIMATE_TUPLES_SQL = "WITH " + WAREHOUSE_CTE + """
SELECT w.temp, w.pressure, w.humidity, w.clouds, count(*) AS city_count,
       list_sort(list(st.state_abbr || '/' || w.city_name)) AS cities
FROM weather_table w JOIN state_table st ON st.id = w.state_id
GROUP BY w.temp, w.pressure, w.humidity, w.clouds HAVING count(*) >= 2"""
