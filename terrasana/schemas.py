"""Declared schemas of the raw inputs and of the warehouse tables.

Raw tables are always read with these schemas, never inferred ones, so a
changed or partly missing source fails or reads as null instead of silently
changing column types.
"""

from pyspark.sql import types as T

_STRING = T.StringType()
_DOUBLE = T.DoubleType()
_LONG = T.LongType()
_INT = T.IntegerType()
_TS = T.TimestampNTZType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


PLACE_RECORDS = T.StructType([
    _f("record_seq", _LONG),
    _f("extract_threshold", _INT),
    _f("extracted_at", _TS),
    _f("stateabbr", _STRING),
    _f("placename", _STRING),
    _f("placefips", _STRING),
    _f("totalpopulation", _STRING),
    _f("geolocation", T.StructType([
        _f("type", _STRING),
        _f("coordinates", T.ArrayType(_DOUBLE)),
    ])),
    _f("data_year", _STRING),
    _f("depression_crudeprev", _STRING),
    _f("mhlth_crudeprev", _STRING),
    _f("sleep_crudeprev", _STRING),
    _f("lpa_crudeprev", _STRING),
])

_MEDIAN_MEAN = T.StructType([_f("median", _DOUBLE), _f("mean", _DOUBLE)])

CLIMATE_MONTH = T.StructType([
    _f("month", _INT),
    _f("temp", T.StructType([
        _f("median", _DOUBLE), _f("mean", _DOUBLE),
        _f("record_min", _DOUBLE), _f("record_max", _DOUBLE),
    ])),
    _f("pressure", _MEDIAN_MEAN),
    _f("humidity", _MEDIAN_MEAN),
    _f("clouds", _MEDIAN_MEAN),
])

CLIMATE_NORMALS = T.StructType([
    _f("fetch_id", _LONG),
    _f("stateabbr", _STRING),
    _f("placename", _STRING),
    _f("lat", _DOUBLE),
    _f("lon", _DOUBLE),
    _f("fetched_at", _TS),
    _f("http_status", _INT),
    _f("error", _STRING),
    _f("result", T.ArrayType(CLIMATE_MONTH)),
])

# Numeric daily variables, in the order the service returns them.
DAILY_NUMERIC = [
    "temperature_2m_mean",
    "apparent_temperature_mean",
    "shortwave_radiation_sum",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
]

DAILY = T.StructType(
    [_f("time", T.ArrayType(_STRING))]
    + [_f(v, T.ArrayType(_DOUBLE)) for v in DAILY_NUMERIC[:2]]
    + [_f("sunrise", T.ArrayType(_STRING)), _f("sunset", T.ArrayType(_STRING))]
    + [_f(v, T.ArrayType(_DOUBLE)) for v in DAILY_NUMERIC[2:]]
)

DAILY_SERIES = T.StructType([
    _f("fetch_id", _LONG),
    _f("stateabbr", _STRING),
    _f("placename", _STRING),
    _f("latitude", _DOUBLE),
    _f("longitude", _DOUBLE),
    _f("timezone", _STRING),
    _f("fetched_at", _TS),
    _f("http_status", _INT),
    _f("error", _STRING),
    _f("daily", DAILY),
])

ELEVATION_RESPONSES = T.StructType([
    _f("fetch_id", _LONG),
    _f("stateabbr", _STRING),
    _f("placename", _STRING),
    _f("latitude", _DOUBLE),
    _f("longitude", _DOUBLE),
    _f("fetched_at", _TS),
    _f("http_status", _INT),
    _f("error", _STRING),
    _f("response", T.StructType([_f("elevation", T.ArrayType(_DOUBLE))])),
])

NAME_OVERRIDES = T.StructType([
    _f("stateabbr", _STRING),
    _f("placename", _STRING),
    _f("new_name", _STRING),
])

RAW = {
    "place_records": PLACE_RECORDS,
    "climate_normals": CLIMATE_NORMALS,
    "daily_series": DAILY_SERIES,
    "elevation_responses": ELEVATION_RESPONSES,
    "name_overrides": NAME_OVERRIDES,
}

# Warehouse tables.
STATE = T.StructType([_f("id", _LONG), _f("state_abbr", _STRING)])

WEATHER = T.StructType([
    _f("id", _LONG), _f("city_name", _STRING), _f("state_id", _LONG),
    _f("temp", _DOUBLE), _f("pressure", _DOUBLE),
    _f("humidity", _DOUBLE), _f("clouds", _DOUBLE),
])

# The weather table with the exact place of each city, as its files hold it.
CITIES = T.StructType([*WEATHER.fields, _f("stateabbr", _STRING), _f("placename", _STRING)])

HEALTH_MEASURES = ["depression", "mh_not_good", "sleep_less_7", "no_leis_phy_act"]

HEALTH = T.StructType(
    [_f("city_id", _LONG), _f("city_name", _STRING), _f("state_id", _LONG)]
    + [_f(m, _DOUBLE) for m in HEALTH_MEASURES]
)

ELEVATION = T.StructType([
    _f("city_id", _LONG), _f("city_name", _STRING), _f("state_id", _LONG),
    _f("elevation", _DOUBLE),
])

SUN_MEASURES = ["temp", "app_temp", "rad", "prec", "rain", "snow", "prec_hours", "sunlight_hours"]

SUN = T.StructType(
    [_f("city_id", _LONG), _f("city_name", _STRING), _f("state_id", _LONG)]
    + [_f(m, _DOUBLE) for m in SUN_MEASURES]
)

WAREHOUSE = {
    "state": STATE,
    "weather": WEATHER,
    "health": HEALTH,
    "elevation": ELEVATION,
    "sun": SUN,
}

# Key column of each warehouse table, used for ids and load reports.
WAREHOUSE_ID = {
    "state": "id",
    "weather": "id",
    "health": "city_id",
    "elevation": "city_id",
    "sun": "city_id",
}
