"""Jobs compared with their reference SQL, run by DuckDB on the same Parquet files."""

import math
import os

import duckdb
import pytest

from terrasana.plans import climate, coverage, daily, matching, places, reports, warehouse

RAW = ["place_records", "climate_normals", "daily_series", "elevation_responses", "name_overrides"]

CASES = {
    "place_records_typed": (places.place_records_typed_job, places.TYPED_RECORDS_SQL),
    "largest_places_select": (places.largest_places_job, places.LARGEST_PLACES_SQL),
    "health_measures_clean": (places.health_measures_job, places.HEALTH_MEASURES_SQL),
    "state_health_all_places": (places.state_health_all_places_job, places.STATE_HEALTH_MEANS_SQL),
    "health_measure_completeness": (places.health_measure_completeness_job, places.MEASURE_COMPLETENESS_SQL),
    "population_revisions": (places.population_revisions_job, places.POPULATION_REVISIONS_SQL),
    "renamed_places": (places.renamed_places_job, places.DISPLAY_NAMES_SQL),
    "name_match_audit": (matching.name_match_audit_job, matching.NAME_MATCHES_SQL),
    "shared_place_names": (places.shared_place_names_job, places.SHARED_PLACE_NAMES_SQL),
    "fetch_failure_report": (coverage.fetch_failure_report_job, coverage.FETCH_FAILURES_SQL),
    "climate_month_rows": (climate.climate_month_rows_job, climate.MONTH_ROWS_SQL),
    "state_monthly_climate": (climate.state_monthly_climate_job, climate.STATE_MONTHS_SQL),
    "daily_observations": (daily.daily_observations_job, daily.DAY_ROWS_SQL),
    "state_daily_daylight": (daily.state_daily_daylight_job, daily.STATE_DAYS_SQL),
    "winter_climate_means": (climate.winter_climate_means_job, climate.WINTER_MEANS_SQL),
    "state_table_load": (warehouse.state_table_job, warehouse.STATE_TABLE_SQL),
    "weather_table_load": (warehouse.weather_table_job, warehouse.WEATHER_TABLE_SQL),
    "winter_climate_all_places": (climate.winter_climate_all_places_job, climate.WINTER_MEANS_ALL_PLACES_SQL),
    "climate_payload_quarantine": (climate.climate_payload_quarantine_job, climate.QUARANTINE_SQL),
    "daily_sun_means": (daily.daily_sun_means_job, daily.SUN_MEANS_SQL),
    "daily_sun_means_all_places": (daily.daily_sun_means_all_places_job, daily.SUN_MEANS_ALL_PLACES_SQL),
    "sun_depression_all_places": (daily.sun_depression_all_places_job, daily.SUN_DEPRESSION_ALL_PLACES_SQL),
    "daily_series_quarantine": (daily.daily_series_quarantine_job, daily.QUARANTINE_SQL),
    "enrichment_coverage": (coverage.enrichment_coverage_job, coverage.COVERAGE_SQL),
    "threshold_membership": (places.threshold_membership_job, places.THRESHOLD_MEMBERSHIP_SQL),
    "health_table_upsert": (warehouse.health_table_job, warehouse.HEALTH_TABLE_SQL),
    "sun_table_upsert": (warehouse.sun_table_job, warehouse.SUN_TABLE_SQL),
    "elevation_table_load": (warehouse.elevation_table_job, warehouse.ELEVATION_TABLE_SQL),
    "state_health_overview": (reports.state_health_overview_job, reports.OVERVIEW_SQL),
    "overview_carry_forward": (reports.overview_carry_forward_job, reports.OVERVIEW_CARRIED_SQL),
    "overview_heatmap_cells": (reports.overview_heatmap_cells_job, reports.HEATMAP_CELLS_SQL),
    "sun_depression_by_state": (reports.sun_depression_by_state_job, reports.SUN_BY_STATE_SQL),
    "depression_state_ranking": (reports.depression_state_ranking_job, reports.RANKING_SQL),
    "depression_trend_lines": (reports.depression_trend_lines_job, reports.TREND_LINES_SQL),
    "sun_depression_by_city": (reports.sun_depression_by_city_job, reports.SUN_BY_CITY_SQL),
    "temperature_depression_by_city": (reports.temperature_depression_by_city_job,
                                       reports.TEMPERATURE_BY_CITY_SQL),
    "elevation_depression_by_city": (reports.elevation_depression_by_city_job, reports.ELEVATION_BY_CITY_SQL),
    "radar_profile": (reports.radar_profile_job, reports.RADAR_SQL),
    "raw_and_scaled_report": (reports.raw_and_scaled_report_job, reports.RAW_AND_SCALED_SQL),
    "city_profile_wide": (reports.city_profile_wide_job, reports.CITY_PROFILE_SQL),
    "depression_climate_correlation": (reports.depression_climate_correlation_job, reports.CORRELATION_SQL),
    "shared_climate_tuples": (reports.shared_climate_tuples_job, reports.SHARED_CLIMATE_TUPLES_SQL),
}


def duck(folder, sql):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, folder, name):
    d = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, d)
    cols, want = duck(d, sql)
    assert got.columns == cols
    got_rows = sorted((tuple(_norm(v) for v in r) for r in got.collect()), key=repr)
    want_rows = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    assert got_rows == want_rows
