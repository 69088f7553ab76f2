"""Queries against their reference SQL (run in DuckDB) over the shared test tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from contrail.plans import aircraft, bronze_checks, fleet, gold, reports, silver

CASES = [
    (silver.flights_silver_query, silver.FLIGHTS_SILVER_SQL),
    (gold.daily_summary_query, gold.DAILY_SUMMARY_SQL),
    (gold.route_performance_query, gold.ROUTE_PERFORMANCE_SQL),
    (gold.calendar_dimension_query, gold.CALENDAR_DIMENSION_SQL),
    (reports.delay_percentiles_query, reports.DELAY_PERCENTILES_SQL),
    (reports.rolling_7day_on_time_query, reports.ROLLING_7DAY_ON_TIME_SQL),
    (reports.carrier_market_share_query, reports.CARRIER_MARKET_SHARE_SQL),
    (reports.taxi_time_medians_query, reports.TAXI_TIME_MEDIANS_SQL),
    (reports.silver_reconciliation_query, reports.SILVER_RECONCILIATION_SQL),
    (fleet.rotation_continuity_check_query, fleet.ROTATION_CONTINUITY_CHECK_SQL),
    (bronze_checks.unknown_carrier_codes_query, bronze_checks.UNKNOWN_CARRIER_CODES_SQL),
    (bronze_checks.dedupe_bronze_flights_query, bronze_checks.DEDUPE_BRONZE_FLIGHTS_SQL),
    (aircraft.diverted_flight_recovery_query, aircraft.DIVERTED_FLIGHT_RECOVERY_SQL),
    (aircraft.aircraft_carrier_history_query, aircraft.AIRCRAFT_CARRIER_HISTORY_SQL),
    (aircraft.time_to_next_disruption_query, aircraft.TIME_TO_NEXT_DISRUPTION_SQL),
]


def normalise(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(sql, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["flights", "airlines", "airports", "landing_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    got = Counter(tuple(normalise(v) for v in r) for r in query(spark, data_dir).collect())
    assert got == duck(sql, data_dir)
