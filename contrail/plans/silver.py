"""Silver layer: typed, corrected airports and the cleaned, enriched flight fact.

``flights_silver`` is one narrow plan: filters, projections and three broadcast lookups
pipelined in a single stage over the flights scan, with no shuffle of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.temporal import add_minutes, clock_on_date, timestamp_from_parts
from contrail.operators.cleaning import (
    drop_columns,
    fill_defaults,
    override_by_key,
    parse_decimal_text,
    require_length,
    require_not_null,
    zero_when_flagged,
)
from contrail.operators.lookups import with_airline, with_destination, with_origin
from contrail.operators.quality import duplicate_keys, null_counts
from contrail.sources.tables import read_flight_inputs, read_input

# Known wrong airport coordinates and their replacements (latitude, longitude in degrees),
# applied whatever the stored value is; codes match exactly.
COORDINATE_FIXES = {
    "UST": {"LATITUDE": 29.9555, "LONGITUDE": -81.3372},
    "PBG": {"LATITUDE": 44.65094, "LONGITUDE": -73.46814},
    "ECP": {"LATITUDE": 30.35824, "LONGITUDE": -85.7956},
}

# Airport null-count check: output name -> column.
AIRPORT_NULL_CHECKS = {
    "Nulos_IATA_CODE": "IATA_CODE",
    "Nulos_AIRPORT_NAME": "AIRPORT",
    "Nulos_LATITUDE": "LATITUDE",
    "Nulos_IATA": "IATA_CODE",
}

CODE_COLUMNS = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
DROPPED_CLOCK_COLUMNS = [
    "YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME",
    "WHEELS_OFF", "WHEELS_ON", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME",
]


def typed_airports(airports: DataFrame) -> DataFrame:
    """Airports with coordinates read as numbers (blanks trimmed, non-numbers NULL)."""
    return parse_decimal_text(airports, ["LATITUDE", "LONGITUDE"])


def airports_silver(airports: DataFrame) -> DataFrame:
    """Every airports row with numeric coordinates and the known wrong ones overwritten."""
    fixed = override_by_key(typed_airports(airports), "IATA_CODE", COORDINATE_FIXES)
    return fixed.select(*schemas.AIRPORTS_SILVER.fieldNames())


def airport_null_counts(airports: DataFrame) -> DataFrame:
    """NULL counts of code, name and typed latitude, before the coordinate correction."""
    return null_counts(typed_airports(airports), AIRPORT_NULL_CHECKS)


def cleaned_flights(flights: DataFrame) -> DataFrame:
    """Flights with both airport codes present and 3 characters long, timestamped and cleaned.

    Durations are zeroed for cancelled or diverted flights as the reports expect, and the
    clock columns are replaced by ``TIMESTAMP_NTZ`` values.
    """
    kept = require_length(require_not_null(flights, CODE_COLUMNS), CODE_COLUMNS, 3)
    stamped = kept.withColumn(
        "SCHEDULED_DEPARTURE_TS",
        timestamp_from_parts("YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE"),
    )
    stamped = stamped.withColumns(
        {
            "SCHEDULED_ARRIVAL_TS": clock_on_date("SCHEDULED_DEPARTURE_TS", "SCHEDULED_ARRIVAL"),
            "DEPARTURE_TIME_TS": add_minutes("SCHEDULED_DEPARTURE_TS", "DEPARTURE_DELAY"),
        }
    ).withColumn("ARRIVAL_TIME_TS", add_minutes("SCHEDULED_ARRIVAL_TS", "ARRIVAL_DELAY"))
    zeroed = zero_when_flagged(stamped, ["ELAPSED_TIME", "AIR_TIME"], ["CANCELLED", "DIVERTED"])
    zeroed = zero_when_flagged(zeroed, ["TAXI_OUT", "TAXI_IN"], ["CANCELLED"])
    filled = fill_defaults(zeroed, {"CANCELLATION_REASON": "NONE"})
    return drop_columns(filled, DROPPED_CLOCK_COLUMNS)


def flights_silver(flights: DataFrame, airlines: DataFrame, corrected_airports: DataFrame) -> DataFrame:
    """The 35-column flight fact: cleaned flights with carrier name and both airports'
    city, state and corrected coordinates. Unmatched codes keep the flight with NULLs."""
    enriched = with_airline(cleaned_flights(flights), airlines)
    enriched = with_origin(enriched, corrected_airports)
    enriched = with_destination(enriched, corrected_airports)
    return enriched.select(*schemas.FLIGHTS_SILVER.fieldNames())


def airline_duplicate_keys(airlines: DataFrame) -> DataFrame:
    return duplicate_keys(airlines, ["IATA_CODE"])


def build_silver(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """``flights_silver`` from the three bronze tables."""
    return flights_silver(flights, airlines, airports_silver(airports))


def silver_from_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """``flights_silver`` built from the bronze tables stored in ``data_dir``."""
    flights, airlines, airports = read_flight_inputs(spark, data_dir)
    return build_silver(flights, airlines, airports)


def flights_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver flight fact over the tables of ``data_dir``."""
    return silver_from_folder(spark, data_dir)


def airports_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected airports over the ``airports`` table of ``data_dir``."""
    return airports_silver(read_input(spark, data_dir, "airports"))


def airport_null_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_null_counts(read_input(spark, data_dir, "airports"))


def dimension_duplicate_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held by more than one row of the airline and airport dimensions."""
    parts = []
    for name in ("airlines", "airports"):
        dups = duplicate_keys(read_input(spark, data_dir, name), ["IATA_CODE"], "ROW_COUNT")
        parts.append(dups.select(F.lit(name).alias("DIMENSION"), "IATA_CODE", "ROW_COUNT"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB dialect) over the bronze tables, used by tests to check the silver
# plans. Timestamps are built through a validating parse, so impossible dates and clocks
# give NULL as in the Spark plan.
AIRPORTS_SILVER_SQL = """
SELECT IATA_CODE, AIRPORT, CITY, STATE, COUNTRY,
  CASE IATA_CODE WHEN 'UST' THEN 29.9555 WHEN 'PBG' THEN 44.65094 WHEN 'ECP' THEN 30.35824
    ELSE TRY_CAST(trim(LATITUDE) AS DOUBLE) END AS LATITUDE,
  CASE IATA_CODE WHEN 'UST' THEN -81.3372 WHEN 'PBG' THEN -73.46814 WHEN 'ECP' THEN -85.7956
    ELSE TRY_CAST(trim(LONGITUDE) AS DOUBLE) END AS LONGITUDE
FROM airports
"""

FLIGHTS_SILVER_SQL = """
WITH kept AS (
  SELECT *,
    CASE WHEN SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60 THEN
      try_strptime(printf('%04d-%02d-%02d %02d:%02d', YEAR, MONTH, DAY,
        SCHEDULED_DEPARTURE // 100, SCHEDULED_DEPARTURE % 100), '%Y-%m-%d %H:%M') END AS SD_TS
  FROM flights
  WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
    AND length(ORIGIN_AIRPORT) = 3 AND length(DESTINATION_AIRPORT) = 3
), stamped AS (
  SELECT *,
    CASE WHEN SCHEDULED_ARRIVAL BETWEEN 0 AND 2359 AND SCHEDULED_ARRIVAL % 100 < 60 THEN
      try_strptime(strftime(SD_TS, '%Y-%m-%d') || ' '
        || printf('%02d:%02d', SCHEDULED_ARRIVAL // 100, SCHEDULED_ARRIVAL % 100), '%Y-%m-%d %H:%M') END AS SA_TS
  FROM kept
), ap AS (""" + AIRPORTS_SILVER_SQL + """)
SELECT s.DAY_OF_WEEK, s.AIRLINE, s.FLIGHT_NUMBER, s.TAIL_NUMBER, s.ORIGIN_AIRPORT, s.DESTINATION_AIRPORT,
  s.DEPARTURE_DELAY,
  CASE WHEN s.CANCELLED = 1 THEN 0 ELSE s.TAXI_OUT END AS TAXI_OUT,
  s.SCHEDULED_TIME,
  CASE WHEN s.CANCELLED = 1 OR s.DIVERTED = 1 THEN 0 ELSE s.ELAPSED_TIME END AS ELAPSED_TIME,
  CASE WHEN s.CANCELLED = 1 OR s.DIVERTED = 1 THEN 0 ELSE s.AIR_TIME END AS AIR_TIME,
  s.DISTANCE,
  CASE WHEN s.CANCELLED = 1 THEN 0 ELSE s.TAXI_IN END AS TAXI_IN,
  s.ARRIVAL_DELAY, s.DIVERTED, s.CANCELLED,
  coalesce(s.CANCELLATION_REASON, 'NONE') AS CANCELLATION_REASON,
  s.AIR_SYSTEM_DELAY, s.SECURITY_DELAY, s.AIRLINE_DELAY, s.LATE_AIRCRAFT_DELAY, s.WEATHER_DELAY,
  s.SD_TS AS SCHEDULED_DEPARTURE_TS,
  s.SA_TS AS SCHEDULED_ARRIVAL_TS,
  s.SD_TS + s.DEPARTURE_DELAY * INTERVAL 1 MINUTE AS DEPARTURE_TIME_TS,
  s.SA_TS + s.ARRIVAL_DELAY * INTERVAL 1 MINUTE AS ARRIVAL_TIME_TS,
  al.AIRLINE AS AIRLINE_NAME,
  o.CITY AS ORIGIN_CITY, o.STATE AS ORIGIN_STATE, o.LATITUDE AS ORIGIN_LAT, o.LONGITUDE AS ORIGIN_LON,
  d.CITY AS DESTINATION_CITY, d.STATE AS DESTINATION_STATE, d.LATITUDE AS DESTINATION_LAT,
  d.LONGITUDE AS DESTINATION_LON
FROM stamped s
LEFT JOIN airlines al ON s.AIRLINE = al.IATA_CODE
LEFT JOIN ap o ON s.ORIGIN_AIRPORT = o.IATA_CODE
LEFT JOIN ap d ON s.DESTINATION_AIRPORT = d.IATA_CODE
"""


def with_silver(sql: str) -> str:
    """Prefixes reference SQL with the silver fact as a common table named ``flights_silver``."""
    return "WITH flights_silver AS (" + FLIGHTS_SILVER_SQL + ")\n" + sql
