"""Declared schemas of the nine tables: three bronze inputs, two silver tables, four gold tables.

Column names keep the upper-case names of the source files. Timestamps are held as
``TIMESTAMP_NTZ`` because flight clocks carry no time zone: the stored wall-clock values are
the same whatever session time zone reads them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AIRLINES = struct(("IATA_CODE", STRING), ("AIRLINE", STRING))

AIRPORTS = struct(
    ("IATA_CODE", STRING),
    ("AIRPORT", STRING),
    ("CITY", STRING),
    ("STATE", STRING),
    ("COUNTRY", STRING),
    ("LATITUDE", STRING),
    ("LONGITUDE", STRING),
)

FLIGHTS = struct(
    ("YEAR", INT),
    ("MONTH", INT),
    ("DAY", INT),
    ("DAY_OF_WEEK", INT),
    ("AIRLINE", STRING),
    ("FLIGHT_NUMBER", INT),
    ("TAIL_NUMBER", STRING),
    ("ORIGIN_AIRPORT", STRING),
    ("DESTINATION_AIRPORT", STRING),
    ("SCHEDULED_DEPARTURE", INT),
    ("DEPARTURE_TIME", INT),
    ("DEPARTURE_DELAY", INT),
    ("TAXI_OUT", INT),
    ("WHEELS_OFF", INT),
    ("SCHEDULED_TIME", INT),
    ("ELAPSED_TIME", INT),
    ("AIR_TIME", INT),
    ("DISTANCE", INT),
    ("WHEELS_ON", INT),
    ("TAXI_IN", INT),
    ("SCHEDULED_ARRIVAL", INT),
    ("ARRIVAL_TIME", INT),
    ("ARRIVAL_DELAY", INT),
    ("DIVERTED", INT),
    ("CANCELLED", INT),
    ("CANCELLATION_REASON", STRING),
    ("AIR_SYSTEM_DELAY", INT),
    ("SECURITY_DELAY", INT),
    ("AIRLINE_DELAY", INT),
    ("LATE_AIRCRAFT_DELAY", INT),
    ("WEATHER_DELAY", INT),
)

AIRPORTS_SILVER = struct(
    ("IATA_CODE", STRING),
    ("AIRPORT", STRING),
    ("CITY", STRING),
    ("STATE", STRING),
    ("COUNTRY", STRING),
    ("LATITUDE", DOUBLE),
    ("LONGITUDE", DOUBLE),
)

FLIGHTS_SILVER = struct(
    ("DAY_OF_WEEK", INT),
    ("AIRLINE", STRING),
    ("FLIGHT_NUMBER", INT),
    ("TAIL_NUMBER", STRING),
    ("ORIGIN_AIRPORT", STRING),
    ("DESTINATION_AIRPORT", STRING),
    ("DEPARTURE_DELAY", INT),
    ("TAXI_OUT", INT),
    ("SCHEDULED_TIME", INT),
    ("ELAPSED_TIME", INT),
    ("AIR_TIME", INT),
    ("DISTANCE", INT),
    ("TAXI_IN", INT),
    ("ARRIVAL_DELAY", INT),
    ("DIVERTED", INT),
    ("CANCELLED", INT),
    ("CANCELLATION_REASON", STRING),
    ("AIR_SYSTEM_DELAY", INT),
    ("SECURITY_DELAY", INT),
    ("AIRLINE_DELAY", INT),
    ("LATE_AIRCRAFT_DELAY", INT),
    ("WEATHER_DELAY", INT),
    ("SCHEDULED_DEPARTURE_TS", TIMESTAMP),
    ("SCHEDULED_ARRIVAL_TS", TIMESTAMP),
    ("DEPARTURE_TIME_TS", TIMESTAMP),
    ("ARRIVAL_TIME_TS", TIMESTAMP),
    ("AIRLINE_NAME", STRING),
    ("ORIGIN_CITY", STRING),
    ("ORIGIN_STATE", STRING),
    ("ORIGIN_LAT", DOUBLE),
    ("ORIGIN_LON", DOUBLE),
    ("DESTINATION_CITY", STRING),
    ("DESTINATION_STATE", STRING),
    ("DESTINATION_LAT", DOUBLE),
    ("DESTINATION_LON", DOUBLE),
)

CALENDAR = struct(
    ("DATE_KEY", INT),
    ("FULL_DATE", DATE),
    ("DAY_OF_WEEK", INT),
    ("DAY_NAME", STRING),
    ("DAY_OF_MONTH", INT),
    ("WEEK_OF_YEAR", INT),
    ("MONTH", INT),
    ("QUARTER", INT),
    ("YEAR", INT),
)

AIRPORT_DIMENSION = struct(
    ("AIRPORT_KEY", STRING),
    ("AIRPORT", STRING),
    ("CITY", STRING),
    ("STATE", STRING),
    ("GEO_LAT", DOUBLE),
    ("GEO_LONG", DOUBLE),
)

DAILY_SUMMARY = struct(
    ("DATE_KEY", INT),
    ("SCHEDULED_DATE", DATE),
    ("AIRLINE", STRING),
    ("MAYOR_CAUSA_RETRASO", STRING),
    ("TOTAL_FLIGHTS", BIGINT),
    ("TOTAL_DISTANCE_MILES", DOUBLE),
    ("TOTAL_CANCELLED", BIGINT),
    ("TOTAL_DIVERTED", BIGINT),
    ("AVG_DEPARTURE_DELAY_MIN", DOUBLE),
    ("AVG_ARRIVAL_DELAY_MIN", DOUBLE),
    ("FLIGHTS_ON_TIME_COUNT", BIGINT),
    ("CANCELLATION_RATE", DOUBLE),
    ("ON_TIME_PERFORMANCE_RATE", DOUBLE),
)

ROUTE_PERFORMANCE = struct(
    ("YEAR_MONTH", INT),
    ("AIRLINE", STRING),
    ("ORIGIN_AIRPORT", STRING),
    ("DESTINATION_AIRPORT", STRING),
    ("TIPO_RUTA", STRING),
    ("TOTAL_FLIGHTS_ROUTE", BIGINT),
    ("AVG_AIR_TIME_MIN", DOUBLE),
    ("AVG_DEPARTURE_DELAY_MIN", DOUBLE),
    ("AVG_ARRIVAL_DELAY_MIN", DOUBLE),
    ("AVG_DISTANCE_MILES", DOUBLE),
)

# (layer, table name, schema) of every table the pipeline owns, in build order.
TABLES: list[tuple[str, str, StructType]] = [
    ("bronze", "airlines", AIRLINES),
    ("bronze", "airports", AIRPORTS),
    ("bronze", "flights", FLIGHTS),
    ("silver", "airports_silver", AIRPORTS_SILVER),
    ("silver", "flights_silver", FLIGHTS_SILVER),
    ("golden", "TM_TIEMPO", CALENDAR),
    ("golden", "TM_AIRPORTS", AIRPORT_DIMENSION),
    ("golden", "RPT_RESUMEN_VUELOS_DIARIO", DAILY_SUMMARY),
    ("golden", "TR_PERFORMANCE_RUTA", ROUTE_PERFORMANCE),
]

INT_FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields if isinstance(f.dataType, IntegerType)]
