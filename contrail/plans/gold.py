"""Gold layer: calendar and airport dimensions, the daily punctuality report and the monthly
route performance report.

Each report is a single ``groupBy().agg()``: partial aggregation combines rows map-side, so
one shuffle of compact aggregation buffers remains even when one carrier or day dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.labels import distance_band, dominant_cause
from contrail.functions.measures import on_time_count, rate, rounded_mean, rounded_ratio
from contrail.functions.temporal import calendar_attributes, date_key, date_spine, month_key
from contrail.operators.quality import group_totals, time_bounds
from contrail.plans.silver import airports_silver, silver_from_folder, with_silver
from contrail.sources.tables import read_input


def calendar_dimension(silver: DataFrame) -> DataFrame:
    """One row per day from the first to the last scheduled departure day, gaps included.

    The bounds are a one-row aggregate feeding ``sequence`` inside the same plan; an empty
    or all-NULL fact gives an empty calendar.
    """
    bounds = time_bounds(silver.where(F.col("SCHEDULED_DEPARTURE_TS").isNotNull()), "SCHEDULED_DEPARTURE_TS")
    days = date_spine(bounds, "start_date", "end_date", "FULL_DATE")
    return calendar_attributes(days, "FULL_DATE").select(*schemas.CALENDAR.fieldNames())


def airport_dimension(corrected_airports: DataFrame) -> DataFrame:
    """Airports keyed by code, with corrected coordinates and without the country."""
    return corrected_airports.select(
        F.col("IATA_CODE").alias("AIRPORT_KEY"),
        "AIRPORT",
        "CITY",
        "STATE",
        F.col("LATITUDE").alias("GEO_LAT"),
        F.col("LONGITUDE").alias("GEO_LONG"),
    )


REPORT_KEYS = ["DATE_KEY", "SCHEDULED_DATE", "AIRLINE", "MAYOR_CAUSA_RETRASO"]
TOTALLED = ["DISTANCE", "CANCELLED", "DIVERTED", "DEPARTURE_DELAY", "ARRIVAL_DELAY"]


def daily_totals(silver: DataFrame, *by: str) -> DataFrame:
    """Sums and counts behind the daily report, per further column in ``by``. They can be added up
    over parts of the flights (``add_totals``) before ``report_of_totals`` turns them into the report."""
    base = silver.select(
        F.to_date("SCHEDULED_DEPARTURE_TS").alias("SCHEDULED_DATE"),
        F.col("AIRLINE_NAME").alias("AIRLINE"),
        dominant_cause().alias("MAYOR_CAUSA_RETRASO"),
        *TOTALLED, *by,
    ).withColumn("DATE_KEY", date_key("SCHEDULED_DATE"))
    sums = {f"{c}_SUM": F.sum(c).cast("long") for c in TOTALLED} | {f"{c}_COUNT": F.count(c) for c in TOTALLED}
    return group_totals(base, [*REPORT_KEYS, *by], sums | {"FLIGHTS_ON_TIME_COUNT": on_time_count("ARRIVAL_DELAY")})


def add_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """The sum of every column of ``totals`` but ``keys``, per group of these."""
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals.columns if c not in keys])


def report_of_totals(totals: DataFrame, *by: str) -> DataFrame:
    """The daily report of groups whose totals are complete. A total of no values is NULL."""
    known = {c: F.when(F.col(f"{c}_COUNT") > 0, F.col(f"{c}_SUM")) for c in TOTALLED}
    return totals.withColumns(
        {
            "TOTAL_DISTANCE_MILES": known["DISTANCE"].cast("double"),
            "TOTAL_CANCELLED": known["CANCELLED"],
            "TOTAL_DIVERTED": known["DIVERTED"],
            "AVG_DEPARTURE_DELAY_MIN": rounded_ratio("DEPARTURE_DELAY_SUM", "DEPARTURE_DELAY_COUNT", 2),
            "AVG_ARRIVAL_DELAY_MIN": rounded_ratio("ARRIVAL_DELAY_SUM", "ARRIVAL_DELAY_COUNT", 2),
            "CANCELLATION_RATE": rate(known["CANCELLED"], "TOTAL_FLIGHTS", 4),
            "ON_TIME_PERFORMANCE_RATE": rate("FLIGHTS_ON_TIME_COUNT", "TOTAL_FLIGHTS", 4),
        }
    ).select(*by, *schemas.DAILY_SUMMARY.fieldNames())


def daily_summary(silver: DataFrame) -> DataFrame:
    """Daily report per carrier name and main delay cause.

    Unknown carriers have a NULL name and merge into one group; a flight without a valid
    scheduled departure falls in the NULL-date group.
    """
    return report_of_totals(daily_totals(silver))


def route_performance(silver: DataFrame) -> DataFrame:
    """Monthly report per directed route, carrier name and distance band."""
    base = silver.select(
        month_key(F.to_date("SCHEDULED_DEPARTURE_TS")).alias("YEAR_MONTH"),
        F.col("AIRLINE_NAME").alias("AIRLINE"),
        "ORIGIN_AIRPORT",
        "DESTINATION_AIRPORT",
        distance_band("DISTANCE").alias("TIPO_RUTA"),
        "AIR_TIME", "DEPARTURE_DELAY", "ARRIVAL_DELAY", "DISTANCE",
    )
    means = {
        "AVG_AIR_TIME_MIN": rounded_mean("AIR_TIME", 2),
        "AVG_DEPARTURE_DELAY_MIN": rounded_mean("DEPARTURE_DELAY", 2),
        "AVG_ARRIVAL_DELAY_MIN": rounded_mean("ARRIVAL_DELAY", 2),
        "AVG_DISTANCE_MILES": rounded_mean("DISTANCE", 0),
    }
    keys = ["YEAR_MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "TIPO_RUTA"]
    return group_totals(base, keys, means, "TOTAL_FLIGHTS_ROUTE")


def daily_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily punctuality report built from the bronze tables of ``data_dir``."""
    return daily_summary(silver_from_folder(spark, data_dir))


def route_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_performance(silver_from_folder(spark, data_dir))


def calendar_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_dimension(silver_from_folder(spark, data_dir))


def airport_dimension_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_dimension(airports_silver(read_input(spark, data_dir, "airports")))


def exact_round_sql(numerator: str, denominator: str, scale: int) -> str:
    """DuckDB text of ``numerator / denominator`` rounded half away from zero, exactly."""
    m = 10**scale
    return (
        f"(CASE WHEN ({denominator}) <> 0 THEN sign({numerator}) * ((2 * abs({numerator}) * {m} + ({denominator}))"
        f" // (2 * ({denominator})))::DOUBLE / {m} END)"
    )


def mean_sql(column: str, scale: int) -> str:
    return exact_round_sql(f"sum({column})", f"count({column})", scale)


DAILY_SUMMARY_SQL = with_silver(f"""
, base AS (
  SELECT CAST(SCHEDULED_DEPARTURE_TS AS DATE) AS SCHEDULED_DATE, AIRLINE_NAME AS AIRLINE,
    CASE greatest(AIR_SYSTEM_DELAY, SECURITY_DELAY, AIRLINE_DELAY, LATE_AIRCRAFT_DELAY, WEATHER_DELAY)
      WHEN AIRLINE_DELAY THEN 'Aerolínea (Propio)'
      WHEN LATE_AIRCRAFT_DELAY THEN 'Aerolínea (Aeronave Tarde)'
      WHEN AIR_SYSTEM_DELAY THEN 'Sistema Aéreo'
      WHEN WEATHER_DELAY THEN 'Clima'
      WHEN SECURITY_DELAY THEN 'Seguridad'
      ELSE 'No Aplica / Sin Retraso Mayor' END AS MAYOR_CAUSA_RETRASO,
    DISTANCE, CANCELLED, DIVERTED, DEPARTURE_DELAY, ARRIVAL_DELAY
  FROM flights_silver
), agg AS (
  SELECT CAST(strftime(SCHEDULED_DATE, '%Y%m%d') AS INTEGER) AS DATE_KEY, SCHEDULED_DATE, AIRLINE,
    MAYOR_CAUSA_RETRASO,
    count(*) AS TOTAL_FLIGHTS,
    CAST(sum(DISTANCE) AS DOUBLE) AS TOTAL_DISTANCE_MILES,
    CAST(sum(CANCELLED) AS BIGINT) AS TOTAL_CANCELLED,
    CAST(sum(DIVERTED) AS BIGINT) AS TOTAL_DIVERTED,
    {mean_sql('DEPARTURE_DELAY', 2)} AS AVG_DEPARTURE_DELAY_MIN,
    {mean_sql('ARRIVAL_DELAY', 2)} AS AVG_ARRIVAL_DELAY_MIN,
    count(*) FILTER (WHERE ARRIVAL_DELAY <= 15) AS FLIGHTS_ON_TIME_COUNT
  FROM base GROUP BY ALL
)
SELECT *, {exact_round_sql('TOTAL_CANCELLED', 'TOTAL_FLIGHTS', 4)} AS CANCELLATION_RATE,
  {exact_round_sql('FLIGHTS_ON_TIME_COUNT', 'TOTAL_FLIGHTS', 4)} AS ON_TIME_PERFORMANCE_RATE
FROM agg
""")

ROUTE_PERFORMANCE_SQL = with_silver(f"""
SELECT CAST(strftime(SCHEDULED_DEPARTURE_TS, '%Y%m') AS INTEGER) AS YEAR_MONTH, AIRLINE_NAME AS AIRLINE,
  ORIGIN_AIRPORT, DESTINATION_AIRPORT,
  CASE WHEN DISTANCE <= 800 THEN 'Corta (<= 800 mi)' WHEN DISTANCE <= 2500 THEN 'Media (801 - 2500 mi)'
    ELSE 'Larga (> 2500 mi)' END AS TIPO_RUTA,
  count(*) AS TOTAL_FLIGHTS_ROUTE,
  {mean_sql('AIR_TIME', 2)} AS AVG_AIR_TIME_MIN,
  {mean_sql('DEPARTURE_DELAY', 2)} AS AVG_DEPARTURE_DELAY_MIN,
  {mean_sql('ARRIVAL_DELAY', 2)} AS AVG_ARRIVAL_DELAY_MIN,
  {mean_sql('DISTANCE', 0)} AS AVG_DISTANCE_MILES
FROM flights_silver GROUP BY ALL
""")

CALENDAR_DIMENSION_SQL = with_silver("""
, days AS (
  SELECT unnest(generate_series(min(CAST(SCHEDULED_DEPARTURE_TS AS DATE)), max(CAST(SCHEDULED_DEPARTURE_TS AS DATE)),
    INTERVAL 1 DAY))::DATE AS FULL_DATE FROM flights_silver
)
SELECT CAST(strftime(FULL_DATE, '%Y%m%d') AS INTEGER) AS DATE_KEY, FULL_DATE,
  CAST(dayofweek(FULL_DATE) + 1 AS INTEGER) AS DAY_OF_WEEK, strftime(FULL_DATE, '%A') AS DAY_NAME,
  CAST(day(FULL_DATE) AS INTEGER) AS DAY_OF_MONTH, CAST(weekofyear(FULL_DATE) AS INTEGER) AS WEEK_OF_YEAR,
  CAST(month(FULL_DATE) AS INTEGER) AS MONTH, CAST(quarter(FULL_DATE) AS INTEGER) AS QUARTER,
  CAST(year(FULL_DATE) AS INTEGER) AS YEAR
FROM days WHERE FULL_DATE IS NOT NULL
""")

AIRPORT_DIMENSION_SQL = """
SELECT IATA_CODE AS AIRPORT_KEY, AIRPORT, CITY, STATE,
  CASE IATA_CODE WHEN 'UST' THEN 29.9555 WHEN 'PBG' THEN 44.65094 WHEN 'ECP' THEN 30.35824
    ELSE TRY_CAST(trim(LATITUDE) AS DOUBLE) END AS GEO_LAT,
  CASE IATA_CODE WHEN 'UST' THEN -81.3372 WHEN 'PBG' THEN -73.46814 WHEN 'ECP' THEN -85.7956
    ELSE TRY_CAST(trim(LONGITUDE) AS DOUBLE) END AS GEO_LONG
FROM airports
"""
