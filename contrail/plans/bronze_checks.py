"""Data-quality checks and master-data cleaning over the bronze tables.

Each check aggregates first and joins against the small dimension only afterwards, so the
flights are read once and never shuffled row by row. "Pick one row per group" steps use
``min`` over a struct of sort keys, an ordinary aggregate that combines map-side, instead of
sorting each group: a code held by millions of rows costs no more than one held by two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators.lookups import checked_broadcast
from contrail.plans.silver import airports_silver
from contrail.sources.tables import read_input


def squeeze_blanks(c: Column) -> Column:
    """Trims surrounding white space and turns inner runs of white space into one space."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def normalized_code(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unknown_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport codes used by flights with no exact match in the airports table."""
    roles = F.explode(
        F.array(
            F.struct(F.col("ORIGIN_AIRPORT").alias("CODE"), F.lit(1).alias("_o")),
            F.struct(F.col("DESTINATION_AIRPORT").alias("CODE"), F.lit(0).alias("_o")),
        )
    )
    used = (
        flights.select(roles.alias("_r"))
        .select("_r.*")
        .where(F.col("CODE").isNotNull())
        .groupBy("CODE")
        .agg(F.sum("_o").cast("long").alias("AS_ORIGIN"), F.count(F.lit(1)).alias("_all"))
    )
    known = checked_broadcast(airports.select(F.col("IATA_CODE").alias("CODE")).where(F.col("CODE").isNotNull()).distinct())
    unknown = used.join(known, "CODE", "left_anti")
    return unknown.select(
        "CODE", "AS_ORIGIN", (F.col("_all") - F.col("AS_ORIGIN")).alias("AS_DESTINATION"),
        F.length("CODE").cast("int").alias("CODE_LENGTH"),
    )


def unknown_carrier_codes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Carrier codes used by flights with no exact match in the airlines table; flights
    without a carrier code form one further row."""
    used = flights.groupBy("AIRLINE").agg(F.count(F.lit(1)).alias("FLIGHTS"))
    known = checked_broadcast(
        airlines.select(F.col("IATA_CODE").alias("AIRLINE")).where(F.col("AIRLINE").isNotNull()).distinct()
    )
    return used.join(known, "AIRLINE", "left_anti")


def flight_column_profile(flights: DataFrame) -> DataFrame:
    """NULL count, exact distinct count, minimum and maximum of every flights column.

    NULL counts and extremes come from one aggregate over the scan. Distinct counts unfold
    each row into (column, value) pairs that are deduplicated map-side and counted per
    column, which costs one shuffle of distinct pairs rather than one per column.
    """
    fields = flights.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in fields:
        c = F.col(field.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"{field.name}__nulls"),
            F.min(c).cast("string").alias(f"{field.name}__min"),
            F.max(c).cast("string").alias(f"{field.name}__max"),
        ]
    wide = flights.agg(*aggs)
    stats = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("COLUMN_NAME"),
                    F.col("_rows").alias("ROW_COUNT"),
                    F.col(f"{f.name}__nulls").alias("NULL_COUNT"),
                    F.col(f"{f.name}__min").alias("MIN_VALUE"),
                    F.col(f"{f.name}__max").alias("MAX_VALUE"),
                )
                for f in fields
            ]
        )
    )
    profile = wide.select(stats.alias("_p")).select("_p.*")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f.name).alias("COLUMN_NAME"), F.col(f.name).cast("string").alias("_v")) for f in fields])
    )
    distinct = (
        flights.select(pairs.alias("_p"))
        .select("_p.*")
        .where(F.col("_v").isNotNull())
        .distinct()
        .groupBy("COLUMN_NAME")
        .agg(F.count(F.lit(1)).alias("DISTINCT_COUNT"))
    )
    joined = profile.join(distinct, "COLUMN_NAME", "left")
    return joined.select(
        "COLUMN_NAME", "ROW_COUNT", "NULL_COUNT",
        F.coalesce("DISTINCT_COUNT", F.lit(0)).cast("long").alias("DISTINCT_COUNT"), "MIN_VALUE", "MAX_VALUE",
    )


def route_distance_consistency(flights: DataFrame) -> DataFrame:
    """Directed routes whose recorded distance differs between flights."""
    rows = flights.where(
        F.col("ORIGIN_AIRPORT").isNotNull() & F.col("DESTINATION_AIRPORT").isNotNull() & F.col("DISTANCE").isNotNull()
    )
    agg = rows.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.min("DISTANCE").alias("MIN_DISTANCE"),
        F.max("DISTANCE").alias("MAX_DISTANCE"),
        F.count_distinct("DISTANCE").alias("DISTINCT_DISTANCES"),
        F.count(F.lit(1)).alias("FLIGHTS"),
    )
    return agg.where(F.col("DISTINCT_DISTANCES") >= 2)


def dedupe_bronze_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct flights row with the number of identical copies."""
    columns = schemas.FLIGHTS.fieldNames()
    return flights.groupBy(*columns).agg(F.count(F.lit(1)).alias("COPIES"))


def airline_master_clean(airlines: DataFrame) -> DataFrame:
    """One row per normalised carrier code with its most frequent trimmed name."""
    rows = airlines.where(F.col("IATA_CODE").isNotNull()).select(
        normalized_code(F.col("IATA_CODE")).alias("CODE"), squeeze_blanks(F.col("AIRLINE")).alias("NAME")
    )
    per_name = rows.groupBy("CODE", "NAME").agg(F.count(F.lit(1)).alias("_n"))
    best_key = F.struct(
        F.col("NAME").isNull().alias("_null"), (-F.col("_n")).alias("_neg"), F.coalesce("NAME", F.lit("")).alias("_name")
    )
    return per_name.groupBy("CODE").agg(
        F.min(F.struct(best_key.alias("_k"), F.col("NAME").alias("_v")))["_v"].alias("AIRLINE_NAME"),
        F.count("NAME").alias("NAMES"),
        F.sum("_n").cast("long").alias("SOURCE_ROWS"),
    )


def airport_master_clean(corrected_airports: DataFrame) -> DataFrame:
    """One row per normalised three-letter airport code, choosing the most complete row."""
    rows = corrected_airports.where(F.col("IATA_CODE").isNotNull()).withColumn(
        "CODE", normalized_code(F.col("IATA_CODE"))
    ).where(F.col("CODE").rlike("^[A-Z]{3}$"))
    key = F.struct(
        (F.col("LATITUDE").isNull() | F.col("LONGITUDE").isNull()).alias("_no_coords"),
        (F.col("IATA_CODE") != F.col("CODE")).alias("_not_exact"),
        F.col("AIRPORT").isNull().alias("_no_name"),
        F.coalesce("AIRPORT", F.lit("")).alias("_name"),
        F.col("CITY").isNull().alias("_no_city"),
        F.coalesce("CITY", F.lit("")).alias("_city"),
    )
    payload = F.struct("AIRPORT", "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE")
    chosen = rows.groupBy("CODE").agg(
        F.min(F.struct(key.alias("_k"), payload.alias("_v"))).alias("_best"),
        F.count(F.lit(1)).alias("SOURCE_ROWS"),
    )
    return chosen.select("CODE", "_best._v.*", "SOURCE_ROWS")


def unknown_airport_codes_query(spark, data_dir):
    return unknown_airport_codes(read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airports"))


def unknown_carrier_codes_query(spark, data_dir):
    return unknown_carrier_codes(read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airlines"))


def flight_column_profile_query(spark, data_dir):
    return flight_column_profile(read_input(spark, data_dir, "flights"))


def route_distance_consistency_query(spark, data_dir):
    return route_distance_consistency(read_input(spark, data_dir, "flights"))


def dedupe_bronze_flights_query(spark, data_dir):
    return dedupe_bronze_flights(read_input(spark, data_dir, "flights"))


def airline_master_clean_query(spark, data_dir):
    return airline_master_clean(read_input(spark, data_dir, "airlines"))


def airport_master_clean_query(spark, data_dir):
    return airport_master_clean(airports_silver(read_input(spark, data_dir, "airports")))


# Reference SQL (DuckDB dialect) over the bronze tables, used by tests.
UNKNOWN_AIRPORT_CODES_SQL = """
WITH u AS (SELECT ORIGIN_AIRPORT AS CODE, 1 AS o FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL
           UNION ALL SELECT DESTINATION_AIRPORT, 0 FROM flights WHERE DESTINATION_AIRPORT IS NOT NULL)
SELECT CODE, CAST(sum(o) AS BIGINT) AS AS_ORIGIN, CAST(sum(1 - o) AS BIGINT) AS AS_DESTINATION,
  CAST(length(CODE) AS INTEGER) AS CODE_LENGTH
FROM u WHERE CODE NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL) GROUP BY ALL
"""

UNKNOWN_CARRIER_CODES_SQL = """
SELECT AIRLINE, count(*) AS FLIGHTS FROM flights
WHERE AIRLINE IS NULL OR AIRLINE NOT IN (SELECT IATA_CODE FROM airlines WHERE IATA_CODE IS NOT NULL)
GROUP BY ALL
"""

ROUTE_DISTANCE_CONSISTENCY_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, min(DISTANCE) AS MIN_DISTANCE, max(DISTANCE) AS MAX_DISTANCE,
  count(DISTINCT DISTANCE) AS DISTINCT_DISTANCES, count(*) AS FLIGHTS
FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL AND DISTANCE IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT DISTANCE) >= 2
"""

DEDUPE_BRONZE_FLIGHTS_SQL = "SELECT *, count(*) AS COPIES FROM flights GROUP BY ALL"

FLIGHT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS COLUMN_NAME, count(*) AS ROW_COUNT, count(*) - count({f.name}) AS NULL_COUNT, "
    f"count(DISTINCT {f.name}) AS DISTINCT_COUNT, CAST(min({f.name}) AS VARCHAR) AS MIN_VALUE, "
    f"CAST(max({f.name}) AS VARCHAR) AS MAX_VALUE FROM flights"
    for f in schemas.FLIGHTS.fields
)

DIMENSION_DUPLICATE_KEYS_SQL = """
SELECT 'airlines' AS DIMENSION, IATA_CODE, count(*) AS ROW_COUNT FROM airlines GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'airports', IATA_CODE, count(*) FROM airports GROUP BY ALL HAVING count(*) > 1
"""

AIRPORT_NULL_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE IATA_CODE IS NULL) AS Nulos_IATA_CODE,
  count(*) FILTER (WHERE AIRPORT IS NULL) AS Nulos_AIRPORT_NAME,
  count(*) FILTER (WHERE TRY_CAST(trim(LATITUDE) AS DOUBLE) IS NULL) AS Nulos_LATITUDE,
  count(*) FILTER (WHERE IATA_CODE IS NULL) AS Nulos_IATA
FROM airports
"""

