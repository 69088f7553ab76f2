"""Aircraft-level reports over the bronze flights: rotations, continuity, turnarounds,
delay chains, delay propagation and utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.measures import rounded_mean, rounded_ratio
from contrail.functions.temporal import clock_minutes
from contrail.operators.rotations import DAY_KEYS, chains_to_previous, not_flag, ordered_legs
from contrail.operators.spread import spread
from contrail.sources.tables import read_input

LATE_MIN = 15


def aircraft_daily_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's day: leg count, the ordered list of airports visited and whether
    every leg starts where the previous one ended."""
    legs = ordered_legs(flights)
    linked = F.when(F.col("LEG") == 1, F.lit(True)).otherwise(chains_to_previous())
    grouped = legs.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("LEGS"),
        F.min_by("ORIGIN_AIRPORT", "LEG").alias("_first"),
        F.array_sort(F.collect_list(F.struct("LEG", "DESTINATION_AIRPORT"))).alias("_dest"),
        F.bool_and(linked).alias("CHAINED"),
    )
    stops = F.concat(F.array(F.col("_first")), F.transform("_dest", lambda x: x["DESTINATION_AIRPORT"]))
    return grouped.select(*DAY_KEYS, "LEGS", stops.alias("STOPS"), "CHAINED")


def rotation_continuity_check(flights: DataFrame) -> DataFrame:
    """Legs after the first that do not start where the aircraft's previous leg ended."""
    legs = ordered_legs(flights)
    broken = (F.col("LEG") > 1) & ~chains_to_previous()
    return legs.where(broken).select(
        *DAY_KEYS, "LEG", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", F.col("PREV_DESTINATION").alias("PREVIOUS_DESTINATION")
    )


def turnaround_times(flights: DataFrame) -> DataFrame:
    """Scheduled ground time between consecutive legs that chain up, per turn airport."""
    legs = ordered_legs(flights)
    ground = clock_minutes("SCHEDULED_DEPARTURE") - clock_minutes("PREV_SCHEDULED_ARRIVAL")
    turns = legs.where(chains_to_previous()).withColumn("_ground", ground).where(F.col("_ground") >= 0)
    return turns.groupBy(F.col("ORIGIN_AIRPORT").alias("AIRPORT")).agg(
        F.count(F.lit(1)).alias("TURNS"),
        F.min("_ground").cast("int").alias("MIN_GROUND"),
        F.max("_ground").cast("int").alias("MAX_GROUND"),
        rounded_mean("_ground", 2).alias("AVG_GROUND_MIN"),
    )


def tail_delay_chains(flights: DataFrame, late_min: int = LATE_MIN) -> DataFrame:
    """Runs of consecutive late departures (delay of at least ``late_min``) down one
    aircraft's day. A NULL delay is not late and ends a run."""
    legs = ordered_legs(flights)
    late = F.coalesce(F.col("DEPARTURE_DELAY") >= late_min, F.lit(False))
    prev_late = F.coalesce(F.col("PREV_DEPARTURE_DELAY") >= late_min, F.lit(False))
    flagged = legs.withColumns({"_late": late, "_start": late & ~prev_late})
    running = Window.partitionBy(*DAY_KEYS).orderBy("LEG").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn("_chain", F.sum(F.col("_start").cast("int")).over(running))
    chains = numbered.where(F.col("_late")).groupBy(*DAY_KEYS, "_chain").agg(
        F.min("LEG").alias("START_LEG"),
        F.count(F.lit(1)).cast("int").alias("LENGTH"),
        F.min_by("DEPARTURE_DELAY", "LEG").alias("ROOT_DELAY"),
        F.max("DEPARTURE_DELAY").alias("MAX_DELAY"),
    )
    return chains.select(*DAY_KEYS, F.col("START_LEG").cast("int"), "LENGTH", "ROOT_DELAY", "MAX_DELAY")


def delay_propagation(flights: DataFrame, late_min: int = LATE_MIN) -> DataFrame:
    """How often a late inbound leg is followed by a late departure of the same aircraft."""
    legs = ordered_legs(flights).where((F.col("LEG") > 1) & F.col("PREV_ARRIVAL_DELAY").isNotNull())
    late_in = F.col("PREV_ARRIVAL_DELAY") >= late_min
    agg = legs.groupBy("AIRLINE", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("PAIRS"),
        F.count_if(late_in).alias("LATE_INBOUND"),
        F.count_if(late_in & (F.col("DEPARTURE_DELAY") >= late_min)).alias("PROPAGATED"),
    )
    return agg.withColumn("PROPAGATION_RATE", rounded_ratio("PROPAGATED", "LATE_INBOUND", 4))


def aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Monthly legs, airborne minutes, miles, active days and airports per aircraft."""
    keys = ["TAIL_NUMBER", "YEAR", "MONTH"]
    flown = (
        spread(flights, *flights.columns).distinct()
        .where(F.col("TAIL_NUMBER").isNotNull() & F.col("YEAR").isNotNull() & F.col("MONTH").isNotNull())
        .where(not_flag("CANCELLED") & not_flag("DIVERTED"))
    )
    totals = flown.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("LEGS"),
        F.coalesce(F.sum("AIR_TIME"), F.lit(0)).cast("long").alias("AIR_MINUTES"),
        F.coalesce(F.sum("DISTANCE"), F.lit(0)).cast("long").alias("MILES"),
        F.count_distinct("DAY").alias("ACTIVE_DAYS"),
    )
    codes = flown.select(*keys, F.explode(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("_code"))
    airports = codes.groupBy(*keys).agg(F.count_distinct("_code").alias("AIRPORTS"))
    return totals.join(airports, keys).select(*keys, "LEGS", "AIR_MINUTES", "MILES", "ACTIVE_DAYS", "AIRPORTS")


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "flights")


def aircraft_daily_rotations_query(spark, data_dir):
    return aircraft_daily_rotations(_flights(spark, data_dir))


def rotation_continuity_check_query(spark, data_dir):
    return rotation_continuity_check(_flights(spark, data_dir))


def turnaround_times_query(spark, data_dir):
    return turnaround_times(_flights(spark, data_dir))


def tail_delay_chains_query(spark, data_dir):
    return tail_delay_chains(_flights(spark, data_dir))


def delay_propagation_query(spark, data_dir):
    return delay_propagation(_flights(spark, data_dir))


def aircraft_utilization_query(spark, data_dir):
    return aircraft_utilization(_flights(spark, data_dir))


# Reference SQL (DuckDB dialect) over the bronze flights, used by tests.
_TIE_BREAKERS = [
    c for c in schemas.FLIGHTS.fieldNames()
    if c not in ("TAIL_NUMBER", "YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE", "FLIGHT_NUMBER",
                 "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
]
_ORDER = ", ".join(
    f"{c} NULLS LAST"
    for c in ["SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"] + _TIE_BREAKERS
)
_LEGS = f"""
WITH legs0 AS (
  SELECT DISTINCT * FROM flights
  WHERE TAIL_NUMBER IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL AND DAY IS NOT NULL
    AND SCHEDULED_DEPARTURE IS NOT NULL AND coalesce(CANCELLED <> 1, TRUE)
), legs AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS LEG, lag(DESTINATION_AIRPORT) OVER w AS PREV_DESTINATION,
    lag(SCHEDULED_ARRIVAL) OVER w AS PREV_SA, lag(ARRIVAL_DELAY) OVER w AS PREV_AD
  FROM legs0 WINDOW w AS (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY {_ORDER})
)"""

ROTATION_CONTINUITY_CHECK_SQL = _LEGS + """
SELECT TAIL_NUMBER, YEAR, MONTH, DAY, LEG, FLIGHT_NUMBER, ORIGIN_AIRPORT, PREV_DESTINATION AS PREVIOUS_DESTINATION
FROM legs WHERE LEG > 1 AND NOT coalesce(ORIGIN_AIRPORT = PREV_DESTINATION, FALSE)
"""

DELAY_PROPAGATION_SQL = _LEGS + """
, g AS (
  SELECT AIRLINE, YEAR, MONTH, count(*) AS PAIRS, count(*) FILTER (WHERE PREV_AD >= 15) AS LATE_INBOUND,
    count(*) FILTER (WHERE PREV_AD >= 15 AND DEPARTURE_DELAY >= 15) AS PROPAGATED
  FROM legs WHERE LEG > 1 AND PREV_AD IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN LATE_INBOUND > 0 THEN (2 * PROPAGATED * 10000 + LATE_INBOUND) // (2 * LATE_INBOUND) / 10000.0 END
  AS PROPAGATION_RATE FROM g
"""

TURNAROUND_TIMES_SQL = _LEGS + """
, t AS (
  SELECT ORIGIN_AIRPORT AS AIRPORT,
    (SCHEDULED_DEPARTURE // 100) * 60 + SCHEDULED_DEPARTURE % 100 - ((PREV_SA // 100) * 60 + PREV_SA % 100) AS g
  FROM legs WHERE ORIGIN_AIRPORT = PREV_DESTINATION
    AND SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60
    AND PREV_SA BETWEEN 0 AND 2359 AND PREV_SA % 100 < 60
)
SELECT AIRPORT, count(*) AS TURNS, CAST(min(g) AS INTEGER) AS MIN_GROUND, CAST(max(g) AS INTEGER) AS MAX_GROUND,
  sign(sum(g)) * ((2 * abs(sum(g)) * 100 + count(*)) // (2 * count(*))) / 100.0 AS AVG_GROUND_MIN
FROM t WHERE g >= 0 GROUP BY ALL
"""

AIRCRAFT_UTILIZATION_SQL = """
WITH f AS (
  SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL
    AND coalesce(CANCELLED <> 1, TRUE) AND coalesce(DIVERTED <> 1, TRUE)
), c AS (
  SELECT TAIL_NUMBER, YEAR, MONTH, count(DISTINCT code) AS AIRPORTS FROM (
    SELECT TAIL_NUMBER, YEAR, MONTH, ORIGIN_AIRPORT AS code FROM f UNION ALL
    SELECT TAIL_NUMBER, YEAR, MONTH, DESTINATION_AIRPORT FROM f) GROUP BY ALL
)
SELECT TAIL_NUMBER, YEAR, MONTH, count(*) AS LEGS, CAST(coalesce(sum(AIR_TIME), 0) AS BIGINT) AS AIR_MINUTES,
  CAST(coalesce(sum(DISTANCE), 0) AS BIGINT) AS MILES, count(DISTINCT DAY) AS ACTIVE_DAYS, any_value(c.AIRPORTS) AS AIRPORTS
FROM f JOIN c USING (TAIL_NUMBER, YEAR, MONTH) GROUP BY ALL
"""

