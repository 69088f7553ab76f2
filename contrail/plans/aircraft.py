"""What happens to single aircraft over time: where diverted ones were picked up again, which
carrier flew them when, and how long they fly without a disruption.

A placeholder tail number may be shared by very many flights. No job here holds the legs of one
aircraft in one task: legs get their place in a global order, or are first reduced to one row a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.temporal import date_from_parts, timestamp_from_parts
from contrail.operators.ordered import numbered_in_order
from contrail.operators.rotations import not_flag
from contrail.operators.spread import spread
from contrail.sources.tables import read_input

TS = "SCHEDULED_DEPARTURE_TS"
FLIGHT = ["TAIL_NUMBER", TS, "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def timed_legs(flights: DataFrame) -> DataFrame:
    """Flights of a known aircraft with a valid scheduled departure, with its timestamp."""
    timed = flights.withColumn(TS, timestamp_from_parts("YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE"))
    return timed.where(F.col("TAIL_NUMBER").isNotNull() & F.col(TS).isNotNull())


def _is_number(code: str) -> Column:
    return F.col(code).rlike(r"\A[0-9]+\z")


def diverted_flight_recovery(flights: DataFrame) -> DataFrame:
    """Every diverted flight with the next leg of its aircraft, and the airport where that begins.

    A leg counts as next if it is scheduled strictly later, on any day. ``AT_DESTINATION`` tells
    whether the aircraft got to where it was to go; it is NULL if an airport is missing, or if only one is a numeric id.
    """
    legs = timed_legs(flights.where(not_flag("CANCELLED"))).select(*FLIGHT, "DIVERTED")
    choice = ["FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    ranked = F.struct(*(x for c in choice for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    starts = numbered_in_order(legs.groupBy("TAIL_NUMBER", TS).agg(F.min(ranked).alias("leg")), "TAIL_NUMBER", TS)
    following = starts.select(
        (F.col("number") - 1).alias("number"), F.col("TAIL_NUMBER").alias("_tail"), F.col(TS).alias("NEXT_DEPARTURE_TS"),
        F.col("leg.FLIGHT_NUMBER").alias("NEXT_FLIGHT_NUMBER"), F.col("leg.ORIGIN_AIRPORT").alias("RECOVERY_AIRPORT"),
    )
    diverted = legs.where("DIVERTED = 1").select(*FLIGHT).distinct()
    found = diverted.join(starts.select("TAIL_NUMBER", TS, "number"), ["TAIL_NUMBER", TS])
    found = found.join(following, (found["number"] == following["number"]) & (found["TAIL_NUMBER"] == following["_tail"]), "left")
    alike = _is_number("RECOVERY_AIRPORT") == _is_number("DESTINATION_AIRPORT")
    arrived = F.when(alike, F.col("RECOVERY_AIRPORT") == F.col("DESTINATION_AIRPORT"))
    return found.select(*FLIGHT, "NEXT_DEPARTURE_TS", "NEXT_FLIGHT_NUMBER", "RECOVERY_AIRPORT", arrived.alias("AT_DESTINATION"))


def aircraft_carrier_history(flights: DataFrame) -> DataFrame:
    """Intervals in which one carrier flew an aircraft, without gaps from its first day on.

    An aircraft's carrier on a day is the one of most of its flights. Days without flights belong to
    the interval before them, and the last interval is open.
    """
    carrier = F.upper(F.trim("AIRLINE"))
    known = flights.withColumn("AIRLINE", carrier)
    known = spread(known, *known.columns).distinct().withColumn("_day", date_from_parts("YEAR", "MONTH", "DAY"))
    counts = known.where(F.col("_day").isNotNull()).dropna(subset=["TAIL_NUMBER", "AIRLINE"]).groupBy("TAIL_NUMBER", "_day", "AIRLINE").agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("TAIL_NUMBER", "_day").agg(F.min(F.struct(-F.col("n"), "AIRLINE")).alias("most"), F.sum("n").alias("n"))
    days = days.select("TAIL_NUMBER", "_day", "n", F.col("most.AIRLINE").alias("CARRIER"), (F.col("n") + F.col("most.col1")).alias("others"))
    by_day = Window.partitionBy("TAIL_NUMBER").orderBy("_day")
    days = days.withColumn("_new", F.when(F.lag("CARRIER").over(by_day) == F.col("CARRIER"), 0).otherwise(1))
    spans = days.withColumn("_span", F.sum("_new").over(by_day)).groupBy("TAIL_NUMBER", "_span", "CARRIER").agg(
        F.min("_day").alias("VALID_FROM"), F.sum("n").alias("FLIGHTS"), F.sum("others").alias("OTHER_FLIGHTS")
    )
    until = F.date_sub(F.lead("VALID_FROM").over(Window.partitionBy("TAIL_NUMBER").orderBy("VALID_FROM")), 1)
    return spans.select("TAIL_NUMBER", "CARRIER", "VALID_FROM", until.alias("VALID_TO"), "FLIGHTS", "OTHER_FLIGHTS")


def with_carrier_of_history(flights: DataFrame, history: DataFrame) -> DataFrame:
    """``flights`` with ``CARRIER``, the carrier that held the aircraft on the flight's day; NULL
    before its first day and for unknown aircraft.

    An interval join without pairs: an aircraft has one interval that begins in a month or before
    it, so intervals are spread over the months that they touch and joined by month.
    """
    day = date_from_parts("YEAR", "MONTH", "DAY")
    timed = flights.withColumns({"_day": day, "_month": F.trunc(day, "month")})
    last = F.lit(timed.agg(F.max("_day")).first()[0]).cast("date")
    months = F.sequence(F.trunc("VALID_FROM", "month"), F.trunc(F.greatest(F.coalesce("VALID_TO", last), "VALID_FROM"), "month"), F.make_ym_interval(months=F.lit(1)))
    spans = history.select(
        F.col("TAIL_NUMBER").alias("_tail"), "CARRIER", "VALID_FROM", "VALID_TO", F.explode(months).alias("_of")
    )
    inside = (timed["TAIL_NUMBER"] == spans["_tail"]) & (timed["_month"] == spans["_of"]) & (timed["_day"] >= spans["VALID_FROM"])
    joined = timed.join(spans, inside & (spans["VALID_TO"].isNull() | (timed["_day"] <= spans["VALID_TO"])), "left")
    return joined.select(*flights.columns, "CARRIER")


def time_to_next_disruption(flights: DataFrame) -> DataFrame:
    """Survival of aircraft per carrier: how many legs they fly until one is cancelled or diverted.

    A run of legs ends with a disrupted one. Runs that an aircraft's last leg leaves unfinished count
    as at risk up to their length. Runs belong to the carrier of their first leg.
    """
    order = ["TAIL_NUMBER", TS, "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "AIRLINE"]
    hit = F.coalesce(F.col("CANCELLED") == 1, F.lit(False)) | F.coalesce(F.col("DIVERTED") == 1, F.lit(False))
    legs = timed_legs(flights).groupBy(*order).agg(F.bool_or(hit).alias("hit"))
    legs = numbered_in_order(legs, *(F.col(c).asc_nulls_last() for c in order)).select("TAIL_NUMBER", "AIRLINE", "hit", "number")
    last = legs.groupBy("TAIL_NUMBER").agg(F.max("number").alias("number")).select("number", F.lit(True).alias("last"))
    ends = legs.join(last, "number", "left").where("hit or last").select("number", "hit")
    # Whatever follows the end of a run begins the next one.
    ends = numbered_in_order(ends, "number", name="run")
    before = ends.select((F.col("run") + 1).alias("run"), (F.col("number") + 1).alias("start"))
    runs = ends.join(before, "run", "left").select("hit", "number", F.coalesce("start", F.lit(0)).alias("start"))
    runs = runs.join(legs.select(F.col("number").alias("start"), "AIRLINE"), "start")
    lengths = runs.groupBy("AIRLINE", (F.col("number") - F.col("start") + 1).cast("int").alias("LEGS")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("DISRUPTED")
    )
    of_carrier = Window.partitionBy("AIRLINE")
    lengths = lengths.withColumn("AT_RISK", F.sum("n").over(of_carrier.orderBy(F.desc("LEGS")))).where("DISRUPTED > 0")
    survived = F.product(1 - F.col("DISRUPTED") / F.col("AT_RISK")).over(of_carrier.orderBy("LEGS"))
    return lengths.select("AIRLINE", "LEGS", "AT_RISK", "DISRUPTED", survived.alias("SURVIVAL"))


def diverted_flight_recovery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return diverted_flight_recovery(read_input(spark, data_dir, "flights"))


def aircraft_carrier_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_carrier_history(read_input(spark, data_dir, "flights"))


def time_to_next_disruption_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_next_disruption(read_input(spark, data_dir, "flights"))


# Reference SQL (DuckDB dialect) over the bronze flights.
TIMED_SQL = """
WITH t AS (
  SELECT *, CASE WHEN YEAR BETWEEN 1 AND 9999 AND SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60 THEN
    try_strptime(printf('%04d-%02d-%02d %02d:%02d', YEAR, MONTH, DAY, SCHEDULED_DEPARTURE // 100, SCHEDULED_DEPARTURE % 100), '%Y-%m-%d %H:%M')
    END AS SCHEDULED_DEPARTURE_TS
  FROM flights WHERE TAIL_NUMBER IS NOT NULL
)"""

DIVERTED_FLIGHT_RECOVERY_SQL = TIMED_SQL + """
, l AS (SELECT * FROM t WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL AND CANCELLED IS DISTINCT FROM 1),
d AS (SELECT DISTINCT TAIL_NUMBER, SCHEDULED_DEPARTURE_TS, AIRLINE, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT FROM l WHERE DIVERTED = 1),
p AS (
  SELECT d.*, n.SCHEDULED_DEPARTURE_TS AS NEXT_DEPARTURE_TS, n.FLIGHT_NUMBER AS NEXT_FLIGHT_NUMBER, n.ORIGIN_AIRPORT AS RECOVERY_AIRPORT,
    row_number() OVER (PARTITION BY d.TAIL_NUMBER, d.SCHEDULED_DEPARTURE_TS, d.AIRLINE, d.FLIGHT_NUMBER, d.ORIGIN_AIRPORT, d.DESTINATION_AIRPORT
      ORDER BY n.SCHEDULED_DEPARTURE_TS, n.FLIGHT_NUMBER NULLS LAST, n.ORIGIN_AIRPORT NULLS LAST, n.DESTINATION_AIRPORT NULLS LAST) AS place
  FROM d LEFT JOIN l n ON n.TAIL_NUMBER = d.TAIL_NUMBER AND n.SCHEDULED_DEPARTURE_TS > d.SCHEDULED_DEPARTURE_TS
)
SELECT * EXCLUDE (place), CASE WHEN regexp_full_match(RECOVERY_AIRPORT, '[0-9]+') = regexp_full_match(DESTINATION_AIRPORT, '[0-9]+')
  THEN RECOVERY_AIRPORT = DESTINATION_AIRPORT END AS AT_DESTINATION
FROM p WHERE place = 1
"""

AIRCRAFT_CARRIER_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT * REPLACE (upper(trim(AIRLINE)) AS AIRLINE) FROM flights WHERE TAIL_NUMBER IS NOT NULL AND AIRLINE IS NOT NULL
), c AS (
  SELECT TAIL_NUMBER, AIRLINE, CAST(try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS DATE) AS d, count(*) AS n
  FROM r WHERE YEAR BETWEEN 1 AND 9999 GROUP BY ALL
), m AS (
  SELECT TAIL_NUMBER, d, arg_min(AIRLINE, (-n, AIRLINE)) AS CARRIER, sum(n) AS n, sum(n) - max(n) AS others FROM c WHERE d IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY TAIL_NUMBER ORDER BY d) - row_number() OVER (PARTITION BY TAIL_NUMBER, CARRIER ORDER BY d) AS span FROM m
), i AS (
  SELECT TAIL_NUMBER, CARRIER, min(d) AS VALID_FROM, CAST(sum(n) AS BIGINT) AS FLIGHTS, CAST(sum(others) AS BIGINT) AS OTHER_FLIGHTS
  FROM s GROUP BY TAIL_NUMBER, CARRIER, span
)
SELECT TAIL_NUMBER, CARRIER, VALID_FROM, CAST(lead(VALID_FROM) OVER (PARTITION BY TAIL_NUMBER ORDER BY VALID_FROM) - INTERVAL 1 DAY AS DATE) AS VALID_TO,
  FLIGHTS, OTHER_FLIGHTS
FROM i
"""

TIME_TO_NEXT_DISRUPTION_SQL = TIMED_SQL + """
, l AS (
  SELECT TAIL_NUMBER, SCHEDULED_DEPARTURE_TS, FLIGHT_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, AIRLINE,
    max(CASE WHEN CANCELLED = 1 OR DIVERTED = 1 THEN 1 ELSE 0 END) AS hit
  FROM t WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
), o AS (
  SELECT *, row_number() OVER w AS place, coalesce(sum(hit) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM l
  WINDOW w AS (PARTITION BY TAIL_NUMBER ORDER BY SCHEDULED_DEPARTURE_TS, FLIGHT_NUMBER NULLS LAST, ORIGIN_AIRPORT NULLS LAST,
    DESTINATION_AIRPORT NULLS LAST, AIRLINE NULLS LAST)
), r AS (SELECT first(AIRLINE ORDER BY place) AS AIRLINE, count(*) AS LEGS, max(hit) AS hit FROM o GROUP BY TAIL_NUMBER, run),
g AS (SELECT AIRLINE, LEGS, count(*) AS n, sum(hit) AS DISRUPTED FROM r GROUP BY ALL),
a AS (SELECT *, sum(n) OVER (PARTITION BY AIRLINE ORDER BY LEGS DESC) AS AT_RISK FROM g)
SELECT AIRLINE, CAST(LEGS AS INTEGER) AS LEGS, CAST(AT_RISK AS BIGINT) AS AT_RISK, CAST(DISRUPTED AS BIGINT) AS DISRUPTED,
  product(1 - DISRUPTED::DOUBLE / AT_RISK) OVER (PARTITION BY AIRLINE ORDER BY LEGS) AS SURVIVAL
FROM a WHERE DISRUPTED > 0
"""
