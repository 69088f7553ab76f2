"""What happens at an airport between two flights: missed connections and gates in use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.measures import rate
from contrail.functions.temporal import clock_minutes, month_key
from contrail.operators.rotations import DAY_KEYS, chains_to_previous, not_flag, ordered_legs
from contrail.operators.spread import ROWS_A_PARTITION, partitions_for, spread
from contrail.plans.silver import cleaned_flights
from contrail.sources.tables import read_input

SHORTEST_CONNECTION_MIN = 45
LONGEST_CONNECTION_MIN = 180
MINUTES_A_DAY = 1440


def _minute(ts: str) -> Column:
    """Minutes since 1970 of a timestamp without time zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * MINUTES_A_DAY + F.hour(ts) * 60 + F.minute(ts)


def scheduled_flights(flights: DataFrame) -> DataFrame:
    """Distinct flights that were not cancelled, with the minutes since 1970 at which they leave and
    arrive by schedule. An arrival before the departure is on the next day."""
    flown = cleaned_flights(spread(flights, *flights.columns).where(not_flag("CANCELLED")).distinct())
    flown = flown.where(F.col("SCHEDULED_DEPARTURE_TS").isNotNull() & F.col("SCHEDULED_ARRIVAL_TS").isNotNull())
    leaves, arrives = _minute("SCHEDULED_DEPARTURE_TS"), _minute("SCHEDULED_ARRIVAL_TS")
    return flown.withColumns({"leaves": leaves, "arrives": F.when(arrives < leaves, arrives + MINUTES_A_DAY).otherwise(arrives)})


def count_below(values: np.ndarray, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many of ``values[low:high]`` are below ``limit``, for each range and limit.

    Values become ranks, which are split by one bit after the other, in place order. A range stays
    a range in both halves, so the work grows with the ranges and not with their lengths.
    """
    ascending = np.sort(values)
    ranks, limit = np.searchsorted(ascending, values), np.searchsorted(ascending, limit)
    below = np.zeros(len(low), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        upper = (ranks >> bit & 1).astype(bool)
        zeros = np.concatenate([[0], np.cumsum(~upper)])
        low_zeros, high_zeros = zeros[low], zeros[high]
        goes_up = (limit >> bit & 1).astype(bool)
        below += np.where(goes_up, high_zeros - low_zeros, 0)
        low = np.where(goes_up, zeros[-1] + low - low_zeros, low_zeros)
        high = np.where(goes_up, zeros[-1] + high - high_zeros, high_zeros)
        ranks = np.concatenate([ranks[~upper], ranks[upper]])
    return below


def _numbered(*columns: pa.ChunkedArray) -> np.ndarray:
    """0, 1, 2 and so on for the distinct rows of ``columns``."""
    number = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        values = column.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
        number = np.unique(number * (len(values) + 1) + values + 1, return_inverse=True)[1]
    return number


def _count_connections(table: pa.Table, shortest: int, longest: int) -> pa.Table:
    """Connections and missed ones of each airport and day in ``table``."""
    onward, minute, actual, day = (table[c].to_numpy() for c in ("onward", "minute", "actual", "day"))
    minute = minute - day * MINUTES_A_DAY + longest
    place = _numbered(table["AIRPORT"], table["day"])
    _, where = np.unique(place, return_index=True)
    pairs, missed = np.zeros((2, len(where)), np.int64)
    known = table["TAIL_NUMBER"].is_valid().to_numpy()
    # Pairs back to the origin and pairs of one aircraft are taken off, those that are both only once.
    for same, sign in (((), 1), (("other",), -1), (("TAIL_NUMBER",), -1), (("other", "TAIL_NUMBER"), 1)):
        group = _numbered(table["AIRPORT"], table["day"], *(table[c] for c in same)) * (MINUTES_A_DAY + 2 * longest + 1) + minute
        counts = known if "TAIL_NUMBER" in same else np.ones(len(known), bool)
        first, second = np.flatnonzero(counts & ~onward), np.flatnonzero(counts & onward)
        second = second[np.argsort(group[second], kind="stable")]
        low = np.searchsorted(group[second], group[first] + shortest)
        high = np.searchsorted(group[second], group[first] + longest, "right")
        met = low < high
        first, low, high = first[met], low[met], high[met]
        np.add.at(pairs, place[first], sign * (high - low))
        np.add.at(missed, place[first], sign * count_below(actual[second], low, high, actual[first]))
    return pa.table({"AIRPORT": table["AIRPORT"].take(where), "day": day[where], "pairs": pairs, "missed": missed})


def missed_connections(flights: DataFrame, shortest: int = SHORTEST_CONNECTION_MIN, longest: int = LONGEST_CONNECTION_MIN) -> DataFrame:
    """Per airport and month of the onward flight: connections, and those that delays broke.

    A connection joins an arriving flight to one that leaves ``shortest`` to ``longest`` minutes
    later by schedule, on another aircraft and not back to where the first came from. It is
    missed if the first arrived after the second had left.

    Connections are counted, never listed. Flights meet at their airport on the day of the onward
    flight, and some of these days are counted at a time.
    """
    number = 1 + flights.count() // ROWS_A_PARTITION
    columns = ["onward", "AIRPORT", "other", "minute", "actual"]
    ends = {
        False: ("DESTINATION_AIRPORT", "ORIGIN_AIRPORT", "arrives", F.col("arrives") + F.col("ARRIVAL_DELAY")),
        True: ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "leaves", F.col("leaves") + F.col("DEPARTURE_DELAY")),
    }
    both = F.array(*(F.struct(F.lit(onward).alias("onward"), *((F.col(c) if isinstance(c, str) else c).alias(n) for n, c in zip(columns[1:], end))) for onward, end in ends.items()))
    calls = scheduled_flights(flights).select("TAIL_NUMBER", F.inline(both)).where("actual is not null")
    days = (F.floor((F.col("minute") + F.when(F.col("onward"), 0).otherwise(m)) / MINUTES_A_DAY) for m in (shortest, longest))
    calls = calls.withColumn("day", F.explode(F.sequence(*days)))

    def count(table: pa.Table) -> pa.Table:
        return _count_connections(table, shortest, longest)

    counted = calls.groupBy(F.pmod(F.xxhash64("AIRPORT", "day"), F.lit(number)).alias("bucket")).applyInArrow(
        count, "AIRPORT string, day long, pairs long, missed long"
    )
    month = month_key(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int"))).alias("YEAR_MONTH")
    total = counted.groupBy("AIRPORT", month).agg(F.sum("pairs").alias("CONNECTIONS"), F.sum("missed").alias("MISSED"))
    return total.where(F.col("CONNECTIONS") > 0).withColumn("MISSED_RATE", rate("MISSED", "CONNECTIONS"))


def airport_gate_demand(flights: DataFrame) -> DataFrame:
    """Per airport and day: aircraft turns, the most gates in use in one minute, when that is
    first so, and for how many minutes.

    A turn holds a gate from its scheduled arrival to its scheduled departure, both minutes
    included. Turns meet at their airport's day, in partitions that follow the flights. They are
    summed to changes per minute before any is put in order, so a busy airport's day is never
    more rows than it has minutes.
    """
    legs = ordered_legs(flights).where(chains_to_previous() & (F.col("PREV_SCHEDULED_ARRIVAL") >= F.col("PREV_SCHEDULED_DEPARTURE")))
    turns = legs.withColumns({"_from": clock_minutes("PREV_SCHEDULED_ARRIVAL"), "_to": clock_minutes("SCHEDULED_DEPARTURE")})
    edges = F.array(
        F.struct(F.col("_from").alias("minute"), F.lit(1).alias("change")), F.struct((F.col("_to") + 1).alias("minute"), F.lit(-1).alias("change"))
    )
    day = ["AIRPORT", *DAY_KEYS[1:]]
    turns = turns.where("_from <= _to").select(F.col("ORIGIN_AIRPORT").alias("AIRPORT"), *DAY_KEYS[1:], "_from", "_to")
    changes = turns.repartition(partitions_for(flights), *day).select(*day, F.inline(edges))
    changes = changes.groupBy(*day, "minute").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
    order = Window.partitionBy(*day).orderBy("minute")
    levels = changes.select(*day, "minute", "begun", F.sum("change").over(order).alias("gates"), F.lead("minute").over(order).alias("until"))
    by_level = levels.groupBy(*day, "gates").agg(
        F.sum("begun").alias("begun"), F.min("minute").alias("first"), F.sum(F.col("until") - F.col("minute")).alias("minutes")
    )
    peak = by_level.groupBy(*day).agg(F.sum("begun").alias("TURNS"), F.max(F.struct("gates", "first", "minutes")).alias("peak"))
    start = F.col("peak.first")
    return peak.select(
        *day, "TURNS", F.col("peak.gates").alias("PEAK_GATES"),
        (F.floor(start / 60) * 100 + start % 60).cast("int").alias("PEAK_START"), F.col("peak.minutes").cast("int").alias("PEAK_MINUTES"),
    )


def missed_connections_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed_connections(read_input(spark, data_dir, "flights"))


def airport_gate_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_gate_demand(read_input(spark, data_dir, "flights"))


# Reference SQL (DuckDB dialect) over the bronze flights, which lists every pair.
MISSED_CONNECTIONS_SQL = """
WITH f AS (
  SELECT *, try_strptime(printf('%04d-%02d-%02d', YEAR, MONTH, DAY), '%Y-%m-%d') AS d
  FROM (SELECT DISTINCT * FROM flights)
  WHERE length(ORIGIN_AIRPORT) = 3 AND length(DESTINATION_AIRPORT) = 3 AND CANCELLED IS DISTINCT FROM 1
    AND SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60
    AND SCHEDULED_ARRIVAL BETWEEN 0 AND 2359 AND SCHEDULED_ARRIVAL % 100 < 60
), t AS (
  SELECT *, epoch(d) // 60 + SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 AS dep,
    epoch(d) // 60 + SCHEDULED_ARRIVAL // 100 * 60 + SCHEDULED_ARRIVAL % 100
      + CASE WHEN SCHEDULED_ARRIVAL < SCHEDULED_DEPARTURE THEN 1440 ELSE 0 END AS arr
  FROM f WHERE d IS NOT NULL
)
SELECT o.ORIGIN_AIRPORT AS AIRPORT, o.YEAR * 100 + o.MONTH AS YEAR_MONTH, count(*) AS CONNECTIONS,
  count(*) FILTER (i.arr + i.ARRIVAL_DELAY > o.dep + o.DEPARTURE_DELAY) AS MISSED,
  CAST(round(CAST(count(*) FILTER (i.arr + i.ARRIVAL_DELAY > o.dep + o.DEPARTURE_DELAY) AS DECIMAL(30, 12)) / count(*), 4) AS DOUBLE) AS MISSED_RATE
FROM t i JOIN t o ON i.DESTINATION_AIRPORT = o.ORIGIN_AIRPORT AND o.dep BETWEEN i.arr + 45 AND i.arr + 180
WHERE i.ARRIVAL_DELAY IS NOT NULL AND o.DEPARTURE_DELAY IS NOT NULL AND o.DESTINATION_AIRPORT <> i.ORIGIN_AIRPORT
  AND (i.TAIL_NUMBER = o.TAIL_NUMBER) IS NOT TRUE
GROUP BY 1, 2
"""
