"""Timetables read out of single flights: on which weekdays a route is served and until when, how
early a passenger can be anywhere, and from which dates an airport's delays stand at another level."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from math import log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.lookups import checked_broadcast
from contrail.operators.records import expand_rows
from contrail.operators.spread import partitions_for
from contrail.plans.connections import MINUTES_A_DAY, SHORTEST_CONNECTION_MIN, scheduled_flights
from contrail.plans.silver import cleaned_flights, silver_from_folder
from contrail.session import checkpoint_root
from contrail.sources.tables import read_input

TS = "SCHEDULED_DEPARTURE_TS"
SERVICE = ["AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
SHORTEST_LEVEL = 7
EPOCH = date(1970, 1, 1)


def weekday_patterns(days: list[int]) -> Iterator[tuple[int, int, str, int]]:
    """``(first day, last day, weekdays, number of days)`` of the fewest periods, each as long as it
    can be, within which a weekday is served always or never. ``days`` are counted from 1970."""
    days = sorted(days)
    begin = 0
    while begin < len(days):
        # Bits of the weekdays on which the route was flown, and of those on which it was not.
        flown, idle = 1 << days[begin] % 7, 0
        end = begin + 1
        while end < len(days):
            skipped = 0
            for day in range(days[end - 1] + 1, min(days[end], days[end - 1] + 8)):
                skipped |= 1 << day % 7
            today = 1 << days[end] % 7
            if flown & skipped or (idle | skipped) & today:
                break
            flown, idle, end = flown | today, idle | skipped, end + 1
        # 1970 began on a Thursday.
        yield days[begin], days[end - 1], "".join(str(w) for w in range(1, 8) if flown >> (w + 3) % 7 & 1), end - begin
        begin = end


def schedule_patterns(flights: DataFrame) -> DataFrame:
    """The timetable of every carrier and route: periods with the weekdays served throughout."""
    planned = cleaned_flights(flights).where(F.col(TS).isNotNull())
    days = planned.groupBy(*SERVICE).agg(F.collect_set(F.datediff(F.to_date(TS), F.lit(EPOCH))).alias("days"))
    found = expand_rows(days, weekday_patterns, SERVICE, "days", "first int, last int, WEEKDAYS string, DATES bigint")
    return found.select(*SERVICE, *(F.date_add(F.lit(EPOCH), F.col(c)).alias(name) for c, name in (("first", "VALID_FROM"), ("last", "VALID_TO"))), "WEEKDAYS", "DATES")


def levels(values: np.ndarray, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Where the segments of a series end if the sum of squared differences from each segment's mean,
    plus a price for every segment, is to be least. Of equal costs, fewer segments win.

    Every end is tried with all beginnings that can still be best: one that a later beginning beats
    even without paying for a further segment never wins again.
    """
    count = len(values)
    if count < 2 * shortest:
        return [count]
    price = 3 * log(count) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums = np.concatenate([np.zeros((2, 1)), np.cumsum([centred, centred**2], axis=1)], axis=1)
    cost, parts, before = np.full(count + 1, np.inf), np.zeros(count + 1, int), np.zeros(count + 1, int)
    cost[0] = 0
    useless_from = np.full(count + 1, count + 1)
    for end in range(shortest, count + 1):
        begins = np.flatnonzero((np.arange(count + 1) <= end - shortest) & np.isfinite(cost) & (useless_from > end))
        total, squares = sums[:, end, None] - sums[:, begins]
        split = cost[begins] + squares - total**2 / (end - begins)
        best = np.lexsort((parts[begins], split + price))[0]
        cost[end], parts[end], before[end] = split[best] + price, parts[begins[best]] + 1, begins[best]
        beaten = begins[split > cost[end]]
        useless_from[beaten] = np.minimum(useless_from[beaten], end + shortest)
    ends = [count]
    while before[ends[-1]]:
        ends.append(int(before[ends[-1]]))
    return ends[::-1]


def delay_levels(series: list[dict]) -> Iterator[tuple]:
    """``(segment, first day, last day, days, level, change)`` from the mean delays of some days."""
    series = sorted((point["day"], point["delay"]) for point in series)
    values = np.array([delay for _, delay in series])
    begin, previous = 0, None
    for number, end in enumerate(levels(values), 1):
        level = float(values[begin:end].mean())
        yield number, series[begin][0], series[end - 1][0], end - begin, level, None if previous is None else level - previous
        begin, previous = end, level


def delay_level_changes(silver: DataFrame) -> DataFrame:
    """Periods in which an airport's mean arrival delay kept its level, and the steps between them."""
    arrived = silver.where(F.col(TS).isNotNull() & F.col("ARRIVAL_DELAY").isNotNull())
    days = arrived.groupBy("ORIGIN_AIRPORT", F.to_date(TS).alias("day")).agg(F.avg("ARRIVAL_DELAY").alias("delay"))
    series = days.groupBy("ORIGIN_AIRPORT").agg(F.collect_list(F.struct("day", "delay")).alias("series"))
    columns = "SEGMENT int, FROM_DATE date, TO_DATE date, DAYS int, LEVEL double, CHANGE double"
    return expand_rows(series, delay_levels, ["ORIGIN_AIRPORT"], "series", columns)


def earliest_arrival_itineraries(flights: DataFrame, source: str | None = None, transfer: int = SHORTEST_CONNECTION_MIN) -> DataFrame:
    """Per day and airport: the earliest scheduled arrival of a passenger who starts at ``source``
    that day, and the fewest flights that get there by then.

    Round n finds what n flights reach. Only airports that the round before reached earlier than ever are
    changed at, and each leg meets one arrival at most, so a round's work is bounded by the day's legs.
    These arrivals, at most one for each day and airport, are sent to the legs, which stay where they are.
    ``source`` is the busiest origin by default.
    """
    checkpoint_root(flights.sparkSession)
    legs = scheduled_flights(flights).select(F.to_date(TS).alias("FLIGHT_DATE"), "ORIGIN_AIRPORT", F.col("DESTINATION_AIRPORT").alias("AIRPORT"), "leaves", "arrives")
    earliest = F.min("arrives").alias("arrives")
    legs = legs.repartition(partitions_for(flights), "FLIGHT_DATE", "ORIGIN_AIRPORT").groupBy("FLIGHT_DATE", "ORIGIN_AIRPORT", "AIRPORT", "leaves")
    legs = legs.agg(earliest, F.count(F.lit(1)).alias("flights")).checkpoint()
    if source is None:
        busiest = legs.groupBy("ORIGIN_AIRPORT").agg(F.sum("flights").alias("flights")).orderBy(F.desc("flights"), "ORIGIN_AIRPORT").first()
        source = busiest and busiest["ORIGIN_AIRPORT"]
    usable = legs.where(F.col("AIRPORT") != F.lit(source)).drop("flights")
    reached = usable.where(F.col("ORIGIN_AIRPORT") == F.lit(source)).groupBy("FLIGHT_DATE", "AIRPORT").agg(earliest)
    best = reached.withColumn("LEGS", F.lit(1)).checkpoint()
    fresh, rounds = best, 1
    while fresh.limit(1).count():
        rounds += 1
        at = fresh.select("FLIGHT_DATE", F.col("AIRPORT").alias("ORIGIN_AIRPORT"), (F.col("arrives") + transfer).alias("ready"))
        onward = usable.join(checked_broadcast(at), ["FLIGHT_DATE", "ORIGIN_AIRPORT"]).where("leaves >= ready").groupBy("FLIGHT_DATE", "AIRPORT").agg(earliest)
        known = best.select("FLIGHT_DATE", "AIRPORT", F.col("arrives").alias("known"))
        fresh = onward.join(known, ["FLIGHT_DATE", "AIRPORT"], "left").where("known is null or arrives < known").drop("known")
        fresh = fresh.withColumn("LEGS", F.lit(rounds)).checkpoint()
        best = best.join(fresh, ["FLIGHT_DATE", "AIRPORT"], "left_anti").unionByName(fresh).checkpoint()
    day = F.col("FLIGHT_DATE").cast("timestamp_ntz")
    minute = F.col("arrives") - F.datediff("FLIGHT_DATE", F.lit(EPOCH)).cast("long") * MINUTES_A_DAY
    return best.select(F.lit(source).cast("string").alias("SOURCE"), "FLIGHT_DATE", "AIRPORT", F.timestamp_add("MINUTE", minute, day).alias("ARRIVAL_TS"), "LEGS")


def schedule_patterns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule_patterns(read_input(spark, data_dir, "flights"))


def delay_level_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_level_changes(silver_from_folder(spark, data_dir))


def earliest_arrival_itineraries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_arrival_itineraries(read_input(spark, data_dir, "flights"))
