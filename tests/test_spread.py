"""Jobs over flights shuffle them once, into partitions whose size does not grow with the table."""

import numpy as np

from contrail import schemas
from contrail.operators.rotations import ordered_legs
from contrail.operators.spread import spread
from contrail.plans.aircraft import aircraft_carrier_history
from contrail.plans.connections import airport_gate_demand, count_below, missed_connections
from contrail.plans.fleet import aircraft_utilization
from contrail.plans.timetable import earliest_arrival_itineraries


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_partitions_follow_the_rows(spark):
    assert spread(spark.range(1000), "id", size=10).rdd.getNumPartitions() == 101
    assert spread(spark.range(1000), size=10).count() == 1000


def leg(clock, origin, destination, **more):
    values = dict(YEAR=2015, MONTH=1, DAY=1, TAIL_NUMBER="N1", SCHEDULED_DEPARTURE=clock, ORIGIN_AIRPORT=origin, DESTINATION_AIRPORT=destination, **more)
    return tuple(values.get(c) for c in schemas.FLIGHTS.fieldNames())


def test_legs_are_shuffled_once_and_copies_count_once(spark):
    legs = ordered_legs(spark.createDataFrame([leg(900, "BBB", "CCC"), leg(700, "AAA", "BBB"), leg(700, "AAA", "BBB")], schemas.FLIGHTS))
    assert plan_of(legs).count("Exchange") == 1
    assert sorted((r.LEG, r.ORIGIN_AIRPORT, r.PREV_DESTINATION) for r in legs.collect()) == [(1, "AAA", None), (2, "BBB", "BBB")]


def test_distinct_flights_are_spread(spark):
    flights = spark.createDataFrame([], schemas.FLIGHTS)
    for job in (aircraft_utilization, aircraft_carrier_history, missed_connections):
        assert "REPARTITION_BY_NUM" in plan_of(job(flights))


def test_connections_are_counted_without_a_join(spark):
    assert "Join" not in plan_of(missed_connections(spark.createDataFrame([], schemas.FLIGHTS)))
    random = np.random.default_rng(1)
    values, limit = random.integers(-50, 50, 300), random.integers(-60, 60, 200)
    low, high = np.sort(random.integers(0, 301, (2, 200)), axis=0)
    assert count_below(values, low, high, limit).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, limit)]


def test_turns_are_shuffled_once_to_their_airports_day(spark):
    plan = plan_of(airport_gate_demand(spark.createDataFrame([], schemas.FLIGHTS)))
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2


def test_itineraries_leave_the_legs_where_they_are(spark, monkeypatch):
    flights = spark.createDataFrame([leg(700, "AAA", "BBB", SCHEDULED_ARRIVAL=800), leg(900, "BBB", "CCC", SCHEDULED_ARRIVAL=1000)], schemas.FLIGHTS)
    plans, store = [], type(flights).checkpoint
    monkeypatch.setattr(type(flights), "checkpoint", lambda rows: plans.append(plan_of(rows)) or store(rows))
    assert sorted((r.AIRPORT, r.LEGS) for r in earliest_arrival_itineraries(flights, "AAA").collect()) == [("BBB", 1), ("CCC", 2)]
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line and "ORIGIN_AIRPORT" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
