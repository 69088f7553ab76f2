"""Aircraft over time, on small invented flights."""

import datetime as dt
import random

from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators.ordered import numbered_in_order
from contrail.plans.aircraft import aircraft_carrier_history, diverted_flight_recovery, time_to_next_disruption, with_carrier_of_history


def frame(spark, rows):
    base = dict(YEAR=2015, MONTH=1, DAY=1, AIRLINE="AA", FLIGHT_NUMBER=1, TAIL_NUMBER="N1", SCHEDULED_DEPARTURE=900, CANCELLED=0, DIVERTED=0)
    return spark.createDataFrame([tuple((base | r).get(c) for c in schemas.FLIGHTS.fieldNames()) for r in rows], schemas.FLIGHTS)


def test_rows_are_numbered_in_order(spark):
    draw = random.Random(1)
    values = [draw.choice([None, *range(40)]) for _ in range(500)]
    rows = numbered_in_order(spark.createDataFrame([(v,) for v in values], "v int").repartition(7), F.col("v").asc_nulls_last()).collect()
    assert [r.v for r in sorted(rows, key=lambda r: r.number)] == sorted(values, key=lambda v: (v is None, v))
    assert sorted(r.number for r in rows) == list(range(500))
    assert numbered_in_order(spark.createDataFrame([], "v int"), "v").count() == 0


def test_diverted_aircraft_are_found_again(spark):
    rows = [
        dict(DIVERTED=1, DESTINATION_AIRPORT="BBB"), dict(DIVERTED=1, DESTINATION_AIRPORT="BBB", DEPARTURE_DELAY=9),
        dict(SCHEDULED_DEPARTURE=1000, CANCELLED=1, ORIGIN_AIRPORT="XXX"),
        # Of two next legs at one time, the smaller number counts, and a missing one comes last.
        dict(DAY=3, ORIGIN_AIRPORT="CCC", FLIGHT_NUMBER=None), dict(DAY=3, ORIGIN_AIRPORT="BBB", FLIGHT_NUMBER=8, DIVERTED=1, DESTINATION_AIRPORT="10001"),
        dict(DAY=4, ORIGIN_AIRPORT="DDD"), dict(TAIL_NUMBER="N2", DIVERTED=1), dict(TAIL_NUMBER="N3", ORIGIN_AIRPORT="EEE"), dict(TAIL_NUMBER=None, DIVERTED=1),
    ]
    got = {(r.TAIL_NUMBER, r.SCHEDULED_DEPARTURE_TS.day): (r.RECOVERY_AIRPORT, r.AT_DESTINATION) for r in diverted_flight_recovery(frame(spark, rows)).collect()}
    assert got == {("N1", 1): ("BBB", True), ("N1", 3): ("DDD", None), ("N2", 1): (None, None)}


def test_every_flight_falls_in_one_interval(spark):
    draw = random.Random(2)
    rows = [dict(MONTH=draw.randrange(1, 5), DAY=draw.randrange(1, 29), AIRLINE=draw.choice(["AA", " aa", "BB"]), TAIL_NUMBER=draw.choice(["N1", "N2"]), FLIGHT_NUMBER=n) for n in range(120)]
    flights = frame(spark, rows)
    history = aircraft_carrier_history(flights)
    spans = history.collect()
    assert sum(r.FLIGHTS for r in spans) == len(rows)
    joined = with_carrier_of_history(flights, history).collect()
    assert len(joined) == len(rows)
    for r in joined:
        day = dt.date(r.YEAR, r.MONTH, r.DAY)
        own = [s for s in spans if s.TAIL_NUMBER == r.TAIL_NUMBER and s.VALID_FROM <= day <= (s.VALID_TO or day)]
        assert [s.CARRIER for s in own] == [r.CARRIER]


def test_survival_of_a_worked_example(spark):
    # Runs of 2, 1 and, unfinished, 3 legs of one aircraft, and an unfinished leg of another.
    rows = [dict(DAY=n + 1, CANCELLED=int(n == 1), DIVERTED=int(n == 2)) for n in range(6)] + [dict(TAIL_NUMBER="N2"), dict(TAIL_NUMBER="N2")]
    got = [tuple(r) for r in time_to_next_disruption(frame(spark, rows)).orderBy("LEGS").collect()]
    assert got == [("AA", 1, 4, 1, 0.75), ("AA", 2, 2, 1, 0.375)]
