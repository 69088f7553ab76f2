"""Connections, gates, route sketches and stored models on random invented flights."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from contrail import schemas
from contrail.plans.connections import airport_gate_demand, missed_connections
from contrail.plans.models import score_late_arrivals, train_late_arrivals
from contrail.plans.silver import build_silver
from contrail.session import scratch_path

CODES = ["AAA", "BBB", "CCC"]


def clock(minute):
    return minute // 60 * 100 + minute % 60


def invented_flights(seed, count=300):
    rng = random.Random(seed)
    rows = []
    for number in range(count):
        origin, destination = rng.sample(CODES, 2)
        leaves = rng.randrange(1440)
        rows.append(dict(
            YEAR=2015, MONTH=1, DAY=rng.choice([30, 31]), AIRLINE="AA", FLIGHT_NUMBER=number, TAIL_NUMBER=rng.choice([None, "N1", "N2", "N3", "N4"]),
            ORIGIN_AIRPORT=origin, DESTINATION_AIRPORT=destination, SCHEDULED_DEPARTURE=clock(leaves), SCHEDULED_TIME=70, DISTANCE=400,
            SCHEDULED_ARRIVAL=clock((leaves + 70) % 1440), DEPARTURE_DELAY=rng.choice([None, 0, 30, 90]), ARRIVAL_DELAY=rng.choice([None, -5, 60, 120]),
            CANCELLED=rng.choice([0, 0, 0, 1, None]), DIVERTED=0,
        ))
    return rows + rows[:20]


def frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.FLIGHTS.fieldNames()) for r in rows], schemas.FLIGHTS)


def minutes(value):
    return value // 100 * 60 + value % 100


def test_connections_match_all_pairs(spark):
    rows = invented_flights(1)
    flown = [r for r in rows[:300] if r["CANCELLED"] != 1]
    for r in flown:
        r["leaves"] = r["DAY"] * 1440 + minutes(r["SCHEDULED_DEPARTURE"])
        r["arrives"] = r["leaves"] + 70
    total, missed = Counter(), Counter()
    for a in flown:
        for b in flown:
            if a["DESTINATION_AIRPORT"] != b["ORIGIN_AIRPORT"] or a["ORIGIN_AIRPORT"] == b["DESTINATION_AIRPORT"]:
                continue
            if None in (a["ARRIVAL_DELAY"], b["DEPARTURE_DELAY"]) or (a["TAIL_NUMBER"] and a["TAIL_NUMBER"] == b["TAIL_NUMBER"]):
                continue
            if 45 <= b["leaves"] - a["arrives"] <= 180:
                total[b["ORIGIN_AIRPORT"]] += 1
                missed[b["ORIGIN_AIRPORT"]] += a["arrives"] + a["ARRIVAL_DELAY"] > b["leaves"] + b["DEPARTURE_DELAY"]
    got = {r.AIRPORT: (r.YEAR_MONTH, r.CONNECTIONS, r.MISSED) for r in missed_connections(frame(spark, rows)).collect()}
    assert got == {code: (201501, total[code], missed[code]) for code in total}


def test_gates_match_a_count_of_every_minute(spark):
    rows = invented_flights(2)
    days = defaultdict(list)
    for r in rows[:300]:
        if r["CANCELLED"] != 1 and r["TAIL_NUMBER"]:
            days[r["TAIL_NUMBER"], r["DAY"]].append(r)
    used, turns = defaultdict(Counter), Counter()
    for (_, day), legs in days.items():
        legs.sort(key=lambda r: (r["SCHEDULED_DEPARTURE"], r["FLIGHT_NUMBER"]))
        for a, b in zip(legs, legs[1:]):
            start, end = minutes(a["SCHEDULED_ARRIVAL"]), minutes(b["SCHEDULED_DEPARTURE"])
            if a["DESTINATION_AIRPORT"] == b["ORIGIN_AIRPORT"] and a["SCHEDULED_ARRIVAL"] >= a["SCHEDULED_DEPARTURE"] and start <= end:
                turns[b["ORIGIN_AIRPORT"], day] += 1
                used[b["ORIGIN_AIRPORT"], day].update(range(start, end + 1))
    expected = {}
    for key, gates in used.items():
        peak = max(gates.values())
        at_peak = [m for m, n in gates.items() if n == peak]
        expected[key] = (turns[key], peak, clock(min(at_peak)), len(at_peak))
    got = airport_gate_demand(frame(spark, rows)).collect()
    assert {(r.AIRPORT, r.DAY): (r.TURNS, r.PEAK_GATES, r.PEAK_START, r.PEAK_MINUTES) for r in got} == expected


@pytest.fixture(scope="module")
def silver_of(spark):
    airlines = spark.createDataFrame([("AA", "Alpha")], schemas.AIRLINES)
    airports = spark.createDataFrame([(c, c, c, c, c, "1.0", "2.0") for c in CODES], schemas.AIRPORTS)
    return lambda rows: build_silver(frame(spark, rows), airlines, airports)


def test_a_stored_model_scores_alike_again(spark, silver_of):
    path = scratch_path(spark, "test-model")
    rows = invented_flights(5)
    for r in rows:
        r["ARRIVAL_DELAY"] = 60 if r["ORIGIN_AIRPORT"] == "AAA" else 0
    train_late_arrivals(silver_of(rows), path)
    fresh = silver_of([r | {"ARRIVAL_DELAY": None, "AIRLINE": "new"} for r in rows])
    scores = [{(r.FLIGHT_NUMBER, r.ORIGIN_AIRPORT, r.LATE, r.PROB_LATE) for r in score_late_arrivals(fresh, path).collect()} for _ in range(2)]
    assert scores[0] == scores[1] and all((p > 0.5) == (origin == "AAA") and late is None for _, origin, late, p in scores[0])
