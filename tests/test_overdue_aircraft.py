"""Alerts for overdue aircraft while files land late, are repeated or correct each other. All flights are invented."""

import datetime as dt
import random

import pytest

from contrail import schemas
from contrail.plans.landing import latest_flight_versions
from contrail.session import scratch_path
from contrail.streaming.overdue_aircraft import (
    OverdueAircraftAlerts,
    alert_notices,
    overdue_aircraft,
    run_overdue_aircraft_stream,
    standing_alerts,
)

NAMES = schemas.FLIGHTS.fieldNames()


def flight(day, tail="N1", clock=900, number=None, **values):
    base = dict(YEAR=2015, MONTH=1, DAY=day, AIRLINE="AA", FLIGHT_NUMBER=number or tail[1:], TAIL_NUMBER=tail, ORIGIN_AIRPORT="AAA",
                DESTINATION_AIRPORT="BBB", SCHEDULED_DEPARTURE=clock, CANCELLED=0) | values
    return ",".join(str(base.get(n, "")) for n in NAMES)


def landed(spark, name, hour, flights):
    rows = [(f"raw/flights/{name}.csv", dt.datetime(2015, 3, 1) + dt.timedelta(hours=hour), n, t)
            for n, t in enumerate([",".join(NAMES), *flights], 1)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no int, line string")


def at(day, hour=9, minute=0):
    return dt.datetime(2015, 1, day, hour, minute)


def test_late_file_withdraws_an_alert_and_a_cancellation_raises_one(spark):
    root = scratch_path(spark, "test-overdue")
    keeper = OverdueAircraftAlerts(root, "/")
    keeper.load(landed(spark, "a", 0, [flight(1), flight(8), flight(8, "N2"), flight(10, "N2")]), 0)
    # N2 is back after exactly 48 hours, which is not more.
    assert [tuple(r) for r in standing_alerts(spark, root).collect()] == [("N1", at(1), "BBB", at(3), at(8))]
    late = landed(spark, "b", 1, [flight(3, number=2), flight(5, number=2), flight(7, number=2), flight(10, "N2", CANCELLED=1)])
    for _ in range(2):  # repeated as after a stop
        keeper.load(late, 1)
        assert standing_alerts(spark, root).count() == 0
    keeper.load(landed(spark, "c", 2, [flight(12, "N3", 901)]), 2)
    assert sorted(tuple(r) for r in standing_alerts(spark, root).collect()) == [
        ("N1", at(8), "BBB", at(10), None), ("N2", at(8), "BBB", at(10), None),
    ]
    log = sorted((r.batch, r.TAIL_NUMBER, r.STANDS) for r in alert_notices(spark, root).collect())
    assert log == [(0, "N1", True), (1, "N1", False), (2, "N1", True), (2, "N2", True)]


def plain_search(flights, hours):
    times = {}
    for r in flights:
        clock = r.SCHEDULED_DEPARTURE
        if r.TAIL_NUMBER is None or r.CANCELLED == 1 or clock is None or clock % 100 > 59 or clock > 2359:
            continue
        times.setdefault(r.TAIL_NUMBER, {}).setdefault(at(r.DAY, clock // 100, clock % 100), []).append(r.DESTINATION_AIRPORT)
    latest, span = max(t for own in times.values() for t in own), dt.timedelta(hours=hours)
    found = set()
    for tail, own in times.items():
        for time, places in own.items():
            later = min((t for t in own if t > time), default=None)
            if (later or latest) - time > span:
                found.add((tail, time, min((p for p in places if p), default=None), time + span, later))
    return found


@pytest.mark.parametrize("hours", [30, 48])
def test_alerts_equal_a_plain_search_in_any_order_of_files(spark, hours):
    draw = random.Random(hours)
    files = []
    for hour in range(3):
        rows = [
            flight(draw.randint(1, 28), draw.choice(["N1", "N2", "N3", ""]), draw.choice([5, 900, 2355, 2400, ""]), draw.randint(1, 6),
                   DESTINATION_AIRPORT=draw.choice(["BBB", "CCC", ""]), CANCELLED=draw.choice([0, 0, 0, 1, ""]))
            for _ in range(25)
        ]
        files.append(landed(spark, f"f{hour}", hour, rows + rows[:2]))
    newest = latest_flight_versions(files[0].union(files[1]).union(files[2]))
    expected = plain_search(newest.collect(), hours)
    assert expected and {tuple(r) for r in overdue_aircraft(newest, hours).collect()} == expected
    root = scratch_path(spark, "test-overdue")
    keeper = OverdueAircraftAlerts(root, "/", hours)
    for batch, number in enumerate([2, 0, 1]):
        keeper.load(files[number], batch)
    rows = [tuple(r) for r in standing_alerts(spark, root).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_stream_resumes_after_a_stop(spark, tmp_path):
    folder = tmp_path / "raw" / "flights" / "2015-01"
    folder.mkdir(parents=True)
    root = scratch_path(spark, "test-overdue")
    for name, flights, count in [("a b", [flight(1), flight(9)], 1), ("c", [flight(2), flight(4), flight(6), flight(7)], 0)]:
        (folder / f"{name}.csv").write_text("\n".join([",".join(NAMES), *flights]) + "\n")
        run_overdue_aircraft_stream(spark, str(tmp_path / "raw" / "flights"), root).awaitTermination()
        assert standing_alerts(spark, root).count() == count


def test_no_flights_give_no_alerts(spark):
    root = scratch_path(spark, "test-overdue")
    assert standing_alerts(spark, root).count() == 0
    OverdueAircraftAlerts(root, "/").load(landed(spark, "none", 0, []), 0)
    assert standing_alerts(spark, root).count() == 0
