"""Patterns, delay levels and itineraries against searches that try everything."""

import datetime as dt
import random

import numpy as np

from contrail import schemas
from contrail.plans.timetable import delay_levels, earliest_arrival_itineraries, levels, schedule_patterns, weekday_patterns


def holds(days, first, last):
    served = {d % 7 for d in days if first <= d <= last}
    return all((d in days) == (d % 7 in served) for d in range(first, last + 1))


def test_patterns_are_as_long_as_they_can_be():
    draw = random.Random(1)
    for _ in range(300):
        weekdays = draw.sample(range(7), draw.randrange(1, 5))
        days = {d for d in range(16000, 16000 + draw.randrange(5, 60)) if (d % 7 in weekdays) != (draw.random() < 0.05)} or {16000}
        left, found = sorted(days), list(weekday_patterns(list(days)))
        for first, last, names, count in found:
            assert first == left[0] and last == max(d for d in left if holds(days, first, d))
            inside = [d for d in left if d <= last]
            assert count == len(inside)
            assert names == "".join(map(str, sorted({(dt.date(1970, 1, 1) + dt.timedelta(d)).isoweekday() for d in inside})))
            left = left[len(inside) :]
        assert not left


def test_levels_cost_the_least():
    draw = np.random.default_rng(2)
    for _ in range(60):
        count = int(draw.integers(1, 60))
        values = draw.normal(size=count) + np.repeat(draw.normal(size=6) * 4, 10)[:count]

        def cost(ends):
            price = 3 * np.log(count) * np.mean(np.diff(values) ** 2) / 2
            return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip([0, *ends], ends))

        found = levels(values)
        if count < 14:
            assert found == [count]
            continue
        best = {0: (0.0, [])}
        for end in range(7, count + 1):
            tried = [best[b][1] + [end] for b in best if b <= end - 7]
            best[end] = min(((cost(t), t) for t in tried), key=lambda x: x[0])
        assert np.isclose(cost(found), best[count][0]) and min(np.diff([0, *found])) >= 7


def test_a_step_in_delays_is_dated():
    series = [{"day": dt.date(2015, 1, 1) + dt.timedelta(n), "delay": 30.0 * (n >= 20) + n % 2} for n in range(40)]
    assert list(delay_levels(series[::-1])) == [
        (1, dt.date(2015, 1, 1), dt.date(2015, 1, 20), 20, 0.5, None), (2, dt.date(2015, 1, 21), dt.date(2015, 2, 9), 20, 30.5, 30.0)
    ]


def frame(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.FLIGHTS.fieldNames()) for r in rows], schemas.FLIGHTS)


def clock(minute):
    return minute % 1440 // 60 * 100 + minute % 60


def test_itineraries_match_a_search_of_all(spark):
    draw, rows = random.Random(3), []
    for n in range(160):
        origin, destination = draw.sample(["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"], 2)
        leaves, lasts = draw.randrange(1440), draw.randrange(30, 240)
        rows.append(dict(YEAR=2015, MONTH=1, DAY=draw.choice([30, 31]), AIRLINE="AA", FLIGHT_NUMBER=n, ORIGIN_AIRPORT=origin, DESTINATION_AIRPORT=destination,
                         SCHEDULED_DEPARTURE=clock(leaves), SCHEDULED_ARRIVAL=clock(leaves + lasts), leaves=leaves, arrives=leaves + lasts))
    expected = {}

    def travel(day, place, ready, legs):
        for r in rows:
            if r["DAY"] == day and r["ORIGIN_AIRPORT"] == place and r["leaves"] >= ready:
                key = (day, r["DESTINATION_AIRPORT"])
                new = (r["arrives"], legs + 1)
                # A later arrival with no fewer flights leads nowhere sooner.
                if all(new[0] < t or new[1] < n for t, n in expected.setdefault(key, set())):
                    expected[key].add(new)
                    travel(day, r["DESTINATION_AIRPORT"], r["arrives"] + 45, legs + 1)

    for day in (30, 31):
        travel(day, "AAA", 0, 0)
    got = {
        (r.FLIGHT_DATE.day, r.AIRPORT): ((r.ARRIVAL_TS - dt.datetime.combine(r.FLIGHT_DATE, dt.time())).total_seconds() // 60, r.LEGS)
        for r in earliest_arrival_itineraries(frame(spark, rows + rows[:9]), "AAA").collect()
    }
    assert got == {key: min(found) for key, found in expected.items() if key[1] != "AAA"}
    assert earliest_arrival_itineraries(frame(spark, [])).count() == 0


def test_patterns_of_flights(spark):
    base = dict(YEAR=2015, MONTH=6, ORIGIN_AIRPORT="AAA", DESTINATION_AIRPORT="BBB", SCHEDULED_DEPARTURE=900)
    rows = [base | dict(DAY=d) for d in (1, 3, 8, 10, 15, 15, 16)]
    got = [(r.AIRLINE, r.VALID_FROM.day, r.VALID_TO.day, r.WEEKDAYS, r.DATES) for r in schedule_patterns(frame(spark, rows)).orderBy("VALID_FROM").collect()]
    assert got == [(None, 1, 15, "13", 5), (None, 16, 16, "2", 1)]
