"""Airport ids, alternates and critical airports on invented networks."""

import math
import random
from collections import defaultdict

from contrail import schemas
from contrail.plans.airports import critical_airports, cut_points, match_airport_ids, nearest_alternate_airports, with_recovered_codes


def miles(a, b):
    (p, l), (q, m) = ([math.radians(x) for x in point] for point in (a, b))
    return 2 * 3958.8 * math.asin(math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2))


def invented_airports(seed, count):
    draw = random.Random(seed)
    codes = [a + b + c for a in "ABCD" for b in "EFGH" for c in "IJKL"][:count]
    return draw, {code: (draw.uniform(25, 48), draw.uniform(-120, -70)) for code in codes}


def flights(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.FLIGHTS.fieldNames()) for r in rows], schemas.FLIGHTS)


def test_hidden_codes_are_found_again(spark):
    draw, places = invented_airports(1, 50)
    ids = dict(zip(places, map(str, draw.sample(range(10000, 30000), 50))))
    rows = []
    for n in range(1500):
        pair = draw.sample(sorted(places), 2)
        names = [ids[c] for c in pair] if n % 6 == 0 else pair
        rows.append(dict(ORIGIN_AIRPORT=names[0], DESTINATION_AIRPORT=names[1], DISTANCE=round(miles(*(places[c] for c in pair))), FLIGHT_NUMBER=n))
    table = flights(spark, rows)
    matches = match_airport_ids(table)
    found = {r.AIRPORT_ID: r.IATA_CODE for r in matches.collect()}
    assert len(found) >= 45 and all(ids[code] == number for number, code in found.items())
    recovered = with_recovered_codes(table, matches).collect()
    assert len(recovered) == len(rows) and recovered[0].asDict().keys() == set(table.columns)
    assert {r.FLIGHT_NUMBER: r.ORIGIN_AIRPORT for r in recovered} == {r["FLIGHT_NUMBER"]: found.get(r["ORIGIN_AIRPORT"], r["ORIGIN_AIRPORT"]) for r in rows}
    assert match_airport_ids(table.limit(0)).count() == 0


def test_alternates_match_all_distances(spark):
    _, places = invented_airports(2, 40)
    places |= {"ZAA": (52.0, 179.9), "ZAB": (52.0, -179.9), "ZAC": (51.0, 178.0), "ZAD": (89.9, 10.0), "ZAE": (89.9, -170.0), "ZAF": (-80.0, 5.0), "ZAG": (25.0, -70.0), "ZAH": (25.0, -70.0)}
    rows = [(c, c, None, None, None, *p) for c, p in places.items()] + [("ZAX", "x", None, None, None, 95.0, 0.0), ("ZAY", "y", None, None, None, None, 0.0)]
    got = defaultdict(list)
    for r in nearest_alternate_airports(spark.createDataFrame(rows, schemas.AIRPORTS_SILVER)).orderBy("AIRPORT", "ALTERNATE_RANK").collect():
        got[r.AIRPORT].append((round(r.MILES, 6), r.ALTERNATE))
    expected = {a: sorted((round(miles(p, q), 6), b) for b, q in places.items() if b != a)[:3] for a, p in places.items()}
    assert got == expected
    two = spark.createDataFrame(rows[:2], schemas.AIRPORTS_SILVER)
    assert nearest_alternate_airports(two).count() == 2 and nearest_alternate_airports(two.limit(0)).count() == 0


def parts_without(nodes, edges, gone):
    parts, left = [], set(nodes) - {gone}
    while left:
        part, fresh = set(), {left.pop()}
        while fresh:
            part |= fresh
            fresh = {b for e in edges for a, b in (e, e[::-1]) if a in fresh and b != gone} - part
        parts.append(part)
        left -= part
    return parts


def test_cut_points_match_removing_every_airport():
    draw = random.Random(3)
    for _ in range(200):
        edges = sorted({tuple(sorted(draw.sample(range(14), 2))) for _ in range(draw.randrange(1, 20))})
        nodes = {n for e in edges for n in e}
        expected = set()
        for node in nodes:
            own = next(p for p in parts_without(nodes, edges, None) if node in p)
            sizes = [len(p) for p in parts_without(own, edges, node) if p <= own]
            if len(sizes) > 1:
                expected.add((node, len(sizes), sum(sizes) - max(sizes)))
        assert set(cut_points([{"a": a, "b": b} for a, b in edges])) == expected


def test_critical_airports_of_a_line(spark):
    base = dict(YEAR=2015, MONTH=2, DAY=1, SCHEDULED_DEPARTURE=900, AIRLINE=None)
    pairs = [("AAA", "BBB"), ("BBB", "AAA"), ("BBB", "CCC"), ("CCC", "DDD"), ("DDD", "XXX"), ("AAA", "AAA")]
    rows = [base | dict(ORIGIN_AIRPORT=a, DESTINATION_AIRPORT=b) for a, b in pairs] + [base | dict(ORIGIN_AIRPORT="AAA", DESTINATION_AIRPORT="DDD", CANCELLED=1)]
    airports = spark.createDataFrame([(c, *[None] * 6) for c in ("AAA", "BBB", "CCC", "DDD", None)], schemas.AIRPORTS)
    got = sorted(tuple(r) for r in critical_airports(flights(spark, rows), airports).collect())
    assert got == [(None, 201502, "BBB", 2, 1), (None, 201502, "CCC", 2, 1)]
