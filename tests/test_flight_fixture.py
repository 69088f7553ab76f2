"""The pipeline on a small invented set of flights with one case per tricky rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.plans.gold import calendar_dimension, daily_summary, route_performance
from contrail.plans.silver import build_silver

# Invented flights: (FLIGHT_NUMBER, DAY, AIRLINE, ORIGIN, DEST, SCHED_DEP, SCHED_ARR, DEP_DELAY, ARR_DELAY,
# AIR_TIME, DISTANCE, DIVERTED, CANCELLED, REASON, AIR_SYSTEM, SECURITY, AIRLINE_D, LATE_AIRCRAFT, WEATHER)
ROWS = [
    (1, 1, "AA", "AAA", "BBB", 5, 205, -11, -20, 100, 800, 0, 0, None, None, None, None, None, None),
    (2, 1, "AA", "AAA", "BBB", 900, 1100, 10, 15, 110, 800, 0, 0, None, None, None, None, None, None),
    (3, 1, "AA", "AAA", "BBB", 900, 1100, None, None, None, 800, 0, 1, "B", None, None, None, None, None),
    (4, 1, "AA", "AAA", "BBB", 900, 1100, 5, None, None, 800, 1, 0, None, None, None, None, None, None),
    (5, 1, "AA", "AAA", "UST", 900, 1100, 20, 16, 120, 801, 0, 0, None, 0, 0, 8, 8, 0),
    (6, 1, "AA", "AAA", "PBG", 2330, 130, 30, 30, 120, 2500, 0, 0, None, 15, 0, 0, 15, 0),
    (7, 1, "AA", "AAA", "ECP", 900, 1400, 40, 40, 300, 2501, 0, 0, None, 20, 0, 0, 0, 20),
    (8, 3, "AA", "BBB", "AAA", 900, 1100, 50, 50, 100, 800, 0, 0, None, None, 25, None, None, 25),
    (9, 3, "AA", "BBB", "AAA", 900, 1100, 60, 60, 100, 800, 0, 0, None, 0, 60, 0, 0, 0),
    (10, 3, "AA", "BBB", "AAA", 900, 2400, 0, 0, 100, None, 0, 0, None, 0, 0, 0, 0, 0),
    (11, 3, "XX", "AAA", "ZZZ", 900, 1100, 1, 1, 100, 500, 0, 0, None, None, None, None, None, None),
    (12, 3, "YY", "AAA", "ZZZ", 900, 1100, 2, 2, 101, 501, 0, 0, None, None, None, None, None, None),
    (13, 3, "AA", "10397", "BBB", 900, 1100, 0, 0, 100, 800, 0, 0, None, None, None, None, None, None),
    (14, 3, "AA", "AAA", None, 900, 1100, 0, 0, 100, 800, 0, 0, None, None, None, None, None, None),
    (15, 3, "AA", "AAA", "BBB", 2400, 200, 0, 0, 100, 800, 0, 0, None, None, None, None, None, None),
]


def flights_frame(spark):
    out = []
    for r in ROWS:
        (fn, day, al, o, d, sd, sa, dd, ad, air, dist, div, canc, reason, asd, sec, ald, lad, wd) = r
        out.append(
            {
                "YEAR": 2015, "MONTH": 1, "DAY": day, "DAY_OF_WEEK": None, "AIRLINE": al, "FLIGHT_NUMBER": fn,
                "TAIL_NUMBER": None, "ORIGIN_AIRPORT": o, "DESTINATION_AIRPORT": d, "SCHEDULED_DEPARTURE": sd,
                "DEPARTURE_TIME": None, "DEPARTURE_DELAY": dd, "TAXI_OUT": 12, "WHEELS_OFF": None,
                "SCHEDULED_TIME": None, "ELAPSED_TIME": 120, "AIR_TIME": air, "DISTANCE": dist, "WHEELS_ON": None,
                "TAXI_IN": 8, "SCHEDULED_ARRIVAL": sa, "ARRIVAL_TIME": None, "ARRIVAL_DELAY": ad, "DIVERTED": div,
                "CANCELLED": canc, "CANCELLATION_REASON": reason, "AIR_SYSTEM_DELAY": asd, "SECURITY_DELAY": sec,
                "AIRLINE_DELAY": ald, "LATE_AIRCRAFT_DELAY": lad, "WEATHER_DELAY": wd,
            }
        )
    return spark.createDataFrame([tuple(r[c] for c in schemas.FLIGHTS.fieldNames()) for r in out], schemas.FLIGHTS)


@pytest.fixture(scope="module")
def silver(spark):
    airlines = spark.createDataFrame([("AA", "Alpha Air")], schemas.AIRLINES)
    airports = spark.createDataFrame(
        [
            ("AAA", "A Field", "A City", "AS", "USA", "30.0", "-80.0"),
            ("BBB", "B Field", "B City", "BS", "USA", "31.0", "-81.0"),
            ("UST", "U Field", "U City", "US", "USA", None, None),
            ("PBG", "P Field", "P City", "PS", "USA", None, None),
            ("ECP", "E Field", "E City", "ES", "USA", "0.0", "0.0"),
        ],
        schemas.AIRPORTS,
    )
    return build_silver(flights_frame(spark), airlines, airports).cache()


def by_flight(silver):
    return {r.FLIGHT_NUMBER: r for r in silver.collect()}


def test_silver_rows_and_schema(silver):
    assert [(f.name, f.dataType) for f in silver.schema.fields] == [
        (f.name, f.dataType) for f in schemas.FLIGHTS_SILVER.fields
    ]
    rows = by_flight(silver)
    assert sorted(rows) == list(range(1, 13)) + [15]


def test_timestamps(silver):
    rows = by_flight(silver)
    assert rows[1].SCHEDULED_DEPARTURE_TS == dt.datetime(2015, 1, 1, 0, 5)
    assert rows[1].DEPARTURE_TIME_TS == dt.datetime(2014, 12, 31, 23, 54)
    assert rows[6].SCHEDULED_ARRIVAL_TS == dt.datetime(2015, 1, 1, 1, 30)
    assert rows[10].SCHEDULED_ARRIVAL_TS is None and rows[10].ARRIVAL_TIME_TS is None
    assert rows[15].SCHEDULED_DEPARTURE_TS is None and rows[15].ARRIVAL_TIME_TS is None


def test_cleaning_rules(silver):
    rows = by_flight(silver)
    cancelled, diverted = rows[3], rows[4]
    assert (cancelled.ELAPSED_TIME, cancelled.AIR_TIME, cancelled.TAXI_OUT, cancelled.TAXI_IN) == (0, 0, 0, 0)
    assert cancelled.CANCELLATION_REASON == "B" and cancelled.DEPARTURE_TIME_TS is None
    assert (diverted.ELAPSED_TIME, diverted.AIR_TIME, diverted.TAXI_OUT, diverted.TAXI_IN) == (0, 0, 12, 8)
    assert rows[2].CANCELLATION_REASON == "NONE"
    assert (rows[5].DESTINATION_LAT, rows[5].DESTINATION_LON) == (29.9555, -81.3372)
    assert (rows[7].DESTINATION_LAT, rows[7].DESTINATION_LON) == (30.35824, -85.7956)
    assert rows[11].AIRLINE_NAME is None and rows[11].DESTINATION_CITY is None


def test_calendar(silver):
    cal = calendar_dimension(silver).orderBy("DATE_KEY").collect()
    assert [r.DATE_KEY for r in cal] == [20150101, 20150102, 20150103]
    assert cal[0].DAY_NAME == "Thursday" and cal[0].DAY_OF_WEEK == 5 and cal[0].WEEK_OF_YEAR == 1


def test_daily_summary(silver):
    report = daily_summary(silver)
    assert report.count() == 9
    row = report.where(
        (F.col("DATE_KEY") == 20150101) & (F.col("MAYOR_CAUSA_RETRASO") == "No Aplica / Sin Retraso Mayor")
    ).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.AIRLINE, r.TOTAL_FLIGHTS, r.TOTAL_DISTANCE_MILES, r.TOTAL_CANCELLED, r.TOTAL_DIVERTED) == (
        "Alpha Air", 4, 3200.0, 1, 1)
    assert (r.AVG_DEPARTURE_DELAY_MIN, r.AVG_ARRIVAL_DELAY_MIN, r.FLIGHTS_ON_TIME_COUNT) == (1.33, -2.5, 2)
    assert (r.CANCELLATION_RATE, r.ON_TIME_PERFORMANCE_RATE) == (0.25, 0.5)
    causes = {(x.DATE_KEY, x.MAYOR_CAUSA_RETRASO) for x in report.collect()}
    assert (20150101, "Aerolínea (Propio)") in causes
    assert (20150101, "Aerolínea (Aeronave Tarde)") in causes
    assert (20150101, "Sistema Aéreo") in causes
    assert (20150103, "Clima") in causes and (20150103, "Seguridad") in causes
    assert (None, "No Aplica / Sin Retraso Mayor") in causes


def test_route_performance(silver):
    report = route_performance(silver)
    assert report.count() == 8
    r = report.where(
        (F.col("YEAR_MONTH") == 201501) & (F.col("ORIGIN_AIRPORT") == "AAA") & (F.col("DESTINATION_AIRPORT") == "BBB")
        & (F.col("TIPO_RUTA") == "Corta (<= 800 mi)")
    ).collect()[0]
    assert (r.TOTAL_FLIGHTS_ROUTE, r.AVG_AIR_TIME_MIN, r.AVG_DEPARTURE_DELAY_MIN, r.AVG_ARRIVAL_DELAY_MIN) == (
        4, 52.5, 1.33, -2.5)
    assert r.AVG_DISTANCE_MILES == 800.0
    unknown = report.where(F.col("AIRLINE").isNull() & (F.col("DESTINATION_AIRPORT") == "ZZZ")).collect()[0]
    assert unknown.TOTAL_FLIGHTS_ROUTE == 2 and unknown.AVG_DISTANCE_MILES == 501.0
    long_null = report.where((F.col("ORIGIN_AIRPORT") == "BBB") & (F.col("TIPO_RUTA") == "Larga (> 2500 mi)")).count()
    assert long_null == 1


def test_plan_has_no_fact_shuffle(silver, spark):
    from contrail.plans.silver import build_silver as build

    airlines = spark.createDataFrame([("AA", "Alpha Air")], schemas.AIRLINES)
    airports = spark.createDataFrame([("AAA", "A", "C", "S", "USA", "1", "2")], schemas.AIRPORTS)
    plan = build(flights_frame(spark), airlines, airports)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
