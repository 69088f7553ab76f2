"""Publishing the daily report: checks by month and the report as it stood in the past. All flights are invented."""

import datetime as dt

from contrail import schemas
from contrail.plans.gold import daily_summary
from contrail.plans.landing import latest_flight_versions
from contrail.plans.publication import publish_sound_months, report_history, store_report_history
from contrail.plans.silver import build_silver
from contrail.session import scratch_path
from contrail.sources.landing import parse_flights

NAMES = schemas.FLIGHTS.fieldNames()


def flight(**values):
    base = dict(YEAR=2015, MONTH=1, DAY=2, AIRLINE="AA", FLIGHT_NUMBER=7, ORIGIN_AIRPORT="AAA", DESTINATION_AIRPORT="BBB",
                SCHEDULED_DEPARTURE=900, ARRIVAL_DELAY=3, DISTANCE=500, DIVERTED=0, CANCELLED=0) | values
    return ",".join(str(base.get(n, "")) for n in NAMES)


def landed(spark, files):
    rows = [(f"raw/flights/{at.isoformat()}.csv", at, n, t) for at, flights in files for n, t in enumerate([",".join(NAMES), *flights], 1)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no int, line string")


def dimensions(spark):
    # The repeated code gives each of its flights two rows in silver.
    airlines = spark.createDataFrame([("AA", "Alpha"), ("BB", "Beta"), ("BB", "Bravo")], schemas.AIRLINES)
    return airlines, spark.createDataFrame([(c, c, "c", "s", "n", "1.0", "2.0") for c in ("AAA", "BBB")], schemas.AIRPORTS)


def test_a_month_that_loses_too_much_is_held_back(spark):
    sound = [flight(FLIGHT_NUMBER=n) for n in range(49)] + [flight(ORIGIN_AIRPORT="10397")]  # loses 2 % exactly
    faulty = [flight(MONTH=2), flight(MONTH=2, SCHEDULED_DEPARTURE=2400)]
    odd = [flight(MONTH=""), flight(YEAR=20150101)]
    flights = parse_flights(landed(spark, [(dt.datetime(2015, 3, 1), sound + faulty + odd)]))
    target = scratch_path(spark, "test-published")
    rows = publish_sound_months(flights, *dimensions(spark), target).collect()
    assert {(r.YEAR, r.MONTH): (r.FLIGHTS, r.KEPT, r.PUBLISHED, r.REPORT_ROWS) for r in rows} == {
        (2015, 1): (50, 49, True, 1), (2015, 2): (2, 1, False, 0), (2015, None): (1, 0, False, 0), (20150101, 1): (1, 0, False, 0),
    }
    assert [(r.SCHEDULED_DATE, r.TOTAL_FLIGHTS) for r in spark.read.parquet(f"{target}/daily_summary").collect()] == [(dt.date(2015, 1, 2), 49)]


def equal(left, right):
    right = right.select(left.columns)
    return left.exceptAll(right).count() == right.exceptAll(left).count() == 0


def test_past_reports_equal_those_of_the_files_landed_by_then(spark):
    files = [
        (dt.datetime(2015, 2, 1), [flight(), flight(FLIGHT_NUMBER=8, ARRIVAL_DELAY=""), flight(AIRLINE="BB")]),
        (dt.datetime(2015, 2, 9), [flight(ARRIVAL_DELAY=50, WEATHER_DELAY=50), flight(DAY=31, MONTH=2)]),
        (dt.datetime(2015, 2, 10), [flight(ARRIVAL_DELAY=20), flight(FLIGHT_NUMBER=8, ORIGIN_AIRPORT="")]),
        (dt.datetime(2015, 4, 1), [flight(CANCELLED=1, ARRIVAL_DELAY=""), flight(AIRLINE="BB", DESTINATION_AIRPORT="1")]),
    ]
    lines, parts = landed(spark, files), dimensions(spark)
    moments = [dt.datetime(2015, m, 1) for m in range(1, 6)]  # a file that lands at a moment itself comes too late for it
    history = report_history(lines, *parts, moments).cache()
    for moment in moments:
        known = latest_flight_versions(landed(spark, [f for f in files if f[0] < moment] or [(moment, [])]))
        part = history.where(history["AS_OF"].cast("string") == str(moment)).drop("AS_OF")
        assert equal(part, daily_summary(build_silver(known, *parts)))
    # Stored states stay when later files are loaded for a later moment only.
    target = scratch_path(spark, "test-history")
    store_report_history(landed(spark, files[:3]), *parts, target, moments[:4])
    assert equal(store_report_history(lines, *parts, target, moments[4:]), history)
