"""Silver kept by month: corrections, emptied months, reruns. All flights are invented."""

import datetime as dt

from contrail import schemas
from contrail.plans.gold import daily_summary
from contrail.plans.incremental import month_partition_rebuild, publish_landed_files, upsert_flights_silver, withdraw_landed_files
from contrail.plans.landing import correction_restatement, late_file_report
from contrail.plans.pipeline import fresh_layout, full_refresh
from contrail.plans.silver import airports_silver, flights_silver
from contrail.session import scratch_path
from contrail.sources.landing import parse_flights, read_landed_files

NAMES = schemas.FLIGHTS.fieldNames()


def flight(**values):
    base = dict(YEAR=2015, MONTH=1, DAY=2, AIRLINE="AA", FLIGHT_NUMBER=7, ORIGIN_AIRPORT="AAA", DESTINATION_AIRPORT="BBB",
                SCHEDULED_DEPARTURE=900, DEPARTURE_DELAY=3, DISTANCE=500, DIVERTED=0, CANCELLED=0) | values
    return ",".join(str(base.get(n, "")) for n in NAMES)


def landed(spark, files):
    rows = [
        (f"raw/flights/{name}.csv", dt.datetime(2015, 3, day), number, text)
        for name, (day, lines) in files.items()
        for number, text in enumerate([",".join(NAMES), *lines], 1)
    ]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no int, line string")


def dimensions(spark):
    airlines = spark.createDataFrame([("AA", "Alpha")], schemas.AIRLINES)
    airports = spark.createDataFrame([(c, c, "c", "s", "n", "1.0", "2.0") for c in ("AAA", "BBB")], schemas.AIRPORTS)
    return airlines, airports


FIRST = {"a": (1, [flight(), flight(MONTH=2), flight(FLIGHT_NUMBER=8)])}
# The correction spoils the only February flight's origin, so silver no longer takes it.
SECOND = {"b": (5, [flight(MONTH=2, DESTINATION_AIRPORT="BBBB"), flight(DEPARTURE_DELAY=40)])}


def test_upsert_keeps_only_the_newest_versions(spark):
    target = scratch_path(spark, "test-upsert")
    parts = dimensions(spark)
    empty = upsert_flights_silver(spark, landed(spark, {"none": (1, [])}), *parts, target)
    assert empty.count() == 0
    assert upsert_flights_silver(spark, landed(spark, FIRST), *parts, target).count() == 3
    for _ in range(2):
        stored = upsert_flights_silver(spark, landed(spark, SECOND), *parts, target)
        assert sorted(r.DEPARTURE_DELAY for r in stored.collect()) == [3, 40]


def test_month_rebuild_equals_silver_of_all_files(spark):
    target = scratch_path(spark, "test-months")
    airlines, airports = dimensions(spark)
    assert month_partition_rebuild(spark, landed(spark, {"none": (1, [])}), airlines, airports, target).count() == 0
    for files in (FIRST, SECOND, SECOND):
        stored = month_partition_rebuild(spark, landed(spark, files), airlines, airports, target)
    expected = flights_silver(parse_flights(landed(spark, FIRST | SECOND)), airlines, airports_silver(airports))
    stored = stored.select(expected.columns)
    assert stored.exceptAll(expected).count() == expected.exceptAll(stored).count() == 0


def test_folder_lines_are_numbered_across_splits(spark, tmp_path):
    folder = tmp_path / "raw" / "flights" / "2015-01"
    folder.mkdir(parents=True)
    lines = [f"line {n}" if n % 5 else "" for n in range(1, 4000)] + ["", ""]
    (folder / "a b.csv").write_bytes("\n".join(lines).encode() + b"\n")
    (folder / "c.csv").write_bytes(b"one\r\ntwo")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        rows = read_landed_files(spark, str(tmp_path / "raw")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.file_name, r.line_no, r.line) for r in rows)
    assert got == [("raw/flights/2015-01/a b.csv", n, t) for n, t in enumerate(lines, 1)] + [
        ("raw/flights/2015-01/c.csv", 1, "one\r"),
        ("raw/flights/2015-01/c.csv", 2, "two"),
    ]


def test_withdrawn_files_leave_no_trace(spark):
    target = scratch_path(spark, "test-withdraw")
    airlines, airports = dimensions(spark)
    expected = daily_summary(flights_silver(parse_flights(landed(spark, FIRST)), airlines, airports_silver(airports))).collect()
    odd = {"c": (7, [flight(FLIGHT_NUMBER=9, MONTH=3), flight(FLIGHT_NUMBER=9, SCHEDULED_DEPARTURE=2400)])}
    publish_landed_files(spark, landed(spark, FIRST), airlines, airports, target)
    # One group each for January, March and the flight without a valid departure; February is gone.
    assert publish_landed_files(spark, landed(spark, SECOND | odd), airlines, airports, target).count() == 3
    names = [[("raw/flights/c.csv",)], [("raw/flights/b.csv",), ("raw/flights/never.csv",)], [("raw/flights/b.csv",)]]
    for files in names:
        report = withdraw_landed_files(spark, spark.createDataFrame(files, "file_name string"), airlines, airports, target)
    assert sorted(map(str, report.collect())) == sorted(map(str, expected))
    # A withdrawn file that lands again stays out.
    report = publish_landed_files(spark, landed(spark, SECOND), airlines, airports, target)
    assert sorted(map(str, report.collect())) == sorted(map(str, expected))


def test_restatement_compares_first_and_newest(spark):
    files = {
        "a": (1, [flight(ARRIVAL_DELAY=10), flight(FLIGHT_NUMBER=8, ARRIVAL_DELAY=15), flight(FLIGHT_NUMBER=9), flight(DAY=3)]),
        "b": (2, [flight(ARRIVAL_DELAY=90), flight(DAY=3)]),
        "c": (3, [flight(ARRIVAL_DELAY=21)]),
    }
    # Two of three flights were on time at first, with delays of 10 and 15 minutes; then one.
    assert [tuple(r) for r in correction_restatement(landed(spark, files)).collect()] == [(2015, 1, 2, "AA", 3, 1, 0.6667, 0.3333, 12.5, 18.0)]


def test_a_mistyped_year_stops_no_job(spark):
    target, parts = scratch_path(spark, "test-years"), dimensions(spark)
    lines = landed(spark, {"a": (3, [flight(), *(flight(YEAR=y, FLIGHT_NUMBER=n) for n, y in enumerate((20150101, 2**31 - 1, 0, -5), 20))])})
    for job, name in ((month_partition_rebuild, "months"), (upsert_flights_silver, "upsert")):
        rows = job(spark, lines, *parts, f"{target}/{name}").collect()
        assert sorted((r.FLIGHT_NUMBER, r.SCHEDULED_DEPARTURE_TS is None) for r in rows) == [(7, False), *((n, True) for n in range(20, 24))]
    publish_landed_files(spark, lines, *parts, f"{target}/published")
    files = spark.createDataFrame([("raw/flights/a.csv",)], "file_name string")
    assert withdraw_landed_files(spark, files, *parts, f"{target}/published").count() == 0
    assert [(r.LAST_FLIGHT_DATE, r.LATE_DAYS, r.ROWS) for r in late_file_report(lines).collect()] == [(dt.date(2015, 1, 2), 60, 1)]
    carriers = [("raw/airlines.csv", dt.datetime(2015, 3, 3), n, text) for n, text in enumerate(["IATA_CODE,AIRLINE", "AA,Alpha"], 1)]
    airports = [("raw/airports.csv", dt.datetime(2015, 3, 3), n, text) for n, text in enumerate([",".join(schemas.AIRPORTS.fieldNames()), "AAA,A,c,s,n,1.0,2.0"], 1)]
    counts = full_refresh(spark, lines.unionByName(spark.createDataFrame(carriers + airports, lines.schema)), fresh_layout(spark))
    assert {r.TABLE_NAME.lower(): r.ROW_COUNT for r in counts.collect()}["flights_silver"] == 5
