"""Parsing landed lines: a small invented landing zone with the damage real files carry."""

from contrail import schemas
from contrail.plans.landing import infer_csv_schema, resend_file_detection, validate_csv_headers
from contrail.sources.landing import located_lines, numbered_lines, parse_flights, rejected_flight_lines

HEADER = ",".join(schemas.FLIGHTS.fieldNames())
REORDERED = ",".join(reversed(schemas.FLIGHTS.fieldNames()))


def row(**values):
    base = {c: "" for c in schemas.FLIGHTS.fieldNames()}
    base.update({"YEAR": "2015", "MONTH": "1", "DAY": "2", "AIRLINE": "AA", "FLIGHT_NUMBER": "7",
                 "ORIGIN_AIRPORT": "AAA", "DESTINATION_AIRPORT": "BBB", "DISTANCE": "500"})
    base.update({k: str(v) for k, v in values.items()})
    return base


def line(values, order):
    return ",".join(values[c] for c in order)


def landed(spark):
    names = schemas.FLIGHTS.fieldNames()
    a = "raw/flights/2015-01/a.csv"
    b = "raw/flights/2015-01/b.csv"
    c = "raw/flights/corrections/c.csv"
    rows = [
        (a, 1, HEADER + "\r"),
        (a, 2, line(row(), names) + "\r"),
        (a, 3, ""),
        (a, 4, HEADER.lower()),
        (a, 5, line(row(DISTANCE=" 7"), names)),
        (a, 6, line(row(DISTANCE="12.5", DAY="x"), names)),
        (a, 7, "2015,1,2"),
        (a, 8, line(row(TAIL_NUMBER='"N1,2"'), names)),
        (b, 1, REORDERED),
        (b, 2, line(row(FLIGHT_NUMBER=9), list(reversed(names)))),
        (c, 1, HEADER),
        (c, 2, line(row(FLIGHT_NUMBER=99999999999), names)),
    ]
    import datetime as dt

    at = dt.datetime(2015, 3, 1)
    return spark.createDataFrame([(f, at, n, t) for f, n, t in rows], "file_name string, landed_at timestamp_ntz, line_no int, line string")


def test_parse_flights(spark):
    got = parse_flights(landed(spark)).collect()
    # six data lines: a malformed number empties its field but keeps the row
    assert len(got) == 6
    numbers = sorted([r.FLIGHT_NUMBER for r in got if r.FLIGHT_NUMBER is not None])
    assert numbers == [7, 7, 7, 7, 9]
    assert sum(r.FLIGHT_NUMBER is None for r in got) == 1
    assert [r.TAIL_NUMBER for r in got if r.TAIL_NUMBER] == ["N1,2"]
    assert sorted((r.DISTANCE for r in got), key=lambda v: (v is None, v)).count(None) == 2
    assert sum(r.DAY is None for r in got) == 1


def test_columns_are_placed_once_for_each_file(spark):
    of_lines = parse_flights(landed(spark))._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin")[0]
    assert "_places" in of_lines and "array_position" not in of_lines


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n\ny\n")
    lines = numbered_lines(located_lines(spark.read.option("lineSep", "\n").text(str(tmp_path))), str(tmp_path))
    assert "Hint=(strategy=broadcast)" in lines._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.file_name, r.line_no, r.line) for r in lines.collect()) == [("a.csv", 1, "x"), ("a.csv", 2, ""), ("a.csv", 3, "y")]


def test_rejected_lines(spark):
    got = {(r.file_name, r.line_no): (r.REASON, r.FIELD) for r in rejected_flight_lines(landed(spark)).collect()}
    a = "raw/flights/2015-01/a.csv"
    assert got[(a, 3)] == ("empty", None)
    assert got[(a, 4)] == ("header", None)
    assert got[(a, 5)] == ("bad_number", "DISTANCE")
    assert got[(a, 6)] == ("bad_number", "DAY")
    assert got[(a, 7)] == ("field_count", None)
    assert got[("raw/flights/corrections/c.csv", 2)] == ("bad_number", "FLIGHT_NUMBER")
    assert (a, 2) not in got and (a, 8) not in got


def test_validate_headers(spark):
    got = {r.file_name: r.STATUS for r in validate_csv_headers(landed(spark)).collect()}
    assert got["raw/flights/2015-01/a.csv"] == "exact"
    assert got["raw/flights/2015-01/b.csv"] == "reordered"


def test_infer_schema(spark):
    got = {(r.file_name, r.COLUMN_NAME): r.INFERRED_TYPE for r in infer_csv_schema(landed(spark)).collect()}
    assert got[("raw/flights/2015-01/a.csv", "YEAR")] == "int"
    assert got[("raw/flights/2015-01/a.csv", "AIRLINE")] == "string"
    assert got[("raw/flights/2015-01/a.csv", "WEATHER_DELAY")] == "string"
    assert got[("raw/flights/corrections/c.csv", "FLIGHT_NUMBER")] == "bigint"


def test_resend_detection(spark):
    import datetime as dt

    rows = []
    for name, at in [("raw/flights/x.csv", dt.datetime(2015, 1, 2)), ("raw/flights/x_again.csv", dt.datetime(2015, 1, 3)),
                     ("raw/flights/y.csv", dt.datetime(2015, 1, 1))]:
        rows.append((name, at, 1, HEADER))
        rows.append((name, at, 2, "same line" if name != "raw/flights/y.csv" else "other line"))
    df = spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, line_no int, line string")
    got = {r.file_name: (r.ORIGINAL, r.COPIES, r.IS_ORIGINAL) for r in resend_file_detection(df).collect()}
    assert got == {
        "raw/flights/x.csv": ("raw/flights/x.csv", 2, True),
        "raw/flights/x_again.csv": ("raw/flights/x.csv", 2, False),
    }


def test_open_quotes_repeated_names_and_long_lines(spark):
    names = schemas.FLIGHTS.fieldNames()
    cut = line(row(WEATHER_DELAY='"3'), names)
    rows = [
        ("raw/flights/x/a.csv", 1, HEADER),
        ("raw/flights/x/a.csv", 2, cut),
        ("raw/flights/x/a.csv", 3, "," * 100_000),
        ("raw/flights/x/b.csv", 1, HEADER.replace("WEATHER_DELAY", "YEAR")),
        ("raw/flights/x/b.csv", 2, line(row(WEATHER_DELAY=1999), names)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").selectExpr("*", "timestamp_ntz'2015-03-01' AS landed_at")
    assert sorted((r.YEAR, r.WEATHER_DELAY) for r in parse_flights(lines).collect()) == [(2015, None), (2015, None)]
    rejected = {(r.file_name[-5], r.line_no): r.REASON for r in rejected_flight_lines(lines).collect()}
    assert rejected == {("a", 2): "bad_number", ("a", 3): "field_count"}


def test_files_with_only_a_header_are_copies(spark):
    rows = [("raw/flights/x/a.csv", 1, HEADER), ("raw/flights/x/b.csv", 1, REORDERED), ("raw/flights/x/c.csv", 1, HEADER), ("raw/flights/x/c.csv", 2, "x")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").selectExpr("*", "timestamp_ntz'2015-03-01' AS landed_at")
    assert sorted((r.file_name[-5], r.COPIES, r.IS_ORIGINAL) for r in resend_file_detection(lines).collect()) == [("a", 2, True), ("b", 2, False)]
