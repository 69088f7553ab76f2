"""Operators against brute-force versions on small invented inputs."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.measures import rounded_mean, rounded_ratio
from contrail.operators.percentiles import nearest_rank_percentiles
from contrail.operators.quality import duplicate_keys
from contrail.plans.gold import airport_dimension
from contrail.plans.silver import airport_null_counts, airports_silver
from contrail.sources.tables import scan_csv


def half_away(fr: Fraction, scale: int) -> float:
    m = 10**scale
    scaled = abs(fr) * m
    q = math.floor(scaled + Fraction(1, 2))
    return float((q if fr >= 0 else -q)) / m


def test_rounded_ratio_matches_exact_rounding(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-5000, 5000), rng.randint(1, 400)) for _ in range(3000)] + [(23, 40), (-5, 2), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", rounded_ratio("n", "d", 2).alias("r")).collect()
    for row in got:
        assert row.r == half_away(Fraction(row.n, row.d), 2), (row.n, row.d, row.r)


def test_rounded_mean_skips_nulls_and_empty_groups(spark):
    df = spark.createDataFrame([(1, 10), (1, None), (1, 13), (2, None)], "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("v", 2).alias("m")).collect()}
    assert got == {1: 11.5, 2: None}


def test_nearest_rank_percentiles_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for g in range(6):
        n = 1 if g == 0 else (2 if g == 1 else rng.randint(3, 300))
        # group 5 is a hot key with many repeated values
        n = 5000 if g == 5 else n
        rows += [(g, rng.randint(-30, 200) if rng.random() > 0.1 else None) for _ in range(n)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = nearest_rank_percentiles(df, ["g"], "v", {"p50": (1, 2), "p90": (9, 10), "p99": (99, 100)}, "n").collect()
    for r in got:
        vals = sorted(v for g, v in rows if g == r.g and v is not None)
        n = len(vals)
        assert r.n == n
        for name, p in [("p50", Fraction(1, 2)), ("p90", Fraction(9, 10)), ("p99", Fraction(99, 100))]:
            assert getattr(r, name) == vals[math.ceil(p * n) - 1]


def test_greatest_skips_nulls_for_dominant_cause(spark):
    from contrail.functions.labels import dominant_cause

    cols = "AIR_SYSTEM_DELAY int, SECURITY_DELAY int, AIRLINE_DELAY int, LATE_AIRCRAFT_DELAY int, WEATHER_DELAY int"
    df = spark.createDataFrame(
        [(0, 0, 0, 0, 0), (None, None, None, None, None), (None, 25, None, None, 25), (0, 60, 0, 0, 0)], cols
    )
    got = [r.c for r in df.select(dominant_cause().alias("c")).collect()]
    assert got == ["Aerolínea (Propio)", "No Aplica / Sin Retraso Mayor", "Clima", "Seguridad"]


AIRPORT_ROWS = [
    ("AAA", "A Field", "A City", "AS", "USA", " 40.10", "-75"), ("AAA", None, "B City", "BS", None, "N/A", "1.5"),
    ("UST", "U Field", None, "US", "USA", None, None), (None, None, "C City", "CS", "USA", "1", "2"), (None, "D", "D City", "DS", "USA", None, "2"),
]


def test_airport_checks_and_dimension(spark):
    airports = spark.createDataFrame(AIRPORT_ROWS, schemas.AIRPORTS)
    nulls = airport_null_counts(airports).first().asDict()
    assert nulls == {"Nulos_IATA_CODE": 2, "Nulos_AIRPORT_NAME": 2, "Nulos_LATITUDE": 3, "Nulos_IATA": 2}
    assert {tuple(r) for r in duplicate_keys(airports, ["IATA_CODE"]).collect()} == {("AAA", 2), (None, 2)}
    dimension = airport_dimension(airports_silver(airports))
    assert dimension.columns[0] == "AIRPORT_KEY" and "COUNTRY" not in dimension.columns
    got = {(r.AIRPORT_KEY, r.CITY): (r.GEO_LAT, r.GEO_LONG) for r in dimension.collect()}
    assert got == {
        ("AAA", "A City"): (40.1, -75.0), ("AAA", "B City"): (None, 1.5), ("UST", None): (29.9555, -81.3372), (None, "C City"): (1.0, 2.0), (None, "D City"): (None, 2.0)
    }


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("state,Iata_Code,EXTRA,CITY,COUNTRY,AIRPORT,LONGITUDE,LATITUDE\nAS,AAA,x,A City,USA,\"Field, A\",-75,40.10\n")
    rows = scan_csv(spark, str(tmp_path / "a.csv"), schemas.AIRPORTS_SILVER)
    assert [tuple(r) for r in rows.collect()] == [("AAA", "Field, A", "A City", "AS", "USA", 40.1, -75.0)]
    assert rows.columns == schemas.AIRPORTS_SILVER.fieldNames()
    with pytest.raises(ValueError, match="FLIGHT_NUMBER"):
        scan_csv(spark, str(tmp_path / "a.csv"), schemas.FLIGHTS)
