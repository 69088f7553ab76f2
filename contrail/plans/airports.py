"""Airports seen from the flights between them: codes behind numeric ids, alternates nearby, and
airports that hold a carrier's network together."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.temporal import month_key
from contrail.operators.lookups import checked_broadcast
from contrail.operators.records import expand_rows
from contrail.operators.rotations import not_flag
from contrail.plans.bronze_checks import airport_master_clean
from contrail.plans.reports import haversine_miles
from contrail.plans.silver import CODE_COLUMNS, airports_silver, build_silver, cleaned_flights
from contrail.session import checkpoint_root
from contrail.sources.tables import read_flight_inputs, read_input

NUMERIC_ID = r"\A[0-9]{5}\z"
#: How much more a partner that fits counts than one that is not known to.
PARTNER_WEIGHT = 50
RECOVERY_ROUNDS = 20
SURE = 0.9


def _links(flights: DataFrame, is_place: Column) -> DataFrame:
    """``at``, ``to``, ``miles`` of every flown pair of airports, in both directions."""
    flown = flights.where("DISTANCE is not null").select(F.col("ORIGIN_AIRPORT").alias("at"), F.col("DESTINATION_AIRPORT").alias("to"), F.col("DISTANCE").alias("miles")).where(is_place)
    return flown.unionByName(flown.select(F.col("to").alias("at"), F.col("at").alias("to"), "miles")).distinct()


def match_airport_ids(flights: DataFrame) -> DataFrame:
    """``AIRPORT_ID``, ``IATA_CODE``, ``PARTNERS``: the codes behind numeric airport ids.

    A route is as long under ids as under codes. At first, an id may be any code with routes of the
    same lengths. Then each round asks, for all routes of an id, how well its partners' likely codes explain
    the length, and a code is shared out among the ids that claim it. Ids that are sure of their code
    in the end are matched, one to one; ``PARTNERS`` counts the matched airports that confirm it.
    The work is on distinct routes, so it does not grow with the number of flights.
    """
    checkpoint_root(flights.sparkSession)
    unknown = _links(flights, F.col("at").rlike(NUMERIC_ID) & F.col("to").rlike(NUMERIC_ID)).checkpoint()
    known = _links(flights, F.col("at").rlike(r"\A[A-Z]{3}\z") & F.col("to").rlike(r"\A[A-Z]{3}\z"))
    known = known.select(F.col("at").alias("code"), F.col("to").alias("to_code"), "miles").checkpoint()
    alike = unknown.join(known.select("code", "miles").distinct(), "miles").groupBy("at", "code").agg(F.count(F.lit(1)).alias("score"))
    of_id, of_code = Window.partitionBy("at"), Window.partitionBy("code")
    belief = alike.select("at", "code", (F.col("score") / F.sum("score").over(of_id)).alias("belief")).checkpoint()
    matched = None
    for _ in range(RECOVERY_ROUNDS):
        explained = unknown.join(belief, "at").join(known, ["code", "miles"]).groupBy("at", "to", "to_code").agg(F.least(F.sum("belief"), F.lit(1.0)).alias("fit"))
        votes = explained.groupBy(F.col("to").alias("at"), F.col("to_code").alias("code")).agg(
            F.sum(F.log1p(F.col("fit") * PARTNER_WEIGHT)).alias("score"), F.count_if(F.col("fit") > SURE).cast("int").alias("PARTNERS")
        )
        votes = votes.withColumn("weight", F.exp(F.col("score") - F.max("score").over(of_id)))
        votes = votes.withColumn("belief", F.col("weight") / F.sum("weight").over(of_id))
        votes = votes.withColumn("belief", F.col("belief") / F.greatest(F.lit(1.0), F.sum("belief").over(of_code)))
        votes = votes.where("belief > 1e-6").select("at", "code", "belief", "PARTNERS").checkpoint()
        belief = votes.select("at", "code", "belief")
        sure = votes.where((F.col("belief") > SURE) & (F.col("PARTNERS") > 1))
        before, matched = matched, sure.agg(F.count(F.lit(1)), F.sum(F.xxhash64("at", "code").cast("decimal(38,0)"))).first()
        if matched == before:
            break
    return sure.select(F.col("at").alias("AIRPORT_ID"), F.col("code").alias("IATA_CODE"), "PARTNERS")


def with_recovered_codes(flights: DataFrame, matches: DataFrame) -> DataFrame:
    """``flights`` with codes in place of the ids that ``matches`` names; all else stays."""
    codes = checked_broadcast(matches.select(F.col("AIRPORT_ID").alias("_id"), F.col("IATA_CODE").alias("_code")))
    for column in CODE_COLUMNS:
        flights = flights.join(codes, F.col(column) == F.col("_id"), "left").withColumn(column, F.coalesce("_code", column)).drop("_id", "_code")
    return flights


def nearest_alternate_airports(corrected_airports: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` nearest other airports of every airport.

    Airports are points on a globe of radius 1, dealt into cubes. All within a cube's width of
    a point lie in its own or a neighbouring cube. Airports that find too few there search again
    with cubes of twice the width. Neither the date line nor the poles are special.
    """
    checkpoint_root(corrected_airports.sparkSession)
    known = airport_master_clean(corrected_airports).where(F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180))
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = known.select("CODE", "LATITUDE", "LONGITUDE", *(c.alias(name) for name, c in axes.items())).checkpoint()
    searching, found, width = points, None, 0.03
    while True:
        cell = [F.floor(F.col(a) / width) for a in axes]
        near = searching.select(*(F.col(c).alias(f"_{c}") for c in points.columns), *(c.alias(f"c{n}") for n, c in enumerate(cell)))
        for n in range(3):
            near = near.withColumn(f"c{n}", F.explode(F.array(*(F.col(f"c{n}") + step for step in (-1, 0, 1)))))
        placed = points.select("*", *(c.alias(f"c{n}") for n, c in enumerate(cell)))
        pairs = near.join(placed, ["c0", "c1", "c2"]).where("CODE != _CODE")
        apart = sum(F.pow(F.col(a) - F.col(f"_{a}"), 2) for a in axes)
        pairs = pairs.where(apart <= width**2).select(
            F.col("_CODE").alias("AIRPORT"), F.col("CODE").alias("ALTERNATE"),
            haversine_miles(F.col("_LATITUDE"), F.col("_LONGITUDE"), F.col("LATITUDE"), F.col("LONGITUDE")).alias("MILES"),
        )
        ranked = pairs.withColumn("ALTERNATE_RANK", F.row_number().over(Window.partitionBy("AIRPORT").orderBy("MILES", "ALTERNATE")))
        ranked = ranked.where(F.col("ALTERNATE_RANK") <= count).checkpoint()
        whole = ranked.where(F.col("ALTERNATE_RANK") == count).select(F.col("AIRPORT").alias("CODE"))
        # No two points are further apart than 2.
        last = width > 2
        done = ranked if last else ranked.join(whole, ranked["AIRPORT"] == whole["CODE"], "left_semi")
        found = done if found is None else found.unionByName(done)
        searching, width = searching.join(whole, "CODE", "left_anti").checkpoint(), width * 2
        if last or searching.limit(1).count() == 0:
            return found.select("AIRPORT", "ALTERNATE_RANK", "ALTERNATE", "MILES")


def cut_points(edges: list[dict]) -> Iterator[tuple[str, int, int]]:
    """``(node, parts, cut off)`` of the nodes without which their connected part falls apart: into
    how many parts, and how many nodes are then outside the largest."""
    neighbours = defaultdict(list)
    for edge in edges:
        neighbours[edge["a"]].append(edge["b"])
        neighbours[edge["b"]].append(edge["a"])
    seen, low, size = {}, {}, {}
    for root in neighbours:
        if root in seen:
            continue
        # Depth first: a child whose branch reaches no node above its parent hangs on that parent.
        seen[root] = low[root] = len(seen)
        path, branches, order = [(root, iter(neighbours[root]))], defaultdict(list), []
        size[root] = 1
        while path:
            node, rest = path[-1]
            for other in rest:
                if other not in seen:
                    seen[other] = low[other] = len(seen)
                    size[other] = 1
                    path.append((other, iter(neighbours[other])))
                    break
                low[node] = min(low[node], seen[other])
            else:
                path.pop()
                order.append(node)
                if path:
                    parent = path[-1][0]
                    size[parent] += size[node]
                    low[parent] = min(low[parent], low[node])
                    if low[node] >= seen[parent]:
                        branches[parent].append(size[node])
        for node in order:
            above = size[root] - 1 - sum(branches[node])
            parts = branches[node] + [above] * (above > 0)
            if len(parts) > 1:
                yield node, len(parts), sum(parts) - max(parts)


def critical_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airports without which a carrier's network of a month falls into separate parts.

    A network is reduced to its distinct airport pairs first, so it is as small as the number of
    airports allows, however many flights it has.
    """
    flown = cleaned_flights(flights.where(not_flag("CANCELLED"))).where(F.col("SCHEDULED_DEPARTURE_TS").isNotNull())
    network = ["AIRLINE", "YEAR_MONTH"]
    pairs = flown.select(
        "AIRLINE", month_key("SCHEDULED_DEPARTURE_TS").alias("YEAR_MONTH"), F.least(*CODE_COLUMNS).alias("a"), F.greatest(*CODE_COLUMNS).alias("b")
    ).where("a != b").distinct()
    codes = checked_broadcast(airports.select("IATA_CODE").dropna().distinct())
    for end in ("a", "b"):
        pairs = pairs.join(codes, pairs[end] == codes["IATA_CODE"], "left_semi")
    edges = pairs.groupBy(*network).agg(F.collect_list(F.struct("a", "b")).alias("edges"))
    return expand_rows(edges, cut_points, network, "edges", "AIRPORT string, PARTS int, CUT_OFF int")


def numeric_airport_id_recovery_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver flight fact with the flights that carry numeric airport ids, under their codes."""
    flights, airlines, airports = read_flight_inputs(spark, data_dir)
    return build_silver(with_recovered_codes(flights, match_airport_ids(flights)), airlines, airports)


def nearest_alternate_airports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_alternate_airports(airports_silver(read_input(spark, data_dir, "airports")))


def critical_airports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return critical_airports(read_input(spark, data_dir, "flights"), read_input(spark, data_dir, "airports"))
