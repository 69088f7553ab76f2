"""Operational reports over the silver flight fact.

Every report aggregates before it does anything else, so the shuffle carries partial
aggregation buffers, never flight rows; windows then run over the compact aggregates
(carrier-days, airport-months), whose size is bounded by the calendar and the network
rather than by the number of flights. Small side tables joined back onto the fact are
broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.labels import CAUSE_NAMES, distance_band
from contrail.functions.measures import on_time_count, rate, rate_difference, rounded_mean, rounded_ratio
from contrail.functions.temporal import iso_weekday, month_key, previous_month_key
from contrail.operators.lookups import checked_broadcast
from contrail.operators.percentiles import nearest_rank_percentiles
from contrail.operators.spread import ROWS_A_PARTITION, spread
from contrail.plans.gold import calendar_dimension, daily_summary, exact_round_sql, mean_sql
from contrail.plans.silver import AIRPORTS_SILVER_SQL, airports_silver, build_silver, silver_from_folder, with_silver
from contrail.sources.tables import read_flight_inputs, read_input

TS = "SCHEDULED_DEPARTURE_TS"


def _scheduled(silver: DataFrame) -> DataFrame:
    """Silver rows with a valid scheduled departure."""
    return silver.where(F.col(TS).isNotNull())


def _not_cancelled() -> Column:
    """CANCELLED is not 1 (NULL counts as not cancelled)."""
    return ~F.coalesce(F.col("CANCELLED") == 1, F.lit(False))


def _day_number(day: Column) -> Column:
    """Days since 1970-01-01, for range windows over calendar days."""
    return F.datediff(day, F.lit("1970-01-01").cast("date"))


# ---------------------------------------------------------------------------------------
# Carrier reports


def carrier_monthly_scorecard(silver: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions, on-time count and rate, mean delays per carrier
    code and month."""
    base = _scheduled(silver).withColumn("YEAR_MONTH", month_key(TS))
    agg = base.groupBy("YEAR_MONTH", "AIRLINE").agg(
        F.count(F.lit(1)).alias("FLIGHTS"),
        F.sum("CANCELLED").cast("long").alias("CANCELLED"),
        F.sum("DIVERTED").cast("long").alias("DIVERTED"),
        on_time_count("ARRIVAL_DELAY").alias("ON_TIME"),
        rounded_mean("DEPARTURE_DELAY", 2).alias("AVG_DEPARTURE_DELAY_MIN"),
        rounded_mean("ARRIVAL_DELAY", 2).alias("AVG_ARRIVAL_DELAY_MIN"),
    )
    return agg.select(
        "YEAR_MONTH", "AIRLINE", "FLIGHTS", "CANCELLED", "DIVERTED", "ON_TIME",
        rate("ON_TIME", "FLIGHTS").alias("ON_TIME_RATE"),
        rate("CANCELLED", "FLIGHTS").alias("CANCELLATION_RATE"),
        "AVG_DEPARTURE_DELAY_MIN", "AVG_ARRIVAL_DELAY_MIN",
    )


def carrier_monthly_rank(silver: DataFrame) -> DataFrame:
    """Carriers ranked within each month by on-time rate, with the gap to the leader."""
    card = carrier_monthly_scorecard(silver).where(F.col("AIRLINE").isNotNull())
    card = card.withColumn("_r", F.col("ON_TIME") / F.col("FLIGHTS"))
    month = Window.partitionBy("YEAR_MONTH")
    ranked = card.withColumns(
        {
            "RANK": F.rank().over(month.orderBy(F.col("_r").desc())).cast("int"),
            "_best": F.max_by(F.struct("ON_TIME", "FLIGHTS"), "_r").over(month),
        }
    )
    return ranked.select(
        "YEAR_MONTH", "AIRLINE", "RANK",
        rate("ON_TIME", "FLIGHTS").alias("ON_TIME_RATE"),
        rate_difference("_best.ON_TIME", "_best.FLIGHTS", "ON_TIME", "FLIGHTS").alias("GAP_TO_LEADER"),
        "FLIGHTS",
    )


def month_over_month_change(silver: DataFrame) -> DataFrame:
    """Each carrier's monthly on-time rate beside the previous calendar month's."""
    card = carrier_monthly_scorecard(silver).where(F.col("AIRLINE").isNotNull())
    card = card.select("AIRLINE", "YEAR_MONTH", "ON_TIME", "FLIGHTS")
    prev = card.select(
        "AIRLINE",
        F.col("YEAR_MONTH").alias("_prev_key"),
        F.col("ON_TIME").alias("_p_on"),
        F.col("FLIGHTS").alias("_p_fl"),
    )
    joined = card.withColumn("_prev_key", previous_month_key("YEAR_MONTH")).join(
        prev, ["AIRLINE", "_prev_key"], "left"
    )
    return joined.select(
        "AIRLINE", "YEAR_MONTH",
        rate("ON_TIME", "FLIGHTS").alias("RATE"),
        rate("_p_on", "_p_fl").alias("PREVIOUS_RATE"),
        rate_difference("ON_TIME", "FLIGHTS", "_p_on", "_p_fl").alias("CHANGE"),
    )


def cancellation_reasons_pivot(silver: DataFrame) -> DataFrame:
    """Monthly cancellations per carrier code with one column per reason code."""
    base = _scheduled(silver).where(F.col("CANCELLED") == 1).withColumn("YEAR_MONTH", month_key(TS))
    reason = F.col("CANCELLATION_REASON")
    known = ["A", "B", "C", "D"]
    return base.groupBy("YEAR_MONTH", "AIRLINE").agg(
        *[F.count_if(reason == r).alias(f"REASON_{r}") for r in known],
        F.count_if(~F.coalesce(reason.isin(*known), F.lit(False))).alias("REASON_OTHER"),
        F.count(F.lit(1)).alias("TOTAL"),
    )


def delay_cause_minutes(silver: DataFrame) -> DataFrame:
    """Monthly delay minutes per carrier code and cause, with each cause's share."""
    base = _scheduled(silver).withColumn("YEAR_MONTH", month_key(TS))
    aggs = []
    for column, name in CAUSE_NAMES:
        aggs.append(F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(f"_m_{name}"))
        aggs.append(F.count_if(F.col(column) > 0).alias(f"_f_{name}"))
    wide = base.groupBy("YEAR_MONTH", "AIRLINE").agg(*aggs)
    total = sum((F.col(f"_m_{name}") for _, name in CAUSE_NAMES), F.lit(0))
    long_rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("CAUSE"),
                    F.col(f"_m_{name}").alias("MINUTES"),
                    F.col(f"_f_{name}").alias("FLIGHTS"),
                )
                for _, name in CAUSE_NAMES
            ]
        )
    )
    return (
        wide.withColumn("_total", total)
        .select("YEAR_MONTH", "AIRLINE", "_total", long_rows.alias("_c"))
        .select(
            "YEAR_MONTH", "AIRLINE", "_c.CAUSE", "_c.MINUTES", "_c.FLIGHTS",
            rounded_ratio("_c.MINUTES", "_total", 4).alias("SHARE"),
        )
    )


def carrier_delay_cause_trend(silver: DataFrame) -> DataFrame:
    """Each carrier's monthly share of delay minutes per cause beside that of the calendar
    month before, and the change between them."""
    causes = delay_cause_minutes(silver).where(F.col("AIRLINE").isNotNull())
    total = F.sum("MINUTES").over(Window.partitionBy("AIRLINE", "YEAR_MONTH"))
    shares = causes.select("AIRLINE", "CAUSE", "YEAR_MONTH", "MINUTES", total.alias("_total"))
    previous = shares.select(
        "AIRLINE", "CAUSE", F.col("YEAR_MONTH").alias("_month"), F.col("MINUTES").alias("_p_minutes"), F.col("_total").alias("_p_total")
    )
    joined = shares.withColumn("_month", previous_month_key("YEAR_MONTH")).join(previous, ["AIRLINE", "CAUSE", "_month"], "left")
    return joined.select(
        "AIRLINE", "CAUSE", "YEAR_MONTH",
        rate("MINUTES", "_total").alias("SHARE"),
        rate("_p_minutes", "_p_total").alias("PREVIOUS_SHARE"),
        rate_difference("MINUTES", "_total", "_p_minutes", "_p_total").alias("CHANGE"),
    )


def delay_cause_by_airport_day(silver: DataFrame) -> DataFrame:
    """Daily delay minutes by cause at each origin airport, one row per cause present."""
    base = _scheduled(silver).withColumn("FLIGHT_DATE", F.to_date(TS))
    aggs = []
    for column, name in CAUSE_NAMES:
        positive = F.col(column) > 0
        aggs.append(F.sum(F.when(positive, F.col(column))).cast("long").alias(f"_m_{name}"))
        aggs.append(F.count_if(positive).alias(f"_f_{name}"))
    wide = base.groupBy("FLIGHT_DATE", "ORIGIN_AIRPORT").agg(*aggs)
    long_rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("CAUSE"),
                    F.col(f"_m_{name}").alias("MINUTES"),
                    F.col(f"_f_{name}").alias("FLIGHTS"),
                )
                for _, name in CAUSE_NAMES
            ]
        )
    )
    return (
        wide.select("FLIGHT_DATE", "ORIGIN_AIRPORT", long_rows.alias("_c"))
        .select("FLIGHT_DATE", "ORIGIN_AIRPORT", "_c.CAUSE", "_c.MINUTES", "_c.FLIGHTS")
        .where(F.col("FLIGHTS") > 0)
    )


def rolling_7day_on_time(silver: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day on-time rate per carrier code for every day it flew."""
    daily = (
        _scheduled(silver)
        .where(F.col("AIRLINE").isNotNull())
        .withColumn("FLIGHT_DATE", F.to_date(TS))
        .groupBy("AIRLINE", "FLIGHT_DATE")
        .agg(F.count(F.lit(1)).alias("_fl"), on_time_count("ARRIVAL_DELAY").alias("_ot"))
        .withColumn("_day", _day_number(F.col("FLIGHT_DATE")))
    )
    window = Window.partitionBy("AIRLINE").orderBy("_day").rangeBetween(-6, 0)
    rolled = daily.withColumns(
        {"FLIGHTS_7D": F.sum("_fl").over(window), "ON_TIME_7D": F.sum("_ot").over(window)}
    )
    return rolled.select(
        "AIRLINE", "FLIGHT_DATE",
        F.col("FLIGHTS_7D").cast("long").alias("FLIGHTS_7D"),
        F.col("ON_TIME_7D").cast("long").alias("ON_TIME_7D"),
        rate("ON_TIME_7D", "FLIGHTS_7D").alias("RATE_7D"),
    )


def cumulative_carrier_totals(silver: DataFrame) -> DataFrame:
    """Year-to-date running totals of flights, cancellations and miles per carrier code."""
    daily = (
        _scheduled(silver)
        .where(F.col("AIRLINE").isNotNull())
        .withColumn("FLIGHT_DATE", F.to_date(TS))
        .groupBy("AIRLINE", "FLIGHT_DATE")
        .agg(
            F.count(F.lit(1)).alias("_fl"),
            F.coalesce(F.sum("CANCELLED"), F.lit(0)).alias("_cx"),
            F.coalesce(F.sum("DISTANCE"), F.lit(0)).alias("_mi"),
        )
    )
    ytd = (
        Window.partitionBy("AIRLINE", F.year("FLIGHT_DATE"))
        .orderBy("FLIGHT_DATE")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "AIRLINE", "FLIGHT_DATE",
        F.sum("_fl").over(ytd).cast("long").alias("FLIGHTS_YTD"),
        F.sum("_cx").over(ytd).cast("long").alias("CANCELLED_YTD"),
        F.sum("_mi").over(ytd).cast("long").alias("MILES_YTD"),
    )


def delay_percentiles(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of arrival delay per carrier code
    and month."""
    base = _scheduled(silver).where(F.col("ARRIVAL_DELAY").isNotNull()).withColumn("YEAR_MONTH", month_key(TS))
    result = nearest_rank_percentiles(
        base, ["YEAR_MONTH", "AIRLINE"], "ARRIVAL_DELAY",
        {"P50": (50, 100), "P90": (90, 100), "P99": (99, 100)}, "N", "MAX_DELAY",
    )
    return result.select("YEAR_MONTH", "AIRLINE", "N", "P50", "P90", "P99", "MAX_DELAY")


def arrival_delay_histogram(silver: DataFrame) -> DataFrame:
    """Arrival delay per carrier code in 15-minute bins, open-ended below -60 and at 180."""
    d = F.col("ARRIVAL_DELAY")
    bin_start = (
        F.when(d < -60, F.lit(-75)).when(d >= 180, F.lit(180)).otherwise(F.floor(d / 15) * 15).cast("int")
    )
    return (
        silver.where(d.isNotNull())
        .groupBy("AIRLINE", bin_start.alias("BIN_START"))
        .agg(F.count(F.lit(1)).alias("FLIGHTS"))
    )


def empty_schedule_days(silver: DataFrame, airlines: DataFrame) -> DataFrame:
    """(carrier, day) pairs of the calendar on which a known carrier flew nothing.

    Each carrier's days are generated from the calendar bounds with ``sequence`` rather
    than by pairing every carrier with every calendar row; flown days are then removed with
    an anti join on (carrier, day).
    """
    carriers = airlines.where(F.col("IATA_CODE").isNotNull()).select(F.col("IATA_CODE").alias("AIRLINE")).distinct()
    calendar = calendar_dimension(silver)
    bounds = calendar.agg(F.min("FULL_DATE").alias("_first"), F.max("FULL_DATE").alias("_last"))
    bounds = bounds.withColumn("_k", F.lit(1))
    days = (
        carriers.withColumn("_k", F.lit(1))
        .join(F.broadcast(bounds), "_k")
        .select("AIRLINE", F.explode(F.sequence("_first", "_last")).alias("FULL_DATE"))
    )
    flown = (
        _scheduled(silver)
        .select("AIRLINE", F.to_date(TS).alias("FULL_DATE"))
        .where(F.col("AIRLINE").isNotNull())
        .distinct()
    )
    return days.join(flown, ["AIRLINE", "FULL_DATE"], "left_anti")


# ---------------------------------------------------------------------------------------
# Airport reports


def airport_monthly_performance(silver: DataFrame) -> DataFrame:
    """Monthly departure and arrival performance per airport.

    Each flight is read once and unfolded into its two roles with ``explode``, so the fact
    is scanned a single time.
    """
    base = _scheduled(silver).withColumn("YEAR_MONTH", month_key(TS))
    roles = F.explode(
        F.array(
            F.struct(
                F.lit("departure").alias("ROLE"), F.col("ORIGIN_AIRPORT").alias("AIRPORT"),
                F.col("DEPARTURE_DELAY").alias("DELAY"), F.col("TAXI_OUT").alias("TAXI"),
            ),
            F.struct(
                F.lit("arrival").alias("ROLE"), F.col("DESTINATION_AIRPORT").alias("AIRPORT"),
                F.col("ARRIVAL_DELAY").alias("DELAY"), F.col("TAXI_IN").alias("TAXI"),
            ),
        )
    )
    unfolded = base.select("YEAR_MONTH", roles.alias("_r")).select("YEAR_MONTH", "_r.*")
    return unfolded.groupBy("YEAR_MONTH", "AIRPORT", "ROLE").agg(
        F.count(F.lit(1)).alias("FLIGHTS"),
        on_time_count("DELAY").alias("ON_TIME"),
        rounded_mean("DELAY", 2).alias("AVG_DELAY_MIN"),
        rounded_mean("TAXI", 2).alias("AVG_TAXI_MIN"),
    )


def taxi_time_medians(silver: DataFrame) -> DataFrame:
    """Median taxi-out as origin and taxi-in as destination per airport (lower middle)."""
    rows = silver.where(_not_cancelled())
    roles = F.explode(
        F.array(
            F.struct(F.lit("out").alias("ROLE"), F.col("ORIGIN_AIRPORT").alias("AIRPORT"), F.col("TAXI_OUT").alias("TAXI")),
            F.struct(F.lit("in").alias("ROLE"), F.col("DESTINATION_AIRPORT").alias("AIRPORT"), F.col("TAXI_IN").alias("TAXI")),
        )
    )
    unfolded = rows.select(roles.alias("_r")).select("_r.*")
    codes = unfolded.select("AIRPORT").distinct()
    medians = nearest_rank_percentiles(unfolded, ["AIRPORT", "ROLE"], "TAXI", {"MEDIAN": (1, 2)}, "N")
    out = medians.where(F.col("ROLE") == "out").select("AIRPORT", F.col("N").alias("OUT_N"), F.col("MEDIAN").alias("TAXI_OUT_MEDIAN"))
    inn = medians.where(F.col("ROLE") == "in").select("AIRPORT", F.col("N").alias("IN_N"), F.col("MEDIAN").alias("TAXI_IN_MEDIAN"))
    joined = codes.join(out, "AIRPORT", "left").join(inn, "AIRPORT", "left")
    return joined.select(
        "AIRPORT",
        F.coalesce("OUT_N", F.lit(0)).cast("long").alias("OUT_N"),
        F.col("TAXI_OUT_MEDIAN").cast("int"),
        F.coalesce("IN_N", F.lit(0)).cast("long").alias("IN_N"),
        F.col("TAXI_IN_MEDIAN").cast("int"),
    )


def extreme_delay_outliers(silver: DataFrame) -> DataFrame:
    """Flights more than three sample standard deviations above their origin airport's
    monthly mean arrival delay.

    Group statistics are one row per airport-month and are broadcast back onto the flights
    after a size check, so the fact is never shuffled.
    """
    base = (
        _scheduled(silver)
        .where(F.col("ARRIVAL_DELAY").isNotNull())
        .withColumn("YEAR_MONTH", month_key(TS))
    )
    stats = (
        base.groupBy("ORIGIN_AIRPORT", "YEAR_MONTH")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("ARRIVAL_DELAY").alias("MEAN"),
            F.stddev_samp("ARRIVAL_DELAY").alias("STD"),
        )
        .where((F.col("_n") >= 2) & (F.col("STD") > 0))
        .drop("_n")
    )
    joined = base.join(checked_broadcast(stats), ["ORIGIN_AIRPORT", "YEAR_MONTH"])
    flagged = joined.where(F.col("ARRIVAL_DELAY") > F.col("MEAN") + 3 * F.col("STD"))
    return flagged.select(
        "ORIGIN_AIRPORT", "YEAR_MONTH", "AIRLINE", "FLIGHT_NUMBER", TS, "ARRIVAL_DELAY", "MEAN", "STD",
        ((F.col("ARRIVAL_DELAY") - F.col("MEAN")) / F.col("STD")).alias("Z"),
    )


def daily_cancellation_anomalies(silver: DataFrame) -> DataFrame:
    """Airport-days with at least 5 cancellations and more than three times the airport's
    mean daily cancellations over the 28 calendar days before."""
    daily = (
        _scheduled(silver)
        .withColumn("FLIGHT_DATE", F.to_date(TS))
        .groupBy("ORIGIN_AIRPORT", "FLIGHT_DATE")
        .agg(F.count(F.lit(1)).alias("FLIGHTS"), F.coalesce(F.sum("CANCELLED"), F.lit(0)).cast("long").alias("CANCELLED"))
        .withColumn("_day", _day_number(F.col("FLIGHT_DATE")))
    )
    window = Window.partitionBy("ORIGIN_AIRPORT").orderBy("_day").rangeBetween(-28, -1)
    with_base = daily.withColumn("_prior", F.coalesce(F.sum("CANCELLED").over(window), F.lit(0)))
    flagged = with_base.where((F.col("CANCELLED") >= 5) & (F.col("CANCELLED") * 28 > F.col("_prior") * 3))
    return flagged.select(
        "ORIGIN_AIRPORT", "FLIGHT_DATE", "FLIGHTS", "CANCELLED",
        rounded_ratio("_prior", F.lit(28), 4).alias("BASELINE"),
    )


def airport_peak_hours(silver: DataFrame, top: int = 3) -> DataFrame:
    """Each origin airport's busiest scheduled departure hours."""
    hourly = (
        _scheduled(silver)
        .groupBy("ORIGIN_AIRPORT", F.hour(TS).alias("HOUR"))
        .agg(F.count(F.lit(1)).alias("DEPARTURES"))
    )
    airport = Window.partitionBy("ORIGIN_AIRPORT")
    ranked = hourly.withColumns(
        {
            "PEAK_RANK": F.row_number().over(airport.orderBy(F.col("DEPARTURES").desc(), F.col("HOUR"))),
            "_total": F.sum("DEPARTURES").over(airport),
        }
    )
    return ranked.where(F.col("PEAK_RANK") <= top).select(
        "ORIGIN_AIRPORT", F.col("PEAK_RANK").cast("int"), F.col("HOUR").cast("int"), "DEPARTURES",
        rate("DEPARTURES", "_total").alias("SHARE"),
    )


def carrier_market_share(silver: DataFrame) -> DataFrame:
    """Each carrier code's share of departures at every origin airport, with the airport's
    Herfindahl-Hirschman concentration index."""
    counts = (
        silver.where(F.col("AIRLINE").isNotNull())
        .groupBy("ORIGIN_AIRPORT", "AIRLINE")
        .agg(F.count(F.lit(1)).alias("DEPARTURES"))
    )
    airport = Window.partitionBy("ORIGIN_AIRPORT")
    with_totals = counts.withColumns(
        {
            "_total": F.sum("DEPARTURES").over(airport),
            "_sq": F.sum(F.col("DEPARTURES").cast("double") * F.col("DEPARTURES")).over(airport),
        }
    )
    return with_totals.select(
        "ORIGIN_AIRPORT", "AIRLINE", "DEPARTURES",
        rate("DEPARTURES", "_total").alias("SHARE"),
        F.round(F.col("_sq") * 10000 / (F.col("_total").cast("double") * F.col("_total")), 2).alias("HHI"),
    )


def busiest_airports(silver: DataFrame, corrected_airports: DataFrame, top: int = 20) -> DataFrame:
    """The airports with the most departures plus arrivals, with their city when the code
    names exactly one airport row."""
    roles = F.explode(
        F.array(
            F.struct(F.col("ORIGIN_AIRPORT").alias("AIRPORT"), F.lit(1).alias("_dep")),
            F.struct(F.col("DESTINATION_AIRPORT").alias("AIRPORT"), F.lit(0).alias("_dep")),
        )
    )
    moves = (
        silver.select(roles.alias("_r"))
        .select("_r.*")
        .groupBy("AIRPORT")
        .agg(F.sum("_dep").cast("long").alias("DEPARTURES"), F.count(F.lit(1)).alias("MOVEMENTS"))
        .withColumn("ARRIVALS", F.col("MOVEMENTS") - F.col("DEPARTURES"))
    )
    leaders = moves.orderBy(F.col("MOVEMENTS").desc(), F.col("AIRPORT")).limit(top)
    cities = (
        corrected_airports.groupBy(F.col("IATA_CODE").alias("AIRPORT"))
        .agg(F.count(F.lit(1)).alias("_rows"), F.first("CITY").alias("CITY"))
        .where(F.col("_rows") == 1)
        .drop("_rows")
    )
    named = leaders.join(checked_broadcast(cities), "AIRPORT", "left")
    ranked = named.withColumn(
        "RANK", F.row_number().over(Window.orderBy(F.col("MOVEMENTS").desc(), F.col("AIRPORT"))).cast("int")
    )
    return ranked.select("RANK", "AIRPORT", "CITY", "DEPARTURES", "ARRIVALS", "MOVEMENTS")


def weather_day_impact(silver: DataFrame) -> DataFrame:
    """Daily weather cancellations across the network, flagging days above three times the
    median day."""
    weather = (F.col("CANCELLED") == 1) & (F.col("CANCELLATION_REASON") == "B")
    daily = (
        _scheduled(silver)
        .withColumn("FLIGHT_DATE", F.to_date(TS))
        .groupBy("FLIGHT_DATE")
        .agg(
            F.count(F.lit(1)).alias("FLIGHTS"),
            F.count_if(weather).alias("WEATHER_CANCELLED"),
            F.count_distinct(F.when(weather, F.col("ORIGIN_AIRPORT"))).alias("AFFECTED_AIRPORTS"),
        )
        .withColumn("_k", F.lit(1))
    )
    median = nearest_rank_percentiles(daily, ["_k"], "WEATHER_CANCELLED", {"MEDIAN_DAY": (1, 2)}, "_n").select(
        "_k", F.col("MEDIAN_DAY").cast("long")
    )
    joined = daily.join(F.broadcast(median), "_k")
    return joined.select(
        "FLIGHT_DATE", "FLIGHTS", "WEATHER_CANCELLED", "AFFECTED_AIRPORTS", "MEDIAN_DAY",
        ((F.col("WEATHER_CANCELLED") > F.col("MEDIAN_DAY") * 3) & (F.col("WEATHER_CANCELLED") > 0)).alias("SEVERE"),
    )


def hourly_departure_profile(silver: DataFrame) -> DataFrame:
    """Departures and punctuality by ISO weekday (1 Monday) and scheduled hour."""
    return (
        _scheduled(silver)
        .groupBy(iso_weekday(F.to_date(TS)).cast("int").alias("WEEKDAY"), F.hour(TS).cast("int").alias("HOUR"))
        .agg(
            F.count(F.lit(1)).alias("FLIGHTS"),
            on_time_count("DEPARTURE_DELAY").alias("DEPARTED_ON_TIME"),
            rounded_mean("DEPARTURE_DELAY", 2).alias("AVG_DEPARTURE_DELAY_MIN"),
        )
    )


def weekday_punctuality(silver: DataFrame) -> DataFrame:
    """The daily report joined to the calendar on DATE_KEY and summarised by day name."""
    report = daily_summary(silver)
    calendar = calendar_dimension(silver).select("DATE_KEY", "DAY_NAME", "DAY_OF_WEEK")
    joined = report.join(checked_broadcast(calendar), "DATE_KEY")
    agg = joined.groupBy("DAY_NAME", "DAY_OF_WEEK").agg(
        F.count_distinct("DATE_KEY").alias("DAYS"),
        F.sum("TOTAL_FLIGHTS").cast("long").alias("FLIGHTS"),
        F.sum("FLIGHTS_ON_TIME_COUNT").cast("long").alias("ON_TIME"),
        F.sum("TOTAL_CANCELLED").cast("long").alias("CANCELLED"),
    )
    return agg.select(
        "DAY_NAME", "DAY_OF_WEEK", "DAYS", "FLIGHTS", "ON_TIME", "CANCELLED",
        rate("ON_TIME", "FLIGHTS").alias("ON_TIME_RATE"),
    )


# ---------------------------------------------------------------------------------------
# Route reports


def top_delayed_routes(silver: DataFrame, min_flights: int = 30, top: int = 10) -> DataFrame:
    """Each month's routes with the worst mean arrival delay among routes with enough flights."""
    base = (
        _scheduled(silver)
        .where(F.col("ARRIVAL_DELAY").isNotNull())
        .withColumn("YEAR_MONTH", month_key(TS))
    )
    routes = base.groupBy("YEAR_MONTH", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.count(F.lit(1)).alias("FLIGHTS"),
        F.sum("ARRIVAL_DELAY").alias("_sum"),
    )
    routes = routes.where(F.col("FLIGHTS") >= min_flights).withColumn("_mean", F.col("_sum") / F.col("FLIGHTS"))
    order = Window.partitionBy("YEAR_MONTH").orderBy(
        F.col("_mean").desc(), F.col("ORIGIN_AIRPORT"), F.col("DESTINATION_AIRPORT")
    )
    ranked = routes.withColumn("RANK", F.row_number().over(order).cast("int")).where(F.col("RANK") <= top)
    return ranked.select(
        "YEAR_MONTH", "RANK", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "FLIGHTS",
        rounded_ratio("_sum", "FLIGHTS", 2).alias("AVG_ARRIVAL_DELAY_MIN"),
    )


def route_network_edges(silver: DataFrame) -> DataFrame:
    """One edge per directed route flown (cancelled flights left out)."""
    day = F.to_date(TS)
    return (
        silver.where(_not_cancelled())
        .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
        .agg(
            F.count(F.lit(1)).alias("FLIGHTS"),
            F.count_distinct("AIRLINE").alias("CARRIERS"),
            F.min("DISTANCE").alias("MIN_DISTANCE"),
            F.min(day).alias("FIRST_DATE"),
            F.max(day).alias("LAST_DATE"),
        )
    )


def undirected_route_stats(silver: DataFrame) -> DataFrame:
    """Traffic and punctuality per airport pair regardless of direction."""
    a = F.least("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    b = F.greatest("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    agg = (
        silver.select(a.alias("AIRPORT_A"), b.alias("AIRPORT_B"), "ORIGIN_AIRPORT", "ARRIVAL_DELAY")
        .groupBy("AIRPORT_A", "AIRPORT_B")
        .agg(
            F.count(F.lit(1)).alias("FLIGHTS"),
            F.count_if(F.col("ORIGIN_AIRPORT") == F.col("AIRPORT_A")).alias("A_TO_B"),
            rounded_mean("ARRIVAL_DELAY", 2).alias("AVG_ARRIVAL_DELAY_MIN"),
        )
    )
    return agg.select(
        "AIRPORT_A", "AIRPORT_B", "FLIGHTS", "A_TO_B",
        (F.col("FLIGHTS") - F.col("A_TO_B")).alias("B_TO_A"), "AVG_ARRIVAL_DELAY_MIN",
    )


def state_pair_flows(silver: DataFrame) -> DataFrame:
    """Flights, miles and cancellations between origin and destination states."""
    return silver.groupBy("ORIGIN_STATE", "DESTINATION_STATE").agg(
        F.count(F.lit(1)).alias("FLIGHTS"),
        F.sum("DISTANCE").cast("long").alias("TOTAL_MILES"),
        F.sum("CANCELLED").cast("long").alias("CANCELLED"),
    )


def route_competition(silver: DataFrame) -> DataFrame:
    """Carriers ranked by mean arrival delay on directed routes with two or more carriers."""
    per_carrier = (
        silver.where(F.col("AIRLINE").isNotNull() & F.col("ARRIVAL_DELAY").isNotNull())
        .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "AIRLINE")
        .agg(F.count(F.lit(1)).alias("FLIGHTS"), F.sum("ARRIVAL_DELAY").alias("_sum"))
        .withColumn("_mean", F.col("_sum") / F.col("FLIGHTS"))
    )
    route = Window.partitionBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    ranked = per_carrier.withColumns(
        {
            "CARRIERS": F.count(F.lit(1)).over(route),
            "ROUTE_RANK": F.rank().over(route.orderBy("_mean")).cast("int"),
        }
    )
    return ranked.where(F.col("CARRIERS") >= 2).select(
        "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "AIRLINE", "FLIGHTS",
        rounded_ratio("_sum", "FLIGHTS", 2).alias("AVG_ARRIVAL_DELAY_MIN"),
        "ROUTE_RANK", F.col("CARRIERS").cast("long"),
    )


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = 3958.8) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(h))


def coordinate_distance_check(flights: DataFrame, corrected_airports: DataFrame) -> DataFrame:
    """Recorded route distance beside the great-circle distance of its airports."""
    located = (
        corrected_airports.groupBy("IATA_CODE")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.first("LATITUDE").alias("LAT"),
            F.first("LONGITUDE").alias("LON"),
        )
        .where((F.col("_rows") == 1) & F.col("LAT").isNotNull() & F.col("LON").isNotNull())
        .select("IATA_CODE", "LAT", "LON")
    )
    located = checked_broadcast(located)
    distance_counts = (
        flights.where(F.col("DISTANCE").isNotNull())
        .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    recorded = distance_counts.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("DISTANCE"))).alias("_best")
    )
    o = located.select(F.col("IATA_CODE").alias("ORIGIN_AIRPORT"), F.col("LAT").alias("_olat"), F.col("LON").alias("_olon"))
    d = located.select(F.col("IATA_CODE").alias("DESTINATION_AIRPORT"), F.col("LAT").alias("_dlat"), F.col("LON").alias("_dlon"))
    joined = recorded.join(o, "ORIGIN_AIRPORT").join(d, "DESTINATION_AIRPORT")
    gc = haversine_miles(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon"))
    with_gc = joined.select(
        "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
        F.col("_best.DISTANCE").alias("RECORDED_MILES"),
        gc.alias("GREAT_CIRCLE_MILES"),
    )
    ratio = F.when(F.col("GREAT_CIRCLE_MILES") != 0, F.col("RECORDED_MILES") / F.col("GREAT_CIRCLE_MILES"))
    with_ratio = with_gc.withColumn("RATIO", ratio)
    suspect = F.col("RATIO").isNull() | (F.col("RATIO") < 0.9) | (F.col("RATIO") > 1.1)
    return with_ratio.withColumn("SUSPECT", suspect)


def silver_reconciliation(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Accounts for every bronze flight in the silver build, stage by stage."""
    null_code = F.col("ORIGIN_AIRPORT").isNull() | F.col("DESTINATION_AIRPORT").isNull()
    good_length = (F.length("ORIGIN_AIRPORT") == 3) & (F.length("DESTINATION_AIRPORT") == 3)
    inputs = flights.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(null_code).alias("null_code"),
        F.count_if(~null_code & ~good_length).alias("bad_length"),
        F.count_if(~null_code & good_length).alias("kept"),
    )
    silver = build_silver(flights, airlines, airports)
    outputs = silver.agg(
        F.count(F.lit(1)).alias("output"),
        F.count_if(F.col(TS).isNull()).alias("null_timestamp"),
        F.count_if(F.col("AIRLINE_NAME").isNull()).alias("no_airline_name"),
    )
    both = inputs.withColumn("_k", F.lit(1)).join(outputs.withColumn("_k", F.lit(1)), "_k")
    both = both.withColumn("added_by_joins", F.col("output") - F.col("kept"))
    stages = ["input", "null_code", "bad_length", "kept", "added_by_joins", "output", "null_timestamp", "no_airline_name"]
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("STAGE"), F.col(s).cast("long").alias("ROWS")) for s in stages]))
    return both.select(rows.alias("_s")).select("_s.*")


# ---------------------------------------------------------------------------------------
# Queries over a data folder


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_from_folder(spark, data_dir)


CUBE_DIMENSIONS = ["YEAR_MONTH", "AIRLINE", "ORIGIN_STATE", "TIPO_RUTA"]


def punctuality_cube(silver: DataFrame) -> DataFrame:
    """Punctuality and fleet size for every combination of month, carrier, origin state and
    distance band; ``LEVEL`` names the dimensions that a row is broken down by.

    Flights are first counted by all dimensions and aircraft, so only that compact table is
    multiplied for the sixteen levels.
    """
    base = _scheduled(silver).withColumns({"YEAR_MONTH": month_key(TS), "TIPO_RUTA": distance_band("DISTANCE")})
    base = base.select(*CUBE_DIMENSIONS, "TAIL_NUMBER", "CANCELLED", "ARRIVAL_DELAY")
    # A task holds each of its rows once for every level.
    counted = spread(base, *CUBE_DIMENSIONS, "TAIL_NUMBER", size=ROWS_A_PARTITION // 4).groupBy(*CUBE_DIMENSIONS, "TAIL_NUMBER").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"), on_time_count("ARRIVAL_DELAY").alias("on_time")
    )
    broken_down_by = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS])
    cube = counted.cube(*CUBE_DIMENSIONS).agg(
        broken_down_by.alias("LEVEL"),
        F.sum("flights").alias("FLIGHTS"),
        F.sum("cancelled").alias("CANCELLED"),
        F.sum("on_time").alias("ON_TIME"),
        F.count_distinct("TAIL_NUMBER").alias("AIRCRAFT"),
    )
    level = F.when(F.col("LEVEL") == "", "TOTAL").otherwise(F.col("LEVEL")).alias("LEVEL")
    return cube.where(F.col("FLIGHTS") > 0).select(
        level, *CUBE_DIMENSIONS, "FLIGHTS", "CANCELLED", "ON_TIME", rate("ON_TIME", "FLIGHTS").alias("ON_TIME_RATE"), "AIRCRAFT"
    )


def punctuality_cube_query(spark, data_dir):
    return punctuality_cube(silver_from_folder(spark, data_dir))


def carrier_monthly_scorecard_query(spark, data_dir):
    return carrier_monthly_scorecard(_silver(spark, data_dir))


def carrier_monthly_rank_query(spark, data_dir):
    return carrier_monthly_rank(_silver(spark, data_dir))


def month_over_month_change_query(spark, data_dir):
    return month_over_month_change(_silver(spark, data_dir))


def cancellation_reasons_pivot_query(spark, data_dir):
    return cancellation_reasons_pivot(_silver(spark, data_dir))


def carrier_delay_cause_trend_query(spark, data_dir):
    return carrier_delay_cause_trend(_silver(spark, data_dir))


def delay_cause_minutes_query(spark, data_dir):
    return delay_cause_minutes(_silver(spark, data_dir))


def delay_cause_by_airport_day_query(spark, data_dir):
    return delay_cause_by_airport_day(_silver(spark, data_dir))


def rolling_7day_on_time_query(spark, data_dir):
    return rolling_7day_on_time(_silver(spark, data_dir))


def cumulative_carrier_totals_query(spark, data_dir):
    return cumulative_carrier_totals(_silver(spark, data_dir))


def delay_percentiles_query(spark, data_dir):
    return delay_percentiles(_silver(spark, data_dir))


def arrival_delay_histogram_query(spark, data_dir):
    return arrival_delay_histogram(_silver(spark, data_dir))


def empty_schedule_days_query(spark, data_dir):
    flights, airlines, airports = read_flight_inputs(spark, data_dir)
    return empty_schedule_days(build_silver(flights, airlines, airports), airlines)


def airport_monthly_performance_query(spark, data_dir):
    return airport_monthly_performance(_silver(spark, data_dir))


def taxi_time_medians_query(spark, data_dir):
    return taxi_time_medians(_silver(spark, data_dir))


def extreme_delay_outliers_query(spark, data_dir):
    return extreme_delay_outliers(_silver(spark, data_dir))


def daily_cancellation_anomalies_query(spark, data_dir):
    return daily_cancellation_anomalies(_silver(spark, data_dir))


def airport_peak_hours_query(spark, data_dir):
    return airport_peak_hours(_silver(spark, data_dir))


def carrier_market_share_query(spark, data_dir):
    return carrier_market_share(_silver(spark, data_dir))


def busiest_airports_query(spark, data_dir):
    return busiest_airports(_silver(spark, data_dir), airports_silver(read_input(spark, data_dir, "airports")))


def weather_day_impact_query(spark, data_dir):
    return weather_day_impact(_silver(spark, data_dir))


def hourly_departure_profile_query(spark, data_dir):
    return hourly_departure_profile(_silver(spark, data_dir))


def weekday_punctuality_query(spark, data_dir):
    return weekday_punctuality(_silver(spark, data_dir))


def top_delayed_routes_query(spark, data_dir):
    return top_delayed_routes(_silver(spark, data_dir))


def route_network_edges_query(spark, data_dir):
    return route_network_edges(_silver(spark, data_dir))


def undirected_route_stats_query(spark, data_dir):
    return undirected_route_stats(_silver(spark, data_dir))


def state_pair_flows_query(spark, data_dir):
    return state_pair_flows(_silver(spark, data_dir))


def route_competition_query(spark, data_dir):
    return route_competition(_silver(spark, data_dir))


def coordinate_distance_check_query(spark, data_dir):
    return coordinate_distance_check(
        read_input(spark, data_dir, "flights"), airports_silver(read_input(spark, data_dir, "airports"))
    )


def silver_reconciliation_query(spark, data_dir):
    return silver_reconciliation(*read_flight_inputs(spark, data_dir))



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the bronze tables, used by tests to check the reports.

_YM = "CAST(strftime(SCHEDULED_DEPARTURE_TS, '%Y%m') AS INTEGER)"
_DAY = "CAST(SCHEDULED_DEPARTURE_TS AS DATE)"
_NOT_CANCELLED = "coalesce(CANCELLED <> 1, TRUE)"

CARRIER_MONTHLY_SCORECARD_SQL = with_silver(f"""
, a AS (
  SELECT {_YM} AS YEAR_MONTH, AIRLINE, count(*) AS FLIGHTS, CAST(sum(CANCELLED) AS BIGINT) AS CANCELLED,
    CAST(sum(DIVERTED) AS BIGINT) AS DIVERTED, count(*) FILTER (WHERE ARRIVAL_DELAY <= 15) AS ON_TIME,
    {mean_sql('DEPARTURE_DELAY', 2)} AS AVG_DEPARTURE_DELAY_MIN, {mean_sql('ARRIVAL_DELAY', 2)} AS AVG_ARRIVAL_DELAY_MIN
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
)
SELECT YEAR_MONTH, AIRLINE, FLIGHTS, CANCELLED, DIVERTED, ON_TIME,
  {exact_round_sql('ON_TIME', 'FLIGHTS', 4)} AS ON_TIME_RATE, {exact_round_sql('CANCELLED', 'FLIGHTS', 4)} AS CANCELLATION_RATE,
  AVG_DEPARTURE_DELAY_MIN, AVG_ARRIVAL_DELAY_MIN FROM a
""")

_CARD = f"""
, card AS (
  SELECT {_YM} AS YEAR_MONTH, AIRLINE, count(*) AS FLIGHTS, count(*) FILTER (WHERE ARRIVAL_DELAY <= 15) AS ON_TIME
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL AND AIRLINE IS NOT NULL GROUP BY ALL
)"""

CARRIER_MONTHLY_RANK_SQL = with_silver(_CARD + f"""
, r AS (SELECT *, ON_TIME / FLIGHTS AS r FROM card)
SELECT YEAR_MONTH, AIRLINE, CAST(rank() OVER (PARTITION BY YEAR_MONTH ORDER BY r DESC) AS INTEGER) AS RANK,
  {exact_round_sql('ON_TIME', 'FLIGHTS', 4)} AS ON_TIME_RATE,
  round(max(r) OVER (PARTITION BY YEAR_MONTH) - r, 4) AS GAP_TO_LEADER, FLIGHTS
FROM r
""")

MONTH_OVER_MONTH_CHANGE_SQL = with_silver(_CARD + f"""
SELECT c.AIRLINE, c.YEAR_MONTH, {exact_round_sql('c.ON_TIME', 'c.FLIGHTS', 4)} AS RATE,
  {exact_round_sql('p.ON_TIME', 'p.FLIGHTS', 4)} AS PREVIOUS_RATE,
  round(c.ON_TIME / c.FLIGHTS - p.ON_TIME / p.FLIGHTS, 4) AS CHANGE
FROM card c LEFT JOIN card p ON p.AIRLINE = c.AIRLINE
  AND p.YEAR_MONTH = CASE WHEN c.YEAR_MONTH % 100 = 1 THEN c.YEAR_MONTH - 89 ELSE c.YEAR_MONTH - 1 END
""")

CANCELLATION_REASONS_PIVOT_SQL = with_silver(f"""
SELECT {_YM} AS YEAR_MONTH, AIRLINE,
  count(*) FILTER (WHERE CANCELLATION_REASON = 'A') AS REASON_A, count(*) FILTER (WHERE CANCELLATION_REASON = 'B') AS REASON_B,
  count(*) FILTER (WHERE CANCELLATION_REASON = 'C') AS REASON_C, count(*) FILTER (WHERE CANCELLATION_REASON = 'D') AS REASON_D,
  count(*) FILTER (WHERE CANCELLATION_REASON IS NULL OR CANCELLATION_REASON NOT IN ('A', 'B', 'C', 'D')) AS REASON_OTHER,
  count(*) AS TOTAL
FROM flights_silver WHERE CANCELLED = 1 AND SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
""")

_CAUSES = [("AIR_SYSTEM_DELAY", "AIR_SYSTEM"), ("SECURITY_DELAY", "SECURITY"), ("AIRLINE_DELAY", "AIRLINE"),
           ("LATE_AIRCRAFT_DELAY", "LATE_AIRCRAFT"), ("WEATHER_DELAY", "WEATHER")]
_CAUSE_UNION = " UNION ALL ".join(
    f"SELECT *, '{name}' AS CAUSE, {col} AS V FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL"
    for col, name in _CAUSES
)

DELAY_CAUSE_MINUTES_SQL = with_silver(f"""
, l AS ({_CAUSE_UNION})
, g AS (
  SELECT {_YM} AS YEAR_MONTH, AIRLINE, CAUSE, CAST(coalesce(sum(V), 0) AS BIGINT) AS MINUTES,
    count(*) FILTER (WHERE V > 0) AS FLIGHTS FROM l GROUP BY ALL
)
SELECT *, {exact_round_sql('MINUTES', 'sum(MINUTES) OVER (PARTITION BY YEAR_MONTH, AIRLINE)', 4)} AS SHARE FROM g
""")

DELAY_CAUSE_BY_AIRPORT_DAY_SQL = with_silver(f"""
, l AS ({_CAUSE_UNION})
SELECT {_DAY} AS FLIGHT_DATE, ORIGIN_AIRPORT, CAUSE, CAST(sum(V) AS BIGINT) AS MINUTES, count(*) AS FLIGHTS
FROM l WHERE V > 0 GROUP BY ALL
""")

ROLLING_7DAY_ON_TIME_SQL = with_silver(f"""
, d AS (
  SELECT AIRLINE, {_DAY} AS FLIGHT_DATE, count(*) AS fl, count(*) FILTER (WHERE ARRIVAL_DELAY <= 15) AS ot
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL AND AIRLINE IS NOT NULL GROUP BY ALL
), w AS (
  SELECT a.AIRLINE, a.FLIGHT_DATE, CAST(sum(b.fl) AS BIGINT) AS FLIGHTS_7D, CAST(sum(b.ot) AS BIGINT) AS ON_TIME_7D
  FROM d a JOIN d b ON a.AIRLINE = b.AIRLINE AND b.FLIGHT_DATE BETWEEN a.FLIGHT_DATE - 6 AND a.FLIGHT_DATE
  GROUP BY ALL
)
SELECT *, {exact_round_sql('ON_TIME_7D', 'FLIGHTS_7D', 4)} AS RATE_7D FROM w
""")

CUMULATIVE_CARRIER_TOTALS_SQL = with_silver(f"""
, d AS (
  SELECT AIRLINE, {_DAY} AS FLIGHT_DATE, count(*) AS fl, coalesce(sum(CANCELLED), 0) AS cx,
    coalesce(sum(DISTANCE), 0) AS mi
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL AND AIRLINE IS NOT NULL GROUP BY ALL
)
SELECT AIRLINE, FLIGHT_DATE,
  CAST(sum(fl) OVER w AS BIGINT) AS FLIGHTS_YTD, CAST(sum(cx) OVER w AS BIGINT) AS CANCELLED_YTD,
  CAST(sum(mi) OVER w AS BIGINT) AS MILES_YTD
FROM d WINDOW w AS (PARTITION BY AIRLINE, year(FLIGHT_DATE) ORDER BY FLIGHT_DATE
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""")

DELAY_PERCENTILES_SQL = with_silver(f"""
, v AS (
  SELECT {_YM} AS YEAR_MONTH, AIRLINE, ARRIVAL_DELAY AS d,
    row_number() OVER (PARTITION BY {_YM}, AIRLINE ORDER BY ARRIVAL_DELAY) AS pos,
    count(*) OVER (PARTITION BY {_YM}, AIRLINE) AS n
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL
)
SELECT YEAR_MONTH, AIRLINE, any_value(n) AS N,
  max(d) FILTER (WHERE pos = (50 * n + 99) // 100) AS P50,
  max(d) FILTER (WHERE pos = (90 * n + 99) // 100) AS P90,
  max(d) FILTER (WHERE pos = (99 * n + 99) // 100) AS P99,
  max(d) AS MAX_DELAY
FROM v GROUP BY ALL
""")

ARRIVAL_DELAY_HISTOGRAM_SQL = with_silver("""
SELECT AIRLINE, CAST(CASE WHEN ARRIVAL_DELAY < -60 THEN -75 WHEN ARRIVAL_DELAY >= 180 THEN 180
  ELSE 15 * floor(ARRIVAL_DELAY / 15) END AS INTEGER) AS BIN_START, count(*) AS FLIGHTS
FROM flights_silver WHERE ARRIVAL_DELAY IS NOT NULL GROUP BY ALL
""")

EMPTY_SCHEDULE_DAYS_SQL = with_silver(f"""
, days AS (
  SELECT unnest(generate_series(min({_DAY}), max({_DAY}), INTERVAL 1 DAY))::DATE AS FULL_DATE
  FROM flights_silver
), carriers AS (SELECT DISTINCT IATA_CODE AS AIRLINE FROM airlines WHERE IATA_CODE IS NOT NULL)
SELECT c.AIRLINE, d.FULL_DATE FROM carriers c, days d
WHERE d.FULL_DATE IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM flights_silver f WHERE f.AIRLINE = c.AIRLINE AND CAST(f.SCHEDULED_DEPARTURE_TS AS DATE) = d.FULL_DATE)
""")

AIRPORT_MONTHLY_PERFORMANCE_SQL = with_silver(f"""
, r AS (
  SELECT {_YM} AS YEAR_MONTH, ORIGIN_AIRPORT AS AIRPORT, 'departure' AS ROLE, DEPARTURE_DELAY AS dl, TAXI_OUT AS tx
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL
  UNION ALL
  SELECT {_YM}, DESTINATION_AIRPORT, 'arrival', ARRIVAL_DELAY, TAXI_IN
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL
)
SELECT YEAR_MONTH, AIRPORT, ROLE, count(*) AS FLIGHTS, count(*) FILTER (WHERE dl <= 15) AS ON_TIME,
  {mean_sql('dl', 2)} AS AVG_DELAY_MIN, {mean_sql('tx', 2)} AS AVG_TAXI_MIN
FROM r GROUP BY ALL
""")

TAXI_TIME_MEDIANS_SQL = with_silver(f"""
, r AS (
  SELECT ORIGIN_AIRPORT AS AIRPORT, 'out' AS ROLE, TAXI_OUT AS t FROM flights_silver WHERE {_NOT_CANCELLED}
  UNION ALL
  SELECT DESTINATION_AIRPORT, 'in', TAXI_IN FROM flights_silver WHERE {_NOT_CANCELLED}
), v AS (
  SELECT AIRPORT, ROLE, t, row_number() OVER (PARTITION BY AIRPORT, ROLE ORDER BY t) AS pos,
    count(*) OVER (PARTITION BY AIRPORT, ROLE) AS n
  FROM r WHERE t IS NOT NULL
), m AS (
  SELECT AIRPORT, ROLE, any_value(n) AS n, max(t) FILTER (WHERE pos = (n + 1) // 2) AS med FROM v GROUP BY ALL
), codes AS (SELECT DISTINCT AIRPORT FROM r)
SELECT c.AIRPORT, coalesce(o.n, 0) AS OUT_N, CAST(o.med AS INTEGER) AS TAXI_OUT_MEDIAN,
  coalesce(i.n, 0) AS IN_N, CAST(i.med AS INTEGER) AS TAXI_IN_MEDIAN
FROM codes c LEFT JOIN m o ON o.AIRPORT = c.AIRPORT AND o.ROLE = 'out'
  LEFT JOIN m i ON i.AIRPORT = c.AIRPORT AND i.ROLE = 'in'
""")

EXTREME_DELAY_OUTLIERS_SQL = with_silver(f"""
, b AS (SELECT *, {_YM} AS YEAR_MONTH FROM flights_silver
        WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL),
s AS (SELECT ORIGIN_AIRPORT, YEAR_MONTH, count(*) AS n, avg(ARRIVAL_DELAY) AS MEAN, stddev_samp(ARRIVAL_DELAY) AS STD
      FROM b GROUP BY ALL)
SELECT b.ORIGIN_AIRPORT, b.YEAR_MONTH, b.AIRLINE, b.FLIGHT_NUMBER, b.SCHEDULED_DEPARTURE_TS, b.ARRIVAL_DELAY,
  s.MEAN, s.STD, (b.ARRIVAL_DELAY - s.MEAN) / s.STD AS Z
FROM b JOIN s USING (ORIGIN_AIRPORT, YEAR_MONTH)
WHERE s.n >= 2 AND s.STD > 0 AND b.ARRIVAL_DELAY > s.MEAN + 3 * s.STD
""")

DAILY_CANCELLATION_ANOMALIES_SQL = with_silver(f"""
, d AS (
  SELECT ORIGIN_AIRPORT, {_DAY} AS FLIGHT_DATE, count(*) AS FLIGHTS, CAST(coalesce(sum(CANCELLED), 0) AS BIGINT) AS CANCELLED
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
), p AS (
  SELECT a.*, (SELECT coalesce(sum(b.CANCELLED), 0) FROM d b WHERE b.ORIGIN_AIRPORT = a.ORIGIN_AIRPORT
    AND b.FLIGHT_DATE BETWEEN a.FLIGHT_DATE - 28 AND a.FLIGHT_DATE - 1) AS prior
  FROM d a
)
SELECT ORIGIN_AIRPORT, FLIGHT_DATE, FLIGHTS, CANCELLED, {exact_round_sql('prior', '28', 4)} AS BASELINE
FROM p WHERE CANCELLED >= 5 AND CANCELLED * 28 > prior * 3
""")

AIRPORT_PEAK_HOURS_SQL = with_silver("""
, h AS (
  SELECT ORIGIN_AIRPORT, CAST(hour(SCHEDULED_DEPARTURE_TS) AS INTEGER) AS HOUR, count(*) AS DEPARTURES
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ORIGIN_AIRPORT ORDER BY DEPARTURES DESC, HOUR) AS INTEGER) AS PEAK_RANK,
    sum(DEPARTURES) OVER (PARTITION BY ORIGIN_AIRPORT) AS total FROM h
)
SELECT ORIGIN_AIRPORT, PEAK_RANK, HOUR, DEPARTURES, """ + exact_round_sql("DEPARTURES", "total", 4) + """ AS SHARE
FROM r WHERE PEAK_RANK <= 3
""")

CARRIER_MARKET_SHARE_SQL = with_silver("""
, c AS (SELECT ORIGIN_AIRPORT, AIRLINE, count(*) AS DEPARTURES FROM flights_silver WHERE AIRLINE IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(DEPARTURES) OVER (PARTITION BY ORIGIN_AIRPORT) AS total,
        sum(DEPARTURES * DEPARTURES) OVER (PARTITION BY ORIGIN_AIRPORT) AS sq FROM c)
SELECT ORIGIN_AIRPORT, AIRLINE, DEPARTURES, """ + exact_round_sql("DEPARTURES", "total", 4) + """ AS SHARE,
  round(sq * 10000.0 / (total * total), 2) AS HHI FROM t
""")

BUSIEST_AIRPORTS_SQL = with_silver(f"""
, m AS (
  SELECT AIRPORT, CAST(sum(dep) AS BIGINT) AS DEPARTURES, CAST(sum(1 - dep) AS BIGINT) AS ARRIVALS, count(*) AS MOVEMENTS
  FROM (SELECT ORIGIN_AIRPORT AS AIRPORT, 1 AS dep FROM flights_silver
        UNION ALL SELECT DESTINATION_AIRPORT, 0 FROM flights_silver) GROUP BY ALL
), ap AS ({AIRPORTS_SILVER_SQL}),
c AS (SELECT IATA_CODE, any_value(CITY) AS CITY FROM ap GROUP BY ALL HAVING count(*) = 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY MOVEMENTS DESC, AIRPORT) AS INTEGER) AS RANK, * FROM m)
SELECT r.RANK, r.AIRPORT, c.CITY, r.DEPARTURES, r.ARRIVALS, r.MOVEMENTS
FROM r LEFT JOIN c ON c.IATA_CODE = r.AIRPORT WHERE r.RANK <= 20
""")

WEATHER_DAY_IMPACT_SQL = with_silver(f"""
, d AS (
  SELECT {_DAY} AS FLIGHT_DATE, count(*) AS FLIGHTS,
    count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_REASON = 'B') AS WEATHER_CANCELLED,
    count(DISTINCT ORIGIN_AIRPORT) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_REASON = 'B') AS AFFECTED_AIRPORTS
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
), o AS (SELECT WEATHER_CANCELLED AS w, row_number() OVER (ORDER BY WEATHER_CANCELLED) AS pos, count(*) OVER () AS n FROM d),
m AS (SELECT CAST(max(w) AS BIGINT) AS MEDIAN_DAY FROM o WHERE pos = (n + 1) // 2)
SELECT d.*, m.MEDIAN_DAY, d.WEATHER_CANCELLED > 3 * m.MEDIAN_DAY AND d.WEATHER_CANCELLED > 0 AS SEVERE FROM d, m
""")

HOURLY_DEPARTURE_PROFILE_SQL = with_silver(f"""
SELECT CAST(isodow(SCHEDULED_DEPARTURE_TS) AS INTEGER) AS WEEKDAY, CAST(hour(SCHEDULED_DEPARTURE_TS) AS INTEGER) AS HOUR,
  count(*) AS FLIGHTS, count(*) FILTER (WHERE DEPARTURE_DELAY <= 15) AS DEPARTED_ON_TIME,
  {mean_sql('DEPARTURE_DELAY', 2)} AS AVG_DEPARTURE_DELAY_MIN
FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
""")

WEEKDAY_PUNCTUALITY_SQL = with_silver(f"""
, d AS (
  SELECT CAST(strftime(SCHEDULED_DEPARTURE_TS, '%Y%m%d') AS INTEGER) AS DATE_KEY, {_DAY} AS day, count(*) AS fl,
    count(*) FILTER (WHERE ARRIVAL_DELAY <= 15) AS ot, sum(CANCELLED) AS cx
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL GROUP BY ALL
), a AS (
  SELECT strftime(day, '%A') AS DAY_NAME, CAST(dayofweek(day) + 1 AS INTEGER) AS DAY_OF_WEEK, count(DISTINCT DATE_KEY) AS DAYS,
    CAST(sum(fl) AS BIGINT) AS FLIGHTS, CAST(sum(ot) AS BIGINT) AS ON_TIME, CAST(sum(cx) AS BIGINT) AS CANCELLED
  FROM d GROUP BY ALL
)
SELECT *, {exact_round_sql('ON_TIME', 'FLIGHTS', 4)} AS ON_TIME_RATE FROM a
""")

TOP_DELAYED_ROUTES_SQL = with_silver(f"""
, g AS (
  SELECT {_YM} AS YEAR_MONTH, ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS FLIGHTS, sum(ARRIVAL_DELAY) AS s
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL GROUP BY ALL HAVING count(*) >= 30
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY YEAR_MONTH ORDER BY s / FLIGHTS DESC, ORIGIN_AIRPORT, DESTINATION_AIRPORT)
    AS INTEGER) AS RANK FROM g
)
SELECT YEAR_MONTH, RANK, ORIGIN_AIRPORT, DESTINATION_AIRPORT, FLIGHTS, {exact_round_sql('s', 'FLIGHTS', 2)} AS AVG_ARRIVAL_DELAY_MIN
FROM r WHERE RANK <= 10
""")

ROUTE_NETWORK_EDGES_SQL = with_silver(f"""
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS FLIGHTS, count(DISTINCT AIRLINE) AS CARRIERS,
  min(DISTANCE) AS MIN_DISTANCE, min({_DAY}) AS FIRST_DATE, max({_DAY}) AS LAST_DATE
FROM flights_silver WHERE {_NOT_CANCELLED} GROUP BY ALL
""")

UNDIRECTED_ROUTE_STATS_SQL = with_silver(f"""
, p AS (SELECT least(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS AIRPORT_A, greatest(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS AIRPORT_B,
          ORIGIN_AIRPORT, ARRIVAL_DELAY FROM flights_silver)
SELECT AIRPORT_A, AIRPORT_B, count(*) AS FLIGHTS, count(*) FILTER (WHERE ORIGIN_AIRPORT = AIRPORT_A) AS A_TO_B,
  count(*) FILTER (WHERE ORIGIN_AIRPORT <> AIRPORT_A) AS B_TO_A, {mean_sql('ARRIVAL_DELAY', 2)} AS AVG_ARRIVAL_DELAY_MIN
FROM p GROUP BY ALL
""")

STATE_PAIR_FLOWS_SQL = with_silver("""
SELECT ORIGIN_STATE, DESTINATION_STATE, count(*) AS FLIGHTS, CAST(sum(DISTANCE) AS BIGINT) AS TOTAL_MILES,
  CAST(sum(CANCELLED) AS BIGINT) AS CANCELLED
FROM flights_silver GROUP BY ALL
""")

ROUTE_COMPETITION_SQL = with_silver(f"""
, g AS (
  SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, AIRLINE, count(*) AS FLIGHTS, sum(ARRIVAL_DELAY) AS s
  FROM flights_silver WHERE AIRLINE IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY ORIGIN_AIRPORT, DESTINATION_AIRPORT ORDER BY s / FLIGHTS) AS INTEGER) AS ROUTE_RANK,
    count(*) OVER (PARTITION BY ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS CARRIERS FROM g
)
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, AIRLINE, FLIGHTS, {exact_round_sql('s', 'FLIGHTS', 2)} AS AVG_ARRIVAL_DELAY_MIN,
  ROUTE_RANK, CARRIERS FROM r WHERE CARRIERS >= 2
""")

COORDINATE_DISTANCE_CHECK_SQL = f"""
WITH ap AS ({AIRPORTS_SILVER_SQL}),
loc AS (SELECT IATA_CODE, any_value(LATITUDE) AS lat, any_value(LONGITUDE) AS lon FROM ap GROUP BY ALL
        HAVING count(*) = 1 AND any_value(LATITUDE) IS NOT NULL AND any_value(LONGITUDE) IS NOT NULL),
dc AS (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, DISTANCE, count(*) AS n FROM flights WHERE DISTANCE IS NOT NULL GROUP BY ALL),
rec AS (SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, arg_min(DISTANCE, (-n, DISTANCE)) AS RECORDED_MILES FROM dc GROUP BY ALL),
g AS (
  SELECT r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT, r.RECORDED_MILES,
    2 * 3958.8 * asin(sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
      + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))) AS GREAT_CIRCLE_MILES
  FROM rec r JOIN loc o ON o.IATA_CODE = r.ORIGIN_AIRPORT JOIN loc d ON d.IATA_CODE = r.DESTINATION_AIRPORT
), q AS (SELECT *, CASE WHEN GREAT_CIRCLE_MILES <> 0 THEN RECORDED_MILES / GREAT_CIRCLE_MILES END AS RATIO FROM g)
SELECT *, RATIO IS NULL OR RATIO < 0.9 OR RATIO > 1.1 AS SUSPECT FROM q
"""

SILVER_RECONCILIATION_SQL = with_silver("""
, i AS (
  SELECT count(*) AS input,
    count(*) FILTER (WHERE ORIGIN_AIRPORT IS NULL OR DESTINATION_AIRPORT IS NULL) AS null_code,
    count(*) FILTER (WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
      AND NOT (length(ORIGIN_AIRPORT) = 3 AND length(DESTINATION_AIRPORT) = 3)) AS bad_length,
    count(*) FILTER (WHERE length(ORIGIN_AIRPORT) = 3 AND length(DESTINATION_AIRPORT) = 3) AS kept
  FROM flights
), o AS (
  SELECT count(*) AS output, count(*) FILTER (WHERE SCHEDULED_DEPARTURE_TS IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE AIRLINE_NAME IS NULL) AS no_airline_name FROM flights_silver
)
SELECT 'input' AS STAGE, input AS ROWS FROM i UNION ALL SELECT 'null_code', null_code FROM i
UNION ALL SELECT 'bad_length', bad_length FROM i UNION ALL SELECT 'kept', kept FROM i
UNION ALL SELECT 'added_by_joins', output - kept FROM i, o UNION ALL SELECT 'output', output FROM o
UNION ALL SELECT 'null_timestamp', null_timestamp FROM o UNION ALL SELECT 'no_airline_name', no_airline_name FROM o
""")

PUNCTUALITY_CUBE_SQL = with_silver(f"""
, base AS (
  SELECT CAST(strftime(SCHEDULED_DEPARTURE_TS, '%Y%m') AS INTEGER) AS YEAR_MONTH, AIRLINE, ORIGIN_STATE,
    CASE WHEN DISTANCE <= 800 THEN 'Corta (<= 800 mi)' WHEN DISTANCE <= 2500 THEN 'Media (801 - 2500 mi)'
      ELSE 'Larga (> 2500 mi)' END AS TIPO_RUTA, CANCELLED, ARRIVAL_DELAY, TAIL_NUMBER
  FROM flights_silver WHERE SCHEDULED_DEPARTURE_TS IS NOT NULL
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN GROUPING(YEAR_MONTH) = 0 THEN 'YEAR_MONTH' END,
    CASE WHEN GROUPING(AIRLINE) = 0 THEN 'AIRLINE' END, CASE WHEN GROUPING(ORIGIN_STATE) = 0 THEN 'ORIGIN_STATE' END,
    CASE WHEN GROUPING(TIPO_RUTA) = 0 THEN 'TIPO_RUTA' END), ''), 'TOTAL') AS LEVEL,
  YEAR_MONTH, AIRLINE, ORIGIN_STATE, TIPO_RUTA, count(*) AS FLIGHTS, count(*) FILTER (CANCELLED = 1) AS CANCELLED,
  count(*) FILTER (ARRIVAL_DELAY <= 15) AS ON_TIME,
  {exact_round_sql('count(*) FILTER (ARRIVAL_DELAY <= 15)', 'count(*)', 4)} AS ON_TIME_RATE,
  count(DISTINCT TAIL_NUMBER) AS AIRCRAFT
FROM base GROUP BY CUBE (YEAR_MONTH, AIRLINE, ORIGIN_STATE, TIPO_RUTA) HAVING count(*) > 0
""")
