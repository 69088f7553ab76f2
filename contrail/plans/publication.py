"""Publishing the daily report: months are checked first, and past states stay readable."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.gold import REPORT_KEYS, add_totals, daily_summary, daily_totals, report_of_totals
from contrail.plans.incremental import ORDER_COLUMNS, newest_versions, silver_keeping
from contrail.plans.landing import NATURAL_KEY
from contrail.plans.silver import airports_silver, build_silver, cleaned_flights
from contrail.session import scratch_path
from contrail.sources.landing import parse_flights
from contrail.sources.tables import read_flight_inputs, read_input

TS = "SCHEDULED_DEPARTURE_TS"
MONTH_STARTS = [dt.datetime(2015 + m // 12, m % 12 + 1, 1) for m in range(1, 18)]


def month_losses(flights: DataFrame, max_lost_percent: int = 2) -> DataFrame:
    """Flights of every month, how many reach the daily report with a date, and whether few enough are lost."""
    months = ["YEAR", "MONTH"]
    every = flights.groupBy(*months).agg(F.count(F.lit(1)).alias("FLIGHTS"))
    dated = cleaned_flights(flights.withColumns({"_year": F.col("YEAR"), "_month": F.col("MONTH")})).where(F.col(TS).isNotNull())
    kept = dated.groupBy("_year", "_month").agg(F.count(F.lit(1)).alias("KEPT"))
    same = F.col("YEAR").eqNullSafe(F.col("_year")) & F.col("MONTH").eqNullSafe(F.col("_month"))
    count = F.coalesce("KEPT", F.lit(0))
    few_lost = 100 * (F.col("FLIGHTS") - count) <= max_lost_percent * F.col("FLIGHTS")
    return every.join(kept, same, "left").select(*months, "FLIGHTS", count.alias("KEPT"), few_lost.alias("PUBLISHED"))


def publish_sound_months(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame, target: str, max_lost_percent: int = 2
) -> DataFrame:
    """Writes the daily report of the months that pass ``month_losses`` to ``target/daily_summary``
    and returns the checks with the number of report rows of each month.

    The checks are stored in ``target/checks`` before anything is published. A month held back
    holds back no other, and rows without a date are never published.
    """
    spark = flights.sparkSession
    month_losses(flights, max_lost_percent).write.mode("overwrite").parquet(f"{target}/checks")
    checks = spark.read.parquet(f"{target}/checks")
    sound = checks.where("PUBLISHED").select("YEAR", "MONTH")
    of_month = (F.year("SCHEDULED_DATE") == F.col("YEAR")) & (F.month("SCHEDULED_DATE") == F.col("MONTH"))
    report = daily_summary(build_silver(flights, airlines, airports))
    report.join(sound, of_month, "left_semi").write.mode("overwrite").parquet(f"{target}/daily_summary")
    published = spark.read.parquet(f"{target}/daily_summary")
    rows = published.groupBy(F.year("SCHEDULED_DATE").alias("YEAR"), F.month("SCHEDULED_DATE").alias("MONTH"))
    counted = checks.join(rows.agg(F.count(F.lit(1)).alias("REPORT_ROWS")), ["YEAR", "MONTH"], "left")
    return counted.withColumn("REPORT_ROWS", F.coalesce("REPORT_ROWS", F.lit(0)))


def report_history(lines: DataFrame, airlines: DataFrame, airports: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The whole daily report as it stood at each of ``moments`` (``AS_OF``), from the files landed before it.

    A version of a flight counts from the first moment after it landed until the first after its
    successor did. It is added to the totals of its group at the one and taken off at the other,
    so that flights are read once, however many moments are asked for.
    """
    times = F.array(*[F.lit(m.isoformat(" ")).cast("timestamp_ntz") for m in sorted(set(moments))])
    flights = parse_flights(lines, keep=tuple(ORDER_COLUMNS)).dropna(subset=NATURAL_KEY)
    # Place of the first moment after the landing; of the versions between two moments only the last is ever seen.
    place = F.size(F.filter(times, lambda t: t <= F.col("landed_at")))
    seen = newest_versions(flights.withColumn("_at", place).where(F.col("_at") < F.size(times)), "_at")
    seen = seen.withColumn("_until", F.lead("_at").over(Window.partitionBy(*NATURAL_KEY).orderBy("_at")))
    silver = silver_keeping(seen, airlines, airports_silver(airports), "_at", "_until")
    steps = F.array(F.struct(F.col("_at"), F.lit(1).alias("_sign")), F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_sign")))
    changes = silver.withColumn("_step", F.explode(steps)).drop("_at", "_until").select("*", "_step.*").where(F.col("_at").isNotNull())
    totals = daily_totals(changes, "_at", "_sign")
    sums = [c for c in totals.columns if c not in (*REPORT_KEYS, "_at", "_sign")]
    signed = totals.select(*REPORT_KEYS, "_at", *[(F.coalesce(c, F.lit(0)) * F.col("_sign")).alias(c) for c in sums])
    group = Window.partitionBy(*REPORT_KEYS).orderBy("_at")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.coalesce(F.lead("_at").over(group), F.size(times))
    states = add_totals(signed, [*REPORT_KEYS, "_at"]).select(
        *REPORT_KEYS, *[F.sum(c).over(so_far).alias(c) for c in sums], F.slice(times, F.col("_at") + 1, last - F.col("_at")).alias("_times")
    )
    states = states.where(F.col("TOTAL_FLIGHTS") > 0).withColumn("AS_OF", F.explode("_times"))
    return report_of_totals(states, "AS_OF")


def store_report_history(
    lines: DataFrame, airlines: DataFrame, airports: DataFrame, target: str, moments: Sequence[dt.datetime] = MONTH_STARTS
) -> DataFrame:
    """Stores ``report_history`` under ``target`` by moment and returns all moments stored there.

    Only the given moments are written, so earlier ones stay as they are when later files are loaded.
    """
    history = report_history(lines, airlines, airports, moments)
    parts = history.withColumn("moment", F.date_format("AS_OF", "yyyyMMddHHmmss")).hint("rebalance", F.col("moment"))
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("moment").parquet(target)
    return lines.sparkSession.read.schema(history.schema).parquet(target).select(*history.columns)


def gated_report_publication_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_sound_months(*read_flight_inputs(spark, data_dir), scratch_path(spark, "published-months"))


def daily_report_as_of_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, airlines, airports = (read_input(spark, data_dir, n) for n in ("landing_lines", "airlines", "airports"))
    return store_report_history(lines, airlines, airports, scratch_path(spark, "report-history"))
