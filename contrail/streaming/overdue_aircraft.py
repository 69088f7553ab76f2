"""Alerts for aircraft that have not departed for a while, kept right as flights files land.

Every file may bring older flights or correct known ones, so an alert is never final: a late file
can show that the aircraft flew after all, and then the alert is withdrawn. Each micro-batch works
on the days that its files touch and on those within the alert's reach around them:

1. ``versions``, by day: the newest landed version of every flight;
2. ``departures``, by day: one row per aircraft and minute at which it departs;
3. ``pauses``, by day: the departures that a long pause follows or precedes. These are few, and they
   alone decide which alerts stand;
4. ``notices``, by batch: alerts raised, changed or withdrawn by the batch. The alerts that stand are
   the last notices of each.

All steps replace their own output, so a batch that is repeated after a stop gives the same notices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from contrail.functions.temporal import date_from_parts, timestamp_from_parts
from contrail.operators.rotations import not_flag
from contrail.plans.incremental import ORDER_COLUMNS, ORDER_FIELDS, newest_versions, of_parts, path_exists, rewrite_partitions, stored_rows
from contrail.plans.landing import NATURAL_KEY
from contrail.sources.landing import numbered_lines, parse_flights
from contrail.streaming.landing_stream import landed_file_stream, landing_parent

DAY = StructField("_day", DateType())
TAIL = StructField("TAIL_NUMBER", StringType())
DEPARTURE = [TAIL, StructField("DEPARTURE_TS", TimestampNTZType()), StructField("DESTINATION", StringType())]
PAUSE = [*DEPARTURE, StructField("PAUSE_FOLLOWS", BooleanType())]
VERSION = [
    *ORDER_FIELDS,
    *[StructField(c, StringType() if c in ("AIRLINE", "ORIGIN_AIRPORT") else IntegerType()) for c in NATURAL_KEY],
    TAIL,
    StructField("DESTINATION_AIRPORT", StringType()),
    StructField("SCHEDULED_DEPARTURE", IntegerType()),
    StructField("CANCELLED", IntegerType()),
]
ALERT_KEY = ["TAIL_NUMBER", "LAST_DEPARTURE_TS"]
ALERT = StructType([
    TAIL,
    StructField("LAST_DEPARTURE_TS", TimestampNTZType()),
    StructField("LAST_DESTINATION", StringType()),
    StructField("ALERT_TS", TimestampNTZType()),
    StructField("NEXT_DEPARTURE_TS", TimestampNTZType()),
])
NOTICE = StructType([*ALERT.fields, StructField("STANDS", BooleanType()), StructField("batch", LongType())])


def departures_of(versions: DataFrame) -> DataFrame:
    """One row per aircraft and scheduled departure of flights that were not cancelled, with the
    smallest destination if several share the time."""
    time = timestamp_from_parts("YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE")
    flown = versions.where(not_flag("CANCELLED") & F.col("TAIL_NUMBER").isNotNull()).withColumn("DEPARTURE_TS", time)
    flown = flown.where(F.col("DEPARTURE_TS").isNotNull())
    return flown.groupBy("TAIL_NUMBER", "DEPARTURE_TS").agg(F.min("DESTINATION_AIRPORT").alias("DESTINATION"))


def pauses_of(departures: DataFrame, hours: int) -> DataFrame:
    """Departures with none of the same aircraft in the ``hours`` after them (``PAUSE_FOLLOWS``) or
    before them. An aircraft has at most one row a minute here, however many flights share its number."""
    in_order = Window.partitionBy("TAIL_NUMBER").orderBy("DEPARTURE_TS")
    limit = F.make_dt_interval(hours=F.lit(hours))
    time = F.col("DEPARTURE_TS")
    follows = ~F.coalesce(F.lead(time).over(in_order) <= time + limit, F.lit(False))
    preceded = ~F.coalesce(F.lag(time).over(in_order) >= time - limit, F.lit(False))
    marked = departures.withColumns({"PAUSE_FOLLOWS": follows, "_preceded": preceded})
    return marked.where(F.col("PAUSE_FOLLOWS") | F.col("_preceded")).drop("_preceded")


def alerts_of(pauses: DataFrame, hours: int) -> DataFrame:
    """The alerts that ``pauses`` give. The latest departure of all serves as the clock: an aircraft
    that has not come back is overdue once another departs more than ``hours`` later."""
    in_order = Window.partitionBy("TAIL_NUMBER").orderBy("DEPARTURE_TS")
    due = F.col("DEPARTURE_TS") + F.make_dt_interval(hours=F.lit(hours))
    rows = pauses.select(
        "TAIL_NUMBER", F.col("DEPARTURE_TS").alias("LAST_DEPARTURE_TS"), F.col("DESTINATION").alias("LAST_DESTINATION"),
        due.alias("ALERT_TS"), F.lead("DEPARTURE_TS").over(in_order).alias("NEXT_DEPARTURE_TS"), "PAUSE_FOLLOWS",
    )
    clock = pauses.agg(F.max("DEPARTURE_TS")).scalar()
    overdue = F.col("NEXT_DEPARTURE_TS").isNotNull() | (F.col("ALERT_TS") < clock)
    return rows.where(F.col("PAUSE_FOLLOWS") & overdue).select(*ALERT.fieldNames())


def overdue_aircraft(flights: DataFrame, hours: int = 48) -> DataFrame:
    """The alerts that stand once all of ``flights``, the newest version of each, are known."""
    return alerts_of(pauses_of(departures_of(flights), hours), hours)


@dataclass(frozen=True)
class OverdueAircraftAlerts:
    """Keeps the alerts stored under ``root``; one call is the ``foreachBatch`` body of the stream."""

    root: str
    parent: str
    hours: int = 48

    def __call__(self, located: DataFrame, batch_id: int) -> None:
        self.load(numbered_lines(located, self.parent), batch_id)

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Takes in the landed ``lines`` of one batch and notes how the alerts change."""
        spark = lines.sparkSession
        rows = parse_flights(lines, keep=tuple(ORDER_COLUMNS)).dropna(subset=NATURAL_KEY)
        rows = rows.select(*[f.name for f in VERSION], date_from_parts("YEAR", "MONTH", "DAY").alias("_day"))
        # A flight keeps its date in all versions; without a valid one it never counts as a departure.
        rows.where(F.col("_day").isNotNull()).write.mode("overwrite").parquet(f"{self.root}/landed/batch={batch_id}")
        new = spark.read.parquet(f"{self.root}/landed/batch={batch_id}")
        days = new.select("_day").distinct()

        known = of_parts(self._stored(spark, "versions", VERSION), days)
        rewrite_partitions(newest_versions(known.unionByName(new)), days, f"{self.root}/versions")
        versions = of_parts(self._stored(spark, "versions", VERSION), days)
        departures = departures_of(versions).withColumn("_day", F.to_date("DEPARTURE_TS"))
        rewrite_partitions(departures, days, f"{self.root}/departures")

        reach = math.ceil(self.hours / 24)
        changed = self._around(days, reach)
        nearby = of_parts(self._stored(spark, "departures", DEPARTURE), self._around(changed, reach))
        rewrite_partitions(of_parts(pauses_of(nearby, self.hours), changed), changed, f"{self.root}/pauses")
        self._note_changes(spark, batch_id)

    def _stored(self, spark: SparkSession, table: str, fields: list[StructField]) -> DataFrame:
        return stored_rows(spark, f"{self.root}/{table}", fields, DAY)

    @staticmethod
    def _around(days: DataFrame, reach: int) -> DataFrame:
        span = F.sequence(F.date_sub("_day", reach), F.date_add("_day", reach))
        return days.select(F.explode(span).alias("_day")).distinct()

    def _note_changes(self, spark: SparkSession, batch_id: int) -> None:
        before = _last_notices(alert_notices(spark, self.root).where(F.col("batch") < batch_id)).withColumn("_old", F.struct(*ALERT.fieldNames()))
        now = alerts_of(self._stored(spark, "pauses", PAUSE), self.hours).withColumn("_new", F.struct(*ALERT.fieldNames()))
        both = before.select(*ALERT_KEY, "_old").join(now.select(*ALERT_KEY, "_new"), ALERT_KEY, "full")
        changed = both.where(~F.col("_old").eqNullSafe(F.col("_new")))
        notices = changed.select(F.coalesce("_new", "_old").alias("_alert"), F.col("_new").isNotNull().alias("STANDS"))
        notices.select("_alert.*", "STANDS").write.mode("overwrite").parquet(f"{self.root}/notices/batch={batch_id}")


def alert_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised or changed (``STANDS``) or withdrawn, with the batch that did it."""
    if not path_exists(spark, f"{root}/notices"):
        return spark.createDataFrame([], NOTICE)
    return spark.read.schema(NOTICE).parquet(f"{root}/notices")


def _last_notices(notices: DataFrame) -> DataFrame:
    last = notices.groupBy(*ALERT_KEY).agg(F.max_by(F.struct(*ALERT.fieldNames(), "STANDS"), "batch").alias("_last"))
    return last.select("_last.*").where("STANDS").drop("STANDS")


def standing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand after the last batch."""
    return _last_notices(alert_notices(spark, root))


def run_overdue_aircraft_stream(
    spark: SparkSession, flights_dir: str, root: str, hours: int = 48, max_files_per_trigger: int = 100, available_now: bool = True
) -> StreamingQuery:
    """Starts the alerts over the landing folder ``flights_dir``, or resumes them where they stopped.

    With ``available_now`` the stream takes in the files present and ends; otherwise it waits for more.
    """
    keeper = OverdueAircraftAlerts(root, landing_parent(flights_dir), hours)
    writer = landed_file_stream(spark, flights_dir, max_files_per_trigger).writeStream.foreachBatch(keeper)
    writer = writer.option("checkpointLocation", f"{root}/_progress")
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()
