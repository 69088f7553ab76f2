"""Continuous ingest of landed flights files with reports kept current as files arrive.

A file-source stream picks up each new file under the flights folder once (the source's
checkpoint log remembers every path it has committed, so a restart resumes after the last
committed file and a re-sent file under a new name is a new file). Each micro-batch:

1. splits the new files into numbered lines and parses them as the batch ingest does;
2. writes its bronze rows and quarantined lines to a folder named by the batch id, with
   overwrite, so replaying a batch after a failure replaces its own output instead of
   duplicating it;
3. stores the sums and counts of its own rows by day and by hour, adds up those of all batches
   for the days it touches, and rewrites just these days of the reports (dynamic partition
   overwrite). Flights of earlier batches are not read again.

Late files are never dropped: a late file simply touches older days again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail import schemas
from contrail.functions.measures import rounded_ratio
from contrail.plans.gold import REPORT_KEYS, add_totals, daily_totals, report_of_totals
from contrail.plans.silver import airports_silver, flights_silver
from contrail.sources.landing import located_lines, numbered_lines, parse_flights, rejected_flight_lines

TS = "SCHEDULED_DEPARTURE_TS"


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one continuous ingest: outputs and the stream's progress record."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze_flights"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_summary"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_departures"


#: Longer than the span of all file times, so that no file is too late to load.
ANY_AGE = "100000d"


def landed_file_stream(spark: SparkSession, flights_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Lines of landed files as these appear below ``flights_dir`` (one folder level deep),
    oldest first. A file arrives whole in one batch, read in as many splits as its size asks for;
    ``numbered_lines`` numbers the lines of a batch."""
    text = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", ANY_AGE)
        .load(f"{flights_dir.rstrip('/')}/*/")
    )
    return located_lines(text)


def landing_parent(flights_dir: str) -> str:
    """The folder above ``raw``, to which names of landed files are relative."""
    return flights_dir.rstrip("/").rsplit("/", 2)[0]


def read_bronze(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """All bronze rows stored so far, in the declared columns."""
    return spark.read.schema(schemas.FLIGHTS).parquet(layout.bronze).select(*schemas.FLIGHTS.fieldNames())


HOUR_KEYS = ["ORIGIN_AIRPORT", "WINDOW_START"]


def hourly_totals(silver: DataFrame) -> DataFrame:
    """Sums and counts of departures per origin and scheduled hour; parts can be added up."""
    midnight = F.to_date(TS).cast("timestamp_ntz")
    hour = midnight + F.make_dt_interval(hours=F.hour(TS))  # no time zone takes part
    rows = silver.where(F.col(TS).isNotNull()).withColumn("WINDOW_START", hour)
    return rows.groupBy(*HOUR_KEYS).agg(
        F.count(F.lit(1)).alias("DEPARTURES"),
        F.sum("CANCELLED").cast("long").alias("CANCELLED"),
        F.sum("DEPARTURE_DELAY").cast("long").alias("DELAY_SUM"),
        F.count("DEPARTURE_DELAY").alias("DELAY_COUNT"),
    )


def hourly_departures(totals: DataFrame) -> DataFrame:
    """Departures, cancellations and mean departure delay of each origin and hour of ``hourly_totals``."""
    mean = rounded_ratio("DELAY_SUM", "DELAY_COUNT", 2).alias("AVG_DEPARTURE_DELAY_MIN")
    return add_totals(totals, HOUR_KEYS).select(*HOUR_KEYS, "DEPARTURES", "CANCELLED", mean)


def _rewrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


class LandedBatchProcessor:
    """The ``foreachBatch`` body of the continuous ingest."""

    def __init__(self, layout: StreamLayout, parent: str, airlines: DataFrame | None, airports: DataFrame | None,
                 daily: bool, hourly: bool):
        self.layout = layout
        self.parent = parent
        self.airlines = airlines
        self.airports = airports
        self.daily = daily
        self.hourly = hourly

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        lines = numbered_lines(files, self.parent).persist()  # files are read once for both outputs
        parse_flights(lines).write.mode("overwrite").parquet(f"{self.layout.bronze}/batch={batch_id}")
        rejected_flight_lines(lines).write.mode("overwrite").parquet(f"{self.layout.quarantine}/batch={batch_id}")
        lines.unpersist()
        if not (self.daily or self.hourly):
            return
        new_rows = flights_silver(
            spark.read.parquet(f"{self.layout.bronze}/batch={batch_id}"), self.airlines, airports_silver(self.airports)
        )
        if self.daily:
            totals = self._with_earlier(daily_totals(new_rows), f"{self.layout.daily}_totals", "DATE_KEY", batch_id)
            _rewrite_partitions(report_of_totals(add_totals(totals, REPORT_KEYS)), self.layout.daily, "DATE_KEY")
        if self.hourly:
            totals = hourly_totals(new_rows).withColumn("WINDOW_DATE", F.to_date("WINDOW_START"))
            totals = self._with_earlier(totals, f"{self.layout.hourly}_totals", "WINDOW_DATE", batch_id)
            report = hourly_departures(totals.drop("WINDOW_DATE")).withColumn("WINDOW_DATE", F.to_date("WINDOW_START"))
            _rewrite_partitions(report, self.layout.hourly, "WINDOW_DATE")

    @staticmethod
    def _with_earlier(new: DataFrame, path: str, day: str, batch_id: int) -> DataFrame:
        """Stores the batch's totals and returns those of all batches for the days in it."""
        new.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        spark, schema = new.sparkSession, new.schema
        touched = spark.read.schema(schema).parquet(f"{path}/batch={batch_id}").select(F.col(day).alias("_day")).distinct()
        stored = spark.read.schema(schema).parquet(path).drop("batch")
        return stored.join(F.broadcast(touched), F.col(day).eqNullSafe(F.col("_day")), "left_semi")


def run_landing_stream(
    spark: SparkSession,
    flights_dir: str,
    layout: StreamLayout,
    airlines: DataFrame | None = None,
    airports: DataFrame | None = None,
    daily: bool = False,
    hourly: bool = False,
    max_files_per_trigger: int = 100,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts (or resumes, from ``layout.checkpoint``) the continuous ingest.

    ``flights_dir`` is the ``raw/flights`` folder; file names are recorded relative to the
    folder above ``raw``. With ``available_now`` the stream processes every file present
    and stops, which suits scheduled runs; otherwise it keeps waiting for new files.
    """
    processor = LandedBatchProcessor(layout, landing_parent(flights_dir), airlines, airports, daily, hourly)
    writer = (
        landed_file_stream(spark, flights_dir, max_files_per_trigger)
        .writeStream.foreachBatch(processor)
        .option("checkpointLocation", layout.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_summary(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.parquet(layout.daily).select(*schemas.DAILY_SUMMARY.fieldNames())


def read_hourly_departures(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    return spark.read.parquet(layout.hourly).select(
        "ORIGIN_AIRPORT", "WINDOW_START", "DEPARTURES", "CANCELLED", "AVG_DEPARTURE_DELAY_MIN"
    )
