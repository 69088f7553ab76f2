"""Maintenance of silver as flights files land.

Stored tables are partitioned by month. All files of a call are applied in one pass, and each
month that they touch is rewritten once, with dynamic partition overwrite; every other month's
files stay as they were. The new content of the touched months is staged under the checkpoint
folder first, so a month is never read and overwritten by the same job. A touched month also
gets a marker row, so that it is replaced even when none of its flights is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from contrail import schemas
from contrail.functions.temporal import month_key, possible_year
from contrail.operators.lookups import with_airline, with_destination, with_origin
from contrail.plans.gold import daily_summary
from contrail.plans.landing import NATURAL_KEY
from contrail.plans.silver import airports_silver, cleaned_flights
from contrail.session import checkpoint_root, scratch_path
from contrail.sources.landing import flight_lines, parse_flights
from contrail.sources.tables import read_input

TS = "SCHEDULED_DEPARTURE_TS"
ORDER_COLUMNS = ["landed_at", "file_name", "line_no"]
ORDER_FIELDS = [StructField("landed_at", TimestampNTZType()), StructField("file_name", StringType()), StructField("line_no", IntegerType())]
CORRECTIONS_PREFIX = "raw/flights/corrections/"
FILE_FIELD = StructField("file_name", StringType())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def stored_rows(spark: SparkSession, path: str, fields: list[StructField], part: StructField) -> DataFrame:
    """Rows stored under ``path``, in the declared columns; none if nothing was stored yet."""
    schema = StructType([*fields, StructField("_kept", BooleanType()), part])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("_kept")
    return spark.read.schema(schema).parquet(path).where("_kept").drop("_kept")


def rewrite_partitions(fresh: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace the partitions that ``touched`` names in its one column under ``path`` by their
    rows in ``fresh``. Of one without rows only a marker stays."""
    spark, part = fresh.sparkSession, touched.columns[0]
    stage = scratch_path(spark, "partitions")
    rows = fresh.withColumn("_kept", F.lit(True))
    rows.unionByName(touched.withColumn("_kept", F.lit(False)), allowMissingColumns=True).write.parquet(stage)
    # Few files for each partition; adaptive execution splits a large one.
    staged = spark.read.parquet(stage).hint("rebalance", F.col(part))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)


def _month_part() -> F.Column:
    """``yyyyMM`` of a flight's date parts; those that make no such number share a part, NULL."""
    return F.when(F.col("MONTH").between(1, 12), possible_year("YEAR") * 100 + F.col("MONTH")).cast("int")


def of_parts(rows: DataFrame, touched: DataFrame) -> DataFrame:
    part = touched.columns[0]
    return rows.join(touched.withColumnRenamed(part, "_touched"), F.col(part).eqNullSafe(F.col("_touched")), "left_semi")


def silver_keeping(flights: DataFrame, airlines: DataFrame, corrected_airports: DataFrame, *keep: str) -> DataFrame:
    """Silver rows of ``flights`` with some of its own columns beside them."""
    enriched = with_airline(cleaned_flights(flights), airlines)
    enriched = with_destination(with_origin(enriched, corrected_airports), corrected_airports)
    return enriched.select(*schemas.FLIGHTS_SILVER.fieldNames(), *keep)


def month_partition_rebuild(
    spark: SparkSession, lines: DataFrame, airlines: DataFrame, airports: DataFrame, target: str
) -> DataFrame:
    """Add the silver rows of newly landed files to silver stored by YEAR_MONTH.

    Rows that the same files gave earlier are replaced, so a repeated call changes nothing.
    """
    fields, month = [*schemas.FLIGHTS_SILVER.fields, FILE_FIELD], StructField("YEAR_MONTH", IntegerType())
    flights = parse_flights(lines, keep=("file_name",))
    fresh = silver_keeping(flights, airlines, airports_silver(airports), "file_name").withColumn("YEAR_MONTH", month_key(TS).cast("int"))
    touched = fresh.select("YEAR_MONTH").distinct()
    files = flight_lines(lines).select("file_name").distinct()
    others = of_parts(stored_rows(spark, target, fields, month), touched).join(files, "file_name", "left_anti")
    rewrite_partitions(fresh.unionByName(others), touched, target)
    return read_month_partitioned_silver(spark, target)


def read_month_partitioned_silver(spark: SparkSession, target: str) -> DataFrame:
    fields = [*schemas.FLIGHTS_SILVER.fields, FILE_FIELD]
    return stored_rows(spark, target, fields, StructField("YEAR_MONTH", IntegerType())).select("YEAR_MONTH", *schemas.FLIGHTS_SILVER.fieldNames())


def upsert_flights_silver(
    spark: SparkSession, lines: DataFrame, airlines: DataFrame, airports: DataFrame, target: str
) -> DataFrame:
    """Merge newly landed files into stored silver by natural key.

    The newest version of every flight (by landing time, file name, line number) is kept in a
    versions table. The silver rows of the touched months are rebuilt from it, so a key whose
    newest version fails the code filters leaves no row. Merging the same files again, or
    again after a stop half-way, changes nothing, since the newest versions stay the same.
    """
    month = StructField("_part", IntegerType())
    new = parse_flights(lines, keep=tuple(ORDER_COLUMNS)).dropna(subset=NATURAL_KEY)
    new = new.withColumn("_part", _month_part())
    touched = new.select("_part").distinct()
    known = of_parts(stored_rows(spark, f"{target}/versions", [*ORDER_FIELDS, *schemas.FLIGHTS.fields], month), touched)
    rewrite_partitions(newest_versions(known.unionByName(new)), touched, f"{target}/versions")
    versions = of_parts(stored_rows(spark, f"{target}/versions", [*ORDER_FIELDS, *schemas.FLIGHTS.fields], month), touched)
    rebuilt = silver_keeping(versions, airlines, airports_silver(airports), "_part")
    rewrite_partitions(rebuilt, touched, f"{target}/silver")
    return stored_rows(spark, f"{target}/silver", schemas.FLIGHTS_SILVER.fields, month).drop("_part")


PART = StructField("_part", IntegerType())
HISTORY = [*ORDER_FIELDS, *schemas.FLIGHTS.fields]


def publish_landed_files(
    spark: SparkSession, lines: DataFrame, airlines: DataFrame, airports: DataFrame, target: str
) -> DataFrame:
    """Add newly landed files to silver and to the daily report, and return the report.

    Every landed version of a flight is kept in a history, so that a file can be withdrawn
    later. Files on the record of withdrawn ones are not loaded again, and files that were
    loaded before are replaced, so a repeated call changes nothing.
    """
    new = parse_flights(lines, keep=tuple(ORDER_COLUMNS)).dropna(subset=NATURAL_KEY)
    new = new.join(_withdrawn_files(spark, target), "file_name", "left_anti")
    new = new.withColumn("_part", _month_part())
    files = flight_lines(lines).select("file_name").distinct()
    checkpoint_root(spark)
    touched = new.select("_part").distinct().checkpoint()
    others = of_parts(stored_rows(spark, f"{target}/history", HISTORY, PART), touched).join(files, "file_name", "left_anti")
    rewrite_partitions(new.unionByName(others), touched, f"{target}/history")
    return _publish_months(spark, touched, airlines, airports, target)


def withdraw_landed_files(
    spark: SparkSession, files: DataFrame, airlines: DataFrame, airports: DataFrame, target: str
) -> DataFrame:
    """Take the files named in ``files`` (column ``file_name``) back out of silver and the daily
    report, and return the report.

    The newest remaining version of each flight takes effect again. Withdrawn files stay on
    record. Naming a file twice, or one that never landed, changes nothing.
    """
    files = files.select("file_name").dropna().distinct()
    files.join(_withdrawn_files(spark, target), "file_name", "left_anti").write.mode("append").parquet(f"{target}/withdrawn")
    history = stored_rows(spark, f"{target}/history", HISTORY, PART)
    checkpoint_root(spark)
    touched = history.join(files, "file_name", "left_semi").select("_part").distinct().checkpoint()
    return _publish_months(spark, touched, airlines, airports, target)


def _withdrawn_files(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType([FILE_FIELD])
    if not path_exists(spark, f"{target}/withdrawn"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target}/withdrawn")


def _publish_months(
    spark: SparkSession, touched: DataFrame, airlines: DataFrame, airports: DataFrame, target: str
) -> DataFrame:
    """Rebuild silver and the daily report of the months ``touched`` from the history."""
    history = of_parts(stored_rows(spark, f"{target}/history", HISTORY, PART), touched)
    remaining = history.join(_withdrawn_files(spark, target), "file_name", "left_anti")
    silver = silver_keeping(newest_versions(remaining), airlines, airports_silver(airports), "_part")
    rewrite_partitions(silver, touched, f"{target}/silver")
    silver = stored_rows(spark, f"{target}/silver", schemas.FLIGHTS_SILVER.fields, PART)
    # Flights of all months without a valid departure share the report's group without a date.
    undated = touched.limit(0).unionByName(spark.createDataFrame([(None,)], StructType([PART])))
    dated = of_parts(silver.where(F.col(TS).isNotNull()), touched)
    report = daily_summary(dated.unionByName(silver.where(F.col(TS).isNull())))
    report = report.withColumn("_part", month_key("SCHEDULED_DATE"))
    rewrite_partitions(report, touched.unionByName(undated), f"{target}/daily_summary")
    return stored_rows(spark, f"{target}/daily_summary", schemas.DAILY_SUMMARY.fields, PART).drop("_part")


def newest_versions(rows: DataFrame, *by: str) -> DataFrame:
    """The last landed row of every flight by natural key, and by the further columns ``by``."""
    others = [c for c in rows.columns if c not in ORDER_COLUMNS]
    latest = rows.groupBy(*NATURAL_KEY, *by).agg(F.max(F.struct(*ORDER_COLUMNS, F.struct(*others).alias("_row"))).alias("_best"))
    return latest.select(*[F.col(f"_best.{c}").alias(c) for c in ORDER_COLUMNS], "_best._row.*")


def withdraw_landed_files_query(spark, data_dir):
    """The daily report once all files are loaded and the correction files withdrawn again."""
    lines, airlines, airports = (read_input(spark, data_dir, n) for n in ("landing_lines", "airlines", "airports"))
    target = scratch_path(spark, "published-flights")
    publish_landed_files(spark, lines, airlines, airports, target)
    corrections = lines.select("file_name").where(F.col("file_name").startswith(CORRECTIONS_PREFIX))
    return withdraw_landed_files(spark, corrections, airlines, airports, target)


def month_partition_rebuild_query(spark, data_dir):
    return month_partition_rebuild(
        spark,
        read_input(spark, data_dir, "landing_lines"),
        read_input(spark, data_dir, "airlines"),
        read_input(spark, data_dir, "airports"),
        scratch_path(spark, "silver-by-month"),
    )


def upsert_flights_silver_query(spark, data_dir):
    return upsert_flights_silver(
        spark,
        read_input(spark, data_dir, "landing_lines"),
        read_input(spark, data_dir, "airlines"),
        read_input(spark, data_dir, "airports"),
        scratch_path(spark, "silver-upsert"),
    )
