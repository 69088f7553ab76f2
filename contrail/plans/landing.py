"""Jobs over the landing zone: loading landed CSV files into bronze and checking them.

All of them start from landed lines (see ``contrail.sources.landing``) and stay line-level
until rows are typed, so one bad line never costs a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.measures import on_time_count, rounded_mean, rounded_ratio
from contrail.functions.temporal import date_from_parts
from contrail.sources.landing import (
    AIRLINES_FILE,
    AIRPORTS_FILE,
    DECIMAL_TEXT,
    FLIGHTS_PREFIX,
    INT_TEXT,
    clean_line,
    flight_lines,
    header_names,
    parse_flights,
    rejected_flight_lines,
    tagged_lines,
)
from contrail.sources.tables import read_input

NATURAL_KEY = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT"]
LATE_FILE_LIMIT_DAYS = 14


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``landing_lines`` table of ``data_dir``."""
    return read_input(spark, data_dir, "landing_lines")


def bronze_flights(lines: DataFrame) -> DataFrame:
    """Typed flights rows of every landed flights file, repeats kept."""
    return parse_flights(lines)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    return rejected_flight_lines(lines)


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines per flights file and reason, with their share of the lines after the
    header, to decide whether to ask for a file again."""
    rejected = rejected_flight_lines(lines).groupBy("file_name", "REASON").agg(F.count(F.lit(1)).alias("LINES"))
    sizes = flight_lines(lines).where(F.col("line_no") > 1).groupBy("file_name").agg(F.count(F.lit(1)).alias("FILE_LINES"))
    return rejected.join(sizes, "file_name").select(
        "file_name", "REASON", "LINES", "FILE_LINES", (F.col("LINES") / F.col("FILE_LINES")).alias("SHARE")
    )


def validate_csv_headers(lines: DataFrame) -> DataFrame:
    """Each landed file's header against the declared columns of its table."""
    declared = F.when(F.col("file_name").startswith(FLIGHTS_PREFIX), F.array(*[F.lit(c) for c in schemas.FLIGHTS.fieldNames()]))
    declared = declared.when(F.col("file_name") == AIRLINES_FILE, F.array(*[F.lit(c) for c in schemas.AIRLINES.fieldNames()]))
    declared = declared.when(F.col("file_name") == AIRPORTS_FILE, F.array(*[F.lit(c) for c in schemas.AIRPORTS.fieldNames()]))
    declared = declared.otherwise(F.array().cast("array<string>"))
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("LINE_COUNT"),
        F.min("landed_at").alias("LANDED_AT"),
        F.min_by("line", "line_no").alias("_first"),
    )
    names = F.transform(F.split(clean_line("_first"), ",", -1), lambda n: F.trim(n))
    with_names = files.withColumns({"_names": names, "_declared": declared})
    upper_names = F.transform("_names", lambda n: F.upper(n))
    missing = F.filter("_declared", lambda d: ~F.array_contains(upper_names, F.upper(d)))
    extra = F.filter("_names", lambda n: ~F.array_contains(F.transform("_declared", lambda d: F.upper(d)), F.upper(n)))
    checked = with_names.withColumns({"MISSING": missing, "EXTRA": extra})
    same_order = F.transform("_declared", lambda d: F.upper(d)) == upper_names
    same_set = (F.size("MISSING") == 0) & (F.size("EXTRA") == 0) & (F.size("_names") == F.size("_declared"))
    status = F.when(same_order, "exact").when(same_set, "reordered").otherwise("invalid")
    return checked.select("file_name", status.alias("STATUS"), "MISSING", "EXTRA", "LINE_COUNT", "LANDED_AT")


def infer_csv_schema(lines: DataFrame) -> DataFrame:
    """A type for every header column of every flights file, inferred from its values."""
    data = tagged_lines(flight_lines(lines)).where(F.col("_kind") == "data")
    values = data.select("file_name", F.posexplode("_fields").alias("_pos", "_v")).where(F.col("_v").isNotNull())
    is_int_text = F.col("_v").rlike(INT_TEXT)
    stats = values.groupBy("file_name", "_pos").agg(
        F.count(F.lit(1)).alias("NON_EMPTY"),
        F.bool_and(is_int_text & F.col("_v").try_cast("int").isNotNull()).alias("_int"),
        F.bool_and(is_int_text & F.col("_v").try_cast("bigint").isNotNull()).alias("_bigint"),
        F.bool_and(F.col("_v").rlike(DECIMAL_TEXT)).alias("_double"),
    )
    headers = (
        flight_lines(lines)
        .where(F.col("line_no") == 1)
        .select("file_name", F.posexplode(header_names(clean_line("line"))).alias("_pos", "COLUMN_NAME"))
    )
    joined = headers.join(stats, ["file_name", "_pos"], "left")
    inferred = (
        F.when(F.col("NON_EMPTY").isNull(), "string")
        .when(F.col("_int"), "int")
        .when(F.col("_bigint"), "bigint")
        .when(F.col("_double"), "double")
        .otherwise("string")
    )
    return joined.select(
        "file_name", "COLUMN_NAME", (F.col("_pos") + 1).cast("int").alias("POSITION"),
        inferred.alias("INFERRED_TYPE"), F.coalesce("NON_EMPTY", F.lit(0)).cast("long").alias("NON_EMPTY"),
    )


def late_file_report(lines: DataFrame, limit_days: int = LATE_FILE_LIMIT_DAYS) -> DataFrame:
    """How many days after its last flight each flights file landed."""
    rows = parse_flights(lines, keep=("file_name", "landed_at"))
    flight_date = date_from_parts("YEAR", "MONTH", "DAY")
    dated = rows.withColumn("_d", flight_date).where(F.col("_d").isNotNull())
    per_file = dated.groupBy("file_name").agg(
        F.min("_d").alias("FIRST_FLIGHT_DATE"),
        F.max("_d").alias("LAST_FLIGHT_DATE"),
        F.min("landed_at").alias("LANDED_AT"),
        F.count(F.lit(1)).alias("ROWS"),
    )
    late_days = F.datediff(F.to_date("LANDED_AT"), F.col("LAST_FLIGHT_DATE")).cast("int")
    return per_file.select(
        "file_name", "FIRST_FLIGHT_DATE", "LAST_FLIGHT_DATE", "LANDED_AT",
        late_days.alias("LATE_DAYS"), (late_days > limit_days).alias("LATE"), "ROWS",
    )


def resend_file_detection(lines: DataFrame) -> DataFrame:
    """Files whose lines after the header repeat another file's exactly.

    Files are grouped by a fingerprint (line count and two independent order-aware hash
    sums), the group's original is the earliest landed, and every member is then verified
    line by line against its original only, so the work is linear in the lines and no pair
    of files is ever enumerated.
    """
    body = lines.where(F.col("line_no") > 1)
    below = F.col("line_no") > 1
    h1 = F.when(below, F.xxhash64("line_no", "line")).otherwise(0).cast("decimal(38,0)")
    h2 = F.when(below, F.hash("line", "line_no")).otherwise(0).cast("decimal(38,0)")
    prints = lines.groupBy("file_name").agg(
        F.count_if(below).alias("_n"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"), F.min("landed_at").alias("_at")
    )
    first_landed = prints.groupBy("_n", "_h1", "_h2").agg(
        F.min(F.struct("_at", "file_name")).alias("_orig"), F.count(F.lit(1)).alias("_size")
    )
    candidates = prints.join(first_landed.where(F.col("_size") >= 2), ["_n", "_h1", "_h2"]).select(
        "file_name", F.col("_orig.file_name").alias("ORIGINAL")
    )
    mine = body.join(candidates, "file_name").select("file_name", "ORIGINAL", "line_no", "line")
    originals = candidates.select(F.col("ORIGINAL").alias("file_name")).distinct()
    theirs = body.join(originals, "file_name").select(
        F.col("file_name").alias("ORIGINAL"), "line_no", F.col("line").alias("_orig_line")
    )
    mismatched = (
        mine.join(theirs, ["ORIGINAL", "line_no"], "left")
        .where(~F.coalesce(F.col("line") == F.col("_orig_line"), F.lit(False)))
        .select("file_name")
        .distinct()
    )
    verified = candidates.join(mismatched, "file_name", "left_anti")
    sizes = verified.groupBy("ORIGINAL").agg(F.count(F.lit(1)).alias("COPIES"))
    grouped = verified.join(sizes.where(F.col("COPIES") >= 2), "ORIGINAL")
    return grouped.select("file_name", "ORIGINAL", "COPIES", (F.col("file_name") == F.col("ORIGINAL")).alias("IS_ORIGINAL"))


def latest_flight_versions(lines: DataFrame) -> DataFrame:
    """The newest landed version of each flight by natural key, with the version count.

    The newest row is picked with ``max`` over (landed_at, file_name, line_no, row), an
    aggregate that combines map-side, so a key revised many times is not sorted as a group.
    """
    columns = schemas.FLIGHTS.fieldNames()
    rows = parse_flights(lines, keep=("file_name", "landed_at", "line_no"))
    keyed = rows.where(F.greatest(*[F.col(k).isNull() for k in NATURAL_KEY]) == F.lit(False))
    latest = keyed.groupBy(*NATURAL_KEY).agg(
        F.max(F.struct("landed_at", "file_name", "line_no", F.struct(*columns).alias("_row"))).alias("_best"),
        F.count(F.lit(1)).alias("VERSIONS"),
    )
    return latest.select(
        *[F.col(f"_best._row.{c}").alias(c) for c in columns],
        F.col("_best.landed_at").alias("LANDED_AT"),
        "VERSIONS",
    )


def correction_restatement(lines: DataFrame) -> DataFrame:
    """How later files changed each carrier's day: on-time share and mean arrival delay from
    the first landed version of every flight and from the newest.

    Only days with a changed flight appear; a file sent again with equal values changes none.
    """
    order = ["landed_at", "file_name", "line_no"]
    rows = parse_flights(lines, keep=tuple(order)).dropna(subset=NATURAL_KEY)
    version = F.struct(*order, F.struct(*schemas.FLIGHTS.fieldNames()).alias("row"))
    flights = rows.groupBy(*NATURAL_KEY).agg(F.min(version).alias("first"), F.max(version).alias("newest"))
    delays = {v: F.col(f"{v}.row.ARRIVAL_DELAY") for v in ("first", "newest")}
    days = flights.groupBy("YEAR", "MONTH", "DAY", "AIRLINE").agg(
        F.count(F.lit(1)).alias("FLIGHTS"),
        F.count_if(~F.col("first.row").eqNullSafe(F.col("newest.row"))).alias("CHANGED"),
        *[rounded_ratio(on_time_count(d), F.count(F.lit(1)), 4).alias(f"{v.upper()}_ON_TIME_RATE") for v, d in delays.items()],
        *[rounded_mean(d, 2).alias(f"{v.upper()}_AVG_ARRIVAL_DELAY_MIN") for v, d in delays.items()],
    )
    return days.where(F.col("CHANGED") > 0)


def ingest_bronze_query(spark, data_dir):
    """Flights rows that ingest appends to bronze from the landed files."""
    return bronze_flights(landed_lines(spark, data_dir))


def quarantine_bad_lines_query(spark, data_dir):
    return quarantine_bad_lines(landed_lines(spark, data_dir))


def quarantine_summary_query(spark, data_dir):
    return quarantine_summary(landed_lines(spark, data_dir))


def validate_csv_headers_query(spark, data_dir):
    return validate_csv_headers(landed_lines(spark, data_dir))


def infer_csv_schema_query(spark, data_dir):
    return infer_csv_schema(landed_lines(spark, data_dir))


def late_file_report_query(spark, data_dir):
    return late_file_report(landed_lines(spark, data_dir))


def resend_file_detection_query(spark, data_dir):
    return resend_file_detection(landed_lines(spark, data_dir))


def latest_flight_versions_query(spark, data_dir):
    return latest_flight_versions(landed_lines(spark, data_dir))


def correction_restatement_query(spark, data_dir):
    return correction_restatement(landed_lines(spark, data_dir))
