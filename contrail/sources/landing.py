"""Landed CSV files as lines, parsed into typed rows inside Spark.

The landing zone is read as one row per line: ``file_name``, ``landed_at`` (when the file
arrived), ``line_no`` (1-based within the file) and ``line``. Working at line level lets a
job keep every good line of a damaged file, quarantine the bad ones with their line
number, and cope with files whose header orders, cases or quotes its columns differently.

Parsing stays in JVM expressions: a quote-aware pattern cuts fields, each file's header
(one small row per file, broadcast after a size check) maps declared column names to field
positions, and INT fields are typed strictly so a malformed number becomes NULL without
losing its row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from contrail import schemas
from contrail.operators.lookups import checked_broadcast

FLIGHTS_PREFIX = "raw/flights/"
AIRLINES_FILE = "raw/airlines.csv"
AIRPORTS_FILE = "raw/airports.csv"

# A comma and the field after it, read from left to right: quoted stretches may hold commas,
# and a quote that is never closed runs to the end of the line. Nothing is read twice.
FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
INT_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Scheme and host before the path of a file address.
SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"

LINE_FIELDS = ["file_name", "landed_at", "line_no", "line"]


def read_landed_files(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed lines of every file below ``raw_root``.

    ``landed_at`` is the file's modification time and ``file_name`` its path relative to
    ``raw_root``'s parent, such as ``raw/flights/2015-01/f.csv``.
    """
    root = raw_root.rstrip("/")
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(root)
    return numbered_lines(located_lines(text), root.rsplit("/", 1)[0])


def located_lines(text: DataFrame) -> DataFrame:
    """Lines read by the text source, batch or stream, with the file split that each comes from."""
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
    )


def numbered_lines(located: DataFrame, parent: str) -> DataFrame:
    """Numbers ``located_lines`` within their files and names the files relative to ``parent``.

    Large files are read in splits. Each split numbers its own lines, and the line counts of a
    file's earlier splits are added, so no task sees a whole file. There is one small row for each
    split, so these are broadcast and lines stay where they were read. Empty lines count, also at the end.
    """
    above = re.sub(SCHEME, "", parent).rstrip("/") + "/"
    lines = located.withColumn("_id", F.monotonically_increasing_id())
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    path = F.url_decode(F.replace(F.regexp_replace("_path", SCHEME, ""), F.lit("+"), F.lit("%2B")))
    name = F.substring(path, F.instr(path, above) + len(above), F.length(path))
    return lines.join(F.broadcast(blocks), ["_path", "_block"]).select(
        name.alias("file_name"),
        "landed_at",
        (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"),
        "line",
    )


def clean_line(line: Column | str = "line") -> Column:
    """The line without a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line: split on commas outside double quotes, enclosing quotes
    removed, empty fields NULL; the text between the quotes is kept exactly. Only lines with a
    quote need the pattern."""
    unquoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(1)), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))
    fields = F.when(F.contains(text, F.lit('"')), unquoted).otherwise(F.split(text, ",", -1))
    return F.transform(fields, lambda f: F.when(f != "", f))


def header_names(text: Column) -> Column:
    """Header names as written: split on commas, surrounding blanks and quotes removed."""
    return F.transform(F.split(text, ",", -1), lambda f: F.regexp_replace(F.trim(f), r'^"(.*)"$', "$1"))


def file_headers(lines: DataFrame, schema: StructType = schemas.FLIGHTS) -> DataFrame:
    """One row per file: its header text, names as written, names in upper case, and at which of
    them each column of ``schema`` stands, from 0. Of a name that the header repeats, the first
    place counts; -1 is for an absent one. Places are found here, once for all lines of a file."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", clean_line("line").alias("_header")
    )
    names = header_names(F.col("_header"))
    columns = F.transform(names, lambda n: F.upper(F.trim(n)))
    places = F.array(*[F.array_position(columns, f.name.upper()).cast("int") - 1 for f in schema.fields])
    return first.select("file_name", "_header", names.alias("_names"), columns.alias("_columns"), places.alias("_places"))


def tagged_lines(lines: DataFrame, schema: StructType = schemas.FLIGHTS) -> DataFrame:
    """Every line after a file's first, with its header and parsed fields attached, and the places of
    the columns of ``schema`` among them.

    Adds ``_text`` (no carriage return), ``_fields``, ``_names``, ``_columns`` and
    ``_kind``: ``empty``, ``header`` (a repeated header, ignoring case), ``field_count``
    (field count unlike the header's) or ``data``.
    """
    headers = checked_broadcast(file_headers(lines, schema))
    body = lines.where(F.col("line_no") > 1).join(headers, "file_name")
    text = clean_line("line")
    body = body.withColumns({"_text": text})
    body = body.withColumn("_fields", split_fields(F.col("_text")))
    kind = (
        F.when(F.col("_text") == "", F.lit("empty"))
        .when(F.lower(F.col("_text")) == F.lower(F.col("_header")), F.lit("header"))
        .when(F.size("_fields") != F.size("_names"), F.lit("field_count"))
        .otherwise(F.lit("data"))
    )
    return body.withColumn("_kind", kind)


def with_raw_fields(tagged: DataFrame, schema: StructType) -> DataFrame:
    """Adds ``_raw_<column>``: the text of each column of ``schema``, which ``tagged_lines`` was given."""
    raw = [F.get("_fields", F.get("_places", F.lit(n))).alias(f"_raw_{f.name}") for n, f in enumerate(schema.fields)]
    return tagged.select("*", *raw)


def typed_value(column: str, dtype) -> Column:
    raw = F.col(f"_raw_{column}")
    if isinstance(dtype, IntegerType):
        return F.when(raw.rlike(INT_TEXT), raw.try_cast("int"))
    return raw


def _is_bad_int(name: Column, text: Column) -> Column:
    """True when the field of a declared INT column is neither empty nor an int."""
    is_int = F.coalesce(text.rlike(INT_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))
    return text.isNotNull() & name.isin(*schemas.INT_FLIGHT_COLUMNS) & ~is_int


def parse_rows(tagged: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the data lines of ``tagged``, in the declared column order."""
    data = with_raw_fields(tagged.where(F.col("_kind") == "data"), schema)
    return data.select(*keep, *[typed_value(f.name, f.dataType).alias(f.name) for f in schema.fields])


def flight_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith(FLIGHTS_PREFIX))


def parse_flights(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flights rows of every landed file under ``raw/flights/``."""
    return parse_rows(tagged_lines(flight_lines(lines)), schemas.FLIGHTS, keep)


def parse_airlines(lines: DataFrame) -> DataFrame:
    return parse_rows(tagged_lines(lines.where(F.col("file_name") == AIRLINES_FILE), schemas.AIRLINES), schemas.AIRLINES)


def parse_airports(lines: DataFrame) -> DataFrame:
    return parse_rows(tagged_lines(lines.where(F.col("file_name") == AIRPORTS_FILE), schemas.AIRPORTS), schemas.AIRPORTS)


def rejected_flight_lines(lines: DataFrame) -> DataFrame:
    """Flight lines that cannot load cleanly, with the first reason and the first bad INT
    column in header order."""
    return rejected_rows(tagged_lines(flight_lines(lines)))


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """``rejected_flight_lines`` of lines whose fields are already parsed."""
    bad = F.zip_with("_columns", "_fields", lambda name, text: F.when(_is_bad_int(name, text), name))
    first_bad = F.get(F.array_compact(bad), F.lit(0))
    flagged = tagged.withColumn("FIELD", F.when(F.col("_kind") == "data", first_bad))
    reason = F.when(F.col("_kind") != "data", F.col("_kind")).when(F.col("FIELD").isNotNull(), F.lit("bad_number"))
    return flagged.select("file_name", "line_no", reason.alias("REASON"), "FIELD", "line").where(F.col("REASON").isNotNull())
