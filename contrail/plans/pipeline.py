"""The whole batch: landed files -> bronze -> silver -> gold, written to catalog tables.

``full_refresh`` resets the nine tables, then runs ingest, the silver build and the gold
build in order, each stage reading what the previous one stored. Every table is written
through its declared schema. When any stage fails, the nine tables are dropped with their
data (landed files are never touched) and the error is raised again, so a rerun starts from
a clean slate; rerunning after a stop is simply running again from the start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.plans.gold import airport_dimension, calendar_dimension, daily_summary, route_performance
from contrail.plans.silver import airline_duplicate_keys, airport_null_counts, airports_silver, flights_silver
from contrail.session import scratch_path
from contrail.sources.landing import (
    flight_lines,
    parse_airlines,
    parse_airports,
    parse_rows,
    read_landed_files,
    rejected_rows,
    tagged_lines,
)
from contrail.sources.tables import (
    Layout,
    append_table,
    drop_tables,
    overwrite_table,
    provision_tables,
    read_input,
    scan_table,
)

REJECTED_TABLE = "flights_rejected"


def ingest_bronze(spark: SparkSession, lines: DataFrame, layout: Layout) -> DataFrame:
    """Loads landed files into bronze: airlines and airports replaced, flights appended.

    Returns the rejected flight lines (file, line number, reason), which are also stored
    beside the bronze tables. Flight lines are split into fields once, and good and rejected
    rows are both read from the stored fields.
    """
    fields = scratch_path(spark, "landed-fields")
    tagged_lines(flight_lines(lines)).write.parquet(fields)
    tagged = spark.read.parquet(fields)
    overwrite_table(parse_airlines(lines), layout.table("bronze", "airlines"))
    overwrite_table(parse_airports(lines), layout.table("bronze", "airports"))
    append_table(parse_rows(tagged, schemas.FLIGHTS), layout.table("bronze", "flights"))
    rejected = rejected_rows(tagged)
    rejected.write.mode("overwrite").saveAsTable(layout.table("bronze", REJECTED_TABLE))
    return scan_table(spark, layout.table("bronze", REJECTED_TABLE))


def build_silver_tables(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """Writes airports_silver and flights_silver from bronze; returns the quality checks,
    which never block the build."""
    airports = scan_table(spark, layout.table("bronze", "airports"))
    airlines = scan_table(spark, layout.table("bronze", "airlines"))
    flights = scan_table(spark, layout.table("bronze", "flights"))
    corrected = airports_silver(airports)
    overwrite_table(corrected, layout.table("silver", "airports_silver"))
    stored_airports = scan_table(spark, layout.table("silver", "airports_silver"))
    overwrite_table(flights_silver(flights, airlines, stored_airports), layout.table("silver", "flights_silver"))
    return {"airport_nulls": airport_null_counts(airports), "airline_duplicates": airline_duplicate_keys(airlines)}


def build_gold_tables(spark: SparkSession, layout: Layout) -> None:
    silver = scan_table(spark, layout.table("silver", "flights_silver"))
    airports = scan_table(spark, layout.table("silver", "airports_silver"))
    overwrite_table(calendar_dimension(silver), layout.table("golden", "TM_TIEMPO"))
    overwrite_table(airport_dimension(airports), layout.table("golden", "TM_AIRPORTS"))
    overwrite_table(daily_summary(silver), layout.table("golden", "RPT_RESUMEN_VUELOS_DIARIO"))
    overwrite_table(route_performance(silver), layout.table("golden", "TR_PERFORMANCE_RUTA"))


def table_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row per pipeline table: LAYER, TABLE_NAME, ROW_COUNT."""
    parts = [
        scan_table(spark, layout.table(layer, name)).agg(F.count(F.lit(1)).alias("ROW_COUNT"))
        .select(F.lit(layer).alias("LAYER"), F.lit(name).alias("TABLE_NAME"), "ROW_COUNT")
        for layer, name, _ in schemas.TABLES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def full_refresh(spark: SparkSession, lines: DataFrame, layout: Layout) -> DataFrame:
    """Rebuilds all nine tables from landed lines; on failure drops them and re-raises."""
    try:
        provision_tables(spark, layout)
        ingest_bronze(spark, lines, layout)
        build_silver_tables(spark, layout)
        build_gold_tables(spark, layout)
        counts = table_counts(spark, layout)
        return spark.createDataFrame(counts.collect(), counts.schema)
    except Exception:
        drop_tables(spark, layout)
        spark.sql(f"DROP TABLE IF EXISTS {layout.table('bronze', REJECTED_TABLE)}")
        raise


def column_audit(spark: SparkSession, layout: Layout) -> DataFrame:
    """One row per column of each pipeline table: rows, NULLs and distinct values.

    Values are counted per column first, so a column with few values shuffles few rows.
    """
    parts = []
    for layer, name, schema in schemas.TABLES:
        table = scan_table(spark, layout.table(layer, name))
        # A double gets zero added, so that negative zero is zero.
        texts = [
            (F.col(f.name) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(f.name)).cast("string") for f in schema.fields
        ]
        cells = F.explode(F.array(*(F.struct(F.lit(f.name).alias("COLUMN_NAME"), t.alias("value")) for f, t in zip(schema.fields, texts))))
        values = table.select(cells.alias("cell")).groupBy("cell.COLUMN_NAME", "cell.value").count()
        counts = values.groupBy("COLUMN_NAME").agg(
            F.sum("count").alias("ROW_COUNT"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("NULL_COUNT"),
            F.count("value").alias("DISTINCT_COUNT"),
        )
        names = spark.createDataFrame([(f.name,) for f in schema.fields], "COLUMN_NAME string")
        full = names.join(counts, "COLUMN_NAME", "left").fillna(0)
        parts.append(full.select(F.lit(layer).alias("LAYER"), F.lit(name).alias("TABLE_NAME"), "*"))
    return reduce(DataFrame.unionByName, parts)


def refresh_from_folder(spark: SparkSession, raw_root: str, layout: Layout) -> DataFrame:
    """Rebuild all nine tables from the CSV files below ``raw_root``, a folder named ``raw``
    with ``airlines.csv``, ``airports.csv`` and ``flights/``, and audit what was stored.

    The lines are stored once in the checkpoint folder. The raw files are only read.
    """
    lines = scratch_path(spark, "landed-lines")
    read_landed_files(spark, raw_root).write.parquet(lines)
    full_refresh(spark, spark.read.parquet(lines), layout)
    return column_audit(spark, layout)


def fresh_layout(spark: SparkSession) -> Layout:
    """A layout under a new folder of the checkpoint area with schema names of its own."""
    root = scratch_path(spark, "warehouse")
    suffix = root.rsplit("-", 1)[-1]
    return Layout(root=root, bronze=f"bronze_{suffix}", silver=f"silver_{suffix}", golden=f"golden_{suffix}")


def full_refresh_query(spark, data_dir):
    """Runs the whole batch over the ``landing_lines`` table into a fresh layout."""
    return full_refresh(spark, read_input(spark, data_dir, "landing_lines"), fresh_layout(spark))
