"""Input tables, catalog tables and their lifecycle.

Input tables are Parquet folders named ``<name>.parquet`` under a data folder. Pipeline
tables live in the session catalog, one schema per layer, each schema created with an
explicit ``LOCATION`` under a storage root so that dropping a table also deletes its files.
Writes check the column set against the declared schema and then insert by position in the
declared order, so a DataFrame whose columns come in another order lands correctly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail import schemas
from contrail.operators.cleaning import cast_columns


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as Parquet at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_flight_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The bronze ``flights``, ``airlines`` and ``airports`` tables of a data folder."""
    return (
        read_input(spark, data_dir, "flights"),
        read_input(spark, data_dir, "airlines"),
        read_input(spark, data_dir, "airports"),
    )


@dataclass(frozen=True)
class Layout:
    """Where the pipeline's tables live: a storage root and one schema name per layer."""

    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    golden: str = "golden"

    def schema(self, layer: str) -> str:
        return getattr(self, layer)

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{self.schema(layer)}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads CSV files with a header line.

    With a schema, its columns are found by their name in the header, whatever their order and
    case. Values that do not convert are NULL, and a missing column is an error. Files of one
    call share the first one's header. Without a schema, types are inferred, which costs
    an extra pass over the data.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    texts = reader.csv(path)
    found = {name.strip().upper(): name for name in texts.columns}
    missing = [f.name for f in schema.fields if f.name.upper() not in found]
    if missing:
        raise ValueError(f"the header of {path} lacks the columns {missing}")
    named = texts.select(*[F.col(f"`{found[f.name.upper()]}`").alias(f.name) for f in schema.fields])
    return cast_columns(named, {f.name: f.dataType.simpleString() for f in schema.fields})


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Orders and casts ``df``'s columns as declared; fails when the column sets differ."""
    have = {c.upper() for c in df.columns}
    want = {f.name.upper() for f in schema.fields}
    if have != want:
        missing = sorted(want - have)
        extra = sorted(have - want)
        raise ValueError(f"columns do not match the declared schema: missing {missing}, extra {extra}")
    by_upper = {c.upper(): c for c in df.columns}
    return df.select(*[F.col(by_upper[f.name.upper()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def declared_schema(spark: SparkSession, name: str) -> StructType:
    return spark.table(name).schema


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replaces all rows of a declared table, keeping its schema."""
    spark = df.sparkSession
    conform(df, declared_schema(spark, name)).write.insertInto(name, overwrite=True)


def append_table(df: DataFrame, name: str) -> None:
    """Adds rows to a declared table without deduplicating."""
    spark = df.sparkSession
    conform(df, declared_schema(spark, name)).write.insertInto(name)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def provision_tables(spark: SparkSession, layout: Layout) -> list[tuple[str, str]]:
    """Creates missing layer schemas and resets the nine declared tables to empty."""
    created = []
    for layer in ("bronze", "silver", "golden"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layout.schema(layer)}` LOCATION '{layout.location(layer)}'")
    for layer, name, schema in schemas.TABLES:
        qualified = layout.table(layer, name)
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} ({_ddl(schema)}) USING parquet")
        created.append((layer, name))
    return created


def drop_tables(spark: SparkSession, layout: Layout) -> None:
    """Drops the nine tables with their data; missing tables are skipped, schemas and landed
    files are kept."""
    for layer, name, _ in schemas.TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {layout.table(layer, name)}")
