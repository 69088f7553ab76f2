"""Reusable projection, cleaning and filter steps. Each takes and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts columns to the given types; a value that does not convert becomes NULL."""
    return df.withColumns({name: F.col(name).try_cast(dtype) for name, dtype in types.items()})


def parse_decimal_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Reads text columns as doubles after trimming surrounding blanks; non-numbers are NULL."""
    return df.withColumns({c: F.trim(F.col(c)).try_cast("double") for c in columns})


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(names))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.drop(*names)


def role_projection(df: DataFrame, key: str, role: str, attributes: Mapping[str, str]) -> DataFrame:
    """Projects a dimension for one role: ``key`` as ``<role>_CODE`` and each attribute
    ``source`` as ``<role>_<suffix>``."""
    return df.select(
        F.col(key).alias(f"{role}_CODE"),
        *[F.col(src).alias(f"{role}_{suffix}") for src, suffix in attributes.items()],
    )


def override_by_key(df: DataFrame, key: str, fixes: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Overwrites columns for the rows whose ``key`` equals a fixed value exactly.

    ``fixes`` maps a key value to {column: new value}. The values are a handful of literals,
    so they are applied as one CASE expression per column inside the scan's projection:
    no join and no shuffle.
    """
    columns = sorted({c for values in fixes.values() for c in values})
    updates = {}
    for column in columns:
        expr = None
        for value, replacement in fixes.items():
            if column not in replacement:
                continue
            cond = F.col(key) == F.lit(value)
            lit = F.lit(replacement[column])
            expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
        updates[column] = expr.otherwise(F.col(column)).cast(df.schema[column].dataType)
    return df.withColumns(updates)


def zero_when_flagged(df: DataFrame, columns: Iterable[str], flags: Iterable[str]) -> DataFrame:
    """Sets ``columns`` to 0 on rows where any of ``flags`` equals 1; other rows keep their
    value, NULL included."""
    flagged = None
    for flag in flags:
        cond = F.col(flag) == 1
        flagged = cond if flagged is None else (flagged | cond)
    return df.withColumns(
        {c: F.when(F.coalesce(flagged, F.lit(False)), F.lit(0)).otherwise(F.col(c)).cast("int") for c in columns}
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    cond = None
    for c in columns:
        part = F.col(c).isNotNull()
        cond = part if cond is None else (cond & part)
    return df.where(cond)


def require_length(df: DataFrame, columns: Iterable[str], n: int = 3) -> DataFrame:
    """Keeps rows whose ``columns`` all have exactly ``n`` characters (no trimming)."""
    cond = None
    for c in columns:
        part = F.length(F.col(c)) == n
        cond = part if cond is None else (cond & part)
    return df.where(cond)
