"""Left lookups of dimension attributes onto the flight fact.

Dimensions (carriers, airports) are small, but their size is checked rather than assumed:
a dimension at or under ``broadcast_row_limit`` rows is broadcast, so the fact is joined in
place without a shuffle; a larger one falls back to a shuffled join, which adaptive
execution can still turn into a broadcast or split when skewed. Every fact row is kept;
a key held by k dimension rows yields k rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.cleaning import rename_columns, role_projection

BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``dim`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return dim.limit(limit + 1).count() <= limit


def checked_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast when its size check passes, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, limit) else dim


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left outer equi-join of ``dim`` onto ``fact``; the dimension key is dropped."""
    side = checked_broadcast(dim, limit)
    joined = fact.join(side, fact[fact_key] == side[dim_key], "left")
    return joined.drop(side[dim_key])


AIRPORT_ROLE_ATTRIBUTES = {"CITY": "CITY", "STATE": "STATE", "LATITUDE": "LAT", "LONGITUDE": "LON"}


def with_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Adds ``AIRLINE_NAME`` by carrier code."""
    names = rename_columns(airlines.select("IATA_CODE", "AIRLINE"), {"AIRLINE": "AIRLINE_NAME"})
    return lookup(flights, names, "AIRLINE", "IATA_CODE")


def with_airport_role(
    flights: DataFrame,
    airports: DataFrame,
    role: str,
    attributes: Mapping[str, str] = AIRPORT_ROLE_ATTRIBUTES,
) -> DataFrame:
    """Adds ``<role>_CITY``, ``_STATE``, ``_LAT``, ``_LON`` by the ``<role>_AIRPORT`` code."""
    projected = role_projection(airports, "IATA_CODE", role, attributes)
    return lookup(flights, projected, f"{role}_AIRPORT", f"{role}_CODE")


def with_origin(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return with_airport_role(flights, airports, "ORIGIN")


def with_destination(flights: DataFrame, airports: DataFrame) -> DataFrame:
    return with_airport_role(flights, airports, "DESTINATION")
