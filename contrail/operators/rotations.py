"""Aircraft rotations: the ordered legs one aircraft (tail number) flies in a day.

A rotation is a group keyed by (tail, year, month, day); its size is bounded by what one
aircraft can fly in a day, so ordering legs with a window partitioned by that key sorts a
handful of rows per group and spreads groups evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail import schemas
from contrail.operators.spread import spread

DAY_KEYS = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
# Leg order within a day; the remaining flight columns only break ties between rows that
# differ elsewhere (for example revised copies of one flight), keeping the order stable.
LEG_ORDER = ["SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]


def not_flag(column: str) -> F.Column:
    """``column`` is not 1; NULL counts as not set."""
    return ~F.coalesce(F.col(column) == 1, F.lit(False))


def daily_legs(flights: DataFrame) -> DataFrame:
    """Operated flights that can be placed in a rotation: the tail, the date parts and the
    scheduled departure must be present and the flight not cancelled."""
    return flights.dropna(subset=[*DAY_KEYS, "SCHEDULED_DEPARTURE"]).where(not_flag("CANCELLED"))


def leg_window(columns: list[str]) -> Window:
    """An aircraft's day in order. All ``columns`` take part, so only exact copies are ties."""
    tie_breakers = [c for c in dict.fromkeys([*schemas.FLIGHTS.fieldNames(), *columns]) if c not in DAY_KEYS + LEG_ORDER]
    order = [F.col(c).asc_nulls_last() for c in LEG_ORDER + tie_breakers]
    return Window.partitionBy(*DAY_KEYS).orderBy(*order)


def ordered_legs(flights: DataFrame) -> DataFrame:
    """Legs with their 1-based position ``LEG`` and the previous leg's destination, scheduled
    clocks, arrival delay and departure delay (NULL on the first leg).

    Exact repeated rows count once. They are neighbours in the order, so they are dropped there
    and flights are shuffled only once.
    """
    w = leg_window(flights.columns)
    legs = daily_legs(spread(flights, *DAY_KEYS)).withColumns(
        {
            "LEG": F.dense_rank().over(w).cast("int"),
            "_first_copy": F.row_number().over(w) == F.rank().over(w),
            "PREV_DESTINATION": F.lag("DESTINATION_AIRPORT").over(w),
            "PREV_SCHEDULED_DEPARTURE": F.lag("SCHEDULED_DEPARTURE").over(w),
            "PREV_SCHEDULED_ARRIVAL": F.lag("SCHEDULED_ARRIVAL").over(w),
            "PREV_ARRIVAL_DELAY": F.lag("ARRIVAL_DELAY").over(w),
            "PREV_DEPARTURE_DELAY": F.lag("DEPARTURE_DELAY").over(w),
        }
    )
    return legs.where("_first_copy").drop("_first_copy")


def chains_to_previous() -> F.Column:
    """The leg starts where the previous one ended, both codes present."""
    return (
        F.col("ORIGIN_AIRPORT").isNotNull()
        & F.col("PREV_DESTINATION").isNotNull()
        & (F.col("ORIGIN_AIRPORT") == F.col("PREV_DESTINATION"))
    )
