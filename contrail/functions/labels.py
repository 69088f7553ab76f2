"""Report labels: the main delay cause of a flight and the distance band of a route.

The label texts are output values read by dashboards and are kept exactly, accents included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay cause columns with their report labels, in tie-break priority order: when two
# causes share the largest value, the one listed first is the main cause.
CAUSE_LABELS: list[tuple[str, str]] = [
    ("AIRLINE_DELAY", "Aerolínea (Propio)"),
    ("LATE_AIRCRAFT_DELAY", "Aerolínea (Aeronave Tarde)"),
    ("AIR_SYSTEM_DELAY", "Sistema Aéreo"),
    ("WEATHER_DELAY", "Clima"),
    ("SECURITY_DELAY", "Seguridad"),
]
# Label when all five cause columns are NULL.
NO_CAUSE_LABEL = "No Aplica / Sin Retraso Mayor"

# Distance bands as (inclusive upper limit in miles, label); anything beyond the last limit,
# and a NULL distance, gets LONG_ROUTE_LABEL.
DISTANCE_BANDS: list[tuple[int, str]] = [
    (800, "Corta (<= 800 mi)"),
    (2500, "Media (801 - 2500 mi)"),
]
LONG_ROUTE_LABEL = "Larga (> 2500 mi)"

# Short cause names used in long-form reports, keyed by the flights column.
CAUSE_NAMES: list[tuple[str, str]] = [
    ("AIR_SYSTEM_DELAY", "AIR_SYSTEM"),
    ("SECURITY_DELAY", "SECURITY"),
    ("AIRLINE_DELAY", "AIRLINE"),
    ("LATE_AIRCRAFT_DELAY", "LATE_AIRCRAFT"),
    ("WEATHER_DELAY", "WEATHER"),
]


def dominant_cause(
    causes: list[tuple[str, str]] = CAUSE_LABELS, default: str = NO_CAUSE_LABEL
) -> Column:
    """Label of the largest non-NULL cause column; the first listed wins a tie.

    ``greatest`` skips NULLs, so only five NULL causes give the default, and five zeros
    blame the first cause.
    """
    largest = F.greatest(*[F.col(c) for c, _ in causes])
    expr = None
    for column, label in causes:
        cond = F.col(column) == largest
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def distance_band(
    distance: Column | str = "DISTANCE",
    bands: list[tuple[int, str]] = DISTANCE_BANDS,
    default: str = LONG_ROUTE_LABEL,
) -> Column:
    """Label of the first band whose inclusive upper limit holds the distance."""
    d = F.col(distance) if isinstance(distance, str) else distance
    expr = None
    for limit, label in bands:
        expr = F.when(d <= limit, F.lit(label)) if expr is None else expr.when(d <= limit, F.lit(label))
    return expr.otherwise(F.lit(default))
