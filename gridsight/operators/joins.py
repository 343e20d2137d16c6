"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when its row count is at most this; otherwise the join
# shuffles (and adaptive execution may still broadcast it once its real size is known).
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast after proving it has at most ``max_rows`` rows.

    Meant for small source lookups (areas, holidays): the count runs on the lookup alone.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def attach_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add each area's ``tz``; rows of an area without a zone stay, with a null ``tz``."""
    return df.join(checked_broadcast(zones.select("area_id", "tz")), "area_id", "left")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast when ``max_rows``, a proven upper bound of its rows, is small.

    Beyond the limit the join shuffles instead (and adaptive execution may still
    broadcast once the real size is known).
    """
    return F.broadcast(df) if max_rows <= BROADCAST_MAX_ROWS else df


def area_count(zones: DataFrame) -> int:
    """Number of areas in the (small, one row per area) zone lookup."""
    return zones.select("area_id").distinct().count()
