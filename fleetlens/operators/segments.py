"""Segments between consecutive readings of a device in event order.

A segment joins a reading to the device's previous reading, ordered by
event time and then by arrival number. Its distance is the great-circle
distance between the two WKT points; its duration the whole seconds between
the two timestamps; its speed distance over duration, undefined for zero
seconds or a missing point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import haversine_m, with_lon_lat
from fleetlens.functions.timeutil import seconds_between
from fleetlens.operators.sequence import EVENT_BUCKET_SECONDS, event_bucket, with_previous

# Speeds strictly above this many metres per second are violations.
SPEED_LIMIT_MPS = 40.0

EVENT_ORDER = ("timestamp", "seq")


def with_points(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from the WKT ``location`` (NULL when it
    does not parse as two finite numbers)."""
    return with_lon_lat(df, location)


def previous_in_event_order(df: DataFrame, cols, key: str = "id",
                            bucket_seconds: int = EVENT_BUCKET_SECONDS,
                            distinct: bool = False, also: tuple | None = None) -> DataFrame:
    """Add ``prev_<c>`` of the device's previous row by (timestamp, seq) and
    ``has_prev``; with ``distinct`` exact duplicate rows count once; ``also``
    as in ``with_previous``."""
    return with_previous(df, cols, key=key, order=list(EVENT_ORDER),
                         bucket=event_bucket("timestamp", bucket_seconds), distinct=distinct,
                         also=also)


def with_segments(df: DataFrame, key: str = "id",
                  bucket_seconds: int = EVENT_BUCKET_SECONDS, extra=(),
                  distinct: bool = False, fix_distance: str | None = None) -> DataFrame:
    """Add the segment ending at each row.

    Needs ``timestamp``, ``seq``, ``lon`` and ``lat``. Adds
    ``prev_timestamp``, ``prev_seq``, ``prev_lon``, ``prev_lat``,
    ``has_prev``, ``seconds``, ``metres`` and ``speed``, and ``prev_<c>``
    for every column in ``extra``. With ``distinct`` exact duplicate rows
    count once. With ``fix_distance`` a column of that name holds, for a
    row with a point, the distance from the device's previous row that has
    one (computed in the same pass).
    """
    cols = ["timestamp", "seq", "lon", "lat", *extra]
    has_point = F.col("lon").isNotNull()
    also = (has_point, ["lon", "lat"], "__fix_prev_") if fix_distance else None
    out = previous_in_event_order(df, cols, key, bucket_seconds, distinct, also)
    seconds = seconds_between(F.col("timestamp"), F.col("prev_timestamp"))
    metres = haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    out = (out.withColumn("seconds", seconds)
           .withColumn("metres", metres)
           .withColumn("speed", F.when(F.col("seconds") > 0, F.col("metres") / F.col("seconds"))))
    if fix_distance:
        dist = haversine_m(F.col("__fix_prev_lat"), F.col("__fix_prev_lon"), F.col("lat"),
                           F.col("lon"))
        out = out.withColumn(fix_distance, F.when(has_point, dist)).drop(
            "__fix_prev_lon", "__fix_prev_lat")
    return out


def violations(df: DataFrame, limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """Rows of a segmented frame whose speed is strictly above the limit."""
    return df.where(F.col("speed") > F.lit(limit_mps))
