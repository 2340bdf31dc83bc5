"""Fuel rules.

Two rules are in use and their signs differ on purpose:

* the arrival-order rule of the stream: per device in arrival order, the
  difference to the previous arrival, ``current - previous`` when the reading
  is not older than the previous one, else ``previous - current``; a loss is
  negative, and a reading is a theft alert when the difference is below -10;
* the event-order drop of the daily report: per device ordered by event
  time, ``previous - current``; a loss is positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.sequence import (
    ARRIVAL_BUCKET_ROWS,
    EVENT_BUCKET_SECONDS,
    arrival_buckets,
    event_bucket,
    with_previous,
)

# A fall of more than this many fuel units between readings is a theft.
THEFT_THRESHOLD = 10.0


def arrival_fuel_diff(df: DataFrame, time_col: str = "timestamp", key: str = "id",
                      seq: str = "seq", fuel: str = "fuel_level",
                      bucket_rows: int = ARRIVAL_BUCKET_ROWS,
                      distinct: bool = False) -> DataFrame:
    """Add ``fuel_diff`` by the arrival-order rule (a loss is negative).

    NULL on a device's first arrival and when either level is NULL. With
    ``distinct`` exact duplicate rows count once.
    """
    out = with_previous(arrival_buckets(df, key, seq, bucket_rows), [time_col, fuel], key=key,
                        order=[seq], bucket=None, prefix="__p_",
                        has_prev="__has_prev", distinct=distinct)
    cur, prev = F.col(fuel), F.col("__p_" + fuel)
    diff = F.when(F.col(time_col) >= F.col("__p_" + time_col), cur - prev).otherwise(prev - cur)
    out = out.withColumn("fuel_diff", F.when(F.col("__has_prev"), diff))
    return out.drop("__p_" + time_col, "__p_" + fuel, "__has_prev")


def event_fuel_drop(df: DataFrame, key: str = "id", order=("timestamp", "seq"),
                    fuel: str = "fuel_level", out: str = "fuel_diff",
                    bucket_seconds: int = EVENT_BUCKET_SECONDS,
                    distinct: bool = False) -> DataFrame:
    """Add ``out`` = previous level minus this level in event order
    (a loss is positive); NULL on a first row or a NULL level. With
    ``distinct`` exact duplicate rows count once."""
    res = with_previous(df, [fuel], key=key, order=list(order),
                        bucket=event_bucket(order[0], bucket_seconds), prefix="__p_",
                        has_prev="__has_prev", distinct=distinct)
    res = res.withColumn(out, F.col("__p_" + fuel) - F.col(fuel))
    return res.drop("__p_" + fuel, "__has_prev")


def is_theft(diff: Column, threshold: float = THEFT_THRESHOLD) -> Column:
    """Arrival-order alert: the signed difference is strictly below -threshold."""
    return F.coalesce(diff < -threshold, F.lit(False))


def is_drop_theft(drop: Column, threshold: float = THEFT_THRESHOLD) -> Column:
    """Event-order alert: the drop is strictly above ``threshold``."""
    return F.coalesce(drop > threshold, F.lit(False))
