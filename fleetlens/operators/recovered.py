"""Readings recovered from unit storage, merged with those that were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import is_finite
from fleetlens.functions.messages import in_range

READING = ["id", "epoch_s", "x", "y", "fuel_level"]


def valid_recovered(rows: DataFrame) -> DataFrame:
    """Recovered readings that would be accepted if a unit sent them."""
    return rows.where(in_range("epoch_s", "x", "y") & F.col("id").isNotNull() & is_finite("fuel_level"))


def merged_readings(streamed: DataFrame, recovered: DataFrame) -> DataFrame:
    """Each reading of either source once, with its ``source``: ``stream``,
    ``offline`` or ``both``. Readings are the same if all five values are."""
    both = (streamed.select(*READING, F.lit("stream").alias("source"))
            .unionByName(recovered.select(*READING, F.lit("offline").alias("source"))))
    first, last = F.min("source"), F.max("source")
    return both.groupBy(*READING).agg(F.when(first == last, first).otherwise("both").alias("source"))
