"""Loaders shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.messages import valid_readings
from fleetlens.functions.timeutil import epoch_to_ntz
from fleetlens.operators.segments import with_points
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import read_table


def log(spark: SparkSession, root: str) -> DataFrame:
    """The stored enriched log, every row as written."""
    return read_table(spark, root, "iot_log")


def distinct_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored log with exact duplicate rows (sink repeats) once."""
    return log(spark, root).distinct()


def located(df: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from ``location``."""
    return with_points(df)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries of the raw stream with their decoded reading fields.

    Columns: the gps_messages columns (``value`` dropped) plus ``epoch_s``,
    ``id`` (from the body), ``x`` (latitude), ``y`` (longitude),
    ``fuel_level`` and ``timestamp`` (zoneless UTC).
    """
    msgs = read_table(spark, root, "gps_messages")
    return (valid_readings(msgs)
            .withColumn("timestamp", epoch_to_ntz(F.col("epoch_s")))
            .drop("value"))


def decoded_readings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` of the valid deliveries, decoded once and kept in the cluster's
    checkpoint folder, for reports that read them several times."""
    checkpoint_root(spark)
    return readings(spark, root).select(*columns).checkpoint()
