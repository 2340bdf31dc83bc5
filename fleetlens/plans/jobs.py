"""Batch jobs that write tables.

Output tables are parquet folders partitioned by ``event_date`` (the UTC
date of the row's event time), so readers prune by date. A job computes its rows
once: it keeps them in the shared checkpoint folder, writes them and returns them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.timeutil import as_date, lookback_start, ntz_literal, utc_day
from fleetlens.operators.segments import SPEED_LIMIT_MPS, previous_in_event_order
from fleetlens.plans.fuel_reports import fuel_drop_since, theft_alerts_by_arrival
from fleetlens.plans.message_reports import quarantined
from fleetlens.plans.speed_reports import speed_violations
from fleetlens.sources.messages import replay_messages, write_in_order
from fleetlens.session import checkpoint_root
from fleetlens.sources.tables import (
    BATCH_JOB,
    append_partitioned,
    path_exists,
    read_parquet,
    read_partitioned,
)
from fleetlens.sources.versions import replace_dates


def _append(rows: DataFrame, path: str, batch_id: int | None = None) -> DataFrame:
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    append_partitioned(rows, path, batch_id)
    return rows


def _replace_dates(rows: DataFrame, path: str, first: date, last: date | None = None) -> DataFrame:
    """Make ``rows`` all that a ``fuel_drop`` table holds from ``first`` to ``last``, and
    return its rows of those dates. Until all is written, readers find the old ones."""
    replace_dates(rows, path, lambda day: first <= day and (last is None or day <= last))
    table = read_partitioned(rows.sparkSession, path, schemas.FUEL_ROWS).where(F.col("event_date") >= F.lit(first))
    return table if last is None else table.where(F.col("event_date") <= F.lit(last))


def current_bookmark(spark: SparkSession, speeding_path: str):
    """Latest recorded violation time; None when the table is empty or
    missing (then every log row is examined)."""
    if not path_exists(spark, speeding_path):
        return None
    speeding = read_partitioned(spark, speeding_path, schemas.SPEEDING)
    return speeding.agg(F.max("timestamp")).first()[0]


def speeding_job(spark: SparkSession, iot_log_path: str, speeding_path: str,
                 limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """Append violations later than the latest recorded one to ``speeding``.

    The bookmark is read before the log and bound as a literal, so the
    returned rows (those appended by this run) do not change afterwards.
    Only log rows after the bookmark take part: each device's first such
    row has no predecessor. Rerunning with no new log rows appends nothing.
    """
    bookmark = current_bookmark(spark, speeding_path)
    rows = read_parquet(spark, iot_log_path, schemas.IOT_LOG)
    if bookmark is not None:
        rows = rows.where(F.col("timestamp") > ntz_literal(bookmark))
        if "event_date" in rows.columns:
            rows = rows.where(F.col("event_date") >= F.lit(bookmark.date()))
    found = speed_violations(rows, limit_mps).select("id", "timestamp", "location", "speed")
    return _append(found, speeding_path)


def daily_fuel_job(spark: SparkSession, iot_log_path: str, fuel_drop_path: str,
                   as_of=None) -> DataFrame:
    """Append the fuel drop of every reading since yesterday's midnight
    (relative to ``as_of``, default today UTC) to ``fuel_drop``.

    ``fuel_drop`` is kept apart from ``fuel_theft``: its loss is positive
    and it has no threshold. Returns the rows appended.
    """
    day = as_date(as_of)
    rows = fuel_drop_since(read_parquet(spark, iot_log_path, schemas.IOT_LOG), day)
    out = rows.select("id", "timestamp", "location", "fuel_level", "fuel_diff")
    return _append(out, fuel_drop_path)


def daily_fuel_rerun_safe(spark: SparkSession, iot_log_path: str, fuel_drop_path: str,
                          as_of=None) -> DataFrame:
    """The daily fuel job, replacing the event-date partitions it writes.

    Running it again with the same ``as_of`` leaves ``fuel_drop`` as it
    was; partitions before the lookback start are not touched. Returns the
    ``fuel_drop`` rows from the lookback start on, after the run.
    """
    day = as_date(as_of)
    rows = fuel_drop_since(read_parquet(spark, iot_log_path, schemas.IOT_LOG), day)
    out = rows.select("id", "timestamp", "location", "fuel_level", "fuel_diff") \
        .withColumn("event_date", utc_day("timestamp"))
    return _replace_dates(out, fuel_drop_path, lookback_start(day).date())


def daily_fuel_catch_up(spark: SparkSession, iot_log_path: str, fuel_drop_path: str) -> DataFrame:
    """Bring ``fuel_drop`` up to date for every date from the log's first to its
    last, as one run per date would: a device's first reading of a date has no
    fuel drop. Returns the rows of those dates."""
    rows = read_parquet(spark, iot_log_path, schemas.IOT_LOG).select(
        "seq", "id", "timestamp", "location", "fuel_level")
    first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
    rows = previous_in_event_order(rows, ["timestamp", "fuel_level"]).withColumn(
        "event_date", utc_day("timestamp"))
    drop = F.when(utc_day("prev_timestamp") == F.col("event_date"),
                  F.col("prev_fuel_level") - F.col("fuel_level"))
    out = rows.select("id", "timestamp", "location", "fuel_level", drop.alias("fuel_diff"), "event_date")
    if first is None:
        return out
    return _replace_dates(out, fuel_drop_path, first.date(), last.date())


def fuel_theft_backfill_job(spark: SparkSession, iot_log_path: str,
                            fuel_theft_path: str) -> DataFrame:
    """Append arrival-order theft alerts rebuilt from the log to
    ``fuel_theft`` and return them."""
    alerts = theft_alerts_by_arrival(read_parquet(spark, iot_log_path, schemas.IOT_LOG))
    return _append(alerts, fuel_theft_path, BATCH_JOB)


def dedup_log_job(spark: SparkSession, iot_log_path: str, out_path: str) -> DataFrame:
    """Write the log with sink repeats removed, partitioned by event date,
    and return the written table."""
    # Copies written by two micro-batches differ in the partition columns alone.
    rows = read_parquet(spark, iot_log_path, schemas.IOT_LOG).select(*schemas.IOT_LOG.fieldNames()).distinct()
    replace_dates(rows.withColumn("event_date", utc_day("timestamp")), out_path)
    cols = ["seq", "timestamp", "id", "fuel_level", "location", "type", "brand", "year"]
    return read_partitioned(spark, out_path, schemas.IOT_LOG).select(*cols)


def quarantine_job(spark: SparkSession, messages_path: str, rejects_path: str) -> DataFrame:
    """Write every undecodable or invalid delivery with its reason to its
    own table, apart from the log, and return it."""
    rejects = quarantined(read_parquet(spark, messages_path, schemas.GPS_MESSAGES))
    rejects.write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(rejects_path).select("seq", "reason", "value")


def replay_offline_readings(spark: SparkSession, offline_path: str, out_path: str,
                            files: int | None = None) -> DataFrame:
    """Publish recovered readings as deliveries for a replay through the
    streaming jobs, in files that arrive in ``seq`` order; returns the written rows."""
    readings = read_parquet(spark, offline_path, schemas.OFFLINE_READINGS)
    write_in_order(replay_messages(readings), out_path, files)
    return spark.read.parquet(out_path).select("seq", "key", "value")
