"""Run the batch jobs over the tables under ``root``.

Tables written by a run go under ``out_root``, by default a new folder under
the cluster's shared ``spark.checkpoint.dir``; each runner returns the rows
its job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.enrich import equipment_snapshot, first_match_join
from fleetlens.operators.recovered import merged_readings, valid_recovered
from fleetlens.plans import jobs
from fleetlens.plans.common import readings
from fleetlens.session import new_work_dir
from fleetlens.sources.tables import append_partitioned, read_parquet, read_table, table_path


def latest_log_date(spark: SparkSession, root: str):
    """The UTC date of the latest reading in the log (one aggregate row)."""
    value = read_table(spark, root, "iot_log").agg(F.max("timestamp")).first()[0]
    return value.date() if value is not None else None


def speeding_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The incremental speeding job after the recorded violations, which are
    copied to ``<out_root>/speeding``; returns the rows it appended there."""
    out_root = out_root or new_work_dir(spark, "speeding-job")
    append_partitioned(read_table(spark, root, "speeding"), f"{out_root}/speeding")
    return jobs.speeding_job(spark, table_path(root, "iot_log"), f"{out_root}/speeding")


def daily_fuel_job(spark: SparkSession, root: str, out_root: str | None = None,
                   as_of=None) -> DataFrame:
    """The daily fuel job for ``as_of`` (default today, UTC), appending to
    ``<out_root>/fuel_drop``."""
    out_root = out_root or new_work_dir(spark, "daily-fuel")
    return jobs.daily_fuel_job(spark, table_path(root, "iot_log"), f"{out_root}/fuel_drop",
                               as_of)


def daily_fuel_rerun_safe(spark: SparkSession, root: str, out_root: str | None = None,
                          as_of=None) -> DataFrame:
    """The rerunnable daily fuel job for ``as_of`` (default: the date of
    the latest reading in the log), replacing its event-date partitions of
    ``<out_root>/fuel_drop``."""
    out_root = out_root or new_work_dir(spark, "daily-fuel-rerun")
    if as_of is None:
        as_of = latest_log_date(spark, root)
    return jobs.daily_fuel_rerun_safe(spark, table_path(root, "iot_log"),
                                      f"{out_root}/fuel_drop", as_of)


def daily_fuel_catch_up(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The fuel drop of every date of the log, in ``<out_root>/fuel_drop``."""
    out_root = out_root or new_work_dir(spark, "fuel-catch-up")
    return jobs.daily_fuel_catch_up(spark, table_path(root, "iot_log"), f"{out_root}/fuel_drop")


def merge_recovered_readings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Streamed readings and those recovered from unit storage, each once and
    enriched, written to ``<out_root>/merged_log``."""
    out_root = out_root or new_work_dir(spark, "merged-readings")
    recovered = valid_recovered(read_table(spark, root, "offline_readings"))
    merged = merged_readings(readings(spark, root), recovered)
    snapshot = equipment_snapshot(read_table(spark, root, "equipment"))
    path = f"{out_root}/merged_log"
    out = first_match_join(merged, snapshot)
    out.write.mode("overwrite").parquet(path)
    return read_parquet(spark, path, out.schema)


def fuel_theft_backfill_job(spark: SparkSession, root: str,
                            out_root: str | None = None) -> DataFrame:
    """Rebuild theft alerts from the log into ``<out_root>/fuel_theft``."""
    out_root = out_root or new_work_dir(spark, "theft-backfill")
    return jobs.fuel_theft_backfill_job(spark, table_path(root, "iot_log"),
                                        f"{out_root}/fuel_theft")


def dedup_log_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the deduplicated log to ``<out_root>/iot_log_dedup``."""
    out_root = out_root or new_work_dir(spark, "dedup-log")
    return jobs.dedup_log_job(spark, table_path(root, "iot_log"), f"{out_root}/iot_log_dedup")


def quarantine_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write rejected deliveries to ``<out_root>/rejects``."""
    out_root = out_root or new_work_dir(spark, "quarantine")
    return jobs.quarantine_job(spark, table_path(root, "gps_messages"), f"{out_root}/rejects")


def replay_offline_readings(spark: SparkSession, root: str, out_root: str | None = None,
                            files: int | None = None) -> DataFrame:
    """Publish recovered readings to ``<out_root>/replay`` for a replay."""
    out_root = out_root or new_work_dir(spark, "replay")
    return jobs.replay_offline_readings(spark, table_path(root, "offline_readings"),
                                        f"{out_root}/replay", files)
