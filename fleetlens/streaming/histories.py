"""Tables that streams and batch jobs fill together.

Every run takes an ``out_root``, by default a new folder under the cluster's
shared ``spark.checkpoint.dir``. Run again with the same folder, it resumes the
stream and adds only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.timeutil import ntz_literal
from fleetlens.operators.segments import violations, with_points, with_segments
from fleetlens.plans.common import log
from fleetlens.plans.fuel_reports import theft_alerts_by_arrival
from fleetlens.plans.jobs import current_bookmark
from fleetlens.session import checkpoint_root, new_work_dir
from fleetlens.sources.tables import (
    BATCH_JOB,
    append_partitioned,
    path_exists,
    read_partitioned,
    read_table,
)
from fleetlens.streaming import runs
from fleetlens.streaming.jobs import LOG_SCHEMA, THEFT_SCHEMA


def read_theft_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The alerts of a ``fuel_theft`` table with the ``source`` of each."""
    source = F.when(F.col("batch_id") == BATCH_JOB, "backfill").otherwise("stream")
    return read_partitioned(spark, path, THEFT_SCHEMA + ", batch_id long").select(
        source.alias("source"), "seq", "id", "timestamp", "location", "fuel_level", "fuel_diff")


def fuel_theft_ledger(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Alerts of the live stream and of the stored log in one table,
    ``<out_root>/fuel_theft``. The two sources are judged apart."""
    out_root = out_root or new_work_dir(spark, "theft-ledger")
    path = f"{out_root}/fuel_theft"
    runs.fuel_theft_stream(spark, root, out_root)
    recorded = read_theft_ledger(spark, path).where("source = 'backfill'").select("seq")
    found = theft_alerts_by_arrival(log(spark, root)).join(recorded, "seq", "left_anti")
    append_partitioned(found, path, BATCH_JOB)
    return read_theft_ledger(spark, path)


def messages_to_speeding(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store the streamed readings in the enriched log, then append the speed
    violations since the last recorded one to ``<out_root>/speeding``.

    The first run copies the stored log and the recorded violations to
    ``out_root``. Returns the violations that this run found.
    """
    out_root = out_root or new_work_dir(spark, "messages-to-speeding")
    log_path, speeding_path = f"{out_root}/iot_log", f"{out_root}/speeding"
    if not path_exists(spark, f"{out_root}/_copied"):
        append_partitioned(with_points(log(spark, root)), log_path, BATCH_JOB, again=True)
        append_partitioned(read_table(spark, root, "speeding"), speeding_path, again=True)
        # Written last: a first run that stopped before this copies both again.
        spark.range(1).write.parquet(f"{out_root}/_copied")
    runs.iot_log_stream(spark, root, out_root)
    rows = read_partitioned(spark, log_path, LOG_SCHEMA + ", batch_id long")
    bookmark = current_bookmark(spark, speeding_path)
    if bookmark is not None:
        rows = rows.where((F.col("event_date") >= F.lit(bookmark.date()))
                          & (F.col("timestamp") > ntz_literal(bookmark)))
    # Stored and streamed readings are numbered apart: stored ones come first.
    rows = rows.withColumn("seq", F.struct((F.col("batch_id") != BATCH_JOB).alias("streamed"), "seq"))
    checkpoint_root(spark)
    found = violations(with_segments(rows)).select(
        "id", "timestamp", "lon", "lat", "type", "speed", "location").checkpoint(eager=True)
    append_partitioned(found.select(*schemas.SPEEDING.fieldNames()), speeding_path)
    return found.drop("location")
