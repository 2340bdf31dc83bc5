"""The streaming jobs.

* ``start_iot_log``: decode every delivery, route rejects with their reason
  to a rejects table, enrich valid readings from the equipment register
  (reloaded when older than ``refresh_seconds``) and append them to the
  enriched log, partitioned by event date.
* ``start_fuel_theft``: the per-device arrival-order fuel difference with
  state kept between micro-batches; alerts (a fall of more than 10) go to ``fuel_theft``.
* ``start_fuel_diff``: the same difference for every reading.
* ``start_window_counts``: deliveries and rejects per 30-second window of
  publish time, for feed monitoring.
* ``start_telemetry_app``: the enriched-log and fuel-theft outputs from one
  source definition, each with its own checkpoint.

Writes are exactly once across restarts: every micro-batch has its own
partition, named for the batch id, below the event date, and a batch replayed
after a failure replaces it. Batch jobs may append to the same tables.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import schemas
from fleetlens.functions.geo import wkt_point
from fleetlens.functions.messages import decode_body, with_rejection_reason
from fleetlens.functions.timeutil import epoch_to_ntz, floor_instant_to_seconds, utc_day
from fleetlens.operators.enrich import enrich_as_published, equipment_snapshot
from fleetlens.operators.fuel import THEFT_THRESHOLD, is_theft
from fleetlens.session import checkpoint_root
from fleetlens.sources.messages import read_message_stream
from fleetlens.sources.tables import append_partitioned, read_parquet, read_partitioned
from fleetlens.streaming.fuel_state import fuel_diff_with_state

# The equipment register is reloaded when the loaded snapshot is older than
# this many seconds.
REFRESH_SECONDS = 3600
WINDOW_SECONDS = 30

LOG_SCHEMA = ("seq long, timestamp timestamp_ntz, id long, fuel_level double, location string, "
              "lon double, lat double, type string, brand string, year date")
THEFT_SCHEMA = ("seq long, id long, timestamp timestamp_ntz, location string, lon double, "
                "lat double, fuel_level double, fuel_diff double")
DIFF_SCHEMA = "seq long, id long, epoch_s long, fuel_level double, fuel_diff double"
WINDOW_SCHEMA = "window_start timestamp, deliveries long, rejected long, batch_id long"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


LOG_COLUMNS = _names(LOG_SCHEMA)


def decoded(messages: DataFrame) -> DataFrame:
    """Deliveries with their reading fields, ``reason`` (NULL when valid),
    zoneless ``timestamp``, ``lon``, ``lat`` and WKT ``location``."""
    d = with_rejection_reason(messages, keep_fields=True)
    return (d.withColumn("timestamp", epoch_to_ntz(F.col("epoch_s")))
            .withColumn("lon", F.col("y")).withColumn("lat", F.col("x"))
            .withColumn("location", wkt_point(F.col("y"), F.col("x"))))


def valid_stream(messages: DataFrame) -> DataFrame:
    """Only the valid readings of a delivery stream, decoded."""
    d = decode_body(messages).where(F.col("valid"))
    return (d.withColumn("timestamp", epoch_to_ntz(F.col("epoch_s")))
            .withColumn("lon", F.col("y")).withColumn("lat", F.col("x"))
            .withColumn("location", wkt_point(F.col("y"), F.col("x"))))


@dataclass
class RegisterSnapshot:
    """The equipment snapshot used for enrichment, reloaded when stale.

    A reload replaces the previous snapshot; rows already written keep the
    values they were enriched with.
    """

    spark: SparkSession
    equipment_path: str
    refresh_seconds: float = REFRESH_SECONDS
    clock: Callable[[], float] = time.time
    loaded_at: float | None = None
    loads: int = 0
    frame: DataFrame | None = field(default=None, repr=False)

    def current(self) -> DataFrame:
        now = self.clock()
        if self.frame is None or now - self.loaded_at >= self.refresh_seconds:
            checkpoint_root(self.spark)
            eq = read_parquet(self.spark, self.equipment_path, schemas.EQUIPMENT)
            # A reliable checkpoint in the shared folder pins the snapshot:
            # a lost executor re-reads these rows, not a register that may
            # have changed since the refresh.
            self.frame = equipment_snapshot(eq).select(
                "id", "type", "brand", F.col("year_date").alias("year")).checkpoint(eager=True)
            self.loaded_at = now
            self.loads += 1
        return self.frame

    def enrich(self, readings: DataFrame) -> DataFrame:
        return readings.join(self.current(), "id", "left")


@dataclass
class PublishedRegister:
    """Enrichment from the register as of each reading's last hourly refresh.

    Publish time is the clock. A micro-batch in which an hour begins is thus enriched
    from both snapshots, and a batch run again gets the same values.
    """

    spark: SparkSession
    equipment_path: str
    refresh_seconds: int = REFRESH_SECONDS

    def enrich(self, readings: DataFrame) -> DataFrame:
        equipment = read_parquet(self.spark, self.equipment_path, schemas.EQUIPMENT)
        return enrich_as_published(readings, equipment, self.refresh_seconds).withColumnRenamed("year_date", "year")


def _log_writer(register: RegisterSnapshot | PublishedRegister, log_path: str, rejects_path: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        d = decoded(batch).persist()
        try:
            valid = d.where(F.col("reason").isNull())
            enriched = register.enrich(valid.select(
                "publish_time", *[c for c in LOG_COLUMNS if c not in ("type", "brand", "year")])).select(*LOG_COLUMNS)
            append_partitioned(enriched, log_path, batch_id)
            if rejects_path:
                (d.where(F.col("reason").isNotNull()).select("seq", "reason", "value")
                 .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}"))
        finally:
            d.unpersist()
    return write


def start_iot_log(messages: DataFrame, register: RegisterSnapshot | PublishedRegister, log_path: str,
                  checkpoint: str, rejects_path: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the enriched-log stream from a delivery stream."""
    return (messages.writeStream.foreachBatch(_log_writer(register, log_path, rejects_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _start_fuel(messages: DataFrame, checkpoint: str, trigger: dict | None,
                write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Start a stream that hands ``write`` each micro-batch of valid readings
    with their arrival-order ``fuel_diff``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        readings = valid_stream(batch).select("seq", "id", "epoch_s", "timestamp", "location",
                                              "lon", "lat", "fuel_level").persist()
        try:
            write(fuel_diff_with_state(readings, batch_id, f"{checkpoint}/fuel_state"), batch_id)
        finally:
            readings.unpersist()

    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_fuel_theft(messages: DataFrame, alerts_path: str, checkpoint: str,
                     threshold: float = THEFT_THRESHOLD,
                     trigger: dict | None = None) -> StreamingQuery:
    """Start the fuel-theft stream: alerts appended to ``alerts_path``."""
    def write(diffs: DataFrame, batch_id: int) -> None:
        alerts = diffs.where(is_theft(F.col("fuel_diff"), threshold)).select(*_names(THEFT_SCHEMA))
        append_partitioned(alerts, alerts_path, batch_id)

    return _start_fuel(messages, checkpoint, trigger, write)


def start_fuel_diff(messages: DataFrame, out_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start the stream of every reading's arrival-order ``fuel_diff``."""
    def write(diffs: DataFrame, batch_id: int) -> None:
        (diffs.select(*_names(DIFF_SCHEMA)).write.mode("overwrite")
         .parquet(f"{out_path}/batch_id={batch_id}"))

    return _start_fuel(messages, checkpoint, trigger, write)


def _window_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
    return write


def start_window_counts(messages: DataFrame, out_path: str, checkpoint: str,
                        window_seconds: int = WINDOW_SECONDS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the feed monitor: per window of publish time, deliveries and
    rejects. Updated windows of each batch are written under the batch id;
    ``window_counts`` reads the latest value of each window."""
    d = decode_body(messages)
    start = floor_instant_to_seconds(F.col("publish_time"), window_seconds)
    counts = d.groupBy(start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(~F.col("valid"), True)).alias("rejected"))
    return (counts.writeStream.outputMode("update").foreachBatch(_window_writer(out_path))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def window_counts(spark: SparkSession, out_path: str,
                  window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The monitor's current result: the latest update of every window."""
    rows = read_parquet(spark, out_path, WINDOW_SCHEMA)
    latest = rows.groupBy("window_start").agg(
        F.max_by(F.struct("deliveries", "rejected"), F.col("batch_id")).alias("c"))
    return latest.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_end"),
        F.col("c.deliveries").alias("deliveries"), F.col("c.rejected").alias("rejected"))


def read_log_output(spark: SparkSession, log_path: str) -> DataFrame:
    """The enriched log written by ``start_iot_log``."""
    return read_partitioned(spark, log_path, LOG_SCHEMA)


def read_theft_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts in ``fuel_theft``: streamed and backfilled ones."""
    return read_partitioned(spark, alerts_path, THEFT_SCHEMA)


def read_fuel_diffs(spark: SparkSession, out_path: str) -> DataFrame:
    """The differences written by ``start_fuel_diff``."""
    return read_parquet(spark, out_path, DIFF_SCHEMA).select(*_names(DIFF_SCHEMA))


def start_telemetry_app(spark: SparkSession, messages_path: str, equipment_path: str,
                        out_root: str, refresh_seconds: float = REFRESH_SECONDS,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Run the enriched-log and fuel-theft outputs from one source
    definition. Tables and checkpoints live under ``out_root``."""
    messages = read_message_stream(spark, messages_path, max_files_per_trigger)
    snapshot = RegisterSnapshot(spark, equipment_path, refresh_seconds)
    log_q = start_iot_log(messages, snapshot, f"{out_root}/iot_log",
                          f"{out_root}/_checkpoints/iot_log",
                          rejects_path=f"{out_root}/rejects", trigger=trigger)
    theft_q = start_fuel_theft(messages, f"{out_root}/fuel_theft",
                               f"{out_root}/_checkpoints/fuel_theft", trigger=trigger)
    return [log_q, theft_q]
