"""Live alarms for machines that stop reporting.

The clock is the greatest publish time so far, so an alarm needs no further message
of the silent machine, only one of any other. Publish times may run back a little from one
message to the next; a time is decided once the clock is ``SETTLED_SECONDS`` beyond its alarm.
Only times not yet decided are kept from batch to batch, some minutes' worth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.messages import valid_readings
from fleetlens.operators.sequence import EVENT_BUCKET_SECONDS, with_previous
from fleetlens.sources.tables import path_exists, read_parquet
from fleetlens.streaming.state import store_state, stored_state

SILENT_SECONDS = 300
#: Messages are published out of order by less than this.
SETTLED_SECONDS = 5
ALARM_SCHEMA = "id long, last_heard timestamp, alarm_at timestamp"
#: Microseconds; the row without an id holds the clock.
_HEARD = "id long, heard long"
_SECOND = 1_000_000


def _clock(heard: DataFrame) -> int | None:
    return heard.agg(F.max("heard")).first()[0]


def _silences(heard: DataFrame, silent_s: int) -> DataFrame:
    """Add ``silent``: whether the device's next time is missing or too far off."""
    # The next time is the previous one when time runs backwards.
    back = heard.withColumn("back", -F.col("heard"))
    bucket = F.floor(F.col("back") / F.lit(EVENT_BUCKET_SECONDS * _SECOND))
    after = with_previous(back, ["heard"], "id", ["back"], bucket, prefix="next_", distinct=True)
    quiet = F.col("next_heard") - F.col("heard") >= silent_s * _SECOND
    return after.select("id", "heard", F.coalesce(quiet, F.lit(True)).alias("silent"))


def _alarms(silences: DataFrame, due: Column, silent_s: int) -> DataFrame:
    return silences.where(F.col("silent") & due).select(
        "id", F.timestamp_micros("heard").alias("last_heard"),
        F.timestamp_micros(F.col("heard") + silent_s * _SECOND).alias("alarm_at"))


def start_silence_alarm(messages: DataFrame, alarms_path: str, checkpoint: str, silent_s: int = SILENT_SECONDS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append an alarm to ``alarms_path`` for every device that sends no valid message
    for ``silent_s`` seconds, once for each silence."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark, wait = batch.sparkSession, (silent_s + SETTLED_SECONDS) * _SECOND
        known = stored_state(spark, f"{checkpoint}/heard", batch_id, _HEARD)
        new = valid_readings(batch).select("id", F.unix_micros("publish_time").alias("heard")).distinct().persist()
        try:
            before, latest = _clock(known.where("id is null")), _clock(new)
            clock = max((t for t in (before, latest) if t is not None), default=None)
            if before is not None:
                # Older times are copies of messages whose silence is decided.
                new = new.where(F.col("heard") > before - wait)
            silences = _silences(known.where("id is not null").unionByName(new), silent_s).persist()
            decided = F.col("heard") <= (clock or 0) - wait
            (_alarms(silences, decided, silent_s).write.mode("overwrite")
             .parquet(f"{alarms_path}/batch_id={batch_id}"))
            rest = silences.where(~decided).select("id", "heard")
            store_state(rest.union(spark.createDataFrame([(None, clock)], _HEARD)), f"{checkpoint}/heard", batch_id)
            silences.unpersist()
        finally:
            new.unpersist()

    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_alarms(spark: SparkSession, alarms_path: str, checkpoint: str, silent_s: int = SILENT_SECONDS) -> DataFrame:
    """All alarms up to the clock: those appended, and the last few seconds' that the
    stream will append when its clock has moved on."""
    if not path_exists(spark, alarms_path):
        return spark.createDataFrame([], ALARM_SCHEMA)
    raised = read_parquet(spark, alarms_path, ALARM_SCHEMA).select("id", "last_heard", "alarm_at")
    last = read_parquet(spark, f"{checkpoint}/heard", _HEARD + ", written_by long")
    newest = last.agg(F.max("written_by")).first()[0]
    last = last.where(F.col("written_by") == newest)
    clock = _clock(last.where("id is null"))
    due = F.col("heard") <= (clock or 0) - silent_s * _SECOND
    return raised.unionByName(_alarms(_silences(last.where("id is not null").select("id", "heard"), silent_s), due, silent_s))
