"""Run the streaming jobs over a stored delivery table and return what they
wrote.

Each runner processes everything available (``availableNow``) and waits.
Outputs and checkpoints go under ``out_root``, by default a new folder under
the cluster's shared ``spark.checkpoint.dir``. Running a runner again with
the same ``out_root`` resumes from its checkpoints and adds only new input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens import schemas
from fleetlens.plans import sql_parts as sql
from fleetlens.session import new_work_dir
from fleetlens.sources.tables import path_exists, read_parquet, read_table, table_path
from fleetlens.sources.versions import file_counts, merge_files
from fleetlens.streaming.jobs import (
    LOG_SCHEMA,
    REFRESH_SECONDS,
    PublishedRegister,
    RegisterSnapshot,
    read_fuel_diffs,
    read_log_output,
    read_theft_alerts,
    start_fuel_diff,
    start_fuel_theft,
    start_iot_log,
    start_telemetry_app,
    start_window_counts,
    window_counts,
)
from fleetlens.sources.messages import read_message_stream, write_in_order
from fleetlens.streaming.silence import SILENT_SECONDS, current_alarms, start_silence_alarm

LOG_OUTPUT = ["seq", "timestamp", "id", "fuel_level", "location", "lon", "lat", "type",
              "brand", "year"]
THEFT_OUTPUT = ["seq", "id", "timestamp", "location", "lon", "lat", "fuel_level", "fuel_diff"]
#: Deliveries in one file of a replay, at most about so many.
REPLAY_FILE_ROWS = 250_000


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def iot_log_stream(spark: SparkSession, root: str, out_root: str | None = None,
                   refresh_seconds: float = REFRESH_SECONDS,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode, validate and enrich every delivery into the enriched log;
    rejects go to ``<out_root>/rejects`` with their reason."""
    out_root = out_root or new_work_dir(spark, "iot-log-stream")
    messages = read_message_stream(spark, table_path(root, "gps_messages"),
                                   max_files_per_trigger)
    snapshot = RegisterSnapshot(spark, table_path(root, "equipment"), refresh_seconds)
    q = start_iot_log(messages, snapshot, f"{out_root}/iot_log",
                      f"{out_root}/_checkpoints/iot_log", rejects_path=f"{out_root}/rejects")
    _await([q])
    return read_log_output(spark, f"{out_root}/iot_log").select(*LOG_OUTPUT)


def _replayed(spark: SparkSession, root: str, out_root: str, batches: int) -> DataFrame:
    """The stored deliveries as a stream that takes ``batches`` micro-batches. They are copied
    to files in order of arrival, once for each ``out_root``. A batch has as many files as its
    deliveries ask for, since each file is sorted and written by one task."""
    path = f"{out_root}/messages"
    if not path_exists(spark, path):
        messages = read_table(spark, root, "gps_messages")
        write_in_order(messages, path, batches * max(1, math.ceil(messages.count() / batches / REPLAY_FILE_ROWS)))
    files = len(read_parquet(spark, path, schemas.GPS_MESSAGES).inputFiles())
    return read_message_stream(spark, path, max(1, math.ceil(files / batches)))


def live_dimension_refresh(spark: SparkSession, root: str, out_root: str | None = None,
                           refresh_seconds: int = REFRESH_SECONDS, batches: int = 6) -> DataFrame:
    """The enriched-log stream with the register as it stood at the last refresh before each
    reading was published. A refresh changes only readings published after it."""
    out_root = out_root or new_work_dir(spark, "live-refresh")
    register = PublishedRegister(spark, table_path(root, "equipment"), refresh_seconds)
    _await([start_iot_log(_replayed(spark, root, out_root, batches), register, f"{out_root}/iot_log",
                          f"{out_root}/_checkpoints/iot_log", rejects_path=f"{out_root}/rejects")])
    return read_log_output(spark, f"{out_root}/iot_log").select(*LOG_OUTPUT)


def compact_iot_log(spark: SparkSession, root: str, out_root: str | None = None, batches: int = 6) -> DataFrame:
    """Stream the deliveries into the enriched log and merge the small files this leaves.

    Returns per date its ``readings`` and the ``files`` that hold them. Run again with the same
    ``out_root``, it takes only new deliveries and merges only dates that got some.
    """
    out_root = out_root or new_work_dir(spark, "compact-log")
    path = f"{out_root}/iot_log"
    register = RegisterSnapshot(spark, table_path(root, "equipment"))
    _await([start_iot_log(_replayed(spark, root, out_root, batches), register, path,
                          f"{out_root}/_checkpoints/iot_log", rejects_path=f"{out_root}/rejects")])
    merge_files(spark, path, StructType.fromDDL(LOG_SCHEMA + ", batch_id long"))
    files = [(name.partition("=")[2], n) for name, n in file_counts(spark, path).items()]
    counts = spark.createDataFrame(files, "day string, files long").select(F.to_date("day").alias("event_date"), "files")
    readings = read_log_output(spark, path).groupBy("event_date").agg(F.count(F.lit(1)).alias("readings"))
    return readings.join(counts, "event_date").select("event_date", "readings", "files")


def fuel_theft_stream(spark: SparkSession, root: str, out_root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-device arrival-order fuel difference with state; alerts only."""
    out_root = out_root or new_work_dir(spark, "fuel-theft-stream")
    messages = read_message_stream(spark, table_path(root, "gps_messages"),
                                   max_files_per_trigger)
    q = start_fuel_theft(messages, f"{out_root}/fuel_theft",
                         f"{out_root}/_checkpoints/fuel_theft")
    _await([q])
    return read_theft_alerts(spark, f"{out_root}/fuel_theft").select(*THEFT_OUTPUT)


def stateful_fuel_diff_stream(spark: SparkSession, root: str, out_root: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-device arrival-order fuel difference of every valid delivery."""
    out_root = out_root or new_work_dir(spark, "fuel-diff-stream")
    messages = read_message_stream(spark, table_path(root, "gps_messages"),
                                   max_files_per_trigger)
    q = start_fuel_diff(messages, f"{out_root}/fuel_diff", f"{out_root}/_checkpoints/fuel_diff")
    _await([q])
    return read_fuel_diffs(spark, f"{out_root}/fuel_diff")


def silent_machine_alarm(spark: SparkSession, root: str, out_root: str | None = None,
                         silent_s: int = SILENT_SECONDS, batches: int = 3) -> DataFrame:
    """Alarms for machines that sent nothing for ``silent_s`` seconds, raised while they
    were still silent, up to the end of the stream."""
    out_root = out_root or new_work_dir(spark, "silence-alarm")
    alarms, checkpoint = f"{out_root}/alarms", f"{out_root}/_checkpoints/alarms"
    _await([start_silence_alarm(_replayed(spark, root, out_root, batches), alarms, checkpoint, silent_s)])
    return current_alarms(spark, alarms, checkpoint, silent_s)


def telemetry_stream_app(spark: SparkSession, root: str, out_root: str | None = None,
                         refresh_seconds: float = REFRESH_SECONDS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both outputs from one source definition and report the rows each
    output table holds: ``name, rows``."""
    out_root = out_root or new_work_dir(spark, "telemetry-app")
    queries = start_telemetry_app(spark, table_path(root, "gps_messages"),
                                  table_path(root, "equipment"), out_root, refresh_seconds,
                                  max_files_per_trigger)
    _await(queries)
    log_rows = read_log_output(spark, f"{out_root}/iot_log").agg(F.count(F.lit(1)).alias("rows"))
    theft_rows = read_theft_alerts(spark, f"{out_root}/fuel_theft").agg(
        F.count(F.lit(1)).alias("rows"))
    return (log_rows.select(F.lit("iot_log").alias("name"), "rows")
            .unionByName(theft_rows.select(F.lit("fuel_theft").alias("name"), "rows")))


def window_message_counts_stream(spark: SparkSession, root: str, out_root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries and rejects per 30-second window of publish time."""
    out_root = out_root or new_work_dir(spark, "window-counts")
    messages = read_message_stream(spark, table_path(root, "gps_messages"),
                                   max_files_per_trigger)
    q = start_window_counts(messages, f"{out_root}/window_counts",
                            f"{out_root}/_checkpoints/window_counts")
    _await([q])
    return window_counts(spark, f"{out_root}/window_counts")


# Expected-result SQL (DuckDB) stating what the stream runners leave in their
# output tables once the whole input is processed.
_V = sql.VALID_READINGS
_LOG = f"""(SELECT r.seq, {sql.ntz("r.epoch_s")} AS timestamp, r.id, r.fuel_level,
       'POINT(' || CAST(r.y AS VARCHAR) || ' ' || CAST(r.x AS VARCHAR) || ')' AS location,
       r.y AS lon, r.x AS lat, s.type, s.brand, s.year_date AS year
  FROM {_V} r LEFT JOIN {sql.SNAPSHOT} s ON r.id = s.id)"""
_THEFT = f"""(SELECT seq, id, {sql.ntz("epoch_s")} AS timestamp,
       'POINT(' || CAST(y AS VARCHAR) || ' ' || CAST(x AS VARCHAR) || ')' AS location,
       y AS lon, x AS lat, fuel_level, fuel_diff
  FROM {sql.arrival_diff(_V, "epoch_s")} WHERE fuel_diff < -10)"""

IOT_LOG_STREAM_SQL = f"SELECT * FROM {_LOG}"

FUEL_THEFT_STREAM_SQL = f"SELECT * FROM {_THEFT}"

STATEFUL_FUEL_DIFF_STREAM_SQL = f"""
SELECT seq, id, epoch_s, fuel_level, fuel_diff FROM {sql.arrival_diff(_V, "epoch_s")}"""

TELEMETRY_STREAM_APP_SQL = f"""
SELECT 'iot_log' AS name, count(*) AS rows FROM {_LOG}
UNION ALL SELECT 'fuel_theft' AS name, count(*) AS rows FROM {_THEFT}"""

WINDOW_MESSAGE_COUNTS_STREAM_SQL = f"""
SELECT to_timestamp(floor(epoch(m.publish_time) / 30) * 30) AS window_start,
       to_timestamp(floor(epoch(m.publish_time) / 30) * 30 + 30) AS window_end,
       count(*) AS deliveries, count(*) FILTER (WHERE v.seq IS NULL) AS rejected
  FROM gps_messages m LEFT JOIN (SELECT seq FROM {_V}) v ON m.seq = v.seq
 GROUP BY 1, 2"""

SILENT_MACHINE_ALARM_SQL = f"""
WITH heard AS (SELECT DISTINCT r.id, m.publish_time AS t FROM {_V} r JOIN gps_messages m ON r.seq = m.seq),
     next AS (SELECT id, t, coalesce(lead(t) OVER (PARTITION BY id ORDER BY t), (SELECT max(t) FROM heard)) AS until
                FROM heard)
SELECT id, t AS last_heard, t + INTERVAL 300 SECONDS AS alarm_at FROM next WHERE until - t >= INTERVAL 300 SECONDS"""
