"""Reports over the raw message stream and recovered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import is_finite, wkt_point
from fleetlens.functions.messages import encode_body, with_rejection_reason
from fleetlens.functions.timeutil import (
    epoch_to_instant,
    epoch_to_ntz,
    floor_to_seconds,
    ntz_to_iso,
    utc_day,
)
from fleetlens.operators.fuel import THEFT_THRESHOLD, arrival_fuel_diff, is_theft
from fleetlens.operators.sequence import (
    ARRIVAL_BUCKET_ROWS,
    EVENT_BUCKET_SECONDS,
    arrival_buckets,
    with_previous,
)
from fleetlens.plans import sql_parts as sql
from fleetlens.plans.common import decoded_readings, readings
from fleetlens.sources.tables import read_table

# The stream assigns event-time windows of this many seconds.
WINDOW_SECONDS = 30


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries as typed readings (x latitude, y longitude)."""
    return readings(spark, root).select("seq", "publish_time", "epoch_s", "id", "x", "y",
                                        "fuel_level")


def quarantined(messages: DataFrame) -> DataFrame:
    """Deliveries that cannot become a reading: ``seq, reason, value``."""
    return (with_rejection_reason(messages)
            .where(F.col("reason").isNotNull()).select("seq", "reason", "value"))


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every raw delivery that fails, with the first failing check."""
    return quarantined(read_table(spark, root, "gps_messages"))


def normalized(r: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Stored reading form of decoded readings: UTC time, ISO text, event
    time, its fixed window and the WKT point ``POINT(y x)``."""
    event_time = epoch_to_instant(F.col("epoch_s"))
    start = epoch_to_instant(F.col("epoch_s") - F.pmod(F.col("epoch_s"), F.lit(window_seconds)))
    return r.select(
        "seq", "id",
        epoch_to_ntz(F.col("epoch_s")).alias("timestamp"),
        ntz_to_iso(epoch_to_ntz(F.col("epoch_s"))).alias("iso"),
        event_time.alias("event_time"),
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_end"),
        wkt_point(F.col("y"), F.col("x")).alias("location"),
        "fuel_level")


def normalize_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per valid delivery, the stored reading form."""
    return normalized(readings(spark, root))


def event_time_windows(spark: SparkSession, root: str,
                       window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Valid readings per device and fixed event-time window."""
    r = readings(spark, root)
    start = floor_to_seconds(F.col("timestamp"), window_seconds)
    return (r.groupBy("id", start.alias("window_start")).agg(F.count(F.lit(1)).alias("readings"))
            .select("id", "window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS"))
                    .alias("window_end"), "readings"))


def active_devices_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact deliveries, messages and devices per UTC day of event time."""
    r = readings(spark, root).withColumn("day", utc_day("timestamp"))
    return r.groupBy("day").agg(F.count(F.lit(1)).alias("deliveries"),
                                F.count_distinct("message_id").alias("messages"),
                                F.count_distinct("id").alias("devices"))


def approx_active_devices_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day (HyperLogLog++ sketches,
    merged across tasks; relative error about ``rsd``)."""
    r = readings(spark, root).withColumn("day", utc_day("timestamp"))
    return r.groupBy("day").agg(F.approx_count_distinct("id", rsd).alias("devices"))


def arrival_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of publish time minus event time per UTC day,
    counting each message once (its first valid delivery)."""
    r = readings(spark, root)
    first = r.groupBy("message_id").agg(
        F.min_by(F.struct("publish_time", "epoch_s", "timestamp"), F.col("seq")).alias("m"))
    delay = F.unix_micros(F.col("m.publish_time")) / F.lit(1e6) - F.col("m.epoch_s")
    d = first.select(utc_day(F.col("m.timestamp")).alias("day"), delay.alias("delay_s"))
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once, with copies and arrival spread."""
    m = read_table(spark, root, "gps_messages")
    return (m.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"),
                 F.count_distinct("value").alias("values"))
            .where(F.col("copies") >= 2)
            .select("message_id", "copies", "first_seq", "last_seq",
                    (F.col("values") == 1).alias("same_value")))


def message_key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries whose ordering key is missing or names another
    device than the body."""
    r = readings(spark, root)
    problem = (F.when(F.col("key").isNull(), F.lit("no_key"))
               .when(F.col("key") != F.col("id").cast("string"), F.lit("other_device")))
    return (r.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("seq", "id", "key", "problem"))


def out_of_order_arrivals(spark: SparkSession, root: str,
                          bucket_rows: int = ARRIVAL_BUCKET_ROWS) -> DataFrame:
    """Valid deliveries older than the device's delivery just before them."""
    r = arrival_buckets(decoded_readings(spark, root, "seq", "id", "epoch_s"), "id", "seq", bucket_rows)
    p = with_previous(r, ["seq", "epoch_s"], key="id", order=["seq"], bucket=None)
    return (p.where(F.col("epoch_s") < F.col("prev_epoch_s"))
            .select("seq", "id", "epoch_s", "prev_seq", "prev_epoch_s",
                    (F.col("prev_epoch_s") - F.col("epoch_s")).alias("lag_s")))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each recovered reading as the flat JSON text a unit sends."""
    o = read_table(spark, root, "offline_readings")
    return o.select("id", "epoch_s",
                    encode_body(F.col("epoch_s"), F.col("id"), F.col("x"), F.col("y"),
                                F.col("fuel_level")).alias("json"))


def offline_theft_alerts(spark: SparkSession, root: str,
                         threshold: float = THEFT_THRESHOLD,
                         bucket_seconds: int = EVENT_BUCKET_SECONDS) -> DataFrame:
    """Alerts the stream's fuel rule raises on replayed recovered readings.

    Distinct readings with a finite level and an in-range point arrive per
    device in order of event time, then x, y and fuel level.
    """
    o = read_table(spark, root, "offline_readings").distinct()
    o = o.where(is_finite(F.col("fuel_level")) & F.col("x").between(-90.0, 90.0)
                & F.col("y").between(-180.0, 180.0))
    p = with_previous(o, ["epoch_s", "fuel_level"], key="id",
                      order=["epoch_s", "x", "y", "fuel_level"],
                      bucket=F.floor(F.col("epoch_s") / F.lit(bucket_seconds)))
    cur, prev = F.col("fuel_level"), F.col("prev_fuel_level")
    diff = F.when(F.col("epoch_s") >= F.col("prev_epoch_s"), cur - prev).otherwise(prev - cur)
    p = p.withColumn("fuel_diff", F.when(F.col("has_prev"), diff))
    return p.where(is_theft(F.col("fuel_diff"), threshold)).select(
        "id", "epoch_s", "x", "y", "fuel_level", "fuel_diff")


def stateful_fuel_diff_batch(spark: SparkSession, root: str) -> DataFrame:
    """The arrival-order difference of every valid delivery, as a batch
    query over the stored deliveries (the stream's check)."""
    r = decoded_readings(spark, root, "seq", "id", "epoch_s", "fuel_level")
    return arrival_fuel_diff(r, time_col="epoch_s").select(
        "seq", "id", "epoch_s", "fuel_level", "fuel_diff")


# Expected-result SQL (DuckDB) stating what the reports above return.
_V = sql.VALID_READINGS
_INT = "('BIGINT', 'UBIGINT')"
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _field_missing(f: str) -> str:
    return f"coalesce(json_type(txt, '$.{f}'), 'NULL') = 'NULL'"


def _field_double(f: str) -> str:
    return f"TRY_CAST(txt->>'$.{f}' AS DOUBLE)"


DECODE_MESSAGES_SQL = f"""
SELECT seq, publish_time, epoch_s, id, x, y, fuel_level FROM {_V}"""

MESSAGE_QUARANTINE_SQL = f"""
SELECT seq, reason, value FROM (
  SELECT seq, value,
         CASE WHEN txt IS NULL THEN 'not_utf8'
              WHEN NOT json_valid(txt) OR json_type(txt) <> 'OBJECT' THEN 'not_json'
              WHEN {' OR '.join(_field_missing(f) for f in ['timestamp', 'id', 'x', 'y', 'fuel_level'])}
                THEN 'missing_field'
              WHEN json_type(txt, '$.timestamp') NOT IN {_INT}
                OR json_type(txt, '$.id') NOT IN {_INT}
                OR json_type(txt, '$.x') NOT IN {_NUMBER}
                OR json_type(txt, '$.y') NOT IN {_NUMBER}
                OR json_type(txt, '$.fuel_level') NOT IN {_NUMBER}
                OR TRY_CAST(txt->>'$.timestamp' AS BIGINT) IS NULL
                OR TRY_CAST(txt->>'$.id' AS BIGINT) IS NULL THEN 'wrong_type'
              WHEN NOT (isfinite({_field_double('x')}) AND isfinite({_field_double('y')})
                        AND isfinite({_field_double('fuel_level')})) THEN 'not_finite'
              WHEN {_field_double('x')} NOT BETWEEN -90 AND 90
                OR {_field_double('y')} NOT BETWEEN -180 AND 180
                OR TRY_CAST(txt->>'$.timestamp' AS BIGINT) < 946684800
                OR TRY_CAST(txt->>'$.timestamp' AS BIGINT) >= 4102444800 THEN 'out_of_range'
         END AS reason
    FROM (SELECT *, try(decode(value)) AS txt FROM gps_messages))
 WHERE reason IS NOT NULL"""

NORMALIZE_READINGS_SQL = f"""
SELECT seq, id, {sql.ntz("epoch_s")} AS timestamp,
       strftime({sql.ntz("epoch_s")}, '%Y-%m-%dT%H:%M:%S') AS iso,
       to_timestamp(epoch_s) AS event_time,
       to_timestamp(epoch_s - epoch_s % 30) AS window_start,
       to_timestamp(epoch_s - epoch_s % 30 + 30) AS window_end,
       'POINT(' || CAST(y AS VARCHAR) || ' ' || CAST(x AS VARCHAR) || ')' AS location,
       fuel_level
  FROM {_V}"""

EVENT_TIME_WINDOWS_SQL = f"""
SELECT id, {sql.ntz("(epoch_s - epoch_s % 30)")} AS window_start,
       {sql.ntz("(epoch_s - epoch_s % 30 + 30)")} AS window_end, count(*) AS readings
  FROM {_V} GROUP BY 1, 2, 3"""

ACTIVE_DEVICES_PER_DAY_SQL = f"""
SELECT CAST({sql.ntz("epoch_s")} AS DATE) AS day, count(*) AS deliveries,
       count(DISTINCT message_id) AS messages, count(DISTINCT id) AS devices
  FROM {_V} GROUP BY 1"""

APPROX_ACTIVE_DEVICES_PER_DAY_SQL = f"""
SELECT CAST({sql.ntz("epoch_s")} AS DATE) AS day, count(DISTINCT id) AS devices
  FROM {_V} GROUP BY 1"""

REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT value) = 1 AS same_value
  FROM gps_messages GROUP BY message_id HAVING count(*) >= 2"""

MESSAGE_KEY_MISMATCH_SQL = f"""
SELECT seq, id, key, CASE WHEN key IS NULL THEN 'no_key' ELSE 'other_device' END AS problem
  FROM {_V} WHERE key IS NULL OR key <> CAST(id AS VARCHAR)"""

OUT_OF_ORDER_ARRIVALS_SQL = f"""
SELECT seq, id, epoch_s, prev_seq, prev_epoch_s, prev_epoch_s - epoch_s AS lag_s FROM (
  SELECT *, lag(seq) OVER a AS prev_seq, lag(epoch_s) OVER a AS prev_epoch_s
    FROM {_V} WINDOW a AS (PARTITION BY id ORDER BY seq))
 WHERE epoch_s < prev_epoch_s"""

OFFLINE_THEFT_ALERTS_SQL = """
SELECT id, epoch_s, x, y, fuel_level, fuel_diff FROM (
  SELECT *, CASE WHEN prev_e IS NULL THEN NULL
                 WHEN epoch_s >= prev_e THEN fuel_level - prev_f
                 ELSE prev_f - fuel_level END AS fuel_diff
    FROM (SELECT *, lag(epoch_s) OVER a AS prev_e, lag(fuel_level) OVER a AS prev_f
            FROM (SELECT DISTINCT * FROM offline_readings
                   WHERE isfinite(fuel_level) AND x BETWEEN -90 AND 90
                     AND y BETWEEN -180 AND 180)
          WINDOW a AS (PARTITION BY id ORDER BY epoch_s, x, y, fuel_level)))
 WHERE fuel_diff < -10"""

STATEFUL_FUEL_DIFF_SQL = f"""
SELECT seq, id, epoch_s, fuel_level, fuel_diff FROM {sql.arrival_diff(_V, "epoch_s")}"""
