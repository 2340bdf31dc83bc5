"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred, so a changed or dirty input
fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Raw broker deliveries, one row per delivery, in arrival (seq) order.
GPS_MESSAGES = _struct(
    ("seq", LongType()),
    ("message_id", StringType()),
    ("key", StringType()),
    ("publish_time", TimestampType()),
    ("value", BinaryType()),
)

# The equipment register (slowly changing dimension).
EQUIPMENT = _struct(
    ("id", LongType()),
    ("type", StringType()),
    ("brand", StringType()),
    ("year", IntegerType()),
    ("row_ord", LongType()),
    ("loaded_at", TimestampType()),
)

# The stored enriched log.
IOT_LOG = _struct(
    ("timestamp", TimestampNTZType()),
    ("id", LongType()),
    ("fuel_level", DoubleType()),
    ("location", StringType()),
    ("type", StringType()),
    ("brand", StringType()),
    ("year", DateType()),
    ("seq", LongType()),
)

# Recorded speed violations.
SPEEDING = _struct(
    ("id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("location", StringType()),
    ("speed", DoubleType()),
)

# Fuel-theft alerts (stream rule, a loss is negative) and the daily
# fuel-drop report (event order, a loss is positive) share this layout.
FUEL_ROWS = _struct(
    ("id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("location", StringType()),
    ("fuel_level", DoubleType()),
    ("fuel_diff", DoubleType()),
)

# Readings recovered from unit storage.
OFFLINE_READINGS = _struct(
    ("id", LongType()),
    ("epoch_s", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("fuel_level", DoubleType()),
)

# Dead-reckoning steps.
TRACK_STEPS = _struct(
    ("id", LongType()),
    ("step", LongType()),
    ("turn_deg", DoubleType()),
    ("distance_m", DoubleType()),
)

# Survey fixes in UTM coordinates.
UTM_FIXES = _struct(
    ("fix_id", LongType()),
    ("id", LongType()),
    ("zone", IntegerType()),
    ("band", StringType()),
    ("easting", DoubleType()),
    ("northing", DoubleType()),
)

# The fields of one reading as a unit sends it: x is latitude, y longitude.
MESSAGE_BODY = _struct(
    ("timestamp", LongType()),
    ("id", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("fuel_level", DoubleType()),
)

# Per-device state of the arrival-order fuel rule.
TABLES = {
    "gps_messages": GPS_MESSAGES,
    "equipment": EQUIPMENT,
    "iot_log": IOT_LOG,
    "speeding": SPEEDING,
    "offline_readings": OFFLINE_READINGS,
    "track_steps": TRACK_STEPS,
    "utm_fixes": UTM_FIXES,
}

__all__ = [
    "EQUIPMENT",
    "FUEL_ROWS",
    "GPS_MESSAGES",
    "IOT_LOG",
    "MESSAGE_BODY",
    "OFFLINE_READINGS",
    "SPEEDING",
    "TABLES",
    "TRACK_STEPS",
    "UTM_FIXES",
]
