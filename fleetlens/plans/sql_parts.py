"""Building blocks of the expected-result SQL (DuckDB dialect) that states what
several reports return. Tests run it over views named for the tables and
compare it with the Spark results."""

# POINT(lon lat) with two decimal numbers, any case, free spaces.
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
WKT = r"^\s*(?i:POINT)\s*\(\s*(" + _NUM + r")\s+(" + _NUM + r")\s*\)\s*$"


def wkt_number(col: str, group: int) -> str:
    v = f"TRY_CAST(NULLIF(regexp_extract({col}, '{WKT}', {group}), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def located(source: str) -> str:
    """Rows of ``source`` with lon and lat parsed (NULL unless both parse)."""
    lon, lat = wkt_number("location", 1), wkt_number("location", 2)
    return (f"(SELECT *, CASE WHEN {lat} IS NOT NULL THEN {lon} END AS lon, "
            f"CASE WHEN {lon} IS NOT NULL THEN {lat} END AS lat FROM {source})")


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6371008.8 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


EVENT_WINDOW = "WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq)"

# Segment speed of every row of ``src`` in event order.
def segments(src: str) -> str:
    dist = haversine("prev_lat", "prev_lon", "lat", "lon")
    return f"""(SELECT *, {dist} AS metres,
       date_diff('second', prev_timestamp, timestamp) AS seconds,
       CASE WHEN date_diff('second', prev_timestamp, timestamp) > 0
            THEN {dist} / date_diff('second', prev_timestamp, timestamp) END AS speed
  FROM (SELECT *, lag(timestamp) OVER w AS prev_timestamp, lag(seq) OVER w AS prev_seq,
               lag(lon) OVER w AS prev_lon, lag(lat) OVER w AS prev_lat,
               lag(fuel_level) OVER w AS prev_fuel_level,
               lag(location) OVER w AS prev_location,
               row_number() OVER w AS rn
          FROM {located(src)} {EVENT_WINDOW}))"""


# Valid deliveries of gps_messages with their body fields.
_INT = "('BIGINT', 'UBIGINT')"
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
VALID_READINGS = f"""(SELECT * FROM (
  SELECT seq, message_id, key, publish_time,
         TRY_CAST(txt->>'$.timestamp' AS BIGINT) AS epoch_s,
         TRY_CAST(txt->>'$.id' AS BIGINT) AS id,
         TRY_CAST(txt->>'$.x' AS DOUBLE) AS x,
         TRY_CAST(txt->>'$.y' AS DOUBLE) AS y,
         TRY_CAST(txt->>'$.fuel_level' AS DOUBLE) AS fuel_level
    FROM (SELECT *, try(decode(value)) AS txt FROM gps_messages)
   WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
     AND json_type(txt, '$.timestamp') IN {_INT} AND json_type(txt, '$.id') IN {_INT}
     AND json_type(txt, '$.x') IN {_NUMBER} AND json_type(txt, '$.y') IN {_NUMBER}
     AND json_type(txt, '$.fuel_level') IN {_NUMBER})
 WHERE epoch_s IS NOT NULL AND id IS NOT NULL
   AND isfinite(x) AND isfinite(y) AND isfinite(fuel_level)
   AND x BETWEEN -90 AND 90 AND y BETWEEN -180 AND 180
   AND epoch_s >= 946684800 AND epoch_s < 4102444800)"""

# The first-loaded register row per device.
SNAPSHOT = """(SELECT id, row_ord, type, brand, year,
        CASE WHEN year BETWEEN 1 AND 9999 THEN make_date(year, 1, 1) END AS year_date, rows
   FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY row_ord) AS rn,
                count(*) OVER (PARTITION BY id) AS rows FROM equipment)
  WHERE rn = 1)"""


def ntz(epoch: str) -> str:
    return f"(TIMESTAMP '1970-01-01 00:00:00' + {epoch} * INTERVAL 1 SECOND)"


def arrival_diff(src: str, time_col: str) -> str:
    """Rows of ``src`` with the arrival-order ``fuel_diff``."""
    return f"""(SELECT *, CASE WHEN prev_seq IS NOT NULL THEN
         CASE WHEN {time_col} >= prev_t THEN fuel_level - prev_f ELSE prev_f - fuel_level END
       END AS fuel_diff
  FROM (SELECT *, lag(seq) OVER a AS prev_seq, lag({time_col}) OVER a AS prev_t,
               lag(fuel_level) OVER a AS prev_f
          FROM {src} WINDOW a AS (PARTITION BY id ORDER BY seq)))"""
