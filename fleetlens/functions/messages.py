"""Decoding, validation and encoding of raw GPS/fuel messages.

A message body is UTF-8 JSON such as
``{"timestamp": 1772409600, "id": 42, "x": -1.25, "y": 116.5, "fuel_level": 61.75}``
where ``x`` is latitude and ``y`` longitude. A delivery is valid when the
body is a JSON object whose ``timestamp`` and ``id`` are JSON integers, whose
``x``, ``y`` and ``fuel_level`` are finite JSON numbers (strings never pass),
with ``x`` in -90..90, ``y`` in -180..180 and ``timestamp`` in
[2000-01-01, 2100-01-01) UTC. Unknown fields, field order and white space do
not matter.

Everything is evaluated by Spark's JSON reader inside the JVM. The typed
parse alone decides validity: a typed long field only accepts JSON integers,
and a typed double field only accepts numbers or the names of non-finite
values, which the finiteness check rejects anyway. The reason of a rejection
additionally needs a parse with every field as text, which keeps JSON null
apart from a missing key and a number token apart from a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens import schemas
from fleetlens.functions.geo import is_finite
from fleetlens.operators.columns import with_columns_once

READING_FIELDS = ["timestamp", "id", "x", "y", "fuel_level"]
INTEGER_FIELDS = ["timestamp", "id"]
NUMBER_FIELDS = ["x", "y", "fuel_level"]

# Accepted event times: [2000-01-01 00:00:00, 2100-01-01 00:00:00) UTC.
EPOCH_MIN = 946_684_800
EPOCH_MAX = 4_102_444_800

_CORRUPT = "_corrupt"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                 "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Names of infinity that Spark's reader takes besides the tokens a unit may send.
_OTHER_INFINITY = r":\s*(\+Infinity|[+-]?INF)\b"
_JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
TYPED_BODY = StructType(list(schemas.MESSAGE_BODY.fields)
                        + [StructField(_CORRUPT, StringType(), True)])
TEXT_BODY = StructType([StructField(f, StringType(), True) for f in READING_FIELDS]
                       + [StructField(_CORRUPT, StringType(), True)])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value) -> Column:
    """The body as text; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


def _well_formed_tail(text: Column) -> Column:
    """Whether nothing but white space follows the first JSON value.

    Spark's reader stops after that value. In most bodies the only closing
    brace comes last; others (nested fields, braces in texts) are counted as
    the elements of an array, with the bare tokens of non-finite numbers, which
    the strict count does not know, replaced.
    """
    trimmed = F.rtrim(text, F.lit(" \t\r\n"))
    plain = F.regexp_replace(trimmed, r":\s*(NaN|-?Infinity)\b", ":0")
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == 1, F.lit(False))
    return trimmed.endswith("}") & ((F.instr(trimmed, "}") == F.length(trimmed)) | alone)


def in_range(epoch_s, x, y) -> Column:
    e, lat, lon = _col(epoch_s), _col(x), _col(y)
    return (e >= EPOCH_MIN) & (e < EPOCH_MAX) & lat.between(-90.0, 90.0) \
        & lon.between(-180.0, 180.0)


def decode_body(df: DataFrame, value: str = "value", prefix: str = "_m") -> DataFrame:
    """Add the typed fields of the body and a ``valid`` flag.

    Adds ``epoch_s``, ``id``, ``x``, ``y``, ``fuel_level`` (from the body;
    meaningful when ``valid``) and ``valid``. A column already named ``id``
    is replaced. Each body is decoded and parsed once.
    """
    text, typed, tail = f"{prefix}_text", f"{prefix}_typed", f"{prefix}_tail"
    out = df.withColumn(text, body_text(value))
    out = with_columns_once(out, {
        typed: F.from_json(F.col(text), TYPED_BODY, _JSON_OPTIONS),
        tail: _well_formed_tail(F.col(text)),
    })
    t = F.col(typed)
    valid = (t.isNotNull() & t[_CORRUPT].isNull() & F.col(tail)
             & t["timestamp"].isNotNull() & t["id"].isNotNull()
             & is_finite(t["x"]) & is_finite(t["y"]) & is_finite(t["fuel_level"])
             & in_range(t["timestamp"], t["x"], t["y"]))
    out = out.select(
        *[c for c in df.columns if c not in ("epoch_s", "id", "x", "y", "fuel_level", "valid")],
        t["timestamp"].alias("epoch_s"), t["id"].alias("id"), t["x"].alias("x"),
        t["y"].alias("y"), t["fuel_level"].alias("fuel_level"),
        F.coalesce(valid, F.lit(False)).alias("valid"))
    return out


def valid_readings(df: DataFrame, value: str = "value") -> DataFrame:
    """Only the valid deliveries, with their decoded fields."""
    return decode_body(df, value).where(F.col("valid")).drop("valid")


def with_rejection_reason(df: DataFrame, value: str = "value", out: str = "reason",
                          prefix: str = "_r", keep_fields: bool = False) -> DataFrame:
    """Add ``out``: the first failing check of a delivery, NULL when valid.

    Reasons, in order: ``not_utf8``, ``not_json`` (not a JSON object,
    including empty or truncated text), ``missing_field`` (absent or JSON
    null), ``wrong_type`` (a non-integer timestamp or id, or a non-number
    x, y or fuel_level), ``not_finite`` and ``out_of_range``. The body is
    parsed once typed and once with every field as text.
    """
    text, raw_s, typed = f"{prefix}_text", f"{prefix}_s", f"{prefix}_t"
    d = df.withColumn(text, body_text(value))
    d = with_columns_once(d, {typed: F.from_json(F.col(text), TYPED_BODY, _JSON_OPTIONS)})
    t = F.col(typed)
    typed_ok = (t.isNotNull() & t[_CORRUPT].isNull() & _well_formed_tail(F.col(text))
                & t["timestamp"].isNotNull() & t["id"].isNotNull()
                & is_finite(t["x"]) & is_finite(t["y"]) & is_finite(t["fuel_level"]))
    # Only bodies that fail the typed checks are parsed a second time.
    ok = f"{prefix}_ok"
    d = d.withColumn(ok, F.coalesce(typed_ok, F.lit(False)))
    d = with_columns_once(d, {raw_s: F.when(
        ~F.col(ok), F.from_json(F.col(text), TEXT_BODY, _JSON_OPTIONS))})
    s = F.col(raw_s)
    not_json = s.isNull() | s[_CORRUPT].isNotNull() | ~_well_formed_tail(F.col(text))
    not_json = not_json | F.regexp_replace(text, _JSON_STRING, '""').rlike(_OTHER_INFINITY)
    missing = F.lit(False)
    for f in READING_FIELDS:
        missing = missing | s[f].isNull()
    wrong = F.lit(False)
    for f in INTEGER_FIELDS:
        wrong = wrong | t[f].isNull()
    for f in NUMBER_FIELDS:
        # A typed double accepts the text "NaN" or "Infinity" as well as the
        # bare tokens. The text parse shows a bare token as quoted text and
        # a string as its unquoted content.
        from_string = t[f].isNotNull() & ~is_finite(t[f]) & ~s[f].startswith('"')
        wrong = wrong | t[f].isNull() | from_string
    not_finite = ~(is_finite(t["x"]) & is_finite(t["y"]) & is_finite(t["fuel_level"]))
    reason = (F.when(F.col(value).isNull() | F.col(text).isNull(), F.lit("not_utf8"))
              .when(F.col(ok) & ~in_range(t["timestamp"], t["x"], t["y"]),
                    F.lit("out_of_range"))
              .when(F.col(ok), F.lit(None).cast("string"))
              .when(not_json, F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(wrong, F.lit("wrong_type"))
              .when(not_finite, F.lit("not_finite"))
              .when(~in_range(t["timestamp"], t["x"], t["y"]), F.lit("out_of_range")))
    d = d.withColumn(out, reason)
    if keep_fields:
        d = d.select(*[c for c in d.columns
                       if c not in ("epoch_s", "id", "x", "y", "fuel_level")],
                     t["timestamp"].alias("epoch_s"), t["id"].alias("id"), t["x"].alias("x"),
                     t["y"].alias("y"), t["fuel_level"].alias("fuel_level"))
    return d.drop(text, raw_s, typed, ok)


def encode_body(epoch_s, device_id, x, y, fuel_level) -> Column:
    """The flat JSON text a unit sends: keys timestamp, id, x, y, fuel_level.

    A NULL fuel level is written as JSON null and NaN as the bare token NaN;
    doubles are written so that they parse back to the same value.
    """
    body = F.struct(_col(epoch_s).cast("long").alias("timestamp"),
                    _col(device_id).cast("long").alias("id"),
                    _col(x).cast("double").alias("x"),
                    _col(y).cast("double").alias("y"),
                    _col(fuel_level).cast("double").alias("fuel_level"))
    text = F.to_json(body, {"ignoreNullFields": "false"})
    # The JSON writer quotes non-finite doubles; a unit sends bare tokens.
    return F.regexp_replace(text, r'"(x|y|fuel_level)":"(NaN|-?Infinity)"', "\"$1\":$2")
