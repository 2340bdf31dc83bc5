"""Decoding, rejection reasons and encoding of messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.messages import decode_body, encode_body, with_rejection_reason
from fleetlens.functions.geo import wkt_point
from fleetlens.functions.timeutil import epoch_to_ntz, ntz_to_iso
from fleetlens.plans.message_reports import normalized

GOOD = b'{"timestamp":1772409607,"id":42,"x":-1.25,"y":116.5,"fuel_level":61.75}'


def _made_up(**changes):
    """A message body with some fields replaced by the given JSON text."""
    fields = {"timestamp": "1772409607", "id": "42", "x": "-1.25", "y": "116.5", "fuel_level": "61.75"} | changes
    return ("{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}").encode()


# Deliveries made up for the test: valid, oddly formatted and broken bodies.
CASES = [
    (GOOD, None),
    (b'{"fuel_level": 61.75, "y": 116.5, "x": -1.25, "id": 42, "timestamp": 1772409607}', None),
    (_made_up(hdop="1.1"), None),
    (_made_up(diag='{"volts":[12.5,{"low":"}"}]}'), None),
    (b" " + _made_up(x="0", y="0", fuel_level="-3") + b"\n", None),
    (_made_up(x="116.5", y="-1.25"), "out_of_range"),
    (_made_up(timestamp="1772409607000"), "out_of_range"),
    (b'{"id":42}', "missing_field"),
    (_made_up(fuel_level="null"), "missing_field"),
    (_made_up(id='"42"'), "wrong_type"),
    (_made_up(timestamp="1772409607.5"), "wrong_type"),
    (_made_up(x='"-1.25"'), "wrong_type"),
    (_made_up(fuel_level='"NaN"'), "wrong_type"),
    (_made_up(fuel_level="true"), "wrong_type"),
    (_made_up(fuel_level="NaN"), "not_finite"),
    (_made_up(x="Infinity"), "not_finite"),
    (_made_up(x="-Infinity", diag='{"a":1}'), "not_finite"),
    (_made_up(x="+INF"), "not_json"),
    (GOOD.replace(b'"', b"'"), "not_json"),
    (GOOD + b'{"a":1}', "not_json"),
    (GOOD + b"}", "not_json"),
    (GOOD + b" junk}", "not_json"),
    (GOOD + b" extra", "not_json"),
    (b"{bad", "not_json"),
    (b"", "not_json"),
    (b"[1, 2]", "not_json"),
    (GOOD[:40], "not_json"),
    (b'\xff{"id":1}', "not_utf8"),
]


def _messages(spark, values):
    t = dt.datetime(2022, 1, 25, 14, 0, 0)
    rows = [(i, f"m{i}", "1", t, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.GPS_MESSAGES)


def test_reasons_and_validity(spark):
    df = _messages(spark, [v for v, _ in CASES])
    out = decode_body(with_rejection_reason(df)).orderBy("seq")
    for row, (value, reason) in zip(out.collect(), CASES):
        assert row.reason == reason, value
        assert row.valid == (reason is None), value


def test_decoded_fields_and_normal_form(spark):
    df = decode_body(_messages(spark, [GOOD])).where("valid")
    row = normalized(df).collect()[0]
    assert row.timestamp == dt.datetime(2026, 3, 2, 0, 0, 7)
    assert row.iso == "2026-03-02T00:00:07"
    assert row.location == "POINT(116.5 -1.25)"
    assert row.window_start == dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=None) \
        or row.window_start.replace(tzinfo=None) == dt.datetime(2026, 3, 2, 0, 0, 0)
    assert (row.window_end - row.window_start).total_seconds() == 30


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Jakarta"])
def test_time_text_does_not_depend_on_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 2024-03-10 02:00 does not exist in Los Angeles.
        df = spark.createDataFrame([(1710036000,), (1710064805,)], "e long")
        got = df.select(ntz_to_iso(epoch_to_ntz(F.col("e"))).alias("iso")).collect()
        assert [r.iso for r in got] == ["2024-03-10T02:00:00", "2024-03-10T10:00:05"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_encode_decode_round_trip(spark):
    rows = [(1, 1772409607, -1.25, 116.5, 61.75), (2, 1772409608, 1e-300, -0.0, None),
            (3, 1643119129, 0.1 + 0.2, 179.99999999999997, float("nan")),
            (3, 1643119129, 0.1 + 0.2, 179.99999999999997, float("nan"))]
    df = spark.createDataFrame(rows, schemas.OFFLINE_READINGS)
    enc = df.select("*", encode_body("epoch_s", "id", "x", "y", "fuel_level").alias("json"))
    got = enc.collect()
    assert len(got) == 4
    for r in got:
        body = json.loads(r.json)
        assert set(body) == {"timestamp", "id", "x", "y", "fuel_level"}
        assert body["timestamp"] == r.epoch_s and body["id"] == r.id
        assert body["x"] == r.x and body["y"] == r.y
        if r.fuel_level is None:
            assert body["fuel_level"] is None
        elif r.fuel_level != r.fuel_level:
            assert body["fuel_level"] != body["fuel_level"] and "NaN" in r.json
            assert '"NaN"' not in r.json
        else:
            assert body["fuel_level"] == r.fuel_level


def test_wkt_point_parses_back_exactly(spark):
    vals = [(107.3, -6.4), (1e-4, -1e-7), (115.83067940312134, -2.9469737670742493)]
    df = spark.createDataFrame(vals, "lon double, lat double")
    from fleetlens.functions.geo import parse_wkt_point
    out = df.select("lon", "lat", parse_wkt_point(wkt_point("lon", "lat")).alias("p")).collect()
    for r in out:
        assert (r.p.lon, r.p.lat) == (r.lon, r.lat)
