"""Enrichment, register refresh, per-device sequences and row numbering,
each against a brute-force version built with plain Python."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators.enrich import equipment_snapshot, first_match_join
from fleetlens.operators.ordering import number_rows
from fleetlens.operators.sequence import arrival_buckets, number_bucket, running_sum, with_previous
from fleetlens.streaming.jobs import RegisterSnapshot

LOADED = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def _equipment(spark, rows):
    return spark.createDataFrame(
        [(i, t, b, y, o, LOADED) for i, t, b, y, o in rows], schemas.EQUIPMENT)


REGISTER = [(1, "Dump Truck", "A", 2015, 0),
            (2, "Excavator", "B", 2018, 0), (2, "Dozer", "C", 2020, 1),
            (4, "Grader", None, 2019, 0), (4, "Grader", "D", 2021, 1),
            (5, "Loader", "E", 0, 2)]


def test_first_match_join_keeps_every_reading(spark):
    snap = equipment_snapshot(_equipment(spark, REGISTER))
    readings = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (5,)], "id long")
    got = sorted(tuple(r) for r in first_match_join(readings, snap).collect())
    assert got == [(1, "Dump Truck", "A", dt.date(2015, 1, 1)),
                   (2, "Excavator", "B", dt.date(2018, 1, 1)),
                   (2, "Excavator", "B", dt.date(2018, 1, 1)),
                   (3, None, None, None),
                   (4, "Grader", None, dt.date(2019, 1, 1)),
                   (5, "Loader", "E", None)]


def test_first_match_join_without_broadcast(spark):
    snap = equipment_snapshot(_equipment(spark, REGISTER))
    readings = spark.createDataFrame([(1,), (3,)], "id long")
    got = first_match_join(readings, snap).orderBy("id").collect()
    assert [r.type for r in got] == ["Dump Truck", None]


def test_register_refresh_replaces_snapshot(spark, workdir):
    path = os.path.join(workdir, "equipment")
    _equipment(spark, REGISTER).write.parquet(path)
    now = [0.0]
    snap = RegisterSnapshot(spark, path, refresh_seconds=3600, clock=lambda: now[0])
    readings = spark.createDataFrame([(3,)], "id long")
    assert readings.join(snap.current(), "id", "left").first().type is None
    # Another process adds a register row (written without Spark, which
    # would refresh this session's cached copy on its own).
    extra = pa.table({"id": pa.array([3], pa.int64()), "type": ["Water Truck"],
                      "brand": ["F"], "year": pa.array([2010], pa.int32()),
                      "row_ord": pa.array([9], pa.int64()),
                      "loaded_at": pa.array([LOADED], pa.timestamp("us", tz="UTC"))})
    pq.write_table(extra, os.path.join(path, "part-extra.parquet"))
    now[0] = 60.0
    assert readings.join(snap.current(), "id", "left").first().type is None
    now[0] = 3600.0
    assert readings.join(snap.current(), "id", "left").first().type == "Water Truck"
    assert snap.loads == 2


def _random_rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A hot device holds about a third of the rows.
        dev = 1 if rnd.random() < 0.34 else rnd.randint(2, 6)
        rows.append((dev, rnd.randint(0, 50), i, rnd.choice([None, rnd.random()])))
    return rows


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_with_previous_equals_brute_force(spark, width):
    rows = _random_rows()
    df = spark.createDataFrame(rows, "id long, t long, seq long, v double")
    got = {r.seq: (r.has_prev, r.prev_seq, r.prev_v) for r in
           with_previous(df, ["seq", "v"], key="id", order=["t", "seq"],
                         bucket=number_bucket("t", width)).collect()}
    for dev in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2]))
        prev = None
        for r in mine:
            want = (False, None, None) if prev is None else (True, prev[2], prev[3])
            assert got[r[2]] == want
            prev = r


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_sum_equals_brute_force(spark, width):
    rows = _random_rows(seed=3)
    df = spark.createDataFrame(rows, "id long, t long, seq long, v double")
    got = {r.seq: r.v_cum for r in
           running_sum(df, ["v"], key="id", order=["seq"],
                       bucket=number_bucket("seq", width)).collect()}
    for dev in {r[0] for r in rows}:
        total = 0.0
        for r in sorted((r for r in rows if r[0] == dev), key=lambda r: r[2]):
            total += r[3] or 0.0
            assert got[r[2]] == pytest.approx(total)


@pytest.mark.parametrize("descending", [False, True])
def test_number_rows_equals_sorting(spark, descending):
    rows = _random_rows(seed=5)
    df = spark.createDataFrame(rows, "id long, t long, seq long, v double")
    order = [F.col("t").desc() if descending else F.col("t"), F.col("id"), F.col("seq")]
    got = number_rows(df, order, ranges=8).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.position)
    key = (lambda r: (-r.t, r.id, r.seq)) if descending else (lambda r: (r.t, r.id, r.seq))
    assert [r.seq for r in ordered] == [r.seq for r in sorted(got, key=key)]


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "t long")
    assert number_rows(df, [F.col("t")]).count() == 0


def test_number_rows_splits_ties(spark):
    # Every row ties on the leading key and half of them are exact copies.
    rows = [(7, i // 2) for i in range(2000)]
    df = spark.createDataFrame(rows, "t long, k long")
    out = number_rows(df, [F.col("t"), F.col("k")], ranges=8)
    got = out.collect()
    assert sorted(r.position for r in got) == list(range(1, 2001))
    assert [r.k for r in sorted(got, key=lambda r: r.position)] == sorted(r[1] for r in rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = out.select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spread > 1


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_previous_matching_row_equals_brute_force(spark, width):
    rows = _random_rows(seed=11)
    df = spark.createDataFrame(rows, "id long, t long, seq long, v double")
    got = {r.seq: (r.has_prev, r.prev_seq) for r in
           with_previous(df, ["seq"], key="id", order=["t", "seq"],
                         bucket=number_bucket("t", width),
                         where=F.col("v").isNotNull()).collect()}
    for dev in {r[0] for r in rows}:
        last = None
        for r in sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2])):
            assert got[r[2]] == ((False, None) if last is None else (True, last))
            if r[3] is not None:
                last = r[2]


def test_hot_device_is_spread_over_tasks(spark):
    rows = [(1, t, t, 1.0) for t in range(4000)] + [(2, t, 4000 + t, 1.0) for t in range(10)]
    df = spark.createDataFrame(rows, "id long, t long, seq long, v double")
    out = with_previous(df, ["seq"], key="id", order=["t", "seq"],
                        bucket=number_bucket("t", 100))
    # Keep the shuffle's partitions apart; adaptive execution would merge
    # partitions this small into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = out.where("id = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert tasks > 1
    assert out.where("has_prev").count() == len(rows) - 2


def test_two_predecessors_in_one_pass(spark):
    rows = _random_rows(seed=13)
    df = spark.createDataFrame(rows, "id long, t long, seq long, v double")
    got = {r.seq: (r.prev_seq, r.m_seq) for r in
           with_previous(df, ["seq"], key="id", order=["t", "seq"],
                         bucket=number_bucket("t", 5),
                         also=(F.col("v").isNotNull(), ["seq"], "m_")).collect()}
    for dev in {r[0] for r in rows}:
        prev, last = None, None
        for r in sorted((r for r in rows if r[0] == dev), key=lambda r: (r[1], r[2])):
            assert got[r[2]] == (prev, last)
            prev = r[2]
            if r[3] is not None:
                last = r[2]


@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("numbering", ["count", "partition and offset", "bursts"])
def test_arrival_buckets_follow_the_numbers(spark, numbering, distinct):
    # One device sends most messages; how they are numbered is made up for the test.
    rng = random.Random(3)
    number = {"count": lambda i: i, "partition and offset": lambda i: ((i % 3) << 40) + i // 3,
              "bursts": lambda i: i // 500 * 10 ** 12 + i}[numbering]
    rows = [(1 if i % 10 else 2, number(i), rng.random()) for i in range(4000)]
    copies = rows + rows[::7] + rows[::7]
    df = arrival_buckets(spark.createDataFrame(copies, "id long, seq long, v double"), "id", "seq", 500, 5)
    sizes = {(r["id"], r["__bucket"]): r["count"] for r in df.groupBy("id", "__bucket").count().collect()}
    assert len(sizes) > 25 and max(sizes.values()) < 500
    out = with_previous(df, ["seq", "v"], "id", ["seq"], None, distinct=distinct).collect()
    expected = []
    for device in (1, 2):
        before = None
        for row in sorted(r for r in (rows if distinct else copies) if r[0] == device):
            expected.append((row[1], before and before[1], before and before[2]))
            before = row
    key = lambda r: (r[0], r[1] or -1)
    assert sorted(((r.seq, r.prev_seq, r.prev_v) for r in out), key=key) == sorted(expected, key=key)
