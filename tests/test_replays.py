"""Replays of stored deliveries: order of arrival, the register as of publish time, and
the log they leave."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.plans import register_reports
from fleetlens.sources.messages import read_message_stream, write_in_order
from fleetlens.sources.tables import read_table
from fleetlens.streaming import runs
from fleetlens.streaming.silence import current_alarms, start_silence_alarm
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_root


@pytest.fixture()
def apart(spark):
    # Adaptive execution would merge partitions this small into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_written_messages_arrive_in_order(spark, workdir, apart):
    messages, path = read_table(spark, data_root("sf0.001"), "gps_messages"), f"{workdir}/messages"
    middle = messages.approxQuantile("seq", [0.5], 0.0)[0]
    # The first half makes the folder, the second is added to it.
    write_in_order(messages.where(F.col("seq") < middle), path)
    write_in_order(messages.where(F.col("seq") >= middle), path, files=5)
    assert len(glob.glob(f"{path}/part-*")) >= 10
    seen = []

    def note(batch, _):
        seen.append(batch.agg(F.min("seq"), F.max("seq"), F.count("seq")).first())

    (read_message_stream(spark, path, 1).writeStream.foreachBatch(note)
     .option("checkpointLocation", f"{workdir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    bounds = [n for first, last, count in seen if count for n in (first, last)]
    assert len(bounds) >= 20 and bounds == sorted(bounds) and sum(r[2] for r in seen) == messages.count()
    assert os.listdir(workdir).count("messages") == 1 and not glob.glob(f"{workdir}/*staged*")


@pytest.mark.parametrize("batches", [1, 5])
def test_live_refresh_equals_the_register_as_published(spark, workdir, batches):
    root = data_root("sf0.01")
    expected = register_reports.enrich_at_refresh(spark, root).select("seq", "type", "brand", "year_date")
    got = runs.live_dimension_refresh(spark, root, workdir, batches=batches).select("seq", "type", "brand", "year")
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    # The register changed while these were sent, and so did what readings got.
    assert not got.exceptAll(register_reports.enrich_readings(spark, root).select("seq", "type", "brand", "year_date")).isEmpty()


def test_compacted_log_holds_every_reading_once(spark, workdir):
    root = data_root("sf0.01")
    expected = runs.iot_log_stream(spark, root)
    found = runs.compact_iot_log(spark, root, workdir).collect()
    assert all(r.files == 1 for r in found) and sum(r.readings for r in found) == expected.count()
    log = runs.read_log_output(spark, f"{workdir}/iot_log").select(*runs.LOG_OUTPUT)
    assert log.exceptAll(expected).isEmpty() and expected.exceptAll(log).isEmpty()
    assert sorted(map(tuple, runs.compact_iot_log(spark, root, workdir).collect())) == sorted(map(tuple, found))


@pytest.mark.parametrize("sf, batches", [("sf0.01", 1), ("sf0.01", 7), ("odd", 4)])
def test_silence_alarms_equal_those_of_the_whole_stream(spark, workdir, sf, batches):
    root = data_root(sf)
    alarms = runs.silent_machine_alarm(spark, root, workdir, batches=batches)
    assert_same_rows(alarms, duckdb_frame(root, runs.SILENT_MACHINE_ALARM_SQL))
    if batches > 1:
        # Most were raised before the stream ended.
        assert spark.read.parquet(f"{workdir}/alarms").where("batch_id = 0").count() > 0


def test_silence_alarms_survive_restarts_and_late_copies(spark, workdir):
    # Deliveries made up for the test: (seq, device, seconds). Device 1 falls silent twice.
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    parts = [[(1, 1, 0), (2, 2, 10), (3, 1, 20), (4, 2, 300)], [(5, 2, 321), (6, 1, 20)], [(7, 1, 700), (8, 2, 699)],
             [(9, 2, 1000), (10, 2, 1004)]]
    wanted = [[], [(1, 20)], [(1, 20), (2, 321)], [(1, 20), (2, 321), (1, 700), (2, 699)]]
    alarms, checkpoint = f"{workdir}/alarms", f"{workdir}/checkpoint"
    for part, expected in zip(parts, wanted):
        body = '{"timestamp": 1772409600, "id": %d, "x": 1, "y": 1, "fuel_level": 5}'
        rows = [(seq, f"m{seq}", None, t0 + dt.timedelta(seconds=s), (body % i).encode()) for seq, i, s in part]
        write_in_order(spark.createDataFrame(rows, schemas.GPS_MESSAGES), f"{workdir}/messages", 1)
        start_silence_alarm(read_message_stream(spark, f"{workdir}/messages"), alarms, checkpoint).awaitTermination()
        found = current_alarms(spark, alarms, checkpoint).withColumn("s", F.unix_seconds("last_heard") - int(t0.timestamp()))
        assert sorted((r.id, r.s) for r in found.collect()) == sorted(expected)


def test_large_replays_have_several_files_a_batch(spark, workdir, monkeypatch):
    monkeypatch.setattr(runs, "REPLAY_FILE_ROWS", 100)
    root, path = data_root("sf0.001"), f"{workdir}/messages"
    expected = runs.silent_machine_alarm(spark, root)
    alarms = runs.silent_machine_alarm(spark, root, workdir, batches=3)
    assert alarms.exceptAll(expected).isEmpty() and expected.exceptAll(alarms).isEmpty()
    sizes = [spark.read.parquet(file).count() for file in glob.glob(f"{path}/part-*")]
    assert len(sizes) >= 9 and max(sizes) < 200 and sum(sizes) == read_table(spark, root, "gps_messages").count()
    assert len(glob.glob(f"{workdir}/alarms/batch_id=*")) == 3
