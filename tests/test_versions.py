"""Replacing and merging dates of a table while others read and write it."""

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from fleetlens import schemas
from fleetlens.plans import jobs
from fleetlens.sources import versions
from fleetlens.sources.tables import BATCH_JOB, append_partitioned, read_partitioned
from fleetlens.streaming import histories
from tests.test_plans import plan_of

SCHEMA = StructType().add("timestamp", "timestamp_ntz").add("id", "long").add("batch_id", "long")
DAY = dt.datetime(2026, 1, 1)


def rows(spark, *numbers):
    """Readings made up for the test: number 10 * d + i lies on day d."""
    return spark.createDataFrame([(DAY + dt.timedelta(days=n // 10), n) for n in numbers], "timestamp timestamp_ntz, id long")


def ids(spark, path):
    return sorted(r.id for r in read_partitioned(spark, path, SCHEMA).collect())


def test_merging_keeps_every_row_once_while_the_stream_goes_on(spark, workdir):
    path = f"{workdir}/log"
    for batch, numbers in enumerate([(1, 11), (2, 12, 21), (3, 13)]):
        append_partitioned(rows(spark, *numbers), path, batch)
    append_partitioned(rows(spark, 4), path, BATCH_JOB)
    before, expected = read_partitioned(spark, path, SCHEMA), [1, 2, 3, 4, 11, 12, 13, 21]
    versions.merge_files(spark, path, SCHEMA)
    assert ids(spark, path) == sorted(r.id for r in before.collect()) == expected
    assert versions.file_counts(spark, path) == {f"event_date=2026-01-0{d}": 1 for d in (1, 2, 3)}
    batches = {r.id: r.batch_id for r in read_partitioned(spark, path, SCHEMA).collect()}
    assert (batches[1], batches[13], batches[4]) == (0, 2, BATCH_JOB)

    # Late rows are read at once, also those of a batch job, and merged next time.
    append_partitioned(rows(spark, 5, 31), path, 3)
    append_partitioned(rows(spark, 6), path, BATCH_JOB)
    # The stream repeats a micro-batch that is merged already.
    append_partitioned(rows(spark, 3, 13), path, 2)
    expected = sorted([*expected, 5, 6, 31])
    assert ids(spark, path) == expected
    versions.merge_files(spark, path, SCHEMA)
    assert ids(spark, path) == expected and set(versions.file_counts(spark, path).values()) == {1}
    last = versions.current_list(spark, path).number
    versions.merge_files(spark, path, SCHEMA)
    assert versions.current_list(spark, path).number == last
    assert all(os.path.exists(f"{path}/{file}") for file in versions.replaced_files(spark, path))


def test_large_dates_keep_several_files(spark, workdir):
    path = f"{workdir}/log"
    for batch in range(6):
        append_partitioned(rows(spark, *range(10)), path, batch)
    size = sum(versions._data_files(spark, path).values())
    versions.merge_files(spark, path, SCHEMA, file_bytes=size // 3)
    assert 1 < versions.file_counts(spark, path)["event_date=2026-01-01"] <= 3
    assert ids(spark, path) == sorted([*range(10)] * 6)


def test_merging_does_not_gather_a_date(spark, workdir, monkeypatch):
    path, plans, write = f"{workdir}/log", [], versions._write_version
    for batch in range(2):
        append_partitioned(rows(spark, *range(20)), path, batch)
    monkeypatch.setattr(versions, "_write_version", lambda merged, to: plans.append(plan_of(merged)) or write(merged, to))
    # The rows are few here; those of a real log are too many to be sent to all tasks.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        versions.merge_files(spark, path, SCHEMA)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # A join that deals rows by date would sort a whole one in one task, however many files it gets.
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert ids(spark, path) == sorted([*range(20)] * 2)


def test_a_failed_run_changes_nothing(spark, workdir, monkeypatch):
    path = f"{workdir}/log"
    for batch in range(2):
        append_partitioned(rows(spark, batch, 10 + batch), path, batch)
    with monkeypatch.context() as broken:
        broken.setattr(versions, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        for run in (lambda: versions.merge_files(spark, path, SCHEMA),
                    lambda: versions.replace_dates(rows(spark, 7).selectExpr("*", "date(timestamp) event_date"), path)):
            with pytest.raises(RuntimeError, match="stopped"):
                run()
            assert ids(spark, path) == [0, 1, 10, 11]
    versions.merge_files(spark, path, SCHEMA)
    assert ids(spark, path) == [0, 1, 10, 11]


def test_of_two_jobs_the_later_one_fails(spark, workdir):
    path = f"{workdir}/log"
    append_partitioned(rows(spark, 1), path)
    stale = versions.current_list(spark, path)
    versions.replace_dates(rows(spark, 2).selectExpr("*", "date(timestamp) event_date"), path)
    with pytest.raises(RuntimeError, match="another job"):
        versions._publish(spark, path, versions.FileList(stale.number + 1, {}))


def log_rows(spark, path, days):
    data = [(DAY + dt.timedelta(days=d, seconds=s), 1, 50.0 - s, "POINT(1.0 1.0)", None, None, None, 100 * d + s)
            for d in days for s in range(3)]
    spark.createDataFrame(data, schemas.IOT_LOG).write.mode("overwrite").parquet(path)


def test_catch_up_empties_dates_that_the_log_lost(spark, workdir):
    log, drop, copy = (f"{workdir}/{name}" for name in ("log", "fuel_drop", "dedup"))
    log_rows(spark, log, range(4))
    assert jobs.daily_fuel_catch_up(spark, log, drop).count() == jobs.dedup_log_job(spark, log, copy).count() == 12
    log_rows(spark, log, (0, 2, 3))
    found = jobs.daily_fuel_catch_up(spark, log, drop)
    assert found.count() == read_partitioned(spark, drop, schemas.FUEL_ROWS).count() == 9
    assert found.where("id is null").count() == 0 and jobs.dedup_log_job(spark, log, copy).count() == 9
    # Later dates are replaced, earlier ones stay, and appended rows are seen.
    assert jobs.daily_fuel_rerun_safe(spark, log, drop, dt.date(2026, 1, 4)).count() == 6
    jobs.daily_fuel_job(spark, log, drop, dt.date(2026, 1, 4))
    assert read_partitioned(spark, drop, schemas.FUEL_ROWS).count() == 15


@pytest.mark.parametrize("stop_after", [1, 2])
def test_the_chain_to_speeding_can_stop_while_copying(spark, workdir, monkeypatch, stop_after):
    from tests.conftest import data_root

    root, wanted = data_root("sf0.001"), histories.messages_to_speeding
    expected = sorted(map(tuple, wanted(spark, root).collect()), key=repr)
    writes = []

    def stopping(*args, **options):
        if len(writes) == stop_after:
            raise RuntimeError("stopped")
        writes.append(append_partitioned(*args, **options))

    with monkeypatch.context() as broken:
        broken.setattr(histories, "append_partitioned", stopping)
        with pytest.raises(Exception, match="stopped"):
            wanted(spark, root, workdir)
    assert sorted(map(tuple, wanted(spark, root, workdir).collect()), key=repr) == expected
    assert wanted(spark, root, workdir).count() == 0
