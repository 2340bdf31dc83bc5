"""Physical plans: broadcast enrichment, pushed-down time filters, pruned
scans, and no Python evaluation in the batch reports."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.timeutil import ntz_literal
from fleetlens.operators.sequence import arrival_buckets
from fleetlens.plans import fuel_reports, message_reports, register_reports, speed_reports
from fleetlens.sources.tables import read_table
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_enrichment_broadcasts_the_checked_snapshot(spark):
    df = register_reports.enrich_readings(spark, data_root("sf0.001"))
    assert "BroadcastHashJoin" in plan_of(df) or "BroadcastExchange" in plan_of(df)


def test_bookmark_filter_reaches_the_scan(spark):
    log = read_table(spark, data_root("sf0.001"), "iot_log")
    df = speed_reports.speed_violations(
        log.where(F.col("timestamp") > ntz_literal(dt.datetime(2026, 2, 20))))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in plan


def test_lookback_filter_reaches_the_scan(spark):
    log = read_table(spark, data_root("sf0.001"), "iot_log")
    df = fuel_reports.fuel_drop_since(log, dt.date(2026, 3, 1))
    assert "GreaterThanOrEqual(timestamp," in plan_of(df)


def test_scans_read_only_needed_columns(spark):
    df = speed_reports.segment_speeds(spark, data_root("sf0.001"))
    plan = plan_of(df)
    assert "ReadSchema: struct<timestamp:timestamp_ntz,id:bigint,location:string,seq:bigint>" \
        in plan
    msgs = message_reports.decode_messages(spark, data_root("sf0.001"))
    assert "ReadSchema: struct<seq:bigint,publish_time:timestamp,value:binary>" in plan_of(msgs)


def test_message_body_is_parsed_once(spark):
    df = message_reports.message_quarantine(spark, data_root("sf0.001"))
    # One typed parse for every row and one text parse for failing rows.
    assert optimized_of(df).count("from_json(") == 2


def test_batch_reports_stay_in_the_jvm(spark):
    root = data_root("sf0.001")
    for df in [speed_reports.device_daily_summary(spark, root),
               fuel_reports.arrival_vs_event_alerts(spark, root),
               register_reports.theft_alerts_enriched(spark, root),
               message_reports.message_quarantine(spark, root)]:
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_declared_schema_is_used(spark):
    log = read_table(spark, data_root("sf0.001"), "iot_log")
    assert log.schema == schemas.IOT_LOG


def test_lookback_prunes_event_date_partitions(spark, workdir):
    path = f"{workdir}/iot_log"
    read_table(spark, data_root("sf0.001"), "iot_log").withColumn(
        "event_date", F.to_date("timestamp")).write.partitionBy("event_date").parquet(path)
    from fleetlens.sources.tables import read_parquet
    rows = read_parquet(spark, path, schemas.IOT_LOG)
    df = fuel_reports.fuel_drop_since(rows, dt.date(2026, 3, 1))
    assert "PartitionFilters: [isnotnull(event_date" in plan_of(df)
    assert ">= 2026-02-28)" in plan_of(df)


def test_arrival_buckets_do_not_gather_a_device(spark):
    # A join that deals rows by device would sort all of a busy one's in one task.
    rows = spark.range(100).select((F.col("id") % 7).alias("device"), F.col("id").alias("seq"))
    plan = plan_of(arrival_buckets(rows.repartition(4), "device", "seq", 10, 2))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
