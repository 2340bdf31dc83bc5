"""Every report against its expected-result SQL, run by DuckDB over the same
tables: the clean tables and the small copy with nulls, repeated rows and
repeated keys."""

import pandas as pd
import pytest

from fleetlens.plans import (
    fuel_reports as fr,
    geometry_reports as gr,
    log_reports as lr,
    message_reports as mr,
    register_reports as rr,
    runs,
    speed_reports as sr,
)
from fleetlens.plans.oracle import APPROXIMATE_SQL, ORACLE_SQL
from fleetlens.streaming import runs as st
from tests.compare import assert_same_rows, duckdb_frame
from tests.conftest import data_root

QUERIES = {
    "segment_speeds": sr.segment_speeds,
    "speeding_full_history": sr.speeding_full_history,
    "speeding_report_newest_first": sr.speeding_report_newest_first,
    "segment_distances": sr.segment_distances,
    "daily_distance_per_device": sr.daily_distance_per_device,
    "daily_distance_by_type": sr.daily_distance_by_type,
    "speeding_by_type_day": sr.speeding_by_type_day,
    "max_speed_per_device_day": sr.max_speed_per_device_day,
    "top_speeding_devices": sr.top_speeding_devices,
    "device_daily_summary": sr.device_daily_summary,
    "speeding_bookmark": sr.speeding_bookmark,
    "fuel_diff_by_arrival": fr.fuel_diff_by_arrival,
    "fuel_theft_backfill": runs.fuel_theft_backfill_job,
    "fuel_drop_event_order": fr.fuel_drop_event_order,
    "event_order_theft_alerts": fr.event_order_theft_alerts,
    "arrival_vs_event_alerts": fr.arrival_vs_event_alerts,
    "daily_fuel_use": fr.daily_fuel_use,
    "theft_alerts_by_type_day": fr.theft_alerts_by_type_day,
    "top_theft_devices": fr.top_theft_devices,
    "fuel_lookback_rows": fr.fuel_lookback_rows,
    "refuel_events": fr.refuel_events,
    "theft_hotspots": fr.theft_hotspots,
    "device_speed_profile": sr.device_speed_profile,
    "daily_moving_time": sr.daily_moving_time,
    "fuel_report_oldest_first": fr.fuel_report_oldest_first,
    "daily_fuel_job": runs.daily_fuel_job,
    "daily_fuel_rerun_safe": runs.daily_fuel_rerun_safe,
    "dedup_iot_log": runs.dedup_log_job,
    "iot_log_duplicates": lr.iot_log_duplicates,
    "device_last_state": lr.device_last_state,
    "parse_wkt_locations": lr.parse_wkt_locations,
    "invalid_log_locations": lr.invalid_log_locations,
    "reporting_gaps": lr.reporting_gaps,
    "zero_second_segments": lr.zero_second_segments,
    "fleet_positions_at": lr.fleet_positions_at,
    "daily_track_wkt": lr.daily_track_wkt,
    "utc_text_round_trip": lr.utc_text_round_trip,
    "equipment_snapshot": rr.equipment_snapshot,
    "duplicate_equipment_ids": rr.duplicate_equipment_ids,
    "enrich_readings": rr.enrich_readings,
    "enrich_at_refresh": rr.enrich_at_refresh,
    "enrichment_misses": rr.enrichment_misses,
    "unknown_devices": rr.unknown_devices,
    "theft_alerts_enriched": rr.theft_alerts_enriched,
    "decode_messages": mr.decode_messages,
    "message_quarantine": runs.quarantine_job,
    "normalize_readings": mr.normalize_readings,
    "event_time_windows": mr.event_time_windows,
    "active_devices_per_day": mr.active_devices_per_day,
    "redelivered_messages": mr.redelivered_messages,
    "message_key_mismatch": mr.message_key_mismatch,
    "out_of_order_arrivals": mr.out_of_order_arrivals,
    "offline_theft_alerts": mr.offline_theft_alerts,
    "dead_reckon_tracks": gr.dead_reckon_tracks,
    "iot_log_stream": st.iot_log_stream,
    "fuel_theft_stream": st.fuel_theft_stream,
    "stateful_fuel_diff_stream": st.stateful_fuel_diff_stream,
    "telemetry_stream_app": st.telemetry_stream_app,
    "window_message_counts_stream": st.window_message_counts_stream,
}

TEXT_NUMBERS = {
    "normalize_readings": ("location",),
    "iot_log_stream": ("location",),
    "fuel_theft_stream": ("location",),
    "daily_track_wkt": ("track",),
}

IGNORE = {}

CASES = [n for n in ORACLE_SQL if n in QUERIES]


def test_every_expected_result_query_is_checked():
    assert set(ORACLE_SQL) - set(QUERIES) == {"speeding_job"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, name, sf):
    root = data_root(sf)
    expected = duckdb_frame(root, ORACLE_SQL[name])
    got = QUERIES[name](spark, root)
    assert_same_rows(got, expected, TEXT_NUMBERS.get(name, ()), IGNORE.get(name, ()))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_distinct_devices_within_five_percent(spark, sf):
    root = data_root(sf)
    exact = duckdb_frame(root, APPROXIMATE_SQL["approx_active_devices_per_day"])
    got = mr.approx_active_devices_per_day(spark, root).toPandas()
    exact["day"] = pd.to_datetime(exact["day"])
    got["day"] = pd.to_datetime(got["day"])
    merged = exact.merge(got, on="day", suffixes=("_exact", "_approx"))
    assert len(merged) == len(exact) == len(got)
    rel = (merged.devices_approx - merged.devices_exact).abs() / merged.devices_exact
    assert (rel <= 0.05).all()
