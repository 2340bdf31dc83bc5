"""Query name -> expected-result SQL (DuckDB, over views named for the tables)
for every query whose result SQL can state exactly."""

from fleetlens.plans import (
    fuel_reports as fr,
    geometry_reports as gr,
    log_reports as lr,
    message_reports as mr,
    register_reports as rr,
    speed_reports as sr,
)
from fleetlens.streaming import runs as st

ORACLE_SQL = {
    "segment_speeds": sr.SEGMENT_SPEEDS_SQL,
    "speeding_full_history": sr.SPEEDING_FULL_HISTORY_SQL,
    "speeding_report_newest_first": sr.SPEEDING_REPORT_NEWEST_FIRST_SQL,
    "segment_distances": sr.SEGMENT_DISTANCES_SQL,
    "daily_distance_per_device": sr.DAILY_DISTANCE_PER_DEVICE_SQL,
    "daily_distance_by_type": sr.DAILY_DISTANCE_BY_TYPE_SQL,
    "speeding_by_type_day": sr.SPEEDING_BY_TYPE_DAY_SQL,
    "max_speed_per_device_day": sr.MAX_SPEED_PER_DEVICE_DAY_SQL,
    "top_speeding_devices": sr.TOP_SPEEDING_DEVICES_SQL,
    "device_daily_summary": sr.DEVICE_DAILY_SUMMARY_SQL,
    "speeding_bookmark": sr.SPEEDING_BOOKMARK_SQL,
    "speeding_job": sr.SPEEDING_JOB_SQL,
    "fuel_diff_by_arrival": fr.FUEL_DIFF_BY_ARRIVAL_SQL,
    "fuel_theft_backfill": fr.FUEL_THEFT_BACKFILL_SQL,
    "fuel_drop_event_order": fr.FUEL_DROP_EVENT_ORDER_SQL,
    "event_order_theft_alerts": fr.EVENT_ORDER_THEFT_ALERTS_SQL,
    "arrival_vs_event_alerts": fr.ARRIVAL_VS_EVENT_ALERTS_SQL,
    "daily_fuel_use": fr.DAILY_FUEL_USE_SQL,
    "theft_alerts_by_type_day": fr.THEFT_ALERTS_BY_TYPE_DAY_SQL,
    "top_theft_devices": fr.TOP_THEFT_DEVICES_SQL,
    "fuel_lookback_rows": fr.FUEL_LOOKBACK_ROWS_SQL,
    "refuel_events": fr.REFUEL_EVENTS_SQL,
    "theft_hotspots": fr.THEFT_HOTSPOTS_SQL,
    "device_speed_profile": sr.DEVICE_SPEED_PROFILE_SQL,
    "daily_moving_time": sr.DAILY_MOVING_TIME_SQL,
    "fuel_report_oldest_first": fr.FUEL_REPORT_OLDEST_FIRST_SQL,
    "daily_fuel_job": fr.DAILY_FUEL_JOB_SQL,
    "daily_fuel_rerun_safe": fr.DAILY_FUEL_RERUN_SAFE_SQL,
    "dedup_iot_log": lr.DEDUP_IOT_LOG_SQL,
    "iot_log_duplicates": lr.IOT_LOG_DUPLICATES_SQL,
    "device_last_state": lr.DEVICE_LAST_STATE_SQL,
    "parse_wkt_locations": lr.PARSE_WKT_LOCATIONS_SQL,
    "invalid_log_locations": lr.INVALID_LOG_LOCATIONS_SQL,
    "reporting_gaps": lr.REPORTING_GAPS_SQL,
    "zero_second_segments": lr.ZERO_SECOND_SEGMENTS_SQL,
    "fleet_positions_at": lr.FLEET_POSITIONS_AT_SQL,
    "daily_track_wkt": lr.DAILY_TRACK_WKT_SQL,
    "utc_text_round_trip": lr.UTC_TEXT_ROUND_TRIP_SQL,
    "equipment_snapshot": rr.EQUIPMENT_SNAPSHOT_SQL,
    "duplicate_equipment_ids": rr.DUPLICATE_EQUIPMENT_IDS_SQL,
    "enrich_readings": rr.ENRICH_READINGS_SQL,
    "enrich_at_refresh": rr.ENRICH_AT_REFRESH_SQL,
    "enrichment_misses": rr.ENRICHMENT_MISSES_SQL,
    "unknown_devices": rr.UNKNOWN_DEVICES_SQL,
    "theft_alerts_enriched": rr.THEFT_ALERTS_ENRICHED_SQL,
    "decode_messages": mr.DECODE_MESSAGES_SQL,
    "message_quarantine": mr.MESSAGE_QUARANTINE_SQL,
    "normalize_readings": mr.NORMALIZE_READINGS_SQL,
    "event_time_windows": mr.EVENT_TIME_WINDOWS_SQL,
    "active_devices_per_day": mr.ACTIVE_DEVICES_PER_DAY_SQL,
    "redelivered_messages": mr.REDELIVERED_MESSAGES_SQL,
    "message_key_mismatch": mr.MESSAGE_KEY_MISMATCH_SQL,
    "out_of_order_arrivals": mr.OUT_OF_ORDER_ARRIVALS_SQL,
    "offline_theft_alerts": mr.OFFLINE_THEFT_ALERTS_SQL,
    "dead_reckon_tracks": gr.DEAD_RECKON_TRACKS_SQL,
    "iot_log_stream": st.IOT_LOG_STREAM_SQL,
    "fuel_theft_stream": st.FUEL_THEFT_STREAM_SQL,
    "stateful_fuel_diff_stream": st.STATEFUL_FUEL_DIFF_STREAM_SQL,
    "telemetry_stream_app": st.TELEMETRY_STREAM_APP_SQL,
    "window_message_counts_stream": st.WINDOW_MESSAGE_COUNTS_STREAM_SQL,
}

# Approximate results, compared with their exact SQL within a tolerance.
APPROXIMATE_SQL = {
    "approx_active_devices_per_day": mr.APPROX_ACTIVE_DEVICES_PER_DAY_SQL,
}
