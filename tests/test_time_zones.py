"""Reports give the same rows in every session time zone."""

import pytest

from fleetlens.plans import fuel_reports, log_reports, message_reports, register_reports
from tests.conftest import data_root

REPORTS = [message_reports.normalize_readings, message_reports.event_time_windows,
           message_reports.active_devices_per_day, register_reports.enrich_at_refresh,
           register_reports.enrichment_misses, log_reports.utc_text_round_trip,
           fuel_reports.daily_fuel_use, fuel_reports.fuel_report_oldest_first]


def _collect(spark, report, root, zone):
    """Rows of a report built and run in ``zone``; instants as epoch
    microseconds, which do not depend on the zone they print in."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = report(spark, root).drop("position")
        for f in df.schema.fields:
            if f.dataType.typeName() == "timestamp":
                df = df.withColumn(f.name, df[f.name].cast("double"))
        return sorted(tuple(str(v) for v in r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_same_rows_in_other_zones(spark, report, zone):
    root = data_root("sf0.001")
    assert _collect(spark, report, root, zone) == _collect(spark, report, root, "UTC")
