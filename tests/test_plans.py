"""Physical plans: native expressions only, broadcast lookups, filters and columns pushed to scans."""

import contextlib
import io
import os

import pytest

from tripstar.plans import fact_reports, trip_checks, trip_reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "fn",
    [trip_checks.validate_trip_rows, trip_checks.duplicate_trip_groups, trip_reports.join_pickup_dropoff_zones,
     fact_reports.fact_star_join, fact_reports.daily_zone_pickups,
     trip_reports.fare_model_by_rate_code],
)
def test_no_python_evaluation(spark, data_root, fn):
    text = plan_text(fn(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_zone_joins_are_broadcast_and_trips_are_not_shuffled(spark, data_root):
    df = trip_reports.join_pickup_dropoff_zones(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_valid_trip_scan_pushes_not_null_filters(spark, data_root):
    df = trip_reports.fare_per_mile_by_rate_code(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "IsNotNull(VendorID)" in text and "IsNotNull(total_amount)" in text


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    df = fact_reports.daily_zone_pickups(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "PickupDate" in line][0]
    assert "TipAmount" not in schema and "StoreAndForwardFlag" not in schema
