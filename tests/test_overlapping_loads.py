"""Loads that overlap, files whose layout changed, and appends by several jobs at once."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from tripstar.plans import dimension_jobs
from tripstar.plans.trip_reports import build_date_dimension
from tripstar.sinks.store import append


def test_jobs_append_to_one_table_at_once(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: append(spark.range(i * 10, i * 10 + 10), table), range(8)))
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == list(range(80))


def test_dimensions_come_from_one_scan_of_the_trips(spark, data_root, scratch_dir, monkeypatch):
    scans, read = [], dimension_jobs.valid_trips
    monkeypatch.setattr(dimension_jobs, "valid_trips", lambda *args: scans.append(args) or read(*args))
    base = os.path.join(data_root, "sf0.001")
    sizes = {r.dimension: r.row_count for r in dimension_jobs.bootstrap_dimensions_at(spark, base, scratch_dir).collect()}
    assert len(scans) == 1
    assert dimension_jobs.trip_keys(read(spark, base))._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    codes = {r.dimension: r["count"] for r in dimension_jobs.build_code_dimensions(spark, base).groupBy("dimension").count().collect()}
    assert (sizes["dim_vendor_codes"], sizes["dim_payment_types"], sizes["dim_rate_codes"]) == (codes["vendor"], codes["payment_type"], codes["rate_code"])
    assert sizes["dim_date"] == build_date_dimension(spark, base).count()
    scans.clear()
    dimension_jobs.bootstrap_dimensions_at(spark, base, scratch_dir)
    assert not scans
