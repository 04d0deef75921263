"""Operators on small rows built here, including odd ones; brute-force expectations."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.contracts import TRIP_COLUMNS, TRIP_SCHEMA
from tripstar.operators.ledger import current_state, ledger_state, next_batch_number
from tripstar.operators.validate import validate
from tripstar.operators.zones import validate_zone_rows, zone_dimension_rows, zone_lookup

# A trip record made up for the test; test cases vary single fields of it.
GOOD = dict(
    VendorID=1, tpep_pickup_datetime=dt.datetime(2024, 1, 31, 23, 59, 59), tpep_dropoff_datetime=dt.datetime(2024, 2, 1, 0, 10),
    passenger_count=1.0, trip_distance=2.5, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=161, DOLocationID=236,
    payment_type=1, fare_amount=12.5, extra=0.5, mta_tax=0.5, tip_amount=None, tolls_amount=0.0,
    improvement_surcharge=0.3, total_amount=-16.3, congestion_surcharge=2.5, airport_fee=None,
)


def trips(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(GOOD)
        r.update(ch)
        r["source_file"] = r.get("source_file", f"yellow_tripdata_2024-01_000-{i % 2:03d}.parquet")
        rows.append(Row(**r))
    schema = T.StructType(list(TRIP_SCHEMA.fields) + [T.StructField("source_file", T.StringType())])
    return spark.createDataFrame([tuple(r[c] for c in list(TRIP_COLUMNS) + ["source_file"]) for r in rows], schema)


def test_validation_codes(spark):
    df = trips(
        spark,
        {},
        {"VendorID": None, "fare_amount": None},
        {"RatecodeID": 1.9},
        {"fare_amount": float("nan")},
        {"trip_distance": float("inf")},
        {"RatecodeID": float("nan"), "PULocationID": None},
    )
    got = [r.errors for r in validate(df).collect()]
    assert got == [
        None,
        "VendorID:null;fare_amount:null",
        "RatecodeID:type",
        "fare_amount:type",
        "trip_distance:type",
        "RatecodeID:type;PULocationID:null",
    ]


def test_missing_required_field_is_reported(spark):
    df = trips(spark, {}).drop("VendorID").drop("fare_amount")
    assert [r.errors for r in validate(df).collect()] == ["VendorID:missing"]


def test_text_fields_are_checked_by_kind(spark):
    df = spark.createDataFrame([("1.0",), ("1.9",), ("x",), (" 2 ",)], "RatecodeID string")
    from tripstar.contracts import Field

    contract = (Field("RatecodeID", "integer", "N", T.DoubleType()),)
    got = [r.errors for r in validate(df.select(F.trim("RatecodeID").alias("RatecodeID")), contract).collect()]
    assert got == [None, "RatecodeID:type", "RatecodeID:type", None]


def test_zone_rows(spark):
    # Zone rows made up for the test: padded ids, '7.0', unusable ids, missing names, conflicts.
    raw = spark.createDataFrame(
        [(" 3 ", "B", "Z3", "S"), ("7.0", "B", "Z7", "S"), ("12a", "B", "Z", "S"), ("N/A", "B", "Z", "S"), (None, "B", "Z", "S"),
         ("", "B", "Z", "S"), ("9", None, "Z9", "S"), ("9", "B", "Z9", ""), ("47", "Y", "b", "S"), ("47", "X", "a", "S")],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    errors = [r.errors for r in validate_zone_rows(raw).collect()]
    assert errors == [None, None, "LocationID:type", "LocationID:type", "LocationID:null", "LocationID:null",
                      "Borough:null", "service_zone:null", None, None]
    lookup = {r.LocationID: (r.Borough, r.Zone) for r in zone_lookup(zone_dimension_rows(raw)).collect()}
    assert lookup == {3: ("B", "Z3"), 7: ("B", "Z7"), 47: ("X", "a")}


def test_ledger_state_prefers_closed_event(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    ledger = spark.createDataFrame(
        [(1, "a", 0, 0, t0, None, None), (1, "a", 5, 1, t0, t1, "success"), (2, "a", 0, 0, t0, None, None), (3, "b", 0, 0, t0, t1, "failed")],
        "BatchId long, FileName string, TotalGoodRecords long, TotalBadRecords long, StartDateTime timestamp, EndDateTime timestamp, Status string",
    )
    state = {r.BatchId: r.Status for r in ledger_state(ledger).collect()}
    assert state == {1: "success", 2: None, 3: "failed"}
    cur = {r.file_name: (r.attempts, r.successes, r.last_batch_id, r.last_status) for r in current_state(ledger).collect()}
    assert cur == {"a": (2, 1, 2, "open"), "b": (1, 0, 3, "failed")}
    assert next_batch_number(ledger).first().next_batch == 4
    assert next_batch_number(ledger.limit(0)).first().next_batch == 1


def test_create_once_keeps_first_rows(spark, scratch_dir):
    from tripstar.sinks.store import create_once

    path = os.path.join(scratch_dir, "dim")
    create_once(spark, spark.createDataFrame([(1,)], "x int"), path)
    assert [r.x for r in create_once(spark, spark.createDataFrame([(2,), (3,)], "x int"), path).collect()] == [1]


def test_bootstrap_creates_dimensions_once(spark, scratch_dir):
    import shutil

    from tripstar.plans.dimension_jobs import bootstrap_dimensions_at

    base = os.path.join(scratch_dir, "tables")
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    os.makedirs(base)
    for t in ("yellow_trips", "taxi_zones", "code_labels"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(base, f"{t}.parquet"))
    target = os.path.join(scratch_dir, "dims")
    first = {r.dimension: r.row_count for r in bootstrap_dimensions_at(spark, base, target).collect()}
    assert first["dim_time"] == 1440 and len(first) == 6
    spark.read.parquet(os.path.join(base, "taxi_zones.parquet")).limit(3).write.mode("overwrite").parquet(
        os.path.join(scratch_dir, "zones_small"))
    os.remove(os.path.join(base, "taxi_zones.parquet"))
    shutil.copytree(os.path.join(scratch_dir, "zones_small"), os.path.join(base, "taxi_zones.parquet"))
    second = {r.dimension: r.row_count for r in bootstrap_dimensions_at(spark, base, target).collect()}
    assert second == first
