import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tripstar.functions.money import mean_of_cents
from tripstar.functions.text import dotted_datetime_to_ntz
from tripstar.operators.facts import load_error_column
from tripstar.operators.graph import pagerank
from tripstar.plans.trip_reports import trip_minutes


def test_mean_is_rounded_once(spark):
    rows = [(Decimal("100.00"), 20001), (Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("0.00"), 0)]
    df = spark.createDataFrame(rows, "total decimal(20,2), n long")
    assert [r[0] for r in df.select(mean_of_cents(F.col("total"), F.col("n"))).collect()] == [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), None]


def test_trip_minutes_ignore_clock_changes_of_the_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 01:50:00' tpep_pickup_datetime, TIMESTAMP_NTZ '2024-03-10 03:10:00' tpep_dropoff_datetime")
        assert df.select(trip_minutes()).first()[0] == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_second_sixty_is_no_instant(spark):
    df = spark.createDataFrame([("31.12.2023 23:59:60",), ("31.12.2023 23:59:59",)], "s string")
    assert [r[0] for r in df.select(dotted_datetime_to_ntz("s")).collect()] == [None, dt.datetime(2023, 12, 31, 23, 59, 59)]


def test_ranks_that_have_not_settled_raise(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0)], "src long, dst long, weight double")
    with pytest.raises(RuntimeError):
        pagerank(edges, damping=0.999, max_iter=5)


def test_amounts_beyond_the_fact_type_are_found_without_a_cast(spark, capsys):
    edge = 99_999_999.995
    totals = [1.0, math.nextafter(edge, 0), edge, -edge, math.nan, math.inf]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(totals)], "n int, total_amount double")
    found = rows.select("n", F.coalesce(load_error_column(rows), F.lit("")).contains("total_amount:type").alias("large"), F.col("total_amount").try_cast("decimal(10,2)").isNull().alias("no_cast"))
    assert [(r.large, r.no_cast) for r in found.orderBy("n").collect()] == [(x, x) for x in (False, False, True, True, True, True)]
    rows.select(load_error_column(rows)).explain(True)
    assert "decimal" not in capsys.readouterr().out
