"""Build and bootstrap the six dimensions of the star schema."""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.dimensions import CODE_FIELDS, code_dimensions, time_dimension
from tripstar.operators.zones import zone_dimension_rows
from tripstar.plans.sqlparts import CODE_LABELS_CTE, VALID_TRIPS_CTE
from tripstar.plans.trip_reports import build_date_dimension_of, valid_trips
from tripstar.session import freeze
from tripstar.sinks.store import create_once, path_exists
from tripstar.sources.tables import read_table

DIMENSIONS = ("dim_vendor_codes", "dim_payment_types", "dim_rate_codes", "dim_taxi_zones", "dim_date", "dim_time")


def build_code_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Vendor, payment type and rate code dimensions from the codes valid trips use."""
    return code_dimensions(valid_trips(spark, base), read_table(spark, base, "code_labels"))


BUILD_CODE_DIMENSIONS_SQL = f"""WITH {VALID_TRIPS_CTE}, {CODE_LABELS_CTE},
seen AS (SELECT DISTINCT 'vendor' AS dimension, CAST(VendorID AS BIGINT) AS code FROM valid_trips WHERE VendorID IS NOT NULL
  UNION SELECT 'payment_type', CAST(payment_type AS BIGINT) FROM valid_trips WHERE payment_type IS NOT NULL
  UNION SELECT 'rate_code', CAST(RatecodeID AS BIGINT) FROM valid_trips WHERE RatecodeID IS NOT NULL)
SELECT s.dimension, CAST(s.code AS INTEGER) AS code, l.description FROM seen s
LEFT JOIN labels l ON l.dimension = s.dimension AND l.code = s.code"""


def trip_keys(valid: DataFrame) -> DataFrame:
    """All that dimensions need of the trips, from one scan: the codes used together, with their first and last times."""
    return valid.groupBy(*CODE_FIELDS.values()).agg(
        F.min("tpep_pickup_datetime").alias("tpep_pickup_datetime"), F.max("tpep_dropoff_datetime").alias("tpep_dropoff_datetime")
    )


def bootstrap_dimensions_at(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Create each of the six dimensions under ``target`` only when absent; report stored sizes.

    A second run - even after the inputs change - creates nothing and reports the same counts.
    """
    seen = cache(lambda: freeze(trip_keys(valid_trips(spark, base))))

    def build(name: str) -> DataFrame:
        if name == "dim_taxi_zones":
            return zone_dimension_rows(read_table(spark, base, "taxi_zones"))
        if name == "dim_date":
            return build_date_dimension_of(seen())
        if name == "dim_time":
            return time_dimension(spark)
        codes = code_dimensions(seen(), read_table(spark, base, "code_labels"))
        dim = {"dim_vendor_codes": "vendor", "dim_payment_types": "payment_type", "dim_rate_codes": "rate_code"}[name]
        return codes.filter(F.col("dimension") == dim).select("code", "description")

    counts = []
    for name in DIMENSIONS:
        path = os.path.join(target, name)
        stored = spark.read.parquet(path) if path_exists(spark, path) else create_once(spark, build(name), path)
        n = stored.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        counts.append(n.select(F.lit(name).alias("dimension"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
