"""Zone list checks and the stored zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.text import WHOLE_TEXT, whole_text_to_long
from tripstar.operators.zones import NAME_COLUMNS, validate_zone_rows as _validate_zone_rows, zone_dimension_rows, zone_lookup
from tripstar.sinks.store import create_once
from tripstar.sources.tables import read_table
from tripstar.plans.sqlparts import ZONE_LOOKUP_CTE


def raw_zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_zones")


def zone_lookup_of(spark: SparkSession, base: str) -> DataFrame:
    """The zone lookup built from the raw zone list: one row per usable id."""
    return zone_lookup(zone_dimension_rows(raw_zones(spark, base)))


def validate_zone_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw zone rows with their contract failures, for review before the dimension is stored."""
    return _validate_zone_rows(raw_zones(spark, base))


VALIDATE_ZONE_ROWS_SQL = r"""SELECT LocationID, Borough, Zone, service_zone, nullif(concat_ws(';',
  CASE WHEN coalesce(trim(LocationID), '') = '' THEN 'LocationID:null'
       WHEN NOT regexp_matches(trim(LocationID), '^[+-]?[0-9]+(\.0+)?$') THEN 'LocationID:type' END,
  CASE WHEN coalesce(trim(Borough), '') = '' THEN 'Borough:null' END,
  CASE WHEN coalesce(trim(Zone), '') = '' THEN 'Zone:null' END,
  CASE WHEN coalesce(trim(service_zone), '') = '' THEN 'service_zone:null' END), '') AS errors
FROM taxi_zones"""


def zone_key_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Zone keys that are unusable, repeated, or repeated with different names."""
    z = raw_zones(spark, base)
    t = F.trim(F.col("LocationID"))
    whole = F.coalesce(t.rlike(WHOLE_TEXT), F.lit(False))
    key = F.when(whole, whole_text_to_long(t).cast("string")).otherwise(F.nullif(t, F.lit("")))
    names = F.struct(*[F.trim(F.col(n)).alias(n) for n in NAME_COLUMNS])
    # Two partial aggregates: distinct name triples per key (nulls inside a triple group as
    # equal values), then rows and versions per key.
    per_version = (
        z.select(key.alias("location_key"), whole.alias("usable"), names.alias("names"))
        .groupBy("location_key", "usable", "names")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = per_version.groupBy("location_key", "usable").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    issue = (
        F.when(~F.col("usable"), F.lit("unusable"))
        .when(F.col("versions") > 1, F.lit("conflict"))
        .otherwise(F.lit("repeat"))
    )
    return g.filter(~F.col("usable") | (F.col("rows") > 1)).select("location_key", "rows", "versions", issue.alias("issue"))


ZONE_KEY_CONFLICTS_SQL = r"""WITH z AS (
  SELECT CASE WHEN regexp_matches(trim(LocationID), '^[+-]?[0-9]+(\.0+)?$')
              THEN CAST(CAST(regexp_extract(trim(LocationID), '^([+-]?[0-9]+)', 1) AS BIGINT) AS VARCHAR)
              ELSE nullif(trim(LocationID), '') END AS location_key,
         coalesce(regexp_matches(trim(LocationID), '^[+-]?[0-9]+(\.0+)?$'), false) AS usable,
         trim(Borough) AS b, trim(Zone) AS z, trim(service_zone) AS s FROM taxi_zones)
SELECT location_key, count(*) AS rows, count(DISTINCT (b, z, s)) AS versions,
       CASE WHEN NOT any_value(usable) THEN 'unusable' WHEN count(DISTINCT (b, z, s)) > 1 THEN 'conflict' ELSE 'repeat' END AS issue
FROM z GROUP BY location_key, usable HAVING NOT any_value(usable) OR count(*) > 1"""


def load_zone_dimension_at(spark: SparkSession, zones: DataFrame, target: str) -> DataFrame:
    """Store the validated zone rows at ``target`` unless a table is already there; read it back."""
    return create_once(spark, zone_dimension_rows(zones), target)


LOAD_ZONE_DIMENSION_SQL = f"WITH {ZONE_LOOKUP_CTE} SELECT LocationID, Borough, Zone, service_zone FROM zone_dim"
