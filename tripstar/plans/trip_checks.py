"""Checks and profiles of delivered trip rows, before anything is loaded.

Every job reads the whole ``yellow_trips`` table; aggregates are per file or per code, so they
shuffle only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.contracts import TRIP_COLUMNS
from tripstar.functions.timekeys import date_key, minute_key
from tripstar.operators.validate import error_column, validate
from tripstar.plans.sqlparts import CHECKED_TRIPS_CTE, TRIP_ERRORS_SQL
from tripstar.sources.tables import read_table
from pyspark.sql import types as T
from tripstar.contracts import DECLARED_TRIP_SCHEMA


def trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "yellow_trips")


# ---------------------------------------------------------------- validate_trip_rows
def validate_trip_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every trip row, unchanged, with ``errors``: the contract failures joined by ';'."""
    return validate(trips(spark, base), error_col="errors")


VALIDATE_TRIP_ROWS_SQL = f"SELECT *, {TRIP_ERRORS_SQL} AS errors FROM yellow_trips"


# ---------------------------------------------------------------- count_batch_quality
def count_batch_quality_of(df: DataFrame) -> DataFrame:
    ok = error_column(df.schema).isNull()
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(ok).alias("good_rows"),
        F.count_if(~ok).alias("bad_rows"),
    )


def count_batch_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per delivered file: total, good and bad rows, as a load records them in its ledger."""
    return count_batch_quality_of(trips(spark, base))


COUNT_BATCH_QUALITY_SQL = f"""WITH {CHECKED_TRIPS_CTE}
SELECT source_file, count(*) AS total_rows, count(*) FILTER (WHERE errors IS NULL) AS good_rows,
       count(*) FILTER (WHERE errors IS NOT NULL) AS bad_rows
FROM checked_trips GROUP BY source_file"""


# ---------------------------------------------------------------- reject_reasons_by_file
def reject_reasons_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per file and error code: how many rejected rows carry that code."""
    df = validate(trips(spark, base)).filter(F.col("errors").isNotNull())
    return (
        df.select("source_file", F.explode(F.split("errors", ";")).alias("error_code"))
        .groupBy("source_file", "error_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


REJECT_REASONS_BY_FILE_SQL = f"""WITH {CHECKED_TRIPS_CTE}
SELECT source_file, error_code, count(*) AS rows FROM (
  SELECT source_file, unnest(string_split(errors, ';')) AS error_code FROM checked_trips WHERE errors IS NOT NULL)
GROUP BY 1, 2"""


# ---------------------------------------------------------------- column_null_profile
def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per file and trip column: rows, null rows and their share (NaN and '' are values).

    One pass: all 19 null counts are computed in a single aggregate per file, then unpivoted.
    """
    df = trips(spark, base)
    agg = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in TRIP_COLUMNS],
    )
    long = agg.unpivot(["source_file", "total_rows"], list(TRIP_COLUMNS), "column_name", "null_rows")
    return long.select(
        "source_file",
        "column_name",
        "total_rows",
        F.col("null_rows").cast("bigint").alias("null_rows"),
        (F.col("null_rows") / F.col("total_rows")).alias("null_share"),
    )


COLUMN_NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_share FROM yellow_trips GROUP BY source_file"
    for c in TRIP_COLUMNS
) + ")"


# ---------------------------------------------------------------- duplicate_trip_groups
def duplicate_trip_groups(spark: SparkSession, base: str) -> DataFrame:
    """Trips delivered more than once: all 19 values equal, null = null and NaN = NaN.

    Grouping treats nulls as equal and Spark normalises NaN, so a plain ``groupBy`` on the 19
    columns is exact; the count per group is a partial aggregate, so a hot trip never lands
    whole in one task.
    """
    df = trips(spark, base)
    return (
        df.groupBy(*TRIP_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("source_file").alias("first_file"),
        )
        .filter(F.col("copies") > 1)
    )


DUPLICATE_TRIP_GROUPS_SQL = (
    "SELECT " + ", ".join(TRIP_COLUMNS) + ", count(*) AS copies, count(DISTINCT source_file) AS file_count, "
    "min(source_file) AS first_file FROM yellow_trips GROUP BY ALL HAVING count(*) > 1"
)


# ---------------------------------------------------------------- late_rows_by_file
def file_month(c: str = "source_file"):
    return F.regexp_extract(F.col(c), r"tripdata_([0-9]{4}-[0-9]{2})", 1)


def late_rows_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Per file: rows picked up before (late) or after (early) the month the file is for."""
    df = trips(spark, base).withColumn("file_month", file_month())
    month_start = F.try_to_date(F.concat(F.col("file_month"), F.lit("-01")), "yyyy-MM-dd")
    df = df.withColumn("__start", month_start.cast("timestamp_ntz"))
    pickup = F.col("tpep_pickup_datetime")
    nxt = F.col("__start") + F.expr("INTERVAL 1 MONTH")
    return df.groupBy("source_file").agg(
        F.first("file_month").alias("file_month"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pickup < F.col("__start")).alias("late_rows"),
        F.count_if(pickup >= nxt).alias("early_rows"),
        F.min(pickup).alias("earliest_pickup"),
    )


LATE_ROWS_BY_FILE_SQL = """WITH t AS (
  SELECT *, regexp_extract(source_file, 'tripdata_([0-9]{4}-[0-9]{2})', 1) AS file_month FROM yellow_trips),
m AS (SELECT *, CAST(file_month || '-01' AS TIMESTAMP) AS s FROM t)
SELECT source_file, any_value(file_month) AS file_month, count(*) AS total_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime < s) AS late_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime >= s + INTERVAL 1 MONTH) AS early_rows,
       min(tpep_pickup_datetime) AS earliest_pickup
FROM m GROUP BY source_file"""


# ---------------------------------------------------------------- trip_time_anomalies
SPAN_START = "2023-12-01"
SPAN_END = "2025-01-01"


def trip_time_anomalies(
    spark: SparkSession, base: str, span_start: str = SPAN_START, span_end: str = SPAN_END
) -> DataFrame:
    """Per file and anomaly: reversed, zero-length, over 24 hours, or picked up outside the span."""
    df = trips(spark, base).filter(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
    )
    pu, do = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    lo = F.lit(span_start).cast("timestamp_ntz")
    hi = F.lit(span_end).cast("timestamp_ntz")
    tags = F.array(
        F.when(do < pu, F.lit("dropoff_before_pickup")),
        F.when(do == pu, F.lit("zero_length")),
        F.when(do > pu + F.expr("INTERVAL 24 HOURS"), F.lit("over_24h")),
        F.when((pu < lo) | (pu >= hi), F.lit("outside_span")),
    )
    return (
        df.select("source_file", F.explode(F.array_compact(tags)).alias("anomaly"))
        .groupBy("source_file", "anomaly")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


TRIP_TIME_ANOMALIES_SQL = """WITH t AS (SELECT * FROM yellow_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL),
a AS (
  SELECT source_file, 'dropoff_before_pickup' AS anomaly FROM t WHERE tpep_dropoff_datetime < tpep_pickup_datetime
  UNION ALL SELECT source_file, 'zero_length' FROM t WHERE tpep_dropoff_datetime = tpep_pickup_datetime
  UNION ALL SELECT source_file, 'over_24h' FROM t WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR
  UNION ALL SELECT source_file, 'outside_span' FROM t
    WHERE tpep_pickup_datetime < TIMESTAMP '2023-12-01' OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01')
SELECT source_file, anomaly, count(*) AS rows FROM a GROUP BY 1, 2"""


# ---------------------------------------------------------------- derive_date_time_keys
def derive_date_time_keys(spark: SparkSession, base: str) -> DataFrame:
    """Date and minute-of-day keys of each trip's own pickup and drop-off times."""
    df = trips(spark, base)
    return df.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        date_key("tpep_pickup_datetime").alias("pickup_date"),
        minute_key("tpep_pickup_datetime").alias("pickup_time"),
        date_key("tpep_dropoff_datetime").alias("dropoff_date"),
        minute_key("tpep_dropoff_datetime").alias("dropoff_time"),
    )


DERIVE_DATE_TIME_KEYS_SQL = """SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(tpep_pickup_datetime AS DATE) AS pickup_date, strftime(tpep_pickup_datetime, '%H:%M') AS pickup_time,
  CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, strftime(tpep_dropoff_datetime, '%H:%M') AS dropoff_time
FROM yellow_trips"""


# ---------------------------------------------------------------- scan_parquet_trimmed / declared
def scan_parquet_trimmed(spark: SparkSession, base: str) -> DataFrame:
    """Trip files with their own schema; text columns lose surrounding spaces (U+0020 only)."""
    df = trips(spark, base)
    return df.select(*[F.trim(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def scan_parquet_declared(spark: SparkSession, base: str) -> DataFrame:
    """Trip files under the declared schema: the 19 fields, ``source_file``, and the null
    ``custom_errors`` and ``Id`` placeholders the files lack; text trimmed of spaces."""
    fields = list(DECLARED_TRIP_SCHEMA.fields)
    schema = T.StructType(fields[:19] + [T.StructField("source_file", T.StringType())] + fields[19:])
    df = spark.read.schema(schema).parquet(f"{base}/yellow_trips.parquet")
    return df.select(*[F.trim(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


SCAN_PARQUET_TRIMMED_SQL = "SELECT " + ", ".join(
    f"trim({c}) AS {c}" if c in ("store_and_fwd_flag", "source_file") else c for c in list(TRIP_COLUMNS) + ["source_file"]
) + " FROM yellow_trips"

SCAN_PARQUET_DECLARED_SQL = "SELECT " + ", ".join(
    f"trim({c}) AS {c}" if c in ("store_and_fwd_flag", "source_file") else c for c in list(TRIP_COLUMNS) + ["source_file"]
) + ", CAST(NULL AS VARCHAR) AS custom_errors, CAST(NULL AS INTEGER) AS Id FROM yellow_trips"
