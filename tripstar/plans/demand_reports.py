"""Demand across the trip families and over the day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.contracts import TRIP_COLUMNS
from tripstar.operators.validate import good_rows
from tripstar.plans.sqlparts import VALID_TRIPS_CTE
from tripstar.plans.trip_checks import SPAN_END, SPAN_START
from tripstar.sources.tables import read_table

# By family: its table, pickup time and pickup zone.
FAMILY_PICKUPS = {
    "yellow": ("yellow_trips", "tpep_pickup_datetime", "PULocationID"),
    "green": ("green_trips", "lpep_pickup_datetime", "PULocationID"),
    "fhv": ("fhv_trips", "pickup_datetime", "PUlocationID"),
    "fhvhv": ("fhvhv_trips", "pickup_datetime", "PULocationID"),
}


def zone_family_share_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly trips per pickup zone and family, with the family's share of the zone's trips.

    Every row with a pickup time counts, under the month of that time; trips without a zone form a
    zone of their own.
    """
    counted = []
    for family, (table, pickup, zone) in FAMILY_PICKUPS.items():
        rows = read_table(spark, base, table).filter(F.col(pickup).isNotNull())
        month = F.date_format(F.to_date(pickup), "yyyy-MM").alias("pickup_month")
        keyed = rows.select(month, F.col(zone).cast("bigint").alias("pickup_zone_id"), F.lit(family).alias("family"))
        counted.append(keyed.groupBy("pickup_month", "pickup_zone_id", "family").agg(F.count("*").alias("trips")))
    # At most four rows meet in a window, one for each family.
    together = F.sum("trips").over(Window.partitionBy("pickup_month", "pickup_zone_id"))
    return reduce(DataFrame.unionByName, counted).withColumn("share", F.col("trips") / together)


ZONE_FAMILY_SHARE_MONTHLY_SQL = (
    "WITH pickups AS ("
    + " UNION ALL ".join(
        f"SELECT strftime({pickup}, '%Y-%m') AS pickup_month, {zone} AS pickup_zone_id, '{family}' AS family FROM {table} WHERE {pickup} IS NOT NULL"
        for family, (table, pickup, zone) in FAMILY_PICKUPS.items()
    )
    + """), counted AS (SELECT pickup_month, pickup_zone_id, family, count(*) AS trips FROM pickups GROUP BY ALL)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month, pickup_zone_id) AS share FROM counted"""
)


def peak_trips_underway_daily(spark: SparkSession, base: str, span_start: str = SPAN_START, span_end: str = SPAN_END) -> DataFrame:
    """Per day: trips started, the most trips underway at once, and the first moment with that many.

    Covers valid trips of plausible times, repeated deliveries once.  A trip is underway from its
    pickup up to, but not at, its drop-off.  Changes in the number underway are summed within each
    minute first and then over the minutes of the day, so a busy day is shared by many tasks.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    plausible = (dropoff > pickup) & (dropoff <= pickup + F.expr("INTERVAL 24 HOURS"))
    in_span = (pickup >= F.lit(span_start).cast("timestamp_ntz")) & (pickup < F.lit(span_end).cast("timestamp_ntz"))
    trips = good_rows(read_table(spark, base, "yellow_trips").select(*TRIP_COLUMNS)).filter(plausible & in_span).distinct()

    days = F.sequence(F.to_date(pickup), F.to_date(dropoff - F.expr("INTERVAL 1 MICROSECOND")))
    daily = trips.select(pickup.alias("pickup"), dropoff.alias("dropoff"), F.explode(days).alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    begin = F.struct(F.greatest("pickup", midnight).alias("at"), F.lit(1).alias("change"), (F.col("pickup") >= midnight).cast("int").alias("started"))
    end = F.when(F.col("dropoff") < next_midnight, F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")))
    events = daily.select("day", F.explode(F.array_compact(F.array(begin, end))).alias("e"))

    minute = F.hour("e.at") * 60 + F.minute("e.at")
    moments = events.groupBy("day", minute.alias("minute"), F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"), F.sum("e.started").alias("started"))
    level = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    highest = lambda level: F.struct((-level).alias("below"), "at")  # the least of these is the highest level, then the earliest
    minutes = moments.withColumn("level", level).groupBy("day", "minute").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"), F.min(highest(F.col("level"))).alias("top")
    )
    before = F.coalesce(F.sum("change").over(Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peaks = minutes.select("day", "started", (before - F.col("top.below")).alias("level"), F.col("top.at").alias("at"))
    return (
        peaks.groupBy("day")
        .agg(F.sum("started").alias("trips_started"), F.min(highest(F.col("level"))).alias("top"))
        .select("day", "trips_started", (-F.col("top.below")).alias("peak_trips"), F.col("top.at").alias("peak_time"))
    )


PEAK_TRIPS_UNDERWAY_DAILY_SQL = f"""WITH {VALID_TRIPS_CTE},
trips AS (SELECT DISTINCT {", ".join(TRIP_COLUMNS)} FROM valid_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR
    AND tpep_pickup_datetime >= TIMESTAMP '{SPAN_START}' AND tpep_pickup_datetime < TIMESTAMP '{SPAN_END}'),
daily AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS q, unnest(generate_series(
  date_trunc('day', tpep_pickup_datetime)::TIMESTAMP, tpep_dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM trips),
events AS (SELECT day, greatest(p, day) AS moment, 1 AS change, CAST(p >= day AS INT) AS started FROM daily
  UNION ALL SELECT day, q, -1, 0 FROM daily WHERE q < day + INTERVAL 1 DAY),
moments AS (SELECT day, moment, sum(started) AS started, sum(sum(change)) OVER (PARTITION BY day ORDER BY moment) AS level FROM events GROUP BY day, moment),
ranked AS (SELECT *, sum(started) OVER (PARTITION BY day) AS trips_started, row_number() OVER (PARTITION BY day ORDER BY level DESC, moment) AS place FROM moments)
SELECT CAST(day AS DATE) AS day, CAST(trips_started AS BIGINT) AS trips_started, CAST(level AS BIGINT) AS peak_trips, moment AS peak_time FROM ranked WHERE place = 1"""
