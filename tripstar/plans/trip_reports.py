"""Reports over valid trips: rows of ``yellow_trips`` that pass the trip contract.

The zone lookup (one row per id) is joined by broadcast after a size check, so the hot pickup
zones never concentrate in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.contracts import AMOUNT_COLUMNS, TRIP_COLUMNS
from tripstar.functions.text import is_finite
from tripstar.operators.bounded import bounded_broadcast
from tripstar.operators.validate import good_rows
from tripstar.session import freeze, stored
from tripstar.operators.zones import attach_zone
from tripstar.plans.sqlparts import VALID_TRIPS_CTE, ZONE_LOOKUP_CTE
from tripstar.plans.zone_jobs import zone_lookup_of
from tripstar.operators.keys import assign_surrogate_keys as number
from tripstar.sources.tables import ROW_INDEX, ROW_PATH, read_table, read_trips_keyed, table_path


def valid_trips(spark: SparkSession, base: str) -> DataFrame:
    return good_rows(read_table(spark, base, "yellow_trips"))


# ---------------------------------------------------------------- join_pickup_dropoff_zones
def join_pickup_dropoff_zones_of(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    df = attach_zone(valid, lookup, "PULocationID", "pickup_")
    df = attach_zone(df, lookup, "DOLocationID", "dropoff_")
    return df


def join_pickup_dropoff_zones(spark: SparkSession, base: str) -> DataFrame:
    """Valid trips with pickup and drop-off zone names; unknown zones give nulls, no row is lost."""
    df = join_pickup_dropoff_zones_of(valid_trips(spark, base), zone_lookup_of(spark, base))
    return df.select(
        "source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "total_amount", "pickup_borough", "pickup_zone", "pickup_service_zone",
        "dropoff_borough", "dropoff_zone", "dropoff_service_zone",
    )


JOIN_PICKUP_DROPOFF_ZONES_SQL = f"""WITH {VALID_TRIPS_CTE}, {ZONE_LOOKUP_CTE}
SELECT t.source_file, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.PULocationID, t.DOLocationID, t.total_amount,
  p.Borough AS pickup_borough, p.Zone AS pickup_zone, p.service_zone AS pickup_service_zone,
  d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM valid_trips t LEFT JOIN zone_lookup p ON t.PULocationID = p.LocationID
LEFT JOIN zone_lookup d ON t.DOLocationID = d.LocationID"""


# ---------------------------------------------------------------- unknown_zone_trips
def unknown_zone_trips(spark: SparkSession, base: str) -> DataFrame:
    """Per role and zone id missing from the zone lookup: trips and files carrying it."""
    valid = valid_trips(spark, base)
    lookup = zone_lookup_of(spark, base).select(F.col("LocationID").alias("__k"))
    roles = valid.select(
        "source_file",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")),
            )
        ).alias("r"),
    ).select("source_file", "r.role", "r.location_id")
    missing = roles.join(bounded_broadcast(lookup), F.col("location_id") == F.col("__k"), "left_anti")
    return missing.groupBy("role", "location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("source_file").alias("files")
    )


UNKNOWN_ZONE_TRIPS_SQL = f"""WITH {VALID_TRIPS_CTE}, {ZONE_LOOKUP_CTE},
r AS (SELECT 'pickup' AS role, PULocationID AS location_id, source_file FROM valid_trips
      UNION ALL SELECT 'dropoff', DOLocationID, source_file FROM valid_trips)
SELECT role, location_id, count(*) AS trips, count(DISTINCT source_file) AS files FROM r
WHERE location_id NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 1, 2"""


# ---------------------------------------------------------------- amount_component_mismatch
def amount_component_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Valid trips whose total differs by a cent or more from the sum of its charges."""
    parts = [c for c in AMOUNT_COLUMNS if c != "total_amount"]
    comp = F.round(sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts), F.lit(0.0)), 2)
    df = valid_trips(spark, base).select(
        "source_file", "VendorID", "tpep_pickup_datetime", "PULocationID", "total_amount", comp.alias("component_sum")
    )
    df = df.withColumn("difference", F.round(F.col("total_amount") - F.col("component_sum"), 2))
    return df.filter(F.abs(F.col("difference")) >= 0.01)


AMOUNT_COMPONENT_MISMATCH_SQL = f"""WITH {VALID_TRIPS_CTE},
c AS (SELECT source_file, VendorID, tpep_pickup_datetime, PULocationID, total_amount,
  round(coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
   + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
   + coalesce(airport_fee, 0), 2) AS component_sum FROM valid_trips)
SELECT *, round(total_amount - component_sum, 2) AS difference FROM c
WHERE abs(round(total_amount - component_sum, 2)) >= 0.01"""


# ---------------------------------------------------------------- refund_summary_monthly
def refund_summary_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup month and vendor: refunds (negative totals), their sum and share of trips."""
    df = valid_trips(spark, base).withColumn("pickup_month", F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM"))
    refund = F.col("total_amount") < 0
    g = df.groupBy("pickup_month", F.col("VendorID").alias("vendor_id")).agg(
        F.count_if(refund).alias("refunds"),
        F.sum(F.when(refund, F.col("total_amount"))).alias("refund_total"),
        F.count(F.lit(1)).alias("n"),
    )
    return g.filter(F.col("refunds") > 0).select(
        "pickup_month", "vendor_id", "refunds", "refund_total", (F.col("refunds") / F.col("n")).alias("share")
    )


REFUND_SUMMARY_MONTHLY_SQL = f"""WITH {VALID_TRIPS_CTE}
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, VendorID AS vendor_id,
  count(*) FILTER (WHERE total_amount < 0) AS refunds, sum(total_amount) FILTER (WHERE total_amount < 0) AS refund_total,
  (count(*) FILTER (WHERE total_amount < 0))::DOUBLE / count(*) AS share
FROM valid_trips GROUP BY 1, 2 HAVING count(*) FILTER (WHERE total_amount < 0) > 0"""


# ---------------------------------------------------------------- fare_per_mile_by_rate_code
def fare_per_mile_by_rate_code(spark: SparkSession, base: str) -> DataFrame:
    """Per rate code, over trips with a finite positive distance: miles, fares and their ratio."""
    d = F.col("trip_distance")
    df = valid_trips(spark, base).filter(d.isNotNull() & ~F.isnan(d) & (d > 0) & (d < F.lit(float("inf"))))
    g = df.groupBy(F.col("RatecodeID").cast("bigint").alias("rate_code")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("miles"), F.sum("fare_amount").alias("fares")
    )
    return g.select(
        "rate_code", "trips", "miles", "fares",
        (F.col("fares") / F.col("miles")).alias("fare_per_mile"), (F.col("miles") / F.col("trips")).alias("mean_miles"),
    )


FARE_PER_MILE_BY_RATE_CODE_SQL = f"""WITH {VALID_TRIPS_CTE}
SELECT CAST(RatecodeID AS BIGINT) AS rate_code, count(*) AS trips, sum(trip_distance) AS miles, sum(fare_amount) AS fares,
  sum(fare_amount) / sum(trip_distance) AS fare_per_mile, sum(trip_distance) / count(*) AS mean_miles
FROM valid_trips WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND NOT isinf(trip_distance) AND trip_distance > 0
GROUP BY 1"""


# ---------------------------------------------------------------- trip_duration_quantiles_by_borough
def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value of its own (a null group is a group)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"__r_{k}" for k in keys])


def exact_quantiles(values: DataFrame, group: str, value: str, qs: dict[str, float], width: float) -> DataFrame:
    """Nearest-rank quantiles per group: the smallest v with at least q*n values <= v.

    One scan counts rows per (group, value) - a partial aggregate, kept in the checkpoint
    folder.  Two levels over that table keep any group from sitting whole in one task: counts
    per (group, bucket of ``width``) with running sums find, for each q, the one bucket holding
    the q-th value; only the distinct values of those buckets are then ranked exactly.
    """
    v = F.col(value)
    per_value = freeze(
        values.filter(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__vc"))
        .withColumn("__b", F.floor(v / F.lit(width)))
    )
    per_bucket = freeze(per_value.groupBy(group, "__b").agg(F.sum("__vc").alias("__c"), F.max(value).alias("__mx")))
    running = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(
        group, "__b", "__c", F.sum("__c").over(running).alias("__cum"), F.sum("__c").over(Window.partitionBy(group)).alias("__n")
    )
    targets = None
    for name, q in qs.items():
        t = (
            cum.filter(F.col("__cum") >= F.lit(q) * F.col("__n"))
            .groupBy(group)
            .agg(F.min(F.struct("__b", "__cum", "__c", "__n")).alias("t"))
            .select(group, F.lit(name).alias("__q"), F.lit(q).alias("__qv"), "t.__b",
                    (F.col("t.__cum") - F.col("t.__c")).alias("__before"), "t.__n")
        )
        targets = t if targets is None else targets.unionByName(t)
    targets = bounded_broadcast(freeze(targets))
    in_target = _join_null_safe(per_value, targets.select(group, "__b").distinct(), [group, "__b"], "left_semi")
    within = Window.partitionBy(group, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = in_target.select(group, "__b", value, F.sum("__vc").over(within).alias("__wc"))
    picked = _join_null_safe(ranked, targets, [group, "__b"]).filter(F.col("__before") + F.col("__wc") >= F.col("__qv") * F.col("__n"))
    answers = picked.groupBy(group).pivot("__q", list(qs)).agg(F.min(value))
    totals = per_bucket.groupBy(group).agg(F.sum("__c").alias("trips"), F.max("__mx").alias("__max"))
    return _join_null_safe(totals, answers, [group], "left")


def trip_minutes() -> Column:
    """Minutes from pickup to drop-off by the wall clock, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / F.lit(60_000_000.0)


def trip_duration_quantiles_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Exact median and 90th percentile trip minutes per pickup borough."""
    df = valid_trips(spark, base).filter(F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))
    df = attach_zone(df, zone_lookup_of(spark, base), "PULocationID", "pu_", names=("Borough",), out_names={"Borough": "borough"})
    dur = df.select(F.col("pu_borough").alias("borough"), trip_minutes().alias("duration"))
    q = exact_quantiles(dur, "borough", "duration", {"p50": 0.5, "p90": 0.9}, width=1.0 / 60)
    return q.select("borough", F.col("trips").cast("bigint"), "p50", "p90", F.col("__max").alias("max_minutes"))


TRIP_DURATION_QUANTILES_BY_BOROUGH_SQL = f"""WITH {VALID_TRIPS_CTE}, {ZONE_LOOKUP_CTE},
d AS (SELECT z.Borough AS borough, epoch_us(t.tpep_dropoff_datetime - t.tpep_pickup_datetime) / 60000000.0 AS duration
      FROM valid_trips t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID
      WHERE t.tpep_dropoff_datetime >= t.tpep_pickup_datetime),
r AS (SELECT borough, duration, row_number() OVER (PARTITION BY borough ORDER BY duration) AS rn,
             count(*) OVER (PARTITION BY borough) AS n FROM d)
SELECT borough, any_value(n) AS trips, min(duration) FILTER (WHERE rn >= 0.5 * n) AS p50,
       min(duration) FILTER (WHERE rn >= 0.9 * n) AS p90, max(duration) AS max_minutes FROM r GROUP BY borough"""


# ---------------------------------------------------------------- approx_fare_quantiles_by_zone
def approx_fare_quantiles_by_zone(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile fare per pickup zone (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    hot zone costs no more memory than a quiet one.
    """
    df = valid_trips(spark, base)
    g = df.groupBy(F.col("PULocationID").alias("pickup_zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", [0.5, 0.95], accuracy).alias("q"),
    )
    return g.select("pickup_zone_id", "trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p95"))


# ---------------------------------------------------------------- sample_trips_by_borough
def sample_trips_by_borough(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each valid trip kept independently with probability ``fraction``, with its pickup borough.

    A Bernoulli draw per row gives every stratum the same rate without counting strata first.
    """
    df = valid_trips(spark, base).sample(withReplacement=False, fraction=fraction, seed=seed)
    df = attach_zone(df, zone_lookup_of(spark, base), "PULocationID", "pu_", names=("Borough",), out_names={"Borough": "borough"})
    return df.select(F.col("pu_borough").alias("borough"), *TRIP_COLUMNS, "source_file")


# ---------------------------------------------------------------- fare_model_by_rate_code
def fare_model_by_rate_code(spark: SparkSession, base: str, min_rows: int = 10) -> DataFrame:
    """Per rate code, least squares fare = intercept + per_mile * miles + per_minute * minutes.

    The fit needs only means, variances and covariances, which Spark aggregates with stable
    one-pass algorithms; the 2x2 normal equations are then solved in closed form per group.
    """
    df = valid_trips(spark, base)
    df = df.select(
        F.col("RatecodeID").cast("bigint").alias("rate_code"),
        F.col("trip_distance").alias("x1"),
        trip_minutes().alias("x2"),
        F.col("fare_amount").alias("y"),
    )
    df = df.filter(
        (F.col("x1") > 0) & (F.col("x1") <= 100) & (F.col("x2") > 0) & (F.col("x2") <= 180)
        & is_finite(F.col("y")) & (F.col("y") >= 0) & (F.col("y") <= 500)
    )
    g = df.groupBy("rate_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"), F.covar_pop("x1", "x2").alias("s12"),
        F.covar_pop("x1", "y").alias("s1y"), F.covar_pop("x2", "y").alias("s2y"), F.var_pop("y").alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    g = g.filter((F.col("rows") >= min_rows) & (scale > 0) & (det > F.lit(1e-12) * scale))
    g = g.withColumn("per_mile", b1).withColumn("per_minute", b2)
    explained = F.col("per_mile") * F.col("s1y") + F.col("per_minute") * F.col("s2y")
    return g.select(
        "rate_code",
        "rows",
        (F.col("my") - F.col("per_mile") * F.col("m1") - F.col("per_minute") * F.col("m2")).alias("intercept"),
        "per_mile",
        "per_minute",
        F.when(F.col("syy") > 0, explained / F.col("syy")).alias("r2"),
    )


FARE_MODEL_BY_RATE_CODE_SQL = f"""WITH {VALID_TRIPS_CTE},
t AS (SELECT CAST(RatecodeID AS BIGINT) AS rate_code, trip_distance AS x1,
        epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) / 60000000.0 AS x2, fare_amount AS y FROM valid_trips),
f AS (SELECT * FROM t WHERE x1 > 0 AND x1 <= 100 AND x2 > 0 AND x2 <= 180 AND NOT isnan(y) AND NOT isinf(y) AND y >= 0 AND y <= 500),
g AS (SELECT rate_code, count(*) AS rows, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, var_pop(x1) AS s11, var_pop(x2) AS s22,
        covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, var_pop(y) AS syy FROM f GROUP BY 1),
h AS (SELECT *, s11 * s22 - s12 * s12 AS det FROM g WHERE rows >= 10 AND s11 * s22 > 0 AND s11 * s22 - s12 * s12 > 1e-12 * s11 * s22),
b AS (SELECT *, (s22 * s1y - s12 * s2y) / det AS per_mile, (s11 * s2y - s12 * s1y) / det AS per_minute FROM h)
SELECT rate_code, rows, my - per_mile * m1 - per_minute * m2 AS intercept, per_mile, per_minute,
  CASE WHEN syy > 0 THEN (per_mile * s1y + per_minute * s2y) / syy END AS r2 FROM b"""


# ---------------------------------------------------------------- build_date_dimension
def build_date_dimension_of(valid: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Every calendar day from the first to the last day, both included, with its parts."""
    bounds = valid.agg(
        F.min(F.to_date(F.col("tpep_pickup_datetime").cast("timestamp_ntz"))).alias("lo"),
        F.max(F.to_date(F.col("tpep_dropoff_datetime").cast("timestamp_ntz"))).alias("hi"),
    )
    lo = F.lit(first_day).cast("date") if first_day else F.col("lo")
    hi = F.lit(last_day).cast("date") if last_day else F.col("hi")
    days = bounds.select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date_key"))
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("iso_weekday"),
    )


def build_date_dimension(spark: SparkSession, base: str) -> DataFrame:
    """The date dimension covering each day from the first valid pickup to the last drop-off."""
    return build_date_dimension_of(valid_trips(spark, base))


BUILD_DATE_DIMENSION_SQL = f"""WITH {VALID_TRIPS_CTE},
b AS (SELECT min(CAST(tpep_pickup_datetime AS DATE)) AS lo, max(CAST(tpep_dropoff_datetime AS DATE)) AS hi FROM valid_trips),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key FROM b)
SELECT date_key, year(date_key) AS year, quarter(date_key) AS quarter, month(date_key) AS month,
       day(date_key) AS day, isodow(date_key) AS iso_weekday FROM d"""


# ---------------------------------------------------------------- assign_surrogate_keys
def assign_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Fact ids for the valid trips: continuing after the stored ids, one range per file in
    file-name order, independent of partitioning (see ``tripstar.operators.keys``)."""
    seed = read_table(spark, base, "fleet_facts").agg(F.coalesce(F.max("Id"), F.lit(0)) + 1).first()[0]
    trips = good_rows(read_trips_keyed(spark, table_path(base, "yellow_trips")))
    # Numbering reads its rows twice; so they are checked once and only their keys are kept.
    good = stored(trips.select("source_file", ROW_PATH, ROW_INDEX), "valid-trip-keys")
    return number(good, seed, "source_file", [ROW_PATH, ROW_INDEX]).select("source_file", "Id")


ASSIGN_SURROGATE_KEYS_SQL = f"""WITH {VALID_TRIPS_CTE},
n AS (SELECT source_file, count(*) AS n FROM valid_trips GROUP BY 1),
o AS (SELECT source_file, n, (SELECT coalesce(max(Id), 0) + 1 FROM fleet_facts)
        + coalesce(sum(n) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_id FROM n)
SELECT source_file, CAST(first_id + unnest(range(n)) AS BIGINT) AS Id FROM o"""
