"""Reports over the current facts: the rows of each file's latest successful load.

``current_facts`` is a broadcast semi-join of the fact table against the kept-batch list, so
each report is one scan plus partial aggregates; exact money sums stay decimal(20,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.functions.money import mean_of_cents
from tripstar.operators.bounded import bounded_broadcast
from tripstar.operators.dimensions import label_table
from tripstar.operators.facts import current_facts
from tripstar.operators.zones import attach_zone
from tripstar.plans.sqlparts import CODE_LABELS_CTE, CURRENT_FACTS_CTE, ZONE_LOOKUP_CTE
from tripstar.plans.zone_jobs import zone_lookup_of
from tripstar.sources.tables import read_table
from tripstar.operators.graph import pagerank
from tripstar.operators.ledger import ledger_state

MONEY_SUM = "decimal(20,2)"


def facts_and_ledger(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "fleet_facts"), read_table(spark, base, "load_batches")


def current(spark: SparkSession, base: str) -> DataFrame:
    facts, ledger = facts_and_ledger(spark, base)
    return current_facts(facts, ledger)


def _money(c: str) -> Column:
    return F.sum(F.col(c)).cast(MONEY_SUM)


def _month(c: str = "PickupDate") -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def _iso_weekday(c: Column) -> Column:
    return ((F.dayofweek(c) + 5) % 7 + 1).cast("int")


# ---------------------------------------------------------------- dedupe_fact_batches
def dedupe_fact_batches(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows of each file's latest successful load only, unchanged, repeats kept."""
    return current(spark, base)


DEDUPE_FACT_BATCHES_SQL = f"WITH {CURRENT_FACTS_CTE} SELECT * FROM current_facts"


# ---------------------------------------------------------------- daily_zone_pickups
def daily_zone_pickups_of(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        F.col("PickupDate").alias("pickup_date"), F.col("PickupLocationDimensionId").alias("pickup_zone_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        _money("TotalAmount").alias("revenue"),
        mean_of_cents(F.sum("FareAmount"), F.count("FareAmount")).alias("avg_fare"),
    )


def daily_zone_pickups(spark: SparkSession, base: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup day and pickup zone."""
    return daily_zone_pickups_of(current(spark, base))


DAILY_ZONE_PICKUPS_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT PickupDate AS pickup_date, PickupLocationDimensionId AS pickup_zone_id, count(*) AS trips,
  CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue,
  CAST(sign(sum(CAST(FareAmount * 100 AS BIGINT))) * ((2 * abs(sum(CAST(FareAmount * 100 AS BIGINT))) + count(FareAmount))
       // (2 * count(FareAmount))) / 100.0 AS DECIMAL(12,2)) AS avg_fare
FROM current_facts GROUP BY 1, 2"""


# ---------------------------------------------------------------- hourly_demand_profile
def hourly_demand_profile(spark: SparkSession, base: str) -> DataFrame:
    """Trips, mean total and share per ISO weekday and pickup hour."""
    f = current(spark, base)
    g = f.groupBy(
        _iso_weekday(F.col("PickupDate")).alias("iso_weekday"),
        F.substring("PickupTime", 1, 2).cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg(F.col("TotalAmount").cast("double")).alias("avg_total"))
    total = Window.partitionBy()
    return g.withColumn("share", F.col("trips") / F.sum("trips").over(total))


HOURLY_DEMAND_PROFILE_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT isodow(PickupDate) AS iso_weekday, CAST(substr(PickupTime, 1, 2) AS INTEGER) AS hour, count(*) AS trips,
  avg(CAST(TotalAmount AS DOUBLE)) AS avg_total, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM current_facts GROUP BY 1, 2"""


# ---------------------------------------------------------------- borough_revenue_monthly
def _with_pickup_zone(spark: SparkSession, base: str, f: DataFrame, names=("Borough",)) -> DataFrame:
    out = {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"}
    return attach_zone(f, zone_lookup_of(spark, base), "PickupLocationDimensionId", "pu_", names=names, out_names=out)


def borough_revenue_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Trips, revenue and tips per pickup month and pickup borough."""
    f = _with_pickup_zone(spark, base, current(spark, base))
    return f.groupBy(_month().alias("pickup_month"), F.col("pu_borough").alias("borough")).agg(
        F.count(F.lit(1)).alias("trips"), _money("TotalAmount").alias("revenue"), _money("TipAmount").alias("tips")
    )


BOROUGH_REVENUE_MONTHLY_SQL = f"""WITH {CURRENT_FACTS_CTE}, {ZONE_LOOKUP_CTE}
SELECT strftime(f.PickupDate, '%Y-%m') AS pickup_month, z.Borough AS borough, count(*) AS trips,
  CAST(sum(f.TotalAmount) AS DECIMAL(20,2)) AS revenue, CAST(sum(f.TipAmount) AS DECIMAL(20,2)) AS tips
FROM current_facts f LEFT JOIN zone_lookup z ON f.PickupLocationDimensionId = z.LocationID GROUP BY 1, 2"""


# ---------------------------------------------------------------- top_routes
def top_routes(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` busiest (pickup, drop-off) zone pairs with their revenue.

    Routes are aggregated first (partial aggregation), then only the top ``n`` are kept by a
    global ordering, which Spark runs as a per-partition top-k followed by a merge.
    """
    f = current(spark, base)
    g = f.groupBy(
        F.col("PickupLocationDimensionId").alias("pickup_zone_id"), F.col("DropLocationDimensionId").alias("dropoff_zone_id")
    ).agg(F.count(F.lit(1)).alias("trips"), _money("TotalAmount").alias("revenue"))
    top = g.orderBy(F.desc("trips"), "pickup_zone_id", "dropoff_zone_id").limit(n)
    w = Window.orderBy(F.desc("trips"), "pickup_zone_id", "dropoff_zone_id")
    return top.select(F.row_number().over(w).cast("int").alias("route_rank"), "pickup_zone_id", "dropoff_zone_id", "trips", "revenue")


TOP_ROUTES_SQL = f"""WITH {CURRENT_FACTS_CTE},
g AS (SELECT PickupLocationDimensionId AS pickup_zone_id, DropLocationDimensionId AS dropoff_zone_id, count(*) AS trips,
      CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue FROM current_facts GROUP BY 1, 2)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone_id, dropoff_zone_id) AS INTEGER) AS route_rank,
  pickup_zone_id, dropoff_zone_id, trips, revenue FROM g) WHERE route_rank <= 20"""


# ---------------------------------------------------------------- tip_rate_by_payment_type
def tip_rate_by_payment_type(spark: SparkSession, base: str) -> DataFrame:
    """Tips relative to fares, and the share of tipped trips, per payment type."""
    f = current(spark, base)
    g = f.groupBy(F.col("PaymentTypeDimensionId").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trips"),
        _money("TipAmount").alias("tips"),
        _money("FareAmount").alias("fares"),
        F.count_if(F.col("TipAmount") > 0).alias("tipped"),
    )
    return g.select(
        "payment_type", "trips", "tips", "fares",
        F.when(F.col("fares") != 0, F.col("tips").cast("double") / F.col("fares").cast("double")).alias("tip_rate"),
        (F.col("tipped") / F.col("trips")).alias("tipped_share"),
    )


TIP_RATE_BY_PAYMENT_TYPE_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT PaymentTypeDimensionId AS payment_type, count(*) AS trips, CAST(sum(TipAmount) AS DECIMAL(20,2)) AS tips,
  CAST(sum(FareAmount) AS DECIMAL(20,2)) AS fares,
  CASE WHEN sum(FareAmount) <> 0 THEN CAST(sum(TipAmount) AS DOUBLE) / CAST(sum(FareAmount) AS DOUBLE) END AS tip_rate,
  (count(*) FILTER (WHERE TipAmount > 0))::DOUBLE / count(*) AS tipped_share
FROM current_facts GROUP BY 1"""


# ---------------------------------------------------------------- airport_trips_daily
def airport_trips_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup day: trips touching an airport zone, those leaving one, revenue and fees."""
    f = current(spark, base)
    lookup = zone_lookup_of(spark, base)
    airports = bounded_broadcast(
        lookup.filter(F.col("service_zone") == "Airports").select(F.col("LocationID").alias("__a"))
    )
    f = f.join(airports.withColumnRenamed("__a", "__pa"), F.col("PickupLocationDimensionId") == F.col("__pa"), "left")
    f = f.join(airports.withColumnRenamed("__a", "__da"), F.col("DropLocationDimensionId") == F.col("__da"), "left")
    from_airport = F.col("__pa").isNotNull()
    f = f.filter(from_airport | F.col("__da").isNotNull())
    return f.groupBy(F.col("PickupDate").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(from_airport).alias("from_airport"),
        _money("TotalAmount").alias("revenue"),
        _money("AirportFee").alias("airport_fees"),
    )


AIRPORT_TRIPS_DAILY_SQL = f"""WITH {CURRENT_FACTS_CTE}, {ZONE_LOOKUP_CTE},
a AS (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airports'),
t AS (SELECT f.*, f.PickupLocationDimensionId IN (SELECT LocationID FROM a) AS pa,
             f.DropLocationDimensionId IN (SELECT LocationID FROM a) AS da FROM current_facts f)
SELECT PickupDate AS pickup_date, count(*) AS trips, count(*) FILTER (WHERE pa) AS from_airport,
  CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue, CAST(sum(AirportFee) AS DECIMAL(20,2)) AS airport_fees
FROM t WHERE pa OR da GROUP BY 1"""


# ---------------------------------------------------------------- cross_midnight_trips_daily
def cross_midnight_trips_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup day: trips ending on a later day, and on a day after that."""
    f = current(spark, base)
    g = f.groupBy(F.col("PickupDate").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("DropDate") > F.col("PickupDate")).alias("cross_midnight"),
        F.count_if(F.datediff("DropDate", "PickupDate") > 1).alias("multi_day"),
    )
    return g.withColumn("share", F.col("cross_midnight") / F.col("trips"))


CROSS_MIDNIGHT_TRIPS_DAILY_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT PickupDate AS pickup_date, count(*) AS trips, count(*) FILTER (WHERE DropDate > PickupDate) AS cross_midnight,
  count(*) FILTER (WHERE DropDate - PickupDate > 1) AS multi_day,
  (count(*) FILTER (WHERE DropDate > PickupDate))::DOUBLE / count(*) AS share
FROM current_facts GROUP BY 1"""


# ---------------------------------------------------------------- vendor_daily_totals
def vendor_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Trips, revenue, tips, passengers and refunds per vendor and pickup day."""
    f = current(spark, base)
    return f.groupBy(F.col("VendorDimensionId").alias("vendor_id"), F.col("PickupDate").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        _money("TotalAmount").alias("revenue"),
        _money("TipAmount").alias("tips"),
        F.sum(F.col("PassengerCount").cast("bigint")).alias("passengers"),
        F.count_if(F.col("TotalAmount") < 0).alias("refunds"),
    )


VENDOR_DAILY_TOTALS_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT VendorDimensionId AS vendor_id, PickupDate AS pickup_date, count(*) AS trips,
  CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue, CAST(sum(TipAmount) AS DECIMAL(20,2)) AS tips,
  CAST(sum(PassengerCount) AS BIGINT) AS passengers, count(*) FILTER (WHERE TotalAmount < 0) AS refunds
FROM current_facts GROUP BY 1, 2"""


# ---------------------------------------------------------------- revenue_rollup_borough_zone
def revenue_rollup_borough_zone(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by pickup borough and zone, with borough subtotals and a grand total (ROLLUP)."""
    f = _with_pickup_zone(spark, base, current(spark, base), names=("Borough", "Zone"))
    g = f.rollup(F.col("pu_borough").alias("borough"), F.col("pu_zone").alias("zone")).agg(
        F.count(F.lit(1)).alias("trips"),
        _money("TotalAmount").alias("revenue"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, "zone").when(F.col("__gid") == 1, "borough").otherwise("total")
    return g.select(level.alias("level"), "borough", "zone", "trips", "revenue")


REVENUE_ROLLUP_BOROUGH_ZONE_SQL = f"""WITH {CURRENT_FACTS_CTE}, {ZONE_LOOKUP_CTE},
t AS (SELECT z.Borough AS borough, z.Zone AS zone, f.TotalAmount FROM current_facts f
      LEFT JOIN zone_lookup z ON f.PickupLocationDimensionId = z.LocationID)
SELECT 'zone' AS level, borough, zone, count(*) AS trips, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue FROM t GROUP BY 2, 3
UNION ALL SELECT 'borough', borough, NULL, count(*), CAST(sum(TotalAmount) AS DECIMAL(20,2)) FROM t GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, count(*), CAST(sum(TotalAmount) AS DECIMAL(20,2)) FROM t"""


# ---------------------------------------------------------------- surcharge_totals_monthly
def surcharge_totals_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per pickup month: trips and the taxes, surcharges, fees and tolls collected."""
    f = current(spark, base)

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast(MONEY_SUM)

    return f.groupBy(_month().alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        total("MtaTaxAmount").alias("mta_tax"),
        total("ImprovementSurcharge").alias("improvement"),
        total("CongestionSurcharge").alias("congestion"),
        total("AirportFee").alias("airport_fees"),
        total("TollsAmount").alias("tolls"),
    )


SURCHARGE_TOTALS_MONTHLY_SQL = f"""WITH {CURRENT_FACTS_CTE}
SELECT strftime(PickupDate, '%Y-%m') AS pickup_month, count(*) AS trips,
  CAST(coalesce(sum(MtaTaxAmount), 0) AS DECIMAL(20,2)) AS mta_tax,
  CAST(coalesce(sum(ImprovementSurcharge), 0) AS DECIMAL(20,2)) AS improvement,
  CAST(coalesce(sum(CongestionSurcharge), 0) AS DECIMAL(20,2)) AS congestion,
  CAST(coalesce(sum(AirportFee), 0) AS DECIMAL(20,2)) AS airport_fees,
  CAST(coalesce(sum(TollsAmount), 0) AS DECIMAL(20,2)) AS tolls
FROM current_facts GROUP BY 1"""


# ---------------------------------------------------------------- borough_flow_matrix
def borough_flow_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Trips, revenue and share between pickup and drop-off boroughs."""
    f = current(spark, base)
    lookup = zone_lookup_of(spark, base)
    out = {"Borough": "borough"}
    f = attach_zone(f, lookup, "PickupLocationDimensionId", "pickup_", names=("Borough",), out_names=out)
    f = attach_zone(f, lookup, "DropLocationDimensionId", "dropoff_", names=("Borough",), out_names=out)
    g = f.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), _money("TotalAmount").alias("revenue")
    )
    return g.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


BOROUGH_FLOW_MATRIX_SQL = f"""WITH {CURRENT_FACTS_CTE}, {ZONE_LOOKUP_CTE}
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips,
  CAST(sum(f.TotalAmount) AS DECIMAL(20,2)) AS revenue, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM current_facts f LEFT JOIN zone_lookup p ON f.PickupLocationDimensionId = p.LocationID
LEFT JOIN zone_lookup d ON f.DropLocationDimensionId = d.LocationID GROUP BY 1, 2"""


# ---------------------------------------------------------------- fact_orphan_dimension_keys
def fact_orphan_dimension_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per role, fact key values with no row in their dimension, and how many rows carry them."""
    f = current(spark, base)
    roles = {
        "vendor": "VendorDimensionId",
        "payment_type": "PaymentTypeDimensionId",
        "rate_code": "RateCodeDimensionId",
        "pickup_zone": "PickupLocationDimensionId",
        "dropoff_zone": "DropLocationDimensionId",
    }
    keyed = f.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.col(c).cast("bigint").alias("key_value")) for r, c in roles.items()])).alias("k")
    ).select("k.*").filter(F.col("key_value").isNotNull())
    counted = keyed.groupBy("role", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    labels = label_table(read_table(spark, base, "code_labels")).select(
        F.col("dimension").alias("role"), F.col("code").alias("key_value")
    )
    zones = zone_lookup_of(spark, base).select(F.col("LocationID").alias("key_value"))
    known = labels.unionByName(zones.select(F.lit("pickup_zone").alias("role"), "key_value")).unionByName(
        zones.select(F.lit("dropoff_zone").alias("role"), "key_value")
    ).distinct()
    return counted.join(bounded_broadcast(known), ["role", "key_value"], "left_anti").select("role", "key_value", "rows")


FACT_ORPHAN_DIMENSION_KEYS_SQL = f"""WITH {CURRENT_FACTS_CTE}, {ZONE_LOOKUP_CTE}, {CODE_LABELS_CTE},
k AS (SELECT 'vendor' AS role, CAST(VendorDimensionId AS BIGINT) AS key_value FROM current_facts
  UNION ALL SELECT 'payment_type', PaymentTypeDimensionId FROM current_facts
  UNION ALL SELECT 'rate_code', RateCodeDimensionId FROM current_facts
  UNION ALL SELECT 'pickup_zone', PickupLocationDimensionId FROM current_facts
  UNION ALL SELECT 'dropoff_zone', DropLocationDimensionId FROM current_facts),
known AS (SELECT dimension AS role, code AS key_value FROM labels
  UNION SELECT 'pickup_zone', LocationID FROM zone_lookup UNION SELECT 'dropoff_zone', LocationID FROM zone_lookup)
SELECT role, key_value, count(*) AS rows FROM k WHERE key_value IS NOT NULL
  AND (role, key_value) NOT IN (SELECT (role, key_value) FROM known) GROUP BY 1, 2"""


# ---------------------------------------------------------------- fact_star_join
def fact_star_join(spark: SparkSession, base: str) -> DataFrame:
    """Current fact rows with zone names and code descriptions; the row count is unchanged."""
    f = current(spark, base)
    lookup = zone_lookup_of(spark, base)
    out = {"Borough": "borough", "Zone": "zone"}
    f = attach_zone(f, lookup, "PickupLocationDimensionId", "pickup_", names=("Borough", "Zone"), out_names=out)
    f = attach_zone(f, lookup, "DropLocationDimensionId", "dropoff_", names=("Borough", "Zone"), out_names=out)
    labels = label_table(read_table(spark, base, "code_labels"))
    for dim, key, name in (
        ("vendor", "VendorDimensionId", "vendor_name"),
        ("payment_type", "PaymentTypeDimensionId", "payment_name"),
        ("rate_code", "RateCodeDimensionId", "rate_name"),
    ):
        side = labels.filter(F.col("dimension") == dim).select(F.col("code").alias(f"__{name}"), F.col("description").alias(name))
        f = f.join(bounded_broadcast(side), F.col(key).cast("bigint") == F.col(f"__{name}"), "left").drop(f"__{name}")
    return f.select(
        "Id", "BatchNo", "PickupDate", "PickupTime", "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        "vendor_name", "payment_name", "rate_name", "TotalAmount",
    )


FACT_STAR_JOIN_SQL = f"""WITH {CURRENT_FACTS_CTE}, {ZONE_LOOKUP_CTE}, {CODE_LABELS_CTE}
SELECT f.Id, f.BatchNo, f.PickupDate, f.PickupTime, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
  d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, v.description AS vendor_name, pt.description AS payment_name,
  r.description AS rate_name, f.TotalAmount
FROM current_facts f
LEFT JOIN zone_lookup p ON f.PickupLocationDimensionId = p.LocationID
LEFT JOIN zone_lookup d ON f.DropLocationDimensionId = d.LocationID
LEFT JOIN labels v ON v.dimension = 'vendor' AND v.code = f.VendorDimensionId
LEFT JOIN labels pt ON pt.dimension = 'payment_type' AND pt.code = f.PaymentTypeDimensionId
LEFT JOIN labels r ON r.dimension = 'rate_code' AND r.code = f.RateCodeDimensionId"""


# ---------------------------------------------------------------- vendor_running_revenue
def vendor_running_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue per vendor with its running total; the window runs over daily rows only."""
    f = current(spark, base)
    daily = f.groupBy(F.col("VendorDimensionId").alias("vendor_id"), F.col("PickupDate").alias("pickup_date")).agg(
        _money("TotalAmount").alias("daily_revenue")
    )
    w = Window.partitionBy("vendor_id").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "vendor_id", "pickup_date", "daily_revenue",
        F.sum("daily_revenue").over(w).cast("decimal(22,2)").alias("running_revenue"),
        F.row_number().over(Window.partitionBy("vendor_id").orderBy("pickup_date")).cast("int").alias("day_number"),
    )


VENDOR_RUNNING_REVENUE_SQL = f"""WITH {CURRENT_FACTS_CTE},
d AS (SELECT VendorDimensionId AS vendor_id, PickupDate AS pickup_date, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS daily_revenue
      FROM current_facts GROUP BY 1, 2)
SELECT vendor_id, pickup_date, daily_revenue,
  CAST(sum(daily_revenue) OVER (PARTITION BY vendor_id ORDER BY pickup_date) AS DECIMAL(22,2)) AS running_revenue,
  CAST(row_number() OVER (PARTITION BY vendor_id ORDER BY pickup_date) AS INTEGER) AS day_number FROM d"""


# ---------------------------------------------------------------- zone_revenue_rank_monthly
def zone_revenue_rank_monthly(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Per month, pickup zones ranked by revenue with ties sharing a rank; ranks up to ``top``."""
    f = current(spark, base)
    g = f.groupBy(_month().alias("pickup_month"), F.col("PickupLocationDimensionId").alias("pickup_zone_id")).agg(
        _money("TotalAmount").alias("revenue"), F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("pickup_month").orderBy(F.desc("revenue"))
    return g.withColumn("revenue_rank", F.rank().over(w).cast("int")).filter(F.col("revenue_rank") <= top)


ZONE_REVENUE_RANK_MONTHLY_SQL = f"""WITH {CURRENT_FACTS_CTE},
g AS (SELECT strftime(PickupDate, '%Y-%m') AS pickup_month, PickupLocationDimensionId AS pickup_zone_id,
      CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue, count(*) AS trips FROM current_facts GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY pickup_month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM g)
WHERE revenue_rank <= 5"""


# ---------------------------------------------------------------- approx_distinct_routes_daily
def approx_distinct_routes_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per pickup day: exact trips and a HyperLogLog++ estimate of distinct routes."""
    f = current(spark, base)
    route = F.struct("PickupLocationDimensionId", "DropLocationDimensionId")
    return f.groupBy(F.col("PickupDate").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(route, rsd).alias("approx_routes")
    )


# ---------------------------------------------------------------- mta_tax_anomalies_by_batch
def mta_tax_anomalies_by_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per batch of the whole fact table: rows, odd tax values, ids shared with other batches."""
    facts = read_table(spark, base, "fleet_facts")
    # Ids shared between batches, found on distinct (Id, batch) pairs: a hot Id collapses to a
    # few pairs, so no join ever meets all of its rows.
    pairs = facts.select("Id", "BatchNo").distinct()
    shared_ids = pairs.groupBy("Id").agg(F.count(F.lit(1)).alias("__nb")).filter(F.col("__nb") > 1)
    repeated = pairs.join(shared_ids, "Id", "left_semi").select(F.col("BatchNo").alias("batch_no")).distinct()
    repeated = repeated.withColumn("ids_repeated", F.lit(True))
    allowed = [F.lit(x).cast("decimal(10,2)") for x in ("-0.50", "0.00", "0.50")]
    odd = ~F.col("MtaTaxAmount").isin(*allowed)
    per_batch = facts.groupBy(F.col("BatchNo").alias("batch_no")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(odd, F.lit(True))).alias("odd_tax_rows"),
        F.min("Id").alias("min_id"),
        F.max("Id").alias("max_id"),
    )
    out = per_batch.join(repeated, "batch_no", "left")
    return out.select(
        "batch_no", "rows", "odd_tax_rows", F.coalesce(F.col("ids_repeated"), F.lit(False)).alias("ids_repeated"), "min_id", "max_id"
    )


MTA_TAX_ANOMALIES_BY_BATCH_SQL = """WITH shared AS (SELECT Id FROM fleet_facts GROUP BY Id HAVING count(DISTINCT BatchNo) > 1)
SELECT BatchNo AS batch_no, count(*) AS rows,
  count(*) FILTER (WHERE MtaTaxAmount IS NULL OR MtaTaxAmount NOT IN (-0.50, 0.00, 0.50)) AS odd_tax_rows,
  bool_or(Id IN (SELECT Id FROM shared)) AS ids_repeated, min(Id) AS min_id, max(Id) AS max_id
FROM fleet_facts GROUP BY BatchNo"""


# ---------------------------------------------------------------- heavy_hitter_routes
def heavy_hitter_routes(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all current trips, with their trip counts.

    Distinct routes are bounded by zone pairs, so an exact partial aggregate per route is as
    cheap as a sketch and its counts carry no estimation error; the threshold is applied to
    the aggregated table only.
    """
    f = current(spark, base)
    g = f.groupBy(
        F.col("PickupLocationDimensionId").alias("pickup_zone_id"), F.col("DropLocationDimensionId").alias("dropoff_zone_id")
    ).agg(F.count(F.lit(1)).alias("est_trips"))
    total = F.sum("est_trips").over(Window.partitionBy())
    return g.withColumn("__n", total).filter(F.col("est_trips") >= F.lit(share) * F.col("__n")).drop("__n")


HEAVY_HITTER_ROUTES_SQL = f"""WITH {CURRENT_FACTS_CTE},
r AS (SELECT PickupLocationDimensionId AS pickup_zone_id, DropLocationDimensionId AS dropoff_zone_id, count(*) AS est_trips
      FROM current_facts GROUP BY 1, 2)
SELECT * FROM r WHERE est_trips >= 0.01 * (SELECT sum(est_trips) FROM r)"""


# ---------------------------------------------------------------- zone_flow_rank
def zone_flow_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of zones in the trip flow network, each route weighted by its trips."""
    f = current(spark, base)
    edges = f.groupBy(
        F.col("PickupLocationDimensionId").alias("src"), F.col("DropLocationDimensionId").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return pagerank(edges).select(F.col("node").cast("int").alias("zone_id"), "rank")


# ---------------------------------------------------------------- fact_batch_volume
def fact_batch_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per batch stored in the fact table: its ledger file and status, rows, revenue, id range,
    pickup-date span and load time - to watch what each load appended."""
    facts, ledger = facts_and_ledger(spark, base)
    per_batch = facts.groupBy(F.col("BatchNo").alias("batch_no")).agg(
        F.count(F.lit(1)).alias("rows"),
        _money("TotalAmount").alias("revenue"),
        F.min("Id").alias("min_id"),
        F.max("Id").alias("max_id"),
        F.min("PickupDate").alias("first_pickup_date"),
        F.max("PickupDate").alias("last_pickup_date"),
        F.max("LastUpdatedOn").alias("loaded_at"),
    )
    state = ledger_state(ledger).select(
        F.col("BatchId").alias("batch_no"), F.col("FileName").alias("file_name"),
        F.coalesce(F.col("Status"), F.lit("open")).alias("status"),
    )
    j = per_batch.join(bounded_broadcast(state), "batch_no", "left")
    return j.select("batch_no", "file_name", "status", "rows", "revenue", "min_id", "max_id",
                    "first_pickup_date", "last_pickup_date", "loaded_at")


FACT_BATCH_VOLUME_SQL = """WITH b AS (SELECT BatchNo AS batch_no, count(*) AS rows, CAST(sum(TotalAmount) AS DECIMAL(20,2)) AS revenue,
  min(Id) AS min_id, max(Id) AS max_id, min(PickupDate) AS first_pickup_date, max(PickupDate) AS last_pickup_date,
  max(LastUpdatedOn) AS loaded_at FROM fleet_facts GROUP BY 1)
SELECT b.batch_no, l.FileName AS file_name, CASE WHEN l.BatchId IS NULL THEN NULL ELSE coalesce(l.Status, 'open') END AS status,
  rows, revenue, min_id, max_id, first_pickup_date, last_pickup_date, loaded_at
FROM b LEFT JOIN load_batches l ON l.BatchId = b.batch_no"""


# ---------------------------------------------------------------- zone_pickup_dropoff_balance
def zone_pickup_dropoff_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per zone id of the current facts: pickups, drop-offs and net arrivals (drop-offs minus
    pickups) - where cabs pile up and where they must be sent."""
    f = current(spark, base)
    both = f.select(
        F.explode(F.array(
            F.struct(F.col("PickupLocationDimensionId").alias("zone_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
            F.struct(F.col("DropLocationDimensionId").alias("zone_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
        )).alias("e")
    ).select("e.*")
    g = both.groupBy("zone_id").agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"))
    return g.withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))


ZONE_PICKUP_DROPOFF_BALANCE_SQL = f"""WITH {CURRENT_FACTS_CTE},
e AS (SELECT PickupLocationDimensionId AS zone_id, 1 AS p, 0 AS d FROM current_facts
      UNION ALL SELECT DropLocationDimensionId, 0, 1 FROM current_facts)
SELECT zone_id, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
  CAST(sum(d) - sum(p) AS BIGINT) AS net_arrivals FROM e GROUP BY zone_id"""
