"""Reports that compare the current delivery of landing files with what is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.contracts import MONEY
from tripstar.operators.bounded import bounded_broadcast
from tripstar.operators.facts import load_error_column
from tripstar.operators.ledger import kept_batches, latest_attempts, ledger_state
from tripstar.plans.sqlparts import LOAD_ERRORS_SQL
from tripstar.sources.tables import read_table


def redelivery_preview(spark: SparkSession, base: str) -> DataFrame:
    """Per re-delivered landing file (latest attempt ``success``): the rows and revenue its kept
    batch stores against those its current delivery would load, and the differences - what a
    re-delivery merge would change, before running it."""
    trips = read_table(spark, base, "yellow_trips")
    facts, ledger = read_table(spark, base, "fleet_facts"), read_table(spark, base, "load_batches")
    state = ledger_state(ledger)
    loaded = latest_attempts(state).filter(F.col("Status") == "success").select(F.col("FileName").alias("file_name"))
    kept = kept_batches(state).select(F.col("FileName").alias("file_name"), F.col("BatchId").alias("__kept"))
    redelivered = bounded_broadcast(
        trips.select(F.col("source_file").alias("file_name")).distinct().join(loaded, "file_name").join(kept, "file_name")
    )
    delivered = (
        trips.join(redelivered.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
        .filter(load_error_column(trips).isNull())
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("delivered_rows"), F.sum(F.col("total_amount").cast(MONEY)).cast("decimal(20,2)").alias("delivered_revenue"))
    )
    stored = (
        facts.join(redelivered, facts["BatchNo"] == redelivered["__kept"])
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("stored_rows"), F.sum("TotalAmount").cast("decimal(20,2)").alias("stored_revenue"))
    )
    out = redelivered.select("file_name").join(stored, "file_name", "left").join(delivered, "file_name", "left")
    out = out.na.fill(0, ["stored_rows", "delivered_rows"])
    zero = F.lit(0).cast("decimal(20,2)")
    return out.select(
        "file_name", "stored_rows", "delivered_rows", (F.col("delivered_rows") - F.col("stored_rows")).alias("row_delta"),
        F.coalesce("stored_revenue", zero).alias("stored_revenue"), F.coalesce("delivered_revenue", zero).alias("delivered_revenue"),
        (F.coalesce("delivered_revenue", zero) - F.coalesce("stored_revenue", zero)).cast("decimal(21,2)").alias("revenue_delta"),
    )


REDELIVERY_PREVIEW_SQL = f"""WITH latest AS (SELECT FileName AS file_name, arg_max(Status, BatchId) AS s FROM load_batches GROUP BY 1),
kept AS (SELECT FileName AS file_name, max(BatchId) AS kept FROM load_batches WHERE Status = 'success' GROUP BY 1),
r AS (SELECT DISTINCT t.source_file AS file_name, k.kept FROM yellow_trips t JOIN latest l ON l.file_name = t.source_file
      JOIN kept k ON k.file_name = t.source_file WHERE l.s = 'success'),
d AS (SELECT source_file AS file_name, count(*) AS delivered_rows,
        CAST(sum(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS delivered_revenue
      FROM yellow_trips WHERE {LOAD_ERRORS_SQL} IS NULL GROUP BY 1),
st AS (SELECT r.file_name, count(*) AS stored_rows, CAST(sum(f.TotalAmount) AS DECIMAL(20,2)) AS stored_revenue
       FROM fleet_facts f JOIN r ON f.BatchNo = r.kept GROUP BY 1)
SELECT r.file_name, coalesce(stored_rows, 0) AS stored_rows, coalesce(delivered_rows, 0) AS delivered_rows,
  coalesce(delivered_rows, 0) - coalesce(stored_rows, 0) AS row_delta,
  coalesce(stored_revenue, 0) AS stored_revenue, coalesce(delivered_revenue, 0) AS delivered_revenue,
  coalesce(delivered_revenue, 0) - coalesce(stored_revenue, 0) AS revenue_delta
FROM r LEFT JOIN st ON st.file_name = r.file_name LEFT JOIN d ON d.file_name = r.file_name"""
