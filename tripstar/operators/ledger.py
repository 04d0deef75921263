"""The batch ledger: one row per load attempt, kept as append-only events.

Opening an attempt appends a row with zero counts and no status; closing it appends a second
row for the same BatchId with counts, end time and ``success`` or ``failed``.  The state of an
attempt is its closed row when there is one, else its open row.  Parquet has no UPDATE, and an
append-only log also survives a crash between the two writes: the attempt simply stays open.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.contracts import LEDGER_SCHEMA
from tripstar.sinks.store import append, read_or_empty

LEDGER_COLUMNS = tuple(LEDGER_SCHEMA.fieldNames())


def ledger_state(ledger: DataFrame) -> DataFrame:
    """One row per BatchId: its closed event if any, else its open event."""
    closed = (F.col("Status").isNotNull() | F.col("EndDateTime").isNotNull()).cast("int")
    latest = F.max_by(F.struct(*[F.col(c) for c in LEDGER_COLUMNS]), F.struct(closed, F.col("EndDateTime")))
    return ledger.groupBy("BatchId").agg(latest.alias("s")).select(*[F.col(f"s.{c}").alias(c) for c in LEDGER_COLUMNS])


def next_batch_number(ledger: DataFrame) -> DataFrame:
    """One row: the largest BatchId + 1, or 1 for an empty ledger."""
    return ledger.agg((F.coalesce(F.max("BatchId"), F.lit(0)) + 1).cast("bigint").alias("next_batch"))


def latest_attempts(state: DataFrame) -> DataFrame:
    """Per FileName, the attempt with the highest BatchId: FileName, BatchId, Status."""
    last = F.max_by(F.struct("BatchId", "Status", "TotalGoodRecords", "TotalBadRecords", "EndDateTime"), "BatchId")
    return state.groupBy("FileName").agg(last.alias("a")).select("FileName", "a.*")


def kept_batches(state: DataFrame) -> DataFrame:
    """Per FileName, the success attempt with the highest BatchId: the batch readers should see."""
    return (
        state.filter(F.col("Status") == "success")
        .groupBy("FileName")
        .agg(F.max("BatchId").alias("BatchId"))
    )


def current_state(ledger: DataFrame) -> DataFrame:
    """Per file: attempts, successes and the latest attempt's outcome."""
    state = ledger_state(ledger)
    last = F.max_by(
        F.struct("BatchId", "Status", "TotalGoodRecords", "TotalBadRecords", "EndDateTime"), "BatchId"
    )
    g = state.groupBy("FileName").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("Status") == "success").alias("successes"),
        last.alias("l"),
        F.min("StartDateTime").alias("first_start"),
    )
    return g.select(
        F.col("FileName").alias("file_name"),
        "attempts",
        "successes",
        F.col("l.BatchId").alias("last_batch_id"),
        F.coalesce(F.col("l.Status"), F.lit("open")).alias("last_status"),
        F.col("l.TotalGoodRecords").alias("last_good"),
        F.col("l.TotalBadRecords").alias("last_bad"),
        F.col("l.EndDateTime").alias("last_end"),
        "first_start",
    )


def open_events(batches: DataFrame, start: datetime) -> DataFrame:
    """Open rows for ``batches`` (columns BatchId, FileName)."""
    return batches.select(
        F.col("BatchId").cast("bigint"),
        F.col("FileName"),
        F.lit(0).cast("bigint").alias("TotalGoodRecords"),
        F.lit(0).cast("bigint").alias("TotalBadRecords"),
        F.lit(start).cast("timestamp").alias("StartDateTime"),
        F.lit(None).cast("timestamp").alias("EndDateTime"),
        F.lit(None).cast("string").alias("Status"),
    )


def close_events(counts: DataFrame, start: datetime, end: datetime, status: str) -> DataFrame:
    """Closed rows from (BatchId, FileName, good, bad) counts."""
    return counts.select(
        F.col("BatchId").cast("bigint"),
        F.col("FileName"),
        F.col("good").cast("bigint").alias("TotalGoodRecords"),
        F.col("bad").cast("bigint").alias("TotalBadRecords"),
        F.lit(start).cast("timestamp").alias("StartDateTime"),
        F.lit(end).cast("timestamp").alias("EndDateTime"),
        F.lit(status).alias("Status"),
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; an absent ledger reads as empty."""
    return read_or_empty(spark, path, LEDGER_SCHEMA)


def append_ledger(events: DataFrame, path: str) -> None:
    append(events.select(*LEDGER_COLUMNS).coalesce(1), path)
