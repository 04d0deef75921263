"""Fact rows: typing good trips into the fact layout and choosing the current facts.

The typed layout casts codes to int, amounts to decimal(10,2) (rounded half up to cents) and
derives date and minute keys.  A value that would not survive the cast - an amount of 10^8 or
more, a code beyond int - is a ``name:type`` reject rather than a silent null.

Current facts are the rows of each file's latest successful batch: a retried or re-delivered
file contributes one load only, and rows of failed, open or unknown batches never count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.contracts import AMOUNT_TO_FACT, CODE_TO_FACT, FACT_COLUMNS, MONEY, TRIP_CONTRACT
from tripstar.functions.timekeys import date_key, minute_key
from tripstar.operators.bounded import bounded_broadcast
from tripstar.operators.ledger import kept_batches, ledger_state
from tripstar.operators.validate import field_code, join_codes


# The least double that rounds to 10^8, one more than a fact amount holds.  Comparing with it is much
# faster than a cast, which goes through the digits of every amount.
TOO_LARGE = 99_999_999.995


def oversize_code(name: str, dtype: T.DataType) -> Column:
    """``name:type`` when a present value of type ``dtype`` does not fit its fact column type."""
    c = F.col(name)
    if name in AMOUNT_TO_FACT and dtype == T.DoubleType():
        return F.when(F.abs(c) >= TOO_LARGE, F.lit(f"{name}:type"))
    if name in AMOUNT_TO_FACT:
        return F.when(c.isNotNull() & c.try_cast(MONEY).isNull(), F.lit(f"{name}:type"))
    return F.when(c.isNotNull() & c.try_cast("int").isNull(), F.lit(f"{name}:type"))


def load_error_column(df: DataFrame) -> Column:
    """Validation codes plus oversize codes, in trip column order, for a typed load."""
    codes = []
    for f in TRIP_CONTRACT:
        base = field_code(f, df.schema)
        if f.name in df.columns and (f.name in AMOUNT_TO_FACT or f.name in CODE_TO_FACT):
            extra = oversize_code(f.name, df.schema[f.name].dataType)
            base = extra if base is None else F.coalesce(base, extra)
        codes.append(base)
    return join_codes(codes)


def typed_fact_columns(batch_no: int | Column, load_time: datetime | Column) -> list[Column]:
    """The fact layout (without Id) over good trip rows."""
    bn = batch_no if isinstance(batch_no, Column) else F.lit(batch_no)
    lt = load_time if isinstance(load_time, Column) else F.lit(load_time)
    return [
        F.col("VendorID").cast("int").alias("VendorDimensionId"),
        F.col("RatecodeID").cast("int").alias("RateCodeDimensionId"),
        F.col("PULocationID").cast("int").alias("PickupLocationDimensionId"),
        F.col("DOLocationID").cast("int").alias("DropLocationDimensionId"),
        date_key("tpep_pickup_datetime").alias("PickupDate"),
        date_key("tpep_dropoff_datetime").alias("DropDate"),
        minute_key("tpep_pickup_datetime").alias("PickupTime"),
        minute_key("tpep_dropoff_datetime").alias("DropTime"),
        F.col("payment_type").cast("int").alias("PaymentTypeDimensionId"),
        F.trim(F.col("store_and_fwd_flag")).alias("StoreAndForwardFlag"),
        F.col("passenger_count").try_cast("int").alias("PassengerCount"),
        *[F.col(src).cast(MONEY).alias(dst) for src, dst in AMOUNT_TO_FACT.items()],
        bn.cast("bigint").alias("BatchNo"),
        lt.cast("timestamp").alias("LastUpdatedOn"),
    ]


def to_fact_layout(numbered: DataFrame, batch_no: int | Column, load_time: datetime | Column) -> DataFrame:
    """Good rows with an ``Id`` column to the 23-column fact layout."""
    return numbered.select(F.col("Id").cast("bigint").alias("Id"), *typed_fact_columns(batch_no, load_time)).select(
        *FACT_COLUMNS
    )


def v1_fact_layout(good: DataFrame) -> DataFrame:
    """The older 19-column layout: codes as they are, date and minute keys, amounts as doubles."""
    return good.select(
        F.col("VendorID").alias("VendorDimensionId"),
        F.col("RatecodeID").alias("RateCodeDimensionId"),
        F.col("PULocationID").alias("PickupLocationDimensionId"),
        F.col("DOLocationID").alias("DropLocationDimensionId"),
        F.col("payment_type").alias("PaymentTypeDimensionId"),
        date_key("tpep_pickup_datetime").alias("PickupDateDimensionId"),
        date_key("tpep_dropoff_datetime").alias("DropDateDimensionId"),
        minute_key("tpep_pickup_datetime").alias("PickupTimeDimensionId"),
        minute_key("tpep_dropoff_datetime").alias("DropTimeDimensionId"),
        F.trim(F.col("store_and_fwd_flag")).alias("store_and_fwd_flag"),
        *[F.col(c) for c in AMOUNT_TO_FACT],
    )


def current_facts(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fact rows whose BatchNo is its file's latest successful batch, repeats kept.

    The kept-batch list has one row per file; it is broadcast after a size check and used as a
    semi-join, so the fact table is filtered in its scan stage without a shuffle.
    """
    kept = bounded_broadcast(kept_batches(ledger_state(ledger)).select(F.col("BatchId").alias("__kept")))
    return facts.join(kept, facts["BatchNo"] == kept["__kept"], "left_semi")
