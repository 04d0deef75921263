"""Dimensions generated from the trips: codes with labels, minutes of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators.bounded import bounded_broadcast

# Dimension name of each coded trip field.
CODE_FIELDS: dict[str, str] = {"vendor": "VendorID", "payment_type": "payment_type", "rate_code": "RatecodeID"}


def label_table(code_labels: DataFrame) -> DataFrame:
    """One description per (dimension, code): dimension trimmed and lower-cased, descriptions
    trimmed, the smallest in code-point order when several differ, null when all are null."""
    return code_labels.groupBy(
        F.lower(F.trim(F.col("dimension"))).alias("dimension"), F.col("code").cast("bigint").alias("code")
    ).agg(F.min(F.trim(F.col("description"))).alias("description"))


def code_dimensions(valid: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Distinct non-null codes seen per coded field, with their labels."""
    seen = valid.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("bigint").alias("code")) for d, c in CODE_FIELDS.items()])
        ).alias("x")
    ).select("x.*")
    seen = seen.filter(F.col("code").isNotNull()).distinct()
    labels = bounded_broadcast(label_table(code_labels))
    out = seen.join(labels, ["dimension", "code"], "left")
    return out.select("dimension", F.col("code").cast("int").alias("code"), "description")


def time_dimension(spark: SparkSession) -> DataFrame:
    """All 1,440 minutes of a day keyed by 'HH:mm'."""
    m = spark.range(0, 24 * 60)
    h, mi = (F.col("id") / 60).cast("int"), (F.col("id") % 60).cast("int")
    return m.select(F.format_string("%02d:%02d", h, mi).alias("time_key"), h.alias("hour"), mi.alias("minute"))
