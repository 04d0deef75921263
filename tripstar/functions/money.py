"""Exact arithmetic on amounts in whole cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_of_cents(total: Column, n: Column) -> Column:
    """``total`` / ``n`` rounded half up (away from zero) to cents, once; null if ``n`` is 0."""
    cents = (total * 100).cast("bigint")
    doubled = F.abs(cents) * 2 + n
    mean = (doubled - doubled % (2 * n)) / (2 * n)
    return F.when(n > 0, (F.when(cents < 0, -mean).otherwise(mean) / 100).cast("decimal(12,2)"))
