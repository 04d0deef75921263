"""Broadcast a small side only after its size has been checked.

Dimension-like tables (zones, codes, kept batches, per-file plans) are small, but their size
comes from the data.  ``bounded_broadcast`` measures the values first, of no more rows than could
fit, and hints a broadcast only up to the byte limit; above it the join stays a shuffle join
chosen by Spark, which AQE may still convert at run time from measured sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


ROW_BYTES = 16  # besides the values of a row


def value_bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes a value takes: 8 for a number or time, and the real length of texts, arrays and maps."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = 8 + F.octet_length(value)
    elif isinstance(kind, T.StructType):
        size = reduce(Column.__add__, [value_bytes(value[f.name], f.dataType) for f in kind.fields], F.lit(8))
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.NumericType, T.BooleanType)):
        size = 8 + 8 * F.size(value)
    elif isinstance(kind, T.ArrayType):
        size = F.aggregate(value, F.lit(8).cast("long"), lambda total, x: total + value_bytes(x, kind.elementType))
    elif isinstance(kind, T.MapType):
        size = value_bytes(F.map_keys(value), T.ArrayType(kind.keyType)) + value_bytes(F.map_values(value), T.ArrayType(kind.valueType))
    else:
        size = F.lit(16 if isinstance(kind, T.DecimalType) else 8)
    return F.coalesce(size.cast("long"), F.lit(8).cast("long"))


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` with a broadcast hint when its rows take at most ``max_bytes``."""
    least = ROW_BYTES + 8 * len(df.schema)
    sizes = df.select(reduce(Column.__add__, [value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema], F.lit(ROW_BYTES)).alias("bytes"))
    total = sizes.limit(max_bytes // least + 1).agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    return F.broadcast(df) if total <= max_bytes else df
