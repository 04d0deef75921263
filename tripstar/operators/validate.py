"""Contract validation compiled to one native expression per row.

Each field of a contract yields at most one code: ``name:missing`` when a required field is
absent from the input, ``name:null`` when a non-null field is null, ``name:type`` when a value
does not fit its kind.  Codes are joined with ';' in contract order; a row without codes gets
null, which marks it good.  Rows are never dropped here - splitting is the caller's choice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.contracts import TRIP_CONTRACT, Field
from tripstar.functions.text import DECIMAL_TEXT, WHOLE_TEXT, dotted_datetime_to_ntz, is_finite


def _type_failure(c: Column, kind: str, dtype: T.DataType) -> Column | None:
    """A predicate that is true when a non-null value does not fit ``kind``."""
    if kind == "integer":
        if isinstance(dtype, T.IntegralType):
            return None
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return ~(is_finite(c) & (c == F.floor(c)))
        if isinstance(dtype, T.DecimalType):
            return c != F.floor(c)
        if isinstance(dtype, T.StringType):
            return ~c.rlike(WHOLE_TEXT)
        return F.lit(True)
    if kind == "number":
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return ~is_finite(c)
        if isinstance(dtype, (T.IntegralType, T.DecimalType)):
            return None
        if isinstance(dtype, T.StringType):
            return ~c.rlike(DECIMAL_TEXT)
        return F.lit(True)
    if kind == "datetime":
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            return None
        if isinstance(dtype, T.StringType):
            return dotted_datetime_to_ntz(c).isNull()
        return F.lit(True)
    return None


def field_code(field: Field, schema: T.StructType) -> Column | None:
    """The error code expression of one field (null when the value passes)."""
    if field.name not in schema.fieldNames():
        return F.lit(f"{field.name}:missing") if field.rule == "R" else None
    c = F.col(field.name)
    failure = _type_failure(c, field.kind, schema[field.name].dataType)
    expr = None
    if field.not_null:
        expr = F.when(c.isNull(), F.lit(f"{field.name}:null"))
    if failure is not None:
        typed = F.when(c.isNotNull() & failure, F.lit(f"{field.name}:type"))
        expr = typed if expr is None else expr.otherwise(typed)
    return expr


def join_codes(codes: Iterable[Column | None]) -> Column:
    """Join non-null codes with ';'; no code at all gives null."""
    present = [c for c in codes if c is not None]
    if not present:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws(";", *present), F.lit(""))


def error_column(schema: T.StructType, contract: Sequence[Field] = TRIP_CONTRACT) -> Column:
    return join_codes(field_code(f, schema) for f in contract)


def validate(df: DataFrame, contract: Sequence[Field] = TRIP_CONTRACT, error_col: str = "errors") -> DataFrame:
    """All input rows and columns, plus ``error_col`` holding the joined error codes."""
    return df.withColumn(error_col, error_column(df.schema, contract))


def split_good_bad(validated: DataFrame, error_col: str = "errors") -> tuple[DataFrame, DataFrame]:
    """Two disjoint, exhaustive sets: rows without errors and rows with errors."""
    return validated.filter(F.col(error_col).isNull()), validated.filter(F.col(error_col).isNotNull())


def good_rows(df: DataFrame, contract: Sequence[Field] = TRIP_CONTRACT) -> DataFrame:
    """Rows that pass the contract, columns unchanged (the filter stays in the scan's stage).

    The not-null rules are repeated as plain ``IS NOT NULL`` conjuncts: they imply nothing new,
    but Spark can push them into the Parquet scan and skip row groups with them.
    """
    present = set(df.columns)
    cond = error_column(df.schema, contract).isNull()
    for f in contract:
        if f.not_null and f.name in present:
            cond = F.col(f.name).isNotNull() & cond
    return df.filter(cond)
