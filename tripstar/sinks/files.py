"""File sinks: JSON Lines exports and raw staging copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Write and read timestamps with microseconds, so a round trip loses nothing.
NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
LTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as JSON Lines to a new folder; an existing folder is an error.

    Null fields are written as null (not omitted), timestamps keep microseconds, and NaN and
    infinities are written as JSON's non-numeric tokens, which the reader accepts.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("timestampFormat", LTZ_FORMAT)
        .json(path)
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("timestampFormat", LTZ_FORMAT)
        .option("allowNonNumericNumbers", "true")
        .json(path)
    )


def stage_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Copy rows unchanged into a new staging table at ``path`` and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
