"""Named Parquet tables in a folder, and trip files with a stable physical row key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_PATH = "_row_path"
ROW_INDEX = "_row_index"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet`` with the file's own schema."""
    return spark.read.parquet(table_path(base, name))


def read_trips_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Trip rows plus ``_row_path`` and ``_row_index``: where each row sits physically.

    The pair is unique and deterministic, so it orders rows for surrogate keys even when rows
    repeat exactly.  It comes from the scan's file metadata and costs no extra read.
    """
    df = spark.read.parquet(path)
    return df.select(
        *df.columns,
        F.col("_metadata.file_path").alias(ROW_PATH),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )
