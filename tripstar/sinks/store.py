"""Parquet table helpers: create a table only when absent, append, read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def create_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` only when nothing is stored there; return the stored table.

    ``ignore`` mode makes the existence check and the write one step, so a second run - even
    with changed input - leaves the first stored rows as they are.
    """
    df.write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` under ``schema``, or an empty table when absent."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def replace_table(spark: SparkSession, table: str, rows: DataFrame, location: str) -> None:
    """Replace the rows of the catalogue table ``table`` by ``rows``, written to the new folder ``location``.

    The table switches to the new folder in one step once all rows are written, so readers see the
    old rows or the new ones.  ``rows`` may read the table itself; its old files are left in place.
    """
    rows.write.mode("errorifexists").parquet(location)
    spark.catalog.refreshTable(table)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")


def append(df: DataFrame, path: str) -> None:
    """Add rows to the Parquet table at ``path``, also while other jobs add theirs.

    Spark's own append mode lets two jobs share one folder of unfinished files, and the first to
    end removes the other's.  Here each job writes to a folder of its own, which readers skip, and
    then moves its files into the table.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target, own = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(path, f"_adding-{uuid.uuid4().hex}")
    df.write.parquet(own.toString())
    fs = target.getFileSystem(conf)
    for status in fs.listStatus(own):
        name = status.getPath().getName()
        if name.endswith(".parquet") and not fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(target, name)):
            raise OSError(f"could not move {status.getPath()} into {path}")
    fs.delete(own, True)
