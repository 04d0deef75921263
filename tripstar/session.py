"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: checkpoints must outlive any one executor.  A
    single-process session (``local`` master) without the setting gets a new folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tripstar-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run jobs, or start a stream, with other session settings."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def for_row_checks(spark: SparkSession) -> AbstractContextManager[None]:
    """Run jobs with settings that suit the check for row errors, which uses most columns of a trip.

    Spark restates every known condition for each renamed column.  Facts rename them all: planning
    then takes minutes, so no filters are inferred.  Joined into one method, the checks of all
    columns also exceed the 8,000 bytes up to which Java compiles a method: the rest is interpreted
    and takes several times longer.  With that limit Spark splits such code into small methods.
    """
    return settings(spark, {"spark.sql.constraintPropagation.enabled": "false", "spark.sql.codegen.hugeMethodLimit": "8000"})


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder, cutting its lineage.

    Used for small decisions (which files a run loads, their batch numbers) that must not be
    recomputed after the run has started writing, even when an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    # Without a persisted copy, an eager checkpoint computes its input twice: once to count
    # and once to write the checkpoint files.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the checkpoint folder and read it back.

    This cuts the lineage, survives lost executors and gives later steps a plain scan that reads
    only the columns they need.  The folder must stay until results read from it are written; it
    can be cleared with the rest of the checkpoint folder afterwards.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
