"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.session import stored


def numbered(texts: DataFrame) -> DataFrame:
    """``texts`` with a ``row`` that tells all rows apart, also those with a repeated or null ``doc_id``.

    Where ids are unique they serve as they are, and nothing is written.
    """
    if texts.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return texts.withColumn("row", F.col("doc_id"))
    return stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
