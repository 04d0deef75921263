"""Removal of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.shingles import BLANKS, ascii_lower
from tripstar.llm.storage import numbered, stored


def line_key(line: Column) -> Column:
    """The line without ASCII blanks at its ends and with A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Keep lines found in ``min_docs`` or more documents only in the first of them.

    Lines are compared by ``line_key``; keys under ``min_chars`` code points never count as
    repeated.  The document with the smallest id keeps all its copies of a repeated line.
    Returns ``doc_id``, ``text`` (the remaining lines joined by line feeds), ``n_lines`` and
    ``n_dropped``.  A null or empty text is one empty line.  Other columns are ignored, rows
    with a null id are returned whole, and rows that repeat an id count as one document but are
    returned one by one, each with its own lines.
    """
    texts = numbered(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    texts = texts.select("row", "doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    # Short lines get null keys and go when the table is read again: a filter here, or the one
    # that explode brings, would work out every key or split every text twice.
    long_enough = F.length("key") >= min_chars
    lines = stored(
        texts.select("row", "doc_id", F.posexplode_outer("lines").alias("pos", "line"))
        .select("row", "doc_id", "pos", line_key(F.col("line")).alias("key"))
        .select("row", "doc_id", "pos", F.when(long_enough, F.xxhash64("key")).alias("a"), F.when(long_enough, F.xxhash64(F.lit(1), "key")).alias("b")),
        "line-keys",
    ).filter("a is not null and doc_id is not null")
    # One row per document and key first, so that a frequent line is counted where it is read.
    shared = lines.groupBy("a", "b").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    if min_docs > 2:
        counts = lines.groupBy("a", "b", "doc_id").agg(F.lit(1).alias("one")).groupBy("a", "b").agg(F.count("*").alias("n_docs"))
        shared = shared.join(counts.filter(F.col("n_docs") >= min_docs), ["a", "b"])
    shared = stored(shared.filter("first_id < last_id").select("a", "b", "first_id"), "shared-lines")
    dropped = lines.join(shared, ["a", "b"]).filter("doc_id > first_id").groupBy("row").agg(F.collect_set("pos").alias("drop"))

    n = F.size("lines")
    kept = F.array_except(F.sequence(F.lit(0), n - 1), F.coalesce("drop", F.array().cast("array<int>")))
    whole = F.col("drop").isNull()
    return (
        texts.join(dropped, "row", "left")
        .select("doc_id", "lines", kept.alias("kept"), whole.alias("whole"))
        .select(
            "doc_id",
            F.when(F.col("whole"), F.array_join("lines", "\n")).otherwise(F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")).alias("text"),
            n.cast("long").alias("n_lines"),
            (n - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )
