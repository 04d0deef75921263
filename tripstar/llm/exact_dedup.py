"""Exact duplicate documents by deterministic block naming.

Each text is cut into fixed-size blocks.  Distinct blocks are sorted and numbered, so equal
blocks get equal integer names and different blocks different ones.  Adjacent names are then
paired and the distinct pairs sorted and numbered again, until every document is down to one
name.  Documents that finish in the same round with the same name have identical texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import stored

BLOCK_BYTES = 16384
BLANKS = "\t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """Text with each run of ASCII blanks replaced by one space; null counts as empty."""
    spaced = reduce(lambda x, blank: F.replace(x, F.lit(blank), F.lit(" ")), BLANKS, F.coalesce(text, F.lit("")))
    return F.when(spaced.contains("  "), F.regexp_replace(spaced, "  +", " ")).otherwise(spaced)


def _digest(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(keys: DataFrame, *columns: str) -> DataFrame:
    """The distinct ``keys`` in sorted order with an ascending integer ``name`` each."""
    return keys.distinct().repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def _with_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    last = F.greatest(F.octet_length("body") - 1, F.lit(0))
    return docs.withColumn("spots", F.sequence(F.lit(0), F.floor(last / block_bytes).cast("int")))


def identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256``, ``round`` and ``name``.

    Two documents have equal (``round``, ``name``) exactly when their normalised texts are
    equal.  Blocks travel as 128-bit digests; the digests are first checked to be different
    for all different blocks, and taken anew with another seed if they are not.
    """
    # explode_outer, as explode would evaluate the whole text once more in a filter below it.
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).cast("binary").alias("body"))
    blocked = _with_blocks(texts, block_bytes)
    cut = F.substring("body", F.col("spot") * block_bytes + 1, F.lit(block_bytes))
    distinct = blocked.select("body", F.explode_outer("spots").alias("spot")).select(cut.alias("block")).distinct()
    seed = 0
    while True:
        digests = stored(distinct.select(_digest(F.col("block"), seed).alias("d")).select("d.a", "d.b"), "block-digests")
        if digests.groupBy("a", "b").count().filter("count > 1").isEmpty():
            break
        seed += 1
    names = stored(_numbered(digests, "a", "b"), "block-names")

    parts = stored(
        blocked.select("doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("body", 256).alias("text_sha256"), "body", "spots")
        .select("doc_id", "row", "text_sha256", F.size("spots").alias("n"), "body", F.explode_outer("spots").alias("pos"))
        .withColumn("d", _digest(F.substring("body", F.col("pos") * block_bytes + 1, F.lit(block_bytes)), seed))
        .select("doc_id", "row", "text_sha256", "n", "pos", "d.a", "d.b"),
        "document-blocks",
    )
    level = stored(parts.join(names, ["a", "b"]).select("doc_id", "row", "text_sha256", "n", "pos", "name"), "names")
    done = None
    longest = level.agg(F.max("n")).first()[0] or 0
    step = 0
    while True:
        whole = level.filter("n = 1").select("doc_id", "text_sha256", F.lit(step).alias("round"), "name")
        done = whole if done is None else done.unionByName(whole)
        if longest <= 1:
            return done
        pairs = stored(
            level.filter("n > 1")
            .groupBy("doc_id", "row", "text_sha256", F.ceil(F.col("n") / 2).cast("int").alias("n"), F.floor(F.col("pos") / 2).cast("int").alias("pos"))
            .agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("a"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"),
            ),
            "name-pairs",
        )
        named = stored(_numbered(pairs.select("a", "b"), "a", "b"), "pair-names")
        level = stored(pairs.join(named, ["a", "b"]).select("doc_id", "row", "text_sha256", "n", "pos", "name"), "names")
        longest, step = -(-longest // 2), step + 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every document, the document that stands for all with the same text.

    Returns ``doc_id``, ``keep_id`` (smallest id with the text), ``group_size``, ``kept`` and
    ``text_sha256``.  Null texts equal empty ones.  Rows that repeat an id and text are counted
    in ``group_size`` and share one fate; a null id is never the one kept unless all ids of the
    group are null.  Other input columns are ignored; an empty table gives an empty result.
    """
    ids = stored(identities(docs, id_col, text_col, block_bytes), "identities")
    groups = stored(ids.groupBy("round", "name").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    return ids.join(groups, ["round", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
