"""Test items of a benchmark that leaked into documents.

A short item can be hidden in a very long document, so similarity says little; what counts is
the share of the item's shingles that the document contains.  Items are grouped by size.  The
group sets the length of an item's MinHash signature: its smallest shingle hashes, one more than
may be missing at the threshold.  A document that holds enough of the item therefore holds at
least one hash of the signature, and the search loses nothing.  Candidates are then verified on
the shingles themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.shingles import hashes, per_text, plain_words, shingles
from tripstar.llm.storage import stored
from tripstar.operators.bounded import bounded_broadcast


def _signed(items: DataFrame, threshold: float) -> DataFrame:
    """One row per item and signature hash."""
    size = F.size("item_shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1  # of the items in the same size group
    needed = F.floor((1 - threshold) * largest + 1e-9) + 1
    hashes = F.array_sort(F.transform("item_shingles", lambda s: F.xxhash64(s)))
    return items.select("item_id", F.explode(F.slice(hashes, 1, F.least(needed, size).cast("int"))).alias("hash"))


def find_contained(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Pairs of documents and benchmark items they contain: ``doc_id``, ``item_id``, ``containment``.

    ``containment`` is the share of the item's distinct shingles of ``words`` words (letters and
    digits, lower case) found in the document; pairs from ``threshold`` up are returned, once
    each.  Items and documents shorter than one shingle, null and empty texts contain nothing and
    are contained in nothing.  Rows that repeat an id count together; rows with a null id are left
    out.  ``benchmark`` has ``item_id`` and ``text``; other columns are ignored.
    """
    def whole_shingles(text: str | None) -> list[bytes]:
        found = plain_words(text)
        return list(dict.fromkeys(shingles(found, words))) if len(found) >= words else []

    items = per_text(benchmark.filter("item_id is not null").select("item_id", "text"), "item_shingles", "array<string>", whole_shingles)
    items = stored(items.filter("size(item_shingles) > 0"), "benchmark-shingles")
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    signatures = stored(_signed(items, threshold), "benchmark-signatures")
    # Signatures hold small hashes only, so a document need not show those above the largest one.
    largest = signatures.agg(F.max("hash")).first()[0] or 0

    def whole_hashes(text: str | None) -> np.ndarray:
        found = np.unique(hashes(whole_shingles(text)).view("i8"))
        return found[found <= largest]

    hashed = per_text(texts, "hashes", "array<long>", whole_hashes).select("doc_id", F.explode_outer("hashes").alias("hash"))
    candidates = stored(hashed.join(bounded_broadcast(signatures), "hash").select("doc_id", "item_id").distinct(), "benchmark-candidates")

    held = per_text(texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"), "shingles", "array<string>", whole_shingles)
    share = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    pairs = candidates.join(held, "doc_id").join(bounded_broadcast(items), "item_id")
    return pairs.groupBy("doc_id", "item_id").agg(F.max(share).alias("containment")).filter(F.col("containment") >= threshold)
