"""Corpus jobs over a folder of tables: documents, conversations and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.bpe import encode_texts
from tripstar.llm.decontamination import find_contained
from tripstar.llm.exact_dedup import exact_duplicates
from tripstar.llm.html_text import main_texts
from tripstar.llm.language_id import identify, train_on
from tripstar.llm.lexical_search import build_index, search
from tripstar.llm.line_dedup import dedup_lines
from tripstar.llm.prefix_trie import ends_digests, prefix_trie
from tripstar.llm.secret_scan import scan_secrets, spans_text
from tripstar.llm.simhash import near_duplicates
from tripstar.llm.substring_dedup import drop_repeated_bytes, drop_repeated_words
from tripstar.sources.tables import read_table


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that repeat across documents; line counts and a digest of what is left."""
    out = dedup_lines(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, which document of the same normalised text is kept."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likely credentials in every document: counts by known pattern, and all spans."""
    found = scan_secrets(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they hold."""
    return find_contained(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_streams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    The tokenizer file is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    found = encode_texts(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs, train_on(docs.filter(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut strings of 400 bytes that occur twice anywhere out of the documents."""
    out = drop_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has out of the later ones."""
    out = drop_repeated_words(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What conversations have in common from their start, node by node, with a digest of their ends."""
    nodes, ends = prefix_trie(turns, conversations)
    digest = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return nodes.join(ends_digests(ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest
    )


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most of their vocabulary with each benchmark item."""
    return search(build_index(read_table(spark, sf_dir, "documents")), read_table(spark, sf_dir, "benchmark"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = main_texts(read_table(spark, sf_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
