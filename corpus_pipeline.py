"""From raw documents to token streams: language, duplicates, benchmark leaks, encoding.

Every stage takes the documents the stage before it kept and returns those it keeps, whole and
with all their columns; the last one returns their tokens.  Rows with a null id can't be judged
by stages that go by id, so they pass; a null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.bpe import encode_texts
from tripstar.llm.decontamination import find_contained
from tripstar.llm.exact_dedup import exact_duplicates
from tripstar.llm.language_id import UNKNOWN, identify, train_on
from tripstar.llm.simhash import near_duplicates
from tripstar.llm.storage import stored
from tripstar.operators.bounded import bounded_broadcast
from tripstar.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``."""
    return docs.join(bounded_broadcast(stored(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, learning the languages from the labelled ones.

    If no document has a label, no language can be told, and only texts without a letter go.
    """
    tagger = train_on(docs)
    if not tagger.languages:
        return _without(docs, docs.filter(~F.coalesce("text", F.lit("")).rlike(r"\p{L}")))
    return _without(docs, identify(docs, tagger).filter(F.col("lang") == UNKNOWN))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest id."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return _without(docs, near_duplicates(docs, words=4, max_bits=4).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return _without(docs, find_contained(docs, read_table(spark, sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the text they decode to."""
    tokens = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokens.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
