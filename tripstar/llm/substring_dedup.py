"""Removal of long repeated passages, by bytes or by words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.repeats import Units, Windows, without_repeats


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings lie within one document, may overlap and are judged on the input.  Returns ``doc_id``,
    ``kept`` (binary, as a cut may split a character), ``n_bytes``, ``n_removed`` and ``n_spans``,
    the number of removed runs.  Null texts count as empty.  Ids are integers; rows with a repeated
    or null id are searched and returned like any other.  Other columns are ignored.
    """
    out = without_repeats(docs, Windows(Units.of_bytes, length, 16, (16, 1)), False, id_col, text_col)
    return out.withColumnRenamed("n_units", "n_bytes")


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove every word in a passage of ``length`` words that a document with a smaller id also has.

    Words are runs without ASCII blanks.  Passages lie within one document, may overlap and are
    judged on the input.  Returns ``doc_id``, ``text`` (the words left, one space between them),
    ``n_words`` and ``n_removed``.  Null texts have no words.  Ids are integers; rows that repeat an
    id are returned one by one and keep what they share, and rows with a null id come after all
    others.  Other columns are ignored.
    """
    out = without_repeats(docs, Windows(Units.of_words, length, 8, (1,)), True, id_col, text_col)
    kept = F.rtrim(F.decode("kept", "utf-8"))
    return out.select("doc_id", kept.alias("text"), F.col("n_units").alias("n_words"), "n_removed")
