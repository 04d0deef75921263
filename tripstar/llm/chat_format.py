"""Training text for conversations, with control strings escaped and a loss mask.

Every turn ends up between ``<|im_start|>role`` and ``<|im_end|>``; adjacent turns of one role
share a block, parted by ``<|im_sep|>``.  Inside roles and texts ``<|`` is written ``<||``, so
no text can open or close a block and the original turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
NEWLINE_IN_ROLE = "<|nl|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    are ordered by number, ties by role and text, a null number first; repeated rows are repeated
    turns.  Null roles and texts count as empty; rows of a null id form one conversation.
    ``segments`` are the pieces of ``formatted`` in order, with ``loss`` true for the texts of
    ``loss_role``: exactly what a model should be trained to write.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(NEWLINE_IN_ROLE))
        merged = F.get("turns", i - 1)["role"].eqNullSafe(t["role"])
        goes_on = F.get("turns", i + 1)["role"].eqNullSafe(t["role"])
        opening = F.when(merged, F.lit(SEPARATOR)).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss")),
            F.struct(F.when(goes_on, empty).otherwise(F.lit(END)).alias("text"), F.lit(False).alias("loss")),
        )

    return collected.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.replace(head, F.lit(START)), F.lit(NEWLINE_IN_ROLE), F.lit("\n")))
        body = F.substring(block, F.length(head) + 2, F.length(block))
        texts = F.split(body, SEPARATOR.replace("|", "\\|"), -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, END.replace("|", "\\|"), -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, in order and as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
