"""Words and word shingles of texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "\t\n\x0b\x0c\r "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEED = 42
ROWS_AT_ONCE = 500
_LETTERS_AND_DIGITS = re.compile(r"[^\W_]+")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    # For pure ASCII both forms agree, and lower() is much the faster one.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def blank_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII blanks, A-Z in lower case."""
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits in lower case."""
    return " ".join(_LETTERS_AND_DIGITS.findall((text or "").lower())).encode().split()


def shingles(words: list[bytes], length: int) -> list[bytes]:
    """All runs of ``length`` words joined by spaces; all words as one if there are fewer."""
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(length)))))


def hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in found), dtype="u8", count=len(found))


def per_text(texts: DataFrame, name: str, kind: str, made: Callable[[str | None], object]) -> DataFrame:
    """``texts`` (an id and a text) with ``made(text)`` in place of the text, as column ``name``."""
    key = texts.columns[0]
    schema = f"`{key}` {texts.schema[0].dataType.simpleString()}, {name} {kind}"
    arrow = {"long": pa.int64(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = pa.array([made(text.as_py()) for text in part.column(1)], arrow)
                yield pa.RecordBatch.from_arrays([part.column(0), values], names=[key, name])

    return texts.mapInArrow(run, schema)
