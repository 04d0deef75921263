"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A fingerprint holds, for each of 64 bits, the majority among the document's shingle hashes.  Two
fingerprints that differ in few bits differ in at most half as many within one of their halves.
The anchors of a half are a covering code: some of its bits as they are, and blocks of seven
bits that each lie within one bit of a Hamming code word.  A point midway between two close
halves is near to both, so both reach the anchor that covers it: every fingerprint is copied to
the anchors within covering radius plus half the distance, and only those that meet there are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.components import components
from tripstar.llm.shingles import blank_words, hashes, per_text, shingles
from tripstar.llm.storage import stored

HALF_BITS = 32
HAMMING_BLOCKS = 2  # more blocks: fewer anchors and copies, but larger groups to compare


def fingerprint(text: str | None, words: int = 4) -> int:
    """64 bits as a signed integer: those set in more than half of the shingle hashes."""
    found = hashes(shingles(blank_words(text), words))
    ones = np.unpackbits(found.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > len(found), bitorder="little").view("i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row; no words: zero."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return per_text(texts, "fingerprint", "long", lambda text: fingerprint(text, words))


def _covering(half: np.ndarray, blocks: int) -> np.ndarray:
    """The anchor that covers each 32-bit value."""
    out = half.copy()
    for b in range(blocks):
        word = (half >> np.uint64(7 * b)) & np.uint64(127)
        # The syndrome of the Hamming code is the position of the one bit to flip, or 0.
        syndrome = np.zeros_like(word)
        for bit in range(7):
            syndrome ^= ((word >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
        flip = np.where(syndrome > 0, np.uint64(1) << (np.maximum(syndrome, 1) - np.uint64(1)), np.uint64(0))
        out ^= flip << np.uint64(7 * b)
    return out


def anchors(prints: np.ndarray, max_bits: int, blocks: int = HAMMING_BLOCKS) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into ``prints`` and the anchors each is copied to; the top bit tells the halves apart."""
    flips = -(-(max_bits // 2) // 2)
    masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(HALF_BITS), n)]
    found = []
    for side in range(2):
        half = (prints >> np.uint64(HALF_BITS * side)) & np.uint64(2**HALF_BITS - 1)
        reached = np.stack([_covering(half ^ np.uint64(m), blocks) for m in masks], axis=1)
        reached.sort(axis=1)
        new = np.ones(reached.shape, dtype=bool)
        new[:, 1:] = reached[:, 1:] != reached[:, :-1]
        rows, _ = np.nonzero(new)
        found.append((rows, reached[new] | np.uint64(side << HALF_BITS)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _linked(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is close in a group of fingerprints, without naming every pair."""
    order = np.argsort(ids)
    prints, ids = prints[order], ids[order]
    left = np.arange(len(ids))
    while len(left):
        root, reached, left = ids[left[0]], [left[0]], left[1:]
        while reached and len(left):
            near = np.bitwise_count(prints[left] ^ prints[reached.pop()]) <= max_bits
            yield from ((int(root), int(ids[i])) for i in left[near])
            reached.extend(left[near])
            left = left[~near]


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``low``, ``high`` between ids that connect all ``fingerprint`` values within ``max_bits``.

    ``prints`` has one row per distinct fingerprint, with an ``id``.
    """

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                rows, anchor = anchors(part.column("fingerprint").to_numpy().view("u8"), max_bits)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view("i8")), taken.column("fingerprint"), taken.column("id")], names=["anchor", "fingerprint", "id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                now = [batch.column(c).to_numpy() for c in ("anchor", "fingerprint", "id")]
                rest = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            if rest is None or not len(rest[0]):
                continue
            anchor, value, ids = rest
            starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            ends = np.append(starts[1:], len(anchor))
            whole = slice(None) if batch is None else slice(0, -1)  # the last group may go on in the next batch
            several = (ends - starts > 1)[whole]
            found = [x for a, b in zip(starts[whole][several], ends[whole][several]) for x in _linked(value[a:b].view("u8"), ids[a:b], max_bits)]
            rest = [x[starts[-1]:] for x in rest]
            yield pa.RecordBatch.from_pydict({"low": pa.array([x[0] for x in found], pa.int64()), "high": pa.array([x[1] for x in found], pa.int64())})

    copied = prints.mapInArrow(copies, "anchor long, fingerprint long, id long")
    return copied.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "low long, high long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in reach over links.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits.  Ids are
    integers.  Null and empty texts have fingerprint zero and are linked like any other; repeated
    rows are returned as often.  Rows with a null id are a component of their own fingerprint's
    smallest id, or null.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    joined = components(links(distinct.filter("id is not null").select("fingerprint", F.col("id").cast("long").alias("id")), max_bits))
    labels = stored(
        distinct.join(joined, distinct["id"] == joined["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id")), "component-labels"
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
