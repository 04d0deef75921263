"""Ranked search for the terms of an item, over treaps of a term-document grid.

Documents are indexed in shards.  A shard is a grid of terms by documents, cut into quarters again
and again down to single cells.  Only quarters that hold anything are kept: one byte says which of
a cell's quarters exist, one number gives the highest impact inside.  A search starts with all
documents of a shard and follows the rows of all terms of an item at once.  The sum of the maxima
bounds every score in a range of documents, so the most promising ranges are opened first, and
ranges that can't reach the best documents found so far never.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.storage import stored

SHARD_BYTES = 2**23  # a shard ends after this much text
SHARD_DOCUMENTS = 65_536
ITEMS_AT_ONCE = 2000  # items that one pass over the index answers
RANGES_AT_ONCE = 512  # ranges of documents opened together for each item
ITEMS_TOGETHER = 16  # items whose ranges are opened in one go: more take memory, not less time

_INDEX = "doc_ids array<long>, terms binary, holders binary, quarters binary, maxima binary"
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_COUNT = np.array([c.bit_count() for c in range(256)], "i4")


def plain_text(text: str | None) -> bytes:
    """Terms are runs of ASCII letters, digits and other characters beyond ASCII, A-Z in lower case; the rest is blank."""
    return (text or "").encode().translate(_PLAIN)


def impact(uses: np.ndarray, length: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Share of a term's weight that a document earns by its uses of the term: 0 to 1,000,000."""
    slack = 10 + (90 * length * documents) // max(total, 1)
    return (1_000_000_000 * uses) // (1000 * uses + 8 * slack)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of ``x`` with a zero between neighbours."""
    x = x.astype("u8")
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def build_treap(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Existing quarters of all cells but single ones, and maxima of all cells, from the top down."""
    place = (_spread(rows) << np.uint64(1)) | _spread(columns)
    order = np.argsort(place)
    place, best = place[order], values[order].astype("u4")
    quarters, maxima = [], [best]
    for _ in range(depth):
        above = place >> np.uint64(2)
        first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
        quarters.append(np.bitwise_or.reduceat(np.uint8(1) << (place & np.uint64(3)).astype("u1"), first))
        best, place = np.maximum.reduceat(best, first), above[first]
        maxima.append(best)
    return np.concatenate([np.zeros(0, "u1"), *quarters[::-1]]), np.concatenate(maxima[::-1])


def _numbered_terms(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms of plain texts, and for each use of a term its number and that of its text."""
    data = np.frombuffer(b" ".join([*texts, b""]), "u1")
    inside = data != 32
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    offsets = np.cumsum(np.append(0, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1 - starts))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    ends = np.cumsum([len(t) + 1 for t in texts])
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(ends, starts, side="right")


def _packed(doc_ids: list, texts: list[bytes], documents: int, total: int) -> pa.RecordBatch:
    """One shard of plain texts, as a row of ``_INDEX``; no row if they have no term."""
    names, term, doc = _numbered_terms(texts)
    kinds = [pa.list_(pa.int64()), *[pa.binary()] * 4]
    columns = [[] for _ in kinds]
    if len(names):
        length = np.bincount(doc, minlength=len(texts))
        pair, uses = np.unique(doc * len(names) + term, return_counts=True)
        doc, term = np.divmod(pair, len(names))
        holders = np.bincount(term, minlength=len(names))
        # Frequent terms come first, so rare ones share their quarters with other rare ones.
        order = np.argsort(-holders, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        quarters, maxima = build_treap(place[term], doc, impact(uses, length[doc], documents, total), _depth(len(names), len(texts)))
        columns = [[c] for c in (doc_ids, b" ".join(names.take(pa.array(order)).to_pylist()), holders[order].astype("i4").tobytes(), quarters.tobytes(), pa.compress(maxima.tobytes(), "zstd", asbytes=True))]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in _INDEX.split(", ")])


def _depth(terms: int, documents: int) -> int:
    return (max(terms, documents) - 1).bit_length()


@dataclass
class Index:
    """``shards`` cover all documents that have a term; ``documents`` and ``total`` count those and their terms."""

    shards: DataFrame
    documents: int
    total: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index whole texts, written to the checkpoint folder.

    Null texts and those without a term are in no shard, as no search finds them.  Ids are integers;
    repeated ids are separate documents, null ids are kept.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(plain_text(text.as_py()).split()) for text in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"documents": [sum(map(bool, sizes))], "total": [sum(sizes)]})

    counts = texts.select(text_col).mapInArrow(count, "documents long, total long")
    documents, total = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in counts.columns)).first()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, plain, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                doc_ids.append(doc_id.as_py()), plain.append(plain_text(text.as_py()))
                size += len(plain[-1])
                if size >= SHARD_BYTES or len(plain) == SHARD_DOCUMENTS:
                    yield _packed(doc_ids, plain, documents, total)
                    doc_ids, plain, size = [], [], 0
        yield _packed(doc_ids, plain, documents, total)

    return Index(stored(texts.mapInArrow(run, _INDEX), "search-index"), documents, total)


def _ranked(item: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by item, then falling score, then id; and the place within the item, from 0."""
    order = np.lexsort((doc_id, -score, item))
    sorted_item = item[order]
    return order, np.arange(len(order)) - np.searchsorted(sorted_item, sorted_item)


class _Best:
    """The best documents found so far for each item, over all shards of a task."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, "i8")
        self.item, self.score, self.doc_id = (np.zeros(0, "i8") for _ in range(3))
        self.known = np.zeros(0, "?")

    def add(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, known: np.ndarray) -> None:
        item, score = np.append(self.item, item), np.append(self.score, score)
        doc_id, known = np.append(self.doc_id, doc_id), np.append(self.known, known)
        order, place = _ranked(item, score, np.where(known, doc_id, np.iinfo("i8").max))
        kept = order[place < self.k]
        self.item, self.score, self.doc_id, self.known = item[kept], score[kept], doc_id[kept], known[kept]
        last = order[place == self.k - 1]
        self.least[item[last]] = score[last]


def search_shard(shard: dict, item: np.ndarray, state: np.ndarray, row: np.ndarray, weight: np.ndarray, best: _Best, ranges: int) -> None:
    """Add the best documents of a shard for the items numbered in ``item``.

    ``state``, ``row`` and ``weight`` list the terms that the shard has: the place in ``item`` of
    the item that asks for the term, the term's row, and what a full impact of it is worth.  ``ranges`` of documents are opened at a time for each item.
    """
    quarters = np.frombuffer(shard["quarters"], "u1")
    size = 4 * (int(_COUNT[quarters].sum()) + 1)
    maxima = np.frombuffer(pa.decompress(shard["maxima"], size, "zstd"), "u4").astype("f8")
    doc_ids, depth = shard["doc_ids"], shard["depth"]
    below = np.cumsum(_COUNT[quarters]) - _COUNT[quarters] + 1  # the first quarter of each cell
    # A state is a range of documents for one item: its level and its number there.  Each term
    # that occurs in the range adds an entry: the state, the cell, the term's row and its weight.
    who, level, column = np.arange(len(item)), np.full(len(item), depth), np.zeros(len(item), "i8")
    cell = np.zeros(len(state), "i8")
    bound = _sums(state, maxima[cell] * weight, len(who))
    while True:
        order, place = _ranked(who, bound, column)
        rank = np.empty_like(place)
        rank[order] = place
        now = (level > 0) & (rank < ranges)
        opened = now[state]
        outer, next_level = np.flatnonzero(now), level[now] - 1
        number = np.cumsum(now) - 1
        inner_state, inner_row, inner_weight, from_cell = number[state[opened]], row[opened], weight[opened], cell[opened]
        held, start = quarters[from_cell], below[from_cell]
        lowest = ((inner_row >> next_level[inner_state]) & 1) * 2
        parts, entries, used = [(who[~now], level[~now], column[~now], bound[~now])], [], int((~now).sum())
        entries.append(((np.cumsum(~now) - 1)[state[~opened]], row[~opened], weight[~opened], cell[~opened]))
        for side in (0, 1):
            there = np.flatnonzero((held >> (lowest + side)) & 1)
            to_cell = start[there] + _COUNT[held[there] & ((1 << (lowest[there] + side)) - 1)]
            reach = _sums(inner_state[there], maxima[to_cell] * inner_weight[there], len(outer))
            parts.append((who[outer], next_level, column[outer] * 2 + side, reach))
            entries.append((inner_state[there] + used, inner_row[there], inner_weight[there], to_cell))
            used += len(outer)
        who, level, column, bound = (np.concatenate(c) for c in zip(*parts))
        state, row, weight, cell = (np.concatenate(c) for c in zip(*entries))
        done = (level == 0) & (bound >= best.least[item[who]])
        if done.any():
            ids = doc_ids.take(pa.array(column[done]))
            best.add(item[who[done]], bound[done], ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False))
        left = (level > 0) & (bound >= best.least[item[who]])
        if not left.any():
            return
        entry = left[state]
        state, row, weight, cell = (np.cumsum(left) - 1)[state[entry]], row[entry], weight[entry], cell[entry]
        who, level, column, bound = who[left], level[left], column[left], bound[left]


def _sums(state: np.ndarray, worth: np.ndarray, states: int) -> np.ndarray:
    """Sum of ``worth`` by state; far below 2**53, so exact in floating point."""
    return np.bincount(state, worth, states).astype("i8")


def _holders(index: Index, terms: list[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``terms`` occurs."""
    wanted = index.shards.sparkSession.sparkContext.broadcast(frozenset(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for names, holders in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(holders, "i4")
                found.update({name: int(counts[i]) for i, name in enumerate(names.split()) if name in wanted.value})
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], names=["term", "n"])

    counts = index.shards.select("terms", "holders").mapInArrow(run, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r["term"]): r["n"] for r in counts.collect()}


def _search_block(index: Index, item_ids: list, items: list[list[bytes]], k: int) -> DataFrame:
    """The best ``k`` documents for some items in each task's shards."""
    held = _holders(index, list(set(itertools.chain.from_iterable(items))))
    worth = {t: math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for t, n in held.items()}
    wanted = [[t for t in dict.fromkeys(terms) if worth.get(t, 0) > 0] for terms in items]
    shared = index.shards.sparkSession.sparkContext.broadcast((item_ids, wanted, worth))  # a block of items, bounded in number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, wanted, worth = shared.value
        best = _Best(len(wanted), k)
        for batch in batches:
            for doc_ids, terms, _, quarters, maxima in zip(*batch.columns):
                names = terms.as_py().split()
                number = {name: i for i, name in enumerate(names) if name in worth}
                shard = {"doc_ids": doc_ids.values, "quarters": quarters.as_py(), "maxima": maxima.as_py(), "depth": _depth(len(names), len(doc_ids))}
                for at in range(0, len(wanted), ITEMS_TOGETHER):
                    entries = [(i, number[t], worth[t]) for i, terms in enumerate(wanted[at : at + ITEMS_TOGETHER]) for t in terms if t in number]
                    if entries:
                        state, row, weight = np.array(entries, "i8").T
                        search_shard(shard, np.arange(at, min(at + ITEMS_TOGETHER, len(wanted))), state, row, weight.astype("f8"), best, RANGES_AT_ONCE)
        ids = pa.array([item_ids[i] for i in best.item.tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([ids, pa.array(best.item), pa.array(best.doc_id, mask=~best.known), pa.array(best.score)], names=["item_id", "item", "doc_id", "score"])

    return index.shards.mapInArrow(run, "item_id long, item long, doc_id long, score long")


def search(index: Index, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for every item.

    A document scores for every term it shares with the item, once each, by the term's rarity and
    its uses relative to the document's length.  Only scores above 0 count; of equal ones the
    smaller id comes first, a null id last.  Items without a term find nothing; repeated item ids
    are answered one by one.  Items are read in blocks and each block is searched in one pass, so
    their number may grow.
    """
    rows = items.select(F.col(id_col).cast("long"), F.col(text_col)).toLocalIterator()
    found = []
    for number in itertools.count():
        block = list(itertools.islice(rows, ITEMS_AT_ONCE))
        if not block and number:
            break
        candidates = stored(_search_block(index, [r[0] for r in block], [plain_text(r[1]).split() for r in block], k), "search-candidates")
        found.append(candidates.withColumn("block", F.lit(number)))
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Many tasks answer for each item: the best of some are taken before those of all.
    some = Window.partitionBy("block", "item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    every = Window.partitionBy("block", "item").orderBy(*order)
    best = everything.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
    return best.withColumn("rank", F.row_number().over(every)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
