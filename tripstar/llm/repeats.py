"""Long passages that occur more than once in a corpus, found from coarse to fine.

A passage of a fixed number of units (bytes or words) is a window.  Windows are compared without
listing them all.  Neighbouring windows that share their smallest gram, the anchor, form a
stretch; equal windows have equal anchors at equal places, so only stretches with one anchor can
hold equal windows.  Where such stretches are equal as a whole, all their windows repeat.  Only
where they differ are they cut into finer stretches, whose windows share a common core, and
compared again, down to single windows.  Every comparison is a grouping by hash that Spark
aggregates before it shuffles, so a passage in a third of all documents loads no task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import numbered, stored

PIECE = 2**18  # units looked at together; longer texts are taken in overlapping pieces
POSITION_BITS = 20
PLACE = "base long, anchor int, start int, n int"
STRETCH = f"{PLACE}, key long, whole long"


@dataclass
class Units:
    """A text as bytes, with the place where each unit starts and the end appended."""

    data: bytes
    starts: np.ndarray

    @classmethod
    def of_bytes(cls, data: bytes) -> Units:
        return cls(data, np.arange(len(data) + 1))

    @classmethod
    def of_words(cls, data: bytes) -> Units:
        words = data.split()
        return cls(b" ".join([*words, b""]), np.cumsum([0, *(len(w) + 1 for w in words)]))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        view, digest = memoryview(self.data), xxhash.xxh3_64_intdigest
        spans = zip(self.starts[begin].tolist(), self.starts[end].tolist())
        return np.fromiter((digest(view[a:b]) for a, b in spans), "u8", len(begin))

    def grams(self, size: int) -> np.ndarray:
        """A hash of the ``size`` units from each position on."""
        if len(self.data) == len(self) and size == 16:
            words = np.ndarray(len(self) - 7, "<u8", self.data, strides=(1,))
            mixed = (words[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
            return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
        at = np.arange(len(self) - size + 1)
        return self.hashes(at, at + size)


@dataclass
class Windows:
    """What counts as a repeated passage: ``size`` units; ``gram`` units make an anchor."""

    units: Callable[[bytes], Units]
    size: int
    gram: int
    steps: tuple[int, ...]  # widths of the finer stretches, down to 1

    def stretches(self, text: bytes) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Per piece of a text, its first unit and the columns anchor, start, n, key and whole."""
        units = self.units(text)
        for base in range(0, max(len(units) - self.size + 1, 0), PIECE):
            last = min(base + PIECE + self.size - 1, len(units))
            part = Units(units.data, units.starts[base : last + 1]) if base or last < len(units) else units
            if part is not units and len(units.data) == len(units):
                part = self.units(units.data[base:last])
            grams = part.grams(self.gram)
            # Of equal grams the last one counts: its place stands, reversed, in the lowest bits.
            low = np.uint64(2**POSITION_BITS - 1)
            least = (grams & ~low) | (low - np.arange(len(grams), dtype="u8"))
            width, reach = 1, self.size - self.gram + 1
            while width * 2 <= reach:
                least, width = np.minimum(least[:-width], least[width:]), width * 2
            if width < reach:
                least = np.minimum(least[: width - reach], least[reach - width :])
            start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
            n = np.diff(start, append=len(least))
            anchor = (low - (least[start] & low)).astype("i8")
            yield base, [anchor, start, n, least[start] >> np.uint64(POSITION_BITS), part.hashes(start, start + n + self.size - 1)]

    def finer(self, pieces: list[bytes], anchor: np.ndarray, start: np.ndarray, n: np.ndarray, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Stretches, given their texts, cut by distance to the anchor: the row of each, and the columns as above."""
        units = self.units(b"".join(pieces))
        size = n + self.size - 1
        row = np.repeat(np.arange(len(n)), n)
        window = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        far = ((anchor - start)[row] - window) // width
        first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(far, prepend=-1) != 0))
        count, row, far, window = np.diff(first, append=len(row)), row[first], far[first], window[first]
        place = (np.cumsum(size) - size)[row]
        # The core is what all windows at this distance share, whether or not all are in the stretch.
        core = place + (anchor - start)[row] - far * width
        key = units.hashes(core, core - width + 1 + self.size) + far.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
        whole = units.hashes(place + window, place + window + count + self.size - 1)
        return row, [anchor[row], start[row] + window, count, key, whole]


def _batch(texts: pa.RecordBatch, rows: np.ndarray, bases: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Stretches, each with the columns of ``texts`` at its place in ``rows``."""
    kinds = ["i8", "i4", "i4", "i4", "u8", "u8"]
    arrays = [np.asarray(c).astype(k) for c, k in zip([bases, *columns], kinds)]
    arrays = [pa.array(a.view("i8") if a.dtype == "u8" else a) for a in arrays]
    return pa.RecordBatch.from_arrays([*texts.take(pa.array(rows)).columns, *arrays], names=[*texts.schema.names, "base", "anchor", "start", "n", "key", "whole"])


def repeated(texts: DataFrame, windows: Windows, earlier: bool) -> DataFrame:
    """Ranges of repeated windows: ``row``, ``start`` and ``n``, the number of windows.

    ``texts`` has ``row``, ``doc_id`` (both long) and ``text``.  With ``earlier`` a window counts as
    repeated if it also starts in a document with a smaller id, otherwise if it also starts
    anywhere else.
    """
    ids = ["row", "doc_id"] if earlier else ["row"]
    id_types = "".join(f"{c} long, " for c in ids)

    def coarse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, rows, bases, columns = batch.slice(at, 200), [], [], []
                for row, text in enumerate(part.column("text")):
                    for base, found in windows.stretches((text.as_py() or "").encode()):
                        rows.append(row), bases.append(base), columns.append(found)
                if columns:
                    sizes = [len(c[0]) for c in columns]
                    yield _batch(part.select(ids), np.repeat(rows, sizes), np.repeat(bases, sizes), [np.concatenate(c) for c in zip(*columns)])

    found, left = _compared(stored(texts.mapInArrow(coarse, id_types + STRETCH), "stretches"), earlier)
    wanted = left.groupBy("row").agg(F.collect_list(F.struct("base", "anchor", "start", "n")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (text, ranges) in enumerate(zip(batch.column("text"), batch.column("wanted"))):
                units, ranges = windows.units((text.as_py() or "").encode()), ranges.as_py()
                ends = [(units.starts[r["base"] + r["start"]], units.starts[r["base"] + r["start"] + r["n"] + windows.size - 1]) for r in ranges]
                places = {k: pa.array([r[k] for r in ranges], pa.int64() if k == "base" else pa.int32()) for k in ("base", "anchor", "start", "n")}
                owner = {c: batch.column(c).take(pa.array([at] * len(ranges), pa.int64())) for c in ids}
                yield pa.RecordBatch.from_pydict({**owner, **places, "piece": pa.array([units.data[a:b] for a, b in ends], pa.binary())})

    pieces = stored(texts.join(wanted, "row").mapInArrow(cut, f"{id_types}{PLACE}, piece binary"), "unlike-stretches")
    every = [found]
    for width in windows.steps:

        def fine(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 2000):
                    part = batch.slice(at, 2000)
                    bases, anchor, start, n = (part.column(c).to_numpy().astype("i8") for c in ("base", "anchor", "start", "n"))
                    row, columns = windows.finer(part.column("piece").to_pylist(), anchor, start, n, width)
                    yield _batch(part.select(ids), row, bases[row], columns)

        found, left = _compared(stored(pieces.mapInArrow(fine, id_types + STRETCH), "finer-stretches"), earlier)
        every.append(found)
        if width > 1:
            pieces = _narrowed(pieces, left, windows)
    return reduce(DataFrame.unionByName, every)


def _narrowed(pieces: DataFrame, left: DataFrame, windows: Windows) -> DataFrame:
    """The texts of the finer stretches ``left``, cut from the pieces that hold them."""
    inner = left.select("row", "base", "anchor", F.col("start").alias("from"), F.col("n").alias("count"))
    both = pieces.join(inner, ["row", "base", "anchor"]).filter("from >= start and from < start + n")
    names = pieces.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for piece, start, begin, count in zip(*(batch.column(c).to_pylist() for c in ("piece", "start", "from", "count"))):
                units = windows.units(piece)
                texts.append(units.data[units.starts[begin - start] : units.starts[begin - start + count + windows.size - 1]])
            new = {"start": batch.column("from"), "n": batch.column("count"), "piece": pa.array(texts, pa.binary())}
            yield pa.RecordBatch.from_pydict({c: new[c] if c in new else batch.column(c) for c in names})

    return stored(both.mapInArrow(cut, pieces.schema), "unlike-stretches")


def _compared(rows: DataFrame, earlier: bool) -> tuple[DataFrame, DataFrame]:
    """Stretches whose windows all repeat, and those that must be looked at more closely.

    Of equal stretches only those of the first document are looked at again, on behalf of all.
    """
    order = "doc_id" if earlier else "row"
    uses = rows.groupBy("key").agg(F.count("*").alias("uses"), (F.min("whole") != F.max("whole")).alias("unlike"))
    shared = stored(rows.join(stored(uses.filter("uses > 1").drop("uses"), "shared-keys"), "key"), "shared-stretches")
    texts = stored(shared.groupBy("key", "whole").agg(F.min(order).alias("first"), F.count("*").alias("copies")), "stretch-texts")
    again = F.col(order) > F.col("first") if earlier else F.col("copies") > 1
    closer = (F.col(order) == F.col("first")) & F.col("unlike")
    judged = shared.join(texts, ["key", "whole"]).withColumns({"again": again, "closer": closer}).filter("again or closer")
    out = stored(judged.drop("key", "whole", "unlike", "first", "copies"), "judged-stretches")
    return out.filter("again").select("row", (F.col("base") + F.col("start")).alias("start"), "n"), out.filter("closer").drop("again", "closer")


def without_repeats(docs: DataFrame, windows: Windows, earlier: bool, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``kept`` (binary: what no repeated window covers), ``n_units``, ``n_removed``, ``n_spans``.

    With ``earlier``, rows with a null id come after all others.
    """
    texts = numbered(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    ordered = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)))
    ranges = repeated(ordered, windows, earlier).groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part, out = batch.slice(at, 200), []
                for text, starts, ns in zip(part.column("text"), part.column("starts"), part.column("ns")):
                    units = windows.units((text.as_py() or "").encode())
                    covered = np.zeros(len(units) + 2, "i8")
                    if starts.is_valid:
                        begin = starts.values.to_numpy()
                        np.add.at(covered, begin + 1, 1)
                        np.add.at(covered, begin + ns.values.to_numpy() + windows.size, -1)
                    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0))
                    begin, end = edges[::2], edges[1::2]
                    bounds = units.starts[np.concatenate([[0], np.stack([begin, end], 1).reshape(-1), [len(units)]]).astype("i8")]
                    kept = b"".join(units.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                    out.append((kept, len(units), int((end - begin).sum()), len(begin)))
                columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", "kept", "n_units", "n_removed", "n_spans"])

    return texts.join(ranges, "row", "left").mapInArrow(drop, "doc_id long, kept binary, n_units long, n_removed long, n_spans long")
