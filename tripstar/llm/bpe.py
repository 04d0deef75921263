"""Byte-pair encoding and decoding of texts as streams.

A merge can only be undone by context to its right, and only as far as a chain of ever earlier
merges reaches.  The longest such chain in the merge list is its sufficient lookahead: a token
that ends further than that before the end of what has been read is final.  The encoder emits
such tokens and forgets them, so it holds a bounded piece of even the longest word.
"""

from __future__ import annotations

import codecs
import json
import struct
from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 200
CACHED_PIECES = 300_000
DECODED_AT_ONCE = 65_536
CACHED_LENGTH = 64


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """How many symbols to the right can decide whether a merge takes place.

    ``merges`` are (left, right, result) in order of rank.  A merge waits for its right part, which
    an earlier merge may take away, or a part of it at its right end; that one may be forestalled
    by a still earlier merge, and so on.
    """
    right_of = {}
    reach: dict[int, int] = {}  # by left part: the furthest look of the merges so far
    furthest = 0
    for left, right, result in merges:
        part, beyond = right, 0
        while part is not None:
            beyond = max(beyond, reach.get(part, 0))
            part = right_of.get(part)
        look = lengths[right] + beyond
        reach[left] = max(reach.get(left, 0), look)
        right_of.setdefault(result, right)
        furthest = max(furthest, look)
    return furthest


class Codec(dict):
    """Encoder and decoder of a tokenizer file with byte symbols, word-end marks and special tokens.

    As a dictionary it holds the ids of pieces met before, up to a fixed number.
    """

    def __init__(self, spec: str):
        super().__init__()
        data = json.loads(spec)
        model = data["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        splits = data["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.first = [self.vocab[c] for c in byte_symbols()]
        self.last = [self.vocab[c + self.suffix] for c in byte_symbols()]
        self.lengths = {i: len(t.removesuffix(self.suffix)) for t, i in self.vocab.items()}
        ranked = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in ranked]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
        self.results = [ab for _, _, ab in merges]
        self.lookahead = sufficient_lookahead(merges, self.lengths)
        self.surface = {i: t.encode() for t, i in [*self.vocab.items(), *self.special.items()]}

    def _merged(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges, the earliest in the list first and from left to right."""
        rank_of, none = self.ranks.get, len(self.results)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < none:
            i = ranks.index(rank)
            ids[i] = self.results[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), none)
        return ids

    def encode_word(self, word: str) -> Iterator[int]:
        """Ids of one word, each as soon as nothing still to be read can change it."""
        data = word.encode()
        window = 2 * self.lookahead + 64
        held: list[int] = []
        for start in range(0, len(data), window):
            part = data[start : start + window]
            if start + window >= len(data):
                held += [self.first[b] for b in part[:-1]]
                yield from self._merged([*held, self.last[part[-1]]])
                return
            held += [self.first[b] for b in part]
            size = 0
            for token in self._merged(held[:]):
                if size + self.lengths[token] > len(held) - self.lookahead:
                    break
                size += self.lengths[token]
                yield token
            held = held[size:]

    def __missing__(self, piece: str) -> bytes:
        """Ids of a piece between blanks, as little-endian 32-bit integers; kept if it is short."""
        # Lower case letter by letter: a final sigma has no form of its own here.
        words = self.words.findall(normalize("NFC", piece).replace("Σ", "σ").lower())
        ids = [i for word in words for i in self.encode_word(word)]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian 32-bit integers."""
        out = []
        for part in self.specials.split(text):
            if part in self.special:
                out.append(struct.pack("<I", self.special[part]))
            else:
                out += [self[piece] for piece in part.replace("\n", " ").split(" ") if piece]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of ids, read in steps: bytes wait until their character is complete."""
        reader, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        surface = self.surface.__getitem__
        for start in range(0, len(ids), 4 * DECODED_AT_ONCE):
            tokens = struct.unpack(f"<{len(part) // 4}I", part) if (part := ids[start : start + 4 * DECODED_AT_ONCE]) else ()
            out.append(reader.decode((b" " if start else b"") + b" ".join(map(surface, tokens))))
        return "".join(out) + reader.decode(b"", final=True)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every text.

    ``tokenizer`` is the path of the tokenizer file on the machine that starts the job.  ``ids``
    are packed as little-endian unsigned 32-bit integers, the usual form of token files;
    ``decoded`` is the text the tokenizer makes of them.  Null and empty texts have no ids.  Rows
    are treated one by one, so repeated rows and ids are repeated; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()  # a tokenizer file is a few megabytes at most, whatever the corpus
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [codec.encode(text.as_py() or "") for text in part.column(1)]
                decoded = pa.array(map(codec.decode, ids), pa.string(), size=len(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), decoded], names=["doc_id", "ids", "decoded"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
