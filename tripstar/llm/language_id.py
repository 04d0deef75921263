"""Language of texts, also mixed ones, by a linear-chain conditional random field over words.

Every word has features for its affixes, all its three-byte pieces and itself as an entry of the
lexicon; longer runs of letters, as in scripts without spaces, count as several words.  Their weights score each language; learned transitions say how often the language
changes from one word to the next.  The forward-backward algorithm turns both into the
probability of each language for each word, in the light of the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 250  # labelled documents of each language that the weights are learned from, at most
TABLE_BITS = 18
SEQUENCE_WORDS = 48
SEQUENCES = 6000
EPOCHS = 4
TEXT_AT_ONCE = 2**20  # characters tagged together; a longer text is taken in stretches of this size
WORD_BYTES = 15
WINDOW, MARGIN = 256, 64  # words labelled together, and those looked at before and after them
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LATIN = re.compile("[A-Za-z]")


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers (words x features) and the first word of each text, with the end appended."""
    joined = [text.lower().encode() for text in texts]
    data = np.frombuffer(b"\n".join([*joined, b"\0" * 16]), dtype="u1")
    inside = _IN_WORD[data].view("i1")
    edges = np.diff(inside, prepend=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    stretches = -((starts - ends) // WORD_BYTES)
    inner = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    starts = np.repeat(starts, stretches) + inner * WORD_BYTES
    ends = np.minimum(np.repeat(ends, stretches), starts + WORD_BYTES)
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in joined)]))
    size = (ends - starts).astype("u8")

    head, tail = np.zeros(len(starts), "u8"), np.zeros(len(starts), "u8")
    for k in range(8):
        there = size > k
        head |= np.where(there, data[starts + k], 0).astype("u8") << np.uint64(8 * k)
        tail |= np.where(there, data[ends - 1 - k], 0).astype("u8") << np.uint64(8 * k)
    two, three = np.uint64(0xFFFF), np.uint64(0xFFFFFF)
    pieces = [(part >> np.uint64(8 * k)) & three for part, last in ((head, 6), (tail, 5)) for k in range(1, last)]
    columns = [head & two, head & three, tail & two, tail & three, *pieces, head ^ (tail * _MIX) ^ size]
    numbered = [((c + np.uint64(i << 56)) * _MIX) >> np.uint64(64 - TABLE_BITS) for i, c in enumerate(columns)]
    return np.stack(numbered, axis=1).astype("i4"), first


def posteriors(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Probability of each label for each word, for many texts in step.

    ``scores`` are positive label scores of all words, ``first`` the first word of each text with
    the end appended, ``change`` the label-to-label factors.
    """
    order = np.argsort(first[:-1] - first[1:], kind="stable")  # longest first
    begin, size = first[:-1][order], np.diff(first)[order]
    steps = int(size.max(initial=0))
    active = np.searchsorted(-size, -np.arange(steps), side="left")  # texts longer than each step
    forward, backward = np.empty_like(scores), np.empty_like(scores)
    for t in range(steps):
        at = begin[: active[t]] + t
        now = scores[at] if t == 0 else scores[at] * (forward[at - 1] @ change)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    backward[begin[size > 0] + size[size > 0] - 1] = 1
    for t in range(steps - 1, 0, -1):
        at = begin[: active[t]] + t
        now = (scores[at] * backward[at]) @ change.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


def windowed_posteriors(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """As ``posteriors``, but long texts are taken in windows that overlap.

    What lies beyond the margin has no measurable say in a label, and one long text takes no
    more steps than many short ones.
    """
    size = np.diff(first)
    windows = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), windows)
    begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * WINDOW
    end = np.minimum(begin + WINDOW, first[text + 1])
    left, right = np.maximum(begin - MARGIN, first[text]), np.minimum(end + MARGIN, first[text + 1])
    starts = np.append(0, np.cumsum(right - left))
    word = np.arange(starts[-1]) + np.repeat(left - starts[:-1], right - left)
    own = (word >= np.repeat(begin, right - left)) & (word < np.repeat(end, right - left))
    return posteriors(scores[word], starts, change)[own]


@dataclass
class Tagger:
    """Learned weights; labels are in the order of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray

    def _scores(self, features: np.ndarray) -> np.ndarray:
        raw = np.zeros((len(features), len(self.languages)), "f4")
        for column in features.T:
            raw += self.weights[column]
        return np.exp(raw - raw.max(axis=1, keepdims=True)) + np.float32(1e-9)

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (words x languages) and the first word of each text, with the end appended."""
        features, first = word_features(texts)
        return windowed_posteriors(self._scores(features), first, np.exp(self.change).astype("f4")), first


def train(texts: list[str], languages: list[str], seed: int = 7) -> Tagger:
    """Learn from whole texts of one language each, by gradient ascent on the likelihood.

    Training sequences are cut from the texts and half of them join two languages, so that the
    transitions come to know text that changes language midway.
    """
    names = sorted(set(languages))
    features, first = word_features(texts)
    label = np.repeat([names.index(x) for x in languages], np.diff(first)).astype("i4")
    tagger = Tagger(names, np.zeros((2**TABLE_BITS, len(names)), "f4"), np.zeros((len(names), len(names))))
    usable = np.flatnonzero(np.diff(first) > 0)
    if len(names) < 2 or not len(usable):
        return tagger
    rng, half = np.random.default_rng(seed), SEQUENCE_WORDS // 2
    squares = np.full_like(tagger.weights, 1e-4)
    ends = np.arange(0, 201) * SEQUENCE_WORDS
    for _ in range(EPOCHS * SEQUENCES // 200):
        chosen = rng.choice(usable, (200, 2))
        chosen[::2, 1] = chosen[::2, 0]
        size = first[chosen + 1] - first[chosen]
        begin = (rng.random((200, 2)) * np.maximum(size - half + 1, 1)).astype("i8")
        # A text too short for its half of a sequence is repeated.
        words = (first[chosen][:, :, None] + (begin[:, :, None] + np.arange(half)) % size[:, :, None]).reshape(-1)
        truth, rows = np.eye(len(names), dtype="f4")[label[words]], features[words]
        scores, change = tagger._scores(rows), np.exp(tagger.change).astype("f4")
        found = posteriors(scores, ends, change)
        gradient = np.zeros_like(tagger.weights)
        for column in rows.T:
            for k in range(len(names)):
                gradient[:, k] += np.bincount(column, (truth - found)[:, k], len(gradient)).astype("f4")
        squares += gradient**2
        tagger.weights += 0.3 * gradient / np.sqrt(squares)
        # Expected transitions from the marginals of neighbours, corrected by the transition itself.
        inner = np.arange(len(words)) % SEQUENCE_WORDS > 0
        now, before = np.flatnonzero(inner), np.flatnonzero(inner) - 1
        joint = found[before][:, :, None] * change * found[now][:, None, :]
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        tagger.change += 0.5 * (truth[before].T @ truth[now] - joint.sum(axis=0)) / len(now)
    return tagger


def train_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = SAMPLE_ROWS) -> Tagger:
    """Train on a sample of at most ``rows`` labelled documents of each language, chosen by a hash of the id.

    The languages are counted first, so only about twice the sample is ever sent to the driver.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(10**9)).alias("place")
    usable = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), place)
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    near = [(F.col("lang") == lang) & (F.col("place") <= 2 * 10**9 * rows // n) for lang, n in counts.items()]
    if not near:
        return train([], [])
    found = usable.filter(reduce(Column.__or__, near)).limit(4 * rows * len(counts)).collect()
    sample, taken = [], Counter()
    for row in sorted(found, key=lambda r: (r["place"], r["lang"], r["text"])):
        taken[row["lang"]] += 1
        if taken[row["lang"]] <= rows:
            sample.append(row)
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def _groups(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Stretches of texts with the number of their text, about ``TEXT_AT_ONCE`` characters at a time."""
    rows, group, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), TEXT_AT_ONCE):
            rows.append(i), group.append(text[at : at + TEXT_AT_ONCE])
            size += len(group[-1])
            if size >= TEXT_AT_ONCE:
                yield rows, group
                rows, group, size = [], [], 0
    yield rows, group


def identify(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang``, ``score`` and ``words_by_lang`` of every text.

    ``lang`` is the language with the highest mean probability over all words and ``score`` that
    mean; ties go to the first name.  ``words_by_lang`` counts the words labelled with each of the
    tagger's languages.  Null and empty texts and those without a letter are ``und`` with score 0,
    as are all texts for a tagger without languages.  Rows are treated one by one; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # a fixed-size table of weights
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [text.as_py() or "" for text in batch.column(1)]
            found = [text if _LATIN.search(text) or any(map(str.isalpha, text)) else "" for text in found]
            total, counts = np.zeros((len(found), len(model.languages))), np.zeros((len(found), len(model.languages)), "i8")
            for rows, group in _groups(found) if model.languages else ():
                chance, first = model.label(group)
                row = np.repeat(np.array(rows, "i8"), np.diff(first))
                for k in range(len(model.languages)):
                    total[:, k] += np.bincount(row, chance[:, k], len(found))
                    counts[:, k] += np.bincount(row[chance.argmax(axis=1) == k], minlength=len(found))
            words = counts.sum(axis=1)
            best = [int(total[i].argmax()) if words[i] else None for i in range(len(found))]
            columns = [
                pa.array([UNKNOWN if k is None else model.languages[k] for k in best], pa.string()),
                pa.array([0.0 if k is None else min(1.0, total[i, k] / words[i]) for i, k in enumerate(best)], pa.float64()),
                pa.array([[] if k is None else counts[i].tolist() for i, k in enumerate(best)], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "lang", "score", "words_by_lang"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang string, score double, words_by_lang array<long>")
