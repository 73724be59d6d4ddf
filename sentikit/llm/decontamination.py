"""Finds benchmark passages in documents with an FM-index per shard of the corpus.

A shard's text is a sequence of word ids: the stretches of document words that
occur in the benchmark and are long enough to hold a phrase, with breaks
between them.  Its suffix array gives the Burrows-Wheeler transform, kept as a
wavelet matrix for rank queries.  Backward search runs all phrases at once,
last word first; sampled suffix positions locate the matches, which are merged
to spans of words per document.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sentikit.llm.frames import add_columns

SAMPLE = 8
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order of a sequence of small integers, by prefix doubling."""
    size = len(text)
    rank, step = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while size and rank[order[-1]] < size - 1:
        following = np.zeros(size, np.int64)
        following[: size - step] = rank[step:] + 1
        key = rank * (size + 1) + following
        order = np.argsort(key, kind="stable")
        ranks = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order], step = ranks, 2 * step
        if step >= size:
            break
    return order


class WaveletMatrix:
    """Counts the occurrences of a symbol before a position, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        low = np.zeros_like(position)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            position = np.where(one, zeros + before[position], position - before[position])
            low = np.where(one, zeros + before[low], low - before[low])
        return position - low


class FMIndex:
    """Full-text index of one shard: backward search and located matches."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        text = np.append(text, 0)
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.tree = WaveletMatrix(self.last, max(1, int(n_symbols - 1).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.sampled = suffixes % SAMPLE == 0
        self.positions = np.where(self.sampled, suffixes, 0)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and start positions of all matches; phrases end aligned, with 0 before shorter ones."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            going = symbol > 0
            low = np.where(going, self.first[symbol] + self.tree.rank(symbol, low), low)
            high = np.where(going, self.first[symbol] + self.tree.rank(symbol, high), high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix-array rows: step back to a sampled suffix and count the steps."""
        positions, waiting, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(waiting):
            done = self.sampled[rows]
            positions[waiting[done]] = self.positions[rows[done]] + steps
            waiting, rows = waiting[~done], rows[~done]
            symbol = self.last[rows]
            rows, steps = self.first[symbol] + self.tree.rank(symbol, rows), steps + 1
        return positions


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of some benchmark items as word ids, and the items that hold each."""

    words: dict[bytes, int]
    phrases: np.ndarray
    items: list[list[str]]


def phrases_of(items: Iterable[tuple[str | None, str | None]], window: int) -> Phrases:
    """All runs of ``window`` words of the items; an item with fewer words is one phrase."""
    words: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = {}
    for item_id, text in items:
        ids = [words.setdefault(w, len(words) + 1) for w in words_of(text)]
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            holders.setdefault(tuple(ids[at : at + window]), set()).update([item_id] if item_id is not None else [])
    table = np.zeros((len(holders), window), np.int64)
    for row, phrase in enumerate(holders):
        table[row, window - len(phrase) :] = phrase
    return Phrases(words, table, [sorted(h) for h in holders.values()])


def search_shard(texts: list[str | None], held: Phrases) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """Word counts, merged spans of matched words and matched items of each text."""
    lengths = (held.phrases > 0).sum(axis=1)
    shortest = int(lengths.min(initial=held.phrases.shape[1]))
    n_words, pieces, docs, places = [], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    get = held.words.get
    for doc, text in enumerate(texts):
        words = words_of(text)
        n_words.append(len(words))
        ids = np.array([0, *[get(w, 0) for w in words], 0])
        breaks = np.flatnonzero(ids == 0)
        long = np.diff(breaks) > shortest
        for start, stop in zip(breaks[:-1][long] + 1, breaks[1:][long] + 1):  # with the break behind it
            pieces.append(ids[start:stop])
            docs.append(np.full(stop - start, doc))
            places.append(np.arange(start - 1, stop - 1))
    text, doc_of, place = np.concatenate(pieces), np.concatenate(docs), np.concatenate(places)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    if len(text) > 1 and len(held.phrases):
        phrase, start = FMIndex(text, len(held.words) + 1).search(held.phrases)
        cover = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + lengths[phrase], minlength=len(text) + 1)
        edges = np.diff(np.concatenate([[0], np.cumsum(cover) > 0, [0]]).astype(np.int8))
        for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            spans[doc_of[a]].append((int(place[a]), int(place[b - 1]) + 1))
        for doc, number in np.unique(np.stack([doc_of[start], phrase]), axis=1).T:
            items[doc].update(held.items[number])
    return n_words, spans, [sorted(i) for i in items]


def find_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_words: int = 500_000) -> DataFrame:
    """Add n_words, ``spans`` of words that lie in benchmark phrases, and ``items`` found, to every document.

    ``benchmark`` has item_id and text.  Items without words match nothing;
    items with a null item_id give spans but no entry in ``items``.  Null and
    empty documents have no words.  Phrases are read in blocks of
    ``block_words`` words, and every block is searched in all documents, so what a
    worker holds stays bounded for a benchmark of any size.
    """
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    fields = [T.StructField("n_words", T.LongType()), T.StructField("spans", span), T.StructField("items", T.ArrayType(T.StringType()))]
    arrow = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.list_(pa.string())]

    def search(found: DataFrame, block: list[tuple[str | None, str | None]], first: bool) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(phrases_of(block, window))

        def make():
            def compute(batch: pa.RecordBatch) -> list[pa.Array]:
                n_words, spans, items = search_shard(batch.column("text").to_pylist(), shared.value)
                if not first:
                    earlier = [[(s["start"], s["stop"]) for s in row] for row in batch.column("spans").to_pylist()]
                    spans = [merge(a + b) for a, b in zip(earlier, spans)]
                    items = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), items)]
                rows = [[{"start": a, "stop": b} for a, b in s] for s in spans]
                return [pa.array(c, t) for c, t in zip((n_words, rows, items), arrow)]

            return compute

        return add_columns(found, fields, make, max_bytes=16 << 20)

    found, block, size, first = docs, [], 0, True
    for row in benchmark.select(benchmark["item_id"].cast("string"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "") // 5 + 1
        if size > block_words:
            found, block, size, first = search(found, block, first), [], 0, False
    return search(found, block, first) if block or first else found


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans that overlap or touch."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged
