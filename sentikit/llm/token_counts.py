"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece found in a word; a
Viterbi pass over the end positions carries the best score and the number of
pieces on that best path.  Words repeat, so each task segments a word once and
then looks its count up.

Rules that decide ties and gaps, as unigram tokenizers apply them: among paths
of equal score to a position the one whose last piece starts earliest wins; a
character that is no piece costs ten less than the lowest score; neighbouring
unknown characters count as one piece.
"""

from __future__ import annotations

import math
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sentikit.llm.frames import add_columns, split_words

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def zipf_vocabulary(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log-probabilities that follow their rank (Zipf's law)."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, start=2)}


class PieceCounter:
    """Counts the pieces of texts; remembers the words of the texts it has seen, up to ``max_words`` between batches."""

    def __init__(self, vocabulary: dict[str, float], max_words: int = 500_000):
        pieces = list(vocabulary)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, piece in enumerate(pieces):
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.scores = np.array([vocabulary[p] for p in pieces], dtype=float)
        self.single = np.array(sorted(ord(p) for p in pieces if len(p) == 1), dtype=np.uint32)
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.max_words = max_words
        self.known: dict[str, int] = {}

    def words(self, words: list[str]) -> list[int]:
        """Pieces on the best path through each word (with its start mark).

        All words advance together, end position by end position; every group
        of steps has one end position within its word and one piece length.
        """
        joined = "\n".join(words) + "\n"
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.flatnonzero(chars == 10)
        starts = np.concatenate([[0], breaks[:-1] + 1])
        place = np.arange(len(chars)) - np.repeat(starts, breaks + 1 - starts) + 1  # from 1 within its word

        found = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int64).reshape(-1, 2)
        gaps = np.flatnonzero((chars != 10) & ~np.isin(chars, self.single))
        last = np.concatenate([found[:, 0], gaps])
        length = np.concatenate([self.lengths[found[:, 1]], np.zeros(len(gaps), np.int64)])  # 0: an unknown character
        score = np.concatenate([self.scores[found[:, 1]], np.full(len(gaps), self.unknown)])
        longest = int(length.max(initial=0)) + 1
        key = place[last] * longest + (longest - 1 - length)  # by end position, earliest start first
        order = np.argsort(key, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(key[order])) + 1)

        # A word's boundary before its first character is the line break that ends the word before it.
        best = np.full(len(chars) + 1, -np.inf)
        count = np.zeros(len(chars) + 1, np.int64)
        in_gap = np.zeros(len(chars) + 1, dtype=bool)
        best[starts] = 0.0
        for group in groups:
            end = last[group] + 1
            gap = length[group[0]] == 0
            start = end - max(length[group[0]], 1)
            total = best[start] + score[group]
            better = total > best[end]
            end, start = end[better], start[better]
            best[end] = total[better]
            count[end] = count[start] + (~in_gap[start] if gap else 1)
            in_gap[end] = gap
        return count[breaks].tolist()

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Words and pieces of each text."""
        if len(self.known) > self.max_words:
            self.known.clear()
        words = [split_words(t or "") for t in texts]
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            self.known.update(zip(some, self.words([WORD_START + w for w in some])))
        return [len(w) for w in words], [sum(map(self.known.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to every document.

    Null and empty texts have no words and no tokens.  The vocabulary travels
    to the workers as one broadcast; its size is that of a tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        counter = PieceCounter(shared.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            return [pa.array(c, pa.int64()) for c in counter.count(batch.column(text).to_pylist())]

        return compute

    return add_columns(docs, [T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())], make)
