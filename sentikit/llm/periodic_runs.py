"""Finds stretches in which a text repeats itself over and over, and collapses them.

A run is a longest stretch of words that repeats with some period at least
twice.  The words of many texts are sorted as one enhanced suffix array: the
order of suffixes, each suffix's place in it, and the common prefixes of
neighbours, whose intervals of depth d hold all suffixes that share d words.
Where suffixes i and i + d part at depth d, the d words at i stand twice in a
row and the repetition ends there.  Only the smaller side of each parting is
asked for its partners at i + d and i - d, so the work stays near the length of
the text times its logarithm, and no tree is built.  Each such square is then
turned word by word to the left as far as it stays one, which gives its run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sentikit.llm.frames import add_columns

BLOCK = 1 << 20  # entries that are compared at once


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and each suffix's place, by prefix doubling over those still tied.

    The last word must occur nowhere else.
    """
    order = np.argsort(words, kind="stable")
    place, keys, tied, width = np.zeros(len(words), np.int64), words[order], np.arange(len(words)), 1
    while len(tied):
        new = np.append(True, keys[1:] != keys[:-1])
        first = np.flatnonzero(new)
        place[order[tied]] = np.repeat(tied[first], np.diff(np.append(first, len(tied))))
        tied = tied[~(new & np.append(new[1:], True))]
        suffixes = order[tied]
        keys = place[suffixes] * len(words) + place[np.minimum(suffixes + width, len(words) - 1)]
        by_key = np.argsort(keys, kind="stable")
        order[tied], keys, width = suffixes[by_key], keys[by_key], 2 * width
    return order, place


def shared_length(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal, going forwards (step 1) or backwards (-1)."""
    length, going, width = np.zeros(len(a), np.int64), np.arange(len(a)), 1
    while len(going):
        equal, reach = np.zeros(len(going), np.int64), step * np.arange(width)
        for at in range(0, len(going), max(1, BLOCK // width)):
            some = going[at : at + max(1, BLOCK // width)]
            left, right = ((x[some] + step * length[some])[:, None] + reach for x in (a, b))
            other = words.take(left, mode="clip") != words.take(right, mode="clip")
            equal[at : at + len(some)] = np.where(other.any(1), other.argmax(1), width)
        length[going] += equal
        going, width = going[equal == width], min(2 * width, BLOCK)
    return length


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in order.

    Where the words before both are equal too, the value is one less than that
    of the suffix one word earlier; only the others are compared.
    """
    if len(words) < 2:
        return np.zeros(len(words), np.int64)
    before = np.empty_like(order)
    before[order[1:]], before[order[0]] = order[:-1], len(words) - 1
    start = np.arange(len(words))
    compared = np.flatnonzero((words[start - 1] != words[before - 1]) | (start == 0) | (before == 0))
    source = compared[np.searchsorted(compared, start, side="right") - 1]
    length = np.zeros(len(words), np.int64)
    length[compared] = shared_length(words, compared, before[compared], 1)
    length[order[0]] = 0
    return np.maximum(length[source] - (start - source), 0)[order]


def last_smaller(values: np.ndarray, or_equal: bool = False) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1.

    Minima of pairs, of pairs of pairs and so on let a search skip what is too large.
    """
    smaller = np.less_equal if or_equal else np.less
    levels = [values]
    while len(levels[-1]) > 1:
        held = levels[-1]
        held = np.append(held, np.iinfo(held.dtype).max) if len(held) % 2 else held
        levels.append(np.minimum(held[::2], held[1::2]))
    found, open_, node = np.full(len(values), -1), np.arange(len(values)), np.arange(len(values))
    for height, held in enumerate(levels):
        hit = (node % 2 == 1) & smaller(held[node - 1], values[open_])
        some, at = open_[hit], node[hit] - 1
        for lower in reversed(levels[:height]):
            right = np.minimum(2 * at + 1, len(lower) - 1)
            at = np.where(smaller(lower[right], values[some]), right, 2 * at)
        found[some] = at
        open_, node = open_[~hit], node[~hit] // 2
    return found


def ending_squares(order: np.ndarray, place: np.ndarray, depth: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs (start, period) where a square stands that is none if it is moved one word on.

    ``depth`` has what each suffix in order shares with the one before.
    """
    cuts = np.flatnonzero(depth)
    if not len(cuts):
        return
    low = last_smaller(depth)[cuts]
    high = len(depth) - 1 - last_smaller(depth[::-1], or_equal=True)[::-1][cuts]
    depth = depth[cuts]
    left_is_small = cuts - low < high - cuts
    begin, size = np.where(left_is_small, low, cuts), np.minimum(cuts - low, high - cuts)
    other, other_end = np.where(left_is_small, cuts, low), np.where(left_is_small, high, cuts)
    total = np.cumsum(size)
    edges = np.searchsorted(total, np.arange(0, total[-1], BLOCK))
    for a, b in zip(edges, [*edges[1:], len(cuts)]):
        cut = np.repeat(np.arange(a, b), size[a:b])
        suffix = order[begin[cut] + np.arange(len(cut)) - (total[cut] - size[cut] - (total[a] - size[a]))]
        for start, partner in ((suffix, suffix + depth[cut]), (suffix - depth[cut], suffix - depth[cut])):
            at = place.take(partner, mode="clip")
            hit = (partner >= 0) & (other[cut] <= at) & (at < other_end[cut])
            yield np.stack([start[hit], depth[cut][hit]])


def find_runs(words: np.ndarray, order: np.ndarray, place: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Rows (start, stop, period) of all runs, by start, then period."""
    start, period = np.concatenate([np.zeros((2, 0), np.int64), *ending_squares(order, place, depth)], axis=1)
    stop, found = start + 2 * period, []
    by_stop = np.lexsort((period, stop))
    start, stop, period = start[by_stop], stop[by_stop], period[by_stop]
    while len(stop):  # the shortest period at each end; multiples of it within its run are no periods of their own
        new = np.append(True, stop[1:] != stop[:-1])
        first = np.flatnonzero(new)
        run_start = start[first] - shared_length(words, start[first] - 1, start[first] + period[first] - 1, -1)
        found.append(np.stack([run_start, stop[first], period[first]], axis=1))
        of = np.cumsum(new) - 1
        rest = ~new & ((period % period[first][of] != 0) | (start < run_start[of]))
        start, stop, period = start[rest], stop[rest], period[rest]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(sizes: np.ndarray, words: np.ndarray, min_length: int) -> np.ndarray:
    """Runs (start, stop, period) of at least ``min_length`` words in texts laid end to end.

    ``words`` has a number for each word and ``sizes`` the words of each text.
    No run reaches into the next text.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    # A word of its own ends each text, and one stands before the first.
    moved = np.arange(len(words)) + text + 1
    numbers = np.empty(len(words) + len(sizes) + 1, np.int64)
    n_words = int(words.max(initial=-1)) + 1
    numbers[moved] = text * n_words + words
    ends = np.cumsum(np.append(0, sizes + 1))
    numbers[ends] = len(sizes) * n_words + np.arange(len(ends))
    order, place = sort_suffixes(numbers)
    depth = common_prefixes(numbers, order)
    # A run shares half its length or more with itself one period on, so texts without such a repeat hold none.
    of_suffix = np.searchsorted(ends, order, side="left")
    longest = np.zeros(len(ends) + 1, np.int64)
    np.maximum.at(longest, of_suffix[depth * 2 >= min_length], min_length)
    runs = find_runs(numbers, order, place, np.where(longest[of_suffix] > 0, depth, 0))
    runs = runs[runs[:, 1] - runs[:, 0] >= min_length]
    shift = np.searchsorted(ends, runs[:, 0], side="left")
    return runs - np.stack([shift, shift, np.zeros_like(shift)], axis=1)


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add ``n_words``, the ``runs`` of each text and the text with every run ``collapsed`` to one period.

    Words are what ASCII white space parts.  A run repeats at least twice and
    has ``min_length`` words or more; ``runs`` holds its start (from 0), length
    and smallest period, by start, then period.  A word goes if it lies in some
    run behind that run's first period; single spaces join the others.  Null and
    empty texts have no words and collapse to an empty text.  Columns of the
    same names are replaced.  A task holds some 200 bytes per word of its
    longest text.
    """

    def collapsed(batch: pa.RecordBatch) -> list[pa.Array]:
        pieces = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
        real = pc.greater(pc.binary_length(pieces.flatten()), 0)
        words = pieces.flatten().filter(real)
        held = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
        ends = held[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
        numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        runs = runs_of_texts(np.diff(ends), numbers, min_length)
        change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 1], minlength=len(words) + 1)
        kept = np.cumsum(change)[: len(words)] == 0
        kept_ends = np.append(0, np.cumsum(kept))[ends].astype(np.int32)
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends), words.filter(pa.array(kept))), " ")
        of_text = np.searchsorted(ends, runs[:, 0], side="right") - 1
        fields = [runs[:, 0] - ends[of_text], runs[:, 1] - runs[:, 0], runs[:, 2]]
        items = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        run_ends = np.searchsorted(of_text, np.arange(len(ends))).astype(np.int32)
        return [pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(run_ends), items), text.cast(pa.string())]

    run = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())]
    return add_columns(docs, fields, lambda: collapsed)
