"""Scores texts by prediction by partial matching, learned from a training part of the corpus.

The model is a trie of byte contexts, held as one table per depth: how often
each byte followed each context of up to ``order`` bytes.  A byte is predicted
from the longest known context.  If it never followed that context, the model
pays for an escape, estimated from how many different bytes followed, and turns
to the context without its first byte, leaving out the bytes that it already
ruled out.

A text's score is a sum over its strings of ``order`` bytes and one more, and
such strings repeat.  Texts therefore travel in packed slices; each slice asks
for its distinct strings once, all answers are worked out by joins with the
trie's tables, and every slice adds up its own.  The same way brings each
slice the corpus counts of its words, for a baseline that scores single words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentikit.llm.frames import release_memory, saved, share_code, slices

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SLICES = "slice long, doc_ids array<long>, learned array<boolean>, sizes array<long>, data binary"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
END = b"\n"  # ends a text; within one, all white space is turned into single spaces
PIECE = 1 << 19
ANSWERS = 1 << 21


class Slice:
    """Texts that stand one after the other, parted by as many end bytes as a context is long."""

    def __init__(self, data: bytes, sizes: list[int], order: int):
        self.bytes = np.frombuffer(data, np.uint8)
        self.order, self.sizes = order, np.array(sizes, np.int64)
        self.starts = order + np.append(0, np.cumsum(self.sizes + order))
        self.text = data

    def strings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For pieces of the slice, the text that each predicted byte belongs to, and the byte with its context as a number."""
        ends = np.cumsum(self.sizes + 1)
        for at in range(0, int(ends[-1]), PIECE):
            number = np.arange(at, min(at + PIECE, int(ends[-1])))
            text = np.searchsorted(ends, number, side="right")
            first = number[0] + text[0] * (self.order - 1)  # of the bytes that hold the piece's contexts
            held = self.bytes[first : number[-1] + text[-1] * (self.order - 1) + self.order + 1].astype(np.int64)
            strings = np.zeros(len(held) - self.order, np.int64)
            for k in range(self.order + 1):
                strings = strings << 8 | held[k : k + len(strings)]
            yield text, strings[number + text * (self.order - 1) - first]

    def words(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some texts at a time, the text and number of each word, and a key below zero for each distinct word."""
        group = (self.starts[:-1] - self.order) // (8 * PIECE)
        for first in np.flatnonzero(np.diff(group, prepend=-1)):
            stop = int(np.searchsorted(group, group[first], side="right"))
            start, end = int(self.starts[first]), int(self.starts[stop])
            offsets = pa.py_buffer((self.starts[first : stop + 1] - start).astype(np.int32).tobytes())
            split = pc.ascii_split_whitespace(pa.StringArray.from_buffers(stop - int(first), offsets, pa.py_buffer(self.text[start:end])))
            real = pc.greater(pc.binary_length(split.flatten()), 0)
            coded = split.flatten().filter(real).dictionary_encode()
            of_text = np.repeat(np.arange(first, stop), np.diff(split.offsets.to_numpy()))[real.to_numpy(zero_copy_only=False)]
            keys = np.array([xxhash.xxh3_64_intdigest(w) | 1 << 63 for w in coded.dictionary.to_numpy(zero_copy_only=False)], np.uint64).view(np.int64)
            yield of_text, coded.indices.to_numpy(), keys


def opened(row: dict, order: int) -> Slice:
    return Slice(zstandard.ZstdDecompressor().decompressobj().decompress(row["data"]), row["sizes"], order)


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by_key = np.argsort(keys)
    keys, counts = keys[by_key], counts[by_key]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def pack_texts(docs: DataFrame, learn: Column, order: int, slice_bytes: int) -> DataFrame:
    """Lower-case texts with single spaces, in compressed slices; ``learn`` marks those to learn from."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, gap = TaskContext.get().partitionId() << 33, END * order
        for batch in (piece for whole in batches for piece in slices(whole, slice_bytes)):
            stream, sizes = zstandard.ZstdCompressor(level=3).compressobj(), []
            data = [stream.compress(gap)]
            for value in batch.column("text"):
                text = b" ".join((value.as_py() or "").encode().translate(LOWER).split())
                sizes.append(len(text))
                data.append(stream.compress(text + gap))
            data = b"".join([*data, stream.flush()])
            values = [[number], [batch.column("doc_id").to_pylist()], [batch.column("learn").to_pylist()], [sizes], [data]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=["slice", "doc_ids", "learned", "sizes", "data"])
            number += 1
        release_memory()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return rows.mapInArrow(pack, SLICES)


def pressed(values: np.ndarray) -> bytes:
    """Numbers of eight bytes, compressed byte by byte: all first bytes, then all second ones and so on."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def released(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def count_strings(packed: DataFrame, order: int) -> DataFrame:
    """Each slice's distinct strings (key from 0 on) and words (key below 0), with their number in texts to learn from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            held, learned = opened(row, order), np.array(row["learned"], np.int64)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

            def add(keys: np.ndarray, counts: np.ndarray) -> None:
                found.append((keys, counts))
                if sum(len(k) for k, _ in found[1:]) > max(ANSWERS // 2, len(found[0][0])):
                    found[:] = [added_up(*map(np.concatenate, zip(*found)))]

            for text, word, keys in held.words():
                add(keys, np.bincount(word, learned[text], len(keys)).astype(np.int64))
            for text, strings in held.strings():
                keys, counts = np.unique(strings << 1 | learned[text], return_counts=True)
                add(keys >> 1, counts * (keys & 1))
            keys, counts = added_up(*map(np.concatenate, zip(*found)))
            columns = [pa.array([row["slice"]]), *(pa.array([pressed(c)], pa.binary()) for c in (np.diff(keys, prepend=0), counts))]
            yield pa.RecordBatch.from_arrays(columns, names=["slice", "keys", "counts"])
        release_memory()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            keys, counts = np.cumsum(released(row["keys"], "<i8")), released(row["counts"], "<i8")
            for at in range(0, len(keys), 1 << 16):
                some = slice(at, at + (1 << 16))
                columns = [np.full(len(keys[some]), row["slice"]), keys[some], counts[some]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["slice", "key", "n"])

    counted = saved(packed.mapInArrow(count, "slice long, keys binary, counts binary"), "slice-strings")
    return counted.mapInArrow(unpack, "slice long, key long, n long")


def press_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather a task's answers by slice before they are sent there."""

    def by_slice(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        slice_, key, value = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("slice", "key", "value"))
        order = np.lexsort((key, slice_))
        slice_, key, value = slice_[order], key[order], value[order]
        first = np.flatnonzero(np.append(True, slice_[1:] != slice_[:-1]))
        parts = list(zip(np.split(key, first[1:]), np.split(value, first[1:])))
        columns = [pa.array(slice_[first]), *(pa.array([pressed(p) for p in column], pa.binary()) for column in ([np.diff(k, prepend=0) for k, _ in parts], [v for _, v in parts]))]
        return pa.RecordBatch.from_arrays(columns, names=["slice", "keys", "answers"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ANSWERS:
            yield by_slice(held)
            held, n = [], 0
    if n:
        yield by_slice(held)
    release_memory()


def log_probabilities(strings: DataFrame, order: int) -> DataFrame:
    """The base-10 logarithm of each string's last byte's probability after the bytes before it.

    ``strings`` has key, a string of ``order`` + 1 bytes as a number, and n, how
    often it was seen.  Returns key and value.
    """

    def last(column: str, n_bytes: int) -> Column:
        return F.col(column).bitwiseAND(F.lit((1 << 8 * n_bytes) - 1))

    def context(column: str, length: int) -> Column:
        return F.shiftright(last(column, length + 1), 8)

    trie = [saved(strings.where("n > 0").select("key", "n"), "context-trie")]
    for length in range(order - 1, -1, -1):
        trie.append(saved(trie[-1].groupBy(last("key", length + 1).alias("key")).agg(F.count("*").alias("n")), "context-trie"))
    trie.reverse()  # by length of context
    followed = [t.groupBy(context("key", k).alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds")) for k, t in enumerate(trie)]

    escaped = F.when(F.col("kinds") > 0, F.log10(F.col("kinds") / (2 * F.col("total")))).otherwise(0.0)
    predicted = F.log10((F.col("n") - 0.5) / F.col("total"))
    first = strings.withColumn("context", context("key", order)).join(followed[order], "context", "left")
    found = [first.where("n > 0").select("key", predicted.alias("value"))]
    # What is still open, the cost so far, and whether the longer context was known and so ruled bytes out.
    unknown = first.where("n = 0").select("key", F.coalesce(F.when(F.col("total").isNotNull(), escaped), F.lit(0.0)).alias("value"), F.col("total").isNotNull().alias("ruled_out"))
    for k in range(order - 1, -1, -1):
        longer = trie[k + 1].select(context("key", k + 1).alias("longer"), last("key", k + 1).alias("key"))
        # What followed context k besides the bytes that followed the longer context.
        out = longer.join(trie[k], "key").groupBy("longer").agg(F.sum("n").alias("out"), F.count("*").alias("kinds_out"))
        rest = out.withColumn("context", last("longer", k)).join(followed[k], "context")
        rest = rest.select("longer", (F.col("total") - F.col("out")).alias("rest_total"), (F.col("kinds") - F.col("kinds_out")).alias("rest_kinds"))
        asked = unknown.select("*", last("key", k + 1).alias("string"), context("key", k + 1).alias("longer"), context("key", k).alias("context"))
        asked = asked.join(trie[k].withColumnRenamed("key", "string"), "string", "left").join(rest, "longer", "left").join(followed[k], "context", "left")
        total, kinds = (F.when(F.col("ruled_out"), F.col(f"rest_{c}")).otherwise(F.col(c)).alias(c) for c in ("total", "kinds"))
        asked = saved(asked.select("key", "value", "n", total, kinds), "context-escapes")
        found.append(asked.where("n is not null").select("key", (F.col("value") + predicted).alias("value")))
        missed = asked.where("n is null")
        unknown = missed.select("key", (F.col("value") + F.coalesce(escaped, F.lit(0.0))).alias("value"), F.col("total").isNotNull().alias("ruled_out"))
    n_bytes = trie[0].count()
    found.append(unknown.select("key", (F.col("value") - F.log10(F.lit(256.0 - n_bytes))).alias("value")))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def score_texts(docs: DataFrame, learn: Column, order: int = 5, slice_bytes: int = 16 << 20) -> DataFrame:
    """Base-10 log-probability of every text under a model learned from the texts that ``learn`` marks.

    ``docs`` has doc_id and text; other columns are passed over, and repeated
    rows are scored, and learned from, each for itself.  Texts are
    lower-cased (A-Z) and split into words by ASCII white space; an end follows
    the last word, and null texts have the end alone.  Returns doc_id, n_tokens
    (words and end), n_known (those met in learning), train_tokens (all met in
    learning), base_score by smoothed frequencies of single words, and score by
    contexts of up to ``order`` bytes (6 at most), each byte's part rounded to seven digits.  With nothing to learn from,
    all bytes are equally likely.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must lie between 1 and 6")
    share_code(docs.sparkSession)
    packed = saved(pack_texts(docs, learn, order, slice_bytes), "packed-texts")
    asked = count_strings(packed, order)
    counted = saved(asked.groupBy("key").agg(F.sum("n").alias("n")), "string-counts")
    words = counted.where("key < 0")
    n_texts = packed.agg(F.sum(F.size(F.filter("learned", lambda x: x)))).first()[0] or 0
    n_words, n_distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens = n_words + n_texts
    smoothed = train_tokens + 0.5 * (n_distinct + (n_texts > 0) + 1)
    values = log_probabilities(counted.where("key >= 0"), order).select("key", F.col("value").cast("float").cast("double").alias("value"))
    values = saved(values.union(words.select("key", F.col("n").cast("double"))), "string-values")
    answers = asked.select("slice", "key").join(values, "key").select("slice", "key", "value")
    answers = answers.mapInArrow(press_answers, "slice long, keys binary, answers binary")

    def add_up(packed: pa.Table, answers: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(released(k, "<i8")) for k in answers.column("keys").to_pylist()])
        values = np.concatenate([released(v, "<f8") for v in answers.column("answers").to_pylist()])
        by_key = np.argsort(keys)
        keys, values = keys[by_key], values[by_key]
        row = packed.to_pylist()[0]
        held = opened(row, order)
        n, score = len(held.sizes), np.zeros(len(held.sizes))
        for text, strings in held.strings():
            distinct, place = np.unique(strings, return_inverse=True)
            score += np.bincount(text, values[np.searchsorted(keys, distinct)][place], n)
        n_tokens, n_known = np.ones(n, np.int64), np.full(n, int(n_texts > 0))
        base = np.full(n, np.log10((n_texts + 0.5) / smoothed))
        for text, word, word_keys in held.words():
            known = values[np.searchsorted(keys, word_keys)]
            n_tokens += np.bincount(text, minlength=n)
            n_known += np.bincount(text, (known > 0)[word], n).astype(np.int64)
            base += np.bincount(text, np.log10((known + 0.5) / smoothed)[word], n)
        columns = [row["doc_ids"], n_tokens, n_known, np.full(n, train_tokens), base, score]
        types = [pa.int64()] * 4 + [pa.float64()] * 2
        release_memory()
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in SCORES.split(", ")])

    return packed.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(add_up, SCORES)
