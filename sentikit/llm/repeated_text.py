"""Removes byte strings that an earlier document already holds.

Every window of ``LENGTH`` bytes is represented by the smallest hash among its
short grams, so equal windows choose the same gram, and neighbouring windows
mostly share one.  Prefix polynomial hashes give the hash of any stretch of a
text in constant time.  First one record per chosen gram is compared across the
corpus: where its surroundings are equal, all windows around it go from every
document but the first.  Where a gram has several surroundings that may share a
window, the first document of each is then compared window by window.

Texts travel in compressed slices of a few megabytes.  A slice asks about a
gram once however many of its documents hold it, so common passages stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentikit.llm.frames import saved, share_code, slices

LENGTH, GRAM = 50, 16
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2 ** 64
PLACE = np.uint64((1 << 32) - 1)  # low bits that hold a gram's place within its slice
# Two texts that share a window around a gram agree on this many bytes before it or behind it.
HALF = (LENGTH - GRAM) // 2
# The low bits of a gram's surroundings hold 12 bits for each of these two sides.
SIDE, SIDES = np.uint64(0xFFF), np.uint64(0xFFFFFF)
SLICE_BYTES, SLICE_DOCS = 2 << 20, 1 << 15
SLICES = "slice long, doc_ids array<long>, sizes array<long>, data binary"
RECORD = np.dtype([("key", "<u4"), ("around", "<u8"), ("doc", "<u2"), ("several", "?")])
ANSWER = np.dtype([("around", "<u8"), ("lowest", "<i8"), ("open", "?")])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, np.uint64)
    table[:1] = 1
    return np.cumprod(table, dtype=np.uint64)


class Slice:
    """The texts of one slice with their prefix hashes and the gram chosen by every window."""

    def __init__(self, data: bytes, sizes: list[int]):
        text = np.frombuffer(data, np.uint8)
        n = len(text)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers(BASE, n), dtype=np.uint64)])
        self.back = powers(pow(BASE, -1, 1 << 64), n + 1)
        self.ends = np.cumsum(sizes)
        ends = np.repeat(self.ends, sizes)
        self.starts = np.flatnonzero(np.arange(n) + LENGTH <= ends)  # windows within one document
        self.docs = np.repeat(np.arange(len(sizes)), sizes)[self.starts]
        self.size = n
        if not len(self.starts):
            self.first = self.last = self.starts
            return
        at = np.arange(n - GRAM + 1)
        grams = self.hashes(at, at + GRAM)
        low, width, grams_in_window = (grams & ~PLACE) | at.astype(np.uint64), 1, LENGTH - GRAM + 1
        while 2 * width <= grams_in_window:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        rest = grams_in_window - width
        low = np.minimum(low[: len(low) - rest], low[rest:])
        chosen = (low[self.starts] & PLACE).astype(np.int64)
        new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(self.docs, prepend=-1) != 0))
        self.first, self.last = new, np.append(new[1:], len(chosen)) - 1  # numbers of windows, not bytes
        self.key = grams[chosen[new]]
        left = self.starts[self.first]
        shape = (chosen[new] - left) * 64 + self.last - self.first
        around = mixed(self.hashes(left, self.starts[self.last] + LENGTH) + shape.astype(np.uint64))
        before = self.hashes(np.maximum(chosen[new] - HALF, 0), chosen[new])
        behind = self.hashes(chosen[new] + GRAM, np.minimum(chosen[new] + GRAM + HALF, n))
        self.around = around & ~SIDES | (before & SIDE) << np.uint64(12) | behind & SIDE

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[stop] - self.prefix[start]) * self.back[start])

    def windows(self, groups: np.ndarray) -> np.ndarray:
        """Numbers of all windows of some groups."""
        counts = (self.last - self.first + 1)[groups]
        return np.repeat(self.first[groups] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def read_records(payload: bytes) -> np.ndarray:
    """Records stored field by field, which compresses better than record by record."""
    found, at = np.zeros(len(payload) // RECORD.itemsize, RECORD), 0
    for field in RECORD.names:
        kind = RECORD[field]
        found[field] = np.frombuffer(payload, kind, len(found), at)
        at += len(found) * kind.itemsize
    return found


def look_up(answers: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value whether it has an answer, and that answer's place."""
    place = np.minimum(np.searchsorted(answers["around"], around), max(len(answers) - 1, 0))
    return (answers["around"][place] == around if len(answers) else np.zeros(len(around), bool)), place


def answers_of(payloads: list[bytes] | None) -> np.ndarray:
    found = np.frombuffer(b"".join(payloads or []), ANSWER)
    return found[np.argsort(found["around"], kind="stable")]


def ask(asked: DataFrame) -> DataFrame:
    """Answer the requests of all slices.

    The answer for a key's surroundings is the lowest doc_id that has them, and
    it is open if the key has other surroundings that agree on one side.
    """

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        sent = [read_records(p) for p in group["payload"]]
        found, origin = np.concatenate(sent), np.repeat(np.arange(len(sent)), [len(s) for s in sent])
        ids = np.concatenate([np.asarray(d)[s["doc"]] for d, s in zip(group["doc_ids"], sent)])
        order = np.lexsort((found["around"], found["key"]))
        found, origin, ids = found[order], origin[order], ids[order]
        new_key = np.append(True, found["key"][1:] != found["key"][:-1])
        new = np.flatnonzero(new_key | np.append(True, found["around"][1:] != found["around"][:-1]))
        number = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(found))))
        lowest, highest = np.minimum.reduceat(ids, new), np.maximum.reduceat(ids, new)
        several = np.logical_or.reduceat(found["several"], new) | (lowest != highest)
        of_key, around = np.cumsum(new_key[new]).astype(np.uint64), found["around"][new]
        is_open = np.zeros(len(new), bool)
        for side in (around >> np.uint64(12) & SIDE, around & SIDE):
            _, place, count = np.unique(of_key << np.uint64(12) | side, return_inverse=True, return_counts=True)
            is_open |= count[place] > 1
        out = np.zeros(len(found), ANSWER)
        out["around"], out["lowest"], out["open"] = found["around"], lowest[number], is_open[number]
        kept = (several | is_open)[number]
        out, origin = out[kept], origin[kept]
        order = np.argsort(origin, kind="stable")
        parts = np.split(out[order], np.cumsum(np.bincount(origin, minlength=len(sent)))[:-1])
        rows = [(s, p.tobytes()) for s, p in zip(group["slice"], parts) if len(p)]
        return pd.DataFrame(rows, columns=["slice", "payload"])

    answered = asked.groupBy("bucket").applyInPandas(answer, "slice long, payload binary")
    return answered.groupBy("slice").agg(F.collect_list("payload").alias("answers"))


def find_repeats(docs: DataFrame, bucket_bytes: int = 8 << 20) -> DataFrame:
    """Byte runs of each text that lie in 50-byte strings found in a document with a smaller doc_id.

    ``docs`` has doc_id and text.  Returns doc_id, the text's UTF-8 bytes as
    ``data``, and ``spans`` (start, stop) in order.  Null texts count as empty.
    Documents without a doc_id are neither smaller nor larger than others: they
    lose nothing and others lose nothing to them.  Rows with equal doc_ids do
    not shorten each other.
    """
    share_code(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, compressor = TaskContext.get().partitionId() << 33, zstandard.ZstdCompressor(level=1)
        for batch in (b for whole in batches for some in slices(whole, SLICE_BYTES) for b in (some[i : i + SLICE_DOCS] for i in range(0, some.num_rows, SLICE_DOCS))):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            values = [[number], [batch.column("doc_id").to_pylist()], [list(map(len, texts))], [compressor.compress(b"".join(texts))]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=["slice", "doc_ids", "sizes", "data"])
            number += 1

    packed = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SLICES), "text-slices")
    total = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    n_buckets = total // bucket_bytes + 1

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, Slice]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                row["data"] = zstandard.ZstdDecompressor().decompress(row["data"])
                ids = np.array([-1 if d is None else d for d in row["doc_ids"]], np.int64)
                yield row, ids, Slice(row["data"], row["sizes"])

    def requests(row: dict, ids: np.ndarray, key: np.ndarray, around: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One slice's records by bucket: for each key and surroundings the lowest doc_id, and whether there are several."""
        known = np.array([d is not None for d in row["doc_ids"]])[doc]
        by_id = np.argsort(ids, kind="stable")
        doc = np.argsort(by_id, kind="stable")[doc]  # numbered by doc_id
        key, around, doc = key[known], around[known], doc[known]
        order = np.lexsort((doc, around, (key >> np.uint64(32)) % np.uint64(n_buckets) << np.uint64(32) | key & np.uint64(0xFFFFFFFF)))
        key, around, doc = key[order], around[order], doc[order]
        if not len(key):
            return
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (around[1:] != around[:-1])))
        found = np.zeros(len(new), RECORD)
        found["key"], found["around"] = key[new] & np.uint64(0xFFFFFFFF), around[new]
        found["several"] = doc[new] != doc[np.append(new[1:], len(key)) - 1]
        used, at = np.unique((key[new] >> np.uint64(32)) % np.uint64(n_buckets), return_index=True)
        doc_ids, payloads = [], []
        for part, docs_of in zip(np.split(found, at[1:]), np.split(doc[new], at[1:])):
            numbers, part["doc"] = np.unique(docs_of, return_inverse=True)
            doc_ids.append(ids[by_id[numbers]].tolist())
            payloads.append(b"".join(part[field].tobytes() for field in RECORD.names))
        values = [used.astype(np.int64), [row["slice"]] * len(used), doc_ids, payloads]
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=["bucket", "slice", "doc_ids", "payload"])

    def ask_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, text in opened(batches):
            if len(text.starts):
                yield from requests(row, ids, text.key, text.around, text.docs[text.first])

    def judged(row: dict, ids: np.ndarray, text: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Windows that go, and windows still open: those of the first document with some surroundings of a gram."""
        answers = answers_of(row["answers"])
        has, place = look_up(answers, text.around)
        groups, place = np.flatnonzero(has), place[has]
        later = answers["lowest"][place] < ids[text.docs[text.first[groups]]]
        return text.windows(groups[later]), text.windows(groups[~later & answers["open"][place]])

    def ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, text in opened(batches):
            if len(text.starts) and row["answers"]:
                start = text.starts[windows := judged(row, ids, text)[1]]
                value = text.hashes(start, start + LENGTH)
                yield from requests(row, ids, value, value, text.docs[windows])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, text in opened(batches):
            gone = np.zeros(len(text.starts), bool)
            if len(gone) and row["answers"]:
                later, windows = judged(row, ids, text)
                gone[later] = True
                single, start = answers_of(row["window_answers"]), text.starts[windows]
                has, place = look_up(single, text.hashes(start, start + LENGTH))
                windows, place = windows[has], place[has]
                gone[windows[single["lowest"][place] < ids[text.docs[windows]]]] = True
                gone &= np.array([d is not None for d in row["doc_ids"]])[text.docs]
            change = np.bincount(text.starts[gone], minlength=text.size + 1) - np.bincount(text.starts[gone] + LENGTH, minlength=text.size + 1)
            edges = np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8))
            begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            spans: list[list[dict]] = [[] for _ in ids]
            for a, b in zip(begin.tolist(), end.tolist()):
                doc = int(np.searchsorted(text.ends, a, side="right"))
                while a < b:  # a run may go on in the next document
                    offset, stop = int(text.ends[doc]) - row["sizes"][doc], min(b, int(text.ends[doc]))
                    if stop > a:
                        spans[doc].append({"start": a - offset, "stop": stop - offset})
                    a, doc = stop, doc + 1
            data = [row["data"][e - n : e] for e, n in zip(text.ends.tolist(), row["sizes"])]
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            values = [pa.array(row["doc_ids"], pa.int64()), pa.array(data, pa.binary()), pa.array(spans, span)]
            yield pa.RecordBatch.from_arrays(values, names=["doc_id", "data", "spans"])

    request = "bucket long, slice long, doc_ids array<long>, payload binary"
    answers = saved(ask(packed.mapInArrow(ask_grams, request)), "gram-answers")
    answered = packed.join(answers, "slice", "left")
    singles = saved(ask(answered.mapInArrow(ask_windows, request)), "window-answers").withColumnRenamed("answers", "window_answers")
    result = "doc_id long, data binary, spans array<struct<start: long, stop: long>>"
    return answered.join(singles, "slice", "left").mapInArrow(remove, result)
