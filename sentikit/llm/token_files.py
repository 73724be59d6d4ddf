"""Token ids in compressed files that give quick access to single documents.

A table of segments holds the documents in ascending doc_id order.  Each
document is one zstandard frame of its ids, compressed with a dictionary that
all documents share; a segment keeps the frames back to back with an index of
their offsets and token counts, and names the dictionary by its hash.  Short
documents compress well because the dictionary knows common id sequences, and
one document can be read without unpacking its neighbours.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sentikit.llm.frames import CONTROL_SEPARATORS, add_columns, saved, share_code, split_words

SEGMENTS = "part int, segment int, doc_ids array<long>, offsets array<long>, n_tokens array<long>, dictionary string, payload binary"


def byte_alphabet() -> np.ndarray:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = np.arange(256, dtype="<u4")
    others = np.setdiff1d(table, printable)
    table[others] = 256 + np.arange(len(others))
    return table


class TextEncoder:
    """Encodes texts with a tokenizer file, looking repeated words up.

    A tokenizer that drops white space and splits texts into words by a pattern
    gives a word the same ids everywhere, so new words are encoded together,
    once.  Chunks with characters beyond Latin-1 or special tokens are encoded
    as they stand, and with any other tokenizer so is every text.  Ids come as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str, max_chunks: int = 500_000):
        self.tokenizer_json = tokenizer_json
        config = json.loads(tokenizer_json)
        self.special = [t["content"] for t in config["added_tokens"]]
        self.pattern = self._word_pattern(config)
        self.max_chunks = max_chunks
        self.known: dict[str, bytes] = {}
        if self.pattern:
            plain = config | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
            self.words = Tokenizer.from_str(json.dumps(plain))
            self.word_ids: dict[str, bytes | None] = {"\n": None}
            suffix = config["model"]["end_of_word_suffix"]
            self.ends_word = np.zeros(1 + max(config["model"]["vocab"].values()), dtype=bool)
            self.ends_word[[i for token, i in config["model"]["vocab"].items() if token.endswith(suffix)]] = True
            self.alphabet = byte_alphabet()
            self.alphabet[ord(" ")] = ord(" ")

    @staticmethod
    def _word_pattern(config: dict) -> regex.Pattern | None:
        normal = (config.get("normalizer") or {}).get("normalizers", [])
        steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        by_word = (
            [n["type"] for n in normal] == ["NFC", "Replace", "Lowercase"]
            and normal[1]["pattern"] == {"Regex": r"\s+"}
            and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
            and not steps[1]["use_regex"]
            and not steps[1]["add_prefix_space"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"])
            and config["model"].get("end_of_word_suffix")
        )
        return regex.compile(steps[0]["pattern"]["Regex"] + r"|\n") if by_word else None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.tokenizer_json)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks of Latin-1 text: split into words, encode each distinct word, join."""
        parts = self.pattern.findall("\n".join(chunks).lower())
        words = [w for w in dict.fromkeys(parts) if w not in self.word_ids]
        as_bytes = self.alphabet[np.frombuffer(" ".join(words).encode(), np.uint8)].tobytes().decode("utf-32-le")
        ids = np.array(self.words.encode_batch_fast([as_bytes], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):
            raise ValueError("the tokenizer does not mark the ends of words")
        data = ids.tobytes()
        self.word_ids.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends))
        at, held = 0, []
        for ids_of_part in map(self.word_ids.__getitem__, parts):
            if ids_of_part is None:
                self.known[chunks[at]] = b"".join(held)
                at, held = at + 1, []
            else:
                held.append(ids_of_part)
        if chunks:
            self.known[chunks[at]] = b"".join(held)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if self.pattern is None:
            return [self._whole(t or "") for t in texts]
        if len(self.known) > self.max_chunks:
            self.known.clear()
            self.word_ids = {"\n": None}
        if any(c in t for t in texts if t for c in CONTROL_SEPARATORS):
            pieces = pa.array([split_words(t or "") for t in texts], pa.list_(pa.string()))
        else:
            pieces = pc.utf8_split_whitespace(pa.array([t or "" for t in texts], pa.string()))
        coded = pieces.flatten().dictionary_encode()
        distinct, chunk = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = set(distinct).difference(self.known)
        whole = {c for c in new if not c.isascii() and max(c) > "\xff"}
        everything = "\n".join(new)
        for token in (t for t in self.special if t in everything):
            whole.update(c for c in new if token in c)
        self._learn(list(new - whole))
        self.known.update((c, self._whole(c)) for c in whole)
        # Lay the ids of every chunk end to end, then cut them at the ends of the texts.
        found = [self.known[c] for c in distinct]
        stop = np.cumsum([len(i) // 4 for i in found], dtype=np.int64)
        size = np.diff(stop, prepend=0)[chunk]
        ends = np.append(0, np.cumsum(size))
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(stop[chunk] - ends[1:], size) + np.arange(ends[-1])]
        cuts = ends[pieces.offsets.to_numpy()]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


@dataclass(frozen=True)
class Codec:
    """A shared dictionary and the width in which ids are stored."""

    dictionary: bytes
    width: str  # "<u2" where every id fits, else "<u4"

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.width.encode() + self.dictionary).hexdigest()

    def compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(self.dictionary))

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(self.dictionary))


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of ``samples``; their plain bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    segment_bytes: int = 1 << 20,
    sample_docs: int = 1000,
    dictionary_bytes: int = 1 << 16,
) -> None:
    """Encode ``docs`` (doc_id, text) and write segments and dictionary under ``path``.

    ``end_id`` ends every document, so null and empty texts hold it alone.
    Rows with a null doc_id come first; repeated rows are all written.  The
    dictionary is trained on at most ``sample_docs`` documents, picked by the
    hash of their doc_id, and on the first 16,384 ids of each.
    """
    spark = docs.sparkSession
    share_code(spark)
    width = "<u2" if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], "<u4").tobytes()

    def packed(ids: bytes) -> bytes:
        return np.frombuffer(ids, "<u4").astype(width).tobytes()

    def sample():
        encoder = TextEncoder(tokenizer_json)
        return lambda batch: [pa.array([packed((i + end)[: 4 << 14]) for i in encoder.encode(batch.column("text").to_pylist())], pa.binary())]

    docs = docs.select("doc_id", "text")
    hashed = docs.select(F.xxhash64("doc_id").alias("h"))
    highest = hashed.orderBy("h").limit(sample_docs).agg(F.max("h")).first()[0]
    picked = docs.where(F.xxhash64("doc_id") <= F.lit(highest))
    samples = add_columns(picked.limit(sample_docs), [T.StructField("ids", T.BinaryType())], sample).select("ids").collect()
    codec = Codec(train_dictionary(sorted(bytes(r["ids"]) for r in samples), dictionary_bytes), width)
    name = codec.sha256
    spark.createDataFrame([(name, width, codec.dictionary)], "sha256 string, width string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress():
        encoder, compressor = TextEncoder(tokenizer_json), codec.compressor()

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            ids = [i + end for i in encoder.encode(batch.column("text").to_pylist())]
            return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([compressor.compress(packed(i)) for i in ids], pa.binary())]

        return compute

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("frame", T.BinaryType())]
    frames = saved(add_columns(docs, fields, compress, max_bytes=1 << 20).select("doc_id", "n_tokens", "frame"), "token-frames")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids, counts, held, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, held)]).tolist()
            values = [[part], [number], [ids], [offsets], [counts], [name], [b"".join(held)]]
            types = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.string(), pa.binary()]
            names = ["part", "segment", "doc_ids", "offsets", "n_tokens", "dictionary", "payload"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            for doc_id, n, frame in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                if held and size + len(frame) > segment_bytes:
                    yield segment()
                    ids, counts, held, size, number = [], [], [], 0, number + 1
                ids.append(doc_id)
                counts.append(n)
                held.append(frame)
                size += len(frame)
        if held:
            yield segment()

    order = ["doc_id", F.xxhash64("frame")]
    frames.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(segments, SEGMENTS).write.parquet(f"{path}/segments")


def read_codec(spark: SparkSession, path: str) -> Codec:
    row = spark.read.parquet(f"{path}/dictionary").first()
    codec = Codec(bytes(row["dictionary"]), row["width"])
    if codec.sha256 != row["sha256"]:
        raise ValueError(f"the dictionary under {path} does not match its hash")
    return codec


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of ``path``: doc_id, start (ids before it), n_tokens and ids as bytes.

    With ``doc_ids`` only the frames of those documents are unpacked.  ``ids``
    holds little-endian unsigned 32-bit integers.
    """
    share_code(spark)
    codec, wanted = read_codec(spark, path), None if doc_ids is None else set(doc_ids)
    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    totals = segments.select("part", "segment", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("total"))
    parts = totals.groupBy("part").agg(F.sum("total").alias("total"))  # one row for each file of the table
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("in_part", F.coalesce(F.sum("total").over(within), F.lit(0))).join(parts, "part")
    placed = segments.join(starts.select("part", "segment", (F.col("part_start") + F.col("in_part")).alias("start")), ["part", "segment"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = codec.decompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                if one["dictionary"] != codec.sha256:
                    raise ValueError("a segment names another dictionary")
                rows, start = [], one["start"]
                for i, (doc_id, n) in enumerate(zip(one["doc_ids"], one["n_tokens"])):
                    if wanted is None or doc_id in wanted:
                        frame = one["payload"][one["offsets"][i] : one["offsets"][i + 1]]
                        ids = np.frombuffer(decompressor.decompress(frame), codec.width).astype("<u4")
                        rows.append((doc_id, start, len(ids), ids.tobytes()))
                    start += n
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
