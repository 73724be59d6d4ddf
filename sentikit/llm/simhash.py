"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles.  To find fingerprints within ``max_distance`` bits, each is masked in
2 ** (max_distance + 1) - 1 ways: bit i belongs to a vector of max_distance + 1
bits, and a mask keeps the bits whose vector has odd overlap with the mask's
own.  For any max_distance differing bits some mask drops them all, so every
pair within the radius meets in some table.  Fingerprints that meet others are
then linked exactly, through the values within half the radius of both, which
needs no list of pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentikit.llm.components import connected_components
from sentikit.llm.frames import add_columns, saved, without

BITS = 64
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The text's SimHash as a signed 64-bit integer; zero without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        some = hashes[at : at + (1 << 14)]
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``fingerprint`` (long) to ``docs``; null texts count as empty."""

    def make():
        return lambda batch: [pa.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], pa.int64())]

    return add_columns(docs, [T.StructField("fingerprint", T.LongType())], make)


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(max_distance: int) -> list[int]:
    """Masks of which, for any ``max_distance`` bits, one keeps none of them."""
    vectors = (1 << (max_distance + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)]


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_distance`` bits, for 0 to 3 bits.

    ``prints`` has one row per distinct fingerprint.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    value = F.col("fingerprint")
    keys = F.array(*[value.bitwiseAND(F.lit(signed(m))) for m in covering_masks(max_distance)])
    keyed = prints.select("fingerprint", F.posexplode(keys).alias("table", "key"))
    met = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1").select("table", "key")
    candidates = saved(keyed.join(met, ["table", "key"], "left_semi").select("fingerprint").distinct(), "simhash-candidates")

    # Two values within an even distance share a value half way. For an odd distance one differing bit is cleared first.
    ball = F.array(*[F.lit(signed(m)) for m in ([0] + [1 << i for i in range(BITS)] if max_distance >= 2 else [0])])

    def around(cleared: Column) -> Column:
        return F.transform(ball, lambda m: cleared.bitwiseXOR(m))

    if max_distance % 2:
        spots = candidates.select("fingerprint", F.posexplode(F.array(*[F.lit(signed(~(1 << i) & (1 << BITS) - 1)) for i in range(BITS)])).alias("bit", "keep"))
        spots = spots.select("fingerprint", "bit", F.explode(around(value.bitwiseAND(F.col("keep")))).alias("spot"))
    else:
        spots = candidates.select("fingerprint", F.lit(0).alias("bit"), F.explode(around(value)).alias("spot"))
    # At most 130 fingerprints lie around one spot, however many texts there are.
    groups = spots.groupBy("bit", "spot").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    return groups.select(F.array_min("near").alias("b"), F.explode("near").alias("a")).where("a != b").select("a", "b")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest doc_id reachable over close fingerprints.

    Texts without words have fingerprint zero and are linked like any other.
    Null doc_ids are passed over for component_id, which is null only in a
    group without any doc_id.  ``text`` is not part of the result.
    """
    prints = saved(without(add_fingerprints(without(docs, ["component_id"]), shingle_words), ["text"]), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = saved(rooted.withColumn("root", F.coalesce("root", "fingerprint")), "simhash-roots")
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one with the smallest doc_id.

    A null doc_id loses to any other; among equal ones a single row stays.
    """
    row = "row of the document"
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-documents")
    groups = group_near_duplicates(numbered.select("doc_id", "text", row), shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")
    kept = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(first)
    return numbered.join(kept.select(F.col(f"first.`{row}`").alias(row)), row, "left_semi").select(docs.columns)
