"""Mixing sources to target weights by apportioning equal-sized word blocks.

Each source has a target number of words.  Its documents, in a seeded order,
form lines of words that are cut into blocks of equal size.  Blocks are seats:
the highest quotients votes / (2 * seats + 1) (Sainte-Lague) hand them first to
sources and then to the shards of each source, so every shard has an integer
quota.  Within a shard the quota picks a run of blocks from a seeded block on,
so few documents are cut; a quota above the number of blocks repeats the shard.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentikit.llm.frames import add_columns, put_aside, put_back, saved, without

WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)


def apportion(votes: Sequence[float], seats: int, most: Sequence[int] | None = None) -> np.ndarray:
    """Seats by Sainte-Lague's highest quotients, ties to the earlier entry.

    ``most`` bounds each entry; seats that no entry may take stay empty.  The
    seats above a common quotient are counted at once, and only the last few
    are handed out one by one.
    """
    votes = np.asarray(votes, dtype=float)
    most = np.full(len(votes), seats) if most is None else np.asarray(most)
    seats = int(min(seats, most[votes > 0].sum()))
    low, high = 0.0, 2.0 * votes.max(initial=0.0) + 1.0
    won = np.zeros(len(votes), dtype=np.int64)
    for _ in range(100):  # the lowest common quotient that hands out no more than all seats
        quotient = (low + high) / 2
        count = np.minimum(np.ceil(np.maximum(votes / max(quotient, 1e-300) - 1, 0) / 2), most).astype(np.int64)
        if count.sum() <= seats:
            high, won = quotient, count
        else:
            low = quotient
    queue = [(-v / (2 * w + 1), i) for i, (v, w) in enumerate(zip(votes, won)) if v > 0 and w < most[i]]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        _, i = heapq.heappop(queue)
        won[i] += 1
        if won[i] < most[i]:
            heapq.heappush(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int) -> np.ndarray:
    """Split ``total`` by weight; what exceeds ``max_repeats`` times a size is shared again by weight."""
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    limits, open_ = max_repeats * sizes, np.ones(len(sizes), dtype=bool)
    targets = limits.copy()
    while open_.any():
        share = (total - limits[~open_].sum()) * weights / weights[open_].sum()
        over = open_ & (share > limits)
        if not over.any():
            targets[open_] = share[open_]
            break
        open_ &= ~over
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 32,
    shard_words: int = 1 << 16,
    max_shards: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """Say how many words the mix takes of every document.

    ``docs`` has doc_id, source and text.  Sources in code-point order, null
    last, get ``weights`` in turn.  Adds size, source_size, target (both of the
    source), taken, and how it is made up: ``copies`` of the whole text and the
    words from part_start to part_stop; input columns of these names are replaced, all others but text stay.  Null and empty texts have size 0 and give no words.
    Repeated rows are documents of their own.  A second run takes the same.

    The source table is gathered on the Spark driver: one row per source.  A
    source's shards are bounded in number and their rows are sorted with
    spilling, so a dominant source is spread over up to ``max_shards`` groups.
    """
    spark = docs.sparkSession
    base, names = put_aside(without(docs, ["size", "source_size", "target", "copies", "part_start", "part_stop", "taken"]), ["doc_id", "source", "text"])
    sized = saved(
        base.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).drop("text"),
        "mixing-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))  # Python compares code points
    sizes = [r["source_size"] for r in sources]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], sum(sizes), max_repeats)
    shards = [min(max_shards, -(-s // shard_words)) or 1 for s in sizes]
    table = spark.createDataFrame(
        [(r["source"], r["source_size"], float(t), n) for r, t, n in zip(sources, targets, shards)],
        "source string, source_size long, target double, n_shards int",
    )
    placed = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"])).drop(table["source"])
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.col("n_shards")).cast("int"))

    per_shard = placed.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    per_shard = saved(per_shard.withColumn("blocks", F.ceil(F.col("words") / block_words)), "mixing-shards")
    blocks = {r["source"]: r["blocks"] for r in per_shard.groupBy("source").agg(F.sum("blocks").alias("blocks")).collect()}
    votes = [blocks[r["source"]] * t / max(r["source_size"], 1) for r, t in zip(sources, targets)]
    most = [max_repeats * blocks[r["source"]] for r in sources]
    seats = {r["source"]: int(n) for r, n in zip(sources, apportion(votes, round(sum(votes)), most))}

    def quotas(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("shard")
        source = group["source"].iloc[0]
        quota = apportion(group["blocks"], seats[None if pd.isna(source) else source], max_repeats * group["blocks"])
        return group[["source", "shard", "blocks"]].assign(quota=quota)

    quota = per_shard.groupBy("source").applyInPandas(quotas, "source string, shard int, blocks long, quota long")
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    lined = placed.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    q = quota.select(F.col("source").alias("q_source"), F.col("shard").alias("q_shard"), "blocks", "quota")
    joined = lined.join(q, lined["source"].eqNullSafe(q["q_source"]) & (lined["shard"] == q["q_shard"]))

    # Whole copies of the shard, then one run of blocks from a seeded block on.
    copies = F.floor(F.col("quota") / F.greatest("blocks", F.lit(1)))
    run = F.col("quota") - copies * F.col("blocks")
    first = F.pmod(F.xxhash64("source", "shard", F.lit(seed + 2)), F.col("blocks") - run + 1)
    begin, start = first * block_words, F.col("end") - F.col("size")
    cut = [F.least(F.greatest(word - start, F.lit(0)), F.col("size")) for word in (begin, begin + run * block_words)]
    kept = [F.col(c).alias(names.get(c, c)) for c in sized.columns if c != "size"]
    taken = copies * F.col("size") + cut[1] - cut[0]
    longs = {"copies": copies, "part_start": cut[0], "part_stop": cut[1], "taken": taken}
    return joined.select(*kept, "size", "source_size", "target", *(c.cast("long").alias(n) for n, c in longs.items()))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with every document as often as the mix takes it.

    A document at the end of a run of blocks is cut between words.  Options are
    those of ``mix_sources``; the columns are those of ``docs``.
    """
    row = "row of the document"
    texts, names = put_aside(docs, ["doc_id", "source", "text"])
    numbered = saved(texts.withColumn(row, F.monotonically_increasing_id()), "mixing-documents")
    mix = mix_sources(numbered.select("doc_id", "source", "text", row), **options).where("taken > 0")
    found = numbered.join(mix.select(row, "copies", "part_start", "part_stop"), row)

    def make():
        def texts(text: str, copies: int, start: int, stop: int) -> list[str]:
            if start == stop:
                return [text] * copies
            words = [m.span() for m in WORDS.finditer(text)]
            return [text] * copies + [text if stop - start == len(words) else text[words[start][0] : words[stop - 1][1]]]

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = zip(*(batch.column(c).to_pylist() for c in ("text", "copies", "part_start", "part_stop")))
            return [pa.array([texts(*r) for r in rows], pa.list_(pa.string()))]

        return compute

    taken = "texts of the mix"
    parts = add_columns(found, [T.StructField(taken, T.ArrayType(T.StringType()))], make).drop("text")
    return put_back(parts.withColumn("text", F.explode(taken)), docs.columns, names)
