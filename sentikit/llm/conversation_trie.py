"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations with the same turns are first collapsed into one weighted
sequence with a list of the conversations that end there.  Sequences that are
proper prefixes of others are no leaves.  Each sequence then gives its weight
to every prefix, where the weights are added up.  A prefix is known by a
128-bit hash of its turns, so no text is shuffled, and a third of all
conversations may share one opening: tasks add up before they send anything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentikit.llm.frames import saved, share_code

ENDS_PER_ROW = 1024


def gather_turns(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns`` (role, text) by turn, nulls first, ties by role and text.

    Null roles and texts become empty.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    return conversations.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the hashes of its prefixes, the empty one first, and the text bytes from each depth on."""
    for batch in batches:
        paths, tails = [], []
        for turns in batch.column("turns").to_pylist():
            whole, path, sizes = hashlib.blake2b(digest_size=16), [], [0]
            path.append(whole.digest())
            for turn in turns or []:
                role, text = ((turn[c] or "").encode() for c in ("role", "text"))
                whole.update(b"%d,%d,%b%b" % (len(role), len(text), role, text))
                path.append(whole.digest())
                sizes.append(len(text))
            for at in range(len(sizes) - 1, 0, -1):
                sizes[at - 1] += sizes[at]
            paths.append(path)
            tails.append(sizes)
        columns = [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(tails, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "path", "tails"])


def grouped(kind: pa.DataType, start: Callable, add: Callable, most: int | None) -> Callable:
    """Fold rows (node, conv_id, value) that stand together by node, at most ``most`` of them at a time.

    ``start`` makes a state, ``add`` puts a value into it; the result is (node,
    first conv_id, state's result).
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, state, held, out = None, None, None, 0, []

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), kind))]
            return pa.RecordBatch.from_arrays(columns, names=["node", "conv_id", "value"])

        for batch in batches:
            for key, conv_id, value in zip(*(batch.column(c).to_pylist() for c in ("node", "conv_id", "value"))):
                if key != node or held == most:
                    if held:
                        out.append((node, first, state()))
                    node, first, state, held = key, conv_id, start(), 0
                add(state, value)
                held += 1
            if out:
                yield rows()
                out = []
        if held:
            out.append((node, first, state()))
            yield rows()

    return fold


class IdList(list):
    def __call__(self) -> list[int]:
        return self


class IdDigest:
    """SHA-256 of ids in decimal, joined by commas."""

    def __init__(self) -> None:
        self.hash, self.comma = hashlib.sha256(), b""

    def __call__(self) -> str:
        return self.hash.hexdigest()


def add_ids(state: IdDigest, ids: list[int]) -> None:
    state.hash.update(state.comma + ",".join(map(str, ids)).encode())
    state.comma = b","


def list_ends(paths: DataFrame) -> DataFrame:
    """The conversations that end in each node: node, conv_id (the row's first) and conv_ids, up to 1,024 in a row."""
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id", F.col("conv_id").alias("value"))
    order = ["node", "conv_id"]
    fold = grouped(pa.list_(pa.int64()), IdList, list.append, ENDS_PER_ROW)
    ranged = ends.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.mapInArrow(fold, "node binary, conv_id long, value array<long>").withColumnRenamed("value", "conv_ids")


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 (hex) of each node's ending conversations: their ids in ascending order, joined by commas."""
    rows = ends.withColumnRenamed("conv_ids", "value").repartition("node").sortWithinPartitions("node", "conv_id")
    digests = rows.mapInArrow(grouped(pa.string(), IdDigest, add_ids, None), "node binary, conv_id long, value string")
    return digests.select("node", F.col("value").alias("ends_sha256"))


def build_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the conversations that end in them.

    ``conversations`` has conv_id and turns, an array of (role, text); null
    arrays, roles and texts count as empty, other columns are passed over, and
    each row is a conversation of its own, whatever its conv_id.

    A node is a distinct sequence of first turns; the root has none.  Nodes
    come with node and parent (hashes), depth, conv_id (the smallest that
    starts with the node), parent_conv_id, n_convs, n_children, n_leaves (nodes
    without children in the subtree, itself included) and saved_tokens: the
    text bytes that are not repeated when each node of the subtree is kept
    once.  An empty table has no nodes.
    """
    share_code(conversations.sparkSession)
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    paths = saved(turns.mapInArrow(hash_prefixes, "conv_id long, path array<binary>, tails array<long>"), "conversation-paths")

    figures = [F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("tails").alias("tails")]
    sequences = paths.groupBy(F.element_at("path", -1).alias("node")).agg(*figures)
    sequences = saved(sequences.withColumn("sequence", F.monotonically_increasing_id()), "conversation-sequences")
    inner = sequences.select(F.explode(F.slice("path", 1, F.size("path") - 1)).alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("sequence", F.lit(1).alias("leaf"))

    prefixes = sequences.join(leaves, "sequence", "left").select("*", F.posexplode("path").alias("depth", "prefix"))
    prefixes = prefixes.withColumn("parent", F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1)))
    nodes = prefixes.groupBy(F.col("prefix").alias("node"), "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("n") * F.get("tails", F.col("depth"))).alias("all_bytes"),
        F.min("sequence").alias("sequence"),
    )
    nodes = saved(nodes, "conversation-nodes")

    # Each node's text is counted once, for the first sequence that runs through it: that sequence has all deeper nodes too.
    own = nodes.groupBy("sequence").agg(F.min("depth").alias("own_from"))
    once = sequences.join(own, "sequence").select("own_from", "tails", F.posexplode("path").alias("depth", "node"))
    once = once.groupBy("node").agg(F.sum(F.get("tails", F.greatest("depth", "own_from"))).alias("bytes_once"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(once, "node").join(children, "node", "left").join(parents, "parent", "left")
    counts = [F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", (F.col("all_bytes") - F.col("bytes_once")).alias("saved_tokens")]
    nodes = found.select("node", "parent", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", *counts)
    return nodes, list_ends(paths)
