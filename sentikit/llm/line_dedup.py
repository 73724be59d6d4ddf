"""Deletes runs of lines that stand earlier in the corpus.

Lines become numbers, and the suffixes of all documents' line sequences are
ranked by prefix doubling: the rank of a suffix by its first 2 n lines is the
order of the pair (rank by the first n lines, rank of the suffix n lines on).
Suffixes of equal rank share that many lines; the first of them stays and the
lines of the later ones go.  Overlapping and adjoining runs so add up to
maximal ones.  A suffix whose rank nobody shares cannot share a longer run and
leaves the sort, which shrinks it to the repeated part of the corpus.

A run of few lines goes too if it holds many words, such as a long paragraph.
Any number of lines can hold them, so ranks then grow by one line at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentikit.llm.frames import saved, without

ROW = "row of the document"
# Chinese and Japanese characters count as words of their own, as no spaces part them.
WORD = r"[\u3040-\u9FFF]|[^\x20\x09-\x0D\u3040-\u9FFF]+"


def shared_ranks(pairs: DataFrame) -> DataFrame:
    """Rank the distinct (rank, next) pairs that occur more than once, in order.

    The pairs are range-partitioned and numbered within their partition; the
    numbers of the partitions before are added.
    """
    repeated = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    ranged = saved(repeated.repartitionByRange("rank", "next").withColumn("part", F.spark_partition_id()), "line-ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = ranged.groupBy("part").agg(F.count("*").alias("n")).withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("part").orderBy("rank", "next"))
    numbered = ranged.withColumn("number", within).join(F.broadcast(offsets.select("part", "offset")), "part")
    return numbered.select("rank", "next", (F.col("number") + F.col("offset")).alias("new_rank"))


def candidate_runs(lines: DataFrame, min_lines: int, min_words: int | None) -> DataFrame:
    """Runs (row, doc_id, line, length) that must go if they stand earlier, with the rank that equal runs share.

    These are runs of ``min_lines`` lines, and shorter ones of at least
    ``min_words`` words.  ``lines`` has row, doc_id, line, rank, the line's
    number, and words, how many it holds.
    """

    def runs(suffixes: DataFrame, length: int) -> DataFrame:
        return suffixes.select("row", "doc_id", "line", "rank", F.lit(length).alias("length"))

    current, length, found = lines.withColumn("line_words", F.col("words")), 1, []
    while length < min_lines:
        step = min(length, min_lines - length)
        if min_words is not None:
            found.append(runs(current.where(F.col("words") >= min_words), length))
            step = 1
        following = current.select("row", (F.col("line") - step).alias("line"), F.col("rank").alias("next"), F.col("words").alias("next_words"))
        words = (F.col("line_words") + F.col("next_words")).alias("words")
        pairs = saved(current.join(following, ["row", "line"]).select("row", "doc_id", "line", "rank", "next", "line_words", words), "line-pairs")
        ranked = pairs.join(shared_ranks(pairs), ["rank", "next"])
        kept = ranked.select("row", "doc_id", "line", F.col("new_rank").alias("rank"), "line_words", "words")
        current, length = saved(kept, "line-suffixes"), length + step
    return reduce(DataFrame.union, found, runs(current, length))


def remove_repeated_runs(docs: DataFrame, min_lines: int = 3, min_words: int | None = 50) -> DataFrame:
    """``docs`` without the lines of later copies of runs of at least ``min_lines`` lines or ``min_words`` words.

    Without ``min_words`` only the number of lines counts.
    Earlier means a smaller doc_id, then an earlier line; null doc_ids come
    last, and rows of equal doc_id are told apart in a fixed order.  Runs may
    repeat within one document.  Adds n_lines and removed_lines (from 0, in
    order).  A null text counts as one empty line and stays null.
    """
    numbered = without(docs, ["n_lines", "removed_lines"]).withColumn(ROW, F.monotonically_increasing_id())
    numbered = saved(numbered, "line-documents")
    split = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    words = (lambda x: F.lit(0)) if min_words is None else (lambda x: F.least(F.regexp_count(x, F.lit(WORD)), F.lit(min_words)))
    figures = F.transform(split, lambda x: F.struct(F.xxhash64(x).alias("rank"), words(x).alias("words")))
    lines = numbered.select(F.col(ROW).alias("row"), "doc_id", F.posexplode(figures).alias("line", "figures"))
    lines = saved(lines.select("row", "doc_id", "line", "figures.*"), "line-numbers")
    runs = candidate_runs(lines, min_lines, min_words)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "line")
    first = runs.groupBy("length", "rank").agg(F.min(place).alias("first"))
    later = runs.join(first, ["length", "rank"]).where(place > F.col("first"))
    covered = later.select("row", F.explode(F.sequence("line", F.col("line") + F.col("length") - 1)).alias("line"))
    removed = covered.groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("removed_lines"))
    found = numbered.join(removed.withColumnRenamed("row", ROW), ROW, "left")
    gone = F.coalesce("removed_lines", F.array().cast("array<int>"))
    marks = F.map_from_arrays(gone, F.transform(gone, lambda x: F.lit(True)))
    kept = F.array_join(F.filter(split, lambda x, i: F.try_element_at(marks, i).isNull()), "\n")
    text = F.when(F.col("text").isNull() | (F.size(gone) == 0), F.col("text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col(c) for c in numbered.columns if c != ROW]
    return found.select(*columns, F.size(split).cast("long").alias("n_lines"), gone.alias("removed_lines"))
