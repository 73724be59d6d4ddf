"""Train/test splits.

``random_sides`` draws one seeded uniform number per row, so one pass gives
both sides and every row lands on exactly one.  Apply it straight after a
scan: the scan's partitioning is stable, so recomputing a lost partition
gives the same sides.  ``text_sides`` hashes the text itself, so equal texts
share a side on any cluster layout and in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
SPLIT_SEED = 11
TRAIN_FRACTION = 0.7
HASH_BUCKETS = 10_000


def random_sides(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED, side: str = "side"
) -> DataFrame:
    """Add ``side`` ('train' or 'test') by a seeded uniform draw per row."""
    return df.withColumn(side, F.when(F.rand(seed) < train_fraction, TRAIN).otherwise(TEST))


def text_bucket(text: str, salt: str) -> Column:
    """The first 32 bits of the MD5 of ``<salt>:<text>``."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(f"{salt}:"), F.col(text))), 1, 8), 16, 10).cast("long")


def text_sides(
    df: DataFrame,
    text: str = "review",
    train_fraction: float = TRAIN_FRACTION,
    salt: str = "split",
    side: str = "side",
) -> DataFrame:
    """Add ``side`` from the MD5 of ``<salt>:<text>``; equal texts share a side.

    The first 32 bits of the digest, modulo 10,000, below ``train_fraction``
    times 10,000 means training.  MD5 is available in every SQL engine, so
    the split can be reproduced outside Spark.
    """
    bucket = F.pmod(text_bucket(text, salt), F.lit(HASH_BUCKETS))
    return df.withColumn(side, F.when(bucket < int(train_fraction * HASH_BUCKETS), TRAIN).otherwise(TEST))


def sides(df: DataFrame, side: str = "side") -> tuple[DataFrame, DataFrame]:
    """The training and test rows of a DataFrame with a side column."""
    return df.where(F.col(side) == TRAIN).drop(side), df.where(F.col(side) == TEST).drop(side)
