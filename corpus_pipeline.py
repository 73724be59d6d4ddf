"""From raw documents to token files for training.

Documents of low quality go, one document of every near-duplicate group stays,
documents that repeat benchmark passages go, sources are mixed to their target
weights, and the mix is written as compressed token ids.  Each stage takes
``(spark, docs, data_dir)`` and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentikit.llm import mixing, quality, queries, simhash
from sentikit.llm.frames import put_aside, put_back, saved
from sentikit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    texts, names = put_aside(docs, ["doc_id", "text"])
    scored = quality.score_quality(texts, queries.training_labels(spark, data_dir))
    return put_back(scored.where(scored["score"] >= queries.QUALITY_THRESHOLD), docs.columns, names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest doc_id."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage worth a twentieth of their words."""
    texts, names = put_aside(docs, ["doc_id", "text"])
    judged = queries.judge_contamination(texts, read_table(spark, data_dir, "benchmark"))
    return put_back(judged.where("not contaminated"), docs.columns, names)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the written token files."""
    return queries.token_file_digest(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
