"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, data_dir)`` and returns one DataFrame;
``data_dir`` holds documents, labels, benchmark and embeddings as
``<name>.parquet``.  Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.llm import context_model, decontamination, line_dedup, mixing, quality, repeated_text, simhash, token_counts, token_files, toxicity, vector_search
from sentikit.session import run_dir
from sentikit.sources.tables import read_table

# The tokenizer's id that ends a document in token files.
END_ID = 2


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, to budget training runs."""
    vocabulary = token_counts.zipf_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).drop("text")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3 in turn takes of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def token_file_digest(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files, read them back and say where each document lies in them."""
    spark = docs.sparkSession
    path = run_dir(spark, "token-files")
    tokenizer = Path(tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    token_files.write_token_files(docs, path, tokenizer, END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def written_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document in freshly written token files."""
    return token_file_digest(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash.group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def judge_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark spans and ``contaminated``: at least a twentieth of the words lies in them."""
    found = decontamination.find_benchmark_spans(docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.withColumn("n_hit", n_hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_contamination(docs, read_table(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


# A fifth of the documents, by checksum of the doc_id, is kept from training.
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"
QUALITY_THRESHOLD = 0.3


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(f"not ({HELD_OUT})")


def with_verdict(scored: DataFrame, threshold: float) -> DataFrame:
    verdict = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", verdict)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, from a model fitted on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_verdict(toxicity.score_toxicity(docs, training_labels(spark, data_dir)), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, from a model fitted on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_verdict(quality.score_quality(docs, training_labels(spark, data_dir)), QUALITY_THRESHOLD)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of earlier ones, and a digest of the rest."""
    found = repeated_text.find_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    # What lies between the removed runs, with the text's start and end as empty runs.
    edge = "array(named_struct('start', {0}, 'stop', {0}))"
    size = "cast(length(data) as bigint)"
    around = F.expr(f"concat({edge.format('0L')}, spans, {edge.format(size)})")
    kept = F.expr(
        "aggregate(sequence(1, size(around) - 1), cast('' as binary), (text, i) -> concat(text, "
        "substring(data, cast(around[i - 1].stop + 1 as int), cast(around[i].start - around[i - 1].stop as int))))"
    )
    figures = [F.expr(size).alias("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans")]
    return found.withColumn("around", around).select("doc_id", *figures, F.sha2(kept, 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document in runs found earlier, of three lines or fifty words and more, and a digest of the rest."""
    found = line_dedup.remove_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"), min_lines=3, min_words=50)
    return found.select("doc_id", "n_lines", F.size("removed_lines").cast("long").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


# Another fifth of the documents is kept from what language-model scoring learns.
UNSEEN = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 1, false)"


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by byte contexts and by single words, both learned from four fifths of them."""
    scores = context_model.score_texts(read_table(spark, data_dir, "documents"), ~F.expr(UNSEEN))
    return scores.select("doc_id", F.expr(UNSEEN).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
