"""The corpus pipeline on real tables with additional columns that operators also write."""

from pyspark.sql import functions as F

import corpus_pipeline
from sentikit.llm.mixing import mix_sources

CLASHING = ["score", "features", "items", "spans", "n_words", "n_hit", "contaminated", "fingerprint", "component_id", "n_shards", "blocks", "quota", "end", "size", "copies", "taken", "shard"]


def test_stages_keep_all_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING})
    columns, before = docs.columns, {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        rows = docs.collect()
        assert docs.columns == columns and rows, name
        same = [c for c in columns if c != "text"]
        assert all(r[c] == before[r["doc_id"]][c] for r in rows for c in same), name
    written = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert sorted(r["doc_id"] for r in written) == sorted(r["doc_id"] for r in rows)


def test_sources_are_mixed_beside_any_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({c: F.lit(1) for c in ("n_shards", "blocks", "quota", "q_source", "end")})
    mixed = mix_sources(docs)
    assert mixed.where("n_shards = 1 and end = 1 and q_source = 1").count() == docs.count()
