"""Plan shape: one scan for a profile, no Python in the text path, pruned scans."""

import contextlib
import io
import re

from sentikit.plans import corpus, features, models


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE))


def test_null_profile_scans_once(spark, sf001):
    plan = plan_text(corpus.null_profile(spark, sf001))
    assert scans(plan) == 1


def test_text_and_hashing_path_stays_in_the_jvm(spark, sf001):
    for df in (
        corpus.clean_review_text(spark, sf001),
        corpus.remove_stop_words(spark, sf001),
        features.hashed_term_frequency(spark, sf001),
        features.tfidf_feature_set(spark, sf001),
    ):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_word_counts_read_two_columns_once(spark, sf001):
    plan = plan_text(corpus.word_frequencies(spark, sf001))
    assert scans(plan) == 1
    assert "ReadSchema: struct<review:string,sentiment:string>" in plan
    assert "PushedFilters: [IsNotNull(review), IsNotNull(sentiment)]" in plan


def test_split_reads_only_job_columns(spark, sf001):
    plan = plan_text(models.train_test_split(spark, sf001))
    assert "ReadSchema: struct<review_id:bigint,review:string,sentiment:string>" in plan


def test_latest_versions_pre_aggregate_before_the_shuffle(spark, sf001):
    from sentikit.plans import jobs

    plan = plan_text(jobs.latest_inbox_versions(spark, sf001))
    tree = plan.split("\n\n")[0]
    exchange = tree.index("Exchange")
    assert "Aggregate" in tree[exchange:], tree
