"""Churn, inbox, upload-header and scaling queries against expected-result SQL."""

import pytest

from sentikit.plans import  features, jobs
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_audit_matches_sql(spark, data_root, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(jobs.run_audit_job(spark, data_dir), data_dir, jobs.RUN_INPUT_FIGURES_SQL)


def test_audit_table_appends(spark, sf001, scratch):
    jobs.run_audit_job(spark, sf001, run_id="first", audit_path=f"{scratch}/audit")
    jobs.run_audit_job(spark, sf001, run_id="second", audit_path=f"{scratch}/audit")
    table = spark.read.parquet(f"{scratch}/audit")
    assert {r.run_id for r in table.select("run_id").distinct().collect()} == {"first", "second"}
