"""Inbox streams: stop and restart, replays, and equality with the batch queries."""

import pytest
from pyspark.sql import functions as F
from sentikit.sources.tables import REVIEW_INBOX_SCHEMA
from sentikit.streaming import inbox as streams


def _stage_files(inbox, folder, parts):
    """Write the inbox as several files, cut by batch_id, to arrive one after another."""
    edges = inbox.approxQuantile("batch_id", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *edges, None]
    pieces = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("batch_id") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col("batch_id") <= bounds[i + 1])
        pieces.append(inbox.where(cond))
    return pieces


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def inbox(spark, odd):
    return spark.read.parquet(f"{odd}/review_inbox.parquet")


def _arrive(pieces, src, start, upto):
    for i in range(start, upto):
        pieces[i].coalesce(1).write.parquet(f"{src}/part{i}")


def test_replayed_batch_changes_nothing(spark, inbox, scratch):
    updates = streams.batch_versions(inbox)
    write = streams._log_writer(f"{scratch}/log")
    write(updates, 0)
    first = streams.read_versions(spark, f"{scratch}/log", REVIEW_INBOX_SCHEMA)
    rows = first.collect()
    write(updates, 0)
    _same(streams.read_versions(spark, f"{scratch}/log", REVIEW_INBOX_SCHEMA), spark.createDataFrame(rows, first.schema))
