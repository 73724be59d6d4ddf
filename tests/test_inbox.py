"""Latest inbox versions and the merged predictions table."""

import datetime as dt
from sentikit.plans.jobs import current_predictions
from sentikit.sources.tables import REVIEW_INBOX, REVIEW_INBOX_SCHEMA, stream_table

T0 = dt.datetime(2025, 1, 1, 10, 0)
T1 = dt.datetime(2025, 1, 1, 11, 0)


def _inbox(spark, rows):
    return spark.createDataFrame(rows, REVIEW_INBOX_SCHEMA)


def test_stream_follows_only_its_own_table(spark, sf0001, scratch):
    inbox = spark.read.parquet(f"{sf0001}/review_inbox.parquet")
    inbox.limit(3).write.parquet(f"{scratch}/review_inbox.parquet")
    inbox.limit(5).write.parquet(f"{scratch}/review_inbox_old.parquet")
    followed = stream_table(spark, scratch, REVIEW_INBOX, REVIEW_INBOX_SCHEMA)
    query = followed.writeStream.format("memory").queryName("followed").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("followed").count() == 3
