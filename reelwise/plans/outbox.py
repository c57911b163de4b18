"""The digest outbox: one message row per user and run, partitioned by run_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.releases import Release


def write_outbox(spark: SparkSession, messages: DataFrame, path: str, run_id: str) -> DataFrame:
    """Write the ``messages`` of one run into the outbox at ``path`` and return that run's stored rows.

    A rerun publishes new messages in place of the run's earlier ones, even if
    there are none now.  Other runs are untouched.
    """
    release = Release(spark, path, run_id)
    stored = release.write("messages", messages.select("run_id", "user_id", "subject", "body"))
    release.publish()
    return stored
