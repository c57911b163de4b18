"""Incremental upsert of daily arrivals into the clean ratings table.

The log is cut into daily batches by the UTC date of loaded_at and applied in
date order.  A batch is validated as the ingest does; its bad rows go to
``quarantine/day=<date>`` (replaced if the batch is redone) and its good rows
are merged into the target: per pair the winner is the latest rated_at, then
loaded_at, then rating, which is associative, so the result never depends on
where batch boundaries fall.

A day's merge rewrites only a small part of the table.  Pairs lie in buckets by
user.  Each commit adds the batch's winners as a small delta to every bucket,
and compacts one bucket in ``TURNS``: it merges all that is stored of them.  So
every bucket is compacted once in ``TURNS`` commits, and readers merge at most
that many files of it.

Readers are never blocked: a commit writes to a fresh folder and only then a
record ``_commits/seq=<n>`` with that folder and the days it applied.  A folder
without a record (a stopped merge) is ignored.  Consecutive pending days can be
merged in one commit (``days_per_commit``).
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.timeparts import utc_date
from reelwise.operators.ingest import good_ratings, quarantine_ratings
from reelwise.session import fresh_folder
from reelwise.sources.storage import read_json_if_any, write_partitions
from reelwise.sources.tables import read_raw_ratings

TARGET_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]
BUCKETS = 64
#: Commits between two compactions of a bucket.
TURNS = 16

COMMIT = "folder string, day string, rows long"


def committed_state(spark: SparkSession, target: str) -> tuple[dict[int, str], dict[str, int]]:
    """Folders by commit number, oldest first, and rows applied of each day by its ISO string."""
    commits = read_json_if_any(spark, f"{target}/_commits", f"{COMMIT}, seq int")
    # A few rows per applied day: bounded by the calendar span of the log.
    rows = sorted(commits.collect(), key=lambda r: r["seq"]) if commits else []
    return {r["seq"]: r["folder"] for r in rows}, {r["day"]: r["rows"] for r in rows}


def stored_rows(spark: SparkSession, folders: dict[int, str], due: int | None = None) -> DataFrame | None:
    """All stored rows that count, with their bucket: those since each bucket's last compaction.

    ``due`` restricts them to the buckets that commit ``due`` compacts.
    """
    latest = max(folders, default=0)
    parts = []
    for seq in range(max(1, latest - TURNS + 1), latest + 1):
        part = spark.read.parquet(folders[seq]).filter(F.pmod(F.lit(latest) - F.col("bucket"), F.lit(TURNS)) >= latest - seq)
        parts.append(part if due is None else part.filter(F.col("bucket") % TURNS == due % TURNS))
    return reduce(DataFrame.unionByName, parts) if parts else None


def winners(rows: DataFrame) -> DataFrame:
    """One row per pair: the latest rated_at, then loaded_at, then the highest rating."""
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(F.max(F.struct("rated_at", "loaded_at", "rating")).alias("w"))
        .select("user_id", "movie_id", "w.rating", "w.rated_at", "w.loaded_at")
    )


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The clean ratings as of the latest commit."""
    folders, _ = committed_state(spark, target)
    if not folders:
        raise ValueError(f"no batch has been applied to {target} yet")
    return winners(stored_rows(spark, folders)).select("user_id", "movie_id", "rating", "rated_at")


def apply_batches(
    spark: SparkSession, raw: DataFrame, target: str, days_per_commit: int = 366, max_commits: int | None = None
) -> None:
    """Apply every pending day of ``raw`` to ``target``, oldest first.

    A day is pending until all of its rows are applied; one that has got more
    rows since is merged again, which changes nothing for the rows already in.
    """
    folders, applied = committed_state(spark, target)
    day = utc_date("loaded_at")
    # One row per arrival day: bounded by the calendar span of the log.
    arrived = {r["d"].isoformat(): r["count"] for r in raw.groupBy(day.alias("d")).count().collect()}
    pending = sorted(d for d, rows in arrived.items() if applied.get(d) != rows)
    commits = 0
    for start in range(0, len(pending), days_per_commit):
        if max_commits is not None and commits >= max_commits:
            return
        chunk = pending[start : start + days_per_commit]
        batch = raw.filter(day.cast("string").isin(chunk))
        write_partitions(
            quarantine_ratings(batch).withColumn("day", utc_date("loaded_at")), f"{target}/quarantine", ["day"]
        )
        incoming = good_ratings(batch).select(*TARGET_COLUMNS)
        seq = max(folders, default=0) + 1
        compacted = stored_rows(spark, folders, due=seq)
        if compacted is not None:
            incoming = incoming.unionByName(compacted.select(*TARGET_COLUMNS))
        folder = f"{target}/commits/{seq}-{uuid.uuid4().hex[:12]}"
        bucketed = winners(incoming).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int"))
        bucketed.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        record = spark.createDataFrame([(folder, d, arrived[d]) for d in chunk], COMMIT)
        record.coalesce(1).write.mode("append").json(f"{target}/_commits/seq={seq}")
        folders[seq] = folder
        commits += 1


def incremental_ratings_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole log day by day, stopping once and resuming, and return the target."""
    target = f"{fresh_folder(spark, 'incremental')}/ratings"
    raw = read_raw_ratings(spark, base_dir)
    apply_batches(spark, raw, target, max_commits=1)
    apply_batches(spark, raw, target)
    return read_target(spark, target)
