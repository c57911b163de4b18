"""Top-k and row numbering.

Per-group top-k is written as ``row_number() <= k`` over a window, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle: each task
keeps only its local best k per group, so a hot group sends at most k rows per
task across the network.  A global top-k is ``orderBy().limit()``, which Spark
plans as ``TakeOrderedAndProject`` (a distributed partial top-k).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.session import fresh_folder
from reelwise.sources.storage import write_and_read


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the best ``k`` rows of each group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the best ``k`` rows overall, numbered 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, order: Sequence[Column], col_name: str, partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without sending them through one task.

    Rows are range-partitioned on the ordering, numbered inside each range,
    and shifted by the row count of all earlier ranges.  ``order`` must be a
    total order (unique per row) for the numbering to be deterministic.

    The ranges are stored first.  Their bounds come from a sample, and counting
    and numbering must see the same ones.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = write_and_read(df.sparkSession, ranged, fresh_folder(df.sparkSession, "numbered"))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per range partition: bounded by ``n``, so broadcasting it is safe.
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(col_name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
