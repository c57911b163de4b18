"""Row numbers are exact whatever columns the rows carry."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelwise.operators.topk import number_rows


def test_numbers_are_exact_with_columns_outside_the_order(spark):
    rows = spark.range(100_000).select((F.col("id") * 7919 % 100_003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    numbered = number_rows(rows, [F.asc("k")], "n", partitions=12)
    figures = numbered.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert tuple(figures) == (1, 100_000, 100_000)
    pairs = numbered.orderBy("n").select("k").toPandas()["k"]
    assert pairs.is_monotonic_increasing
