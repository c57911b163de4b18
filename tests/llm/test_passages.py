"""The filter for repeated passages holds few grams that occur once."""

import numpy as np

from reelwise.llm import passages


def test_filter_tells_picked_grams_apart(spark):
    data = np.random.default_rng(1).integers(97, 123, 600_000).astype(np.uint8)
    grams = np.unique(np.concatenate([g for g, *_ in passages.picks(data)]))
    noted = np.random.default_rng(2).random(len(grams)) < 0.2
    rows = spark.createDataFrame([(g,) for g in grams[noted].view(np.int64).tolist()], "gram long")
    held = passages._held(grams, passages._bit_filter(rows))
    assert held[noted].all()
    assert held[~noted].mean() < 0.15
