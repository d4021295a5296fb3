"""Trees grown over many blocks of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolake.operators import trees


@pytest.mark.parametrize("seed", [None, 42])
def test_nodes_split_over_blocks_or_in_one_task_give_the_same_tree(spark, seed):
    k = np.arange(2100)
    x = np.stack([k % 50, k * 7 % 11, k // 700]).astype("u1")
    y = x[0] * (1.0 + x[2]) + 40 * (x[1] > 4) + k * 13 % 21
    blocks = spark.sparkContext.parallelize([(b, x[:, b::5], y[b::5]) for b in range(5)], 3)
    whole, mixed, wide = (trees.grow_trees(blocks, 2100, range(3), 6, seed, branch) for branch in (5000, 300, 0))
    for one, *others in zip(whole, mixed, wide):
        values = one["value"][trees.descend(one, x, 6)]
        assert len(np.unique(values)) > 20 and ((values - y) ** 2).mean() < 0.1 * y.var()
        for other in others:
            assert len(other) == len(one)
            assert other["value"][trees.descend(other, x, 6)] == pytest.approx(values)


def test_few_values_have_a_bin_each_and_many_share_bins_evenly(spark):
    rows = spark.range(0, 30_000, 1, 3).select(F.array((F.col("id") == 17).cast("double"), F.sqrt("id"), F.lit(5.0)).alias("x"))
    rare, many, constant = trees.bin_edges(rows, 3, 30_000)
    assert rare.tolist() == [0.5] and not len(constant) and len(many) == trees.BINS - 1
    sizes = np.bincount(np.searchsorted(many, np.sqrt(np.arange(30_000))))
    assert sizes.max() < 1.1 * 30_000 / (trees.BINS - 1)
