"""Training data is packed into a few large blocks that are distributed evenly across cores."""

import numpy as np
import pytest

from matchlake.learning import outcomes
from matchlake.operators.partitioning import core_count
from matchlake.operators.roster import Roster


def test_rare_team_sizes_share_a_block_and_partitions_are_balanced_across_cores(spark):
    matches_df = spark.range(240_000, numPartitions=1).selectExpr(
        "id % 2 = 0 AS radiant_win",
        "sequence(1, IF(id % 1000 = 0, 4, 5)) AS radiant_team",
        "sequence(6, 10) AS dire_team",
    )
    blocks_rdd = outcomes.build_training_blocks(matches_df, Roster.of(range(1, 11)))
    sizes_by_partition = (
        blocks_rdd.map(lambda block: len(block.radiant_win)).glom().collect()
    )
    assert (
        sorted(size for block_sizes in sizes_by_partition for size in block_sizes)
        == [240, 9760] + [10_000] * 23
    )
    assert len(sizes_by_partition) == min(core_count(matches_df), 25)
    assert max(map(len, sizes_by_partition)) - min(map(len, sizes_by_partition)) <= 1


@pytest.mark.parametrize("length", [3, 2000])
@pytest.mark.parametrize("depth", [0, 1, 5])
def test_gather_sum_and_scatter_add_match_naive_sums_for_small_and_large_blocks(
    depth, length
):
    rng = np.random.default_rng(1)
    weights = rng.random(20)
    indices = rng.integers(20, size=(depth, length))
    assert outcomes._gather_sum(weights, indices) == pytest.approx(
        weights[indices].sum(axis=0)
    )
    for updates in (-1, rng.random(length)):
        outcomes._scatter_add(sums := np.zeros(20), indices, updates)
        assert sums == pytest.approx(
            [((indices == index) * updates).sum() for index in range(20)]
        )
