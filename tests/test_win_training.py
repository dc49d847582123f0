"""The win model is trained only on hero picks, which are encoded compactly."""

import numpy as np
import pytest

from matchlake.learning.descent import minimize
from matchlake.learning.outcomes import build_training_blocks
from matchlake.operators.roster import Roster
from tests.support import create_df, match


def test_blocks_use_under_twenty_bytes_per_match_and_keep_only_known_heroes_on_one_team(
    spark,
):
    rows = [
        *map(match, range(100)),
        match(100, [1, 1, 2, None, 99], [2, 3]),
        match(101, None, []),
    ]
    blocks = build_training_blocks(
        create_df(spark, "public_matches", rows), Roster.of(range(1, 11))
    ).collect()
    assert sum(len(block.radiant_win) for block in blocks) == 102
    assert sum(len(block.radiant) + len(block.dire) for block in blocks) == 1002
    assert sum(len(field) for block in blocks for field in block) < 20 * 102


@pytest.mark.parametrize("distance", [0.01, 500])
def test_minimize_converges_to_near_and_distant_minima(distance):
    curvatures = np.geomspace(1, 100, 8)

    def compute_loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        return 1 + curvatures @ (point - distance) ** 2 / 2, curvatures * (
            point - distance
        )

    assert minimize(compute_loss_and_gradient, np.zeros(8), 1e-12) == pytest.approx(
        distance, rel=1e-5
    )
