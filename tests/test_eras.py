"""Test era segmentation against a brute-force search, and check its tie-breaking rules."""

import math
from datetime import date
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from matchlake.plans.reports.eras import find_optimal_segmentation
from tests.support import match, collect_sorted_tuples

DAY = 86_400
DAILY_COUNTS = st.tuples(*[st.sampled_from([0, 1, 4, 30])] * 3).filter(any)


def reference_split(counts: np.ndarray, era_penalty: float) -> list[tuple[int, int]]:
    def compute_cost(boundaries: tuple[int, ...]) -> float:
        eras = [counts[start:end].sum(axis=0) for start, end in pairwise(boundaries)]
        return round(
            sum(
                era_penalty + sum(c * math.log(era.sum() / c) for c in era if c)
                for era in eras
            ),
            8,
        )

    n_days = len(counts)
    segmentations = [
        (0, *changepoints, n_days)
        for size in range(n_days)
        for changepoints in combinations(range(1, n_days), size)
    ]
    return [
        (start, end - 1)
        for start, end in pairwise(min(segmentations, key=compute_cost))
    ]


@given(st.lists(DAILY_COUNTS, min_size=1, max_size=7), st.integers(0, 5))
def test_segmentation_matches_brute_force(daily_counts, era_penalty):
    assert find_optimal_segmentation(
        np.array(daily_counts), era_penalty
    ) == reference_split(np.array(daily_counts), era_penalty)


def test_ties_prefer_fewer_eras_then_earlier_changepoints():
    assert find_optimal_segmentation(np.array([[1, 2], [2, 4], [3, 6]]), 0) == [(0, 2)]
    assert find_optimal_segmentation(np.array([[30, 0], [1, 1], [0, 30]]), 9) == [
        (0, 0),
        (1, 2),
    ]
