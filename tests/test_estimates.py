"""Test quantiles, samples and bootstrap intervals against exact values and naive resampling."""

import math

import numpy as np
import pytest

from matchlake.operators.tallies import filter_known_heroes, pair_tally
from matchlake.plans.reports.bootstrap import bootstrap_synergy_intervals
from matchlake.plans.reports.breakdowns import run_approx_duration_quantiles
from matchlake.plans.reports.evidence import sampled_pair_win_rates
from matchlake.sources.tables import read_matches_and_heroes
from tests import brute_force
from tests.support import collect_sorted_tuples


def test_duration_quantiles_match_exact_order_statistics(spark, awkward, awkward_dir):
    rows_with_duration = [
        row for row in awkward["public_matches"] if (row["duration"] or 0) > 0
    ]
    expected = []
    for hero_id in (row["id"] for row in awkward["heroes"]):
        hero_matches = [
            row for row in rows_with_duration if brute_force.together(row, hero_id)
        ]
        for result, won in (("Loss", False), ("Win", True)):
            if durations := sorted(
                row["duration"]
                for row in hero_matches
                if brute_force.won(row, hero_id) == won
            ):
                quantiles = [
                    durations[math.ceil(q * len(durations)) - 1]
                    for q in (0.1, 0.5, 0.9, 0.99)
                ]
                expected.append((hero_id, result, len(durations), *quantiles))
    assert collect_sorted_tuples(
        run_approx_duration_quantiles(spark, awkward_dir)
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_ten_percent_sample_is_within_margin_of_error_and_deterministic(
    spark, request, tables
):
    matches, heroes = read_matches_and_heroes(spark, request.getfixturevalue(tables))
    exact = {
        (row.id1, row.id2): row
        for row in filter_known_heroes(
            pair_tally(matches), heroes, "id1", "id2"
        ).collect()
    }
    sampled = {
        (row.id1, row.id2): row
        for row in sampled_pair_win_rates(matches, heroes).collect()
    }
    errors = [
        abs(row.win_pct - 100 * exact[key].wins / exact[key].total) / row.margin
        for key, row in sampled.items()
    ]
    assert np.mean(np.array(errors) <= 1) >= 0.9
    for key, row in exact.items():
        if row.total >= 300:
            assert abs(sampled[key].sample_total - row.total / 10) <= 1.8 * math.sqrt(
                row.total
            )
    assert set(sampled_pair_win_rates(matches.repartition(5), heroes).collect()) == set(
        sampled.values()
    )


def test_bootstrap_intervals_agree_with_match_level_resampling(
    spark, awkward, awkward_dir
):
    rows = awkward["public_matches"]
    weights = np.random.default_rng(0).multinomial(
        len(rows), [1 / len(rows)] * len(rows), 4000
    )

    def compute_win_rates(*hero_ids: int) -> np.ndarray:
        played = np.array([brute_force.together(row, *hero_ids) for row in rows])
        won = played & [brute_force.won(row, hero_ids[0]) for row in rows]
        return 100 * (weights @ won) / (weights @ played)

    matches, heroes = read_matches_and_heroes(spark, awkward_dir)
    intervals = collect_sorted_tuples(bootstrap_synergy_intervals(matches, heroes))
    eligible_pairs = filter_known_heroes(
        pair_tally(matches), heroes, "id1", "id2"
    ).filter("total >= 100")
    assert intervals and [row[:3] for row in intervals] == collect_sorted_tuples(
        eligible_pairs, "id1", "id2", "total"
    )
    for id1, id2, _, *bounds in intervals:
        low, high = np.quantile(
            compute_win_rates(id1, id2)
            - (compute_win_rates(id1) + compute_win_rates(id2)) / 2,
            [0.025, 0.975],
        )
        assert bounds == pytest.approx([low, high], abs=(high - low) / 8)
    assert (
        collect_sorted_tuples(
            bootstrap_synergy_intervals(matches.repartition(3), heroes)
        )
        == intervals
    )
