"""Test ratings that have a unique solution against a dense Newton solver and a sequential daily Elo loop."""

from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from matchlake.plans.models.elo import run_daily_hero_elo
from matchlake.plans.models.ratings import (
    run_adjusted_pair_effects,
    run_hero_strength_ratings,
)
from tests import brute_force
from tests.support import (
    hero,
    match,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)


def read_regular_matches(data_dir: str) -> list[dict]:
    known_hero_ids = {row["id"] for row in read_table_rows(data_dir, "heroes")}
    return [
        row
        for row in read_table_rows(data_dir, "public_matches")
        if brute_force.is_regular(row, known_hero_ids)
    ]


def fit_by_newton(
    rows: list[dict], group_sizes: list[int], penalty: float
) -> dict[tuple, tuple[int, float]]:
    """Fit L2-regularized logistic regression and return (match count, odds ratio) per group of teammates.

    The empty group is the intercept, which represents the Radiant side advantage.
    """
    sparse_features = [Counter({(): 1}) for _ in rows]
    for row, row_features in zip(rows, sparse_features):
        for team, sign in (("radiant_team", 1), ("dire_team", -1)):
            row_features.update(
                {
                    group: sign
                    for size in group_sizes
                    for group in combinations(sorted(row[team]), size)
                }
            )
    groups = sorted(set().union(*sparse_features))
    features = np.array(
        [[row_features[group] for group in groups] for row_features in sparse_features],
        float,
    )
    labels = np.array([row["radiant_win"] for row in rows])
    penalty_matrix = np.diag([penalty * bool(group) for group in groups])
    weights = np.zeros(len(groups))
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features
            + penalty_matrix
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty_matrix @ weights
        )
    return dict(zip(groups, zip(np.count_nonzero(features, axis=0), np.exp(weights))))


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_strengths_minimize_regularized_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference = fit_by_newton(read_regular_matches(data_dir), [1], penalty=1)
    expected = [
        pytest.approx((*group, *stats, reference[()][1]), rel=1e-7)
        for group, stats in reference.items()
        if group
    ]
    assert collect_sorted_tuples(run_hero_strength_ratings(spark, data_dir)) == expected


def test_pair_effects_minimize_regularized_loss(spark, awkward_dir):
    reference = fit_by_newton(read_regular_matches(awkward_dir), [1, 2], penalty=100)
    expected = [
        pytest.approx((*group, *stats), rel=1e-7)
        for group, stats in reference.items()
        if len(group) == 2
    ]
    assert (
        collect_sorted_tuples(run_adjusted_pair_effects(spark, awkward_dir)) == expected
    )


def test_strengths_converge_with_imbalanced_outcomes(spark, awkward, tmp_path):
    rows = [
        row | {"radiant_win": index > 9}
        for index, row in enumerate(awkward["public_matches"])
    ]
    data_dir = write_tables(tmp_path, public_matches=rows, heroes=awkward["heroes"])
    reference = fit_by_newton(read_regular_matches(data_dir), [1], penalty=1)
    expected = [
        pytest.approx((*group, *stats, reference[()][1]), rel=1e-6)
        for group, stats in reference.items()
        if group
    ]
    assert collect_sorted_tuples(run_hero_strength_ratings(spark, data_dir)) == expected


@pytest.mark.parametrize("job", [run_hero_strength_ratings, run_adjusted_pair_effects])
def test_ratings_are_empty_unless_both_outcomes_occur(spark, tmp_path, job):
    rows = [match(1), match(2), match(3, radiant_win=None), match(4, [1], [2], False)]
    assert (
        job(
            spark,
            write_tables(
                tmp_path, public_matches=rows, heroes=list(map(hero, range(1, 11)))
            ),
        ).collect()
        == []
    )


def test_elo_applies_daily_updates_in_chronological_order(
    spark, either_size, awkward_dir
):
    rows = list(filter(brute_force.has_start, read_regular_matches(awkward_dir)))
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for day in sorted(set(map(brute_force.day_of, rows))):
        residuals_by_hero = defaultdict(list)
        for row in (row for row in rows if brute_force.day_of(row) == day):
            radiant_rating, dire_rating = (
                sum(ratings[hero_id] for hero_id in team)
                for team, _ in brute_force.sides(row)
            )
            radiant_win_prob = 1 / (1 + 10 ** ((dire_rating - radiant_rating) / 400))
            for (team, won), win_prob in zip(
                brute_force.sides(row), (radiant_win_prob, 1 - radiant_win_prob)
            ):
                for hero_id in team:
                    residuals_by_hero[hero_id].append(won - win_prob)
        for hero_id, residuals in residuals_by_hero.items():
            ratings[hero_id] += 32 * fmean(residuals)
            expected.append(
                (
                    hero_id,
                    day,
                    len(residuals),
                    pytest.approx(ratings[hero_id], rel=1e-12),
                )
            )
    assert collect_sorted_tuples(run_daily_hero_elo(spark, awkward_dir)) == sorted(
        expected, key=lambda row: row[:2]
    )
