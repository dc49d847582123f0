"""Small test cases with hand-computed results, independent of the jobs' SQL. API responses are synthetic."""

import math

import pytest

from matchlake.catalog import jobs
from tests.support import (
    START_EPOCH_SECONDS,
    make_delivery,
    hero,
    match,
    page,
    collect_sorted_tuples,
    write_tables,
)

HEROES = [hero(hero_id) for hero_id in range(1, 6)]

# Radiant wins all four matches, so heroes 1 to 4 have win rates of 75%, 75%, 0% and 50%. Hero 5 is never picked.
# Pair synergy is 25 for (1, 2), -37.5 for (1, 3) and (2, 3), 37.5 for (1, 4) and (2, 4), and -25 for (3, 4).
LEAGUE_MATCHES = [
    match(1, [1, 2], [3, 4]),
    match(2, [1, 2], [3, 4]),
    match(3, [2, 4], [1, 3]),
    match(4, [1, 4], [2, 3]),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        result_df = jobs()[job_name](
            spark, write_tables(tmp_path, **{"heroes": HEROES} | tables)
        )
        return collect_sorted_tuples(result_df.selectExpr(*columns or "*"))

    return run_job


def test_win_rate_uses_hero_name_as_of_match_start_time(run):
    snapshots = [
        (10, [hero(1, "Old")]),
        (20, [hero(1, "Overruled")]),
        (20, [hero(1, "New"), hero(2, "Added")]),
    ]
    pages = [
        page(index, heroes, fetched=offset)
        for index, (offset, heroes) in enumerate(snapshots)
    ]
    outcomes = [(9, True), (10, True), (19, False), (20, False)]
    matches = [
        match(offset, [1], [2], won, start_time=START_EPOCH_SECONDS + offset)
        for offset, won in outcomes
    ]
    assert run("hero_win_rate_as_of", public_matches=matches, hero_pages=pages) == [
        (1, "New", "might", 0, 1, 0.0),
        (1, "Old", "might", 1, 2, 50.0),
        (2, "Added", "might", 1, 1, 100.0),
    ]


def test_only_large_partner_lift_is_significant(run):
    # Hero 1 wins 30 of 40 matches with its partner and 10 of 40 without. Hero 3 wins 22 and 18, respectively.
    team_wins = [([1, 2], 30), ([1], 10), ([3, 4], 22), ([3], 18)]
    outcomes = [
        (team, match_index < wins)
        for team, wins in team_wins
        for match_index in range(40)
    ]
    matches = [
        match(match_id, team, [], won) for match_id, (team, won) in enumerate(outcomes)
    ]
    standard_error = math.sqrt(0.5 * 0.5 * (1 / 40 + 1 / 40))
    assert run("partner_lift_significance", public_matches=matches) == [
        (1, 2, 40, 30, 40, 10, pytest.approx(0.5 / standard_error), True),
        (3, 4, 40, 22, 40, 18, pytest.approx(0.1 / standard_error), False),
    ]


def test_backtest_buckets_holdout_matches_by_historical_synergy(run):
    # Radiant's synergy advantages are 25 + 25, -37.5 - 37.5, 25 + 37.5 + 37.5, and 0.
    holdout = [
        match(5, [1, 2], [3, 4]),
        match(6, [1, 3, 3], [2, 4], False),
        match(7, [1, 2, 4], None),
        match(8, [5], []),
    ]
    actual = run(
        "synergy_backtest",
        public_matches=[*LEAGUE_MATCHES, *holdout, match(9, radiant_win=None)],
    )
    assert actual == [(-80, 1, 0), (0, 1, 1), (50, 1, 1), (100, 1, 1)]


def test_hero_sets_with_support_of_five_and_their_subsets_are_frequent(run):
    # Ten teams contain a known hero. Hero 1 is in nine of them, hero 2 in five and hero 3 in six.
    matches = [
        match(n, [1, 2, 3, 99], [1, 4] if n else [3], n < 3) for n in range(5)
    ] + [match(5, [99], None)]
    assert run("frequent_hero_sets", public_matches=matches) == [
        ("1,2", 2, 5, 3, pytest.approx(0.5 / (0.9 * 0.5))),
        ("1,2,3", 3, 5, 3, pytest.approx(0.5 / (0.9 * 0.5 * 0.6))),
        ("1,3", 2, 5, 3, pytest.approx(0.5 / (0.9 * 0.6))),
        ("2,3", 2, 5, 3, pytest.approx(0.5 / (0.5 * 0.6))),
    ]


def test_lineups_are_clustered_by_following_most_played_neighbour(run):
    teams = (
        [[1, 2, 3, 4, 5]] * 3
        + [[1, 2, 3, 4, 6]] * 2
        + [[7, 6, 3, 2, 1], [9, 20, 21, 22, 23], [10, 20, 21, 22, 23]]
    )
    assert run(
        "lineup_families",
        public_matches=[match(n, team, [1]) for n, team in enumerate(teams)],
    ) == [
        ("1,2,3,4,5", 3, "1,2,3,4,5", 0, 3, 6),
        ("1,2,3,4,6", 2, "1,2,3,4,5", 1, 3, 6),
        ("1,2,3,6,7", 1, "1,2,3,4,5", 2, 3, 6),
        ("10,20,21,22,23", 1, "10,20,21,22,23", 0, 2, 2),
        ("9,20,21,22,23", 1, "10,20,21,22,23", 1, 2, 2),
    ]


def test_lookback_recovers_late_matches_within_window(run):
    # With the cursor at 100, matches 98, 97 and 60 arrive late. Match 50 is already stored, and 99 is ineligible.
    late_matches = [match(98), match(97), match(60), match(50), match(99, lobby_type=0)]
    feed = [
        make_delivery(0, 1, match(100)),
        *(
            make_delivery(index, 2, version)
            for index, version in enumerate(late_matches, 1)
        ),
    ]
    actual = run("late_match_lookback", public_matches=[match(50)], match_feed=feed)
    assert actual == [(4, 2, pytest.approx(200 / 3)), (41, 3, 100.0)]


def test_synergy_is_shrunk_by_noise_fraction_of_variance(run):
    # The pair wins its four matches and each hero loses four alone: a synergy of 50, with a noise variance of 625.
    matches = [match(n, [1, 2], []) for n in range(4)] + [
        match(n, [1], [2], None) for n in range(4, 8)
    ]
    actual = run("shrunk_pair_synergy", public_matches=matches)
    assert actual == [(1, 2, 4, 50.0, 0.75, 37.5, pytest.approx(math.sqrt(0.75 * 625)))]


def test_picks_are_ranked_by_win_rate_plus_ally_synergy(run):
    drafts = [
        {"draft_id": 1, "ally_team": [1, 1, 99], "enemy_team": [3]},
        {"draft_id": 2},
    ]
    assert run(
        "draft_pick_recommendations", public_matches=LEAGUE_MATCHES, drafts=drafts
    ) == [
        (1, 1, 2, 75 + 25),
        (1, 2, 4, 50 + 37.5),
        (2, 1, 1, 75),
        (2, 2, 2, 75),
        (2, 3, 4, 50),
    ]


def test_ban_scores_include_matchup_advantage_over_allies(run):
    # Against hero 1, hero 2 wins one of two matches (expected win rate 50%) and hero 3 wins none (expected 12.5%).
    drafts = [{"draft_id": 1, "ally_team": [1], "enemy_team": [4]}]
    actual = run(
        "draft_ban_recommendations", public_matches=LEAGUE_MATCHES, drafts=drafts
    )
    assert actual == [(1, 1, 2, 75 + 37.5 + 0), (1, 2, 3, 0 - 25 - 12.5)]


def test_strongest_lineups_can_include_unobserved_teams(run):
    # Every pair of heroes from 8 to 13 wins its only match, except (8, 9), which never plays together.
    pairs = [[a, b] for a in range(8, 14) for b in range(a + 1, 14)][1:]
    matches = [match(match_id, pair, []) for match_id, pair in enumerate(pairs)]
    actual = run(
        "strongest_lineups",
        public_matches=matches,
        heroes=[hero(hero_id) for hero_id in range(8, 14)],
    )
    assert actual == [(1, "8,10,11,12,13", 500.0), (2, "9,10,11,12,13", 500.0)]
