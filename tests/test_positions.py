"""Test position inference: recovery of known roles, lineup coverage, and invariance to outcomes and partitioning."""

import random
from collections import Counter

from matchlake.plans.lineups import positions
from matchlake.plans.lineups.positions import (
    POSITION_COLUMNS,
    lineup_positions,
    run_lineup_positions,
)
from matchlake.store.bundle import Bundle
from tests.support import (
    create_df,
    match,
    shrunken_limits,
    read_table_rows,
    collect_sorted_tuples,
)

FLEX_HERO_ID = 77


def generate_matches_with_known_roles(count: int) -> list[dict]:
    """Generate matches where a hero's role is the tens digit of its ID, except for one flex hero that fills any role."""
    rng = random.Random(1)

    def generate_team() -> list[int]:
        picks = rng.sample([10 * role + rng.randrange(6) for role in range(5)], 5)
        return [FLEX_HERO_ID, *picks[1:]] if rng.random() < 0.2 else picks

    return [
        match(match_id, generate_team(), generate_team(), rng.random() < 0.5)
        for match_id in range(count)
    ]


def test_recovers_known_roles_and_assigns_flex_hero_to_missing_role(spark):
    assignments = collect_sorted_tuples(
        lineup_positions(
            create_df(spark, "public_matches", generate_matches_with_known_roles(500))
        ),
        *POSITION_COLUMNS
    )
    roles = [{hero_id // 10 for hero_id in column} for column in zip(*assignments)]
    assert sorted(map(sorted, roles)) == [
        [role, FLEX_HERO_ID // 10] for role in range(5)
    ]


def test_positions_are_invariant_to_outcomes_sides_and_partitioning(spark):
    matches = generate_matches_with_known_roles(100)
    swapped_matches = [
        match(row["match_id"], row["dire_team"][::-1], row["radiant_team"], None)
        for row in reversed(matches)
    ]
    expected = collect_sorted_tuples(
        lineup_positions(create_df(spark, "public_matches", matches)).drop("wins")
    )
    with shrunken_limits(spark):
        assert (
            collect_sorted_tuples(
                lineup_positions(
                    create_df(spark, "public_matches", swapped_matches)
                ).drop("wins")
            )
            == expected
        )


def test_excludes_invalid_teams_and_assigns_out_of_vocabulary_heroes(
    spark, monkeypatch
):
    monkeypatch.setattr(positions, "BROADCAST_ROWS", 4)
    monkeypatch.setattr(positions, "MAX_HEROES", 3)
    teams = [
        [1, 2, 3, 4, 5],
        [2**31 - 1, 0, -7, 2, 1],
        None,
        [1, 2, 3, 4],
        [1, 1, 2, 3, 4],
        [1, 2, 3, 4, None],
    ]
    rows = collect_sorted_tuples(
        lineup_positions(
            create_df(
                spark,
                "public_matches",
                [match(match_id, team, []) for match_id, team in enumerate(teams)],
            )
        )
    )
    assert [(*row[:3], sorted(row[3:])) for row in rows] == [
        ("-7,0,1,2,2147483647", 1, 1, sorted(teams[1])),
        ("1,2,3,4,5", 1, 1, teams[0]),
    ]


def test_sample_heroes_usually_play_their_most_frequent_position(
    spark, medium_dir, tmp_path
):
    rows = run_lineup_positions(spark, medium_dir, str(tmp_path)).collect()
    team_counts = Counter()
    win_counts = Counter()
    matches = read_table_rows(medium_dir, "public_matches")
    teams = [
        row[side] or [] for row in matches for side in ("radiant_team", "dire_team")
    ]
    lineup_counts = Counter(
        tuple(sorted(team))
        for team in teams
        if len(team) == len(set(team) - {None}) == 5
    )
    assert {tuple(sorted(row[3:])): row.teams for row in rows} == lineup_counts and len(
        rows
    ) == len(lineup_counts)
    for row in rows:
        for position, hero_id in enumerate(row[3:], 1):
            team_counts[hero_id, position] += row.teams
            win_counts[hero_id, position] += row.wins
    top_position_counts = {
        hero_id: max(team_counts[hero_id, position] for position in range(1, 6))
        for hero_id, _ in team_counts
    }
    assert sum(top_position_counts.values()) >= 0.75 * team_counts.total()
    records = Bundle(spark, str(tmp_path / "positions")).members()["hero_records"]
    assert collect_sorted_tuples(records.drop("win_rate")) == sorted(
        (*key, team_counts[key], win_counts[key]) for key in team_counts
    )
