"""Synthetic league data with known effects that the models should recover.

Heroes 1 to 15 and 16 to 30 form two groups, and most teams are drawn from a single group. CHAMPION raises the win
probability, LAGGARD lowers it, and DUO raises it only when both heroes are on the same team. STALLER increases
match duration and FAVOURITE is associated with higher rank tiers.
"""

import math
import random

from tests.support import hero, match

HERO_GROUPS = [list(range(1, 16)), list(range(16, 31))]
CHAMPION = 1
LAGGARD = 2
STALLER = 3
FAVOURITE = 4
DUO = {5, 6}
HEROES = [hero(hero_id) for group in HERO_GROUPS for hero_id in group]

EDGE_CASE_MATCHES = [
    match(
        -1,
        None,
        None,
        None,
        duration=None,
        lobby_type=None,
        game_mode=None,
        avg_rank_tier=None,
    ),
    match(-2, [], [None, 0, 999], duration=-1, avg_rank_tier=0.0),
    match(
        -3,
        [7, 7, 8],
        [8] + HERO_GROUPS[1],
        False,
        duration=0,
        game_mode=-5,
        avg_rank_tier=math.nan,
    ),
]


def _team(rng: random.Random, excluded_ids: list[int]) -> list[int]:
    pool = (
        HERO_GROUPS[0] + HERO_GROUPS[1]
        if rng.random() < 0.3
        else rng.choice(HERO_GROUPS)
    )
    return rng.sample([hero_id for hero_id in pool if hero_id not in excluded_ids], 5)


def _team_strength(team: list[int]) -> float:
    return 1.2 * (CHAMPION in team) - 1.2 * (LAGGARD in team) + 2.0 * DUO.issubset(team)


def generate_league_matches(match_ids: range) -> list[dict]:
    rng, rows = random.Random(match_ids.start), []
    for match_id in match_ids:
        radiant = _team(rng, [])
        dire = _team(rng, radiant)
        radiant_win = rng.random() < 1 / (
            1 + math.exp(_team_strength(dire) - _team_strength(radiant))
        )
        duration = round(
            2000 * rng.lognormvariate(0.4 * (STALLER in radiant + dire), 0.1)
        )
        tier = rng.gauss(35 + 25 * (FAVOURITE in radiant + dire), 4)
        rows.append(
            match(
                match_id,
                radiant,
                dire,
                radiant_win,
                duration=duration,
                avg_rank_tier=tier,
            )
        )
    return rows
