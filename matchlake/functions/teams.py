"""Column expressions for the two team arrays of hero ids.

A team can be null, contain nulls or duplicates, have any length and share ids with the opposing team. None of
these expressions uses a lambda, so they all support whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEAM_SIZE = 5


def hero_set(team: str) -> Column:
    """Return a team's distinct non-null ids, or an empty array for a null team."""
    return F.expr(f"array_except(coalesce({team}, array()), array(CAST(NULL AS INT)))")


def sorted_hero_set(team: str) -> Column:
    """Return the `hero_set` in ascending order."""
    return F.sort_array(hero_set(team))


def is_valid_lineup(team: str) -> Column:
    """Check whether the team has exactly five elements, all distinct and non-null. Never returns null."""
    return F.expr(f"size({team}) <=> {TEAM_SIZE}") & (
        F.size(hero_set(team)) == TEAM_SIZE
    )


def sorted_lineup(team: str) -> Column:
    """Sort a lineup's ids in ascending order. The array is rebuilt with non-nullable elements to avoid boxing."""
    slots = ", ".join(f"coalesce(get({team}, {slot}), 0)" for slot in range(TEAM_SIZE))
    return F.expr(f"sort_array(array({slots}))")


def lineup(team: str) -> Column:
    """Return the team's ids in ascending order if it is a valid lineup, otherwise null."""
    return F.when(is_valid_lineup(team), sorted_lineup(team))


def concat_teams() -> Column:
    """Concatenate both teams, radiant first, keeping null elements and duplicates."""
    return F.expr(
        "concat(coalesce(radiant_team, array()), coalesce(dire_team, array()))"
    )


def has_valid_lineups() -> Column:
    """Check whether both teams are valid lineups with no ids in common. Never returns null."""
    has_valid_sizes = F.expr(
        f"size(radiant_team) <=> {TEAM_SIZE} AND size(dire_team) <=> {TEAM_SIZE}"
    )
    return has_valid_sizes & (
        F.size(hero_set("concat(radiant_team, dire_team)")) == 2 * TEAM_SIZE
    )


def contains_hero(team: str, hero: str) -> Column:
    """Check whether the team contains the hero. Unlike `array_contains`, never returns null."""
    return F.expr(f"array_contains({team}, {hero}) IS TRUE")


def on_same_team(*heroes: str) -> Column:
    """Check whether either team contains all the given heroes (for one hero, whether it played). Never returns null."""
    on_radiant = on_dire = F.lit(True)
    for hero in heroes:
        on_radiant = on_radiant & contains_hero("radiant_team", hero)
        on_dire = on_dire & contains_hero("dire_team", hero)
    return on_radiant | on_dire


def has_won(hero: str) -> Column:
    """Check whether the hero is on the winning team. False if the outcome is unknown."""
    return contains_hero(
        "CASE WHEN radiant_win THEN radiant_team WHEN NOT radiant_win THEN dire_team END",
        hero,
    )


def result_label() -> Column:
    """Map the `won` flag to 'Win' or 'Loss'."""
    return F.expr("IF(won, 'Win', 'Loss')")


def format_ids(ids: str) -> Column:
    """Format an array of ids as a comma-separated string."""
    return F.expr(f"array_join(CAST({ids} AS ARRAY<STRING>), ',')")
