"""Plain Python reference implementations of the per-match counting rules, used to verify the Spark jobs."""

from collections.abc import Iterator
from datetime import UTC, date, datetime


def sides(match: dict) -> list[tuple[list, bool]]:
    """Return a (team, won) pair for each side."""
    radiant_win = match["radiant_win"]
    return [
        (match["radiant_team"] or [], radiant_win is True),
        (match["dire_team"] or [], radiant_win is False),
    ]


def together(match: dict, *hero_ids: int) -> bool:
    return any(all(hero_id in team for hero_id in hero_ids) for team, _ in sides(match))


def won(match: dict, hero_id: int) -> bool:
    return any(side_won and hero_id in team for team, side_won in sides(match))


def lineups(match: dict) -> Iterator[tuple[tuple[int, ...], bool]]:
    """Yield (sorted hero IDs, won) for each team of exactly five distinct, non-null IDs."""
    for team, side_won in sides(match):
        if len(team) == len(set(team) - {None}) == 5:
            yield tuple(sorted(team)), side_won


def is_regular(match: dict, known_hero_ids: set[int]) -> bool:
    hero_ids = {hero_id for lineup, _ in lineups(match) for hero_id in lineup}
    return match["radiant_win"] is not None and len(hero_ids & known_hero_ids) == 10


def has_start(match: dict) -> bool:
    return (match["start_time"] or 0) > 0


def day_of(match: dict) -> date:
    return datetime.fromtimestamp(match["start_time"], UTC).date()


def format_ids(ids: tuple[int, ...]) -> str:
    return ",".join(map(str, ids))
