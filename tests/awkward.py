"""Generate small random test tables in which every known edge case is frequent. All data is synthetic."""

import json
import random

from tests.support import START_EPOCH_SECONDS, make_delivery, hero, match, page

HERO_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 20, 21, 100, 101, 102, 103]
UNKNOWN_HERO_IDS = [0, -3, 55, 2**31 - 1]
HOT_LINEUP = [2, 10, 11, 20, 100]
HERO_NAMES = ["Twin", "Twin", "twin", "Twin ", None, None, "Café", "Café", "雪"]


def _team(rng: random.Random, pool: list[int]) -> list | None:
    roll = rng.random()
    if roll < 0.04:
        return None
    if roll < 0.2:
        return rng.choices(
            [*HERO_IDS, *UNKNOWN_HERO_IDS, None],
            k=rng.choice([0, 1, 3, 5, 5, 5, 7, 12]),
        )
    return rng.sample(HOT_LINEUP if roll < 0.45 else pool, 5)


def _generate_match(
    rng: random.Random, match_id: int | None, offset_seconds: int
) -> dict:
    def maybe_edge_case(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    pool = rng.sample(HERO_IDS, 10)
    return match(
        match_id,
        _team(rng, pool[:5]),
        _team(rng, pool[5:]),
        maybe_edge_case(rng.random() < (0.8 if 1 in pool[:5] else 0.45), None),
        start_time=maybe_edge_case(
            START_EPOCH_SECONDS + offset_seconds, None, 0, -5, START_EPOCH_SECONDS
        ),
        duration=maybe_edge_case(
            rng.randrange(1500, 3000, 100), None, 0, -1, 2**31 - 1
        ),
        lobby_type=maybe_edge_case(7, None, 0),
        game_mode=maybe_edge_case(22, None, 23, -1),
        avg_rank_tier=maybe_edge_case(
            rng.randrange(40, 350) / 4, None, 0.0, -0.0, 10.0, 50.0, 90.0, 89.99
        ),
        num_rank_tier=maybe_edge_case(5, None),
    )


def _generate_matches(rng: random.Random) -> list[dict]:
    rows, offset_seconds = [_generate_match(rng, -7, 0), _generate_match(rng, 0, 0)], 0
    for i in range(900):
        offset_seconds += rng.choice([0, 60, 900, 900, 3600, 3601, 7200])
        match_id = 8_000_000_000 + 10 * i
        rows.append(
            rng.choice(rows) | {"match_id": match_id}
            if rng.random() < 0.06
            else _generate_match(rng, match_id, offset_seconds)
        )
    rows += [
        rows[5] | {"match_id": match_id, "start_time": START_EPOCH_SECONDS}
        for match_id in range(1, 12)
    ]
    return rng.sample(rows, len(rows))


def _generate_match_versions(
    rng: random.Random, stored_matches: list[dict], count: int
) -> list[dict]:
    """Generate new, late, redelivered and corrected matches, including one hot key that is updated repeatedly."""
    hot_match = _generate_match(rng, 8_000_009_005, 0)
    versions = []
    for i in range(count):
        roll, record = rng.random(), _generate_match(
            rng, 8_000_008_900 + 10 * i - rng.choice([1, 1, 1, 502]), 2000 * i
        )
        if roll < 0.15:
            record = hot_match | {"radiant_win": rng.choice([None, True, True])}
        elif roll < 0.45:
            changed_cols = rng.sample(list(record)[1:], rng.choice([0, 1, 3]))
            base_record = rng.choice(
                versions if versions and roll < 0.35 else stored_matches
            )
            record = base_record | {name: record[name] for name in changed_cols}
        elif roll < 0.47:
            record["match_id"] = None
        versions.append(record)
    return versions


def _generate_page(
    rng: random.Random, page_id: int, rows: list[dict], fetch_time: float
) -> dict:
    key = next(iter(rows[0]))
    rows = [
        row | {key: str(row[key])} if row[key] and rng.random() < 0.2 else row
        for row in rows
    ]
    rows = [
        dict(rng.sample([*row.items(), ("extra", {"rows": [1]})], len(row) + 1))
        for row in rows
    ]
    body = json.dumps({"took_ms": 3, "rows": rows}, indent=rng.choice([None, 1]))
    type_mismatch = rng.choice(
        [
            {key: "soon"},
            {key: 1.5},
            {"duration": 2**31},
            {"radiant_win": 1},
            {"dire_team": ["1"]},
        ]
    )
    bad_bodies = [
        None,
        " ",
        "<html>",
        body[:-9],
        body + "}",
        f"[{body}]",
        "{}",
        '{"rows":{}}',
        [],
        [*rows, 3],
        rows + rows,
    ]
    if rng.random() < 0.3:
        return page(
            page_id,
            rng.choice([*bad_bodies, *[[rows[0] | type_mismatch]] * 4]),
            fetched=fetch_time,
        )
    return page(page_id, body, rng.choice([200] * 12 + [500, None]), fetch_time)


def _generate_heroes(rng: random.Random) -> list[dict]:
    primary_attrs = ["wit", "Wit", "might", None]
    attack_types = ["Melee", None]
    return [
        hero(
            hero_id,
            name,
            primary_attr=rng.choice(primary_attrs),
            attack_type=rng.choice(attack_types),
        )
        for hero_id, name in zip([*HERO_IDS, 77, 2**40], HERO_NAMES + [""] * 12)
    ]


def _generate_hero_page(
    rng: random.Random, page_index: int, heroes: list[dict]
) -> dict:
    snapshot = [
        row | {"localized_name": "New"} if rng.random() < 0.1 else row
        for row in heroes
        if rng.random() < 0.9
    ]
    return _generate_page(
        rng,
        2 * page_index,
        snapshot,
        50_000 * (page_index + rng.choice([0, 1, 2])) + rng.choice([0, 0.5]),
    )


def _picks(rng: random.Random) -> list | None:
    team = _team(rng, HERO_IDS)
    return team and team[: rng.randrange(8)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    heroes = _generate_heroes(rng)
    matches = _generate_matches(rng)
    feed = [
        make_delivery(
            7 * i, 3 * (i // 25), version, 2000 * i + rng.uniform(-9000, 90_000)
        )
        for i, version in enumerate(_generate_match_versions(rng, matches, 400))
    ]
    feed += rng.sample(feed, 30)
    page_rows = _generate_match_versions(rng, matches, 300)
    return {
        "public_matches": matches,
        "heroes": heroes,
        "hero_pages": [_generate_hero_page(rng, i, heroes) for i in range(30)],
        "match_feed": rng.sample(feed, len(feed)),
        "match_pages": [
            _generate_page(rng, start, page_rows[start : start + 3], start)
            for start in range(0, len(page_rows), 3)
        ],
        "drafts": [
            {"draft_id": i, "ally_team": _picks(rng), "enemy_team": _picks(rng)}
            for i in range(150)
        ],
    }
