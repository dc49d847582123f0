"""Test that match similarity search stays exact regardless of per-task size limits."""

import random

from matchlake.plans.drafts import similar_matches
from matchlake.schemas import TEAM_COLUMNS
from tests.support import create_df, match, collect_sorted_tuples


def test_returns_latest_similar_matches_with_skewed_buckets_and_small_blocks(
    spark, monkeypatch
):
    for name, value in {
        "HELD_SIGNATURES": 2000,
        "BLOCK_MATCHES": 60,
        "FIRST_STEP": 50,
    }.items():
        monkeypatch.setattr(similar_matches, name, value)
    monkeypatch.setattr("matchlake.operators.chunks.CHUNK_ROWS", 10)
    rng = random.Random(1)
    hero_pool = [-5, 0, 1, 2, 3, 4, 5, 300, 70_000, 2**31 - 1]

    def generate_match(match_id: int) -> dict:
        sizes = (
            rng.choices([5, 4, 6, 10], [12, 2, 1, 3], k=2) if match_id % 20 else [9, 9]
        )
        return match(
            match_id, *(rng.sample(hero_pool[: max(size, 8)], size) for size in sizes)
        )

    stored = list(map(generate_match, range(200)))
    incoming = list(map(generate_match, range(1000, 1100)))
    expected = []
    for row in incoming:
        neighbors = []
        for candidate in stored:
            if (
                overlap := sum(
                    len({*row[team]} & {*candidate[team]}) for team in TEAM_COLUMNS
                )
            ) >= 8:
                is_oversized = any(
                    sum(len(record[team]) for team in TEAM_COLUMNS) > 10
                    for record in (row, candidate)
                )
                neighbors.append((is_oversized, -candidate["match_id"], overlap))
        expected += [
            (row["match_id"], -negated_id, overlap)
            for _, negated_id, overlap in sorted(neighbors)[:3]
        ]
    tables = (create_df(spark, "public_matches", rows) for rows in (incoming, stored))
    assert collect_sorted_tuples(
        similar_matches.similar_past_matches(*tables)
    ) == sorted(expected)
