"""Test lineup jobs against pure Python reference implementations on small tables."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest

from matchlake.plans.drafts.similar_matches import similar_past_matches
from matchlake.plans.lineups.sessions import lineup_sessions
from matchlake.plans.lineups.variety import (
    estimate_lineups_between,
    run_approx_distinct_lineups,
)
from matchlake.plans.models.styles import run_team_archetypes
from matchlake.store.table import Table
from tests import brute_force
from tests.support import (
    START_EPOCH_SECONDS,
    create_df,
    match,
    read_table_rows,
    collect_sorted_tuples,
)


def reference_sessions(matches: list[dict]) -> list[tuple]:
    sessions_by_lineup = defaultdict(list)
    for row in sorted(
        filter(brute_force.has_start, matches),
        key=lambda row: (row["start_time"], row["match_id"]),
    ):
        # Wins sort last, so a lineup that appears on both sides is deduplicated to a win.
        for lineup, won in dict(sorted(brute_force.lineups(row))).items():
            if (
                not sessions_by_lineup[lineup]
                or row["start_time"] - sessions_by_lineup[lineup][-1][-1][0] > 7200
            ):
                sessions_by_lineup[lineup].append([])
            sessions_by_lineup[lineup][-1].append((row["start_time"], won))
    session_rows = []
    for lineup, sessions in sessions_by_lineup.items():
        for start_times, results in (
            zip(*session) for session in sessions if len(session) >= 3
        ):
            streak = max(sum(run) for _, run in groupby(results))
            session_rows.append(
                (
                    brute_force.format_ids(lineup),
                    start_times[0],
                    start_times[-1],
                    len(start_times),
                    sum(results),
                    streak,
                )
            )
    return sorted(session_rows)


def test_sessions_match_reference_on_edge_cases(spark, either_size, awkward):
    expected = reference_sessions(awkward["public_matches"])
    assert (
        expected
        and collect_sorted_tuples(
            lineup_sessions(
                create_df(spark, "public_matches", awkward["public_matches"])
            )
        )
        == expected
    )


def test_sessions_and_streaks_span_partitions(spark, as_if_huge):
    rng = random.Random(0)
    offset_seconds = 0
    rows = []
    for match_id in range(2000):
        offset_seconds += 7201 if match_id in (2, 700) else rng.choice([0, 7200])
        rows.append(
            match(
                match_id,
                radiant_win=rng.random() < 0.997,
                start_time=START_EPOCH_SECONDS + offset_seconds,
            )
        )
    assert collect_sorted_tuples(
        lineup_sessions(create_df(spark, "public_matches", rows))
    ) == reference_sessions(rows)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_approx_distinct_lineups_are_within_tolerance(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    known_hero_ids = {row["id"] for row in read_table_rows(data_dir, "heroes")}
    lineups_by_hero_week = defaultdict(lambda: defaultdict(list))
    for row in filter(
        brute_force.has_start, read_table_rows(data_dir, "public_matches")
    ):
        day = brute_force.day_of(row)
        for lineup, _ in brute_force.lineups(row):
            for hero_id in known_hero_ids.intersection(lineup):
                lineups_by_hero_week[hero_id][day - timedelta(day.weekday())].append(
                    lineup
                )

    def expected_distinct_count(hero_id, first_week, last_week):
        weekly_lineups = [
            lineups
            for week, lineups in lineups_by_hero_week[hero_id].items()
            if first_week <= week <= last_week
        ]
        return pytest.approx(len(set().union(*weekly_lineups)), rel=0.05, abs=2)

    rows = run_approx_distinct_lineups(spark, data_dir, str(tmp_path)).collect()
    weeks = sorted({row.week_start for row in rows})
    assert sorted(row[:3] for row in rows) == sorted(
        (hero_id, week, len(lineups))
        for hero_id in lineups_by_hero_week
        for week, lineups in lineups_by_hero_week[hero_id].items()
    )
    for row in rows:
        assert row.lineups == expected_distinct_count(
            row.hero_id, row.week_start, row.week_start
        )
        assert row.lineups_to_date == expected_distinct_count(
            row.hero_id, weeks[0], row.week_start
        )
    sketches = Table(spark, str(tmp_path / "weekly_lineup_sketches")).read()
    for row in estimate_lineups_between(sketches, weeks[1], weeks[2]).collect():
        assert row.lineups == expected_distinct_count(row.hero_id, weeks[1], weeks[2])


def squared_distance_to_mean(lineups: list) -> float:
    team_count = sum(row.teams for row in lineups)
    pick_counts = Counter()
    for row in lineups:
        pick_counts.update(dict.fromkeys(row.lineup.split(","), row.teams))
    return 5 * team_count - sum(count**2 for count in pick_counts.values()) / team_count


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_archetypes_cover_all_lineups_and_reduce_within_cluster_variance(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    outcomes_by_lineup = defaultdict(list)
    for row in read_table_rows(data_dir, "public_matches"):
        for lineup, won in brute_force.lineups(row):
            outcomes_by_lineup[brute_force.format_ids(lineup)].append(won)
    rows = run_team_archetypes(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (lineup_key, len(outcomes), sum(outcomes))
        for lineup_key, outcomes in outcomes_by_lineup.items()
    )
    clusters = [[row for row in rows if row.archetype == label] for label in range(8)]
    assert all(clusters) and sum(
        map(squared_distance_to_mean, clusters)
    ) <= 0.9 * squared_distance_to_mean(rows)
    summaries = (
        Table(spark, str(tmp_path / "archetypes")).read().orderBy("archetype").collect()
    )
    assert [(row.lineups, len(row.typical_heroes)) for row in summaries] == [
        (len(cluster), 5) for cluster in clusters
    ]


def test_similarity_search_is_exact_with_duplicate_lineups_and_oversized_teams(
    spark, either_size
):
    rng = random.Random(0)

    def generate_match(match_id: int) -> dict:
        if rng.random() < 0.3:
            return match(match_id)
        sizes = rng.choices([5, 0, 3, 9, 24], [30, 1, 2, 2, 1], k=2)
        return match(
            match_id,
            *(rng.sample([None, *range(max(size, 11))], size) for size in sizes)
        )

    def count_shared_heroes(left: dict, right: dict) -> int:
        return sum(
            len(set(left[team]) & set(right[team]) - {None})
            for team in ("radiant_team", "dire_team")
        )

    stored = list(map(generate_match, range(300)))
    incoming = list(map(generate_match, range(1000, 1150)))
    result_df = similar_past_matches(
        create_df(spark, "public_matches", incoming),
        create_df(spark, "public_matches", stored),
    )
    neighbors_by_match = defaultdict(list)
    for match_id, *similar in collect_sorted_tuples(result_df):
        neighbors_by_match[match_id].append(tuple(similar))
    for row in incoming:
        similar = {
            (candidate["match_id"], count_shared_heroes(row, candidate))
            for candidate in stored
            if count_shared_heroes(row, candidate) >= 8
        }
        actual = neighbors_by_match[row["match_id"]]
        assert len(actual) == len(similar.intersection(actual)) == min(len(similar), 3)
