"""Test match counts, win rates and synergy against hand-computed and brute-force results."""

from itertools import combinations_with_replacement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.functions.rates import win_rate
from matchlake.functions.teams import on_same_team
from matchlake.operators.tallies import hero_tally, pair_tally
from matchlake.plans.reports.adhoc import query_tables
from matchlake.plans.reports.appearances import pair_matches
from tests import brute_force
from tests.support import create_df, hero, ids, match, collect_sorted_tuples

HERO_NAMES = ["Alpha", "Bravo", "Charlie", "Delta", "Twin", "Twin", None, "Unused"]
MATCHES = [
    match(101, [1, 2], [3, 4], True),
    match(102, [2, 1], [3, 5], False),
    match(103, [1, 3], [2, 4], True),
    match(104, [1, 2], [3, 4], None),
    match(105, [1, 1, 2], [5, 6], True),
    match(106, [1, 3], [1, 4], True),
    match(107, None, [3, 4], False),
    match(108, [2, None, 99], [], True),
    match(109, [1, 2], [1, 2, 7], False),
]


@pytest.fixture(scope="module")
def matches(spark):
    return create_df(spark, "public_matches", MATCHES)


@pytest.fixture(scope="module")
def heroes(spark):
    return create_df(
        spark,
        "heroes",
        [hero(hero_id, name) for hero_id, name in enumerate(HERO_NAMES, 1)],
    )


def test_win_rate_uses_floating_point_rounding(spark):
    counts = spark.sql(
        "FROM VALUES (23, 4000), (41, 4000), (1, 800), (2, 3) AS counts(wins, total) SELECT *"
    )
    assert ids(counts.select(win_rate().alias("rate")), "rate") == [
        0.13,
        0.57,
        1.02,
        66.67,
    ]


def test_on_same_team_never_returns_null(matches):
    assert ids(matches.filter(~on_same_team("1"))) == [107, 108]
    assert ids(matches.filter(~on_same_team("1", "2"))) == [103, 106, 107, 108]


def test_pair_result_is_determined_by_lower_hero_id(matches):
    assert collect_sorted_tuples(pair_matches(matches, 4, 1), "match_id", "result") == [
        (106, "Win")
    ]


def test_adhoc_sql_can_query_matches_and_heroes(matches, heroes):
    sql = "SELECT localized_name FROM heroes WHERE id IN (SELECT explode(dire_team) FROM public_matches) AND id < 3"
    assert ids(query_tables(matches, heroes, sql), "localized_name") == [
        "Alpha",
        "Bravo",
    ]


TEAMS = st.none() | st.lists(st.none() | st.integers(0, 4), max_size=7)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(TEAMS, TEAMS, st.none() | st.booleans()), min_size=10, max_size=40
    )
)
def test_hero_and_pair_counts_match_brute_force(spark, teams_and_outcomes):
    rows = [
        match(match_id, *fields) for match_id, fields in enumerate(teams_and_outcomes)
    ]
    expected = []
    for id1, id2 in combinations_with_replacement(range(5), 2):
        if pair_rows := [row for row in rows if brute_force.together(row, id1, id2)]:
            expected.append(
                (
                    id1,
                    id2,
                    sum(brute_force.won(row, id1) for row in pair_rows),
                    len(pair_rows),
                )
            )
    matches = create_df(spark, "public_matches", rows)
    assert collect_sorted_tuples(pair_tally(matches, with_solo=True)) == expected
    assert collect_sorted_tuples(hero_tally(matches)) == [
        row[1:] for row in expected if row[0] == row[1]
    ]
