"""Tests for batch syncs: initial loads, reruns, interruptions and late-arriving rows. API responses are synthetic."""

import pytest
from matchlake.plans.quality.validation import validate_matches
from matchlake.plans.sync.from_feed import append_deliveries, incremental_sync
from matchlake.sources.tables import read_matches_and_heroes, read_table
from matchlake.store.match_store import Load, MatchStore
from tests.support import (
    assert_matches_sql,
    make_delivery,
    list_files,
    create_df,
    hero,
    ids,
    match,
    page,
    collect_sorted_tuples,
    write_tables,
)

MATCH_PAGES = [
    page(1, [match(10), match(12, lobby_type=0), match(11)]),
    page(2, []),
    page(3, [match(90)], http_status=500),
    page(4, [match(5), match(11, duration=1), match(20)]),
    page(5, [match(80), match(81, duration="long")]),
    page(6, [match(30)]),
]
HERO_PAGES = [
    page(1, [hero(1), hero(2)]),
    page(2, [hero(2, "Renamed"), hero(3)]),
    page(3, []),
    page(4, "<html>"),
]


def create_feed_df(spark, *versions: dict):
    return create_df(
        spark,
        "match_feed",
        [make_delivery(index, 1, version) for index, version in enumerate(versions)],
    )


@pytest.fixture
def store(spark, tmp_path) -> MatchStore:
    seed_dir = write_tables(
        tmp_path / "seed", public_matches=[match(10), match(20)], heroes=[hero(1)]
    )
    return MatchStore.ensure(spark, str(tmp_path / "store"), seed_dir=seed_dir)


def test_incremental_sync_loads_only_latest_version_above_cursor_and_is_idempotent(
    spark, store
):
    late_match = match(15)
    corrected_match = match(20, duration=1)
    becomes_ineligible = (match(30), match(30, game_mode=None))
    becomes_eligible = (match(40, lobby_type=0), match(40))
    feed_df = create_feed_df(
        spark,
        late_match,
        corrected_match,
        *becomes_ineligible,
        *becomes_eligible,
        match(None)
    )
    assert incremental_sync(store, feed_df) == Load(20, 1, 40)
    assert collect_sorted_tuples(store.matches.read(), "match_id", "duration") == [
        (10, 2000),
        (20, 2000),
        (40, 2000),
    ]
    files_before_rerun = list_files(store.path)
    assert incremental_sync(store, feed_df) == Load(40, 0, 40)
    assert list_files(store.path) == files_before_rerun


def test_raw_deliveries_are_appended_only_without_key_violations(spark, store):
    assert collect_sorted_tuples(
        append_deliveries(store, create_feed_df(spark, match(30), match(20)))
    ) == [(20, "already_stored", 1, 1)]
    assert (
        collect_sorted_tuples(
            append_deliveries(store, create_feed_df(spark, match(15), match(40)))
        )
        == []
    )
    assert ids(store.matches.read()) == [10, 15, 20, 40]


def test_validation_splits_all_matches_into_valid_and_quarantined(spark, awkward_dir):
    matches_df, heroes_df = read_matches_and_heroes(spark, awkward_dir)
    valid_df, quarantined_df = validate_matches(matches_df, heroes_df)
    assert sorted(ids(valid_df) + ids(quarantined_df)) == ids(matches_df)
    faults_df = quarantined_df.selectExpr("match_id", "explode_outer(faults) AS fault")
    assert_matches_sql("validate_matches", faults_df, awkward_dir)
