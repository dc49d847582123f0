"""Test that superseded data expires only after the retention period and that unowned files are preserved."""

import os
import time
from collections import defaultdict
from pathlib import Path
from unittest.mock import Mock

import pytest
from matchlake.store.expiry import expire_versions, find_expired_files, list_table_names
from matchlake.store.match_store import MatchStore
from tests.support import (
    START_EPOCH_SECONDS,
    SimulatedInterrupt,
    list_files,
    create_df,
    ids,
    match,
    stopping_at,
    collect_sorted_tuples,
    write_tables,
)

HOUR = 3600


@pytest.fixture
def store(spark, tmp_path) -> MatchStore:
    match_store = MatchStore.ensure(spark, str(tmp_path / "a store at 100%"))
    matches = [
        match(1, start_time=START_EPOCH_SECONDS - 500),
        match(2, start_time=START_EPOCH_SECONDS - 500),
        match(3),
        match(4),
    ]
    match_store.append_matches(
        create_df(spark, "public_matches", matches).repartitionByRange(2, "match_id")
    )
    return match_store


def upsert_match(store: MatchStore, match_id: int, **overrides) -> None:
    store.history.upsert(
        create_df(store.spark, "public_matches", [match(match_id, **overrides)])
    )


def list_data_files(store: MatchStore) -> set[Path]:
    return set(Path(store.path).rglob("*.parquet"))


def test_superseded_data_stays_readable_for_full_retention_period(store, monkeypatch):
    now = time.time()
    for file in list_files(store.path):
        os.utime(file, (now - 100 * HOUR,) * 2)
    snapshot_df = store.matches.read()
    original_files = list_data_files(store)
    upsert_match(store, 4, duration=5)
    monkeypatch.setattr("matchlake.store.expiry.time", Mock(time=lambda: now + HOUR))
    assert (
        expire_versions(store, 2 * HOUR) == 0
        and find_expired_files(store, 2 * HOUR).isEmpty()
    )
    assert ids(snapshot_df, "duration") == [2000] * 4
    monkeypatch.setattr(
        "matchlake.store.expiry.time", Mock(time=lambda: now + 3 * HOUR)
    )
    assert expire_versions(store, 2 * HOUR) > 0
    assert len(original_files & list_data_files(store)) == 1
    assert len(list_data_files(store)) == len(store.matches.read().inputFiles())
    assert ids(MatchStore(store.spark, store.path).matches.read(), "duration") == [
        5,
        2000,
        2000,
        2000,
    ]


def test_expiry_preserves_in_progress_write(spark, store):
    def expire_during_write(_) -> None:
        expire_versions(store, HOUR)

    assert (
        store.matches.append(
            create_df(spark, "public_matches", [match(9)]), expire_during_write
        )
        == 1
    )


def test_expired_files_from_other_runs_are_listed_but_not_deleted(
    spark, store, monkeypatch
):
    upsert_match(store, 4, duration=5)
    with stopping_at("public_matches", store.matches.version + 1), pytest.raises(
        SimulatedInterrupt
    ):
        store.append_matches(create_df(spark, "public_matches", [match(9)]))
    monkeypatch.setattr("matchlake.store.table._made_in_this_run", defaultdict(set))
    reopened = MatchStore(spark, store.path)
    files_before = list_data_files(store)
    assert find_expired_files(reopened, HOUR).isEmpty()
    assert (expire_versions(reopened, 0), list_data_files(store)) == (0, files_before)
    expired_files = {
        Path(path.removeprefix("file:"))
        for path in ids(find_expired_files(reopened, 0), "path")
    }
    assert len(files_before - expired_files) == len(
        reopened.matches.read().inputFiles()
    )
    for file in expired_files:
        file.unlink()
    assert ids(MatchStore(spark, store.path).matches.read(), "duration") == [
        5,
        2000,
        2000,
        2000,
    ]


def test_seed_and_unmanaged_files_are_neither_deleted_nor_listed(spark, tmp_path):
    seed_dir = write_tables(tmp_path / "seed", public_matches=[match(1)])
    seeded_store = MatchStore.ensure(spark, str(tmp_path / "store"), seed_dir=seed_dir)
    files_before = list_files(seed_dir)
    upsert_match(seeded_store, 1, duration=5)
    seeded_store.table("job/report").replace(spark.range(1))
    unmanaged_file = tmp_path / "store" / "public_matches" / "data" / "notes.txt"
    unmanaged_file.write_text("left here by hand")
    expire_versions(seeded_store, 0)
    assert (
        list_files(seed_dir) == files_before
        and unmanaged_file.exists()
        and find_expired_files(seeded_store, 0).isEmpty()
    )
    assert list_table_names(seeded_store) == ["heroes", "job/report", "public_matches"]
