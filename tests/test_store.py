"""Test that table writes are atomic and that the store enforces key constraints."""

import shutil

import pytest
from pyspark.errors import SparkRuntimeException
from matchlake.plans.quality.compaction import (
    RowCountMismatchError,
    compact_matches_by_day,
)
from matchlake.sources.tables import read_table
from matchlake.store.match_store import (
    InvalidSnapshotError,
    KeyViolationError,
    Load,
    MatchStore,
)
from matchlake.store.table import Table
from tests.support import (
    START_EPOCH_SECONDS,
    SimulatedInterrupt,
    list_files,
    create_df,
    hero,
    ids,
    match,
    stopping_at,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a store at 100%")


@pytest.fixture
def store(spark, path) -> MatchStore:
    match_store = MatchStore.ensure(spark, path)
    match_store.append_matches(
        create_df(spark, "public_matches", [match(10), match(20, start_time=None)])
    )
    return match_store


def values(spark, **keys_by_value: int):
    rows = ", ".join(f"({key}L, '{value}')" for value, key in keys_by_value.items())
    return spark.sql(f"FROM VALUES {rows} AS rows(key, value) SELECT *").coalesce(1)


def test_new_store_is_empty_and_starts_at_cursor_zero(spark, path):
    store = MatchStore.ensure(spark, path)
    assert (
        store.matches.read().count(),
        store.heroes.read().count(),
        store.cursor(),
    ) == (0, 0, 0)


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError):
        MatchStore(spark, path).matches.read()


def test_ensure_leaves_existing_store_unchanged(spark, store, path, small_dir):
    files_before = list_files(path)
    assert ids(MatchStore.ensure(spark, path, seed_dir=small_dir).matches.read()) == [
        10,
        20,
    ]
    assert list_files(path) == files_before


def test_append_resolves_columns_by_name_without_rewriting_files(spark, store, path):
    files_before = list_files(path)
    batch_df = create_df(
        spark, "public_matches", [match(15, duration=7), match(30, duration=8)]
    )
    assert store.append_matches(batch_df.select(*reversed(batch_df.columns))) == Load(
        20, 2, 30
    )
    reopened = MatchStore(spark, path)
    assert collect_sorted_tuples(reopened.matches.read(), "match_id", "duration") == [
        (10, 2000),
        (15, 7),
        (20, 2000),
        (30, 8),
    ]
    assert (reopened.cursor(), reopened.loads()) == (
        30,
        [Load(0, 2, 20), Load(20, 2, 30)],
    )
    assert files_before < list_files(path)


@pytest.mark.parametrize(
    "keys, violation",
    [
        ([30, None], (None, "null_key")),
        ([30, 30], (30, "repeated_in_batch")),
        ([10, 30], (10, "already_stored")),
    ],
)
def test_key_violation_rejects_entire_batch(spark, store, path, keys, violation):
    files_before = list_files(path)
    with pytest.raises(KeyViolationError) as exc_info:
        store.append_matches(
            create_df(spark, "public_matches", [match(key) for key in keys])
        )
    assert collect_sorted_tuples(exc_info.value.violations, "match_id", "reason") == [
        violation
    ]
    assert list_files(path) == files_before


@pytest.mark.parametrize("listed", [[], [2, 2], [2, None]])
def test_invalid_snapshot_preserves_existing_heroes(spark, path, listed):
    store = MatchStore.ensure(spark, path)
    store.replace_heroes(create_df(spark, "heroes", [hero(1)]))
    with pytest.raises(InvalidSnapshotError):
        store.replace_heroes(
            create_df(spark, "heroes", [hero(hero_id) for hero_id in listed])
        )
    assert ids(read_table(spark, path, "heroes"), "id") == [1]


def test_failed_write_leaves_no_orphan_files(spark, path):
    table = Table(spark, path).replace(values(spark, old=1))
    files_before = list_files(path)
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(9, numPartitions=1).selectExpr(
                "id AS key", "IF(id < 8, 'new', raise_error('no'))"
            )
        )
    assert list_files(path) == files_before


def test_uncommitted_rows_are_not_visible_after_interrupt(spark, store, path):
    with stopping_at("public_matches", 3), pytest.raises(SimulatedInterrupt):
        store.append_matches(create_df(spark, "public_matches", [match(30)]))
    reopened = MatchStore(spark, path)
    assert (ids(reopened.matches.read()), reopened.cursor()) == ([10, 20], 20)


def test_reads_have_snapshot_isolation(spark, path):
    table = Table(spark, path).replace(values(spark, old=1))
    snapshot_df = Table(spark, path).read()
    table.replace(values(spark, new=1))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(Table(spark, path).read()),
    ) == ([(1, "old")], [(1, "new")])


def test_concurrent_writer_fails_on_commit_conflict(spark, path):
    first_writer = Table(spark, path)
    second_writer = Table(spark, path)
    first_writer.append(values(spark, first=1))
    with pytest.raises(FileExistsError):
        second_writer.append(values(spark, second=1))
    assert collect_sorted_tuples(Table(spark, path).read()) == [(1, "first")]


def test_resolves_latest_version_after_each_commit(spark, path):
    table = Table(spark, path)
    for version in range(1, 10):
        table.replace(values(spark, only=version), count=version)
        assert (Table(spark, path).version, Table(spark, path).notes) == (
            version,
            {"count": version},
        )


def test_merge_rewrites_only_affected_files_and_records_changes(spark, path):
    table = Table(spark, path)
    table.append(values(spark, a=1, b=2))
    table.append(values(spark, c=3, d=4, e=5))
    untouched_path, rewritten_path = table.paths
    table.merge(
        values(spark, new_c=3, f=6),
        "key",
        stale_keys=values(spark, gone=5).select("key"),
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "new_c"),
        (4, "d"),
        (6, "f"),
    ]
    assert untouched_path in table.paths and rewritten_path not in table.paths
    assert collect_sorted_tuples(table.changes_since(2)) == [
        (3, "c", -1),
        (3, "new_c", 1),
        (5, "e", -1),
        (6, "f", 1),
    ]
    assert ids(table.read(version=2), "value") == ["a", "b", "c", "d", "e"]


def test_merge_does_not_modify_seed_data(spark, path, tmp_path):
    seed_dir = write_tables(tmp_path / "seed", public_matches=[match(1), match(2)])
    store = MatchStore.ensure(spark, path, seed_dir=seed_dir)
    store.matches.merge(
        create_df(spark, "public_matches", [match(2, duration=5)]), "match_id"
    )
    assert ids(store.matches.read(), "duration") == [5, 2000]
    assert ids(read_table(spark, seed_dir, "public_matches"), "duration") == [
        2000,
        2000,
    ]


def test_copied_store_reads_its_own_files(spark, store, path, tmp_path):
    copied_df = read_table(
        spark, str(shutil.copytree(path, tmp_path / "copied")), "public_matches"
    )
    assert ids(copied_df) == [10, 20]
    assert all("/copied/" in file for file in copied_df.inputFiles())


def test_compaction_is_idempotent_and_records_no_changes(store):
    rows = store.matches.read().orderBy("match_id").collect()
    version = store.matches.version
    assert collect_sorted_tuples(
        compact_matches_by_day(store)
    ) == collect_sorted_tuples(compact_matches_by_day(store))
    assert store.matches.read().orderBy("match_id").collect() == rows
    assert store.matches.changes_since(version).isEmpty()


def test_merge_after_compaction_preserves_unaffected_partitions(spark, store):
    store.append_matches(
        create_df(
            spark,
            "public_matches",
            [match(30, start_time=START_EPOCH_SECONDS + 86_400)],
        )
    )
    compact_matches_by_day(store)
    store.matches.merge(
        create_df(spark, "public_matches", [match(30, duration=5)]), "match_id"
    )
    assert collect_sorted_tuples(store.matches.read(), "match_id", "duration") == [
        (10, 2000),
        (20, 2000),
        (30, 5),
    ]
    assert any(path.endswith("match_day=2024-01-01") for path in store.matches.paths)


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, store, path, monkeypatch
):
    original_rearrange = Table.rearrange
    monkeypatch.setattr(
        Table,
        "rearrange",
        lambda table, df, *args: original_rearrange(table, df.limit(1), *args),
    )
    with pytest.raises(RowCountMismatchError):
        compact_matches_by_day(store)
    assert ids(read_table(spark, path, "public_matches")) == [10, 20]


def test_compaction_and_merge_preserve_lineage_columns(spark, store):
    polled_df = create_df(spark, "public_matches", [match(30), match(40)]).selectExpr(
        "*", "match_id + 1 AS poll_id"
    )
    store.append_matches(polled_df.coalesce(1), origin=["poll_id"])
    compact_matches_by_day(store)
    store.matches.merge(
        create_df(spark, "public_matches", [match(30, duration=5), match(35)]),
        "match_id",
    )
    assert store.matches.read().columns == polled_df.drop("poll_id").columns
    assert collect_sorted_tuples(
        store.matches.read_stored().filter("match_id > 10"),
        "match_id",
        "duration",
        "poll_id",
    ) == [
        (20, 2000, None),
        (30, 5, 31),
        (35, 2000, None),
        (40, 2000, 41),
    ]
