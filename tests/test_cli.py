"""End-to-end CLI tests, from an empty directory to published reports."""

import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.catalog import jobs
from matchlake.cli import main
from matchlake.sources.tables import read_table, table_path
from tests.support import (
    create_arrow_table,
    make_delivery,
    hero,
    ids,
    match,
    page,
    collect_sorted_tuples,
    write_tables,
)

HEROES = [hero(hero_id) for hero_id in range(1, 11)]


@pytest.fixture
def command(spark, capsys, monkeypatch):
    def run_command(*argv) -> str:
        # Reset write tracking, since each command normally runs in a fresh process.
        monkeypatch.setattr("matchlake.store.table._made_in_this_run", defaultdict(set))
        main([str(argument) for argument in argv])
        return capsys.readouterr().out

    return run_command


def test_archived_store_can_be_maintained_queried_and_expired(command, tmp_path):
    matches = [match(1, start_time=5), match(2)]
    feed = [make_delivery(1, 1, match(1, start_time=5, duration=77))]
    source = write_tables(
        tmp_path / "source", public_matches=matches, heroes=HEROES, match_feed=feed
    )
    store = tmp_path / "store"
    command("sync", source, store, "--archive-days", 1, "--keep-days", 0)
    assert "1 matches are live and 1 archived" in command("maintain", source, store)
    assert "|2077 " in command("sql", store, "SELECT sum(duration) FROM public_matches")
    assert "|2077 " in command(
        "sql", store, "SELECT sum(duration) FROM public_matches", "--as-published"
    )
    assert "|77 " in command(
        "sql",
        store,
        "SELECT duration FROM archived_matches WHERE EXISTS (TABLE pair_synergy)",
    )
    assert "keys: 0 faults in 2 rows" in command("audit", store)
    assert ".parquet" not in command("expire", store)
    assert "|archived_matches " in command("expire", store, "--keep-days", 0)


def test_refetch_backfills_matches_after_http_error(spark, command, tmp_path):
    pages = [page(1, [match(1)]), page(2, None, http_status=503), page(3, [match(3)])]
    tables = {
        "public_matches": [match(1), match(2), match(3)],
        "match_pages": pages,
        "hero_pages": [page(1, HEROES)],
    }
    source = write_tables(tmp_path / "source", **tables)
    store = str(tmp_path / "store")
    assert "http_error" in command("sync-pages", source, store)
    assert "rows_loaded=1" in command("refetch", source, source, store)
    assert ids(read_table(spark, store, "public_matches")) == [1, 2, 3]


def test_export_with_int32_ids_can_be_imported_and_queried(command, tmp_path):
    export = write_tables(tmp_path / "export", public_matches=[match(4)])
    heroes = create_arrow_table("heroes", HEROES)
    pq.write_table(
        heroes.set_column(0, "id", heroes["id"].cast(pa.int32())),
        table_path(export, "heroes"),
    )
    assert "cursor_after=4" in command("import", export, tmp_path / "store")
    query = "SELECT localized_name, result FROM hero_appearances JOIN heroes ON id = hero_id WHERE id = 7"
    assert re.search(r"Hero 7 +\|Loss", command("sql", tmp_path / "store", query))


def test_jobs_lists_each_job_on_one_line_with_description(command):
    lines = command("jobs").splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(len(line.split()) > 4 for line in lines)


@pytest.mark.parametrize("argv", [["no_such_job", "data"]])
def test_run_rejects_unknown_job(argv):
    with pytest.raises(SystemExit, match="`jobs` lists"):
        main(["run", *argv])
