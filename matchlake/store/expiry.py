"""Expire old table versions in a store and delete the files that no retained version references.

A version expires once it has been superseded for longer than the retention period, so reads started within that period
still find all their files. Versions are marked expired before any file is deleted, and reading one raises an error.

Only files written by the current process are deleted, so a wrong path or a corrupt version file can never destroy
unrelated data. A long-running sync therefore cleans up after itself. Files left by earlier runs are listed
by `find_expired_files`, for deletion with external storage tools.
"""

import logging
import time
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.files import HadoopDirectory
from matchlake.functions.times import DAY
from matchlake.store.history import LIVE_TABLE, ARCHIVE_VERSION_KEYS
from matchlake.store.match_store import MatchStore
from matchlake.store.table import Table
from matchlake.store.versions import DATA_FOLDER, VERSION_FOLDER

log = logging.getLogger(__name__)

RETENTION_SECONDS = 7 * DAY


def list_table_names(store: MatchStore, prefix: str = "") -> list[str]:
    """Recursively list all tables in the store, including those written by streaming jobs."""
    folder = HadoopDirectory(store.spark, f"{store.path}/{prefix}")
    if folder.has(VERSION_FOLDER):
        return [prefix.rstrip("/")]
    return [
        name
        for subdir in folder.subfolders()
        if subdir != "checkpoint"
        for name in list_table_names(store, f"{prefix}{subdir}/")
    ]


def _retention_cutoff(retention_seconds: float) -> float:
    if retention_seconds < 0:
        raise ValueError("Replaced data cannot be kept for a negative time")
    return time.time() - retention_seconds


def expire_versions(
    store: MatchStore, retention_seconds: float = RETENTION_SECONDS
) -> int:
    """Expire versions superseded more than `retention_seconds` ago in all tables, and return the bytes freed.

    Versions referenced by the published reports are retained regardless of age. The archive and its counts table
    keep every version referenced by a retained version of the live table.
    """
    cutoff = _retention_cutoff(retention_seconds)
    live = store.table(LIVE_TABLE)
    report_metadata = store.reports().notes
    pinned = (
        {
            LIVE_TABLE: [report_metadata["matches_version"]],
            "heroes": [report_metadata["heroes_version"]],
        }
        if report_metadata
        else {}
    )
    retained_commits = live.history(
        after=min([live.version_at(cutoff), *pinned.get(LIVE_TABLE, ())]) - 1
    )
    archive_refs = [
        ref for commit in retained_commits if (ref := commit.notes.get("archive"))
    ]
    pinned |= {
        name: [ref[version_key] for ref in archive_refs]
        for name, version_key in ARCHIVE_VERSION_KEYS.items()
    }
    freed_bytes = 0
    # Expire the live table first, so an interrupted run never leaves a readable version referencing an expired one.
    for name in sorted(list_table_names(store), key=lambda name: name != LIVE_TABLE):
        table = store.table(name)
        freed_bytes += table.expire_before(
            min([table.version_at(cutoff), *pinned.get(name, ())]), cutoff
        )
    log.info("Freed %d bytes of replaced data", freed_bytes)
    return freed_bytes


def _find_unreferenced_files(table: Table, name: str) -> DataFrame:
    """List files that no version references by path, parent directory or write directory, without reading them."""
    spark = table.spark
    files = spark.read.format("binaryFile").load(
        f"{table.uri}/{DATA_FOLDER}", recursiveFileLookup=True
    )
    # Files outside a write directory do not belong to the table. Their join key is "", so the anti join drops them.
    referenced_paths = spark.createDataFrame(
        pa.table({"needed": ["", *table.needed_paths()]})
    )
    for pattern in (".*", ".*(?=/)", f".*/{DATA_FOLDER}/[0-9a-f]{{32}}(?=/)"):
        files = files.join(
            referenced_paths,
            F.regexp_extract("path", pattern, 0) == referenced_paths["needed"],
            "anti",
        )
    return files.select(F.lit(name), "path", "length", "modificationTime")


def find_expired_files(
    store: MatchStore, retention_seconds: float = RETENTION_SECONDS
) -> DataFrame:
    """Return the `table`, `path`, `bytes` and `written_at` of each file that no retained version references.

    All are safe to delete. Files newer than `retention_seconds` are excluded, as a running job may still commit them.
    """
    empty_df = store.spark.sql(
        "SELECT '' AS table, '' AS path, 0L AS bytes, now() AS written_at LIMIT 0"
    )
    tables_with_data = [
        name
        for name in list_table_names(store)
        if HadoopDirectory(store.spark, store.path).has(f"{name}/{DATA_FOLDER}")
    ]
    files = reduce(
        lambda acc, name: acc.union(_find_unreferenced_files(store.table(name), name)),
        tables_with_data,
        empty_df,
    )
    return files.filter(
        F.unix_millis("written_at") <= 1000 * _retention_cutoff(retention_seconds)
    )
