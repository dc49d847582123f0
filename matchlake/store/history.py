"""A store's full match history: the live table plus the archive version it references.

Only commits to the live table are authoritative. Each references the corresponding versions of the archive and its
precomputed counts, so changes to all three tables become visible atomically. Anything an interrupted run wrote beyond
the referenced versions stays invisible until the next change rolls it back.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.keys import KeyLookup, filter_by_keys
from matchlake.operators.tallies import pair_tally
from matchlake.schemas import MATCHES_SCHEMA
from matchlake.scratch import stage
from matchlake.store.derived import update_win_counts
from matchlake.store.table import Table

LIVE_TABLE = "public_matches"
ARCHIVE_TABLE = "archived_matches"
ARCHIVE_COUNTS_TABLE = "archived_pair_counts"

# Maps each referenced table to the key that holds its version in the live table's `archive` metadata.
ARCHIVE_VERSION_KEYS = {
    ARCHIVE_TABLE: "version",
    ARCHIVE_COUNTS_TABLE: "counts_version",
}


class MatchHistory:
    """A combined view of live and archived matches, unique by `match_id`."""

    def __init__(self, table: Callable[[str], Table]):
        self._table, self.live = table, table(LIVE_TABLE)

    def _named_by(self, version: int) -> dict:
        return self.live.at(version).notes.get("archive", {})

    @property
    def _named(self) -> dict:
        return self._named_by(self.version)

    @property
    def exists(self) -> bool:
        return self.live.exists

    @property
    def version(self) -> int:
        return self.live.version

    @property
    def archived_count(self) -> int:
        return self._named.get("matches", 0)

    def archived(self) -> DataFrame:
        """Return the archived matches."""
        return (
            self._table(ARCHIVE_TABLE).read(version=self._named["version"])
            if self._named
            else self.live.read().limit(0)
        )

    def archived_pair_counts(self) -> DataFrame | None:
        """Return the archive's precomputed `pair_tally`, including solo rows, or None if nothing was ever archived."""
        return (
            self._table(ARCHIVE_COUNTS_TABLE).read(
                version=self._named["counts_version"]
            )
            if self._named
            else None
        )

    def read(self, version: int | None = None, from_id: int | None = None) -> DataFrame:
        """Read matches, optionally as of `version` or starting at `from_id`. Skip the archive if all its ids are lower."""
        df = self.live.read(version=version)
        archive_ref = self._named_by(version or self.version)
        if archive_ref and (
            from_id is None or from_id <= archive_ref.get("top_id", from_id)
        ):
            df = df.union(
                self._table(ARCHIVE_TABLE).read(version=archive_ref["version"])
            )
        return df if from_id is None else df.filter(F.col("match_id") >= from_id)

    def changes_since(self, version: int) -> DataFrame:
        """Return signed changes since `version`. A match that was only archived appears with both signs, netting zero."""
        changes = self.live.changes_since(version)
        old_version = self._named_by(version).get("version")
        new_version = self._named.get("version")
        if old_version == new_version:
            return changes
        if old_version and new_version:
            return changes.union(
                self._table(ARCHIVE_TABLE).changes_since(
                    old_version, through=new_version
                )
            )
        return changes.union(
            self._table(ARCHIVE_TABLE)
            .read(version=old_version or new_version)
            .withColumn("sign", F.lit(1 if new_version else -1))
        )

    def move_to_archive(self, condition: Column) -> int:
        """Move live matches that satisfy the condition to the archive, and return the number moved."""
        previous_count = self.archived_count
        archive_ref = self._prepare_archive(
            self.live.read_stored().filter(condition), are_new=True
        )
        self.live.delete(condition, "match_id", archive=archive_ref)
        return self.archived_count - previous_count

    def upsert(self, matches: DataFrame) -> int:
        """Update existing live or archived matches by id, and insert new ones into the live table.

        Ids must be unique and non-null. Return the number of upserted matches.
        """
        if not self._named:
            return self.live.merge(matches, "match_id")
        matches = stage(matches)
        archived_ids = stage(
            filter_by_keys(
                self.archived().select("match_id"), matches.select("match_id")
            )
        )
        if not (archive_update_count := archived_ids.count()):
            return self.live.merge(matches, "match_id")
        lookup = KeyLookup(matches, archived_ids)
        archive_ref = self._prepare_archive(lookup.matching(matches), are_new=False)
        return archive_update_count + self.live.merge(
            lookup.others(matches), "match_id", archive=archive_ref
        )

    def _prepare_archive(self, matches: DataFrame, are_new: bool) -> dict:
        """Merge matches into the archive and its counts. They become visible once the live table commits the result."""
        archive = self._table(ARCHIVE_TABLE).create(MATCHES_SCHEMA)
        counts = self._table(ARCHIVE_COUNTS_TABLE)
        archive.restore(self._named.get("version", 0))
        if counts.exists:
            counts.restore(
                self._named.get("counts_version", 0), source_version=archive.version
            )
        merged_count = (archive.insert if are_new else archive.merge)(
            matches, "match_id"
        )
        update_win_counts(counts, archive, partial(pair_tally, with_solo=True))
        return {
            "version": archive.version,
            "counts_version": counts.version,
            "matches": self.archived_count + (merged_count if are_new else 0),
            "top_id": archive.notes["top_key"],
        }
