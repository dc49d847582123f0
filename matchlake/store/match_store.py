"""Storage for the matches and heroes tables, with primary key enforcement."""

import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.operators.cursor import INITIAL_CURSOR, get_cursor
from matchlake.operators.keys import KeyLookup, key_violations, filter_by_keys
from matchlake.schemas import HEROES_SCHEMA, MATCHES_SCHEMA, conform_to_schema
from matchlake.scratch import materialize, scratch_folder, stage
from matchlake.sources.tables import open_stored_table, table_path
from matchlake.store.bundle import Bundle
from matchlake.store.history import MatchHistory
from matchlake.store.table import Table

log = logging.getLogger(__name__)


class KeyViolationError(ValueError):
    """Raised when a batch violates the primary key. `violations` lists every offending key."""

    def __init__(self, violations: DataFrame):
        examples = ", ".join(
            f"{row.match_id} ({row.reason})" for row in violations.take(3)
        )
        super().__init__(
            f"The batch breaks the primary key, for example with {examples}"
        )
        self.violations = violations


class InvalidSnapshotError(ValueError):
    """Raised when a hero snapshot is empty or has null or duplicate ids."""


@dataclass(frozen=True)
class Load:
    """Result of one append: the number of rows loaded and the cursor before and after."""

    cursor_before: int
    rows_loaded: int
    cursor_after: int

    def then(self, next_load: "Load") -> "Load":
        """Combine this result with the result of the next append."""
        return Load(
            self.cursor_before,
            self.rows_loaded + next_load.rows_loaded,
            next_load.cursor_after,
        )


class MatchStore:
    """The `public_matches` and `heroes` tables in one folder, pinned to their versions when the store was opened.

    `matches` is the live table only; `history` also includes the archive. Keys are unique across the full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.history = MatchHistory(self.table)
        self.matches = self.history.live
        self.heroes = self.table("heroes")
        self._cursor_by_version: dict[int, int] = {}

    @classmethod
    def ensure(
        cls, spark: SparkSession, path: str | None = None, seed_dir: str | None = None
    ) -> "MatchStore":
        """Open the store and create any missing tables, either empty or seeded from `seed_dir`.

        Files in a plain data folder are referenced in place. Another store is copied, since its files may expire.
        """
        store = cls(spark, path or scratch_folder(spark, "store"))
        for table, name, schema in (
            (store.matches, "public_matches", MATCHES_SCHEMA),
            (store.heroes, "heroes", HEROES_SCHEMA),
        ):
            if (
                seed_dir
                and not table.exists
                and (seed_table := open_stored_table(spark, seed_dir, name)).exists
            ):
                table.replace(seed_table.read())
            table.create(schema, [table_path(seed_dir, name)] if seed_dir else ())
        return store

    def table(self, name: str) -> Table:
        """Open a table in the store's folder, which also holds the count and log tables."""
        return Table(self.spark, posixpath.join(self.path, name))

    def reports(self) -> Bundle:
        """Return the published reports. Their notes identify the store snapshot they were all built from."""
        return Bundle(self.spark, posixpath.join(self.path, "reports"))

    def as_published(self) -> tuple[DataFrame, DataFrame]:
        """Read all matches and heroes as of the versions used by the published reports, ignoring later changes."""
        if not (report_notes := self.reports().notes):
            raise FileNotFoundError(f"No reports have been published in {self.path}")
        return self.history.read(report_notes["matches_version"]), self.heroes.read(
            version=report_notes["heroes_version"]
        )

    def _taken_ids(self, matches: DataFrame) -> DataFrame | None:
        """Return the ids in `matches` (already materialized) that are live or archived, or None if there are none.

        Only stored ids within the input's id range are read, and the smaller set is looked up in the larger one.
        """
        ids = matches.select("match_id")
        count, min_id, max_id = ids.selectExpr(
            "count(*)", "min(match_id)", "max(match_id)"
        ).first()
        stored_ids = (
            self.history.read(from_id=min_id)
            .select("match_id")
            .filter(F.col("match_id") <= F.lit(max_id))
        )
        if not (stored_count := stored_ids.count()):
            return None
        existing_ids = stage(
            filter_by_keys(ids, stored_ids)
            if stored_count < count
            else filter_by_keys(stored_ids, ids)
        )
        return existing_ids if existing_ids.count() else None

    def unstored(self, matches: DataFrame) -> DataFrame:
        """Filter `matches` (already materialized) to the rows whose id is neither live nor archived."""
        existing_ids = self._taken_ids(matches)
        return (
            matches
            if existing_ids is None
            else KeyLookup(matches, existing_ids).others(matches)
        )

    def cursor(self) -> int:
        """Return the maximum stored `match_id`, or 0. The last load's cursor is used only to skip older files."""
        if self.matches.version not in self._cursor_by_version:
            stored_df = self.matches.read()
            if (
                last_cursor := self.matches.notes.get("load", {}).get(
                    "cursor_after", INITIAL_CURSOR
                )
            ) > INITIAL_CURSOR:
                stored_df = stored_df.filter(F.col("match_id") >= last_cursor)
            self._cursor_by_version[self.matches.version] = get_cursor(stored_df)
        return self._cursor_by_version[self.matches.version]

    def loads(self) -> list[Load]:
        """Return the result of every append that added matches, oldest first."""
        history = self.matches.history()
        return [
            Load(**commit.notes["load"])
            for commit in history
            if commit.notes.get("load_version") == commit.number
        ]

    def append_matches(
        self,
        batch_df: DataFrame,
        origin: Sequence[str] = (),
        evidence: Sequence[Column] = (),
        validator: Callable[[DataFrame], None] | None = None,
        **progress,
    ) -> Load:
        """Append the batch atomically, or raise KeyViolationError and leave the table unchanged.

        Keys are validated on the written files, so the source is read only once. `origin` names lineage columns
        to store alongside the ten declared ones, and `evidence` aggregates can report them for each violation.
        Source `progress` metadata is committed together with the rows, even if the batch is empty.
        An optional `validator` runs first on the written rows, with all batch columns, and raises to reject them.
        """
        cursor_before = self.cursor()

        def validate_keys(written_df: DataFrame) -> dict:
            if validator:
                validator(written_df)
            stats_exprs = (
                "count(*)",
                "count(DISTINCT match_id)",
                "min(match_id)",
                "max(match_id)",
            )
            row_count, key_count, min_id, max_id = written_df.selectExpr(
                *stats_exprs
            ).first()
            if row_count == 0:
                return progress
            if key_count < row_count or (
                min_id <= cursor_before and self._taken_ids(written_df) is not None
            ):
                stored_df = self.history.read(from_id=min_id)
                violations = materialize(
                    key_violations(written_df, stored_df, "match_id", *evidence)
                )
                if not violations.isEmpty():
                    raise KeyViolationError(violations)
            load = Load(cursor_before, row_count, max(cursor_before, max_id))
            return progress | {
                "load": asdict(load),
                "load_version": self.matches.version + 1,
            }

        schema = StructType(
            [*MATCHES_SCHEMA, *(batch_df.schema[name] for name in origin)]
        )
        extra_fields = StructType(
            [field for field in batch_df.schema if field.name not in schema.names]
            if validator
            else []
        )
        appended = self.matches.append(
            conform_to_schema(batch_df, StructType([*schema, *extra_fields])),
            validate_keys,
            extra_fields.names,
        )
        load = (
            Load(**self.matches.notes["load"])
            if appended
            else Load(cursor_before, 0, cursor_before)
        )
        if load.cursor_after > INITIAL_CURSOR:
            self._cursor_by_version = {self.matches.version: load.cursor_after}
        log.info(
            "Loaded %d matches; the cursor went from %d to %d",
            load.rows_loaded,
            cursor_before,
            load.cursor_after,
        )
        return load

    def replace_matches(self, matches: DataFrame) -> None:
        """Overwrite the full history and reset the load metadata. Keys must already be unique and non-null."""
        self.matches.replace(
            conform_to_schema(matches, MATCHES_SCHEMA),
            load={},
            archive={},
            pages_done=None,
        )

    def replace_heroes(self, snapshot: DataFrame, source: str = "") -> None:
        """Overwrite the heroes table with the snapshot, or raise InvalidSnapshotError and leave it unchanged."""

        def validate_ids(written_df: DataFrame) -> None:
            row_count, id_count = written_df.selectExpr(
                "count(*)", "count(DISTINCT id)"
            ).first()
            if row_count == 0 or id_count != row_count:
                raise InvalidSnapshotError(
                    f"The hero list has {row_count} rows and {id_count} distinct ids"
                )
            log.info("Loaded %d heroes", row_count)

        self.heroes.replace(
            conform_to_schema(snapshot, HEROES_SCHEMA), validate_ids, source=source
        )
