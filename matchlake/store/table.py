"""A versioned Parquet table with atomic commits and snapshot isolation.

Spark writes every change to a new folder, which becomes visible once the next version references it. Committed
files are immutable, so an interrupted job leaves the table unchanged, and an active reader keeps the version
it opened until that version expires.
"""

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchlake.files import HadoopDirectory, NewFolder, plain_uri
from matchlake.operators.keys import KeyLookup, filter_by_keys
from matchlake.operators.ordering import with_blocks
from matchlake.scratch import scratch_folder, stage
from matchlake.store.versions import (
    DATA_FOLDER,
    FIRST_VERSION,
    VERSION_FOLDER,
    Version,
    VersionExpiredError,
    has_expired,
    mark_expired,
    newest_number,
    number_at,
    oldest_readable,
    read_version,
    read_versions,
    write_version,
)

FILE_ROWS = 250_000
RUN = "key_run"

# Files are considered clustered by key if at most this many of their key ranges overlap at any key.
MAX_OVERLAP = 4
# A fraction of a file's rows is considered small if it is at most 1 / SMALL_PART.
SMALL_PART = 10

# Validates the written rows. It raises to abort the commit, and may return notes (metadata) for the new version.
Check = Callable[[DataFrame], dict | None]

# Folders created by this process, keyed by table URI. Only these are ever deleted.
_made_in_this_run: dict[str, set[NewFolder]] = defaultdict(set)


class Table:
    """The table at `path`, pinned to the version found on opening or last committed through this instance.

    Concurrency is optimistic: each write commits the next version and fails if another writer committed it first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, path)
        self.uri = self._folder.uri
        self._current = read_version(self._folder, newest_number(self._folder))

    @property
    def version(self) -> int:
        return self._current.number

    @property
    def exists(self) -> bool:
        return self.version >= FIRST_VERSION

    @property
    def paths(self) -> list[str]:
        return self._current.paths

    @property
    def notes(self) -> dict:
        return self._current.notes

    @property
    def stored_schema(self) -> StructType:
        """The declared columns, followed by any lineage (origin) columns that writes have stored alongside them."""
        lineage_fields = map(StructField.fromJson, self.notes.get("origin_columns", []))
        return StructType([*(self._current.schema or ()), *lineage_fields])

    def read(
        self, schema: StructType | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the current or an earlier version. A wider `schema` reads extra columns, null where not stored."""
        version_number = self.version if version is None else version
        self._require_readable(version_number)
        return self._scan(self.at(version_number).paths, schema)

    def read_stored(self) -> DataFrame:
        """Read the table with its lineage columns, which every rewrite must preserve."""
        return self.read(self.stored_schema)

    def version_stream(self) -> DataFrame:
        """Return a stream with one row per existing or future version, so a job can react to commits."""
        reader = self.spark.readStream.option("pathGlobFilter", "*.json").option(
            "maxFileAge", "36500d"
        )
        return reader.text(f"{self._folder.uri}/{VERSION_FOLDER}")

    def at(self, version_number: int) -> Version:
        """Return the metadata of the given version."""
        return (
            self._current
            if version_number == self.version
            else read_version(self._folder, version_number)
        )

    def version_at(self, timestamp: float) -> int:
        """Return the oldest version number that a read started at or after this Unix timestamp could be using."""
        return number_at(self._folder, timestamp, self.version)

    def history(self, after: int = 0) -> list[Version]:
        """Return the versions newer than `after`, oldest first."""
        return read_versions(self._folder, range(after + 1, self.version + 1))

    def changes_since(self, version: int, through: int | None = None) -> DataFrame:
        """Return the rows added (`sign` 1) and removed (`sign` -1) since `version`. No other rows are scanned."""
        self._require_readable(max(version, FIRST_VERSION))
        commits = read_versions(
            self._folder, range(version + 1, (through or self.version) + 1)
        )
        added_df = self._scan([path for commit in commits for path in commit.added])
        removed_df = self._scan([path for commit in commits for path in commit.removed])
        return added_df.selectExpr("*", "1 AS sign").union(
            removed_df.selectExpr("*", "-1 AS sign")
        )

    def create(self, schema: StructType, seed_paths: Sequence[str] = ()) -> "Table":
        """Create the table if it does not exist, referencing the Parquet data at `seed_paths` without copying it."""
        if not self.exists:
            paths = [HadoopDirectory(self.spark, path).uri for path in seed_paths]
            self._publish(schema, {}, paths=paths, added=paths)
        return self

    def replace(
        self, rows: DataFrame, validator: Check | None = None, **notes
    ) -> "Table":
        """Overwrite the table with `rows`."""
        folder = self._write(rows)
        notes |= self._checked(folder, rows.schema, validator)
        self._publish(
            rows.schema,
            notes,
            paths=[folder.uri],
            added=[folder.uri],
            removed=self.paths,
        )
        return self

    def rearrange(
        self, current_df: DataFrame, partition_by: str, validator: Check
    ) -> None:
        """Rewrite the table's current rows, partitioned by an extra column. The commit records no data change."""
        folder = self._write(current_df, partition_by)
        self._publish(
            self._current.schema,
            self._checked(folder, current_df.schema, validator),
            paths=[folder.uri],
        )

    def append(
        self,
        rows: DataFrame,
        validator: Check | None = None,
        validation_cols: Sequence[str] = (),
        **notes,
    ) -> int:
        """Append rows without rewriting existing data, and return the number appended.

        `validation_cols` are written for the validator but are not added to the table schema.
        """
        folder = self._write(rows)
        schema = StructType([f for f in rows.schema if f.name not in validation_cols])
        return self._add(
            folder,
            schema,
            notes | self._checked(folder, rows.schema, validator),
            self.paths,
            removed=[],
        )

    def merge(
        self, rows: DataFrame, key: str, stale_keys: DataFrame | None = None, **notes
    ) -> int:
        """Upsert `rows` on the integer column `key`, also removing existing rows whose key is in `stale_keys`.

        Only affected files are rewritten. New files hold sorted runs of at most FILE_ROWS keys, with late-arriving
        keys in separate files, so the cost of a later correction does not depend on the table size. Updated rows
        keep their lineage columns. Returns the number of rows upserted.
        """
        if lineage_cols := [
            name for name in self.stored_schema.names if name not in rows.columns
        ]:
            rows = stage(rows)
            rows = rows.join(
                filter_by_keys(
                    self.read_stored().select(key, *lineage_cols), rows.select(key)
                ),
                key,
                "left",
            )
        # Range partitioning samples its input, so stage the rows to avoid computing them twice.
        rows = stage(rows)
        is_late = F.coalesce(
            F.col(key) <= F.lit(self.notes.get("top_key")), F.lit(False)
        )
        folder = self._write_runs(rows.repartitionByRange(key), key, is_late)
        retained, removed = self.paths, []
        if retained:
            keys = rows.select(key)
            retained, removed = self._take_out(
                keys if stale_keys is None else keys.union(stale_keys)
            )
        if (max_key := rows.agg(F.max(key)).first()[0]) is not None:
            notes["top_key"] = max(max_key, self.notes.get("top_key", max_key))
        return self._add(folder, rows.schema, notes, retained, removed)

    def insert(self, rows: DataFrame, key: str) -> int:
        """Insert rows with new keys, using the same file layout as `merge`. `rows` must be read directly from files.

        The rows are written once, and shuffled only if the source files are small or not clustered by key.
        """
        split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
        stats_exprs = (
            F.count("*").alias("rows"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        splits = rows.groupBy(split_id).agg(*stats_exprs).collect()
        row_count = sum(split.rows for split in splits)
        min_keys, max_keys = (
            sorted(split[bound] for split in splits if split[bound] is not None)
            for bound in ("low", "high")
        )
        is_clustered = all(
            max_key < min_key
            for max_key, min_key in zip(max_keys, min_keys[MAX_OVERLAP:])
        )
        is_late = F.coalesce(
            F.col(key) <= F.lit(self.notes.get("top_key")), F.lit(False)
        )
        if is_clustered and row_count * SMALL_PART > len(splits) * FILE_ROWS:
            folder = self._write_runs(rows, key, F.xxhash64(split_id, is_late))
        else:
            blocks = (
                with_blocks(rows, key, row_count, FILE_ROWS)
                .withColumnRenamed("block", RUN)
                .repartition(RUN)
            )
            folder = self._write_runs(
                blocks, key, 2 * F.coalesce(RUN, F.lit(0)) + is_late.cast("int")
            )
        notes = (
            {"top_key": max(max_keys[-1], self.notes.get("top_key", max_keys[-1]))}
            if max_keys
            else {}
        )
        return self._add(folder, rows.schema, notes, self.paths, removed=[])

    def delete(self, condition: Column, key: str, **notes) -> None:
        """Delete the rows that match `condition`.

        A file with few or no remaining rows is recorded as removed in full, and its remaining rows as added again.
        """
        should_delete = F.coalesce(condition, F.lit(False))

        def write_remaining_rows(files: list[str]) -> str:
            by_file = self._scan(files, self.stored_schema).withColumn(
                RUN, F.xxhash64("_metadata.file_path")
            )
            return self._write_runs(by_file.filter(~should_delete), key, F.col(RUN)).uri

        count_exprs = F.count("*").alias("total"), F.count_if(~should_delete).alias(
            "rest"
        )
        affected_stats = (
            self.read()
            .groupBy("_metadata.file_path")
            .agg(*count_exprs)
            .filter("rest < total")
            .collect()
        )
        stats_by_file = {plain_uri(row.file_path): row for row in affected_stats}
        removed = sorted(
            path
            for path, row in stats_by_file.items()
            if row.rest * SMALL_PART <= row.total
        )
        mostly_deleted = [path for path in removed if stats_by_file[path].rest]
        retained = self._paths_without(list(stats_by_file))
        added = [write_remaining_rows(mostly_deleted)] if mostly_deleted else []
        if partially_deleted := sorted(stats_by_file.keys() - removed):
            retained.append(write_remaining_rows(partially_deleted))
            removed.append(
                self._write(
                    self._scan(partially_deleted, self.stored_schema).filter(
                        should_delete
                    )
                ).uri
            )
        self._publish(
            self._current.schema,
            notes,
            paths=retained + added,
            added=added,
            removed=removed,
        )

    def restore(self, version: int, **notes) -> None:
        """Restore an earlier version's rows in a new commit, unless nothing would change. No files are copied."""
        self._require_readable(version)
        paths = self.at(version).paths
        if paths != self.paths or not notes.items() <= self.notes.items():
            added = sorted(set(paths) - set(self.paths))
            removed = sorted(set(self.paths) - set(paths))
            self._publish(
                self._current.schema, notes, paths=paths, added=added, removed=removed
            )

    def needed_paths(self) -> set[str]:
        """Return the files and folders referenced by unexpired versions and by the changes between them."""
        oldest_version = oldest_readable(self._folder)
        referenced = set()
        for commit in read_versions(
            self._folder, range(oldest_version, newest_number(self._folder) + 1)
        ):
            referenced.update(
                commit.paths,
                commit.added + commit.removed if commit.number > oldest_version else (),
            )
        return referenced

    def expire_before(self, version: int, cutoff_time: float) -> int:
        """Expire earlier versions, delete unreferenced files written by this process, and return the bytes freed.

        Folders started after the Unix timestamp `cutoff_time` are kept, since another thread may still be writing them.
        """
        mark_expired(self._folder, min(version, self.version))
        if not (
            candidates := {
                folder
                for folder in list(_made_in_this_run[self.uri])
                if folder.chosen_at <= cutoff_time
            }
        ):
            return 0
        referenced = self.needed_paths()
        parents = {
            parent for path in referenced for parent in _iter_path_and_parents(path)
        }
        bytes_freed = sum(
            folder.discard_all_but(referenced, parents) for folder in candidates
        )
        _made_in_this_run[self.uri] -= {
            folder for folder in candidates if folder.uri not in parents
        }
        return bytes_freed

    def _require_readable(self, version: int) -> None:
        if not self.exists:
            raise FileNotFoundError(f"No table at {self.uri}")
        if has_expired(self._folder, version):
            raise VersionExpiredError(f"Version {version} of {self.uri} has expired")

    def _take_out(self, keys: DataFrame) -> tuple[list[str], list[str]]:
        """Rewrite the files containing `keys`, and return the paths of the retained rows and of the removed rows."""
        stored_df = self.read()
        lookup = KeyLookup(stored_df, keys)
        files_df = (
            lookup.matching(stored_df.select(lookup.key, "_metadata.file_path"))
            .select("file_path")
            .distinct()
        )
        affected_files = [plain_uri(row.file_path) for row in files_df.collect()]
        if not affected_files:
            return self.paths, []
        rows = self._scan(affected_files, self.stored_schema)
        # Rewrite files separately: combining distant key ranges in one file would defeat data skipping.
        by_file = lookup.others(rows.withColumn(RUN, F.xxhash64("_metadata.file_path")))
        retained = self._write_runs(by_file, lookup.key, F.col(RUN))
        removed = self._write(lookup.matching(rows))
        return [*self._paths_without(affected_files), retained.uri], [removed.uri]

    def _paths_without(self, excluded_files: list[str]) -> list[str]:
        """Return paths covering all stored files except `excluded_files`. Only affected folders are expanded."""
        affected_paths = {
            path for file in excluded_files for path in _iter_path_and_parents(file)
        }
        input_files = map(
            plain_uri,
            self._scan(
                [path for path in self.paths if path in affected_paths]
            ).inputFiles(),
        )
        subpaths = {
            (
                file
                if posixpath.dirname(file) in affected_paths
                else posixpath.dirname(file)
            )
            for file in input_files
        }
        return sorted((set(self.paths) | subpaths) - affected_paths)

    def _add(
        self,
        folder: NewFolder,
        schema: StructType,
        notes: dict,
        retained: list[str],
        removed: list[str],
    ) -> int:
        """Commit the folder with the retained paths, unless nothing would change. Return the folder's row count."""
        row_count = self._scan([folder.uri], schema).count()
        added = [folder.uri] if row_count else []
        if not added:
            folder.discard()
        elif self.exists and (
            new_fields := [
                f.jsonValue() for f in schema if f.name not in self.stored_schema.names
            ]
        ):
            notes = notes | {
                "origin_columns": self.notes.get("origin_columns", []) + new_fields
            }
        if added or removed or notes or not self.exists:
            self._publish(
                self._current.schema or schema,
                notes,
                paths=retained + added,
                added=added,
                removed=removed,
            )
        return row_count

    def _new_folder(self) -> NewFolder:
        folder = self._folder.new_subfolder(DATA_FOLDER)
        _made_in_this_run[self.uri].add(folder)
        return folder

    def _write(self, rows: DataFrame, *partition_by: str, **options) -> NewFolder:
        folder = self._new_folder()
        with folder.discarded_on_error():
            rows.write.options(**options).partitionBy(*partition_by).parquet(folder.uri)
        return folder

    def _write_runs(
        self, rows: DataFrame, key: str, partition_expr: Column
    ) -> NewFolder:
        """Write the rows partitioned by `partition_expr` and sorted by key, with at most FILE_ROWS rows per file."""
        return self._write(
            rows.withColumn(RUN, partition_expr).sortWithinPartitions(RUN, key),
            RUN,
            maxRecordsPerFile=FILE_ROWS,
        )

    def _checked(
        self, folder: NewFolder, schema: StructType, validator: Check | None
    ) -> dict:
        if validator is None:
            return {}
        with folder.discarded_on_error():
            return validator(self.spark.read.schema(schema).parquet(folder.uri)) or {}

    def _scan(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._current.schema
        if not paths:
            return (
                self.spark.range(1)
                .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _publish(
        self, schema: StructType, notes: dict, **path_lists: list[str]
    ) -> None:
        version = Version(
            self.version + 1, schema, notes=self.notes | notes, **path_lists
        )
        write_version(self._folder, version)
        self._current = version


def _iter_path_and_parents(path: str) -> Iterator[str]:
    while "/" in path:
        yield path
        path = path.rpartition("/")[0]


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of `name` under `out_dir`, or a new scratch path if `out_dir` is not set."""
    return posixpath.join(out_dir, name) if out_dir else scratch_folder(spark, name)


def open_table(spark: SparkSession, out_dir: str | None, name: str) -> Table:
    """Open the table at the location resolved by `output_path`."""
    return Table(spark, output_path(spark, out_dir, name))


def publish(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Overwrite the named table with `rows` and read it back."""
    return open_table(rows.sparkSession, out_dir, name).replace(rows).read()
