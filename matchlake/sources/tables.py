"""Read input tables from a data directory using their declared schemas.

Table `t` is the Parquet file or directory at `<data_dir>/t.parquet`. A store can also be used as a data
directory, so every report can run on synced matches. A store's `public_matches` includes archived matches.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas
from matchlake.files import HadoopDirectory
from matchlake.store.history import LIVE_TABLE, MatchHistory
from matchlake.store.table import Table

SCHEMAS = {
    "public_matches": schemas.MATCHES_SCHEMA,
    "heroes": schemas.HEROES_SCHEMA,
    "match_feed": schemas.FEED_SCHEMA,
    "match_pages": schemas.PAGES_SCHEMA,
    "hero_pages": schemas.PAGES_SCHEMA,
    "drafts": schemas.DRAFTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path in a plain data directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def open_stored_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | MatchHistory:
    """Open a store table. Its `exists` is false if `data_dir` is a plain data directory."""

    def open_table(table_name: str) -> Table:
        return Table(spark, posixpath.join(data_dir, table_name))

    return MatchHistory(open_table) if name == LIVE_TABLE else open_table(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name from a store, falling back to plain Parquet."""
    table = open_stored_table(spark, data_dir, name)
    return (
        table.read()
        if table.exists
        else spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_matches_and_heroes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the matches and heroes tables, the inputs to most reports."""
    return read_table(spark, data_dir, "public_matches"), read_table(
        spark, data_dir, "heroes"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a plain Parquet table's files, oldest first. By default, each micro-batch reads all pending files."""
    if not HadoopDirectory(spark, data_dir).has(table_path("", name)):
        raise FileNotFoundError(f"No files to stream at {table_path(data_dir, name)}")
    # The default maxFileAge would skip a new file whose modification time is a week older than the others.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single-file path but accepts a glob that matches only that path.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
