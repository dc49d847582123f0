"""Publish multiple results atomically, so that readers never see mixed versions, even after an interrupted write."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from matchlake.store.table import Table


class Bundle(Table):
    """A table that stores each version as one directory, with a plain Parquet subdirectory per member."""

    def replace_members(self, members: dict[str, DataFrame], **metadata) -> "Bundle":
        """Write all members, then publish them in a single commit."""
        folder = self._new_folder()
        with folder.discarded_on_error():
            for name, df in members.items():
                df.write.parquet(f"{folder.uri}/{name}")
        schema = StructType(
            [StructField(name, df.schema) for name, df in members.items()]
        )
        self._publish(schema, metadata, paths=[folder.uri])
        return self

    def members(self) -> dict[str, DataFrame]:
        """Return this version's member DataFrames, keyed by name."""
        self._require_readable(self.version)
        (folder,) = self.paths
        return {
            field.name: self._scan([f"{folder}/{field.name}"], field.dataType)
            for field in self.stored_schema
        }
