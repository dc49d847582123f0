"""A Spark data source for batch and streaming reads from the service.

    register_service_data_source(spark, Service(HttpEndpoint(url)))
    spark.read.format("match_service").load(table="heroes")
    spark.readStream.format("match_service").load(table="public_matches", after=cursor, lobby_type=7)

For matches, `after` is the cursor and `through` is the optional last id to read. Any other option is an integer
equality filter on the column of that name. Options are used instead of filter pushdown because Spark 4.1 keeps applying
a filter that was once pushed into a Python source to later, unfiltered reads of the same DataFrame.

Partitions are planned by row count and capped at `pages_per_commit` pages, which bounds the cost of a task retry.
Spark reads one partition per core concurrently. To stay within the service's `connections` limit on a large cluster,
use a streaming read or `backfill`.
"""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.operators.cursor import INITIAL_CURSOR
from matchlake.schemas import HEROES_SCHEMA, MATCHES_SCHEMA
from matchlake.sources.remote import (
    HERO_REQUEST,
    bounded_ranges,
    fetch_pages,
    match_request,
    next_slice,
)
from matchlake.sources.service import Request, Service

FORMAT_NAME = "match_service"


class _RangeReader:
    """Base class for the batch and stream readers. Each partition is a request for one key range."""

    def __init__(self, service: Service, request: Request, schema: StructType):
        self.service = service
        self.schema = to_arrow_schema(schema)
        self.request = replace(request, columns=tuple(schema.names))

    def _split(self, request: Request) -> list[InputPartition]:
        empty_range = replace(request, through=request.after)
        return [
            InputPartition(key_range)
            for key_range in bounded_ranges(self.service, request) or [empty_range]
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return fetch_pages(self.service, partition.value, self.schema)


class _BatchReader(_RangeReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._split(self.request)


class _StreamReader(_RangeReader, DataSourceStreamReader):
    """Stream reader that uses the cursor as its offset. Each micro-batch reads up to one commit's worth of new rows."""

    def __init__(self, service: Service, request: Request, schema: StructType):
        super().__init__(service, request, schema)
        self._planned_through = request.after

    def initialOffset(self) -> dict:
        return {"cursor": self.request.after}

    def latestOffset(self) -> dict:
        pending_range = next_slice(
            self.service, replace(self.request, after=self._planned_through)
        )
        return {
            "cursor": pending_range.through if pending_range else self._planned_through
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._planned_through = max(self._planned_through, end["cursor"])
        # A batch load may have advanced the cursor while the stream was stopped.
        after = max(start["cursor"], self.request.after)
        return self._split(replace(self.request, after=after, through=end["cursor"]))


class _ServiceDataSource(DataSource):
    service: Service

    def schema(self) -> StructType:
        return {"public_matches": MATCHES_SCHEMA, "heroes": HEROES_SCHEMA}[
            self.options["table"]
        ]

    def reader(self, schema: StructType) -> DataSourceReader:
        is_heroes = self.options["table"] == HERO_REQUEST.table
        return _BatchReader(
            self.service, HERO_REQUEST if is_heroes else self._match_request(), schema
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        if self.options["table"] == HERO_REQUEST.table:
            raise ValueError("The hero list is a snapshot and cannot be streamed")
        return _StreamReader(self.service, self._match_request(), schema)

    def _match_request(self) -> Request:
        filters = {
            name: int(value) for name, value in self.options.items() if name != "table"
        }
        after = filters.pop("after", INITIAL_CURSOR)
        through = filters.pop("through", None)
        return replace(match_request(self.service, after, filters), through=through)


def register_service_data_source(
    spark: SparkSession, service: Service, name: str = FORMAT_NAME
) -> None:
    """Register the service as a Spark data source under the given format name."""
    spark.dataSource.register(type(name, (_ServiceDataSource,), {"service": service}))
