"""Helpers for building small tables and comparing results."""

import json
import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.files import HadoopDirectory
from matchlake.session import tuned
from matchlake.sources.tables import SCHEMAS, table_path
from matchlake.sql_specs import load_sql_specs

# Midnight UTC on Monday, 1 January 2024.
START_EPOCH_SECONDS = 1_704_067_200


def at(offset_seconds: float) -> datetime:
    return datetime.fromtimestamp(START_EPOCH_SECONDS + offset_seconds, UTC)


def match(
    match_id, radiant=(1, 2, 3, 4, 5), dire=(6, 7, 8, 9, 10), radiant_win=True, **others
) -> dict:
    """Build a match record that is valid and eligible by default."""
    return {
        "match_id": match_id,
        "radiant_win": radiant_win,
        "start_time": START_EPOCH_SECONDS,
        "duration": 2000,
        "lobby_type": 7,
        "game_mode": 22,
        "avg_rank_tier": 42.5,
        "num_rank_tier": 6,
        "radiant_team": None if radiant is None else list(radiant),
        "dire_team": None if dire is None else list(dire),
    } | others


def hero(hero_id, localized_name="", **others) -> dict:
    name = f"Hero {hero_id}" if localized_name == "" else localized_name
    attributes = {"primary_attr": "might", "attack_type": "Melee"}
    return (
        {"id": hero_id, "name": f"unit_{hero_id}", "localized_name": name}
        | attributes
        | others
    )


def make_delivery(
    delivery_id: int, poll_id: int, version: dict, seen_offset: float = 0
) -> dict:
    return {
        "delivery_id": delivery_id,
        "poll_id": poll_id,
        "seen_at": at(seen_offset),
    } | version


def page(
    page_id: int,
    body: list | str | None,
    http_status: int | None = 200,
    fetched: float | None = None,
) -> dict:
    """Build a stored HTTP response record. A list body is serialized as JSON under the "rows" key."""
    text = json.dumps({"rows": body}) if isinstance(body, list) else body
    fetched_at = at(page_id if fetched is None else fetched)
    return {
        "page_id": page_id,
        "fetched_at": fetched_at,
        "http_status": http_status,
        "body": text,
    }


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def append_table_file(data_dir: str, table_name: str, batch: pa.Table) -> None:
    """Append a Parquet file to a table directory. Increasing mtimes make file streams read in append order."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index:04d}.parquet"
    pq.write_table(batch, path)
    os.utime(path, (START_EPOCH_SECONDS + file_index, START_EPOCH_SECONDS + file_index))


def list_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@contextmanager
def shrunken_limits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower size thresholds so that small tables exercise the large-table code paths."""
    limits = {
        "operators.partitioning.BROADCAST_ROWS": 1,
        "operators.partitioning.HOT_ROWS": 5,
        "operators.keys.BROADCAST_KEYS": 1,
        "operators.ordering.MIN_BLOCK_ROWS": 2,
        "operators.ordering.HISTOGRAM_BINS": 16,
        "store.table.FILE_ROWS": 100,
        "plans.drafts.similar_matches.FIRST_STEP": 100,
    }
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with ExitStack() as patches, tuned(spark, spark_conf):
        for name, value in limits.items():
            patches.enter_context(mock.patch(f"matchlake.{name}", value))
        yield


class SimulatedInterrupt(Exception):
    """Raised to simulate an external interruption of a job."""


@contextmanager
def stopping_at(table: str, version: int, published: bool = False) -> Iterator[None]:
    """Raise SimulatedInterrupt just before the table version is published, or just after if `published` is true."""
    publish_text = HadoopDirectory.publish_text

    def publish_with_interrupt(
        directory: HadoopDirectory, name: str, text: str
    ) -> None:
        is_target = (
            directory.uri.endswith(f"/{table}") and int(Path(name).stem) == version
        )
        if published or not is_target:
            publish_text(directory, name, text)
        if is_target:
            raise SimulatedInterrupt

    with mock.patch.object(HadoopDirectory, "publish_text", publish_with_interrupt):
        yield


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def ids(df: DataFrame, column: str = "match_id") -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{table_path(data_dir, table_name)}'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [
        non_float_keys,
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and sort by the non-list columns, floating-point columns last."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sortable = [field for field in fields if not pa.types.is_list(field[1])]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a tolerance of 1e-9."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            is_equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~is_equal)[:2]
        assert (
            is_equal.all()
        ), f"{name}: {actual.take(mismatches).to_pylist()} instead of {expected.take(mismatches).to_pylist()}"


def assert_matches_sql(spec_name: str, result: DataFrame, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(load_sql_specs()[spec_name], data_dir))
