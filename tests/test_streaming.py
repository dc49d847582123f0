"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import random
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.catalog import jobs
from matchlake.plans.quality.compaction import compact_matches_by_day
from matchlake.sources.tables import stream_table
from matchlake.store.match_store import MatchStore
from matchlake.store.table import Table
from tests.support import (
    assert_matches_sql,
    create_df,
    match,
    collect_sorted_tuples,
)

DAY = 86_400


def split_into_three_batches(
    rows: list[dict], order_col: str | None
) -> list[list[dict]]:
    if order_col is None:
        shuffled = random.Random(0).sample(rows, len(rows))
        return [shuffled[start::3] for start in range(3)]
    order_values = sorted({row[order_col] for row in rows})
    return [
        [row for row in rows if row[order_col] in chunk]
        for chunk in batched(order_values, len(order_values) // 3 + 1)
    ]


@pytest.mark.parametrize("name", ["stream_pair_synergy", "stream_trending_heroes"])
def test_streaming_report_is_correct_after_appends_compaction_and_upsert(
    spark, awkward, awkward_dir, tmp_path, name
):
    store = MatchStore.ensure(spark, str(tmp_path / "store"))
    store.replace_heroes(create_df(spark, "heroes", awkward["heroes"]))
    corrected_match, *other_matches = awkward["public_matches"]
    store.append_matches(
        create_df(
            spark,
            "public_matches",
            [match(corrected_match["match_id"]), *other_matches[:100]],
        )
    )
    assert not jobs()[name](spark, store.path, store.path).isEmpty()
    store.append_matches(create_df(spark, "public_matches", other_matches[100:]))
    compact_matches_by_day(store)
    store.matches.merge(
        create_df(spark, "public_matches", [corrected_match]), "match_id"
    )
    assert_matches_sql(name, jobs()[name](spark, store.path, store.path), awkward_dir)


def test_stream_table_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "match_feed")
