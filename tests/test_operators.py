"""Test shared operators against simple reference implementations."""

import math
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlake.functions.statistics import two_sided_p
from matchlake.operators.forest import find_roots
from matchlake.operators.keys import KeyLookup
from matchlake.operators.ordering import (
    RankedColumn,
    with_prefix_max,
    with_prefix_sum,
    with_blocks,
    with_hot_blocks,
)
from matchlake.operators.partitioning import join_group_summaries
from matchlake.operators.roster import Roster, RosterTooLarge
from tests.support import ids, collect_sorted_tuples


def columns(spark, **values):
    return spark.createDataFrame(pa.table(values))


def test_prefix_sum_and_max_span_blocks(spark, either_size):
    rng = random.Random(0)
    keys = sorted(rng.sample(range(2**62, 2**62 + 100_000), 200) + [-(2**63), 0])
    values = [rng.randrange(-50, 50) for _ in keys]
    blocked_df = with_blocks(columns(spark, key=keys, value=values), "key")
    sums = with_prefix_sum(blocked_df, "key", F.col("value"), "before")
    maxima = with_prefix_max(blocked_df, "key", F.col("value"), "before")
    assert collect_sorted_tuples(sums, "key", "before") == list(
        zip(keys, accumulate(values, initial=0))
    )
    assert collect_sorted_tuples(maxima, "key", "before") == list(
        zip(keys, [None, *accumulate(values, max)])
    )


def test_hot_key_is_split_into_blocks(spark, as_if_huge):
    df = spark.range(3000).selectExpr("id AS key", "IF(id % 3 = 0, -1, id) AS team")
    block_sizes = with_hot_blocks(df, "team", "key").groupBy("team", "block").count()
    assert max(ids(block_sizes, "count")) < 500


def test_order_statistics_are_exact(spark, either_size):
    values = [-(2**63), -1, 0, *[7] * 40, *range(8, 60), 2**63 - 1]
    ranked = RankedColumn(columns(spark, value=[*values, None]), "value")
    positions = [1, 4, 44, len(values)]
    assert [ranked.value_at(position) for position in positions] == [
        values[position - 1] for position in positions
    ]
    with pytest.raises(IndexError):
        ranked.value_at(len(values) + 1)


def test_summary_join_handles_hot_cold_and_unmatched_keys(spark, either_size):
    df = columns(spark, key=[1] * 30 + [2, 2, 3, 4, None])
    summaries = columns(spark, key=[1, 2, 3], size=[30, 2, 1])
    joined_df = join_group_summaries(df, summaries, "key", "size")
    assert collect_sorted_tuples(joined_df) == [
        (None, None),
        *[(1, 30)] * 30,
        (2, 2),
        (2, 2),
        (3, 1),
        (4, None),
    ]


@pytest.mark.parametrize(
    "keys, found", [([3, 3, None, 7, 500], [3, 7]), ([500, 600], []), ([], [])]
)
def test_key_lookup_splits_matched_and_unmatched_rows(spark, either_size, keys, found):
    df = spark.range(10)
    lookup = KeyLookup(df, columns(spark, id=pa.array(keys, pa.int64())))
    assert ids(lookup.matching(df), "id") == found
    assert ids(lookup.others(df), "id") == sorted(set(range(10)) - set(found))


def test_find_roots_handles_long_chain_and_star_graph(spark):
    chain = [(node, max(node - 1, 0), 0, node) for node in range(70)]
    star = [(node, 100, 100, int(node > 100)) for node in range(100, 150)]
    nodes, parents, _, _ = zip(*chain, *star)
    expected = [(node, root, depth) for node, _, root, depth in chain + star]
    assert (
        collect_sorted_tuples(find_roots(columns(spark, node=nodes, parent=parents)))
        == expected
    )


def test_roster_handles_negative_and_large_ids(spark):
    query_ids = [-9, -1, 0, 1, 3, 4, 5000, 2**31 - 1]
    for roster_ids in ([], [0, 3], [-9, 3, 5000, 2**40]):
        roster = Roster.of(roster_ids)
        assert roster.positions(np.array(query_ids)).tolist() == [
            roster_ids.index(n) if n in roster_ids else -1 for n in query_ids
        ]
        membership_df = columns(
            spark, id=pa.array([None, *query_ids], pa.int32())
        ).selectExpr("id", roster.contains("id"))
        assert collect_sorted_tuples(membership_df) == [
            (hero_id, hero_id in roster_ids) for hero_id in [None, *query_ids]
        ]


def test_matrix_roster_enforces_size_limit(spark):
    with pytest.raises(RosterTooLarge):
        Roster.for_matrices(spark.range(2001))


def test_normal_p_values(spark):
    z_scores = [-30.0, -1.96, 0.0, 0.3, 4.0, 6.5]
    actual = collect_sorted_tuples(
        columns(spark, z=z_scores).select("z", two_sided_p("z"))
    )
    assert [p for _, p in actual] == pytest.approx(
        [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores], abs=1e-13
    )
