"""Compute ranks and running totals without sorting a large dataset in a single task."""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.partitioning import core_count, hot_key_threshold

MIN_BLOCK_ROWS = 10_000
MAX_BLOCK_ROWS = 1_000_000
MAX_BLOCKS = 500_000
SAMPLES_PER_BLOCK = 16
HISTOGRAM_BINS = 8192

Aggregate = Callable[[Column], Column]


def top_per_group(
    rows: DataFrame, group: str, order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1 in `place`. Spark limits each group before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order_by))
    return rows.withColumn("place", rank).filter(F.col("place") <= k)


def with_blocks(
    rows: DataFrame,
    key: str,
    row_count: int | None = None,
    max_rows: int = MAX_BLOCK_ROWS,
) -> DataFrame:
    """Add `block`, which buckets rows into ascending, similarly sized ranges of the unique numeric `key`.

    Boundaries are computed once from a hash sample of the keys, so block numbers are stable across task
    retries. A table small enough for one task gets a null block, which removes the carry step from the plan.
    """
    row_count = rows.count() if row_count is None else row_count
    rows_per_block = min(
        max(row_count // (4 * core_count(rows)), MIN_BLOCK_ROWS), max_rows
    )
    if row_count <= rows_per_block:
        return rows.withColumn("block", F.expr("CAST(NULL AS INT)"))
    block_count = min(math.ceil(row_count / rows_per_block), MAX_BLOCKS)
    sample_modulus = math.ceil(row_count / (block_count * SAMPLES_PER_BLOCK))
    sample = (
        rows.filter(f"pmod(xxhash64({key}), {sample_modulus}) = 0")
        .selectExpr(f"CAST({key} AS DOUBLE)")
        .toArrow()
    )
    splits = np.unique(sample.column(0).to_numpy())[
        :: max(1, sample.num_rows // block_count)
    ].tolist() or [0.0]
    bucketed_df = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=key, outputCol="block"
    ).transform(rows)
    return bucketed_df.withColumn("block", F.expr("CAST(block AS INT)"))


def with_hot_blocks(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add `block` as in `with_blocks`, but only for hot groups; every other group fits in one task."""
    row_count = rows.count()
    hot_groups = (
        rows.groupBy(group)
        .count()
        .filter(F.col("count") > hot_key_threshold(row_count))
        .collect()
    )
    if not hot_groups:
        return rows.withColumn("block", F.expr("CAST(NULL AS INT)"))
    is_hot = F.col(group).isin([row[group] for row in hot_groups])
    return with_blocks(rows, key, row_count).withColumn(
        "block", F.when(is_hot, F.col("block"))
    )


def _with_prefix_aggregates(
    bucketed_df: DataFrame,
    key: str,
    value: Column,
    agg_func: Aggregate,
    group: Sequence[str],
) -> DataFrame:
    """Add aggregates over the preceding rows of the same block (`inside`) and over preceding blocks (`carried`)."""
    preceding_blocks = (
        Window.partitionBy(*group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*group, "block")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A group has at most MAX_BLOCKS rows in this window.
    carry_df = (
        bucketed_df.filter("block IS NOT NULL")
        .groupBy(*group, "block")
        .agg(agg_func(value).alias("carried"))
        .withColumn("carried", agg_func(F.col("carried")).over(preceding_blocks))
    )
    return bucketed_df.withColumn("inside", agg_func(value).over(preceding_rows)).join(
        carry_df, [*group, "block"], "left"
    )


def with_prefix_sum(
    bucketed_df: DataFrame,
    key: str,
    value: Column,
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add column `name`: the sum of `value` over the group's rows with a smaller key, or 0 if there are none."""
    partials_df = _with_prefix_aggregates(bucketed_df, key, value, F.sum, group)
    return partials_df.withColumn(
        name, F.expr("coalesce(inside, 0) + coalesce(carried, 0)")
    ).drop("inside", "carried")


def with_prefix_max(
    bucketed_df: DataFrame,
    key: str,
    value: Column,
    name: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add column `name`: the maximum `value` over the group's rows with a smaller key, or null if there are none.

    If `value` is a struct whose first field is the key, the result is the previous row.
    """
    partials_df = _with_prefix_aggregates(bucketed_df, key, value, F.max, group)
    return partials_df.withColumn(name, F.greatest("inside", "carried")).drop(
        "inside", "carried"
    )


class RankedColumn:
    """Exact order statistics of an integer column, computed without sorting or shuffling its rows.

    Each scan builds a histogram of the current search range and narrows that range to one bin.
    A 64-bit range takes at most five scans, and later scans skip most files using file statistics.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._values = rows.selectExpr(f"{column} AS value")
        self._histograms = {}
        self.count, self._low, self._high = self._values.selectExpr(
            "count(value)", "min(value)", "max(value)"
        ).first()

    def value_at(self, position: int) -> int:
        """Return the value at the 1-based `position` in ascending order."""
        if not 1 <= position <= self.count:
            raise IndexError(f"No position {position} among {self.count} values")
        low = self._low
        high = self._high
        remaining = self.count
        while low < high:
            shift = (
                0
                if remaining <= HISTOGRAM_BINS
                else ((high - low) // HISTOGRAM_BINS).bit_length()
            )
            bins, counts = self._histogram(low, high, shift)
            index = int(np.searchsorted(np.cumsum(counts), position))
            position = position - int(counts[:index].sum())
            remaining = int(counts[index])
            start = int(bins[index]) << shift
            low = max(low, start)
            high = min(high, start + (1 << shift) - 1)
        return low

    def _histogram(self, low: int, high: int, shift: int) -> list[np.ndarray]:
        if (low, high) not in self._histograms:
            in_range_df = self._values.filter(F.col("value").between(low, high))
            table = (
                in_range_df.groupBy(F.shiftright("value", shift).alias("bin"))
                .count()
                .toArrow()
                .sort_by("bin")
            )
            self._histograms[low, high] = [
                column.to_numpy() for column in table.columns
            ]
        return self._histograms[low, high]
