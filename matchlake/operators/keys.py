"""Look up, deduplicate and validate rows by an integer key."""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.partitioning import fits_broadcast

# Keys alone use less memory than full rows, so their broadcast limit is higher.
BROADCAST_KEYS = 2_000_000

# Lookups use at most MAX_RANGES range filters, derived from RANGE_BINS bins between the minimum and maximum key.
MAX_RANGES = 32
RANGE_BINS = 4096


def _covering_ranges(keys_df: DataFrame, low: int, high: int) -> list[tuple[int, int]]:
    """Return up to MAX_RANGES ranges that cover all keys and exclude the widest gaps between them."""
    (key,) = keys_df.columns
    bins_df = keys_df.groupBy(
        F.shiftright(key, ((high - low) // RANGE_BINS).bit_length())
    ).agg(F.min(key), F.max(key))
    _, lows, highs = zip(*sorted(bins_df.collect()))
    gaps = {
        i: lows[i] - highs[i - 1]
        for i in range(1, len(lows))
        if lows[i] - highs[i - 1] > 1
    }
    split_indices = sorted(nlargest(MAX_RANGES - 1, gaps, key=gaps.get))
    return [
        (lows[start], highs[end - 1])
        for start, end in pairwise([0, *split_indices, len(lows)])
    ]


class KeyLookup:
    """Look up the keys of the single-column `keys_df` in a much larger `table`.

    Keys increase over time, so most keys in a large batch exceed the table's maximum and need no lookup.
    Range filters on the remaining keys enable file skipping, and the table is not shuffled as long as
    those keys can be broadcast.
    """

    def __init__(self, table: DataFrame, keys_df: DataFrame):
        (self.key,) = keys_df.columns
        key = F.col(self.key)
        keys_df = keys_df.filter(key.isNotNull())
        key_stats = F.count(key), F.min(key), F.max(key)
        count, low, high = keys_df.agg(*key_stats).first()
        if not fits_broadcast(count):
            keys_df = keys_df.filter(
                key <= F.lit(table.filter(key >= low).agg(F.max(key)).first()[0])
            )
            count, low, high = keys_df.agg(*key_stats).first()
        ranges = _covering_ranges(keys_df, low, high) if count else []
        self._in_range = F.expr(
            " OR ".join(f"{self.key} >= {a} AND {self.key} <= {b}" for a, b in ranges)
            or "FALSE"
        )
        self._keys = (
            F.broadcast(keys_df) if count <= BROADCAST_KEYS else keys_df.distinct()
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df`, a subset of the table, that match a lookup key."""
        return (
            df.filter(self._in_range)
            .join(self._keys, self.key, "left_semi")
            .select(df.columns)
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df`, a subset of the table, that match no lookup key."""
        return df.join(self._keys, self.key, "left_anti").select(df.columns)


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to the rows whose key is in the single-column `keys_df`."""
    return KeyLookup(table, keys_df).matching(table)


def _deduplicate_by_key(
    df: DataFrame, keys: tuple[str, ...], agg_func, order_by: str
) -> DataFrame:
    payload = F.struct(*[column for column in df.columns if column not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(payload, order_by).alias("row"))
        .select(*keys, "row.*")
    )


def last_per_key(df: DataFrame, order_by: str, *keys: str) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Partial aggregation avoids skew from hot keys."""
    return _deduplicate_by_key(df, keys, F.max_by, order_by)


def first_per_key(df: DataFrame, order_by: str, *keys: str) -> DataFrame:
    """Return the row with the lowest `order_by` for each key."""
    return _deduplicate_by_key(df, keys, F.min_by, order_by)


def key_violations(
    batch: DataFrame, stored: DataFrame, key: str, *evidence: Column
) -> DataFrame:
    """Return the primary key violations that appending the batch would cause, one row per key and `reason`.

    The reasons are 'null_key', 'repeated_in_batch' and 'already_stored'. `row_count` and the `evidence`
    aggregates describe the batch's rows with that key.
    """
    existing_df = filter_by_keys(stored.select(key), batch.select(key)).selectExpr(
        key, "TRUE AS taken"
    )
    reasons = f"""array(IF({key} IS NULL, 'null_key', IF(row_count > 1, 'repeated_in_batch', NULL)),
                        IF(taken, 'already_stored', NULL))"""
    key_counts_df = batch.groupBy(key).agg(F.count("*").alias("row_count"), *evidence)
    return (
        key_counts_df.join(existing_df, key, "left")
        .selectExpr(key, f"explode({reasons}) AS reason", *key_counts_df.columns[1:])
        .filter("reason IS NOT NULL")
    )
