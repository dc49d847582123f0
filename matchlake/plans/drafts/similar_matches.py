"""Find stored matches with nearly the same picks as an incoming match.

Two matches are similar if they share at least eight picks on the same sides. Two exact similarity joins find them:

1. Signature join: every combination of eight picks is hashed into a signature, 45 for a standard ten-pick match. A
   shared signature implies similarity, so only the newest few stored matches per signature are needed. Signatures are
   never shuffled. Equal ones begin and end with the same picks, so a standard match is routed to the six buckets of
   its possible first and last picks, and its signatures are computed there. Those picks come from opposite teams,
   which spreads a popular lineup over many buckets and limits skew.
2. Overlap join: a match with more than sixteen picks has too many combinations, so its shared picks are counted
   directly in a block nested-loop join. For such an incoming match, stored matches are scanned newest first in
   growing ranges, stopping as soon as it has enough results.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.teams import hero_set
from matchlake.operators.chunks import chunks, batch_by_weight
from matchlake.operators.feed import incoming_matches
from matchlake.operators.ordering import RankedColumn, top_per_group
from matchlake.operators.partitioning import (
    broadcast_if_small,
    core_count,
    repartition_small_scan,
)
from matchlake.plans.drafts.pick_sets import (
    MAX_SIGNATURE_PICKS,
    MIN_SHARED_PICKS,
    PAIRS_SCHEMA,
    PACKED_MATCHES_SCHEMA,
    STANDARD_PICK_COUNT,
    SignatureRoutes,
    SignatureBucket,
    find_pairs_by_overlap,
    pack_matches,
    find_pairs_by_signature,
)
from matchlake.schemas import TEAM_COLUMNS
from matchlake.scratch import stage
from matchlake.sources.tables import read_table

STANDARD_SIGNATURE_COUNT = math.comb(STANDARD_PICK_COUNT, MIN_SHARED_PICKS)
# Approximate per-task targets: signatures held in memory per join side, and total matches processed.
HELD_SIGNATURES = 2_000_000
MATCHES_PER_TASK = 500_000
# Each pick in the bucket key multiplies the key's cardinality by roughly this factor.
SPREAD_PER_PICK = 32

# The overlap join starts with FIRST_STEP of the newest stored matches and looks back RANGE_GROWTH_FACTOR times
# further in each step.
FIRST_STEP = 10_000
RANGE_GROWTH_FACTOR = 16
BLOCK_MATCHES = 100_000


def _exceeds_signature_limit() -> Column:
    """Check whether a match has too many picks for signatures. A cheaper array-length check rules out nearly all."""
    raw_pick_count = sum(
        F.coalesce(F.array_size(team), F.lit(0)) for team in TEAM_COLUMNS
    )
    return F.when(
        raw_pick_count > MAX_SIGNATURE_PICKS,
        sum(F.size(hero_set(team)) for team in TEAM_COLUMNS) > MAX_SIGNATURE_PICKS,
    ).otherwise(False)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.repartition("match_id").distinct()
    return top_per_group(
        distinct_pairs, "match_id", ["overlong", F.desc("past_match_id")], k
    )


def _join_by_signature(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Find similar pairs among matches within the signature limit, including the top `k` for each query match."""
    query_count = queries.count()
    stored_count = stored.count()
    num_partitions = max(
        core_count(stored), math.ceil((query_count + stored_count) / MATCHES_PER_TASK)
    )
    load_factor = max(query_count * STANDARD_SIGNATURE_COUNT / HELD_SIGNATURES, 1)
    num_buckets = 4 * max(num_partitions, math.ceil(load_factor))
    routes = SignatureRoutes(
        min(max(2, round(math.log(load_factor, SPREAD_PER_PICK))), MIN_SHARED_PICKS)
    )

    def pack_by_bucket(matches: DataFrame, max_copies: int | None) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                yield from pack_matches(chunk, routes, num_buckets, max_copies)

        return repartition_small_scan(matches, "match_id").mapInArrow(
            pack_partition, PACKED_MATCHES_SCHEMA
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), 64)
            for row in batch.slice(offset, 64).to_pylist()
        )
        for _, bucket_rows in groupby(rows, itemgetter("bucket", "part")):
            query_bucket = None
            for is_stored, side_rows in groupby(bucket_rows, itemgetter("is_stored")):
                if not is_stored:
                    query_bucket = SignatureBucket(list(side_rows), routes)
                elif query_bucket:
                    for stored_rows in batch_by_weight(
                        side_rows, HELD_SIGNATURES, itemgetter("signatures")
                    ):
                        yield find_pairs_by_signature(
                            query_bucket, SignatureBucket(stored_rows, routes), k
                        )

    # Salt skewed buckets: split their query matches into parts and replicate their stored matches to each part.
    packed_queries = stage(pack_by_bucket(queries, None))
    part_counts = packed_queries.groupBy("bucket").agg(
        F.ceil(F.sum("signatures") / HELD_SIGNATURES).alias("parts")
    )
    part_counts = broadcast_if_small(stage(part_counts))
    salted_queries = packed_queries.join(part_counts, "bucket").selectExpr(
        "*", "pmod(xxhash64(ids), parts) AS part", "FALSE AS is_stored"
    )
    replicated_stored = (
        pack_by_bucket(stored, k)
        .join(part_counts, "bucket")
        .selectExpr("*", "explode(sequence(0, parts - 1))", "TRUE")
    )
    combined = salted_queries.union(replicated_stored).repartition(
        num_partitions, "bucket", "part"
    )
    return combined.sortWithinPartitions("bucket", "part", "is_stored").mapInArrow(
        search_partition, PAIRS_SCHEMA
    )


def _join_by_overlap(queries: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Find similar pairs by comparing every query block with every stored block.

    Used when all matches on one side exceed the signature limit.
    """
    block_counts = {
        "own": math.ceil(queries.count() / BLOCK_MATCHES),
        "past": math.ceil(stored.count() / BLOCK_MATCHES),
    }
    if not (num_block_pairs := math.prod(block_counts.values())):
        return queries.sparkSession.createDataFrame([], PAIRS_SCHEMA).limit(0)

    def group_by_block_pair(
        matches: DataFrame, side: str, other_side: str
    ) -> GroupedData:
        block_expr = f"int(pmod(xxhash64(match_id), {block_counts[side]})) AS {side}"
        replicated = matches.selectExpr(
            "*",
            block_expr,
            f"explode(sequence(0, {block_counts[other_side] - 1})) AS {other_side}",
        )
        num_partitions = min(
            num_block_pairs,
            max(
                2 * core_count(matches),
                num_block_pairs * BLOCK_MATCHES // MATCHES_PER_TASK,
            ),
        )
        return replicated.repartition(num_partitions, *block_counts).groupBy(
            *block_counts
        )

    cogrouped = group_by_block_pair(queries, "own", "past").cogroup(
        group_by_block_pair(stored, "past", "own")
    )
    return cogrouped.applyInArrow(
        lambda query_block, stored_block: find_pairs_by_overlap(
            query_block, stored_block, k
        ),
        PAIRS_SCHEMA,
    )


def _iter_ranges_newest_first(matches: DataFrame) -> Iterator[DataFrame]:
    """Yield all matches in exponentially growing id ranges, newest first."""
    ranked_ids = RankedColumn(matches, "match_id")
    lookback = FIRST_STEP
    while lookback < ranked_ids.count:
        is_newer = F.col("match_id") > ranked_ids.value_at(ranked_ids.count - lookback)
        yield matches.filter(is_newer)
        matches = matches.filter(~is_newer)
        lookback = lookback * RANGE_GROWTH_FACTOR
    yield matches


def _iter_candidate_pairs(
    incoming: DataFrame, matches: DataFrame, k: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of similar pairs whose union contains the top `k` for each incoming match."""
    signature_pairs = stage(_best(_join_by_signature(incoming, matches, k), k))
    yield signature_pairs.drop("place")
    resolved = signature_pairs.filter(f"place = {k} AND NOT overlong")
    unresolved = incoming.filter(~_exceeds_signature_limit()).join(
        resolved, "match_id", "left_anti"
    )
    yield _join_by_overlap(
        unresolved, stage(matches.filter(_exceeds_signature_limit())), k
    )
    pending = stage(
        incoming.filter(_exceeds_signature_limit()).withColumn("lacks", F.lit(k))
    )
    ranges = _iter_ranges_newest_first(matches)
    while pending.count() and (stored := next(ranges, None)) is not None:
        overlap_pairs = stage(_join_by_overlap(pending, stored, k))
        yield overlap_pairs
        with_counts = pending.join(
            overlap_pairs.groupBy("match_id").count(), "match_id", "left"
        )
        pending = stage(
            with_counts.selectExpr(
                "match_id", *TEAM_COLUMNS, "lacks - coalesce(count, 0) AS lacks"
            ).filter("lacks > 0")
        )


def similar_past_matches(
    incoming: DataFrame, matches: DataFrame, k: int = 3
) -> DataFrame:
    """Return up to `k` stored matches that share at least eight picks with each incoming match.

    Newer matches rank first, except that pairs in which either match has more than ten picks rank last.
    """
    incoming, matches = (
        df.select(F.col("match_id").cast("long"), *TEAM_COLUMNS)
        for df in (incoming, matches)
    )
    pairs = reduce(
        DataFrame.union,
        _iter_candidate_pairs(
            stage(incoming), matches.filter("match_id IS NOT NULL"), k
        ),
    )
    return _best(pairs, k).select("match_id", "past_match_id", "shared_picks")


def run_similar_past_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three stored matches with nearly the same picks as each new match in the feed."""
    matches = read_table(spark, data_dir, "public_matches")
    feed = read_table(spark, data_dir, "match_feed").select(
        "delivery_id", "match_id", *TEAM_COLUMNS
    )
    return similar_past_matches(incoming_matches(feed, matches), matches)
