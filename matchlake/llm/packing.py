"""Bin-pack document pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan is computed from a length histogram, whose size is
bounded by the sequence capacity regardless of corpus size. Each piece is then assigned a slot by its rank among
pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.partitioning import broadcast_if_small
from matchlake.scratch import stage

SEQUENCE_CAPACITY = 2048

# Pieces are ranked in salted groups of about MIN_GROUP_ROWS. Groups grow if there would be more than MAX_GROUPS.
MIN_GROUP_ROWS = 500
MAX_GROUPS = 100_000


def solve_subset_sum(available: dict[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum within `capacity`, given counts per length ordered longest first.

    Reachable sums are tracked in a bitset, where bit s is set if sum s is reachable. The search stops at the first
    exact fit, which preserves short pieces for filling gaps in later sequences.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        for _ in range(min(count, capacity // length)):
            next_reachable = reachable | (reachable << length) & mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def plan_sequences(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts per length), each with the number of sequences that use it.

    Each pattern takes the longest remaining piece (Fleszar and Hindi, 2002) plus the combination that minimizes slack.
    It remains the best fit while its lengths are available, so it is applied as many times as possible in one step.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        longest = next(iter(available))
        remaining = available | {longest: available[longest] - 1}
        pattern = Counter([longest, *solve_subset_sum(remaining, capacity - longest)])
        num_sequences = min(
            available[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            available[length] -= count * num_sequences
            if not available[length]:
                del available[length]
        yield pattern, num_sequences


def _allocate_slots(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield (length, first rank, end rank, pieces per sequence, first sequence id, first offset) per rank range."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, sequence_id, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences


def _create_integer_df(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], names: list[str]
) -> DataFrame:
    """Create an integer DataFrame via Arrow. A list would make each executor start and keep extra Python workers."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))


def _rank_within_length(rows: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length. Frequent lengths are salted so they can be ranked in parallel."""
    rows_per_group = max(MIN_GROUP_ROWS, sum(histogram.values()) // MAX_GROUPS)
    group_counts = [
        (length, count // rows_per_group + 1) for length, count in histogram.items()
    ]
    group_counts_df = F.broadcast(
        _create_integer_df(rows.sparkSession, group_counts, ["length", "groups"])
    )
    salt = F.pmod(F.xxhash64("row.doc_id", "row.piece"), "groups")
    salted_df = rows.join(group_counts_df, "length").select(
        "length", "row", salt.alias("salt")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_total - F.col("count")).alias("rank"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return salted_df.join(F.broadcast(offsets_df), ["length", "salt"]).withColumn(
        "rank", F.col("rank") + local_rank
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row of `doc_id`, `piece` and `length` a `sequence_id` and an `offset` within that sequence.

    Assignments are deterministic, and both ids and offsets start at 0 and leave no gaps. Existing `sequence_id` and
    `offset` columns are overwritten, and other columns are preserved. Duplicate rows each get their own slot, and empty
    input returns an empty DataFrame. Raises ValueError if any length is null, below 1 or above `capacity`.
    """
    pieces_df = stage(pieces_df)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    names = ["size", "first_rank", "end_rank", "each", "first_sequence", "first_offset"]
    slots_df = broadcast_if_small(
        _create_integer_df(
            pieces_df.sparkSession, _allocate_slots(histogram, capacity), names
        )
    )
    ranked_df = _rank_within_length(
        pieces_df.select("length", F.struct("*").alias("row")), histogram
    )
    packed_df = ranked_df.join(
        slots_df, F.expr("length = size AND rank >= first_rank AND rank < end_rank")
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div each")
        )
        .withField("offset", F.expr("first_offset + (rank - first_rank) % each * size"))
    )
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces per `sequence_id` and collect the pieces' `doc_ids` and `offsets`."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    ids_expr = (
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids"
    )
    return grouped_df.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )
