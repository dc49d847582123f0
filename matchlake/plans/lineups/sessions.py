"""Sessionize each lineup's back-to-back matches, which indicate premade groups or scripted play.

One lineup can account for a large share of all matches. To avoid skew, the matches are range partitioned by lineup
and time, each task aggregates its segment of every session, and the segments are then merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.teams import TEAM_SIZE, format_ids
from matchlake.functions.times import HOUR, has_start_time
from matchlake.operators.lineups import explode_lineups
from matchlake.sources.tables import read_table

# A segment is a run of consecutive matches within one session.
# `opening` and `closing` are the lengths of its leading and trailing win streaks, possibly 0.
SORT_COLUMNS = ("lineup", "first_start", "first_id")
SEGMENT_SCHEMA = (
    "lineup array<int>, first_start bigint, first_id bigint, last_start bigint,"
    " matches bigint, wins bigint, opening bigint, closing bigint, longest_streak bigint"
)


def _matches_to_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
    won = batch["won"].cast(pa.int64())
    counts = {
        "last_start": batch["first_start"],
        "matches": np.ones(len(batch), np.int64),
    }
    streaks = dict.fromkeys(("wins", "opening", "closing", "longest_streak"), won)
    return pa.record_batch(
        {name: batch[name] for name in SORT_COLUMNS} | counts | streaks
    )


def _merge_segments(segments: pa.RecordBatch, max_gap: int) -> pa.RecordBatch:
    """Merge adjacent segments that belong to the same session. The input must be sorted."""
    lineups = segments["lineup"].flatten().to_numpy().reshape(-1, TEAM_SIZE)
    first_start, _, last_start, matches, wins, opening, closing, longest = (
        c.to_numpy() for c in segments.columns[1:]
    )
    is_session_start = np.r_[
        True,
        (lineups[1:] != lineups[:-1]).any(axis=1)
        | (first_start[1:] - last_start[:-1] > max_gap),
    ]
    first_rows = np.flatnonzero(is_session_start)
    last_rows = np.r_[first_rows[1:], len(is_session_start)] - 1

    # Offsets count matches from the start of the batch. A streak starts after the latest loss or at the session start.
    end_offsets = np.cumsum(matches)
    streak_start = np.maximum.accumulate(
        np.where((wins < matches) | is_session_start, end_offsets - closing, 0)
    )
    streak_at_end = end_offsets - streak_start
    streak_at_first_loss = opening + np.where(
        is_session_start, 0, np.roll(streak_at_end, 1)
    )
    first_loss = np.minimum.reduceat(
        np.where(wins < matches, end_offsets - matches + opening, end_offsets[-1]),
        first_rows,
    )
    return pa.record_batch(
        {name: segments[name].take(first_rows) for name in SORT_COLUMNS}
        | {
            "last_start": last_start[last_rows],
            "matches": np.add.reduceat(matches, first_rows),
            "wins": np.add.reduceat(wins, first_rows),
            "opening": np.minimum(first_loss, end_offsets[last_rows])
            - (end_offsets - matches)[first_rows],
            "closing": streak_at_end[last_rows],
            "longest_streak": np.maximum.reduceat(
                np.maximum(longest, streak_at_first_loss), first_rows
            ),
        }
    )


def _merge_partition_segments(
    batches: Iterator[pa.RecordBatch], max_gap: int, min_matches: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's sorted segments and drop those with fewer than `min_matches` matches.

    The first and last segments are always kept because their sessions may continue in other partitions.
    """
    pending, is_first = [], True
    for batch in batches:
        merged = _merge_segments(pa.concat_batches([*pending, batch]), max_gap)
        completed, pending = merged[:-1], [merged[-1:]]
        if len(completed):
            keep_mask = completed["matches"].to_numpy() >= min_matches
            keep_mask[0] |= is_first
            is_first = False
            yield completed.filter(keep_mask)
    yield from pending


def lineup_sessions(
    matches: DataFrame, max_gap: int = 2 * HOUR, min_matches: int = 3
) -> DataFrame:
    """Return each lineup's sessions of at least `min_matches` matches that start at most `max_gap` seconds apart."""
    # A mirror match (the same lineup on both sides) counts once, and counts as a win if the result is known.
    is_mirror_match = F.expr("lineup <=> sort_array(other_team)")
    lineup_matches = (
        explode_lineups(matches.filter(has_start_time()))
        .filter(F.col("on_radiant") | ~is_mirror_match)
        .withColumn(
            "won", F.col("won") | (F.col("radiant_win").isNotNull() & is_mirror_match)
        )
        .selectExpr(
            "lineup",
            "CAST(start_time AS BIGINT) AS first_start",
            "match_id AS first_id",
            "won",
        )
    )
    sort_keys = (F.xxhash64("lineup"), *SORT_COLUMNS)
    return (
        lineup_matches.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _merge_partition_segments(
                map(_matches_to_segments, batches), max_gap, min_matches
            ),
            SEGMENT_SCHEMA,
        )
        .repartition("lineup")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _merge_partition_segments(batches, max_gap, min_matches),
            SEGMENT_SCHEMA,
        )
        .filter(F.col("matches") >= min_matches)
        .select(
            format_ids("lineup").alias("lineup"),
            "first_start",
            "last_start",
            "matches",
            "wins",
            "longest_streak",
        )
    )


def run_lineup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions of three or more back-to-back matches by the same lineup, with their longest win streaks."""
    return lineup_sessions(read_table(spark, data_dir, "public_matches"))
