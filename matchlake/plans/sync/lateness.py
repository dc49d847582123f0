"""Measure the lookback below the cursor that a sync would need to load late-arriving matches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.rates import percentage
from matchlake.operators.cursor import INITIAL_CURSOR
from matchlake.operators.keys import filter_by_keys
from matchlake.plans.sync.from_feed import replay_polls
from matchlake.scratch import materialize
from matchlake.sources.tables import read_table


def find_missed_matches(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return eligible matches missed even when every poll is synced, with their lag on first arrival (`ids_behind`).

    The cursor never decreases, so a match's lag is smallest in its first poll. If skipped there, it is never loaded.
    """
    skipped = materialize(
        replay_polls(feed, matches)
        .filter(F.col("candidate") > INITIAL_CURSOR)
        .groupBy("match_id")
        .agg(F.expr("min(greatest(cursor_before, 0) - candidate) AS ids_behind"))
        .filter("ids_behind >= 0")
    )
    stored_ids = filter_by_keys(matches.select("match_id"), skipped.select("match_id"))
    return skipped.join(stored_ids, "match_id", "left_anti")


def late_match_lookback(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the count and percentage of missed matches recovered at roughly doubling lookback sizes."""
    # An unpartitioned window is safe here: there is at most one row per bit of a 64-bit distance.
    cumulative_window = Window.orderBy("lookback")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        find_missed_matches(feed, matches)
        .groupBy(F.length(F.bin("ids_behind")))
        .agg(F.expr("max(ids_behind) + 1 AS lookback"), F.count("*").alias("matches"))
        .withColumns(
            {
                "recovered": F.sum("matches").over(cumulative_window),
                "lost": F.sum("matches").over(total_window),
            }
        )
        .select(
            "lookback",
            "recovered",
            percentage("recovered", "lost").alias("recovered_pct"),
        )
    )


def run_late_match_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many late matches a sync would recover by refetching a given number of ids below its cursor."""
    return late_match_lookback(
        read_table(spark, data_dir, "match_feed"),
        read_table(spark, data_dir, "public_matches"),
    )
